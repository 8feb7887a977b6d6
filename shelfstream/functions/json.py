"""Column expressions for strict validation of JSON record values.

A value is parsed once into a VARIANT, which keeps each JSON value's exact
type (integer, decimal, double, string, null, object, array).  Field checks
then compare those types with what a record schema asks for, all inside the
JVM without Python UDFs.

Two gaps of the variant parser are closed here:

* It stops after the first complete value, so `{"a":1} trailing` parses.
  `single_object` also requires the text to parse when wrapped as `[text]`
  (one element) and as `{"x":text}`, which fails for any trailing content.
* It rejects repeated keys unless asked to keep the last one; decoders build
  their plans inside `session.keep_last_duplicate_keys`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names reported by schema_of_variant for JSON scalars.
INTEGER_TYPE = "BIGINT"
STRING_TYPE = "STRING"


def value_text(value: Column) -> Column:
    return value.cast("string")


def wrapped_values(text: Column) -> Column:
    """`array<variant>` of `[text]`: content after one complete value makes the parse fail."""
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")


def object_of(values: Column) -> Column:
    """`map<string, variant>` when `values` holds exactly one JSON object; null otherwise."""
    return F.when(F.size(values) == 1,
                  F.try_variant_get(F.try_element_at(values, F.lit(1)), "$", "map<string,variant>"))


def single_object(text: Column, obj: Column) -> Column:
    """True when `text` is exactly one well-formed UTF-8 JSON object.

    The bracket-wrapped parse behind `obj` rejects trailing content unless it
    starts with `]`; only texts containing `]` need the object-wrapped check.
    """
    wrapped_closes = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    closes_cleanly = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(wrapped_closes)
    return F.coalesce(F.is_valid_utf8(text) & obj.isNotNull() & closes_cleanly, F.lit(False))


def field(obj: Column, name: str) -> Column:
    return F.try_element_at(obj, F.lit(name))


def missing(v: Column) -> Column:
    """Absent (SQL null) or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def type_name(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return type_name(v) == STRING_TYPE


def is_int32(v: Column) -> Column:
    """A JSON integer (no fraction or exponent) that fits 32 bits."""
    return (type_name(v) == INTEGER_TYPE) & F.try_variant_get(v, "$", "int").isNotNull()


def is_int64(v: Column) -> Column:
    return type_name(v) == INTEGER_TYPE


def is_number(v: Column) -> Column:
    """A JSON number in any notation."""
    t = type_name(v)
    return (t == INTEGER_TYPE) | (t == "DOUBLE") | t.startswith("DECIMAL")


def is_int32_map(v: Column) -> Column:
    """A JSON object whose values are all 32-bit integers."""
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return m.isNotNull() & F.forall(F.map_values(m), is_int32)


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_int(v: Column) -> Column:
    return F.try_variant_get(v, "$", "int")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_decimal(v: Column, decimal_type: str, text: Column, name: str) -> Column:
    """Field `name` of the record `text`, rounded half-up to the scale of `decimal_type`; null if it does not fit.

    A variant keeps numbers of more than 38 digits, or with an exponent, as
    doubles; those are read from the text again, so that no digit is lost
    before rounding.
    """
    value = F.try_variant_get(v, "$", decimal_type)
    exact = F.from_json(text, f"`{name}` {decimal_type}")[name]
    return F.when((type_name(v) == "DOUBLE") & value.isNotNull(), exact).otherwise(value)


def as_int32_map(v: Column) -> Column:
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.transform_values(m, lambda _k, x: F.try_variant_get(x, "$", "int"))


def unknown_fields(obj: Column, allowed: list[str]) -> Column:
    """True when the object has a key outside `allowed`."""
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return F.size(F.array_except(F.map_keys(obj), allowed_arr)) > 0


_GAP = r"[ \t\r\n]*+"
_TEXT = r'"[^"\\\x00-\x1F]*+"'


def _integer(digits: int) -> str:
    return rf"-?+(?:0|[1-9][0-9]{{0,{digits - 1}}}+)"


_ENTRY = f"{_TEXT}{_GAP}:{_GAP}{_integer(9)}{_GAP}"
_PLAIN_VALUES = {
    "string": _TEXT,
    "int32": _integer(9),
    "int64": _integer(18),
    "price": _integer(9) + r"(?:\.[0-9]{1,4}+)?+",
    "money": _integer(18) + r"(?:\.[0-9]{1,4}+)?+",
    "int32_map": rf"\{{{_GAP}(?:{_ENTRY}(?:,{_GAP}{_ENTRY})*+)?+\}}",
}


class PlainRecord:
    """Reads JSON objects that hold exactly `fields` (name and kind) in this order; a map comes last.

    No string of a plain record holds a quote, so quotes cut its text at known places.
    """

    def __init__(self, fields: list[tuple[str, str]]):
        members = f"{_GAP},{_GAP}".join(f'"{name}"{_GAP}:{_GAP}{_PLAIN_VALUES[kind]}' for name, kind in fields)
        self.pattern = rf"\A{_GAP}\{{{_GAP}{members}{_GAP}\}}{_GAP}\z"
        self.places, place = {}, 2
        for name, kind in fields:
            self.places[name] = place + (kind == "string")
            place += 4 if kind == "string" else 2
        self.map_name = fields[-1][0] if fields[-1][1] == "int32_map" else None
        self.pieces_wanted = self.places[self.map_name] + 1 if self.map_name else -1

    def pieces(self, text: Column) -> Column:
        """The text cut at its quotes; null for a record that is not plain."""
        return F.when(text.rlike(self.pattern) & F.is_valid_utf8(text), F.split(text, '"', self.pieces_wanted))

    def map_keys(self, pieces: Column) -> Column:
        """Keys of the map, repeated ones too; null without a map."""
        if not self.map_name:
            return F.lit(None).cast("array<string>")
        return F.regexp_extract_all(pieces[self.places[self.map_name]], F.lit(r'"([^"]*+)"'), F.lit(1))

    def value(self, pieces: Column, keys: Column, name: str, data_type: str) -> Column:
        piece = pieces[self.places[name]]
        if name == self.map_name:
            numbers = F.regexp_extract_all(piece, F.lit(r'"[^"]*+"[^"0-9-]*+(-?[0-9]++)'), F.lit(1))
            # In key order, as the parser gives them.
            return F.map_from_entries(F.sort_array(F.arrays_zip(keys.alias("key"), numbers.cast("array<int>").alias("value"))))
        return piece if data_type == "string" else F.btrim(piece, F.lit(" \t\r\n:,}")).cast(data_type)


def to_json_record(*cols: Column) -> Column:
    return F.to_json(F.struct(*cols))
