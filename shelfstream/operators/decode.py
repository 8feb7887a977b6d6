"""Strict decoding of topic records into typed rows, with a reason per reject.

Each topic has a fixed record schema: exactly these JSON fields, of these
types.  A decoder gives one row per distinct `(partition, offset)` with the
typed fields, a `valid` flag and the first `reason` that applies, in this
order: `null_value`, `bad_json`, `unknown_field`, `missing_field` (absent or
JSON null), `bad_type`, `bad_value`.  Rejected rows keep the envelope and have
null typed fields.

Copies of a record (same partition and offset) are removed first; a stream
that removed them already (see `streaming`) passes `dedupe=False`.

Two modes:

* `quarantine` (default) returns every row; `valid` and `reason` say which
  records to set aside (see `rejected`).
* `strict` fails the job at the first invalid record, naming its partition,
  offset and reason.

Topics whose null value means something (a catalog deletion, a stock-state
tombstone) mark such rows valid with `is_deletion` / `is_tombstone`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions import json as J
from shelfstream.session import keep_last_duplicate_keys

PRICE_TYPE = "decimal(14,4)"
MONEY_TYPE = "decimal(36,4)"
MAX_TEXT_CHARS = 128

EVENT_TYPES = ("ITEM_ADDED", "ITEM_REMOVED")

_CHECKS = {
    "string": J.is_string,
    "int32": J.is_int32,
    "int64": J.is_int64,
    "price": J.is_number,
    "money": J.is_number,
    "int32_map": J.is_int32_map,
}

_EXTRACT = {
    "string": J.as_string,
    "int32": J.as_int,
    "int64": J.as_long,
    "int32_map": J.as_int32_map,
}

_DECIMALS = {"price": PRICE_TYPE, "money": MONEY_TYPE}
_TYPES = {"string": "string", "int32": "int", "int64": "bigint", "int32_map": "map<string,int>", **_DECIMALS}


@dataclass(frozen=True)
class RecordSpec:
    """The JSON fields of one topic's values and how they map to columns."""

    fields: tuple[tuple[str, str, str], ...]  # (json name, kind, column name)
    null_meaning: str | None = None           # column flagged true for a null value
    bad_value: Callable[[dict[str, Column], Column], Column] | None = None
    key_column: str = "shop_id"


PURCHASE_SPEC = RecordSpec(
    fields=(("shopId", "string", "shop_field"), ("products", "int32_map", "products")),
)

STOCK_EVENT_SPEC = RecordSpec(
    fields=(("eventType", "string", "event_type"), ("productId", "string", "product_id"),
            ("amount", "int32", "amount")),
    bad_value=lambda f, key: ~f["event_type"].isin(*EVENT_TYPES),
)

CATALOG_SPEC = RecordSpec(
    fields=(("id", "string", "id"), ("name", "string", "product_name"),
            ("buyingPrice", "price", "buying_price"), ("sellingPrice", "price", "selling_price")),
    null_meaning="is_deletion",
    bad_value=lambda f, key: ~F.coalesce(f["id"] == key, F.lit(False)),
    key_column="product_id",
)

HISTORY_SPEC = RecordSpec(
    fields=(("id", "string", "id_field"), ("productId", "string", "product_id"),
            ("productName", "string", "product_name"), ("amountSold", "int32", "amount_sold"),
            ("profit", "money", "profit"), ("timeFrom", "int64", "time_from"),
            ("timeTo", "int64", "time_to")),
    bad_value=lambda f, key: (~F.coalesce(f["id_field"] == key, F.lit(False))
                              | (F.char_length(f["id_field"]) > MAX_TEXT_CHARS)
                              | (F.char_length(f["product_id"]) > MAX_TEXT_CHARS)
                              | (F.char_length(f["product_name"]) > MAX_TEXT_CHARS)),
    key_column="id",
)

STOCK_STATE_SPEC = RecordSpec(
    fields=(("productState", "int32_map", "product_state"),),
    null_meaning="is_tombstone",
)


RECORD = ("record_key", "record_value")


def _decode(records: DataFrame, spec: RecordSpec, mode: str, dedupe: bool, whole: bool) -> DataFrame:
    if mode not in ("quarantine", "strict"):
        raise ValueError(f"mode must be 'quarantine' or 'strict', not {mode!r}")
    keep_last_duplicate_keys(records.sparkSession)
    key = F.col("key").cast("string")
    if dedupe:
        # Copies are equal in every column, so grouping by all of them keeps one.
        # The value is read through the copy count: a filter on decoded columns
        # then cannot be pushed below the grouping, and each distinct record is
        # parsed once, after the shuffle, instead of once before it and again after.
        source = records.groupBy("key", "value", "partition", "offset", "timestamp").agg(
            F.count(F.lit(1)).alias("_copies"))
        value = F.when(F.col("_copies") > 0, F.col("value"))
    else:
        source, value = records, F.col("value")
    df = source.select(
        "partition", "offset", F.col("timestamp").alias("ts"),
        key.alias("_key"), value.isNull().alias("_null"), *([F.col("key").alias("_k"), value.alias("_v")] if whole else []),
        J.value_text(value).alias("_text"))
    # Plain records are read without the parser.  Repeated keys are left to it.
    plain_record = J.PlainRecord([(name, kind) for name, kind, _col in spec.fields])
    df = df.withColumn("_pieces", plain_record.pieces(F.col("_text")))
    df = df.withColumn("_keys", plain_record.map_keys(F.col("_pieces")))
    once = F.col("_keys").isNull() | (F.size(F.array_distinct("_keys")) == F.size("_keys"))
    df = df.withColumn("_plain", F.col("_pieces").isNotNull() & once)
    plain = F.col("_plain")
    # Parsed once into a column of its own, so every check reads the same value.
    df = df.withColumn("_values", J.wrapped_values(F.when(~plain, F.col("_text"))))
    df = df.withColumn("_obj", J.object_of(F.col("_values"))).drop("_values")
    obj = F.col("_obj")
    raw = {col: J.field(obj, name) for name, _kind, col in spec.fields}
    typed = {col: J.as_decimal(raw[col], _DECIMALS[kind], F.col("_text"), name) if kind in _DECIMALS
             else _EXTRACT[kind](raw[col]) for name, kind, col in spec.fields}
    read = {col: F.when(plain, plain_record.value(F.col("_pieces"), F.col("_keys"), name, _TYPES[kind])).otherwise(typed[col])
            for name, kind, col in spec.fields}
    any_missing = F.lit(False)
    any_bad_type = F.lit(False)
    for name, kind, col in spec.fields:
        any_missing = any_missing | J.missing(raw[col])
        fits = _CHECKS[kind](raw[col])
        if kind in _DECIMALS:
            fits = fits & typed[col].isNotNull()
        any_bad_type = any_bad_type | ~F.coalesce(fits, F.lit(False))
    bad_value = spec.bad_value(read, F.col("_key")) if spec.bad_value else F.lit(False)
    reason = F.when(F.col("_null"), F.lit(None if spec.null_meaning else "null_value"))
    reason = (reason
              .when(plain, F.when(bad_value, F.lit("bad_value")))
              .when(~J.single_object(F.col("_text"), obj), F.lit("bad_json"))
              .when(J.unknown_fields(obj, [n for n, _k, _c in spec.fields]), F.lit("unknown_field"))
              .when(any_missing, F.lit("missing_field"))
              .when(any_bad_type, F.lit("bad_type"))
              .when(bad_value, F.lit("bad_value")))
    df = df.withColumn("reason", reason.cast("string"))
    df = df.withColumn("valid", F.col("reason").isNull())
    keep = F.col("valid") & ~F.col("_null")
    cols = [F.col("partition"), F.col("offset"), F.col("ts"),
            F.col("_key").alias(spec.key_column)]
    cols += [F.when(keep, read[col]).alias(col) for _n, _k, col in spec.fields
             if col != spec.key_column]
    if spec.null_meaning:
        cols.append(F.col("_null").alias(spec.null_meaning))
    cols += [F.col("valid"), F.col("reason")]
    if whole:
        cols += [F.when(~F.col("valid"), F.col(raw_col)).alias(name) for raw_col, name in zip(("_k", "_v"), RECORD)]
    out = df.select(*cols)
    # Inlining a one-row array is a barrier in the plan: later filters on the
    # decoded columns (a validity flag, or the non-empty check Spark infers for
    # an explode) stay above it as cheap column tests.  Without it they are
    # pushed into the decoding projection, and every condition repeats the parse.
    out = out.select(F.inline(F.array(F.struct(*out.columns))))
    if mode == "strict":
        out = out.where(F.when(
            ~F.col("valid"),
            F.raise_error(F.concat(F.lit("invalid record at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string"),
                                   F.lit(": "), F.col("reason")))).otherwise(F.lit(True)))
    return out


def decode_purchases(records: DataFrame, mode: str = "quarantine", dedupe: bool = True,
                     whole: bool = False) -> DataFrame:
    """Purchases: `partition, offset, ts, shop_id, shop_field, products, valid, reason`.

    `shop_id` is the record key (null for a null key); `shop_field` is the
    value's `shopId`, kept as given.  Zero or negative units, empty baskets
    and unknown product ids are valid.
    """
    out = _decode(records, PURCHASE_SPEC, mode, dedupe, whole)
    return out.select("partition", "offset", "ts", "shop_id", "shop_field", "products", "valid", "reason", *(RECORD if whole else ()))


def decode_stock_events(records: DataFrame, mode: str = "quarantine", dedupe: bool = True,
                        whole: bool = False) -> DataFrame:
    """Stock movements: `partition, offset, ts, shop_id, event_type, product_id, amount, valid, reason`.

    The event type must be exactly `ITEM_ADDED` or `ITEM_REMOVED`.  Negative
    amounts, unknown products and null keys are valid here.
    """
    out = _decode(records, STOCK_EVENT_SPEC, mode, dedupe, whole)
    return out.select("partition", "offset", "ts", "shop_id", "event_type", "product_id",
                      "amount", "valid", "reason", *(RECORD if whole else ()))


def decode_catalog(records: DataFrame, mode: str = "quarantine", dedupe: bool = True,
                   whole: bool = False) -> DataFrame:
    """Catalog versions and deletions.

    Columns `partition, offset, ts, product_id, product_name, buying_price,
    selling_price, is_deletion, valid, reason`.  Prices are JSON numbers
    rounded half-up to four decimals; a price needing more than ten integer
    digits, or written as a string, is `bad_type`.  An `id` that differs
    from the key is `bad_value`.  Negative margins are valid.
    """
    out = _decode(records, CATALOG_SPEC, mode, dedupe, whole)
    return out.select("partition", "offset", "ts", "product_id", "product_name", "buying_price",
                      "selling_price", "is_deletion", "valid", "reason", *(RECORD if whole else ()))


def decode_history(records: DataFrame, mode: str = "quarantine", dedupe: bool = True,
                   whole: bool = False, long_units: bool = False) -> DataFrame:
    """Profit-history updates fit for the relational history table.

    Columns `partition, offset, ts, id, product_id, product_name, amount_sold,
    profit, time_from, time_to, valid, reason`.  Strings longer than 128
    characters or an `id` that differs from the key are `bad_value`.  Units fit
    32 bits, or 64 with `long_units`.
    """
    spec = HISTORY_SPEC
    if long_units:
        spec = replace(spec, fields=tuple((n, "int64" if c == "amount_sold" else kind, c) for n, kind, c in spec.fields))
    out = _decode(records, spec, mode, dedupe, whole)
    return out.select("partition", "offset", "ts", "id", "product_id", "product_name", "amount_sold",
                      "profit", "time_from", "time_to", "valid", "reason", *(RECORD if whole else ()))


def decode_stock_state(records: DataFrame, mode: str = "quarantine", dedupe: bool = True,
                       whole: bool = False) -> DataFrame:
    """Stock-state changelog: `partition, offset, ts, shop_id, product_state, is_tombstone, valid, reason`."""
    out = _decode(records, STOCK_STATE_SPEC, mode, dedupe, whole)
    return out.select("partition", "offset", "ts", "shop_id", "product_state", "is_tombstone",
                      "valid", "reason", *(RECORD if whole else ()))


def rejected(decoded: DataFrame) -> DataFrame:
    """The quarantined records of a decoded topic."""
    return decoded.where(~F.col("valid"))


DECODERS = {
    "purchase_records": decode_purchases,
    "stock_event_records": decode_stock_events,
    "catalog_records": decode_catalog,
    "profit_history_records": decode_history,
    "stock_state_records": decode_stock_state,
}


def quarantine_counts(decoded_by_table: dict[str, DataFrame]) -> DataFrame:
    """Rejected records per table and reason: `table_name, reason, records`."""
    parts = [rejected(df).groupBy(F.lit(name).alias("table_name"), F.col("reason"))
             .agg(F.count(F.lit(1)).alias("records"))
             for name, df in decoded_by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
