"""Ordered scans (running totals, running maxima, carry-forward) that split hot keys.

A plain `Window.partitionBy(key).orderBy(...)` puts every row of a key into one
task.  With one shop, product or topic partition holding a large share of all
rows, that task becomes the whole job.  These helpers run the same scans in
two levels over contiguous *blocks* of each key's order (for example a time
bucket or an offset range):

1. one summary row per `(key, block)`, scanned over blocks per key (small:
   one row per block), gives what all earlier blocks contribute;
2. that row goes in front of the block's own rows, and a scan inside each
   `(key, block)` takes it up, which bounds every task by the block size.

The block column must be monotone in the order: every row of an earlier block
comes before every row of a later block.

Both steps read the input.  Where that is costly to compute, such as
decoded records, `computed_once` writes its narrow typed rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.session import work_dir

_VALUE = "_scan_value"
_OWN = "_scan_own"          # false for the row that carries in what earlier blocks give


def computed_once(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed now and kept in the session's checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def _ordered(cols: list[Column | str], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_first())
    return out


def _last_non_null(c: str) -> Column:
    return F.last(c, ignorenulls=True)


def block_scan(df: DataFrame, keys: list[str], block: str, order: list[Column | str],
               value: str, out: str, kind: str = "sum", descending: bool = False) -> DataFrame:
    """Add `out`, the scan of `value` over each key's rows up to and including the row.

    `order` must order each key's rows totally (add tie-breakers).  kind: `sum` (running total; nulls count as 0), `max` (running maximum) or
    `last` (last non-null value so far, i.e. carry-forward).  With
    `descending=True` the scan runs from the end of the order backwards.
    """
    if kind not in ("sum", "max", "last"):
        raise ValueError(kind)
    in_block = (Window.partitionBy(*keys, block).orderBy(_OWN, *_ordered(order, descending))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_blocks = (Window.partitionBy(*keys).orderBy(*_ordered([block], descending))
                      .rowsBetween(Window.unboundedPreceding, -1))
    v = F.col(value)
    if kind == "last":
        fold = _last_non_null
        order_key = F.when(v.isNotNull(), F.struct(*[F.col(c) if isinstance(c, str) else c for c in order]))
        block_value = F.min_by(v, order_key) if descending else F.max_by(v, order_key)
    else:
        fold = F.sum if kind == "sum" else F.max
        block_value = fold(v)
    # Block summaries are combined map-side before their shuffle.
    summary = df.groupBy(*keys, block).agg(block_value.alias(_VALUE))
    carried = (summary.withColumn(_VALUE, fold(_VALUE).over(earlier_blocks)).where(F.col(_VALUE).isNotNull())
               .withColumn(_OWN, F.lit(False)))
    rows = df.withColumn(_VALUE, v).withColumn(_OWN, F.lit(True)).unionByName(carried, allowMissingColumns=True)
    result = fold(_VALUE).over(in_block)
    scanned = rows.withColumn(out, F.coalesce(result, F.lit(0)) if kind == "sum" else result)
    return scanned.where(_OWN).drop(_VALUE, _OWN)


def time_block(ts_col: str | Column, bucket_ms: int) -> Column:
    """Block id of a timestamp: whole `bucket_ms` intervals since the epoch."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_millis(ts) / F.lit(bucket_ms))


def offset_block(offset_col: str, block_size: int) -> Column:
    """Block id of a topic offset: whole ranges of `block_size` offsets."""
    return F.floor(F.col(offset_col) / F.lit(block_size))
