"""Basket lines, unit totals, tumbling windows and late-line classification.

A valid purchase is a basket keyed by shop.  Each basket entry becomes a line
`(source_partition, source_offset, shop_id, product_id, amount, ts)`; empty
baskets give no lines.  Units are summed in 64 bits; zero and negative units
count as given.

Windows are epoch-aligned and half-open, `[start, start + size)`, by record
timestamp.  The windowed history drops *late* lines: a line is late when its
window end plus the grace period is at or before the *stream time*, the
greatest timestamp among valid non-empty purchases in the same topic
partition at or before the line's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.scans import block_scan, computed_once, offset_block, time_block

WINDOW_MS = 5_000
GRACE_MS = 5_000
# Offsets per scan block when computing stream time: bounds the rows one task
# scans in a topic partition (offsets are never reused within a partition).
STREAM_TIME_BLOCK = 1 << 20
# Time bucket per scan block for per-product running totals: long enough that most blocks
# hold many lines, as each block adds a row to the scan.
RUNNING_BUCKET_MS = 6 * 3_600_000


def valid_baskets(decoded: DataFrame, *carry: str) -> DataFrame:
    """Valid purchases: `partition, offset, ts, shop_id, products`, and the columns named."""
    return decoded.where(F.col("valid")).select("partition", "offset", "ts", "shop_id", "products", *carry)


def explode_lines(baskets: DataFrame, *carry: str, line: str | None = None) -> DataFrame:
    """One row per basket entry, carrying the named basket columns along; `line` names a column for its place from 0."""
    entry = F.posexplode("products").alias(line, "product_id", "amount") if line else F.explode("products").alias("product_id", "amount")
    return baskets.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "shop_id", "ts", *carry, entry)


def purchase_lines(decoded: DataFrame, *carry: str, line: str | None = None) -> DataFrame:
    """Lines of valid baskets: `source_partition, source_offset, shop_id, product_id, amount, ts`.

    `carry` and `line` add columns as in `explode_lines`.
    """
    lines = explode_lines(valid_baskets(decoded, *carry), *carry, line=line)
    return lines.select("source_partition", "source_offset", "shop_id", "product_id", "amount", "ts",
                        *carry, *([line] if line else []))


def units_by_product(lines: DataFrame) -> DataFrame:
    """`product_id, amount_sold`: all-time 64-bit unit sum per product id, catalog or not."""
    return lines.groupBy("product_id").agg(F.sum("amount").cast("bigint").alias("amount_sold"))


def window_start_ms(ts: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned `size_ms` window holding `ts`, in epoch milliseconds."""
    return F.floor(F.unix_millis(ts) / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def with_window(lines: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add `time_from, time_to` (epoch ms) and `window_start, window_end` (timestamps)."""
    start = window_start_ms(F.col("ts"), size_ms)
    return (lines.withColumn("time_from", start)
            .withColumn("time_to", F.col("time_from") + F.lit(size_ms))
            .withColumn("window_start", F.timestamp_millis("time_from"))
            .withColumn("window_end", F.timestamp_millis("time_to")))


def units_by_window(lines: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """`product_id, window_start, window_end, amount_sold` per tumbling window, late lines included."""
    return (with_window(lines, size_ms)
            .groupBy("product_id", "window_start", "window_end")
            .agg(F.sum("amount").cast("bigint").alias("amount_sold")))


def bought_together(decoded: DataFrame, best: int = 10) -> DataFrame:
    """Each product's `best` companions: the products found in most of its baskets.

    Columns `product_id, rank, companion_id, baskets_together, confidence`, the last
    being the share of the product's baskets that hold the companion too.  Pairs are
    formed inside a basket, so no products are joined; a pair is counted once for both.
    """
    baskets = valid_baskets(decoded).select(F.array_sort(F.map_keys("products")).alias("ids"))
    pairs = (baskets.select("ids", F.posexplode("ids").alias("at", "one"))
             .select("one", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("two"))
             .groupBy("one", "two").agg(F.count(F.lit(1)).alias("baskets_together")))
    pair = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id"))
    both = pairs.select(F.inline(F.array(pair("one", "two"), pair("two", "one"))), "baskets_together")
    order = Window.partitionBy("product_id").orderBy(F.desc("baskets_together"), "companion_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    sold = baskets.select(F.explode("ids").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    return ranked.join(sold, "product_id").select(
        "product_id", "rank", "companion_id", "baskets_together", (F.col("baskets_together") / F.col("baskets")).alias("confidence"))


def units_by_shop_product(lines: DataFrame) -> DataFrame:
    """`shop_id, product_id, baskets, units` for keyed baskets: the removals each shop receives."""
    return (lines.where(F.col("shop_id").isNotNull())
            .groupBy("shop_id", "product_id")
            .agg(F.count(F.lit(1)).alias("baskets"), F.sum("amount").cast("bigint").alias("units")))


def with_stream_time(baskets: DataFrame, block_size: int = STREAM_TIME_BLOCK) -> DataFrame:
    """Add `stream_time`: the greatest timestamp of non-empty baskets so far in the partition.

    "So far" is arrival order, offsets at or before the basket's own.  Empty
    baskets do not move stream time.  The running maximum is scanned per
    topic partition in blocks of `block_size` offsets (see `scans`).
    """
    b = (computed_once(baskets).withColumn("_block", offset_block("offset", block_size))
         .withColumn("_moves", F.when(F.size("products") > 0, F.unix_micros("ts"))))
    b = block_scan(b, ["partition"], "_block", ["offset"], "_moves", "_st", kind="max")
    return b.withColumn("stream_time", F.timestamp_micros("_st")).drop("_block", "_moves", "_st")


def classify_late_lines(decoded: DataFrame, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
                        block_size: int = STREAM_TIME_BLOCK) -> DataFrame:
    """Lines with their window and lateness.

    Columns `source_partition, source_offset, shop_id, product_id, amount, ts,
    time_from, time_to, window_start, window_end, stream_time, is_late`.
    """
    baskets = with_stream_time(valid_baskets(decoded), block_size)
    lines = with_window(explode_lines(baskets, "stream_time"), size_ms)
    late = (F.unix_micros("window_end") + F.lit(grace_ms * 1000)) <= F.unix_micros("stream_time")
    return lines.withColumn("is_late", late)


def lateness_loss(classified: DataFrame) -> DataFrame:
    """`product_id, total_units, counted_units, late_units, late_lines` per product."""
    late = F.col("is_late")
    return classified.groupBy("product_id").agg(
        F.sum("amount").cast("bigint").alias("total_units"),
        F.sum(F.when(~late, F.col("amount")).otherwise(0)).cast("bigint").alias("counted_units"),
        F.sum(F.when(late, F.col("amount")).otherwise(0)).cast("bigint").alias("late_units"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"))


def running_units(lines: DataFrame, bucket_ms: int = RUNNING_BUCKET_MS) -> DataFrame:
    """Add `amount_sold`: the product's all-time units up to and including each line.

    Order per product: timestamp, partition, offset.
    """
    l = computed_once(lines).withColumn("_block", time_block("ts", bucket_ms))
    out = block_scan(l, ["product_id"], "_block", ["ts", "source_partition", "source_offset"],
                     "amount", "amount_sold", kind="sum")
    return out.withColumn("amount_sold", F.col("amount_sold").cast("bigint")).drop("_block")


def running_units_in_window(lines: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add `window_start` and `amount_sold`, the running units within the product's window.

    These are the totals a window changelog carries after each line.  A group holds one
    product's lines of `size_ms`, so it needs no further blocks.
    """
    so_far = (Window.partitionBy("product_id", "time_from").orderBy("ts", "source_partition", "source_offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_window(lines, size_ms).withColumn("amount_sold", F.sum("amount").over(so_far).cast("bigint"))
