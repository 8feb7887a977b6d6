"""Stock movements, levels per shop and product, and the published stock-state maps.

Movements come from two producers: restocks and adjustments on the
stock-events topic, and one `ITEM_REMOVED` per entry of every keyed purchase.
The shop is always the record key (a purchase's `shopId` field is ignored);
records with a null key move no stock.  Stock starts at 0, may go negative,
and zero levels stay.

The stock-state topic is an independent, compacted changelog of whole maps
per shop; its latest valid record (or tombstone) per shop is the current map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.time import utc_instant
from shelfstream.operators.scans import block_scan, computed_once, time_block

ADDED = "ITEM_ADDED"
REMOVED = "ITEM_REMOVED"
MOVEMENT_COLS = ["source", "source_partition", "source_offset", "shop_id", "event_type",
                 "product_id", "amount", "ts"]
RUNNING_BUCKET_MS = 24 * 3_600_000     # a shop moves one product a few times a day; each block adds a row to the scan


def signed_delta(event_type: Column, amount: Column) -> Column:
    """+amount for an addition, -amount for a removal, in 64 bits."""
    a = amount.cast("bigint")
    return F.when(event_type == F.lit(ADDED), a).when(event_type == F.lit(REMOVED), -a)


def removals(lines: DataFrame, *carry: str | Column) -> DataFrame:
    """One `ITEM_REMOVED` per purchase line, keyed by the purchase's shop (null key kept), with the columns in `carry`."""
    return lines.select(F.col("source_partition"), F.col("source_offset"), "shop_id",
                        F.lit(REMOVED).alias("event_type"), "product_id", "amount", "ts", *carry)


def purchase_movements(lines: DataFrame) -> DataFrame:
    return (removals(lines).where(F.col("shop_id").isNotNull())
            .withColumn("source", F.lit("purchase")).select(*MOVEMENT_COLS))


def event_movements(decoded_events: DataFrame) -> DataFrame:
    """Valid, keyed stock events as movements."""
    return (decoded_events.where(F.col("valid") & F.col("shop_id").isNotNull())
            .select(F.lit("stock_event").alias("source"), F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset"), "shop_id", "event_type", "product_id",
                    "amount", "ts"))


def union_stock_events(decoded_events: DataFrame, lines: DataFrame) -> DataFrame:
    """All movements from both producers, repeats kept."""
    return event_movements(decoded_events).unionByName(purchase_movements(lines))


def stock_by_shop(movements: DataFrame) -> DataFrame:
    """`shop_id, product_id, added, removed, stock` summed over all movements."""
    a = F.col("amount").cast("bigint")
    is_added = F.col("event_type") == F.lit(ADDED)
    return (movements.groupBy("shop_id", "product_id")
            .agg(F.sum(F.when(is_added, a).otherwise(0)).cast("bigint").alias("added"),
                 F.sum(F.when(~is_added, a).otherwise(0)).cast("bigint").alias("removed"))
            .withColumn("stock", F.col("added") - F.col("removed")))


def running_stock(movements: DataFrame, bucket_ms: int = RUNNING_BUCKET_MS) -> DataFrame:
    """Stock of a shop's product after each movement, in event-time order.

    Ties at one timestamp: additions first, stock events before purchases,
    then partition and offset.  Columns `source, source_partition,
    source_offset, shop_id, product_id, ts, delta, stock`.
    """
    first = F.col("event_type") == F.lit(ADDED)
    m = computed_once(movements.select(
        F.when(F.col("source") == F.lit("stock_event"), 0).otherwise(1).alias("_source_rank"),
        F.when(first, 0).otherwise(1).alias("_type_rank"), "source_partition", "source_offset", "shop_id", "product_id", "ts",
        signed_delta(F.col("event_type"), F.col("amount")).alias("delta"))).withColumn("_block", time_block("ts", bucket_ms))
    order = ["ts", "_type_rank", "_source_rank", "source_partition", "source_offset"]
    out = block_scan(m, ["shop_id", "product_id"], "_block", order, "delta", "stock", kind="sum")
    source = F.when(F.col("_source_rank") == 0, "stock_event").otherwise("purchase")
    return out.select(source.alias("source"), "source_partition", "source_offset", "shop_id", "product_id", "ts",
                      "delta", F.col("stock").cast("bigint").alias("stock"))


def stock_maps(levels: DataFrame) -> DataFrame:
    """`shop_id, product_state`: each shop's whole map of product levels, in product order."""
    entries = F.array_sort(F.collect_list(F.struct("product_id", "stock")))
    return levels.groupBy("shop_id").agg(F.map_from_entries(entries).alias("product_state"))


def _long_map(m: Column) -> Column:
    return F.transform_values(m, lambda _k, v: v.cast("bigint"))


def state_changes(decoded_state: DataFrame) -> DataFrame:
    """Valid stock-state records and tombstones: `shop_id, ts, partition, offset, is_tombstone, product_state`."""
    return decoded_state.where(F.col("valid")).select(
        "shop_id", "ts", "partition", "offset", "is_tombstone",
        _long_map(F.col("product_state")).alias("product_state"))


def _latest_map(changes: DataFrame, order: Column) -> DataFrame:
    rec = F.struct("is_tombstone", "product_state", "ts")
    return (changes.groupBy("shop_id").agg(F.max_by(rec, order).alias("r"))
            .where(~F.col("r.is_tombstone"))
            .select("shop_id", F.col("r.product_state").alias("product_state"), F.col("r.ts").alias("as_of")))


def current_maps(decoded_state: DataFrame) -> DataFrame:
    """Current map per shop (greatest offset wins); tombstoned shops are absent.

    Columns `shop_id, product_state` (64-bit levels), `as_of`.
    """
    return _latest_map(state_changes(decoded_state), F.struct("offset", "partition"))


def maps_as_of(decoded_state: DataFrame, at) -> DataFrame:
    """Each shop's map in force at `at`: greatest (timestamp, offset) at or before it."""
    changes = state_changes(decoded_state).where(F.col("ts") <= utc_instant(at))
    return _latest_map(changes, F.struct("ts", "offset", "partition"))


def current_levels(maps: DataFrame) -> DataFrame:
    """Maps exploded to `shop_id, product_id, level`."""
    return maps.select("shop_id", F.explode("product_state").alias("product_id", "level"))


def lookup_shop_stock(shops: DataFrame, maps: DataFrame) -> DataFrame:
    """`shop_id, product_state` for every listed shop; null without a current map."""
    return shops.select("shop_id").join(maps.select("shop_id", "product_state"), "shop_id", "left")


def lookup_product_stock(picks: DataFrame, maps: DataFrame) -> DataFrame:
    """`pick_id, shop_id, product_id, available` from the final maps, 0 when missing."""
    levels = current_levels(maps)
    joined = picks.select("pick_id", "shop_id", "product_id").join(
        levels, ["shop_id", "product_id"], "left")
    return joined.select("pick_id", "shop_id", "product_id",
                         F.coalesce(F.col("level"), F.lit(0)).cast("bigint").alias("available"))


def reconcile(maps: DataFrame, levels: DataFrame) -> DataFrame:
    """Pairs where the published level and the recomputed stock are not both present and equal."""
    published = current_levels(maps).withColumnRenamed("level", "published")
    computed = levels.select("shop_id", "product_id", F.col("stock").alias("computed"))
    both = published.join(computed, ["shop_id", "product_id"], "full_outer")
    return both.where(~F.col("published").eqNullSafe(F.col("computed"))).select(
        "shop_id", "product_id", "published", "computed")
