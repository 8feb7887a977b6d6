"""Demand picks against published stock: stock-outs, restocks with a cooldown, baskets.

A pick sees its shop's stock map in force at `picked_at`: the shop's valid
stock-state record or tombstone with the greatest (timestamp, offset) at or
before it.  `available` is that map's entry for the product, else 0.

The as-of lookup is a carry-forward scan over the union of maps and picks per
shop, in time blocks (see `scans`), so a busy shop is split across tasks.

Restocks follow a cooldown measured from the last *restock*: per shop and
product, in (picked_at, pick_id) order, a stock-out restocks when the key has
no earlier restock or its last one is strictly more than the cooldown
before.  That rule is sequential, so it is solved exactly with pointer
doubling: each stock-out points to the first stock-out after its cooldown,
and the restocks are the chain of pointers from each key's first stock-out.
Doubling the pointer length each round needs log2(chain length) rounds of
joins over the stock-outs, never one task per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.scans import block_scan, computed_once, time_block
from shelfstream.operators.stock import state_changes
from shelfstream.session import work_dir

RESTOCK_UNITS = 1_000
COOLDOWN_MS = 10_000
BASKET_CAP = 8
# Time bucket per scan block for the as-of and next-stock-out scans.
SCAN_BUCKET_MS = 3_600_000


def with_available(picks: DataFrame, decoded_state: DataFrame,
                   bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Add `available`: the pick's product level in its shop's map in force at `picked_at`.

    Picks with a null shop get 0.
    """
    changes = computed_once(state_changes(decoded_state))
    maps = changes.select(
        "shop_id", F.col("ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("offset").alias("_o1"), F.col("partition").cast("bigint").alias("_o2"),
        F.struct("partition", "offset").alias("_ref"), F.lit(None).cast("bigint").alias("_pick"))
    asks = picks.where(F.col("shop_id").isNotNull()).select(
        "shop_id", F.col("picked_at").alias("_t"), F.lit(1).alias("_kind"),
        F.col("pick_id").alias("_o1"), F.lit(0).cast("bigint").alias("_o2"),
        F.lit(None).cast("struct<partition:int,offset:bigint>").alias("_ref"),
        F.col("pick_id").alias("_pick"))
    both = maps.unionByName(asks).withColumn("_block", time_block("_t", bucket_ms))
    scanned = block_scan(both, ["shop_id"], "_block", ["_t", "_kind", "_o1", "_o2"], "_ref", "_in_force",
                         kind="last")
    refs = scanned.where(F.col("_kind") == 1).select(F.col("_pick").alias("pick_id"), "_in_force")
    states = changes.select(F.struct("partition", "offset").alias("_in_force"), "product_state")
    with_map = picks.join(refs, "pick_id", "left").join(states, "_in_force", "left")
    level = F.try_element_at(F.col("product_state"), F.col("product_id"))
    return with_map.withColumn("available", F.coalesce(level, F.lit(0)).cast("bigint")).drop(
        "_in_force", "product_state")


def detect_stockouts(picks: DataFrame, decoded_state: DataFrame) -> DataFrame:
    """`pick_id, shop_id, product_id, picked_at, available` for keyed picks with nothing available."""
    seen = with_available(picks.where(F.col("shop_id").isNotNull()), decoded_state)
    return seen.where(F.col("available") <= 0).select("pick_id", "shop_id", "product_id", "picked_at",
                                                       "available")


def build_baskets(picks: DataFrame, decoded_state: DataFrame, cap: int = BASKET_CAP) -> DataFrame:
    """Purchase baskets from demand: out-of-stock picks dropped, units capped.

    A pick is kept when its shop and wanted units are known and stock is
    available; it gives `least(wanted, available, cap)` units.  A product
    picked twice keeps its last kept pick.  Columns `basket_id, shop_id`
    (smallest shop of its picks), `products` (empty when nothing is kept),
    `picked_at` (latest pick).
    """
    seen = with_available(picks, decoded_state)
    kept = F.col("shop_id").isNotNull() & F.col("wanted").isNotNull() & (F.col("available") > 0)
    units = F.least(F.col("wanted").cast("bigint"), F.col("available"), F.lit(cap).cast("bigint")).cast("int")
    per_product = seen.groupBy("basket_id", "product_id").agg(
        F.min("shop_id").alias("shop_id"), F.max("picked_at").alias("picked_at"),
        F.max_by(F.when(kept, units), F.when(kept, F.col("pick_order"))).alias("units"))
    entry = F.when(F.col("units").isNotNull(), F.struct("product_id", "units"))
    return per_product.groupBy("basket_id").agg(
        F.min("shop_id").alias("shop_id"),
        F.map_from_entries(F.collect_list(entry)).alias("products"),
        F.max("picked_at").alias("picked_at"))


def _next_after_cooldown(stockouts: DataFrame, seeds: DataFrame | None, cooldown_us: int,
                         bucket_ms: int) -> tuple[DataFrame, DataFrame]:
    """Pointer from each stock-out (and each seed) to the first stock-out past its cooldown."""
    keys = ["shop_id", "product_id"]
    targets = stockouts.select(*keys, F.unix_micros("picked_at").alias("_t"), F.lit(0).alias("_kind"),
                               F.col("pick_id").alias("_order"), F.col("pick_id").alias("_target"),
                               F.col("pick_id").alias("_from"), F.lit(False).alias("_seed"))
    probes = stockouts.select(*keys, (F.unix_micros("picked_at") + F.lit(cooldown_us)).alias("_t"),
                              F.lit(1).alias("_kind"), F.col("pick_id").alias("_order"),
                              F.lit(None).cast("bigint").alias("_target"),
                              F.col("pick_id").alias("_from"), F.lit(False).alias("_seed"))
    rows = targets.unionByName(probes)
    if seeds is not None:
        seed_probes = seeds.select(*keys, (F.unix_micros("last_restock_at") + F.lit(cooldown_us)).alias("_t"),
                                   F.lit(1).alias("_kind"), F.lit(-1).cast("bigint").alias("_order"),
                                   F.lit(None).cast("bigint").alias("_target"),
                                   F.lit(None).cast("bigint").alias("_from"), F.lit(True).alias("_seed"))
        rows = rows.unionByName(seed_probes)
    rows = rows.withColumn("_block", F.floor(F.col("_t") / F.lit(bucket_ms * 1000)))
    # Scanning backwards, a probe sees the nearest stock-out strictly after its time:
    # at equal times probes come after stock-outs in ascending order.
    scanned = block_scan(rows, keys, "_block", ["_t", "_kind", "_order"], "_target", "_next",
                         kind="last", descending=True)
    probes_out = scanned.where(F.col("_kind") == 1)
    pointers = probes_out.where(~F.col("_seed")).select(F.col("_from").alias("id"), F.col("_next").alias("j"))
    seeded_roots = probes_out.where(F.col("_seed")).select(*keys, F.col("_next").alias("id"))
    return pointers, seeded_roots


def restock_with_cooldown(stockouts: DataFrame, cooldown_ms: int = COOLDOWN_MS, units: int = RESTOCK_UNITS,
                          seeds: DataFrame | None = None, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Restocks from stock-outs, at most one per key within any cooldown from the last restock.

    `stockouts` has `shop_id, product_id, pick_id, picked_at`.  `seeds`
    (optional `shop_id, product_id, last_restock_at`) gives keys restocked
    before these stock-outs.  Returns `shop_id, product_id, pick_id,
    restock_at, amount`.
    """
    keys = ["shop_id", "product_id"]
    work_dir(stockouts.sparkSession)  # checkpoints below need the shared folder
    # Stock-outs are computed once; every table below derives from this copy.
    s = stockouts.select(*keys, "pick_id", "picked_at").checkpoint()
    pointers, seeded_roots = _next_after_cooldown(s, seeds, cooldown_ms * 1000, bucket_ms)
    first = s.groupBy(*keys).agg(F.min_by("pick_id", F.struct("picked_at", "pick_id")).alias("id"))
    if seeds is not None:
        first = first.join(seeds.select(*keys), keys, "left_anti").unionByName(
            seeded_roots.where(F.col("id").isNotNull()))
    # chain: restocks at distance < 2^k from a root; jump: pointers 2^k steps long.
    chain = first.select("id").checkpoint()
    jump = pointers.where(F.col("j").isNotNull()).checkpoint()
    while True:
        reached = chain.join(jump, "id").select(F.col("j").alias("id")).checkpoint()
        if reached.isEmpty():
            break
        chain = chain.unionByName(reached)
        a, b = jump.alias("a"), jump.alias("b")
        jump = (a.join(b, F.col("a.j") == F.col("b.id"))
                .select(F.col("a.id").alias("id"), F.col("b.j").alias("j")).checkpoint())
    return (s.join(chain.withColumnRenamed("id", "pick_id"), "pick_id")
            .select(*keys, "pick_id", F.col("picked_at").alias("restock_at"),
                    F.lit(units).cast("int").alias("amount")))
