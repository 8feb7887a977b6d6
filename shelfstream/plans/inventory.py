"""Jobs over stock movements, published stock maps and demand picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import demand as Dm
from shelfstream.operators import stock as S
from shelfstream.plans import inputs as I
from shelfstream.sources import topics as T

EXAMPLE_AT = "2024-03-07 12:00:00"


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.union_stock_events(I.stock_events(spark, data_dir), I.lines(spark, data_dir))


def union_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removals from baskets merged with the restock and adjustment topic."""
    return movements(spark, data_dir)


def stock_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per shop and product from all movements."""
    return S.stock_by_shop(movements(spark, data_dir))


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of a shop's product after each movement."""
    return S.running_stock(movements(spark, data_dir))


def generate_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One removal per basket entry, keyed by the purchase's shop."""
    out = S.removals(I.lines(spark, data_dir))
    return out.select("source_partition", "source_offset", "shop_id", "event_type", "product_id",
                      "amount", "ts")


def stock_state_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's whole map of levels from all movements."""
    return S.stock_maps(S.stock_by_shop(movements(spark, data_dir)))


def replay_stock_state_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current map of every shop from the stock-state changelog."""
    return S.current_maps(I.stock_state(spark, data_dir)).select("shop_id", "product_state")


def stock_state_as_of(spark: SparkSession, data_dir: str, at: str = EXAMPLE_AT) -> DataFrame:
    """Every shop's published map as it stood at `at` (a UTC timestamp)."""
    return S.maps_as_of(I.stock_state(spark, data_dir), at)


def lookup_shop_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current map of every listed shop, null without one."""
    maps = S.current_maps(I.stock_state(spark, data_dir))
    return S.lookup_shop_stock(T.read_shops(spark, data_dir), maps)


def lookup_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final units of the picked product in the picking shop, for every pick."""
    maps = S.current_maps(I.stock_state(spark, data_dir))
    return S.lookup_product_stock(T.read_picks(spark, data_dir), maps)


def reconcile_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop and product pairs where published and recomputed stock disagree."""
    maps = S.current_maps(I.stock_state(spark, data_dir))
    return S.reconcile(maps, S.stock_by_shop(movements(spark, data_dir)))


def detect_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks whose product is missing, zero or negative in the shop's map at pick time."""
    return Dm.detect_stockouts(T.read_picks(spark, data_dir), I.stock_state(spark, data_dir))


def restock_with_cooldown(spark: SparkSession, data_dir: str, cooldown_ms: int = Dm.COOLDOWN_MS,
                          units: int = Dm.RESTOCK_UNITS) -> DataFrame:
    """Cooldown-limited restocks from the stock-outs."""
    stockouts = Dm.detect_stockouts(T.read_picks(spark, data_dir), I.stock_state(spark, data_dir))
    return Dm.restock_with_cooldown(stockouts, cooldown_ms, units)


def build_baskets(spark: SparkSession, data_dir: str, cap: int = Dm.BASKET_CAP) -> DataFrame:
    """Purchase baskets from demand picks, capped by stock and by `cap` units."""
    return Dm.build_baskets(T.read_picks(spark, data_dir), I.stock_state(spark, data_dir), cap)


def restock_events(restocks: DataFrame) -> DataFrame:
    """Restocks in stock-event record form."""
    return restocks.select("pick_id", "shop_id", F.lit(S.ADDED).alias("event_type"), "product_id",
                           "amount", F.col("restock_at").alias("ts"))
