"""Jobs over basket lines: units, windows, lateness and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators import profit as R
from shelfstream.operators import purchases as P
from shelfstream.plans import inputs as I


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of every valid basket."""
    return I.lines(spark, data_dir)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units per product id, catalog or not."""
    return P.units_by_product(I.lines(spark, data_dir))


def units_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product per 5-second window, every line counted."""
    return P.units_by_window(I.lines(spark, data_dir))


def units_by_shop_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and baskets per shop and product (keyed baskets only)."""
    return P.units_by_shop_product(I.lines(spark, data_dir))


def running_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running all-time units of a product after each line."""
    out = P.running_units(I.lines(spark, data_dir))
    return out.select("source_partition", "source_offset", "product_id", "ts", "amount", "amount_sold")


def running_units_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units of a product within its 5-second window after each line."""
    out = P.running_units_in_window(I.lines(spark, data_dir))
    return out.select("source_partition", "source_offset", "product_id", "ts", "window_start", "amount",
                      "amount_sold")


def classify_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its window end, stream time and whether history drops it."""
    out = P.classify_late_lines(I.purchases(spark, data_dir))
    return out.select("source_partition", "source_offset", "product_id", "ts", "window_end",
                      "stream_time", "is_late")


def lateness_loss_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold versus units reaching the windowed history, per product."""
    return P.lateness_loss(P.classify_late_lines(I.purchases(spark, data_dir)))


def profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and profit at current catalog prices."""
    return R.profit_by_product(I.lines(spark, data_dir), I.current_catalog(spark, data_dir))


def frequently_bought_together(spark: SparkSession, data_dir: str, best: int = 10) -> DataFrame:
    """For each product, the products most often found in the same basket."""
    return P.bought_together(I.purchases(spark, data_dir), best)


def unknown_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of product ids with no current catalog version."""
    return R.unknown_product_units(I.lines(spark, data_dir), I.current_catalog(spark, data_dir))


def profit_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and profit per product per window at current prices, late lines counted."""
    return R.profit_by_window(I.lines(spark, data_dir), I.current_catalog(spark, data_dir))


def profit_as_of_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units priced at the version in force at each product's latest sale."""
    return R.profit_as_of_last_sale(I.lines(spark, data_dir), I.price_versions(spark, data_dir))


def running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time profit changelog, one row per line."""
    return R.running_profit(I.lines(spark, data_dir), I.price_versions(spark, data_dir))


def rebuild_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the windowed profit history with late lines dropped."""
    classified = P.classify_late_lines(I.purchases(spark, data_dir))
    return R.profit_history(classified, I.price_versions(spark, data_dir))


def profit_history_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window update a line-at-a-time history stream publishes; the last per id is final."""
    classified = P.classify_late_lines(I.purchases(spark, data_dir))
    return R.profit_history_changelog(classified, I.price_versions(spark, data_dir))
