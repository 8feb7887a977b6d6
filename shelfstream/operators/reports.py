"""Reports over the current catalog: every product listed, zero where there is no data.

Catalog order is the product id order; `position` is the 1-based rank.
The catalog is fixed-size (it does not grow with sales), so ranking it in one
ordered window is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.history import in_range


def catalog_positions(current: DataFrame) -> DataFrame:
    """`position, product_id, product_name` for the current catalog."""
    w = Window.orderBy("product_id")
    return current.select(F.row_number().over(w).cast("int").alias("position"),
                          "product_id", "product_name")


def _zero_filled(current: DataFrame, values: DataFrame, value_col: str, zero) -> DataFrame:
    listed = catalog_positions(current)
    joined = listed.join(values, "product_id", "left")
    return joined.select("position", "product_id", "product_name",
                         F.coalesce(F.col(value_col), zero).alias(value_col))


def profit_report(current: DataFrame, profit_rows: DataFrame) -> DataFrame:
    """`position, product_id, product_name, profit` with the stored all-time profit, else 0."""
    values = profit_rows.select("product_id", "profit")
    return _zero_filled(current, values, "profit", F.lit(0).cast("decimal(36,4)"))


def profit_range_report(current: DataFrame, stored: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Profit over stored windows wholly inside the range, for every current product."""
    sums = (stored.where(in_range(from_ms, to_ms)).groupBy("product_id")
            .agg(F.sum("profit").alias("profit")))
    out = _zero_filled(current, sums, "profit", F.lit(0))
    return out.withColumn("profit", F.col("profit").cast("decimal(36,4)"))


def retail_overview(current: DataFrame, profit_rows: DataFrame, stored: DataFrame, levels: DataFrame) -> DataFrame:
    """All-time profit, profit of the stored windows and stock by shop of every current product.

    Columns `position, product_id, product_name, profit, history_profit, stock`.
    """
    history = stored.groupBy("product_id").agg(F.sum("profit").cast("decimal(38,4)").alias("history_profit"))
    entries = F.array_sort(F.collect_list(F.struct("shop_id", "stock")))
    stock = levels.groupBy("product_id").agg(F.map_from_entries(entries).alias("stock"))
    rows = profit_report(current, profit_rows).join(history, "product_id", "left").join(stock, "product_id", "left")
    return rows.select("position", "product_id", "product_name", "profit",
                       F.coalesce("history_profit", F.lit(0).cast("decimal(38,4)")).alias("history_profit"),
                       F.coalesce("stock", F.create_map().cast("map<string,bigint>")).alias("stock"))


def shop_stock_report(current: DataFrame, current_maps: DataFrame, shop_id: str) -> DataFrame:
    """`position, product_id, product_name, stock` for one shop, 0 where it has no level.

    The shop's map is picked first, so only its entries are exploded.
    """
    entries = (current_maps.where(F.col("shop_id") == F.lit(shop_id))
               .select(F.explode("product_state").alias("product_id", "stock")))
    out = _zero_filled(current, entries, "stock", F.lit(0))
    return out.withColumn("stock", F.col("stock").cast("bigint"))


def report_series(report: DataFrame, value_col: str) -> DataFrame:
    """Aligned `labels` and `values` arrays in catalog order, for charting a report."""
    entries = F.sort_array(F.collect_list(F.struct("position", "product_name", value_col)))
    return (report.agg(entries.alias("e"))
            .select(F.col("e.product_name").alias("labels"), F.col(f"e.{value_col}").alias("values")))
