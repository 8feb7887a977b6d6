"""Profit per product, per window, and as a running changelog.

Units are always summed before pricing, so a price applies to every unit of
the group it prices (never line by line).  Profit is exact:
`(selling_price - buying_price) * units` with four-decimal prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.catalog import profit_amount, with_current_version, with_version_at
from shelfstream.operators.purchases import (RUNNING_BUCKET_MS, WINDOW_MS, running_units,
                                             running_units_in_window, with_window)


def _priced(df: DataFrame, units: str = "amount_sold") -> DataFrame:
    return df.withColumn("profit", profit_amount(F.col("selling_price"), F.col("buying_price"),
                                                 F.col(units)))


def profit_by_product(lines: DataFrame, current: DataFrame) -> DataFrame:
    """`product_id, product_name, amount_sold, profit` at current prices; no row outside the catalog."""
    units = lines.groupBy("product_id").agg(F.sum("amount").cast("bigint").alias("amount_sold"))
    priced = _priced(with_current_version(units, current, "inner"))
    return priced.select("product_id", "product_name", "amount_sold", "profit")


def unknown_product_units(lines: DataFrame, current: DataFrame) -> DataFrame:
    """`product_id, lines, amount_sold` for ids without a current catalog version."""
    units = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                            F.sum("amount").cast("bigint").alias("amount_sold"))
    ids = current.select("product_id")
    return units.join(ids, "product_id", "left_anti")


def profit_by_window(lines: DataFrame, current: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Units and profit per product and window at current prices, late lines included."""
    units = (with_window(lines, size_ms)
             .groupBy("product_id", "window_start", "window_end")
             .agg(F.sum("amount").cast("bigint").alias("amount_sold")))
    priced = _priced(with_current_version(units, current, "inner"))
    return priced.select("product_id", "product_name", "window_start", "window_end",
                         "amount_sold", "profit")


def profit_as_of_last_sale(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """All units of a product priced at the version in force at its latest sale.

    Columns `product_id, product_name, amount_sold, profit`; products with no
    version at that moment (including unknown ids) have no row.
    """
    units = lines.groupBy("product_id").agg(F.sum("amount").cast("bigint").alias("amount_sold"),
                                            F.max("ts").alias("last_sale"))
    priced = _priced(with_version_at(units, versions, "last_sale", "inner"))
    return priced.select("product_id", "product_name", "amount_sold", "profit")


def history_id(product_id, time_from, time_to):
    """History row id: product id, window start and end (epoch ms) joined by '-'."""
    return F.concat_ws("-", product_id, time_from.cast("string"), time_to.cast("string"))


def profit_history(classified: DataFrame, versions: DataFrame) -> DataFrame:
    """Windowed profit history from classified lines, late lines dropped.

    Per product and window, counted units are priced at the version in force
    at the window's latest counted line.  Columns `id, product_id,
    product_name, amount_sold, profit, time_from, time_to`.
    """
    windows = (classified.where(~F.col("is_late"))
               .groupBy("product_id", "time_from", "time_to")
               .agg(F.sum("amount").cast("bigint").alias("amount_sold"),
                    F.max("ts").alias("last_line")))
    priced = _priced(with_version_at(windows, versions, "last_line", "inner"))
    return priced.select(history_id(F.col("product_id"), F.col("time_from"), F.col("time_to")).alias("id"),
                         "product_id", "product_name", "amount_sold", "profit", "time_from", "time_to")


def running_profit(lines: DataFrame, versions: DataFrame, bucket_ms: int = RUNNING_BUCKET_MS) -> DataFrame:
    """The all-time profit changelog: units so far and their profit at the version then in force.

    Columns `source_partition, source_offset, product_id, ts, amount_sold,
    product_name, profit` (name and profit null without a version).
    """
    running = running_units(lines, bucket_ms)
    priced = _priced(with_version_at(running, versions, "ts", "left"))
    return priced.select("source_partition", "source_offset", "product_id", "ts", "amount_sold",
                         "product_name", "profit")


def profit_history_changelog(classified: DataFrame, versions: DataFrame) -> DataFrame:
    """The window updates a line-at-a-time history stream publishes, in event-time order.

    Every counted (not late) line updates its window: the update carries the
    window's units so far and their profit at the version in force at that
    line.  A line with no version then publishes a deletion (null name and
    profit).  The last update of each id is the window's final value, equal to
    `profit_history`.  Columns `id, product_id, product_name, amount_sold,
    profit, time_from, time_to, update_ts, source_partition, source_offset,
    is_final`.
    """
    counted = classified.where(~F.col("is_late"))
    running = running_units_in_window(counted.drop("window_start", "window_end"))
    priced = _priced(with_version_at(running, versions, "ts", "left"))
    last = F.max(F.struct("ts", "source_partition", "source_offset")).over(
        Window.partitionBy("product_id", "time_from"))
    return priced.select(
        history_id(F.col("product_id"), F.col("time_from"), F.col("time_to")).alias("id"),
        "product_id", "product_name", "amount_sold", "profit", "time_from", "time_to",
        F.col("ts").alias("update_ts"), "source_partition", "source_offset",
        (F.struct("ts", "source_partition", "source_offset") == last).alias("is_final"))
