"""Jobs over the stored history table and the catalog-ordered reports.

History reports read the relational history table that the export job keeps
(`streaming.jobs.export_profit_history`), partitioned by the day of each
window's start, so a range report reads only the days of its range.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import history as H
from shelfstream.operators import reports as Rep
from shelfstream.operators import stock as S
from shelfstream.plans import inputs as I
from shelfstream.session import run_dir
from shelfstream.streaming import jobs as J
from shelfstream.streaming.sinks import KeyedTable, utc_day

# Example range used when a job is run without one: two days of the sample week.
EXAMPLE_FROM_MS = 1_709_683_200_000  # 2024-03-06 00:00:00 UTC
EXAMPLE_TO_MS = 1_709_856_000_000    # 2024-03-08 00:00:00 UTC
EXAMPLE_SHOP = "001"


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid update per id, computed from the history topic in one batch."""
    return H.stored_history(I.history(spark, data_dir))


def history_table(spark: SparkSession, data_dir: str, history_root: str | None = None) -> KeyedTable:
    """The relational history table kept by the export job.

    With `history_root`, the table an export job already keeps there is
    read; without one, the export job copies the history topic of `data_dir`
    into a new folder first.
    """
    if history_root is not None:
        return J.stored_history_table(history_root)
    return J.export_profit_history(spark, data_dir, J.StreamSettings(root=run_dir(spark, "history_table")))


def _stored_in_range(spark: SparkSession, table: KeyedTable, from_ms: int, to_ms: int) -> DataFrame:
    # All rows of an id share its window, so the range filter can run at the scan:
    # day folders outside the range are skipped and the time bounds are pushed to Parquet.
    days = (F.col("day") >= utc_day(F.lit(from_ms))) & (F.col("day") <= utc_day(F.lit(to_ms)))
    return table.latest(spark, where=days & H.in_range(from_ms, to_ms)).select(*H.HISTORY_COLS)


def history_in_range(spark: SparkSession, data_dir: str, from_ms: int = EXAMPLE_FROM_MS,
                     to_ms: int = EXAMPLE_TO_MS, history_root: str | None = None) -> DataFrame:
    """Stored windows wholly inside `[from_ms, to_ms]`, read from the history table."""
    return _stored_in_range(spark, history_table(spark, data_dir, history_root), from_ms, to_ms)


def profit_in_range(spark: SparkSession, data_dir: str, from_ms: int = EXAMPLE_FROM_MS,
                    to_ms: int = EXAMPLE_TO_MS, history_root: str | None = None) -> DataFrame:
    """Units and profit per product over stored windows inside the range."""
    rows = _stored_in_range(spark, history_table(spark, data_dir, history_root), from_ms, to_ms)
    return H.profit_in_range(rows, from_ms, to_ms)


def profit_by_day(spark: SparkSession, data_dir: str, history_root: str | None = None) -> DataFrame:
    """Daily units and profit per product from the stored history table."""
    rows = history_table(spark, data_dir, history_root).latest(spark).select(*H.HISTORY_COLS)
    return H.profit_by_day(rows)


def profit_range_report(spark: SparkSession, data_dir: str, from_ms: int | None = None,
                        to_ms: int | None = None, now_ms: int | None = None,
                        history_root: str | None = None) -> DataFrame:
    """Profit of every current product over a range.

    An omitted bound is 5 s before or 10 s after `now_ms` (the current time if omitted too).
    """
    now = int(time.time() * 1000) if now_ms is None else now_ms
    lo, hi = H.default_report_range(from_ms, to_ms, now)
    rows = _stored_in_range(spark, history_table(spark, data_dir, history_root), lo, hi)
    return Rep.profit_range_report(I.current_catalog(spark, data_dir), rows, lo, hi)


def example_profit_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range report over the two days of the example range."""
    return profit_range_report(spark, data_dir, EXAMPLE_FROM_MS, EXAMPLE_TO_MS)


def profit_report(spark: SparkSession, data_dir: str, profit_root: str | None = None) -> DataFrame:
    """All-time profit of every current product in catalog order, from the stored profit table.

    With `profit_root`, the table a profit job already keeps there is read;
    without one, the profit job runs over `data_dir` into a new folder first.
    """
    if profit_root is None:
        table = J.maintain_profit_table(spark, data_dir, J.StreamSettings(root=run_dir(spark, "profit_table")))
    else:
        table = J.profit_table(profit_root)
    return Rep.profit_report(I.current_catalog(spark, data_dir), table.latest(spark))


def shop_stock_report(spark: SparkSession, data_dir: str, shop_id: str = EXAMPLE_SHOP) -> DataFrame:
    """One shop's current stock of every current product in catalog order."""
    maps = S.current_maps(I.stock_state(spark, data_dir))
    return Rep.shop_stock_report(I.current_catalog(spark, data_dir), maps, shop_id)


def profit_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profit report as aligned `labels` (names) and `values` (profit) arrays in catalog order.

    This is the shape a chart reads.  It is one row built from the catalog-sized
    report, so it is bounded by the catalog, not by sales.
    """
    return Rep.report_series(profit_report(spark, data_dir), "profit")


def shop_stock_report_series(spark: SparkSession, data_dir: str, shop_id: str = EXAMPLE_SHOP) -> DataFrame:
    """One shop's stock report as aligned `labels` (names) and `values` (stock) arrays in catalog order."""
    return Rep.report_series(shop_stock_report(spark, data_dir, shop_id), "stock")
