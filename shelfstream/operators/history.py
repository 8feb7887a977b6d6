"""The stored profit history: window rows kept by id, range filters and roll-ups.

The history topic carries repeated updates of each window, each with the
window's full totals; the latest valid update per id is the stored row.
Stored values are taken as given, never recomputed or repriced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_COLS = ["id", "product_id", "product_name", "amount_sold", "profit", "time_from", "time_to"]

DAY_MS = 86_400_000
FIRST_DAY, LAST_DAY = -719_162, 2_932_896  # 0001-01-01 and 9999-12-31, in days since 1970
DEFAULT_BEFORE_MS = 5_000
DEFAULT_AFTER_MS = 10_000


def stored_history(decoded: DataFrame) -> DataFrame:
    """Latest valid update per id (greatest offset): the relational history table's rows."""
    rec = F.struct(*[c for c in HISTORY_COLS if c != "id"])
    return (decoded.where(F.col("valid"))
            .groupBy("id").agg(F.max_by(rec, F.struct("offset", "partition")).alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in HISTORY_COLS if c != "id"])
            .withColumn("amount_sold", F.col("amount_sold").cast("bigint")))


def in_range(from_ms, to_ms) -> Column:
    """Windows wholly inside `[from_ms, to_ms]` (both inclusive); windows crossing a bound are out."""
    return (F.col("time_from") >= F.lit(from_ms)) & (F.col("time_to") <= F.lit(to_ms))


def history_in_range(stored: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    return stored.where(in_range(from_ms, to_ms)).select(*HISTORY_COLS)


def profit_in_range(stored: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """`product_id, windows, amount_sold, profit` summed over stored windows inside the range."""
    return (stored.where(in_range(from_ms, to_ms)).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("amount_sold").cast("bigint").alias("amount_sold"),
                 F.sum("profit").cast("decimal(38,4)").alias("profit")))


def profit_by_day(stored: DataFrame) -> DataFrame:
    """`product_id, day, windows, amount_sold, profit` per UTC day of each window's start.

    Windows outside the years 1 to 9999 share a null day.
    """
    number = F.floor(F.col("time_from") / F.lit(DAY_MS))
    day = F.when(number.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(number.try_cast("int")))
    return (stored.withColumn("day", day).groupBy("product_id", "day")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("amount_sold").cast("bigint").alias("amount_sold"),
                 F.sum("profit").cast("decimal(38,4)").alias("profit")))


def default_report_range(from_ms: int | None, to_ms: int | None, now_ms: int) -> tuple[int, int]:
    """Missing bounds of a report range: 5 s before and 10 s after `now_ms`."""
    return (now_ms - DEFAULT_BEFORE_MS if from_ms is None else from_ms,
            now_ms + DEFAULT_AFTER_MS if to_ms is None else to_ms)
