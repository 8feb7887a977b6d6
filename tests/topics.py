"""Building small topic dumps in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC, a multiple of 5,000 ms


def topic(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (key, value, partition, offset, epoch ms) as a topic dump with the envelope schema."""
    df = spark.createDataFrame(rows, "k STRING, v STRING, partition INT, offset BIGINT, ms BIGINT")
    return df.select(F.col("k").cast("binary").alias("key"), F.col("v").cast("binary").alias("value"),
                     "partition", "offset", F.timestamp_millis("ms").alias("timestamp"))
