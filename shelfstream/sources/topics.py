"""Reading topic dumps and demand tables.

A topic table holds one record per row in a Kafka-style envelope:
`key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP`.
Arrival order is `(partition, offset)`; `timestamp` is the producer's event
time.  A re-exported segment can repeat a record at the same partition and
offset; such rows are copies and count once.  A record re-sent by a producer
gets a new offset and counts again.

Batch jobs read `{data_dir}/{name}.parquet`; streaming jobs read the same
path as a file stream.  In a deployment with a broker, `kafka_stream` reads
the same envelope from Kafka.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

ENVELOPE_DDL = "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

PURCHASES = "purchase_records"
STOCK_EVENTS = "stock_event_records"
CATALOG = "catalog_records"
STOCK_STATE = "stock_state_records"
HISTORY = "profit_history_records"
PICKS = "basket_picks"
SHOPS = "shops"

PICKS_DDL = ("pick_id BIGINT, basket_id BIGINT, pick_order INT, shop_id STRING, "
             "product_id STRING, wanted INT, picked_at TIMESTAMP")
SHOPS_DDL = "shop_id STRING, street_address STRING, city STRING"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A topic dump, or a topic that jobs publish, as a batch DataFrame with the envelope schema."""
    return spark.read.schema(ENVELOPE_DDL).option("recursiveFileLookup", True).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """No rows, known as such when a query is planned, so that joins with it cost nothing."""
    fields = StructType.fromDDL(ddl).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).limit(0)


def read_if_present(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A Parquet table, empty while its folder does not exist."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, ddl)


def read_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PICKS_DDL).parquet(table_path(data_dir, PICKS))


def read_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SHOPS_DDL).parquet(table_path(data_dir, SHOPS))


def _file_stream(spark: SparkSession, data_dir: str, name: str, ddl: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A single-file table: stream its folder, keeping only that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", True).parquet(path)


def stream_topic(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic dump as a streaming DataFrame with the envelope schema."""
    return _file_stream(spark, data_dir, name, ENVELOPE_DDL, max_files_per_trigger)


def stream_picks(spark: SparkSession, data_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return _file_stream(spark, data_dir, PICKS, PICKS_DDL, max_files_per_trigger)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """The same envelope read from a Kafka topic (needs the Kafka connector)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select("key", "value", "partition", "offset", "timestamp"))


def write_topic(records: DataFrame, path: str, partitions: int = 12, timestamp=None) -> None:
    """Append `key, value` string records to a file-backed topic in the envelope.

    A record's partition follows from its key (a hash modulo `partitions`);
    offsets continue after the highest offset already in each partition, in
    key order.  Meant for catalog-sized publications: offsets are numbered
    with one window per topic partition.
    """
    spark = records.sparkSession
    ends = (read_if_present(spark, path, ENVELOPE_DDL).groupBy("partition")
            .agg((F.max("offset") + 1).alias("_next")))
    keyed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("partition").orderBy("key")) - 1)
    out = (numbered.join(F.broadcast(ends), "partition", "left")
           .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                   "partition", (F.coalesce("_next", F.lit(0)) + F.col("_n")).cast("bigint").alias("offset"),
                   (F.current_timestamp() if timestamp is None else F.lit(timestamp).cast("timestamp"))
                   .alias("timestamp")))
    out.write.mode("append").parquet(path)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): copies from re-exported segments count once.

    Rows sharing a partition and offset are copies, equal in every column, so a
    plain `distinct` removes them; unlike keeping the first of each group it
    runs as a code-generated hash aggregate with a map-side combine.
    """
    return records.select("key", "value", "partition", "offset", "timestamp").distinct()
