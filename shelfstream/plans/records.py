"""Jobs over raw topic records: strict decoding, quarantine counts, catalog publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import catalog as C
from shelfstream.operators import decode as D
from shelfstream.plans import inputs as I
from shelfstream.session import run_dir
from shelfstream.sources import topics as T


def decode_purchase_records(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Typed baskets with `valid` and the first failing `reason` per record."""
    return I.purchases(spark, data_dir, mode)


def decode_stock_event_records(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Typed stock movements with `valid` and `reason`."""
    return I.stock_events(spark, data_dir, mode)


def decode_catalog_records(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Typed product versions and deletions with `valid` and `reason`."""
    return I.catalog(spark, data_dir, mode)


def decode_history_records(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Typed profit-history updates with `valid` and `reason`."""
    return I.history(spark, data_dir, mode)


def decode_stock_state_records(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Typed per-shop stock maps and tombstones with `valid` and `reason`."""
    return I.stock_state(spark, data_dir, mode)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic table and reason."""
    decoded = {name: fn(T.read_topic(spark, data_dir, name)) for name, fn in D.DECODERS.items()}
    return D.quarantine_counts(decoded)


def latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every product."""
    return I.current_catalog(spark, data_dir)


def catalog_as_of(spark: SparkSession, data_dir: str, at: str = "2024-03-07 12:00:00") -> DataFrame:
    """Version of every product in force at `at` (a UTC timestamp)."""
    return C.catalog_as_of(I.catalog(spark, data_dir), at)


def catalog_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each product's name and prices."""
    return I.price_versions(spark, data_dir)


def publish_catalog(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish the current catalog to the products topic and return the published records.

    Records are `key` (product id) and `value` (JSON product).  Without
    `topic_path` the topic is a new folder under the work folder.
    """
    path = topic_path or f"{run_dir(spark, 'products_topic')}/catalog_records.parquet"
    T.write_topic(C.publish_records(I.current_catalog(spark, data_dir)), path)
    published = spark.read.schema(T.ENVELOPE_DDL).parquet(path)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
