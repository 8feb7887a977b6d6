"""Decoded inputs shared by the batch jobs, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators import catalog as C
from shelfstream.operators import decode as D
from shelfstream.operators import purchases as P
from shelfstream.sources import topics as T


def purchases(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    return D.decode_purchases(T.read_topic(spark, data_dir, T.PURCHASES), mode)


def stock_events(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    return D.decode_stock_events(T.read_topic(spark, data_dir, T.STOCK_EVENTS), mode)


def catalog(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    return D.decode_catalog(T.read_topic(spark, data_dir, T.CATALOG), mode)


def history(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    return D.decode_history(T.read_topic(spark, data_dir, T.HISTORY), mode)


def stock_state(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    return D.decode_stock_state(T.read_topic(spark, data_dir, T.STOCK_STATE), mode)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.purchase_lines(purchases(spark, data_dir))


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_catalog(catalog(spark, data_dir))


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.price_versions(catalog(spark, data_dir))
