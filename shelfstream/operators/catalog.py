"""The product catalog: current versions, versions in force at a time, and validity intervals.

The catalog arrives as a compacted changelog keyed by product id.  A valid
record sets a product's name and prices, a null value deletes the product, and
invalid records are skipped (they never replace a version).

Joins with catalog tables are left to Spark's size-based join selection: a
side is broadcast only while its estimated size, and under adaptive execution
its measured shuffle size, stays below the broadcast threshold
(`spark.sql.autoBroadcastJoinThreshold`, `spark.sql.adaptive.autoBroadcastJoinThreshold`);
beyond it the join runs as a shuffle join, where skewed partitions are split.
The catalog does not grow with sales, so in practice it is broadcast and the
large side is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions import json as J
from shelfstream.functions.time import utc_instant

VERSION_COLS = ["product_name", "buying_price", "selling_price"]


def catalog_changes(decoded: DataFrame) -> DataFrame:
    """Valid records and deletions: `product_id, ts, partition, offset, is_deletion, name, prices`."""
    return decoded.where(F.col("valid")).select(
        "product_id", "ts", "partition", "offset", "is_deletion", *VERSION_COLS)


def _winner(changes: DataFrame, order: Column, time_alias: str) -> DataFrame:
    rec = F.struct("is_deletion", *VERSION_COLS, F.col("ts").alias(time_alias))
    return (changes.groupBy("product_id").agg(F.max_by(rec, order).alias("r"))
            .where(~F.col("r.is_deletion"))
            .select("product_id", *[F.col(f"r.{c}").alias(c) for c in VERSION_COLS],
                    F.col(f"r.{time_alias}").alias(time_alias)))


def latest_catalog(decoded: DataFrame) -> DataFrame:
    """Current version per product: the greatest-offset valid record or deletion wins.

    Columns `product_id, product_name, buying_price, selling_price, updated_at`;
    deleted products are absent.
    """
    return _winner(catalog_changes(decoded), F.struct("offset", "partition"), "updated_at")


def catalog_as_of(decoded: DataFrame, at) -> DataFrame:
    """Version per product in force at `at`: greatest (timestamp, offset) at or before it.

    Columns `product_id, product_name, buying_price, selling_price, valid_from`.
    """
    changes = catalog_changes(decoded).where(F.col("ts") <= utc_instant(at))
    return _winner(changes, F.struct("ts", "offset", "partition"), "valid_from")


def price_versions(decoded: DataFrame) -> DataFrame:
    """Validity intervals of each product's name and prices.

    Records are taken in (timestamp, offset) order.  A valid record starts a
    version unless it repeats the version in force; a deletion ends it.  Rows
    `product_id, product_name, buying_price, selling_price, valid_from,
    valid_to` (null while still in force); empty intervals are dropped.
    """
    w = Window.partitionBy("product_id").orderBy("ts", "offset", "partition")
    state = F.when(~F.col("is_deletion"), F.struct(*VERSION_COLS))
    changes = catalog_changes(decoded).withColumn("_state", state)
    changes = changes.withColumn("_prev", F.lag("_state").over(w))
    points = changes.where(~F.col("_state").eqNullSafe(F.col("_prev")))
    points = points.withColumn("valid_to", F.lead("ts").over(w))
    return (points.where(F.col("_state").isNotNull())
            .where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("ts")))
            .select("product_id", *VERSION_COLS, F.col("ts").alias("valid_from"), "valid_to"))


def with_version_at(df: DataFrame, versions: DataFrame, time_col: str, how: str = "left") -> DataFrame:
    """Attach the catalog version in force at `df[time_col]` for `df.product_id`.

    Adds `product_name, buying_price, selling_price` (null without a version
    for `how="left"`; the row is dropped for `how="inner"`).
    """
    v = versions.select(F.col("product_id").alias("_v_product_id"), *VERSION_COLS,
                        F.col("valid_from").alias("_v_from"), F.col("valid_to").alias("_v_to"))
    t = F.col(time_col)
    cond = ((F.col("product_id") == F.col("_v_product_id")) & (F.col("_v_from") <= t)
            & (F.col("_v_to").isNull() | (t < F.col("_v_to"))))
    return df.join(v, cond, how).drop("_v_product_id", "_v_from", "_v_to")


def with_current_version(df: DataFrame, current: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the current name and prices of `df.product_id`."""
    c = current.select("product_id", *VERSION_COLS)
    return df.join(c, "product_id", how)


def publish_records(current: DataFrame) -> DataFrame:
    """Current catalog as topic records: `key` = product id, `value` = JSON product.

    The value holds exactly `id, name, buyingPrice, sellingPrice`, prices as
    JSON numbers with four decimals, so decoding it back rejects nothing.
    """
    value = J.to_json_record(F.col("product_id").alias("id"), F.col("product_name").alias("name"),
                             F.col("buying_price").alias("buyingPrice"),
                             F.col("selling_price").alias("sellingPrice"))
    return current.select(F.col("product_id").alias("key"), value.alias("value"))


def profit_amount(selling: Column, buying: Column, units: Column) -> Column:
    """Exact margin times units: decimal(14,4) prices and 64-bit units give decimal(36,4)."""
    return ((selling - buying) * units.cast("decimal(20,0)")).cast("decimal(36,4)")
