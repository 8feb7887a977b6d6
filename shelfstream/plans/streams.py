"""Runs of the continuous jobs over a folder of topic dumps, returning their final tables.

Each run gets a new folder under the session's work folder for its
checkpoints and tables, processes everything available and stops; the
returned DataFrame reads the job's output table.  A deployment would instead
start the jobs in `shelfstream.streaming.jobs` once with a fixed root and a
processing-time trigger.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import reports as R
from shelfstream.plans import inputs as I
from shelfstream.session import run_dir
from shelfstream.streaming import jobs as J
from shelfstream.streaming.sinks import KeyedTable


def _settings(spark: SparkSession, label: str) -> J.StreamSettings:
    return J.StreamSettings(root=run_dir(spark, label))


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record of the five topics as it was, with the reason, for repair and replay."""
    tables = J.quarantine_rejected_records(spark, data_dir, _settings(spark, "quarantine"))
    found = [table.latest(spark) for table in tables.values()]
    return reduce(DataFrame.unionByName, found).select(
        F.col("topic").alias("table_name"), "partition", "offset", "ts", "key", "value", "reason")


def run_retail_flow(spark: SparkSession, data_dir: str, settings: J.StreamSettings | None = None) -> DataFrame:
    """Profit and stock of every current product, from jobs that read what the others publish.

    Basket removals and recorded movements go to one stock-events topic, which alone
    gives the stock; window profits go to the history topic and from there into the
    history table.  Stock, profit and history do not read each other's topics, so their
    jobs run side by side.  With the same `settings`, a later run goes on where this one stopped.
    """
    s = settings or _settings(spark, "retail_flow")
    # What the jobs publish lies in many small files, which a limit for the given topics does not fit.
    reader = replace(s, max_files_per_trigger=None)

    def stock() -> None:
        J.generate_stock_events(spark, data_dir, s)
        J.forward_stock_events(spark, data_dir, s)
        J.maintain_stock_state(spark, s.topics, reader, with_purchases=False)

    def export_history() -> KeyedTable:
        J.publish_profit_history(spark, data_dir, s)
        return J.export_profit_history(spark, s.topics, reader, published=True)

    with ThreadPoolExecutor() as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(run)) for run in (
            export_history, stock, lambda: J.maintain_profit_table(spark, data_dir, s))]
    history, _, profit = [run.result() for run in runs]
    return R.retail_overview(I.current_catalog(spark, data_dir), profit.latest(spark), history.latest(spark),
                             J.levels_table(s.root).latest(spark))


def generate_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock removals appended for every basket entry, as the stock-events topic holds them."""
    topic = J.generate_stock_events(spark, data_dir, _settings(spark, "generate_stock_events"))
    return topic.records(spark, J.REMOVALS_DDL).select(
        "source_partition", "source_offset", "shop_id", "event_type", "product_id", "amount", F.col("timestamp").alias("ts"))


def maintain_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's whole published stock map after all movements."""
    table = J.maintain_stock_state(spark, data_dir, _settings(spark, "maintain_stock_state"))
    return table.latest(spark).select("shop_id", "product_state")


def maintain_profit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time profit table kept by product id."""
    table = J.maintain_profit_table(spark, data_dir, _settings(spark, "maintain_profit_table"))
    return table.latest(spark).select("product_id", "product_name", "amount_sold", "profit")


def publish_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published update of every history window."""
    table = J.publish_profit_history(spark, data_dir, _settings(spark, "publish_profit_history"))
    return table.latest(spark).select("id", "product_id", "product_name", "amount_sold", "profit",
                                      "time_from", "time_to")


def export_profit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational history table after copying the history topic."""
    table = J.export_profit_history(spark, data_dir, _settings(spark, "export_profit_history"))
    return table.latest(spark).select("id", "product_id", "product_name", "amount_sold", "profit",
                                      "time_from", "time_to")


def replay_stock_state_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock map of every shop after replaying the changelog from the start."""
    return J.replay_stock_state_cache(spark, data_dir, _settings(spark, "replay_stock_state_cache"))


def restock_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock records appended to the stock-events topic for stock-outs in the demand stream."""
    table = J.restock_stockouts(spark, data_dir, _settings(spark, "restock_stockouts"))
    return table.latest(spark).select("pick_id", "shop_id", "event_type", "product_id", "amount", "ts")
