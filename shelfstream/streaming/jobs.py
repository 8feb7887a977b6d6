"""Continuous jobs: topics in, keyed tables and topics out, restart-safe.

Every job reads its topics with `readStream` and hands each micro-batch to the
same operators the batch jobs use, inside `foreachBatch`.  Copies of a record (same
partition and offset) count once: those in one micro-batch are grouped, and the places
of the records read so far are kept in a table, so that later copies are left out.
Outputs go to `KeyedTable`s, whose per-batch folders make a replayed batch
change nothing; together with the query checkpoint a stop and restart neither
loses nor repeats an update.  State that must survive between batches (stream
time per topic partition, window totals, last restock per key) is read from
the job's own tables as of the previous batch.

By default a job processes what is available and stops; pass `trigger` (for
example "1 second") to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.json import to_json_record
from shelfstream.operators import catalog as C
from shelfstream.operators import decode as D
from shelfstream.operators import demand as Dm
from shelfstream.operators import profit as R
from shelfstream.operators import purchases as P
from shelfstream.operators import stock as S
from shelfstream.operators.scans import block_scan, offset_block, time_block
from shelfstream.sources import topics as T
from shelfstream.streaming.published import PLACE, PublishedTopic, kept
from shelfstream.streaming.sinks import KeyedTable, run_available_now, utc_day

QUARANTINE_DDL = ("topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY, "
                  "reason STRING")


def _quarantine(root: str, query: str) -> KeyedTable:
    """Rejected records of one query (each query numbers its own batches)."""
    return KeyedTable(f"{root}/quarantine/{query}", QUARANTINE_DDL, ("topic", "partition", "offset"))


def _write_rejects(table: KeyedTable, topic: str, decoded: DataFrame, batch_id: int) -> None:
    rejects = D.rejected(decoded).select(F.lit(topic).alias("topic"), "partition", "offset", "ts",
                                         F.col("record_key").alias("key"), F.col("record_value").alias("value"), "reason")
    table.write(rejects, batch_id)


@dataclass(frozen=True)
class StreamSettings:
    """Where a job keeps its checkpoints and tables, and how it is triggered."""

    root: str                          # folder for checkpoints and tables of this deployment
    trigger: str | None = None         # None: process what is available, then stop
    max_files_per_trigger: int | None = None
    snapshot_every: int = 20           # state tables write their latest rows every k batches

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def topics(self) -> str:
        """Folder of the topics that the jobs publish; pass it to a job to read them."""
        return f"{self.root}/topics"


# --- records of a micro-batch ---------------------------------------------------------------

PLACES_DDL = "partition INT, offset BIGINT"


def _run(spark: SparkSession, data_dir: str, settings: StreamSettings, checkpoint: str,
         batch: Callable[[DataFrame, int], None], *topics: str) -> None:
    """Follow topics as one stream, so that each micro-batch commits what it read of all of them."""
    streams = [T.stream_topic(spark, data_dir, topic, settings.max_files_per_trigger).withColumn("topic", F.lit(topic))
               for topic in topics]
    run_available_now(reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(batch),
                      settings.checkpoint(checkpoint), settings.trigger)


@contextmanager
def _new_records(df: DataFrame, topic: str, batch_id: int, settings: StreamSettings, job: str,
                 read: Callable[[DataFrame], DataFrame] | None = None) -> Iterator[DataFrame]:
    """One topic's records of a micro-batch, decoded once, without copies in it or of earlier ones.

    `read` takes the place of the topic's decoder; it must leave copies out too.
    """
    seen = KeyedTable(f"{settings.root}/records_read/{job}/{topic}", PLACES_DDL, ("partition", "offset"))
    records = df.where(F.col("topic") == topic)
    if batch_id > 0:
        first = records.agg(F.min("offset")).first()[0]      # mostly past all earlier offsets, whose files are then skipped
        earlier = seen.rows(df.sparkSession, before_batch=batch_id, where=F.col("offset") >= F.lit(first).cast("bigint"))
        records = records.join(earlier, ["partition", "offset"], "left_anti")
    with kept(read(records) if read else D.DECODERS[topic](records, whole=True)) as new:
        seen.write(new, batch_id)
        yield new


# --- rejected records ---------------------------------------------------------------------

def quarantine_rejected_records(spark: SparkSession, data_dir: str, settings: StreamSettings) -> dict[str, KeyedTable]:
    """Keep every rejected record of the topics whole, with its reason, in a table for each topic."""
    tables = {}
    for topic in D.DECODERS:
        table = tables[topic] = _quarantine(settings.root, f"records_{topic}")

        def batch(df: DataFrame, batch_id: int, topic=topic, table=table) -> None:
            with _new_records(df, topic, batch_id, settings, "records") as decoded:
                _write_rejects(table, topic, decoded, batch_id)

        _run(spark, data_dir, settings, f"records_{topic}", batch, topic)
    return tables


# --- removals from baskets ------------------------------------------------------------

REMOVALS_DDL = ("source_partition INT, source_offset BIGINT, shop_id STRING, event_type STRING, "
                "product_id STRING, amount INT")
STOCK_EVENT_WRITERS = ("purchases", "restocks", "recorded")
OFFSETS_PER_BLOCK = 100_000


def stock_events_topic(settings: StreamSettings, writer: str) -> PublishedTopic:
    """What one of the producers of stock movements writes to the stock-events topic."""
    return PublishedTopic(settings.topics, T.STOCK_EVENTS, STOCK_EVENT_WRITERS.index(writer), len(STOCK_EVENT_WRITERS))


def _stock_event(event_type: Column) -> Column:
    return to_json_record(event_type.alias("eventType"), F.col("product_id").alias("productId"), F.col("amount"))


def generate_stock_events(spark: SparkSession, data_dir: str, settings: StreamSettings) -> PublishedTopic:
    """Purchases to one `ITEM_REMOVED` record per basket entry, keyed by the purchase's shop.

    The records go to the stock-events topic, with `REMOVALS_DDL` as further columns.
    """
    out, quarantine = stock_events_topic(settings, "purchases"), _quarantine(settings.root, "stock_events")

    def removals(baskets: DataFrame) -> DataFrame:
        lines = P.purchase_lines(baskets, *PLACE, line="_line")
        rows = S.removals(lines, "_partition", (F.col("_place") + F.col("_line")).alias("_place"))
        return (rows.withColumnRenamed("ts", "timestamp").withColumn("key", F.col("shop_id"))
                .withColumn("value", _stock_event(F.col("event_type"))))

    def batch(df: DataFrame, batch_id: int) -> None:
        with _new_records(df, T.PURCHASES, batch_id, settings, "stock_events") as decoded:
            # Whole baskets are numbered, since the removals of one follow each other in the topic.
            baskets = P.valid_baskets(decoded, "valid").withColumn("key", F.col("shop_id"))
            out.publish(baskets, batch_id, ["offset", "partition"], offset_block("offset", OFFSETS_PER_BLOCK), F.size("products"), removals)
            _write_rejects(quarantine, T.PURCHASES, decoded, batch_id)

    _run(spark, data_dir, settings, "stock_events", batch, T.PURCHASES)
    return out


def forward_stock_events(spark: SparkSession, data_dir: str, settings: StreamSettings) -> PublishedTopic:
    """Pass recorded restocks and adjustments on to the published topic, so that it holds all movements."""
    out = stock_events_topic(settings, "recorded")

    def batch(df: DataFrame, batch_id: int) -> None:
        with _new_records(df, T.STOCK_EVENTS, batch_id, settings, "recorded_events", T.distinct_records) as new:
            out.publish(new.select("key", "value", "timestamp", F.col("partition").alias("source_partition"),
                                   F.col("offset").alias("source_offset")),
                        batch_id, ["source_offset", "source_partition"], offset_block("source_offset", OFFSETS_PER_BLOCK))

    _run(spark, data_dir, settings, "recorded_events", batch, T.STOCK_EVENTS)
    return out


# --- stock levels and published maps ----------------------------------------------------

LEVELS_DDL = "shop_id STRING, product_id STRING, stock BIGINT"
STATE_DDL = "shop_id STRING, product_state MAP<STRING, BIGINT>"


def levels_table(root: str, snapshot_every: int | None = None) -> KeyedTable:
    return KeyedTable(f"{root}/stock_levels", LEVELS_DDL, ("shop_id", "product_id"),
                      snapshot_every=snapshot_every)


def stock_state_table(root: str, snapshot_every: int | None = None) -> KeyedTable:
    """The latest published map per shop."""
    return KeyedTable(f"{root}/stock_state", STATE_DDL, ("shop_id",), snapshot_every=snapshot_every)


def maintain_stock_state(spark: SparkSession, data_dir: str, settings: StreamSettings,
                         with_purchases: bool = True) -> KeyedTable:
    """Stock per shop and product from restocks, adjustments and basket removals.

    Each batch adds its movements to the stored levels of the products that moved,
    and builds the whole maps of the shops that moved from the stored levels,
    because the batch holds only some of their products.  Maps that differ from
    the last one of their shop are published to the stock-state topic.  Where the
    stock-events topic already holds the removals, set `with_purchases` to False.
    """
    levels = levels_table(settings.root, settings.snapshot_every)
    maps = stock_state_table(settings.root, settings.snapshot_every)
    topic = PublishedTopic(settings.topics, T.STOCK_STATE)
    topics = (T.STOCK_EVENTS, T.PURCHASES) if with_purchases else (T.STOCK_EVENTS,)
    record = to_json_record(F.col("product_state").alias("productState"))
    moves = {T.STOCK_EVENTS: S.event_movements, T.PURCHASES: lambda decoded: S.purchase_movements(P.purchase_lines(decoded))}

    def batch(df: DataFrame, batch_id: int) -> None:
        with ExitStack() as open_:
            decoded = {t: open_.enter_context(_new_records(df, t, batch_id, settings, "stock_state")) for t in topics}
            for t, rows in decoded.items():
                _write_rejects(_quarantine(settings.root, f"stock_state_{t}"), t, rows, batch_id)
            movements = reduce(DataFrame.unionByName, [moves[t](rows) for t, rows in decoded.items()])
            added = (movements.withColumn("delta", S.signed_delta(F.col("event_type"), F.col("amount")))
                     .groupBy("shop_id", "product_id").agg(F.sum("delta").alias("stock"), F.max("ts").alias("moved_at")))
            added = open_.enter_context(kept(added))
            before = levels.latest(df.sparkSession, before_batch=batch_id).join(added, ["shop_id", "product_id"], "left_semi")
            levels.write(added.drop("moved_at").unionByName(before).groupBy("shop_id", "product_id")
                         .agg(F.sum("stock").cast("bigint").alias("stock")), batch_id)
            moved = added.groupBy("shop_id").agg(F.max("moved_at").alias("timestamp"))
            stored = levels.latest(df.sparkSession, before_batch=batch_id + 1).join(moved, "shop_id", "left_semi")
            last = maps.latest(df.sparkSession, before_batch=batch_id).select("shop_id", record.alias("last"))
            now = S.stock_maps(stored).withColumn("value", record).join(last, "shop_id", "left")
            changed = open_.enter_context(kept(now.where(~F.col("value").eqNullSafe(F.col("last"))).join(moved, "shop_id")))
            maps.write(changed, batch_id)
            topic.publish(changed.select(F.col("shop_id").alias("key"), "value", "timestamp"), batch_id, ["key"], F.lit(0))

    _run(spark, data_dir, settings, "stock_state", batch, *topics)
    return maps


# --- the catalog as a table of changes ---------------------------------------------------

CATALOG_CHANGES_DDL = ("partition INT, offset BIGINT, ts TIMESTAMP, product_id STRING, product_name STRING, "
                       "buying_price DECIMAL(14,4), selling_price DECIMAL(14,4), is_deletion BOOLEAN, "
                       "valid BOOLEAN, reason STRING")


def catalog_changes_table(root: str, job: str, snapshot_every: int | None = None) -> KeyedTable:
    """Valid versions and deletions that a job has read so far."""
    return KeyedTable(f"{root}/catalog_changes/{job}", CATALOG_CHANGES_DDL, ("partition", "offset"),
                      snapshot_every=snapshot_every)


def _follow_catalog(df: DataFrame, batch_id: int, settings: StreamSettings, job: str) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch's catalog changes.

    Returns the price versions known by now, and `product_id, changed_at`: the
    time from which this batch changed a product's versions.
    """
    table = catalog_changes_table(settings.root, job, settings.snapshot_every)
    with _new_records(df, T.CATALOG, batch_id, settings, job) as decoded:
        table.write(decoded.where(F.col("valid")), batch_id)
        _write_rejects(_quarantine(settings.root, f"{job}_catalog"), T.CATALOG, decoded, batch_id)
    known = table.rows(df.sparkSession, before_batch=batch_id + 1)
    changed = (known.where(F.col("batch") == batch_id).groupBy("product_id")
               .agg(F.min("ts").alias("changed_at")))
    return C.price_versions(known.drop("batch")), changed


# --- all-time profit table -----------------------------------------------------------------

PROFIT_DDL = ("product_id STRING, product_name STRING, amount_sold BIGINT, profit DECIMAL(36,4), "
              "deleted BOOLEAN")
TOTALS_DDL = "product_id STRING, amount_sold BIGINT, last_sale TIMESTAMP"


def profit_table(root: str) -> KeyedTable:
    return KeyedTable(f"{root}/profit", PROFIT_DDL, ("product_id",), deleted="deleted")


def maintain_profit_table(spark: SparkSession, data_dir: str, settings: StreamSettings) -> KeyedTable:
    """All-time units and profit per product, upserted by product id.

    Each batch adds its lines to the stored totals and prices the changed
    products at the catalog version in force at their latest sale; a product
    with no version then is removed from the table.  A version that arrives
    after the sales it applies to reprices them; a later one changes nothing.
    """
    out, quarantine = profit_table(settings.root), _quarantine(settings.root, "profit")
    totals = KeyedTable(f"{settings.root}/profit_totals", TOTALS_DDL, ("product_id",),
                        snapshot_every=settings.snapshot_every)

    def price(df: DataFrame, purchases: DataFrame, batch_id: int) -> None:
        _write_rejects(quarantine, T.PURCHASES, purchases, batch_id)
        versions, changed = _follow_catalog(df, batch_id, settings, "profit")
        added = (P.purchase_lines(purchases).groupBy("product_id")
                 .agg(F.sum("amount").cast("bigint").alias("amount_sold"), F.max("ts").alias("last_sale")))
        with kept(added) as added:
            merge(added, versions, changed, batch_id)

    def merge(added: DataFrame, versions: DataFrame, changed: DataFrame, batch_id: int) -> None:
        before = totals.latest(added.sparkSession, before_batch=batch_id)
        repriced = before.join(changed, "product_id").where(F.col("changed_at") <= F.col("last_sale"))
        touched = added.select("product_id").union(repriced.select("product_id"))
        merged = (added.unionByName(before.join(touched, "product_id", "left_semi")).groupBy("product_id")
                  .agg(F.sum("amount_sold").cast("bigint").alias("amount_sold"), F.max("last_sale").alias("last_sale")))
        with kept(merged) as merged:
            totals.write(merged, batch_id)
            priced = C.with_version_at(merged, versions, "last_sale", "left")
            out.write(priced.select(
                "product_id", "product_name", "amount_sold",
                C.profit_amount(F.col("selling_price"), F.col("buying_price"), F.col("amount_sold")).alias("profit"),
                F.col("product_name").isNull().alias("deleted")), batch_id)

    def batch(df: DataFrame, batch_id: int) -> None:
        with _new_records(df, T.PURCHASES, batch_id, settings, "profit") as purchases:
            price(df, purchases, batch_id)

    _run(spark, data_dir, settings, "profit", batch, T.PURCHASES, T.CATALOG)
    return out


# --- windowed profit history -----------------------------------------------------------------

HISTORY_DDL = ("id STRING, product_id STRING, product_name STRING, amount_sold BIGINT, profit DECIMAL(36,4), "
               "time_from BIGINT, time_to BIGINT, deleted BOOLEAN")
WINDOW_STATE_DDL = "id STRING, product_id STRING, time_from BIGINT, time_to BIGINT, amount_sold BIGINT, last_line TIMESTAMP"
STREAM_TIME_DDL = "partition INT, stream_time TIMESTAMP"


def history_topic(root: str) -> KeyedTable:
    """Latest published update per history id, what the compacted history topic keeps."""
    return KeyedTable(f"{root}/history_topic", HISTORY_DDL, ("id",), deleted="deleted", day_of="time_from")


def publish_profit_history(spark: SparkSession, data_dir: str, settings: StreamSettings,
                           size_ms: int = P.WINDOW_MS, grace_ms: int = P.GRACE_MS) -> KeyedTable:
    """Per-product profit in tumbling windows with grace, published as updates keyed by id.

    Lateness follows the replay rule exactly: stream time is the running
    maximum timestamp of non-empty baskets per topic partition in offset
    order, carried between batches in a small table (one row per partition).
    Window totals are kept by id; each batch adds its counted lines, reprices
    the window at the version in force at its latest counted line, and
    publishes the window's full totals.  Updates before a window closes are
    early results that later updates overwrite.  A catalog version that arrives
    after the lines it applies to updates their windows too.
    """
    root = settings.root
    published, topic = history_topic(root), PublishedTopic(settings.topics, T.HISTORY)
    windows = KeyedTable(f"{root}/history_windows", WINDOW_STATE_DDL, ("id",), day_of="time_from",
                         snapshot_every=settings.snapshot_every)
    stream_time = KeyedTable(f"{root}/history_stream_time", STREAM_TIME_DDL, ("partition",), order=("stream_time",))
    quarantine = _quarantine(root, "history")

    def update(df: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        _write_rejects(quarantine, T.PURCHASES, decoded, batch_id)
        versions, changed = _follow_catalog(df, batch_id, settings, "history")
        baskets = P.valid_baskets(decoded)
        prior = stream_time.latest(s, before_batch=batch_id).withColumnRenamed("stream_time", "_prior")
        moves = (baskets.withColumn("_moves", F.when(F.size("products") > 0, F.unix_micros("ts")))
                 .withColumn("_block", offset_block("offset", P.STREAM_TIME_BLOCK)))
        moves = block_scan(moves, ["partition"], "_block", ["offset"], "_moves", "_st", kind="max")
        moves = (moves.join(F.broadcast(prior), "partition", "left")
                 .withColumn("stream_time", F.greatest(F.timestamp_micros("_st"), F.col("_prior")))
                 .drop("_moves", "_block", "_st", "_prior"))
        lines = P.with_window(P.explode_lines(moves, "stream_time"), size_ms)
        late = (F.unix_micros("window_end") + F.lit(grace_ms * 1000)) <= F.unix_micros("stream_time")
        counted = lines.where(~late)
        added = (counted.groupBy("product_id", "time_from", "time_to")
                 .agg(F.sum("amount").cast("bigint").alias("amount_sold"), F.max("ts").alias("last_line")))
        # A window's last line precedes its end, so changes reach back one window from their time.
        first_change = changed.agg(F.min(F.unix_millis("changed_at")) - size_ms).first()[0]
        start = P.window_start_ms(F.col("ts"), size_ms)
        days = baskets.agg(F.min(start).alias("lo"), F.max(start).alias("hi")).first()
        touched = F.coalesce(F.col("day").between(utc_day(F.lit(days.lo)), utc_day(F.lit(days.hi))), F.lit(False))
        if first_change is not None:
            touched = touched | (F.col("day") >= utc_day(F.lit(first_change)))
        before = windows.latest(s, before_batch=batch_id, where=touched)
        repriced = before.join(changed, "product_id").where(F.col("changed_at") <= F.col("last_line"))
        window = ["product_id", "time_from", "time_to"]
        before = before.join(added.select(*window).union(repriced.select(*window)), window, "left_semi")
        merged = (added.unionByName(before.drop("id")).groupBy(*window)
                  .agg(F.sum("amount_sold").cast("bigint").alias("amount_sold"), F.max("last_line").alias("last_line"))
                  .withColumn("id", R.history_id(*map(F.col, window))))
        with kept(merged) as merged:
            windows.write(merged, batch_id)
            publish(C.with_version_at(merged, versions, "last_line", "left"), batch_id,
                    published.rows(s, before_batch=batch_id, where=touched).select("id").distinct())
        new_time = baskets.where(F.size("products") > 0).groupBy("partition").agg(F.max("ts").alias("stream_time"))
        stream_time.write(new_time, batch_id)

    def publish(priced: DataFrame, batch_id: int, known: DataFrame) -> None:
        """Store and publish updates; a window that lost its price is deleted if it was published before."""
        rows = priced.select(
            "id", "product_id", "product_name", "amount_sold",
            C.profit_amount(F.col("selling_price"), F.col("buying_price"), F.col("amount_sold")).alias("profit"),
            "time_from", "time_to", F.col("product_name").isNull().alias("deleted"), F.col("last_line").alias("timestamp"))
        value = F.when(~F.col("deleted"), to_json_record(
            F.col("id"), F.col("product_id").alias("productId"), F.col("product_name").alias("productName"),
            F.col("amount_sold").alias("amountSold"), F.col("profit"), F.col("time_from").alias("timeFrom"),
            F.col("time_to").alias("timeTo")))
        gone = rows.where(F.col("deleted")).join(known, "id", "left_semi")
        with kept(rows.where(~F.col("deleted")).unionByName(gone)) as updates:
            published.write(updates, batch_id)
            topic.publish(updates.withColumn("key", F.col("id")), batch_id, ["time_from", "key"], F.floor(F.col("time_from") / size_ms / 100),
                          records=lambda rows: rows.select("key", value.alias("value"), "timestamp", "time_from", *PLACE))

    def batch(df: DataFrame, batch_id: int) -> None:
        with _new_records(df, T.PURCHASES, batch_id, settings, "history") as decoded:
            update(df, decoded, batch_id)

    _run(spark, data_dir, settings, "history", batch, T.PURCHASES, T.CATALOG)
    return published


# --- relational history table -----------------------------------------------------------------

STORED_HISTORY_DDL = ("id STRING, product_id STRING, product_name STRING, amount_sold BIGINT, "
                      "profit DECIMAL(36,4), time_from BIGINT, time_to BIGINT, partition INT, offset BIGINT, deleted BOOLEAN")


def stored_history_table(root: str) -> KeyedTable:
    """History rows by id, in day folders of `time_from`; the greatest offset wins.

    An id's records share a topic partition, and an id names its window, so
    all rows of an id fall on one day.
    """
    return KeyedTable(f"{root}/history_table", STORED_HISTORY_DDL, ("id",), order=("offset", "partition"),
                      deleted="deleted", day_of="time_from")


def export_profit_history(spark: SparkSession, data_dir: str, settings: StreamSettings,
                          published: bool = False) -> KeyedTable:
    """Copy valid history updates from the history topic into the history table, by id.

    A topic that `publish_profit_history` writes is `published`: there a record
    without a value deletes its id, and units have 64 bits.  Elsewhere both are rejected.
    """
    out, quarantine = stored_history_table(settings.root), _quarantine(settings.root, "history_export")

    def batch(df: DataFrame, batch_id: int) -> None:
        decode = partial(D.decode_history, whole=True, long_units=published)
        with _new_records(df, T.HISTORY, batch_id, settings, "history_export", decode) as decoded:
            _write_rejects(quarantine, T.HISTORY, decoded, batch_id)
            store(decoded, batch_id)

    def store(decoded: DataFrame, batch_id: int) -> None:
        deleted = F.lit(published) & (F.col("reason").eqNullSafe("null_value"))
        # A deletion names its window, and so the day that holds the row, only in the id.
        start = F.coalesce("time_from", F.regexp_extract("id", r"-(-?\d+)--?\d+$", 1).try_cast("bigint"))
        valid = decoded.withColumn("deleted", deleted).where(F.col("valid") | F.col("deleted")).withColumn("time_from", start)
        rec = F.struct("product_id", "product_name", "amount_sold", "profit", "time_from", "time_to",
                       "partition", "offset", "deleted")
        latest = (valid.groupBy("id").agg(F.max_by(rec, F.struct("offset", "partition")).alias("r"))
                  .select("id", "r.*").withColumn("amount_sold", F.col("amount_sold").cast("bigint")))
        out.write(latest, batch_id)

    _run(spark, data_dir, settings, "history_export", batch, T.HISTORY)
    return out


# --- stock-state cache and restocks -------------------------------------------------------------

STATE_CHANGES_DDL = ("partition INT, offset BIGINT, ts TIMESTAMP, shop_id STRING, product_state MAP<STRING, INT>, "
                     "is_tombstone BOOLEAN, valid BOOLEAN, reason STRING")
STOCKOUT_DDL = "pick_id BIGINT, shop_id STRING, product_id STRING, picked_at TIMESTAMP"
RESTOCK_DDL = ("pick_id BIGINT, shop_id STRING, event_type STRING, product_id STRING, amount INT, ts TIMESTAMP, "
               "deleted BOOLEAN")


def state_changes_table(root: str) -> KeyedTable:
    return KeyedTable(f"{root}/stock_state_changes", STATE_CHANGES_DDL, ("partition", "offset"))


def follow_stock_state(spark: SparkSession, data_dir: str, settings: StreamSettings) -> KeyedTable:
    """Replay the stock-state changelog from its earliest offset into a table of valid changes."""
    out, quarantine = state_changes_table(settings.root), _quarantine(settings.root, "stock_state_changes")

    def batch(df: DataFrame, batch_id: int) -> None:
        with _new_records(df, T.STOCK_STATE, batch_id, settings, "stock_state_changes") as decoded:
            out.write(decoded.where(F.col("valid")), batch_id)
            _write_rejects(quarantine, T.STOCK_STATE, decoded, batch_id)

    # Catch up first, so that a job started with a trigger never meets stock that is not loaded yet.
    for trigger in (None, settings.trigger) if settings.trigger else (None,):
        _run(spark, data_dir, replace(settings, trigger=trigger), "stock_state_changes", batch, T.STOCK_STATE)
    return out


def replay_stock_state_cache(spark: SparkSession, data_dir: str, settings: StreamSettings) -> DataFrame:
    """Current map per shop after catching up with the changelog; invalid records are counted apart."""
    changes = follow_stock_state(spark, data_dir, settings)
    return S.current_maps(changes.rows(spark).drop("batch")).select("shop_id", "product_state")


def restocks_table(root: str) -> KeyedTable:
    """Restocks in force, by the stock-out that caused them."""
    return KeyedTable(f"{root}/restocks", RESTOCK_DDL, ("pick_id",), deleted="deleted", day_of="ts")


def restock_stockouts(spark: SparkSession, data_dir: str, settings: StreamSettings,
                      cooldown_ms: int = Dm.COOLDOWN_MS, units: int = Dm.RESTOCK_UNITS) -> KeyedTable:
    """Watch demand against published stock and append cooldown-limited restocks to the stock-events topic.

    Each batch of picks is checked against the stock-state maps in force at pick
    time.  Stock-outs are stored, so that a pick that arrives after later ones is
    put in its place: from its time on, the restocks of its shop and product are
    decided again.  A restock that no longer holds leaves the table, and the topic
    gets a removal of its units.  In order, each restock is only ever added.
    """
    state = follow_stock_state(spark, data_dir, settings)
    out, topic = restocks_table(settings.root), stock_events_topic(settings, "restocks")
    seen = KeyedTable(f"{settings.root}/stockouts", STOCKOUT_DDL, ("pick_id",), day_of="picked_at")
    keys = ["shop_id", "product_id"]

    def decide(found: DataFrame, batch_id: int) -> DataFrame:
        """Restocks that these stock-outs add, and those that they undo (`deleted`)."""
        s = found.sparkSession
        since = found.groupBy(*keys).agg(F.min("picked_at").alias("since"))
        first = found.agg(F.min("picked_at").alias("t")).first().t
        # A restock before the first stock-out by more than the cooldown does not matter.
        recent = F.col("day") >= utc_day(F.unix_millis(F.lit(first).cast("timestamp")) - F.lit(cooldown_ms))
        stockouts = seen.latest(s, before_batch=batch_id + 1, where=recent).join(since, keys).where("picked_at >= since")
        before = out.latest(s, before_batch=batch_id, where=recent).join(since, keys)
        seeds = before.where("ts < since").groupBy(*keys).agg(F.max("ts").alias("last_restock_at"))
        now = Dm.restock_with_cooldown(stockouts, cooldown_ms, units, seeds=seeds)
        now = now.select("pick_id", "shop_id", "product_id", "amount", F.col("restock_at").alias("ts"))
        old = before.where("ts >= since").select(*now.columns)
        return (now.join(old, "pick_id", "left_anti").withColumn("deleted", F.lit(False))
                .unionByName(old.join(now, "pick_id", "left_anti").withColumn("deleted", F.lit(True))))

    def batch(df: DataFrame, batch_id: int) -> None:
        with kept(Dm.detect_stockouts(df, state.rows(df.sparkSession).drop("batch"))) as found:
            seen.write(found, batch_id)
            with kept(decide(found, batch_id).withColumn("event_type", F.lit(S.ADDED))) as changes:
                out.write(changes, batch_id)
                event = F.when(F.col("deleted"), F.lit(S.REMOVED)).otherwise(F.col("event_type"))
                topic.publish(changes.select(F.col("shop_id").alias("key"), _stock_event(event).alias("value"),
                                             F.col("ts").alias("timestamp"), "pick_id"), batch_id, ["timestamp", "pick_id"],
                              time_block("timestamp", Dm.SCAN_BUCKET_MS))

    picks = T.stream_picks(spark, data_dir, settings.max_files_per_trigger)
    run_available_now(picks.writeStream.foreachBatch(batch), settings.checkpoint("restocks"), settings.trigger)
    return out


# --- windowed units with Spark's event-time watermark ---------------------------------------

WATERMARKED_DDL = "product_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, amount_sold BIGINT"


def watermarked_units_table(root: str) -> KeyedTable:
    return KeyedTable(f"{root}/watermarked_units", WATERMARKED_DDL, ("product_id", "window_start"),
                      day_of="window_start")


def watermarked_units_by_window(spark: SparkSession, data_dir: str, settings: StreamSettings,
                                size_ms: int = P.WINDOW_MS, grace_ms: int = P.GRACE_MS) -> KeyedTable:
    """Units per product in tumbling windows, with Spark's watermark deciding lateness.

    The low-latency form of the windowed history: a streaming aggregate with
    `withWatermark(ts, grace)` in update mode, whose state Spark drops once a
    window is past the watermark.  Spark's watermark is the greatest event time
    seen in any partition minus the grace, and it moves only between
    micro-batches, so the lines it drops differ from the per-partition rule of
    `publish_profit_history`: in one micro-batch nothing is dropped, and across
    batches a line can be dropped that the per-partition rule would keep.
    """
    out = watermarked_units_table(settings.root)
    records = T.stream_topic(spark, data_dir, T.PURCHASES, settings.max_files_per_trigger)
    purchases = D.decode_purchases(records.dropDuplicates(["partition", "offset"]), dedupe=False)
    lines = P.purchase_lines(purchases).withWatermark("ts", f"{grace_ms} milliseconds")
    units = (lines.groupBy("product_id", F.window("ts", f"{size_ms} milliseconds").alias("w"))
             .agg(F.sum("amount").cast("bigint").alias("amount_sold"))
             .select("product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "amount_sold"))

    def batch(df: DataFrame, batch_id: int) -> None:
        out.write(df, batch_id)

    run_available_now(units.writeStream.outputMode("update").foreachBatch(batch),
                      settings.checkpoint("watermarked_units"), settings.trigger)
    return out
