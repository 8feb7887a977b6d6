"""Continuous jobs end where the batch jobs do, over one or many micro-batches, and after a restart."""

from __future__ import annotations

import glob
import os
import random
import shutil
import tempfile
import threading
from dataclasses import replace
from decimal import Decimal
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators import history as H
from shelfstream.operators import stock as S
from shelfstream.plans import inventory, records, reporting, sales, streams
from shelfstream.sources import topics as T
from shelfstream.streaming import jobs as J
from shelfstream.streaming.published import PublishedTopic

from tests.compare import spark_rows
from tests.conftest import data_root

TOPICS = ["purchase_records", "stock_event_records", "catalog_records", "stock_state_records",
          "profit_history_records"]


def split_tables(src: str, parts: int) -> str:
    """Copy each table into a folder of `parts` files in arrival order, so a stream reading
    one file per trigger sees several micro-batches; the catalog and stock-state topics and
    the shop list stay whole, as the jobs read them before the demand."""
    out = tempfile.mkdtemp(prefix="shelfstream-split-")
    for name in TOPICS + ["basket_picks", "shops"]:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = os.path.join(out, f"{name}.parquet")
        os.makedirs(folder)
        if name in ("catalog_records", "stock_state_records", "shops"):
            pq.write_table(table, os.path.join(folder, "part-0.parquet"))
            continue
        order = "picked_at" if name == "basket_picks" else "offset"
        table = table.sort_by([(order, "ascending")])
        step = -(-table.num_rows // parts)
        for i in range(parts):
            part = os.path.join(folder, f"part-{i}.parquet")
            pq.write_table(table.slice(i * step, step), part)
            # The file source takes files in modification-time order: space them apart.
            os.utime(part, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return out


@pytest.fixture(scope="module", params=["single", "split"])
def source(request):
    path = os.path.join(data_root(), "sf0.001")
    if request.param == "split":
        return split_tables(path, 4), 1
    return path, None


def settings(spark, files_per_trigger):
    root = tempfile.mkdtemp(prefix="shelfstream-stream-")
    # Snapshots every other batch, so split inputs read state from snapshots too.
    return J.StreamSettings(root=root, max_files_per_trigger=files_per_trigger, snapshot_every=2)


def same(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_removals_equal_batch(spark, source):
    path, n = source
    s = settings(spark, n)
    out = J.generate_stock_events(spark, path, s).records(spark, J.REMOVALS_DDL).withColumnRenamed("timestamp", "ts")
    want = inventory.generate_stock_events(spark, path)
    same(out.select(*want.columns), want)
    same(records.decode_stock_event_records(spark, s.topics).select("shop_id", "event_type", "product_id", "amount", "ts", "valid"),
         want.select("shop_id", "event_type", "product_id", "amount", "ts", F.lit(True)))
    places = out.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.countDistinct("offset"), F.count("*")).collect()
    assert all((low, high) == (0, len(J.STOCK_EVENT_WRITERS) * (n - 1)) and n == distinct for _, low, high, distinct, n in places)


def test_the_whole_flow_equals_the_batch_jobs(spark, source):
    path, n = source
    out = streams.run_retail_flow(spark, path, settings(spark, n))
    rows = {r.product_id: r for r in out.collect()}
    assert [r.product_id for r in sorted(rows.values(), key=lambda r: r.position)] == sorted(
        r.product_id for r in records.latest_catalog(spark, path).collect())
    profit = {r.product_id: r.profit for r in sales.profit_as_of_last_sale(spark, path).collect()}
    history, stock = {}, {}
    for r in sales.rebuild_profit_history(spark, path).where("char_length(product_name) <= 128").collect():
        history[r.product_id] = history.get(r.product_id, 0) + r.profit
    for r in inventory.stock_by_shop(spark, path).collect():
        stock.setdefault(r.product_id, {})[r.shop_id] = r.stock
    for i, r in rows.items():
        assert (r.profit, r.history_profit, r.stock) == (profit.get(i, 0), history.get(i, 0), stock.get(i, {}))


def test_independent_jobs_of_the_flow_run_side_by_side(spark, monkeypatch):
    """Each of the three first jobs waits for the other two to start."""
    class Met(Exception):
        pass

    met = threading.Barrier(3)

    def meet(*_args):
        met.wait(timeout=20)
        raise Met

    for job in ("generate_stock_events", "maintain_profit_table", "publish_profit_history"):
        monkeypatch.setattr(J, job, meet)
    with pytest.raises(Met):
        streams.run_retail_flow(spark, os.path.join(data_root(), "sf0.001"))


def test_rejected_records_are_kept_whole(spark, source):
    path, n = source
    tables = J.quarantine_rejected_records(spark, path, settings(spark, n))
    found = [t.latest(spark) for t in tables.values()]
    for (topic, _), rows in zip(tables.items(), found):
        given = T.distinct_records(T.read_topic(spark, path, topic)).withColumnRenamed("timestamp", "ts")
        columns = ["partition", "offset", "ts", "key", "value"]
        assert rows.select(*columns).exceptAll(given.select(*columns)).isEmpty()
    counts = reduce(DataFrame.unionByName, found).groupBy(F.col("topic").alias("table_name"), "reason").agg(F.count("*").alias("records"))
    same(counts, records.quarantine_summary(spark, path))


def test_stock_state_equals_batch(spark, source):
    path, n = source
    s = settings(spark, n)
    out = J.maintain_stock_state(spark, path, s).latest(spark)
    same(out, inventory.stock_state_maps(spark, path))
    published = records.decode_stock_state_records(spark, s.topics)
    assert published.where(~F.col("valid")).isEmpty()
    same(S.current_maps(published).select("shop_id", "product_state"), out)


def test_profit_table_equals_batch(spark, source):
    path, n = source
    out = J.maintain_profit_table(spark, path, settings(spark, n)).latest(spark)
    same(out, sales.profit_as_of_last_sale(spark, path))


def test_history_equals_replay(spark, source):
    path, n = source
    s = settings(spark, n)
    out = J.publish_profit_history(spark, path, s).latest(spark)
    same(out, sales.rebuild_profit_history(spark, path))
    exported = J.export_profit_history(spark, s.topics, replace(s, max_files_per_trigger=None), published=True).latest(spark)
    same(exported.select(*out.columns), out)


def test_history_export_equals_batch(spark, source):
    path, n = source
    out = J.export_profit_history(spark, path, settings(spark, n)).latest(spark)
    same(out.drop("partition", "offset"), reporting.stored_history(spark, path))


def test_restocks_equal_batch(spark, source):
    path, n = source
    out = J.restock_stockouts(spark, path, settings(spark, n)).latest(spark)
    want = inventory.restock_events(inventory.restock_with_cooldown(spark, path))
    same(out.select(*want.columns), want)


@pytest.fixture(scope="module")
def shuffled_picks():
    """Demand in three files whose picks are not in the order of their times."""
    out = split_tables(os.path.join(data_root(), "sf0.001"), 3)
    folder = os.path.join(out, "basket_picks.parquet")
    table = pq.read_table(folder)
    order = list(range(table.num_rows))
    random.Random(3).shuffle(order)
    for i in range(3):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.take(order[i::3]), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return out


def test_restocks_do_not_depend_on_the_order_of_picks(spark, shuffled_picks):
    """A long cooldown, so that a pick out of order changes which later ones restock."""
    s, cooldown = settings(spark, 1), 36 * 3_600_000
    out = J.restock_stockouts(spark, shuffled_picks, s, cooldown_ms=cooldown).latest(spark)
    want = inventory.restock_events(inventory.restock_with_cooldown(spark, shuffled_picks, cooldown_ms=cooldown))
    same(out.select(*want.columns), want)
    events = S.event_movements(records.decode_stock_event_records(spark, s.topics))
    assert not events.where(F.col("event_type") == S.REMOVED).isEmpty()
    units = want.groupBy("shop_id", "product_id").agg(F.sum("amount").cast("bigint"))
    same(S.stock_by_shop(events).where("stock <> 0").select("shop_id", "product_id", "stock"), units)


def test_a_topic_takes_each_batch_once(spark):
    """Two writers share a topic; a batch that was not finished is written again at the same places."""
    folder = tempfile.mkdtemp(prefix="shelfstream-topic-")
    rows = spark.createDataFrame([(f"k{i % 5}" if i % 7 else None, f"v{i}", None, i) for i in range(100)],
                                 "key STRING, value STRING, timestamp TIMESTAMP, n BIGINT")
    one, two = (PublishedTopic(folder, "t", writer, 2) for writer in (0, 1))
    for topic, batch_id in ((one, 0), (two, 0), (one, 1), (one, 1), (two, 1)):
        topic.publish(rows, batch_id, ["n"], F.floor(F.col("n") / 10))
    before = spark_rows(T.read_topic(spark, folder, "t"))
    shutil.rmtree(f"{folder}/positions/t-0/1")
    one.publish(rows, 1, ["n"], F.floor(F.col("n") / 10))
    found = T.read_topic(spark, folder, "t")
    assert spark_rows(found) == before and found.select("partition", "offset").distinct().count() == 400
    own = two.records(spark, "n BIGINT").orderBy("partition", "offset").collect()
    assert [r.n for r in own if r.partition == own[0].partition] == 2 * sorted({r.n for r in own if r.partition == own[0].partition})


def test_rows_of_several_records_take_a_place_for_each(spark):
    folder = tempfile.mkdtemp(prefix="shelfstream-topic-")
    rows = spark.range(60).select(F.concat(F.lit("k"), F.col("id") % 5).alias("key"), "id", (F.col("id") % 4).alias("size"))

    def records(placed):
        each = placed.select("key", "id", "_partition", "_place", F.posexplode(F.array_repeat("id", F.col("size").cast("int"))).alias("nth", "value"))
        return each.withColumn("_place", F.col("_place") + F.col("nth")).withColumn("timestamp", F.lit(None).cast("timestamp")).withColumn(
            "value", F.col("value").cast("string"))

    topic = PublishedTopic(folder, "t")
    for batch_id in range(2):
        topic.publish(rows, batch_id, ["id"], F.floor(F.col("id") / 10), F.col("size"), records)
    found = {}
    for r in topic.records(spark, "id BIGINT, nth INT").orderBy("partition", "offset").collect():
        found.setdefault(r.partition, []).append((r.offset, r.id, r.nth))
    assert sum(map(len, found.values())) == 2 * 90
    for places in found.values():
        assert [offset for offset, _id, _nth in places] == list(range(len(places)))
        once = [(i, nth) for _offset, i, nth in places[:len(places) // 2]]
        assert once == sorted(once) and [(i, nth) for _offset, i, nth in places] == once * 2


def test_restart_changes_nothing(spark):
    path = split_tables(os.path.join(data_root(), "sf0.001"), 3)
    s = settings(spark, 1)
    first = spark_rows(J.publish_profit_history(spark, path, s).latest(spark))
    again = spark_rows(J.publish_profit_history(spark, path, s).latest(spark))
    assert first == again


def test_replayed_batch_changes_nothing(spark):
    """Writing the same micro-batch twice (as after a failure) leaves one copy."""
    s = settings(spark, None)
    table = J.profit_table(s.root)
    rows = spark.createDataFrame([("000001", "A", 2, Decimal("1.0"), False)],
                                 "product_id STRING, product_name STRING, amount_sold BIGINT, "
                                 "profit DECIMAL(36,4), deleted BOOLEAN")
    table.write(rows, 0)
    table.write(rows.withColumn("amount_sold", rows.amount_sold + 3), 1)
    table.write(rows.withColumn("amount_sold", rows.amount_sold + 3), 1)
    got = table.latest(spark).collect()
    assert [(r.product_id, r.amount_sold) for r in got] == [("000001", 5)]


def test_watermark_drops_only_whole_late_lines(spark, source):
    """Spark's watermark keeps everything in one batch; across batches it only leaves lines out."""
    path, n = source
    got = {(r.product_id, r.window_start): r.amount_sold
           for r in J.watermarked_units_by_window(spark, path, settings(spark, n)).latest(spark).collect()}
    want = {(r.product_id, r.window_start): r.amount_sold for r in sales.units_by_window(spark, path).collect()}
    if n is None:
        assert got == want
    else:
        assert set(got) <= set(want)


@pytest.fixture(scope="module")
def odd_split():
    """The odd tables (nulls, copies, repeated keys) split into three micro-batches."""
    root = os.path.join(data_root(), "odd")
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return split_tables(root, 3)


def test_history_equals_replay_on_odd_tables(spark, odd_split):
    out = J.publish_profit_history(spark, odd_split, settings(spark, 1)).latest(spark)
    same(out, sales.rebuild_profit_history(spark, odd_split))


def test_stock_state_equals_batch_on_odd_tables(spark, odd_split):
    out = J.maintain_stock_state(spark, odd_split, settings(spark, 1)).latest(spark)
    same(out, inventory.stock_state_maps(spark, odd_split))


@pytest.fixture(scope="module")
def sent_twice():
    """Sales and stock events in two files that hold the same records."""
    out = split_tables(os.path.join(data_root(), "sf0.001"), 1)
    for name in ("purchase_records", "stock_event_records"):
        first, second = (os.path.join(out, f"{name}.parquet", f"part-{i}.parquet") for i in (0, 1))
        shutil.copyfile(first, second)
        os.utime(second, (1_700_000_010, 1_700_000_010))
    return out


@pytest.mark.parametrize("job, batch", [
    (J.publish_profit_history, sales.rebuild_profit_history), (J.maintain_stock_state, inventory.stock_state_maps),
    (J.generate_stock_events, inventory.generate_stock_events), (J.maintain_profit_table, sales.profit_as_of_last_sale)],
    ids=lambda job: job.__name__)
def test_copies_in_a_later_batch_count_once(spark, sent_twice, job, batch):
    """The places of the records read are a table: no state that is looked up again whenever a batch is read."""
    s = settings(spark, 1)
    out, want = job(spark, sent_twice, s), batch(spark, sent_twice)
    found = (out.records(spark, J.REMOVALS_DDL).withColumnRenamed("timestamp", "ts") if isinstance(out, PublishedTopic)
             else out.latest(spark))
    same(found.select(*want.columns), want)
    assert not glob.glob(f"{s.root}/checkpoints/*/state")


@pytest.fixture(scope="module")
def late_catalog():
    """Sales in three files; the catalog in two, the second read after the first sales."""
    out = split_tables(os.path.join(data_root(), "sf0.001"), 3)
    folder = os.path.join(out, "catalog_records.parquet")
    table = pq.read_table(os.path.join(folder, "part-0.parquet")).sort_by([("offset", "ascending")])
    half = table.num_rows // 2
    for i, part in enumerate((table.slice(half), table.slice(0, half))):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return out


@pytest.mark.parametrize("trigger", [None, "1 second"])
def test_profit_follows_a_catalog_that_arrives_late(spark, late_catalog, trigger):
    s = replace(settings(spark, 1), trigger=trigger)
    for job, batch in ((J.maintain_profit_table, sales.profit_as_of_last_sale),
                       (J.publish_profit_history, sales.rebuild_profit_history)):
        table = job(spark, late_catalog, s)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        same(table.latest(spark), batch(spark, late_catalog))


def test_missing_table_is_an_error(spark):
    table = J.profit_table(settings(spark, None).root)
    assert table.rows(spark, before_batch=0).count() == 0
    with pytest.raises(AnalysisException):
        table.latest(spark)


def test_history_table_takes_any_64_bit_time(spark):
    table = J.stored_history_table(settings(spark, None).root)
    rows = spark.createDataFrame([("a", "1", "A", 1, Decimal(1), 2**63 - 2, 2**63 - 1, 0, 0, False)], J.STORED_HISTORY_DDL)
    table.write(rows, 0)
    assert [(r.day, r.windows) for r in H.profit_by_day(table.latest(spark)).collect()] == [(None, 1)]
