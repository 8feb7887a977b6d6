"""Hand-checked results on a small basket log with boundary cases.

Times are milliseconds after T0.  Purchases arrive in one topic partition in
the order listed (offset = arrival).  Catalog: A (0.70 -> 1.00), B (3.20 ->
3.70), C (0.50 -> 0.90).  One restock: shop s1, product A, 1,000 units.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfstream.operators import catalog as C
from shelfstream.operators import decode as D
from shelfstream.operators import demand as Dm
from shelfstream.operators import history as H
from shelfstream.operators import profit as R
from shelfstream.operators import purchases as P
from shelfstream.operators import reports as Rep
from shelfstream.operators import stock as S

from tests.topics import T0, topic

BASKETS = [  # (shop, products, ms after T0)
    ("s1", {"A": 2, "B": 1}, 1000),   # two lines
    ("s2", {"A": 3}, 4999),           # last millisecond of a window
    ("s1", {"A": 1, "X": 4}, 5000),   # first millisecond of the next; X is not in the catalog
    ("s1", {}, 6000),                 # empty basket: no lines, does not move stream time
    ("s2", {"A": 1}, 9999),           # stream time 1 ms short of closing the first window
    ("s1", {"A": 4}, 2000),           # out of order but within grace
    ("s1", {"A": 2}, 10000),          # closes the first window
    ("s2", {"A": 5}, 3000),           # late: out of history, kept in stock and totals
]


def _catalog_value(pid, buy, sell):
    return f'{{"id":"{pid}","name":"Product {pid}","buyingPrice":{buy},"sellingPrice":{sell}}}'


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [(shop, json.dumps({"shopId": shop, "products": basket}), 0, seq, T0 + ms)
            for seq, (shop, basket, ms) in enumerate(BASKETS, start=1)]
    # Made-up dirty records: a copy of the first basket at the same position,
    # broken JSON, an unknown field and a null value; none may change a result.
    rows += [rows[0],
             ("s1", '{"shopId":"s1","products":{"A":', 1, 1, T0),
             ("s1", '{"shopId":"s1","products":{"A":7},"note":"x"}', 1, 2, T0),
             ("s1", None, 1, 3, T0)]
    return D.decode_purchases(topic(spark, rows))


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("A", _catalog_value("A", 0.70, 1.00), 0, 1, T0 - 86_400_000),
            ("B", _catalog_value("B", 3.20, 3.70), 1, 1, T0 - 86_400_000),
            ("C", _catalog_value("C", 0.50, 0.90), 2, 1, T0 - 86_400_000)]
    return D.decode_catalog(topic(spark, rows))


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_lines_and_units(purchases):
    lines = P.purchase_lines(purchases)
    assert lines.count() == 9
    assert _by(P.units_by_product(lines), "product_id", "amount_sold") == {"A": 18, "B": 1, "X": 4}


def test_running_units_follow_event_time(purchases):
    run = P.running_units(P.purchase_lines(purchases)).where("product_id = 'A'").orderBy("ts")
    assert [r.amount_sold for r in run.collect()] == [2, 6, 11, 14, 15, 16, 18]


def test_profit_at_current_prices(purchases, catalog):
    lines = P.purchase_lines(purchases)
    current = C.latest_catalog(catalog)
    got = {r.product_id: float(r.profit) for r in R.profit_by_product(lines, current).collect()}
    assert got == {"A": pytest.approx(5.40), "B": pytest.approx(0.50)}
    report = Rep.profit_report(current, R.profit_by_product(lines, current))
    assert [(r.position, r.product_id, float(r.profit)) for r in report.orderBy("position").collect()] == [
        (1, "A", 5.40), (2, "B", 0.50), (3, "C", 0.0)]


def test_stock_maps(spark, purchases):
    events = D.decode_stock_events(topic(spark, [
        ("s1", '{"eventType":"ITEM_ADDED","productId":"A","amount":1000}', 0, 1, T0)]))
    levels = S.stock_by_shop(S.union_stock_events(events, P.purchase_lines(purchases)))
    maps = {r.shop_id: dict(r.product_state) for r in S.stock_maps(levels).collect()}
    assert maps == {"s1": {"A": 991, "B": -1, "X": -4}, "s2": {"A": -9}}


def test_only_the_last_line_is_late(purchases):
    late = P.classify_late_lines(purchases).where("is_late").collect()
    assert [(r.source_offset, r.product_id) for r in late] == [(8, "A")]


def test_history_windows_and_ranges(purchases, catalog):
    history = R.profit_history(P.classify_late_lines(purchases), C.price_versions(catalog))
    got = {r.id: (r.amount_sold, float(r.profit)) for r in history.collect()}
    assert got == {
        f"A-{T0}-{T0 + 5000}": (9, pytest.approx(2.70)),
        f"B-{T0}-{T0 + 5000}": (1, pytest.approx(0.50)),
        f"A-{T0 + 5000}-{T0 + 10000}": (2, pytest.approx(0.60)),
        f"A-{T0 + 10000}-{T0 + 15000}": (2, pytest.approx(0.60)),
    }
    current = C.latest_catalog(catalog)
    for lo, hi, want in [(0, 10000, [3.30, 0.50, 0.0]), (1, 10000, [0.60, 0.0, 0.0]), (0, 4999, [0.0, 0.0, 0.0])]:
        report = Rep.profit_range_report(current, history, T0 + lo, T0 + hi).orderBy("position")
        assert [float(r.profit) for r in report.collect()] == pytest.approx(want)


def test_price_in_force_at_last_sale(spark, purchases, catalog):
    raised = D.decode_catalog(topic(spark, [
        ("A", _catalog_value("A", 0.70, 1.00), 0, 1, T0 - 86_400_000),
        ("B", _catalog_value("B", 3.20, 3.70), 1, 1, T0 - 86_400_000),
        ("C", _catalog_value("C", 0.50, 0.90), 2, 1, T0 - 86_400_000),
        ("A", _catalog_value("A", 0.70, 1.20), 0, 2, T0 + 7000),
        ("B", _catalog_value("B", 3.20, 4.70), 1, 2, T0 + 7000)]))
    rows = R.profit_as_of_last_sale(P.purchase_lines(purchases), C.price_versions(raised))
    assert {r.product_id: float(r.profit) for r in rows.collect()} == {
        "A": pytest.approx(9.00), "B": pytest.approx(0.50)}


def test_cooldown_counts_from_the_last_restock(spark):
    times = [0, 6000, 10000, 10001, 20001, 20002]
    stockouts = spark.createDataFrame(
        [("s1", "A", i, t) for i, t in enumerate(times)], "shop_id STRING, product_id STRING, pick_id BIGINT, t BIGINT"
    ).withColumn("picked_at", F.timestamp_millis(F.col("t") + F.lit(T0)))
    restocks = Dm.restock_with_cooldown(stockouts).collect()
    assert sorted(r.pick_id for r in restocks) == [0, 3, 5]
    assert all(r.amount == 1000 for r in restocks)


def test_baskets_keep_the_last_pick_and_cap_units(spark):
    state = D.decode_stock_state(topic(spark, [
        ("s1", '{"productState":{"A":3,"B":0,"C":100}}', 0, 1, T0)]))
    picks = spark.createDataFrame(
        [(1, 7, 1, "s1", "A", 5, 1000), (2, 7, 2, "s1", "B", 2, 1001), (3, 7, 3, "s1", "A", 2, 1002),
         (4, 7, 4, "s1", "C", 20, 1003)],
        "pick_id BIGINT, basket_id BIGINT, pick_order INT, shop_id STRING, product_id STRING, wanted INT, t BIGINT",
    ).withColumn("picked_at", F.timestamp_millis(F.col("t") + F.lit(T0))).drop("t")
    baskets = Dm.build_baskets(picks, state).collect()
    assert [(b.basket_id, b.shop_id, dict(b.products)) for b in baskets] == [(7, "s1", {"A": 2, "C": 8})]


def test_history_id_format():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(R.history_id(F.lit("A"), F.lit(T0), F.lit(T0 + 5000)).alias("id")).first()
    assert row.id == "A-1704067200000-1704067205000"


def test_default_report_range():
    assert H.default_report_range(None, None, 100_000) == (95_000, 110_000)
    assert H.default_report_range(5, None, 100_000) == (5, 110_000)


def test_moments_are_utc_whatever_the_session_zone(spark):
    from shelfstream.functions.time import utc_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            F.unix_millis(utc_instant("2024-01-01 00:00:00")).alias("a"),
            F.unix_millis(utc_instant("2024-01-01T01:00:00+01:00")).alias("b"),
            F.unix_millis(utc_instant(T0)).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.a, row.b, row.c) == (T0, T0, T0)


def test_report_series_follow_catalog_order(spark):
    report = spark.createDataFrame([(2, "B", "b", 5), (1, "A", "a", 0), (3, "C", "c", -2)],
                                   "position INT, product_id STRING, product_name STRING, stock BIGINT")
    row = Rep.report_series(report, "stock").first()
    assert (row.labels, row.values) == (["a", "b", "c"], [0, 5, -2])


def test_long_decimals_round_by_their_digits(spark):
    """More digits than a double holds: just below a half rounds down, and an exponent counts."""
    text = '{"id":"1","name":"A","buyingPrice":0.000449999999999999999999999999999999999999999999,"sellingPrice":1.25e1}'
    records = spark.createDataFrame([(b"1", text.encode(), 0, 0, None)],
                                    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP")
    row = D.decode_catalog(records).first()
    assert (row.valid, row.buying_price, row.selling_price) == (True, Decimal("0.0004"), Decimal("12.5"))
