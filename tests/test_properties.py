"""Operators against brute-force versions on generated inputs, and round trips."""

from __future__ import annotations

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelfstream.operators import catalog as C
from shelfstream.operators import decode as D
from shelfstream.operators import demand as Dm
from shelfstream.operators.scans import block_scan

from tests.topics import T0, topic


def _scan_case(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None])  # one key holds a large share
        t = rng.randrange(0, 50)
        v = rng.choice([None, rng.randrange(-5, 10)])
        rows.append((key, t, i, v, t // 7))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("descending", [False, True])
def test_block_scan_equals_sequential_fold(spark, seed, descending):
    rows = _scan_case(seed)
    df = spark.createDataFrame(rows, "k STRING, t INT, i INT, v INT, blk INT")
    got = {}
    for kind in ("sum", "max", "last"):
        out = block_scan(df, ["k"], "blk", ["t", "i"], "v", "out", kind=kind, descending=descending)
        got[kind] = {r.i: r.out for r in out.collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        ordered = sorted(key_rows, key=lambda r: (r[1], r[2]), reverse=descending)
        total, best, last = 0, None, None
        for _k, _t, i, v, _b in ordered:
            total += v or 0
            best = v if best is None or (v is not None and v > best) else best
            last = v if v is not None else last
            assert got["sum"][i] == total
            assert got["max"][i] == best
            assert got["last"][i] == last


def _fold_restocks(times: list[tuple[int, int]], cooldown: int) -> set[int]:
    chosen, last = set(), None
    for t, pick in sorted(times):
        if last is None or t - last > cooldown:
            chosen.add(pick)
            last = t
    return chosen


@pytest.mark.parametrize("seed", [7, 8])
def test_cooldown_equals_sequential_fold(spark, seed):
    rng = random.Random(seed)
    rows, want = [], set()
    pick = 0
    for key in ["hot", "k1", "k2"]:
        n = 300 if key == "hot" else 20
        times = []
        for _ in range(n):
            pick += 1
            times.append((rng.randrange(0, 200_000) if key != "hot" else rng.randrange(0, 2_000_000), pick))
        want |= _fold_restocks(times, 10_000)
        rows += [("s", key, p, t) for t, p in times]
    # Ties: two stock-outs of one key at the same moment restock once.
    rows += [("s", "tie", 10_001, 0), ("s", "tie", 10_002, 0)]
    want |= {10_001}
    stockouts = spark.createDataFrame(rows, "shop_id STRING, product_id STRING, pick_id BIGINT, t BIGINT") \
        .withColumn("picked_at", F.timestamp_millis(F.col("t") + F.lit(T0)))
    got = {r.pick_id for r in Dm.restock_with_cooldown(stockouts, bucket_ms=60_000).collect()}
    assert got == want


class _Pairs(list):
    """A JSON object as its (key, value) pairs, in order, repeats kept."""


def _expected_purchase(value: str | None):
    """A plain-Python statement of the purchase record rules."""
    if value is None:
        return "null_value", None
    try:
        pairs = json.loads(value, object_pairs_hook=_Pairs, parse_float=Decimal)
    except ValueError:
        return "bad_json", None
    if not isinstance(pairs, _Pairs):
        return "bad_json", None
    obj = dict(pairs)
    if set(obj) - {"shopId", "products"}:
        return "unknown_field", None
    if obj.get("shopId") is None or obj.get("products") is None:
        return "missing_field", None
    products = obj["products"]
    if not isinstance(obj["shopId"], str) or not isinstance(products, _Pairs):
        return "bad_type", None
    for _k, v in products:
        if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
            return "bad_type", None
    return None, dict(products)


# Made-up purchase values covering each rule, including ones that look odd but are valid.
PURCHASE_VALUES = [
    '{"shopId":"001","products":{"000001":2}}',
    '{"shopId":"001","products":{}}',
    '{"products":{"000001":2},"shopId":" 001"}',
    '{"shopId":"001","products":{"000001":2,"000001":5}}',
    '{"shopId":"001","products":{"000001":-3,"000002":0}}',
    '{"shopId":"001","products":{"000001":"3"}}',
    '{"shopId":"001","products":{"000001":3.0}}',
    '{"shopId":"001","products":{"000001":1e3}}',
    '{"shopId":"001","products":{"000001":3000000000}}',
    '{"shopId":"001","products":{"000001":null}}',
    '{"shopId":"001","products":{"000001":true}}',
    '{"shopId":"001","products":[1,2]}',
    '{"shopId":1,"products":{}}',
    '{"shopId":null,"products":{}}',
    '{"products":{}}',
    '{"shopId":"001","products":null}',
    '{"shopId":"001","products":{},"channel":"kiosk"}',
    '{"shopId":"001","products":{"000001":2}} trailing',
    '{"shopId":"001","products":{"000001":2}}]',
    '{"shopId":"001","products":{"000001":2}}}',
    '{"shopId":"001","products":{"000001":2}},{}',
    '{"shopId":"001","pro',
    '[{"shopId":"001","products":{}}]',
    '"text"',
    '',
    None,
]


def test_purchase_decoding_matches_plain_rules(spark):
    rows = [("001", v, 0, i, T0) for i, v in enumerate(PURCHASE_VALUES)]
    got = {r.offset: (r.reason, None if r.products is None else dict(r.products))
           for r in D.decode_purchases(topic(spark, rows)).collect()}
    for i, v in enumerate(PURCHASE_VALUES):
        assert got[i] == _expected_purchase(v), v


def test_strict_mode_fails_on_the_first_invalid_record(spark):
    rows = [("001", '{"shopId":"001","products":{}}', 0, 1, T0), ("001", '{"shopId":', 0, 2, T0)]
    with pytest.raises(Exception, match="bad_json"):
        D.decode_purchases(topic(spark, rows), mode="strict").collect()
    ok = D.decode_purchases(topic(spark, rows[:1]), mode="strict").collect()
    assert len(ok) == 1 and ok[0].valid


def test_prices_round_half_up_and_reject_strings(spark):
    values = ['{"id":"1","name":"n","buyingPrice":0.10005,"sellingPrice":1.2800000000000000266453525910037569701671600341796875}',
              '{"id":"2","name":"n","buyingPrice":"0.5","sellingPrice":1}',
              '{"id":"3","name":"n","buyingPrice":12345678901,"sellingPrice":1}',
              '{"id":"x","name":"n","buyingPrice":1,"sellingPrice":1}',
              '{"id":"5","name":"n","buyingPrice":2,"sellingPrice":1}']
    rows = [(str(i + 1), v, 0, i, T0) for i, v in enumerate(values)]
    got = {r.product_id: r for r in D.decode_catalog(topic(spark, rows)).collect()}
    assert got["1"].buying_price == Decimal("0.1001") and got["1"].selling_price == Decimal("1.2800")
    assert got["2"].reason == "bad_type" and got["3"].reason == "bad_type"
    assert got["4"].reason == "bad_value"
    assert got["5"].valid  # a negative margin is valid


def test_published_catalog_decodes_to_the_same_products(spark):
    rng = random.Random(5)
    rows = []
    for i in range(50):
        pid = f"{i:06d}"
        buy = Decimal(rng.randrange(1, 10**6)) / 10**4
        sell = (buy * Decimal("1.3")).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        # Made-up names with decomposed accents, trailing spaces and mixed case.
        name = rng.choice(["Café au lait ", "MÜSLI", "plain"]) + str(i)
        rows.append((pid, json.dumps({"id": pid, "name": name, "buyingPrice": float(buy),
                                      "sellingPrice": float(sell)}), 0, i, T0))
    current = C.latest_catalog(D.decode_catalog(topic(spark, rows)))
    published = C.publish_records(current).select("key", "value", F.lit(0).alias("partition"),
                                                  F.monotonically_increasing_id().alias("offset"),
                                                  F.timestamp_millis(F.lit(T0)).alias("timestamp"))
    published = published.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                                 "partition", "offset", "timestamp")
    again = D.decode_catalog(published)
    assert again.where(~F.col("valid")).count() == 0
    before = {(r.product_id, r.product_name, r.buying_price, r.selling_price) for r in current.collect()}
    after = {(r.product_id, r.product_name, r.buying_price, r.selling_price) for r in again.collect()}
    assert before == after


def test_published_topic_replays_to_the_same_catalog(spark, tmp_path):
    from shelfstream.plans import records
    from shelfstream.sources.topics import read_topic
    from tests.conftest import data_root
    import os

    src = os.path.join(data_root(), "sf0.001")
    topic_dir = str(tmp_path)
    published = records.publish_catalog(spark, src, topic_path=f"{topic_dir}/catalog_records.parquet")
    assert published.count() == published.select("key").distinct().count()
    replayed = D.decode_catalog(read_topic(spark, topic_dir, "catalog_records"))
    assert replayed.where(~F.col("valid")).count() == 0
    cols = ["product_id", "product_name", "buying_price", "selling_price"]
    want = {tuple(r) for r in records.latest_catalog(spark, src).select(*cols).collect()}
    got = {tuple(r) for r in C.latest_catalog(replayed).select(*cols).collect()}
    assert got == want


def test_stock_seen_at_pick_time_equals_plain_lookup(spark):
    rng = random.Random(11)
    records, maps = [], {}
    for off in range(300):
        shop = "hot" if rng.random() < 0.5 else rng.choice(["s1", "s2"])
        t = rng.randrange(0, 3_000_000)
        if rng.random() < 0.1:
            value = None  # a tombstone
        else:
            state = {p: rng.randrange(-3, 5) for p in rng.sample(["A", "B", "C", "D"], rng.randrange(0, 4))}
            value = json.dumps({"productState": state})
        part = rng.randrange(0, 3)
        records.append((shop, value, part, off, T0 + t))
        maps.setdefault(shop, []).append((t, off, part, None if value is None else json.loads(value)["productState"]))
    picks = []
    for pick_id in range(400):
        shop = rng.choice(["hot", "hot", "s1", "s2", "s3", None])
        t = rng.randrange(-100_000, 3_100_000)
        if rng.random() < 0.2 and maps.get(shop):
            t = rng.choice(maps[shop])[0]  # the same moment as a published map
        picks.append((pick_id, 1, 1, shop, rng.choice(["A", "B", "C", "D"]), 3, t))

    def seen(shop, product, t):
        best = max((m for m in maps.get(shop, []) if m[0] <= t), default=None, key=lambda m: (m[0], m[1], m[2]))
        return 0 if best is None or best[3] is None else best[3].get(product, 0)

    state = D.decode_stock_state(topic(spark, records))
    df = spark.createDataFrame(
        picks, "pick_id BIGINT, basket_id BIGINT, pick_order INT, shop_id STRING, product_id STRING, wanted INT, t BIGINT"
    ).withColumn("picked_at", F.timestamp_millis(F.col("t") + F.lit(T0))).drop("t")
    got = {r.pick_id: r.available for r in Dm.with_available(df, state, bucket_ms=100_000).collect()}
    want = {p[0]: seen(p[3], p[4], p[6]) for p in picks}
    assert got == want


def test_topic_appends_continue_offsets(spark, tmp_path):
    from shelfstream.sources.topics import ENVELOPE_DDL, write_topic

    path = str(tmp_path / "products.parquet")
    first = spark.createDataFrame([(f"{i:06d}", "{}") for i in range(40)], "key STRING, value STRING")
    write_topic(first, path, partitions=4)
    write_topic(first, path, partitions=4)
    rows = spark.read.schema(ENVELOPE_DDL).parquet(path).collect()
    assert len(rows) == 80
    assert len({(r.partition, r.offset) for r in rows}) == 80  # offsets are never reused
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())  # a key always lands in one partition


def test_each_record_is_parsed_once(spark, capsys):
    """Filters after decoding (such as the one Spark infers for an explode) must not copy the parse."""
    from shelfstream.operators import purchases as P

    rows = [("001", '{"shopId":"001","products":{"000001":2}}', 0, 1, T0)]
    lines = P.purchase_lines(D.decode_purchases(topic(spark, rows))).where(F.col("amount") > 0)
    lines.explain(extended=True)
    plan = capsys.readouterr().out
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parseJson(") == 1


def test_plain_records_decode_like_any_other(spark):
    """A value with an escape takes the parser; the same value without one is cut out of the text."""
    many = ",".join(f'"p{i}":{i}' for i in range(20_000))
    values = [  # made up for the test: products of a basket, and what they decode to (None: rejected)
        ('{}', {}), ('{ "a" : 5 ,\t"b":-3 }', {"a": 5, "b": -3}), ('{"a":1,"b":2,"a":3}', {"a": 3, "b": 2}),
        ('{"a,1":1,":2":2,"}":3,"":0}', {"a,1": 1, ":2": 2, "}": 3, "": 0}), ('{"é ":-0}', {"é ": 0}),
        ('{"a":2147483647}', {"a": 2147483647}), ('{"a":2147483648}', None), ('{"a":01}', None), ('{"a":1.0}', None),
        ('{"a":1,}', None), ('{"a":"1"}', None), ('{"a":null}', None), ("{" + many + "}", {f"p{i}": i for i in range(20_000)})]
    shops = (":5", "\\u003a5")                        # the same shop, without and with an escape
    rows = [("k", f'{{"shopId":"{shop}","products":{text}}}{end}', 0, 0, T0)
            for text, _ in values for shop in shops for end in ("", "\n")]
    rows = [(k, v, p, i, t) for i, (k, v, p, _, t) in enumerate(rows)]
    got = {r.offset: r for r in D.decode_purchases(topic(spark, rows)).collect()}
    for i in range(len(rows)):
        want = values[i // 4][1]
        assert (got[i].products, got[i].shop_field, got[i].valid) == (want, ":5" if want is not None else None, want is not None)
    trailing = topic(spark, [("k", '{"shopId":"1","products":{}}' + end, 0, i, T0) for i, end in enumerate(("x", "]", "{}"))])
    assert {r.reason for r in D.decode_purchases(trailing).collect()} == {"bad_json"}
