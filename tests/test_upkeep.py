"""Returns, staff totals, erasure and deduplication of stored tables, on small rows made up for the tests."""

import random
from collections import defaultdict, deque

from tessera.operators.graph import totals_below
from tessera.plans.purchases import match_returns
from tessera.plans.upkeep import DedupEntry, dedup_by_manifest, erase_customers


def test_returns_against_a_queue_of_pieces(spark):
    rng = random.Random(5)
    rows = [(i, 1, rng.choice([1, 1, 1, 2, None]), rng.choice([7, 8, None]), rng.choice([-4, -3, -2, -1, 0, 1, 2, 5, None]),
             rng.choice([1.5, 2.0, None]), rng.randrange(150)) for i in range(600)]
    lines = spark.createDataFrame(rows, "order_id long, line_number int, customer_id long, product_id long, quantity long, unit_price double, at long") \
        .selectExpr("*", "timestamp_seconds(at) AS order_ts")
    bought, expected = defaultdict(deque), defaultdict(int)
    for order, _, customer, product, quantity, price, _ in sorted(rows, key=lambda r: (r[6], r[0])):
        if customer is None or quantity is None:
            continue
        pieces = bought[customer, product]
        pieces.extend([(order, price)] * max(0, quantity))
        for _ in range(-quantity):
            expected[order, *(pieces.popleft() if pieces else (None, None))] += 1
    found = {(r.return_order_id, r.purchase_order_id): (r.pieces, r.refund) for r in match_returns(lines).collect()}
    assert found == {(order, origin): (n, None if price is None else n * price) for (order, origin, price), n in expected.items()}
    assert match_returns(lines.where("false")).count() == 0


def test_totals_below_with_circles(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 8, 8: 6, 9: 6, 10: 9, 11: 11, 12: 11, **{i: i - 1 for i in range(21, 60)}}
    found = totals_below(spark.createDataFrame([(i, p, None if i == 3 else i) for i, p in parents.items()], "id long, up long, v long"), "id", "up", "v")
    below = defaultdict(set)
    for start in parents:
        node, seen = parents[start], set()
        while node in parents and node not in seen:
            seen.add(node)
            below[node].add(start)
            node = parents[node]
    expected = {i: (len(below[i] - {i}), sum(j for j in below[i] - {i} if j != 3)) for i in parents}
    assert {r.id: (r.below, r.total) for r in found.collect()} == expected


def test_erasure(spark, tmp_path):
    shoppers = spark.createDataFrame([("0011", "a"), ("11", "b"), ("110", "c"), (None, "d"), ("12", "e"), ("12", "e")], "customer_id string, name string")
    lines = spark.createDataFrame([(1, 11), (2, 11), (2, 11), (3, None), (4, 110)], "order_id long, customer_id long")
    requests = spark.createDataFrame([("11",), ("11",), ("12",), (None,)], "customer_key string")
    receipts = erase_customers(shoppers, lines, requests, f"{tmp_path}/once")
    assert sorted(map(tuple, receipts.collect())) == [("11", 2, 3), ("12", 2, 0)]
    kept, cleared = (spark.read.parquet(f"{tmp_path}/once/{t}") for t in ("shoppers", "order_lines"))
    assert sorted(r.name for r in kept.collect()) == ["c", "d"]
    assert sorted((r.order_id, r.customer_id or 0) for r in cleared.collect()) == [(1, 0), (2, 0), (2, 0), (3, 0), (4, 110)]
    again = erase_customers(kept, cleared, requests, f"{tmp_path}/twice")
    assert all(r.shopper_rows == r.order_lines == 0 for r in again.collect())
    assert spark.read.parquet(f"{tmp_path}/twice/order_lines").exceptAll(cleared).count() == 0


def test_dedup_by_manifest(spark, tmp_path):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("A", 1, "x"), (None, 1, "y"), (None, None, "z"), ("a ", 1, "w")]
    for name in ("t", "u"):
        spark.createDataFrame(rows, "k string, at int, v string").write.parquet(f"{tmp_path}/{name}")
    manifest = [DedupEntry("t", ("k",), "at"), DedupEntry("missing", ("k",), "at"), DedupEntry("u", ("nothing",), "at"), DedupEntry("u", (), "at")]
    first, *failed = dedup_by_manifest(spark, manifest, str(tmp_path)).collect()
    assert tuple(first) == ("t", 4, 2, None) and all(r.error and r.processed_count is None for r in failed) and len(failed) == 3
    assert sorted(r.v for r in spark.read.parquet(f"{tmp_path}/t").collect()) == ["new", "w", "x", "y"]
    assert spark.read.parquet(f"{tmp_path}/u").count() == 6
    assert tuple(dedup_by_manifest(spark, manifest[:1], str(tmp_path)).first()) == ("t", 4, 0, None)
