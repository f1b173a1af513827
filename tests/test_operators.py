"""Operators on small rows built here, including odd rows (NULLs, ties, repeats)."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.messages import parse_reading, parse_review, parse_weblog
from tessera.functions.text import EMAIL_PATTERN, char_signature, full_match, strict_date, strip_leading_zeros, words
from tessera.operators.dedup import first_per_key, latest_per_key
from tessera.operators.graph import endless_chains, level_order
from tessera.operators.relational import denormalize, grade_answers, lookup
from tessera.operators.validate import ColumnSpec, Rule, check_contract, gate_files
from tessera.operators.windows import id_gaps, merge_intervals, neighbours, rank_desc_by_levels
from tessera.plans.landing import next_period, track_deliveries
from tessera.retrieval.passages import chunk_documents

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_merge_intervals_golden(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 6), ("a", 8, 10), ("a", 15, 18), ("b", 1, 2), ("b", 2, 4)],
                               "k string, s int, e int")
    out = merge_intervals(df, "k", "s", "e", F.floor(F.col("s") / 5)).orderBy("k", "s").collect()
    assert [(r.k, r.s, r.e, r._n) for r in out] == [("a", 1, 6, 2), ("a", 8, 10, 1), ("a", 15, 18, 1),
                                                    ("b", 1, 4, 2)]


def test_merge_intervals_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        s = rng.randint(0, 500)
        rows.append(("k" + str(rng.randint(0, 3)), s, s + rng.randint(0, 30)))
    expected = []
    for key in sorted({r[0] for r in rows}):
        iv = sorted((s, e) for k, s, e in rows if k == key)
        cur = [iv[0][0], iv[0][1], 1]
        for s, e in iv[1:]:
            if s <= cur[1]:
                cur[1], cur[2] = max(cur[1], e), cur[2] + 1
            else:
                expected.append((key, *cur))
                cur = [s, e, 1]
        expected.append((key, *cur))
    df = spark.createDataFrame(rows, "k string, s int, e int")
    for size in (50, 13, 3):
        got = merge_intervals(df, "k", "s", "e", F.floor(F.col("s") / size)).collect()
        assert sorted((r.k, r.s, r.e, r._n) for r in got) == sorted(tuple(x) for x in expected)


def test_anagram_signature(spark):
    df = spark.createDataFrame([(w,) for w in "eat tea tan ate nat bat".split()], "w string")
    groups = df.groupBy(char_signature("w").alias("sig")).agg(F.array_sort(F.collect_list("w")).alias("g"))
    assert sorted(tuple(r.g) for r in groups.collect()) == [("ate", "eat", "tea"), ("bat",), ("nat", "tan")]


def test_words_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("Hello world, hello, word word",)], "t string")
    counts = df.select(F.explode(words("t")).alias("w")).groupBy("w").count().collect()
    assert {r.w: r["count"] for r in counts} == {"Hello": 1, "world,": 1, "hello,": 1, "word": 2}


def test_level_order_golden(spark):
    df = spark.createDataFrame([(3, None), (9, 3), (20, 3), (15, 20), (7, 20), (99, 98)], "id int, parent int")
    out = {r.id: (r.depth, r.position) for r in level_order(df, "id", "parent").collect()}
    assert out == {3: (0, 1), 9: (1, 1), 20: (1, 2), 7: (2, 1), 15: (2, 2)}


def test_endless_chains_planted_loops(spark):
    rows = [(1, None), (2, 1), (3, 4), (4, 3), (5, 3), (6, 6), (7, 100), (8, 5)]
    out = {r.id: r.on_cycle for r in endless_chains(spark.createDataFrame(rows, "id long, m long"), "id", "m").collect()}
    assert out == {3: True, 4: True, 5: False, 6: True, 8: False}


def test_salary_ranks_and_ties(spark):
    emp = spark.createDataFrame([(1, 1, 9.0), (2, 1, 9.0), (3, 1, 7.0), (4, 1, None), (5, None, 5.0), (6, None, 5.0)],
                                "id int, d int, s double")
    out = {r.id: r.r for r in rank_desc_by_levels(emp, "d", "s", "r").collect()}
    assert out == {1: 1, 2: 1, 3: 3, 4: 4, 5: 1, 6: 1}


def test_second_highest_and_top_two(spark, tmp_path):
    from tessera.plans import staff
    for salaries, second, top2 in [([9, 9, 7], None, 7), ([9, 7, 7], 7, 7)]:
        path = tmp_path / f"d{len(str(salaries))}{second}"
        rows = [(i, f"e{i}", 1, None, Decimal(s), dt.date(2020, 1, 1), "x") for i, s in enumerate(salaries)]
        spark.createDataFrame(rows, "employee_id long, employee_name string, department_id int, manager_id long, "
                                    "salary decimal(18,2), hire_date date, email string") \
            .write.parquet(str(path / "employees.parquet"))
        got = staff.second_highest_salary(spark, str(path)).first()[0]
        assert (None if got is None else float(got)) == second
        assert float(staff.top_two_salaries(spark, str(path)).first()["second_salary"]) == top2


def test_latest_and_first_per_key_with_null_ties(spark):
    df = spark.createDataFrame([("k", 1, None, "b"), ("k", 1, "x", "a"), ("k", 0, "z", "c"), ("j", 5, None, None)],
                               "k string, t int, city string, name string")
    latest = {r.k: (r.t, r.city) for r in latest_per_key(df, ["k"], [F.col("t"), F.col("city")]).collect()}
    first = {r.k: (r.t, r.city) for r in first_per_key(df, ["k"], [F.col("t"), F.col("city")]).collect()}
    assert latest == {"k": (1, "x"), "j": (5, None)}
    assert first == {"k": (0, "z"), "j": (5, None)}


def test_id_gaps_across_buckets(spark):
    ids = [1, 2, 5, 6, 7, 20, 21, 40, 41, 42, 60]
    df = spark.createDataFrame([(i,) for i in ids + [5, 5]], "id long")
    got = sorted(tuple(r) for r in id_gaps(df, "id", bucket_size=8).collect())
    expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    assert got == expected


def test_neighbours_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(f"k{rng.randint(0, 2)}", i, rng.randint(0, 20) + rng.random()) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = {r.t: (r.prev_value, r.next_value)
           for r in neighbours(df, ["k"], F.floor(F.col("t") / 17), [F.col("t")], "v").collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((t, v) for k, t, v in rows if k == key)
        for i, (t, _) in enumerate(seq):
            assert got[t] == (seq[i - 1][1] if i else None, seq[i + 1][1] if i + 1 < len(seq) else None)


def test_lookup_defaults_and_strict(spark):
    prod = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "product_id long, category_id int")
    cats = spark.createDataFrame([(10, "A"), (10, "A")], "category_id int, category_name string")
    out = lookup(prod, cats, "category_id", "category_id", "category_name", "name", default="Unknown")
    assert sorted((r.product_id, r.name) for r in out.collect()) == [(1, "A"), (2, "Unknown"), (3, "Unknown")]
    strict = lookup(prod, cats, "category_id", "category_id", "category_name", "name", strict=True)
    try:
        strict.collect()
        raise AssertionError("strict lookup must fail on a miss")
    except Exception as exc:
        assert "no match" in str(exc)


def test_denormalize_keeps_unmatched_and_null_values(spark):
    fact = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "id int, c long")
    dim = spark.createDataFrame([(7, None, "x")], "k long, name string, city string")
    out = {r.id: (r.name, r.city) for r in denormalize(fact, dim, fact["c"], "k", ["name", "city"]).collect()}
    assert out == {1: (None, "x"), 2: (None, None), 3: (None, None)}


def test_gate_files_rejects_whole_file(spark):
    df = spark.createDataFrame([("f1", "a", 1), ("f1", "", 2), ("f2", "b", 3), ("f3", None, -1)],
                               "f string, name string, age int")
    rules = [Rule("name_empty", F.col("name").isNull() | (F.trim("name") == "")),
             Rule("age_invalid", F.col("age").isNull() | (F.col("age") < 0))]
    accepted, report = gate_files(df, rules, "f")
    assert sorted(r.f for r in accepted.collect()) == ["f2"]
    rep = {r.f: (r.row_count, r.bad_rows, r.accepted, list(r.failed_rules)) for r in report.collect()}
    assert rep == {"f1": (2, 1, False, ["name_empty"]), "f2": (1, 0, True, []),
                   "f3": (1, 1, False, ["age_invalid", "name_empty"])}


def test_check_contract_counts_all_rows(spark):
    from pyspark.sql.types import IntegerType, StringType
    df = spark.createDataFrame([("1", None), ("x", 3), (None, 4)], "id string, age int")
    out = {r.column_name: tuple(r)[1:] for r in check_contract(df, [
        ColumnSpec("id", StringType(), True, r"^\d+$"), ColumnSpec("age", IntegerType(), False),
        ColumnSpec("bad-name", StringType(), False)]).collect()}
    assert out == {"id": (True, True, True, 1, 1), "age": (True, True, True, 0, 0),
                   "bad-name": (False, False, False, 0, 0)}


def test_reading_parser(spark):
    # Made-up sensor lines for the test, some deliberately malformed.
    rows = ["a,0", "a,100", "a,101", "a,x", "b, 7.5e1 ,", ",,", "", "c,1,2", " K,5"]
    out = spark.createDataFrame([(r,) for r in rows], "d string").select(parse_reading("d").alias("p")).collect()
    got = [None if r.p is None else (r.p.key, r.p.value) for r in out]
    assert got == [("a", 0.0), ("a", 100.0), ("a", 101.0), None, ("b", 75.0), None, None, None, (" K", 5.0)]


def test_weblog_parser_exact_keys(spark):
    # Made-up web-log payloads for the test.
    good = ('{"ip": "1.2.3.4", "user_id": "u", "lat": 1.5, "lng": "2", "timestamp": "2024-03-04T00:00:01Z", '
            '"http_request": "GET /", "http_response": "200", "num_bytes": 10, "user_agent": "x"}')
    extra = good[:-1] + ', "extra": 1}'
    missing = good.replace('"user_agent": "x"', '"ua": "x"')
    rows = [(good,), (extra,), (missing,), (good[:40],), ("ping",), ("",)]
    out = [r.p for r in spark.createDataFrame(rows, "d string").select(parse_weblog("d").alias("p")).collect()]
    assert out[0] is not None and out[0].http_response == 200 and out[0].lng == 2.0
    assert out[1:] == [None] * 5


def test_review_parser(spark):
    # Made-up review payloads for the test, some deliberately invalid.
    base = '{"book_id": "1", "title": "t", "author": "a", "review_text": "r", '
    rows = [base + '"rating": "4.5", "timestamp": 3600.9}', base + '"rating": 6, "timestamp": 1}',
            base + '"rating": 2, "timestamp": "12.5"}', base + '"rating": 2, "timestamp": "7"}', base]
    out = [r.p for r in spark.createDataFrame([(r,) for r in rows], "d string")
           .select(parse_review("d").alias("p")).collect()]
    assert out[0].rating == 4.5 and out[0].event_ts == ts("1970-01-01T01:00:00").replace(tzinfo=None)
    assert out[1] is None and out[2] is None and out[3] is not None and out[4] is None


def test_text_helpers(spark):
    df = spark.createDataFrame([("000",), ("0012",), ("12",), ("2023-02-30",), ("2023-2-3",), ("a@b.com\n",)],
                               "v string")
    out = df.select(strip_leading_zeros("v").alias("z"), strict_date("v").alias("d"),
                    full_match("v", EMAIL_PATTERN).alias("m")).collect()
    assert [r.z for r in out[:3]] == ["0", "12", "12"]
    assert out[3].d is None and out[4].d is None and out[5].m is False


def test_next_period_ignores_gaps(spark):
    ev = spark.createDataFrame([("landing/flights/201510.zip", "finalize", "success"),
                                ("landing/flights/201512.zip", "finalize", "success"),
                                ("landing/flights/201613.zip", "finalize", "success"),
                                ("landing/flights/201701.zip", "finalize", "failed")],
                               "file_name string, event_type string, status string")
    assert tuple(next_period(ev).first()) == ("2016", "01")


def test_delivery_tracking(spark):
    ev = spark.createDataFrame([
        (1, "f", "finalize", ts("2024-01-01T00:00:00"), "failed", "boom"),
        (2, "f", "finalize", ts("2024-01-02T00:00:00"), "success", None),
        (3, "f", "finalize", ts("2024-01-03T00:00:00"), None, None),
        (4, "f", "finalize", ts("2024-01-04T00:00:00"), "success", None),
        (5, "g", "finalize", ts("2024-01-01T00:00:00"), "failed", "e1"),
        (6, "g", "finalize", ts("2024-01-02T00:00:00"), "failed", "e2"),
        (7, "g", "delete", ts("2024-01-03T00:00:00"), "success", None)],
        "event_id long, file_name string, event_type string, event_ts timestamp, status string, error_message string")
    out = {r.file_name: r for r in track_deliveries(ev).collect()}
    assert out["f"].success and out["f"].error_message == "boom" and out["f"].attempt_count == 4
    assert len(out["f"].duplication_attempts) == 2 and out["f"].duplication_attempts[0] > out["f"].duplication_attempts[1]
    assert not out["g"].success and out["g"].error_message == "e2" and out["g"].attempt_count == 2


def test_chunking_round_trip(spark):
    text = "".join(chr(0x61 + i % 26) if i % 7 else "é" for i in range(2600))
    df = spark.createDataFrame([(1, text), (2, "short"), (3, ""), (4, None)], "doc_id long, text string")
    parts = sorted(chunk_documents(df, "text", 1000, 200).collect(), key=lambda r: (r.doc_id, r.chunk_index))
    doc1 = [r.passage for r in parts if r.doc_id == 1]
    assert len(doc1) == 3 and doc1[0] + "".join(p[200:] for p in doc1[1:]) == text
    assert [r.passage for r in parts if r.doc_id == 2] == ["short"]
    assert not [r for r in parts if r.doc_id in (3, 4)]


def test_grade_answers_keeps_zero_scores(spark):
    key = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "question_id int, correct_answer string")
    ans = spark.createDataFrame([("s1", 1, "a"), ("s1", 2, "c"), ("s1", 2, "b"), ("s2", 1, "x"), ("s3", 2, "b")],
                                "submission_id string, question_id int, answer string")
    out = {r.submission_id: r.score for r in grade_answers(ans, key).collect()}
    assert out == {"s1": 1.0, "s2": 0.0, "s3": 0.5}


def test_global_positions_match_a_sort(spark):
    from tessera.operators.windows import global_positions
    rng = random.Random(9)
    rows = [(rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = {(r.a, r.b): r.position for r in global_positions(df, ["a", "b"]).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(rows))}


def test_load_latest_reads_only_a_valid_newest_file(spark, tmp_path):
    import pytest
    from tessera.plans.landing import BadLandingFile, latest_file, load_latest
    root = tmp_path / "bucket"
    spark.createDataFrame([(1,)], "id int").write.parquet(str(root / "landing/orders/orders_2.parquet"))
    ev = spark.createDataFrame([
        (1, "landing/orders/orders_1.parquet", "finalize", ts("2024-01-01T00:00:00")),
        (2, "landing/orders/orders_2.parquet", "finalize", ts("2024-01-02T00:00:00")),
        (3, "landing/shoppers/shoppers_1.parquet", "finalize", ts("2024-01-01T00:00:00")),
        (4, "landing/shoppers/_tmp_shoppers_2.parquet", "finalize", ts("2024-01-03T00:00:00"))],
        "event_id long, file_name string, event_type string, event_ts timestamp")
    choices = latest_file(spark, ev)
    assert load_latest(spark, choices, "orders", str(root)).count() == 1
    with pytest.raises(BadLandingFile):
        load_latest(spark, choices, "shoppers", str(root))
    with pytest.raises(BadLandingFile):
        load_latest(spark, choices, "trips", str(root))
