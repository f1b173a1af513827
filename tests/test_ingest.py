"""Loaders on files built here: exactly-once ledger loads, schema evolution, registry, envelopes."""

import datetime as dt
import os

import pytest
from tessera.sources.sinks import SchemaChangeRefused, append_evolving, read_evolving

UTC = dt.timezone.utc


def _parquet_file(spark, df, folder, name):
    import glob
    import shutil
    stage = os.path.join(folder, "_stage_" + name)
    df.coalesce(1).write.parquet(stage)
    shutil.copy(glob.glob(os.path.join(stage, "part-*.parquet"))[0], os.path.join(folder, name))


def test_append_with_new_columns_and_refused_type_change(spark, tmp_path):
    target = str(tmp_path / "t")
    append_evolving(spark.createDataFrame([(1, "a")], "id long, x string"), target)
    append_evolving(spark.createDataFrame([(2, "b", 5)], "id long, x string, y int"), target)
    with pytest.raises(SchemaChangeRefused):
        append_evolving(spark.createDataFrame([("3", "c")], "id string, x string"), target)
    rows = sorted(tuple(r) for r in read_evolving(spark, target).select("id", "x", "y").collect())
    assert rows == [(1, "a", None), (2, "b", 5)]


def test_announced_files_load_once_and_failures_are_retried(spark, tmp_path):
    from tessera.plans.landing import load_announced
    out = str(tmp_path / "out")
    at = lambda minute: dt.datetime(2024, 3, 4, 0, minute, tzinfo=dt.timezone.utc)
    delivered = spark.createDataFrame([("a.csv", 1), ("a.csv", 1), ("b.csv", 2)], "source_file string, x int")
    notices = [(1, at(1), "a.csv", "failed", "full"), (2, at(2), "a.csv", "success", None), (3, at(3), "a.csv", "success", None),
               (4, at(4), "b.csv", None, None), (5, at(5), "b.csv", "success", None)]
    frame = lambda rows: spark.createDataFrame(rows, "event_id long, event_ts timestamp, source_file string, status string, error_message string")
    for seen in (notices[:4], notices, notices):
        rows = load_announced(frame(seen), delivered, out)
    assert sorted((r.source_file, r.x, r.event_id) for r in rows.collect()) == [("a.csv", 1, 2), ("a.csv", 1, 2), ("b.csv", 2, 5)]
    outcomes = {r.event_id: r.outcome for r in spark.read.parquet(f"{out}/outcomes").collect()}
    assert outcomes == {1: "failed", 2: "loaded", 3: "duplicate", 4: "failed", 5: "loaded"}


def test_a_batch_delivered_twice_changes_no_daily_sales(spark, tmp_path):
    from tessera.plans.history import apply_order_batch, daily_sales
    store = str(tmp_path / "store")
    at = lambda day: dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    schema = "order_id long, line_number int, quantity long, unit_price double, order_ts timestamp, ingested_at timestamp"
    first = spark.createDataFrame([(1, 1, 2, 5.0, at(1), at(2)), (2, 1, 1, 3.0, at(1), at(2))], schema)
    moved = spark.createDataFrame([(1, 1, 1, 5.0, at(3), at(4)), (2, 1, None, 3.0, at(1), at(4))], schema)
    for number, batch in enumerate((first, moved, first, moved)):
        apply_order_batch(batch, number, store)
    apply_order_batch(moved, 3, store)
    assert [tuple(r) for r in daily_sales(spark, store).collect()] == [(dt.date(2024, 3, 3), 1, 5.0, 5.0)]
