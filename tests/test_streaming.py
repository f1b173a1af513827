"""Streaming jobs on message files built here: late rows, redeliveries and restarts."""

import datetime as dt

UTC = dt.timezone.utc
SCHEMA = "message_id string, publish_time timestamp, data string"


def t(minutes, seconds=0):
    return dt.datetime(2024, 3, 4, 0, minutes, seconds, tzinfo=UTC)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{name}")
    import glob
    import shutil
    part = glob.glob(f"{folder}/_stage_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}")


def test_streamed_delivery_status_equals_batch_tracking(spark, sf, tmp_path):
    from tessera.plans.landing import track_deliveries
    from tessera.session import Tables
    from tessera.streaming.deliveries import delivery_status_stream
    streamed = delivery_status_stream(spark, sf, str(tmp_path / "out"))
    batch = track_deliveries(Tables(spark, sf)("file_events"))
    cols = ["file_name", "success", "first_success_ts", "error_message", "duplication_attempts", "attempt_count"]
    a, b = streamed.select(*cols), batch.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_delivery_status_does_not_depend_on_arrival(spark, tmp_path):
    from tessera.plans.landing import track_deliveries
    from tessera.streaming.deliveries import delivery_status_stream
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    schema = "event_id long, event_ts timestamp, event_type string, file_name string, status string, error_message string"
    arrivals = [[(5, t(5), "finalize", "a", "success", None), (2, t(2), "finalize", "b", "failed", "late")],
                [(3, t(3), "finalize", "a", "failed", "full"), (1, t(1), "finalize", "b", None, None)],
                [(4, t(4), "finalize", "a", "success", None), (6, t(6), "finalize", "a", "failed", "again")]]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        streamed = delivery_status_stream(spark, src, out, glob="*.parquet")
    expected = track_deliveries(spark.read.parquet(src)).select(*streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, expected.collect()))


def test_person_messages_resume_without_loss_or_repeats(spark, tmp_path):
    from tessera.streaming.people import load_person_messages
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for rows in ([("1,Ann,30",), ("x,Bo,4",)], [("1,Ann,30",), ("2",)]):
        spark.createDataFrame(rows, "data string").coalesce(1).write.mode("append").parquet(src)
        result = load_person_messages(spark, src, out)
    found = sorted((r.message, list(r.errors)) for r in load_person_messages(spark, src, out).collect())
    assert found == sorted((r.message, list(r.errors)) for r in result.collect()) == [
        ("1,Ann,30", []), ("1,Ann,30", []), ("2", ["2"]), ("x,Bo,4", ["Invalid data type for id: x"])]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/people").select("id", "name", "age").collect()] == [(1, "Ann", 30)] * 2


def _hit(second):
    # Made-up web-log payload for the test.
    stamp = (dt.datetime(2024, 3, 4, tzinfo=UTC) + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return ('{"ip": "1.2.3.4", "user_id": "u", "lat": 1.5, "lng": 2.5, "timestamp": "%s", '
            '"http_request": "GET /", "http_response": 200, "num_bytes": 10, "user_agent": "x"}' % stamp)
