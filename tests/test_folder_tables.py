"""Streaming jobs on tables that are folders of files."""

import datetime as dt

import pytest

from tessera.streaming import deliveries, timed


def at(minute, second):
    return dt.datetime(2024, 3, 4, 0, minute, second, tzinfo=dt.timezone.utc)


# Made-up messages for the test.
VISIT = ('{"ip": "1.2.3.4", "user_id": "u", "lat": 1.5, "lng": 2.5, "timestamp": "2024-03-04T00:00:01Z", '
         '"http_request": "GET /cart HTTP/1.1", "http_response": 200, "num_bytes": 10, "user_agent": "x"}')
MESSAGES = {"readings": [("1", at(0, 10), "a,10"), ("2", at(0, 50), "a,20"), ("3", at(5, 1), "b,30")],
            "hit_messages": [("1", at(0, 2), VISIT), ("2", at(0, 3), "ping")]}
EVENTS = [(1, "finalize", "a.csv", at(0, 1), "success", None), (2, "finalize", "b.csv", at(0, 2), "failure", "late")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows in MESSAGES.items():
        spark.createDataFrame(rows, "message_id string, publish_time timestamp, data string").repartition(2).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame(EVENTS, "event_id long, event_type string, file_name string, event_ts timestamp, status string, error_message string") \
        .repartition(2).write.parquet(f"{path}/file_events.parquet")
    return path


@pytest.mark.parametrize("job, rows", [
    (timed.abandoned_cart_alerts, 1),
    (deliveries.delivery_status_stream, 2),
    (timed.early_pane_means_stream, 3),
])
def test_stream_reads_all_files_of_a_table(spark, folder, job, rows):
    assert job(spark, folder).count() == rows
