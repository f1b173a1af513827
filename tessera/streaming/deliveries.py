"""Streaming delivery-status tracker: a custom keyed state per landed file name.

Spark has no built-in operator for "first success wins, later deliveries are duplicates,
failures keep their message", so the rule runs in ``applyInPandasWithState``.  The state
store keeps each file's deliveries, since an event that arrives late can change which one
came first, and every micro-batch emits the status of the files it touched.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.session import workspace
from tessera.streaming.runner import latest_versions, message_stream, run, versioned_batches

STATUS_SCHEMA = ("file_name string, success boolean, first_success_ts timestamp, error_message string, "
                 "duplication_attempts array<timestamp>, attempt_count bigint")
STATE_SCHEMA = "deliveries string"


def _update(key, batches, state):
    """Add new events to a file's deliveries (microseconds, id, success, error) and report its status."""
    known = json.loads(state.get[0]) if state.exists else []
    for events in batches:
        for row in events.itertuples(index=False):
            error = None if pd.isna(row.error_message) else row.error_message
            known.append([int(pd.Timestamp(row.event_ts).as_unit("us").value // 1000), int(row.event_id), row.status == "success", error])
    known.sort(key=lambda event: event[:2])
    state.update((json.dumps(known),))
    first = next((i for i, event in enumerate(known) if event[2]), len(known))
    times = [pd.Timestamp(event[0], unit="us") for event in known]
    yield pd.DataFrame({"file_name": [key[0]], "success": [first < len(known)],
                        "first_success_ts": pd.Series(times[first:first + 1] or [pd.NaT], dtype="datetime64[us]"),
                        "error_message": [known[first - 1][3] if first else None],
                        "duplication_attempts": [times[first + 1:][::-1]], "attempt_count": [len(known)]})


def delivery_status(events: DataFrame) -> DataFrame:
    """Per file name, the status after every finalize event seen so far (update mode)."""
    fin = events.where(F.col("event_type") == "finalize") \
        .select("file_name", "event_id", "event_ts", "status", "error_message")
    return fin.groupBy("file_name").applyInPandasWithState(
        _update, STATUS_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def delivery_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           trigger: dict | None = None, glob: str | None = None) -> DataFrame:
    """Keep the delivery status table keyed by file name from a stream of landing events."""
    out = out_dir or workspace(spark, "delivery_status_stream")
    events = message_stream(spark, data_dir, glob or "file_events.parquet")
    run(delivery_status(events).writeStream.outputMode("update")
        .foreachBatch(versioned_batches(f"{out}/status")), f"{out}/_checkpoints/status", trigger)
    return latest_versions(spark, f"{out}/status", ["file_name"], STATUS_SCHEMA)
