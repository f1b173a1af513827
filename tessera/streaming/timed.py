"""Streams that act when something is due, even if nothing more arrives for it.

Each key keeps a small state and a timer in Spark's state store (RocksDB).  Time is event
time: it moves on with the messages of all keys and with the marks in a clock folder, so
a job whose input has ended can let time run on until everything is decided.  State goes
with its timer, and both survive a restart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tessera.functions.messages import with_weblog
from tessera.plans.messages import WEBLOG_PARSES_SQL
from tessera.session import workspace
from tessera.sources.readers import read_if_present
from tessera.streaming.jobs import REDELIVERY_HORIZON, parsed_reading_rows
from tessera.streaming.runner import first_deliveries, run

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MINUTE = 60_000_000  # microseconds
_DELAY = "1 minute"


class OpenCarts(StatefulProcessor):
    """One user's open cart; it is abandoned once ``limit`` microseconds pass without a request for it."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.cart = handle.getValueState("cart", "opened long, latest long, requests long")

    def _alert(self, user: str, cart: tuple) -> Row:
        return Row(user_id=user, opened=cart[0], latest=cart[1], requests=cart[2])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:  # marks of the clock
            return
        before = cart = self.cart.get()
        for at, checkout in sorted((r.at, r.checkout) for r in rows):
            if cart and at - cart[1] > self.limit:
                yield self._alert(key[0], cart)
                cart = None
            if checkout:
                cart = None
            else:
                cart = (cart[0], at, cart[2] + 1) if cart else (at, at, 1)
        if before:
            self.handle.deleteTimer(self._due(before))
        if cart:
            self.cart.update(cart)
            self.handle.registerTimer(self._due(cart))
        elif before:
            self.cart.clear()

    def _due(self, cart: tuple) -> int:
        return (cart[1] + self.limit) // 1000 + 1

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        cart = self.cart.get()
        self.cart.clear()
        yield self._alert(key[0], cart)

    def close(self) -> None:
        pass


class EarlyPanes(StatefulProcessor):
    """Means of one key's window, fired ``delay`` microseconds after a pane's first value and when the window ends."""

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pane = handle.getValueState("pane", "due long, total double, n long")

    def _fired(self, key, pane: tuple) -> Row:
        return Row(key=key[0], window_end=key[1], fired=pane[0], mean_value=pane[1] / pane[2], pane_rows=pane[2])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None or key[1] <= timerValues.getCurrentWatermarkInMs() * 1000:  # a clock's mark, or a window that is over
            return
        before = pane = self.pane.get()
        for at, value in sorted((r.at, r.value) for r in rows):
            if pane and at >= pane[0]:
                yield self._fired(key, pane)
                pane = None
            pane = (pane[0], pane[1] + value, pane[2] + 1) if pane else (min(at + self.delay, key[1]), value, 1)
        if before:
            self.handle.deleteTimer(before[0] // 1000)
        self.pane.update(pane)
        self.handle.registerTimer(pane[0] // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        pane = self.pane.get()
        self.pane.clear()
        yield self._fired(key, pane)

    def close(self) -> None:
        pass


def _timed(events: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str, out: str, trigger: dict | None, ended: bool,
           run_on: int) -> DataFrame:
    """Run ``processor`` over ``events`` (keys, ``ts``, ``at`` and values) and return all that it has written so far.

    With ``ended`` the input is over: a mark ``run_on`` microseconds after the latest event is
    put on the clock, and what falls due until then is decided as well.  Later events would
    come too late then.
    """
    spark, clock, target = events.sparkSession, f"{out}/clock", f"{out}/results"
    if read_if_present(spark, clock) is None:
        spark.createDataFrame([], "ts timestamp").write.parquet(clock)
    marks = spark.readStream.schema("ts timestamp").parquet(clock)
    marks = marks.select("ts", *(F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema if f.name != "ts"))
    timed = events.unionByName(marks).withWatermark("ts", _DELAY).groupBy(*keys) \
        .transformWithState(processor, schema, outputMode="append", timeMode="eventTime")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only store with timers; a started query keeps it
    try:
        writer = lambda: timed.writeStream.outputMode("append").format("parquet").option("path", target)
        query = run(writer(), f"{out}/_checkpoints/timed", trigger)
        if ended and not query.isActive:
            last = spark.read.parquet(f"{out}/first").agg(F.max("publish_time").alias("ts")).where("ts is not null")
            last.select(F.timestamp_micros(F.unix_micros("ts") + run_on + 2 * MINUTE).alias("ts")).write.mode("append").parquet(clock)
            run(writer(), f"{out}/_checkpoints/timed", trigger)
    finally:
        spark.conf.set(PROVIDER, before)
    return spark.read.schema(schema).parquet(target)


def abandoned_cart_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                          glob: str | None = None, limit_minutes: int = 30, ended: bool = True,
                          horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Users who opened their cart and then neither returned to it nor checked out within ``limit_minutes``.

    ``/cart`` opens a cart or keeps it open, ``/checkout`` closes it; other requests and
    unreadable messages do nothing.  The time of a request is its publish time.  Pass
    ``ended=False`` if more messages will follow a run that drains its input.
    """
    out = out_dir or workspace(spark, "abandoned_cart_alerts")
    hits = with_weblog(first_deliveries(spark, data_dir, glob or "hit_messages.parquet", out, horizon, trigger))
    path = F.get(F.split("log.http_request", " "), 1)
    events = hits.where(F.col("log.user_id").isNotNull() & path.isin("/cart", "/checkout")) \
        .select(F.col("log.user_id").alias("user_id"), F.col("publish_time").alias("ts"), F.unix_micros("publish_time").alias("at"), (path == "/checkout").alias("checkout"))
    limit = limit_minutes * MINUTE
    found = _timed(events, ["user_id"], OpenCarts(limit), "user_id string, opened long, latest long, requests long", out, trigger, ended, limit)
    return found.select("user_id", F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros("latest").alias("last_cart_at"),
                        F.col("requests").alias("cart_requests"))


def early_pane_means_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                            glob: str | None = None, delay_seconds: int = 30, ended: bool = True,
                            horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Early means of valid readings per sensor and minute: each pane covers only what came since the last one.

    A pane fires ``delay_seconds`` after its first reading or when its minute ends, whichever
    is first, also if no further reading arrives.  Readings of a minute that is over are dropped.
    """
    out = out_dir or workspace(spark, "early_pane_means_stream")
    readings = parsed_reading_rows(first_deliveries(spark, data_dir, glob or "readings.parquet", out, horizon, trigger)).where("value between 0 and 100")
    at = F.unix_micros("publish_time")
    events = readings.select("key", (at - F.pmod(at, F.lit(MINUTE)) + MINUTE).alias("window_end"), F.col("publish_time").alias("ts"), at.alias("at"), "value")
    found = _timed(events, ["key", "window_end"], EarlyPanes(delay_seconds * 1_000_000),
                   "key string, window_end long, fired long, mean_value double, pane_rows long", out, trigger, ended, MINUTE)
    return found.select("key", F.timestamp_micros("window_end").alias("window_end"), F.timestamp_micros("fired").alias("fired_at"), "mean_value", "pane_rows")


# Reference SQL (DuckDB) over the whole hit_messages table.
ABANDONED_CART_ALERTS_SQL = f"""
WITH first AS (SELECT * FROM hit_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time, data) = 1),
p AS (SELECT publish_time AS ts, CASE WHEN {WEBLOG_PARSES_SQL} THEN data::JSON END AS log FROM first),
e AS (SELECT log ->> '$.user_id' AS user_id, ts, string_split(log ->> '$.http_request', ' ')[2] AS path FROM p),
c AS (SELECT *, path = '/checkout' AS checkout FROM e WHERE path IN ('/cart', '/checkout') AND user_id IS NOT NULL),
n AS (SELECT *, lag(ts) OVER w AS before, lag(checkout) OVER w AS after_checkout, lead(ts) OVER w AS next, lead(checkout) OVER w AS then_checkout
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY ts, checkout)),
g AS (SELECT *, sum(CASE WHEN NOT checkout AND (before IS NULL OR after_checkout OR ts - before > INTERVAL 30 MINUTE) THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts, checkout ROWS UNBOUNDED PRECEDING) AS cart FROM n)
SELECT user_id, min(ts) AS opened_at, max(ts) AS last_cart_at, count(*) AS cart_requests FROM g WHERE NOT checkout GROUP BY user_id, cart
HAVING NOT bool_or(coalesce(then_checkout AND next - ts <= INTERVAL 30 MINUTE, false))
"""
