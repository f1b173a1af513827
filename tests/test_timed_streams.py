"""Streams with timers: what is due comes without further input for its key, once, also across restarts."""

import json
import os

from test_streaming import t, write
from tessera.streaming import timed


def hit(number, user, minute, path):
    """A made-up web request; its publish time is what counts."""
    return (str(number), t(minute), json.dumps({"ip": "1.2.3.4", "user_id": user, "lat": 1.5, "lng": 2.5, "timestamp": "2024-03-04T00:00:00Z",
                                               "http_request": f"GET {path} HTTP/1.1", "http_response": 200, "num_bytes": 1, "user_agent": "x"}))


def test_abandoned_carts_are_reported_once_and_when_due(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)

    def run(name, rows, ended=False):
        write(spark, src, name, rows)
        found = timed.abandoned_cart_alerts(spark, src, out, glob="hits_*.parquet", ended=ended)
        return sorted((r.user_id, r.opened_at.minute, r.last_cart_at.minute, r.cart_requests) for r in found.collect())

    assert run("hits_1.parquet", [hit(1, "a", 0, "/cart"), hit(2, "a", 5, "/cart"), hit(3, "b", 1, "/cart"), hit(4, "c", 2, "/cart"),
                                  hit(5, "c", 3, "/checkout"), hit(6, "d", 4, "/")]) == []
    # only user b goes on, and exactly 30 minutes later; the time that this takes makes user a's cart due
    assert run("hits_2.parquet", [hit(7, "b", 31, "/cart"), hit(2, "a", 33, "/cart"), hit(8, "e", 45, "/cart"), hit(9, "f", 45, "/cart")]) == [("a", 0, 5, 2)]
    assert run("hits_3.parquet", [hit(10, "e", 50, "/checkout"), hit(11, "a", 51, "/cart")]) == [("a", 0, 5, 2)]
    assert run("hits_4.parquet", [hit(12, "g", 52, "/checkout")], ended=True) == [("a", 0, 5, 2), ("a", 51, 51, 1), ("b", 1, 31, 2), ("f", 45, 45, 1)]


def test_panes_fire_after_their_first_reading_and_cover_only_new_ones(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)

    def run(name, rows, ended=False):
        write(spark, src, name, rows)
        found = timed.early_pane_means_stream(spark, src, out, glob="r_*.parquet", ended=ended)
        return sorted((r.key, r.window_end.minute, r.fired_at.minute * 60 + r.fired_at.second, r.mean_value, r.pane_rows) for r in found.collect())

    first = [("a", 1, 40, 15.0, 2)]
    assert run("r_1.parquet", [("1", t(0, 10), "a,10"), ("2", t(0, 20), "a,20"), ("3", t(0, 45), "a,50"), ("4", t(0, 46), "b,1"), ("5", t(0, 47), "b,101")]) == first
    over = first + [("a", 1, 60, 50.0, 1), ("b", 1, 60, 1.0, 1)]
    assert run("r_2.parquet", [("6", t(4, 30), "c,70")]) == over
    assert run("r_3.parquet", [("7", t(0, 50), "a,90"), ("8", t(4, 40), "c,90")], ended=True) == over + [("c", 5, 300, 80.0, 2)]
