"""Parsers for bus payloads: web-log JSON, ``key,value`` sensor lines and review JSON.

Each parser returns columns, never raises, and marks a payload that does not parse with
NULL, so one malformed message can neither stop a job nor reach a typed table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import col_, full_match

# The nine keys of a web-server log record, in record order.
WEBLOG_KEYS = ["ip", "user_id", "lat", "lng", "timestamp", "http_request",
               "http_response", "num_bytes", "user_agent"]

# Keys a book review message must carry.
REVIEW_KEYS = ["book_id", "title", "author", "review_text", "rating", "timestamp"]

_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


_INSTANT = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?"


def _vget(v: Column, key: str, type_: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", type_)


def _vtype(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def holds_keys(found: Column, keys: list[str], exact: bool = False) -> Column:
    """``found``, the keys of a JSON object, has all ``keys`` (``exact``: and no other or repeated key)."""
    present = F.coalesce(F.size(F.array_except(F.array(*[F.lit(k) for k in keys]), found)) == 0, F.lit(False))
    if not exact:
        return present
    return present & (F.size(found) == len(keys)) & (F.size(F.array_distinct(found)) == len(keys))


def has_keys(data: Column | str, keys: list[str], exact: bool = False) -> Column:
    """The JSON object text carries all ``keys``; text that is not a JSON object has none."""
    return holds_keys(F.json_object_keys(col_(data)), keys, exact)


def json_number(v: Column, key: str, type_: str = "double") -> Column:
    """A number or numeric text; integers must be written without a fraction.  Booleans are no numbers."""
    text = _vget(v, key, "string")
    return F.when(full_match(text, _DECIMAL if type_ == "double" else r"[+-]?\d+"), text).try_cast(type_)


def parsed_once(data: Column, record: Callable[[Column], Column], valid: Callable[[Column, Column], Column]) -> Column:
    """An array with the one record that ``record`` builds from the JSON value, or with NULL.

    ``valid`` judges the record and the object's keys.  Exploding the array before any
    filter keeps the optimizer from copying the parse into it, so a payload is parsed once.
    """
    read = F.array(F.struct(F.try_parse_json(data).alias("v"), F.json_object_keys(data).alias("keys")))
    built = F.transform(read, lambda x: F.struct(record(x["v"]).alias("record"), x["keys"].alias("keys")))
    return F.transform(built, lambda x: F.when(valid(x["record"], x["keys"]), x["record"]))


def _weblogs(data: Column, extra_keys_ok: bool) -> Column:
    def record(v: Column) -> Column:
        time = _vget(v, "timestamp", "string")
        return F.struct(*[_vget(v, k, "string").alias(k) for k in ("ip", "user_id")],
                        *[json_number(v, k).alias(k) for k in ("lat", "lng")],
                        F.when(full_match(time, _INSTANT), time).try_cast("timestamp").alias("event_ts"),
                        _vget(v, "http_request", "string").alias("http_request"),
                        *[json_number(v, k, "bigint").alias(k) for k in ("http_response", "num_bytes")],
                        _vget(v, "user_agent", "string").alias("user_agent"))

    def valid(log: Column, keys: Column) -> Column:
        ok = holds_keys(keys, WEBLOG_KEYS, exact=not extra_keys_ok)
        for name in ("lat", "lng", "event_ts", "http_response", "num_bytes"):
            ok = ok & log[name].isNotNull()
        return ok

    return parsed_once(data, record, valid)


def parse_weblog(data: Column | str, extra_keys_ok: bool = False) -> Column:
    """Web-log JSON → struct of the nine typed fields, or NULL when it does not parse.

    The object must have exactly the nine keys (``extra_keys_ok``: at least them); lat
    and lng must read as numbers, http_response and num_bytes as integers (numeric
    strings accepted) and timestamp as an ISO-8601 date and time.
    """
    return F.get(_weblogs(col_(data), extra_keys_ok), 0)


def with_weblog(df: DataFrame, data: str = "data", out: str = "log", extra_keys_ok: bool = False) -> DataFrame:
    """Add ``out``, the struct of ``parse_weblog``, at the cost of one JSON parse per message."""
    return df.withColumn(out, F.explode(_weblogs(F.col(data), extra_keys_ok)))


def parse_reading(data: Column | str) -> Column:
    """``key,value`` sensor text → struct(key, value), or NULL.

    Trailing empty fields are dropped; exactly two fields must remain; the key is kept
    as written; the value is trimmed and must be a decimal number, exponent allowed.
    """
    fields = F.split(F.regexp_replace(col_(data), r",+\z", ""), ",", -1)
    raw = F.trim(F.get(fields, 1))
    ok = (F.size(fields) == 2) & full_match(raw, _DECIMAL)
    return F.when(ok, F.struct(F.get(fields, 0).alias("key"), raw.cast("double").alias("value")))


def _reviews(data: Column) -> Column:
    def record(v: Column) -> Column:
        time = F.when(_vtype(v, "timestamp") != F.lit("BOOLEAN"), _vget(v, "timestamp", "bigint"))
        return F.struct(_vget(v, "book_id", "string").alias("book_id"), json_number(v, "rating").alias("rating"),
                        F.timestamp_seconds(time).alias("event_ts"), _vget(v, "review_text", "string").alias("review_text"))

    return parsed_once(data, record, lambda r, keys: holds_keys(keys, REVIEW_KEYS) & r["rating"].between(0, 5) & r["event_ts"].isNotNull())


def parse_review(data: Column | str) -> Column:
    """Review JSON → struct(book_id, rating, event_ts, review_text), or NULL when invalid.

    Valid: a JSON object with the six review keys, rating a number (numeric text too)
    within [0, 5], timestamp an integer, a number (fraction truncated) or integer text.
    """
    return F.get(_reviews(col_(data)), 0)


def with_review(df: DataFrame, data: str = "data", out: str = "review") -> DataFrame:
    """Add ``out``, the struct of ``parse_review``, at the cost of one JSON parse per message."""
    return df.withColumn(out, F.explode(_reviews(F.col(data))))


def review_text(data: Column | str) -> Column:
    """The ``review_text`` of a JSON object when it is a string, else NULL."""
    v = F.try_parse_json(col_(data))
    return F.when(_vtype(v, "review_text") == F.lit("STRING"), _vget(v, "review_text", "string"))
