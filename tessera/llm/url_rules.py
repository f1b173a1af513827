"""Allow and block rules for URLs, held in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000


class RuleTrie:
    """Rules by reversed host labels, then by whole path segments, then by the last segment's beginning."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".") if host else []):
                node = node.setdefault(("host", label), {})
            *segments, tail = path.split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            node.setdefault("ends", {})[tail] = (f"{host}{path}", verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Name and verdict of the longest rule that fits: most host labels first, then the longest path."""
        found, node = (None, None), self.root
        labels = reversed(host.split(".") if host else [])
        while node is not None:
            found = self._on_path(node, path) or found
            label = next(labels, None)
            node = None if label is None else node.get(("host", label))
        return found

    @staticmethod
    def _on_path(node: dict, path: str) -> tuple[str, str] | None:
        found, segments = None, path.split("/")
        for i, segment in enumerate(segments):
            ends = node.get("ends", {})
            if ends:
                rest = "/".join(segments[i:])
                fits = [tail for tail in ends if rest.startswith(tail)]
                found = ends[max(fits, key=len)] if fits else found
            node = node.get(("path", segment))
            if node is None:
                break
        return found


def url_host(url: str | Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow",
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every row's host, path, the longest rule that fits it and the verdict.

    ``rules`` are ``(verdict, host, path)``: a rule fits its host and all subdomains, if the
    URL's path starts with the rule's.  Without a fitting rule, ``rule`` is null and
    ``default`` holds.  The trie is sent to all tasks; more than ``MAX_RULES`` rules are
    refused.  Null URLs and URLs without ``://`` have an empty host and path.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are sent to the tasks")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.match(h, p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array([r for r, _ in found], pa.string()),
                                   pa.array([v or default for _, v in found], pa.string())],
                                  names=[*batch.schema.names, "rule", "verdict"])

    rows = pages.select(F.col(id_col), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
