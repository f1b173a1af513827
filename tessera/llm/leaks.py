"""Test items that leaked into documents: a containment search by the items' minimum hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import BITS, bit_filter, is_set, may_be_in
from tessera.llm.staging import staged, utf8
from tessera.llm.words import WordHasher, runs, shingle_sets, slices

_SHIFT = 64 - (BITS.bit_length() - 1)
_SLICE_BYTES = 1 << 20


def needed(n: int, percent: int) -> int:
    """The fewest of ``n`` shingles that make up ``percent`` of them."""
    return -(-n * percent // 100)


def minima(n: int, percent: int) -> int:
    """Minimum hashes kept for an item of ``n`` shingles.

    Items are partitioned by size at the powers of two, and a partition keeps what its
    largest size needs: one more than may be absent from a document that contains
    ``percent`` of the item.  Such a document therefore holds at least one of them.
    """
    most = (1 << n.bit_length()) - 1
    return min(n, most - needed(most, percent) + 1)


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document and item of which the document holds ``percent`` of the shingles or more.

    Shingles are ``shingle`` consecutive words, A-Z lower-cased; a text with fewer words has
    its whole sequence as its only one.  Signatures of whole documents cannot show an item
    that makes up a thousandth of them, so only items are reduced to minimum hashes, and
    every shingle of a document is looked up among these: in a bit filter of fixed size
    first (16 MB, sent to all tasks), then by a join.  Pairs found that way are confirmed
    on full shingle sets.  No pair is missed.

    Rows without an id, and items or documents without words, match nothing; rows that
    repeat an id and its text count once.  Returns ``<id_col>, item_id, n_shared, item_shingles``.
    """
    def item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), shingle, WordHasher(fold_case=True))
            yield pa.record_batch([batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                   pa.array([np.sort(s)[:minima(len(s), percent)].view(np.int64) if len(s) else [] for s in sets],
                                            pa.list_(pa.int64()))], names=["item", "shingles", "minima"])

    wanted = staged(items.select(F.col(item_id).cast("string").alias("item"), utf8(item_text).alias("text")).where("item is not null")
                    .mapInArrow(item_sets, "item string, shingles array<long>, minima array<long>"), "leaks")
    keys = wanted.select("item", F.explode("minima").alias("key"))
    sent = docs.sparkSession.sparkContext.broadcast(bit_filter(keys, F.shiftrightunsigned("key", _SHIFT)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, flags = WordHasher(fold_case=True), np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                words, bounds = hasher(texts[a:b])
                key, text = runs(words, shingle), np.repeat(np.arange(b - a), np.diff(bounds))
                whole = np.arange(len(key)) + shingle <= bounds[1:][text[:len(key)]]
                short = [i for i in range(b - a) if 0 < bounds[i + 1] - bounds[i] < shingle]
                key = np.concatenate([key[whole], *(runs(words[bounds[i]:bounds[i + 1]], int(bounds[i + 1] - bounds[i])) for i in short)])
                text = np.concatenate([text[:len(whole)][whole], np.array(short, np.int64)])
                hit = is_set(flags, (key >> np.uint64(_SHIFT)).astype(np.int64))
                yield pa.record_batch([pa.array(ids[a:b][text[hit]], pa.int64()), pa.array(key[hit].view(np.int64))], names=["id", "key"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")).where("id is not null")
    pairs = texts.mapInArrow(look_up, "id long, key long").distinct().join(keys, "key").select("id", "item").distinct()
    tests = staged(pairs.join(wanted.select("item", "shingles"), "item").groupBy("id")
                   .agg(F.collect_list(F.struct("item", "shingles")).alias("tests")), "leaks")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            rows = []
            for doc, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                has = shingle_sets([text], shingle, hasher)[0].view(np.int64)
                for test in own:
                    shared = int(np.isin(test["shingles"], has).sum())
                    if shared >= needed(len(test["shingles"]), percent):
                        rows.append((doc, test["item"], shared, len(test["shingles"])))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                  names=["id", "item", "n_shared", "item_shingles"])

    found = may_be_in(texts, tests.select("id"), "id").join(tests, "id").mapInArrow(confirm, "id long, item string, n_shared long, item_shingles long").distinct()
    return found.select(F.col("id").alias(id_col), F.col("item").cast(items.schema[item_id].dataType).alias("item_id"),
                        "n_shared", "item_shingles")
