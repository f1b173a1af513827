"""Removal of long passages that an earlier document already holds, word by word."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged, utf8
from tessera.llm.words import WordHasher, mix, runs, slices

_ROWS = 3
_BLOCK_CELLS = 1 << 18
_SLICE_BYTES = 4 << 20
_HELD_WINDOWS = 2_000_000


def anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window that lies in one text: its start, its text's number and its anchor.

    The anchor is the smallest hash among the window's inner runs of half its length.
    Equal windows have equal anchors, and neighbours mostly share theirs, so counting
    anchors bounds the count of each window from above with far fewer entries.
    """
    half = (window + 1) // 2
    inner = runs(words, half)
    span, width = window - half + 1, 1
    while width < span:
        step = min(width, span - width)
        inner = np.minimum(inner[:-step], inner[step:]) if len(inner) > step else inner[:0]
        width += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.arange(max(0, len(words) - window + 1))
    inside = start + window <= bounds[1:][text[:len(start)]]
    start = start[inside]
    return start, text[start], inner[start]


def cells(keys: np.ndarray, width: int) -> np.ndarray:
    """The counter that each of the sketch's rows has for each key."""
    return np.stack([r * width + (mix(keys + np.uint64(r + 1)) % np.uint64(width)).astype(np.int64) for r in range(_ROWS)])


def _sketcher(window: int, width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's count-min sketch, counting to two, as its non-empty blocks."""
        hasher, counts = WordHasher(), np.zeros(_ROWS * width, np.uint8)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                _, text, anchor = anchors(*hasher(texts[a:b]), window)
                if len(anchor):
                    order = np.lexsort((text, anchor))
                    text, anchor = text[order], anchor[order]
                    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
                    for row in cells(anchor[new], width):
                        cell, n = np.unique(row, return_counts=True)
                        counts[cell] = np.minimum(2, counts[cell] + np.minimum(n, 2).astype(np.uint8))
        blocks = [(i, counts[i * _BLOCK_CELLS:(i + 1) * _BLOCK_CELLS]) for i in range(-(-len(counts) // _BLOCK_CELLS))]
        for i, block in blocks:
            if block.any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([zlib.compress(_packed(block), 1)], pa.binary())],
                                      names=["block", "counts"])
    return sketch


def _packed(counts: np.ndarray) -> bytes:
    return np.packbits(counts > 0).tobytes() + np.packbits(counts > 1).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    once, twice = np.frombuffer(data, np.uint8).reshape(2, -1)
    return np.unpackbits(once) + np.unpackbits(twice)


def _merge(key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in blocks:
        for data in batch.column("counts").to_pylist():
            own = _unpacked(zlib.decompress(data))
            total = own if total is None else np.minimum(2, total + own)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())],
                          names=["block", "repeated"])


def _window_finder(window: int, width: int, repeated):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows estimated to be repeated.

        Of the documents that hold a window here, the first is named with the window's
        hash, to be compared with other partitions.  The others are already known to
        repeat it: they get rows without a hash, one for each run of such windows.
        """
        hasher, flags, held, count = WordHasher(), np.frombuffer(repeated.value, np.uint8), [], 0

        def out():
            key, check, doc, at = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort((doc, check, key))
            key, check, doc, at = key[order], check[order], doc[order], at[order]
            new = np.concatenate(([True], (key[1:] != key[:-1]) | (check[1:] != check[:-1])))
            first = doc[new][np.cumsum(new) - 1] == doc
            order = np.lexsort((at[~first], doc[~first]))
            later, start = doc[~first][order], at[~first][order]
            begins = np.flatnonzero(np.concatenate(([True], (later[1:] != later[:-1]) | (start[1:] != start[:-1] + 1)))[:len(later)])
            none, one = len(begins), int(first.sum())
            return pa.record_batch([
                pa.concat_arrays([pa.array(key[first].view(np.int64)), pa.nulls(none, pa.int64())]),
                pa.concat_arrays([pa.array(check[first].view(np.int64)), pa.nulls(none, pa.int64())]),
                pa.array(np.concatenate((doc[first], later[begins]))), pa.array(np.concatenate((at[first], start[begins]))),
                pa.array(np.concatenate((np.ones(one, np.int64), np.diff(np.append(begins, len(later))))))],
                names=["key", "check", "id", "start", "n"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                words, bounds = hasher(texts[a:b])
                start, text, anchor = anchors(words, bounds, window)
                seen = np.ones(len(anchor), bool)
                for cell in cells(anchor, width):
                    seen &= (flags[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
                if seen.any():
                    start, text = start[seen], text[seen]
                    held.append((runs(words, window)[start], runs(words, window, seed=1)[start],
                                 ids[a:b][text], start - bounds[text]))
                    count += len(start)
                if count >= _HELD_WINDOWS:
                    yield out()
                    held, count = [], 0
        if count:
            yield out()
    return find


def _cutter(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, counts = (batch.column(c).values.to_numpy(zero_copy_only=False) for c in (2, 3))
            bounds = batch.column(2).offsets.to_numpy()
            sizes, gone, texts = [], [], []
            for text, a, b in zip(batch.column(1).to_pylist(), bounds[:-1], bounds[1:]):
                words = text.split()
                sizes.append(len(words))
                if b > a:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts[a:b], 1)
                    np.subtract.at(edge, starts[a:b] + counts[a:b] - 1 + window, 1)
                    words = [w for w, covered in zip(words, np.cumsum(edge[:-1]).tolist()) if not covered]
                gone.append(sizes[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])
    return cut


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              window: int = 50, sketch_width: int = 1 << 25) -> DataFrame:
    """Every text without the words that lie in a passage of an earlier document.

    A word goes if one of the ``window``-word windows over it also starts in a document
    with a smaller id.  Words are runs of anything but ASCII white space, unchanged.

    A first pass counts windows in a count-min sketch per partition.  The merged sketch
    never counts too few, so the second pass only takes windows that may be repeated and
    loses none; they are compared by 128-bit hashes.  The merged sketch of three rows of
    ``sketch_width`` counters is sent to the tasks as one bit each (12 MB by default).
    With more text than it can tell apart more windows are compared, with the same result.

    Ids are unique integers (rows that repeat an id and its text give equal rows); a row
    without an id keeps its whole text.  Returns ``<id_col>, n_words, n_removed, text``,
    where ``text`` holds the kept words joined by one space; a null text has no words.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    blocks = texts.select("text").mapInArrow(_sketcher(window, sketch_width), "block int, counts binary") \
        .groupBy("block").applyInArrow(_merge, "block int, repeated binary")
    flags = bytearray(-(-_ROWS * sketch_width // 8))
    for row in blocks.toLocalIterator():
        begin = row.block * _BLOCK_CELLS // 8
        flags[begin:begin + len(row.repeated)] = row.repeated
    repeated = docs.sparkSession.sparkContext.broadcast(bytes(flags))

    found = staged(texts.where("id is not null").mapInArrow(
        _window_finder(window, sketch_width, repeated), "key long, check long, id long, start long, n long"), "passages")
    first = F.min("id").over(Window.partitionBy("key", "check"))
    repeats = found.where("key is not null").withColumn("first", first).where("first < id").select("id", "start", "n") \
        .unionByName(found.where("key is null").select("id", "start", "n"))
    spans = staged(repeats.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
                   .select("id", F.col("spans.start").alias("starts"), F.col("spans.n").alias("counts")), "passages")
    none = F.array().cast("array<long>")
    return texts.join(spans, "id", "left") \
        .select("id", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("counts", none).alias("counts")) \
        .mapInArrow(_cutter(window), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
