"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import utf8
from tessera.llm.tokens import Encoder, TokenizerFile
from tessera.llm.words import slices

_SLICE_BYTES = 1 << 18
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: list[int], ways: int) -> list[list[int]]:
    """Split items into ``ways`` groups of nearly equal total size (Karmarkar-Karp).

    Every item starts as a partial partition with one filled group.  The two partitions
    with the largest spread are merged, the fullest groups of one with the emptiest of
    the other, until one partition is left.
    """
    heap = []
    for i, size in enumerate(sizes):
        totals = np.zeros(ways, np.int64)
        totals[0] = size
        heap.append((-size, i, totals, [[i], *([] for _ in range(ways - 1))]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, totals, groups = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        totals = totals + others[::-1]
        groups = [a + b for a, b in zip(groups, reversed(more))]
        order = np.argsort(-totals, kind="stable")
        totals, groups = totals[order], [groups[k] for k in order.tolist()]
        totals = totals - totals[-1]
        heapq.heappush(heap, (-int(totals[0]), i, totals, groups))
    return heap[0][3] if heap else [[] for _ in range(ways)]


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces ``(item, start, length)``; every token lies in one piece.

    As many sequences as the tokens fill are balanced by differencing.  What it leaves
    above the capacity is cut off and fills the room in others, so these are all full.
    The few tokens beyond them go to sequences whose lengths are powers of two.
    """
    left, short = list(sizes), []
    rest = sum(sizes) % capacity
    for bit in reversed(range(rest.bit_length())):
        room = rest & (1 << bit)
        pieces = []
        while room:
            item = max(range(len(left)), key=left.__getitem__)
            take = min(room, left[item])
            left[item] -= take
            room -= take
            pieces.append((item, left[item], take))
        if pieces:
            short.append(pieces)
    ways = sum(left) // capacity
    if not ways:
        return short
    items = [i for i, size in enumerate(left) if size]
    full, surplus = [], []
    for group in differencing([left[i] for i in items], ways):
        pieces, used = [], 0
        for k in group:
            item = items[k]
            take = min(left[item], capacity - used)
            if take:
                pieces.append((item, 0, take))
            if take < left[item]:
                surplus.append((item, take, left[item] - take))
            used += take
        full.append([pieces, capacity - used])
    for entry in full:
        while entry[1]:
            item, start, length = surplus.pop()
            take = min(length, entry[1])
            entry[0].append((item, start, take))
            entry[1] -= take
            if take < length:
                surplus.append((item, start + take, length - take))
    return [pieces for pieces, _ in full] + short


def packed(docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 2048, end_id: int = 1, block: int = 512,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as pieces of sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``.  Whole sequences are cut from the
    front of long ones; the remainders of ``block`` documents at a time are packed
    together by Karmarkar-Karp differencing where they were read, without a shuffle.
    Sequences are full, or as long as a power of two, so none needs padding.

    Null texts count as empty and give the end token alone; repeated rows and rows without
    an id are packed like others.  Returns one row per piece: ``<id_col>, start`` (tokens of
    its document before it), ``length, ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``doc_tokens, sequence_id`` and ``offset`` in the sequence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = Encoder(sent.value), []
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def put(doc, start, length, offset):
            name, ids, _ = doc
            part = ids[start:start + length].astype("<u4")
            rows.append((name, start, length, zlib.crc32(part.tobytes()), len(ids), sequence, offset))

        def flush():
            nonlocal sequence, held
            for members in pack([len(ids) - begin for _, ids, begin in held], capacity):
                offset = 0
                for item, start, length in members:
                    put(held[item], held[item][2] + start, length, offset)
                    offset += length
                sequence += 1
            held = []

        def out():
            columns = zip(*rows) if rows else [()] * 7
            batch = pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return batch

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                for name, ids in zip(names[a:b], own.ids(texts[a:b])):
                    ids = np.append(ids, end_id)
                    whole = len(ids) // capacity * capacity
                    doc = (name, ids, whole)
                    for start in range(0, whole, capacity):
                        put(doc, start, capacity, 0)
                        sequence += 1
                    if whole < len(ids):
                        held.append(doc)
                    if len(held) == block:
                        flush()
                yield out()
        flush()
        yield out()

    return docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")) \
        .mapInArrow(pieces, PIECES).withColumnRenamed("id", id_col)
