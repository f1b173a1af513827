"""Compact codes for vectors: product quantisation whose nearest entries are found by Orchard's search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged

SCALE = 4096
#: Larger components would not leave room for sums of squares in 64 bits.
LARGEST = 65536.0


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry all entries by growing distance, equal ones by index, and the squared distances."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each point's nearest entry; of equally near ones the first.

    Orchard's search for all points at once: a point holds its nearest entry so far and
    walks that entry's neighbour list.  A nearer neighbour takes over with its own list, and
    entries met before are passed over.  Once the list is further from its owner than
    twice the point is, nothing nearer can follow (triangle inequality) and the point is done.
    """
    order, apart = neighbour_lists(entries)
    best = np.zeros(len(points), np.int64)
    near = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    going, step = np.arange(len(points)), np.ones(len(points), np.int64)
    while True:
        going = going[step[going] < len(entries)]
        owner, at = best[going], step[going]
        within = apart[owner, at] <= 4 * near[going]
        going, owner, at = going[within], owner[within], at[within]
        if not len(going):
            return best, near
        step[going] += 1
        entry = order[owner, at]
        fresh = ~seen[going, entry]
        test, entry = going[fresh], entry[fresh]
        seen[test, entry] = True
        found = ((points[test] - entries[entry]) ** 2).sum(axis=1)
        better = (found < near[test]) | ((found == near[test]) & (entry < best[test]))
        test = test[better]
        best[test], near[test], step[test] = entry[better], found[better], 0


def _vectors(column: pa.Array, bounds: np.ndarray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), bounds[-1])


def _summed(rows: DataFrame, codebooks: list[np.ndarray], bounds: np.ndarray) -> DataFrame:
    """Per part and entry, the number of parts nearest to it and their sum, added up in each task first."""
    width = int(np.diff(bounds).max())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
        for batch in batches:
            vectors = _vectors(batch.column(0), bounds)
            for p, book in enumerate(codebooks):
                part = vectors[:, bounds[p]:bounds[p + 1]]
                entry, _ = nearest_entries(part, book)
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                if len(used):
                    total[p, used, :part.shape[1]] += np.add.reduceat(part[order], first, axis=0)
                    total[p, used, width] += np.bincount(entry)[used]
        p, e = np.nonzero(total[:, :, width])
        yield pa.record_batch([pa.array(p), pa.array(e), pa.array(list(total[p, e]), pa.list_(pa.int64()))], names=["part", "entry", "sums"])

    rows = rows.select("vector").mapInArrow(add, "part long, entry long, sums array<long>")
    return rows.groupBy("part", "entry").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)))


def codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
          parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """One short code per vector: for each of its parts the index of the nearest codebook entry.

    Components are taken as integers, ``floor(4096 * x)``, and all sums are integers, so a
    result does not depend on how rows are spread.  A codebook starts as that part of the
    ``entries`` vectors with the smallest ids; each round assigns every part to its nearest
    entry and moves each entry to the floor of its parts' mean.  All rows take part in every
    round; only sums per entry reach the driver.

    Left out are vectors that are null or empty, hold a null, a non-finite component or one beyond
    ±65536, or differ in length from the vector with the smallest id.  Lengths that do not
    divide by ``parts`` are cut as evenly as possible, longer parts first.  Rows may repeat
    ids; rows without an id start a codebook only if too few others do.

    Returns ``<id_col>, code`` (two hexadecimal digits a part), ``error`` (squared distance to
    the entries), ``label_error`` (summed over equal labels, nulls together) and
    ``codebooks_sha256``, a digest of all entries.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    kept = staged(vectors.where((F.size(vector_col) > 0) & usable)
                  .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector")), "vector-codes")
    first = [r.vector for r in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()]
    size = len(first[0]) if first else 0
    kept = kept.where(F.size("vector") == size)
    first = np.array([r.vector for r in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64)
    bounds = np.concatenate(([0], np.cumsum([size // parts + (p < size % parts) for p in range(parts)])))
    codebooks = [first.reshape(len(first), size)[:, a:b].copy() for a, b in zip(bounds[:-1], bounds[1:])]

    for _ in range(rounds if size else 0):
        for row in _summed(kept, codebooks, bounds).collect():
            width = codebooks[row.part].shape[1]
            codebooks[row.part][row.entry] = [s // row[-1] for s in row[2:2 + width]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _vectors(batch.column(2), bounds)
            found = [nearest_entries(own[:, bounds[p]:bounds[p + 1]], book) for p, book in enumerate(codebooks)]
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in code], pa.string()),
                                   pa.array(sum(distance for _, distance in found))], names=["id", "label", "code", "error"])

    types = {c: kept.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = staged(kept.mapInArrow(assign, f"id {types['id']}, label {types['label']}, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.reshape(-1)).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("group"))) \
        .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
