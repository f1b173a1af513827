"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.filters import may_be_in
from tessera.llm.staging import staged, utf8
from tessera.llm.words import WordHasher, mix, shingle_sets, slices

BLOCK = 256
_PERMUTATIONS = 4096
_SLICE_BYTES = 1 << 20


def permutations(size: int) -> np.ndarray:
    """A fixed table of random orders of the signature's slots; a shingle's hash picks its row."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(size), (_PERMUTATIONS, 1)), axis=1)


def superminhash(sets: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures (Ertl, 2017), one row per set; empty sets stay at the maximum.

    In step j every shingle offers the value j + random to the j-th slot of its own
    random order of the slots; a slot keeps the smallest offer.  Later steps only offer
    larger values, so a document stops as soon as all its slots lie below the next step.
    """
    size = table.shape[1]
    best = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    item = np.concatenate([*sets, np.empty(0, np.uint64)])
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for step in range(size):
        if not len(item):
            break
        slot = table[(item % np.uint64(_PERMUTATIONS)).astype(np.int64), step]
        offer = (mix(item + np.uint64((step + 1) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(8)) | np.uint64(step << 56)
        np.minimum.at(best.reshape(-1), doc * size + slot, offer)
        going = best.max(axis=1) >= np.uint64((step + 1) << 56)
        more = going[doc]
        item, doc = item[more], doc[more]
    return best


def _profiler(shingle: int, bands: int, rows: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(fold_case=True), permutations(bands * rows)
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                sets = shingle_sets(texts[a:b], shingle, hasher)
                marks = superminhash(sets, table).reshape(b - a, bands, rows)
                keys = np.zeros((b - a, bands), np.uint64)
                for r in range(rows):
                    keys = mix(keys + marks[:, :, r])
                keys = mix(keys + salt)
                prints = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.record_batch([
                    ids.slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints[:, 0].copy()), pa.array(prints[:, 1].copy()),
                    pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * bands),
                                             pa.array(keys.view(np.int64).reshape(-1)))],
                    names=["id", "n_shingles", "print_a", "print_b", "bands"])
    return profile


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right set."""
    sets = left + right
    items, place = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.flatnonzero(np.bincount(place, minlength=len(items)) > 1)
    column = np.full(len(items), -1)
    column[shared] = np.arange(len(shared))
    column = column[place]
    out = np.zeros((len(left), len(right)), np.float64)
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    width = 4096
    for begin in range(0, len(shared), width):
        a, b = np.searchsorted(column, (begin, begin + width))
        has = np.zeros((len(sets), width), np.float32)
        has[doc[a:b], column[a:b] - begin] = 1
        out += has[:len(left)] @ has[len(left):].T
    return out


def _tester(shingle: int, percent: int):
    def test(block: pa.Table) -> pa.Table:
        """Links between the two sides of a block, as a spanning forest of its labels."""
        side, ids, labels, texts = (block.column(c).to_pylist() for c in ("side", "id", "label", "text"))
        sets = shingle_sets(texts, shingle, WordHasher(fold_case=True))
        left, right = ([i for i, s in enumerate(side) if s & bit] for bit in (1, 2))
        size = np.array([len(s) for s in sets])
        both = overlaps([sets[i] for i in left], [sets[i] for i in right])
        union = size[left][:, None] + size[right][None, :] - both
        root = {x: x for x in labels}

        def find(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        found = []
        for i, j in np.argwhere((100 * both >= percent * union) & (both > 0)):
            a, b = left[i], right[j]
            x, y = find(labels[a]), find(labels[b])
            if x != y:
                root[x] = y
                found.append((ids[a], ids[b]))
        return pa.table([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"])
    return test


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, bands: int = 24, rows: int = 4) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document is the set of its distinct ``shingle``-word shingles, A-Z lower-cased; a
    shorter one has its whole sequence as its only shingle; without words it has none and
    is linked with nothing.  Documents with equal sets are represented by the smallest id.
    Signatures of ``bands * rows`` slots put similar documents into common buckets (at a
    similarity of 0.8 and the default sizes, all but 3 pairs in a million share one).
    Within a bucket links are confirmed on full sets:

    * first, every member against the bucket's smallest id, which settles most groups;
    * then all pairs that are not yet connected, in blocks of ``BLOCK`` by ``BLOCK``
      members, so that neither a group nor its pairs ever meet in one task.

    ``id_col`` must be an integer.  Returns one row per input row: ``<id_col>, n_shingles,
    component_id`` (the smallest id reachable) and ``kept`` (that id's own row).  Rows that
    repeat an id and its text are one document and share its result; a row without an id
    gets no component and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    profiles = staged(texts.mapInArrow(_profiler(shingle, bands, rows),
                                       "id long, n_shingles long, print_a long, print_b long, bands array<long>"), "near-dups")
    known = profiles.where("id is not null and n_shingles > 0")
    same = ["print_a", "print_b", "n_shingles"]
    first = known.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = staged(known.select("id", *same).join(first.where("copies > 1"), same)
                    .select("id", "first").distinct(), "near-dups")
    distinct = known.join(copies.where("id <> first").select("id"), "id", "left_anti")

    # candidates: buckets with at least two different sets
    member = distinct.select("id", F.explode("bands").alias("bucket"))
    bucket = member.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("members"),
                                          F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("content"))
    bucket = bucket.where("members > 1").groupBy("pivot", "members", "content").agg(F.min("bucket").alias("bucket"))
    shared = staged(member.join(bucket.select("bucket", "pivot"), "bucket").distinct(), "near-dups")
    wanted = staged(may_be_in(texts.where("id is not null"), shared.select("id"), "id"), "near-dups")

    def tested(blocks: DataFrame) -> DataFrame:
        return staged(blocks.join(wanted, "id").groupBy("block").applyInArrow(_tester(shingle, percent), "a long, b long"),
                      "near-dups")

    # every member against its bucket's smallest id
    pair = shared.where("id <> pivot").select("pivot", "id").distinct()
    piece = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
    pair = pair.join(pair.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")), "pivot") \
        .select(F.struct("pivot", piece.alias("piece")).alias("block"), "id")
    star = tested(pair.select("block", F.lit(2).alias("side"), "id", F.col("id").alias("label")).unionByName(
        pair.select("block").distinct().select("block", F.lit(1).alias("side"), F.col("block.pivot").alias("id"),
                                               F.col("block.pivot").alias("label"))))
    label = staged(components(star), "near-dups")

    # the pairs of a bucket that this has not connected: those apart from the pivot's group against all
    named = shared.where("id <> pivot").join(label, "id", "left").withColumn("label", F.coalesce("label", "id")) \
        .join(label.select(F.col("id").alias("pivot"), F.col("label").alias("main")), "pivot", "left") \
        .withColumn("apart", F.col("label") != F.coalesce("main", "pivot"))
    counts = named.groupBy("bucket").agg(F.count_if("apart").alias("n_apart"), F.count_if(~F.col("apart")).alias("n_main"),
                                         (F.min("label") != F.max("label")).alias("open"))
    left_over = named.select("bucket", "id", "label", "apart").join(counts.where("open").drop("open"), "bucket") \
        .withColumn("n", F.ceil(F.col("n_apart") / BLOCK)).withColumn("m", F.ceil(F.col("n_main") / BLOCK)) \
        .withColumn("own", F.when(F.col("apart"), F.pmod(F.xxhash64("id"), "n")).otherwise(F.col("n") + F.pmod(F.xxhash64("id"), "m")))
    other = F.explode(F.when(F.col("apart"), F.sequence(F.lit(0), F.col("n") + F.col("m") - 1))
                      .otherwise(F.sequence(F.lit(0), F.col("n") - 1))).alias("other")
    crossed = left_over.select("*", other).select(
        F.struct("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("block"),
        F.when(F.col("own") == F.col("other"), 3).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"), "id", "label")
    rest = tested(crossed)

    links = star.unionByName(rest).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = components(links)
    component = F.coalesce("label", "id")
    return profiles.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
