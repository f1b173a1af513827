"""Ranked lexical search: score accumulators that travel from one owner of terms to the next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.filters import BITS, bit_filter, is_set
from tessera.llm.staging import staged, utf8
from tessera.llm.words import WordHasher, slices

#: What ends a term: every ASCII character but digits and letters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
OWNERS = 4
BUNDLE = 256
_SHIFT = 64 - (BITS.bit_length() - 1)
_BLOCK_BYTES, _BLOCK_DOCS = 8 << 20, 4096
_STATE = "bundle long, block long, row array<int>, place array<int>, score array<long>, best array<struct<item:long,place:int,score:long>>"
_BEST = pa.list_(pa.struct({"item": pa.int64(), "place": pa.int32(), "score": pa.int64()}))
_CARRIED = pa.schema({"bundle": pa.int64(), "block": pa.int64(), "row": pa.list_(pa.int32()), "place": pa.list_(pa.int32()),
                      "score": pa.list_(pa.int64()), "best": _BEST})


def _counted(texts: list[bytes], hasher: WordHasher, flags: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Terms of each text: hash, text and occurrences, sorted by term and text; and each text's number of terms."""
    words, bounds = hasher(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if flags is not None:
        known = is_set(flags, (words >> np.uint64(_SHIFT)).astype(np.int64))
        words, text = words[known], text[known]
    order = np.lexsort((text, words))
    words, text = words[order], text[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return words[first].view(np.int64), text[first], np.diff(np.append(first, len(words))), np.diff(bounds)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(fold_case=True, separators=SEPARATORS)
    for batch in batches:
        term, text, times, _ = _counted(batch.column(1).to_pylist(), hasher)
        yield pa.record_batch([batch.column(0).take(pa.array(text)), pa.array(term), pa.array(times)], names=["item", "term", "times"])


def _index(docs: DataFrame, flags: bytes) -> DataFrame:
    """Posting lists of blocks of documents, for the terms that ``flags`` lets through.

    One row per block and term holds the places of its documents, their occurrences and
    lengths.  One more row per block, without a term, holds the ids and lengths of all its
    documents; places follow ascending ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(flags)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = WordHasher(fold_case=True, separators=SEPARATORS), np.frombuffer(sent.value, np.uint8)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            ids, texts = batch.column(0).to_numpy()[order], batch.column(1).take(pa.array(order)).to_pylist()
            for a, b in slices(texts, (max(len(t), _BLOCK_BYTES // _BLOCK_DOCS) for t in texts), _BLOCK_BYTES):
                term, text, times, length = _counted(texts[a:b], hasher, bits)
                first = np.flatnonzero(np.diff(term, prepend=~term[:1]))
                at = pa.array(np.concatenate((first, [len(term)])), pa.int32())
                lists = [pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (text, times, length[text])]
                names = ["block", "term", "place", "times", "length", "ids"]
                yield pa.record_batch([pa.array(np.full(len(first), block)), pa.array(term[first]), *lists,
                                       pa.nulls(len(first), pa.list_(pa.int64()))], names=names)
                yield pa.record_batch([pa.array([block]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int32())),
                                       pa.array([length], pa.list_(pa.int32())), pa.array([ids[a:b]], pa.list_(pa.int64()))], names=names)
                block += 1

    return docs.mapInArrow(invert, "block long, term long, place array<int>, times array<int>, length array<int>, ids array<long>")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray | list[np.ndarray], np.ndarray]:
    """Values of a list column (one array per field of a struct), and where each row's begin."""
    lists = column.combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)))
    values = lists.flatten()
    if pa.types.is_struct(values.type):
        return [field.to_numpy(zero_copy_only=False) for field in values.flatten()], bounds
    return values.to_numpy(zero_copy_only=False), bounds


def _server(most: int):
    def serve(key: tuple, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """Add one owner's terms to the scores that a bundle of items has over a block of documents."""
        (items, bar, after, fresh), _ = _lists(bundle.column("items"))
        held = [_lists(bundle.column(c))[0] for c in ("row", "place", "score")]
        (asked, weight), owner = _lists(postings.column("wanted"))
        (place, bounds), impact = _lists(postings.column("place")), _lists(postings.column("impact"))[0]
        row = np.searchsorted(items, asked)
        score = np.zeros((len(items), 1 + int(max(place.max(initial=0), held[1].max(initial=0)))), np.int64)
        score[held[0], held[1]] = held[2]
        known = score > 0
        for i in range(len(postings)):
            own, a, b = slice(owner[i], owner[i + 1]), bounds[i], bounds[i + 1]
            score[np.ix_(row[own], place[a:b])] += weight[own, None] * impact[None, a:b]
        score[~fresh] *= known[~fresh]

        # documents that can no longer reach the best ones of their item drop out
        if score.shape[1] >= most:
            bar = np.maximum(bar, -np.partition(-score, most - 1, axis=1)[:, most - 1])
        row, place = np.nonzero((score > 0) & (score + after[:, None] >= bar[:, None]))
        score = score[row, place]
        order = np.lexsort((place, -score, row))
        first = order[np.arange(len(row)) - np.searchsorted(row, row) < most]
        best = [{"item": i, "place": p, "score": s} for i, p, s in zip(items[row[first]].tolist(), place[first].tolist(), score[first].tolist())]
        return pa.table([[key[0].as_py()], [key[1].as_py()], [row], [place], [score], [best]], schema=_CARRIED)
    return serve


def _impact(texts: int, terms: int) -> Column:
    """What one unit of a term's weight adds to each document of a posting list."""
    return F.zip_with("times", "length", lambda tf, n: F.call_function(
        "div", 1000000000 * tf.cast("long"), 1000 * tf.cast("long") + 12 * (75 + F.call_function("div", 25 * n.cast("long") * F.lit(texts), F.lit(max(terms, 1))))))


def ranked(docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents for every item by their common terms.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with
    only A-Z lower-cased.  A document's score adds up, over the item's terms with repeats, the
    term's rarity times a saturating share of its occurrences, which long documents lower
    (a BM25 score in whole numbers).

    Documents are indexed in blocks of bounded size.  Terms have ``OWNERS`` owners, the
    rarest terms first.  Items travel in bundles: at each owner a bundle meets the owner's
    posting lists of a block, adds them to the scores gathered so far and moves on.  Documents
    that the terms still to come cannot lift to the item's best ones drop out on the way, and
    no new ones start once those terms alone cannot; the result stays exact.

    Equal scores rank by ascending id.  Documents and items without terms match nothing, and
    rows without an id are left out.  Rows that repeat a document's id rank on their own.  Rows
    that repeat an item and its text count once; different texts of one item are taken
    together.  Returns ``item_id, rank, <id_col>, score``.
    """
    texts = items.select(F.col(item_id).alias("item"), utf8(item_text).alias("text")).where("item is not null").distinct()
    terms = texts.mapInArrow(_item_terms, f"item {texts.schema['item'].dataType.simpleString()}, term long, times long")
    asked = terms.groupBy("item").agg(F.collect_list(F.struct("term", "times")).alias("terms"))
    asked = staged(asked.select(F.monotonically_increasing_id().alias("number"), "item", "terms"), "ranking")
    bundle = F.pmod(F.xxhash64("number"), F.lit(asked.count() // BUNDLE + 1)).alias("bundle")
    wanted = asked.select(F.col("number").alias("item"), bundle, F.inline("terms")).groupBy("item", "bundle", "term").agg(F.sum("times").alias("times"))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")).where("id is not null")
    blocks = staged(_index(rows, bit_filter(wanted, F.shiftrightunsigned("term", _SHIFT))), "ranking")
    known = blocks.where("term is null")
    texts, length = known.select(F.explode("length").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    postings = blocks.where("term is not null").select("block", "term", "place", _impact(texts, length).alias("impact"))

    rarity = F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") * 4 ** k > texts).cast("int") for k in range(1, OWNERS))
    stats = postings.groupBy("term").agg(F.sum(F.size("place")).alias("df"), F.max(F.array_max("impact")).alias("top"))
    wanted = staged(wanted.join(stats, "term").select("item", "bundle", "term", (F.col("times") * rarity).alias("weight"), "top", owner.alias("owner")), "ranking")
    by_term = wanted.groupBy("term", "bundle", "owner").agg(F.collect_list(F.struct("item", "weight")).alias("wanted"))
    served = staged(postings.join(by_term, "term").select("bundle", "block", "place", "impact", "wanted", "owner"), "ranking", "owner")

    none = {c: F.array().cast(kind) for c, kind in (("row", "array<int>"), ("place", "array<int>"), ("score", "array<long>"))}
    state = known.select("block").crossJoin(wanted.select("bundle").distinct()).withColumns(none)
    bars = docs.sparkSession.createDataFrame([], "item long, bar long")
    for turn in range(OWNERS):
        most_of = [F.sum(F.when(F.col("owner") >= t, F.col("weight") * F.col("top")).otherwise(0)) for t in (turn, turn + 1)]
        outlook = wanted.groupBy("bundle", "item").agg(most_of[0].alias("rest"), most_of[1].alias("after")).join(bars, "item", "left").fillna(0, "bar")
        outlook = outlook.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("item", "bar", "after", (F.col("rest") >= F.col("bar")).alias("fresh")))).alias("items"))
        carried = state.select("bundle", "block", "row", "place", "score").join(outlook, "bundle")
        state = staged(carried.groupBy("bundle", "block").cogroup(served.where(F.col("owner") == turn).groupBy("bundle", "block"))
                       .applyInArrow(_server(most), _STATE), "ranking")
        hits = state.select("block", F.inline("best"))
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
        bars = staged(hits.select("item", "score", place.alias("nth")).where(F.col("nth") == most).select("item", F.col("score").alias("bar")), "ranking")

    found = hits.join(bars, "item", "left").where("bar is null or score >= bar") \
        .join(known.select("block", F.posexplode("ids").alias("place", "id")), ["block", "place"])
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most) \
        .join(asked.select(F.col("number").alias("item"), F.col("item").alias("item_id")), "item") \
        .select("item_id", "rank", F.col("id").alias(id_col), "score")
