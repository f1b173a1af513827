"""Language of whole texts by error-correcting output codes over byte n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged, utf8
from tessera.llm.words import slices

FEATURES = 1 << 16
NGRAMS = (2, 3, 4)
_SLICE_BYTES = 1 << 20
_PIECE = 1 << 15
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to six languages get every way to tell them into two sides (the exhaustive code);
    more get random sides, the draw of 200 whose closest two rows lie furthest apart.
    """
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 6:
        sides = [(1, *s) for s in itertools.product((1, -1), repeat=n - 1) if -1 in s]
        return np.array(sides, np.int8).T
    rng = np.random.default_rng(11)
    draws = [rng.choice(np.array([-1, 1], np.int8), (n, 12 * int(np.ceil(np.log2(n))))) for _ in range(200)]
    apart = lambda code: -(code.astype(int) @ code.T - 2 * code.shape[1] * np.eye(n, dtype=int)).max()
    return max((d for d in draws if (abs(d.astype(int).sum(axis=0)) < n).all()), key=apart)


class NgramFeatures:
    """Hashed n-grams of lower-cased letters; ASCII other than letters reads as one blank each."""

    def __init__(self):
        byte = np.arange(256)
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        self.byte = np.where((byte < 128) & ~((byte >= 97) & (byte <= 122)), 32, byte).astype(np.uint32)

    def __call__(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length the features of the joined texts and where each text's begin."""
        # three blanks before each text keep the n-grams of the one before it to itself
        data = self.byte[np.frombuffer(b"".join([*(b"   %b " % t for t in texts), b"   "]), np.uint8)]
        begins = np.cumsum([0] + [len(t) + 4 for t in texts])
        size, begins = begins[-1], begins[:-1]
        out, value = [], data
        for n in range(2, max(NGRAMS) + 1):
            value = value[:-1] * np.uint32(0x01000193) ^ data[n - 1:]
            if n in NGRAMS:
                out.append((((value[:size] * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), begins))
        return out


def _counter(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = NgramFeatures(), np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for index, _ in features([text]):
                    total[languages.index(language)] += np.bincount(index, minlength=FEATURES)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["counts"])
    return count


class CodeModel:
    """One naive Bayes classifier of n-grams for each bit of the codewords."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        one, other = (self.code == 1).astype(float), (self.code == -1).astype(float)
        self.weights = (np.log((one / np.maximum(one.sum(axis=0), 1)).T @ share)
                        - np.log((other / np.maximum(other.sum(axis=0), 1)).T @ share)).T.astype(np.float32)
        self.trust = np.ones(self.code.shape[1])

    def margins(self, texts: list[bytes], features: NgramFeatures) -> np.ndarray:
        """Log-odds of every bit for every text, summed over the whole text."""
        out = np.zeros((len(texts), self.code.shape[1]))
        for index, begins in features(texts):
            for at in range(0, len(index), _PIECE):  # looked-up weights take far more room than the text
                part = index[at:at + _PIECE]
                first, end = np.searchsorted(begins, at, side="right") - 1, np.searchsorted(begins, at + len(part))
                out[first:end] += np.add.reduceat(self.weights[part], np.maximum(begins[first:end] - at, 0), axis=0, dtype=np.float64)
        return out

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest codeword, its share of the likelihood and the lead over the next one.

        A codeword's distance is the logistic loss of each bit's margin, weighted by how
        reliable that bit's classifier is.
        """
        loss = np.stack([np.logaddexp(0, -np.clip(margins, -30, 30) * row) @ self.trust for row in self.code], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        return share.argmax(axis=1), ranked[:, -1], lead


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1000) -> CodeModel:
    """Fit on at most ``per_language`` different whole texts of each language, chosen by a hash of the text.

    Hashes are ranked without their copies, and only the chosen texts are moved.  Up to 1,000
    (``spark.sql.optimizer.windowGroupLimitThreshold``) every partition sends only that many
    hashes of a language; with more, all hashes of a language would meet in one task.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(lang_col).alias("language"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    order = Window.partitionBy("language").orderBy("hash")
    chosen = staged(rows.select("language", "hash").distinct().withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= per_language).select("language", "hash"), "language")
    sample = staged(rows.join(chosen, ["language", "hash"], "left_semi").groupBy("language", "hash").agg(F.min("text").alias("text"))
                    .select("language", utf8("text").alias("text")), "language")
    languages = [r.language for r in sample.select("language").distinct().orderBy("language").collect()]
    counts = np.zeros((len(languages), FEATURES), np.int64)
    for row in sample.mapInArrow(_counter(languages), "counts binary").toLocalIterator():
        counts += np.frombuffer(row.counts, np.int64).reshape(counts.shape)
    model = CodeModel(languages, counts)

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = NgramFeatures()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                code = model.code[[languages.index(x) for x in batch.column(0).slice(a, b - a).to_pylist()]]
                good = (model.margins(texts[a:b], features) * code > 0).sum(axis=0)
                yield pa.record_batch([pa.array(np.arange(len(good))), pa.array(good), pa.array([b - a] * len(good), pa.int64())],
                                      names=["bit", "good", "n"])

    for row in sample.mapInArrow(right, "bit long, good long, n long").groupBy("bit").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).collect():
        rate = (row.good + 1) / (row.n + 2)
        model.trust[row.bit] = max(0.05, np.log(rate / (1 - rate)))
    if len(model.trust):
        model.trust /= model.trust.max()
    return model


def has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identified(docs: DataFrame, model: CodeModel, text_col: str = "text", lead: float = 0.2) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, judged by the whole text alone.

    ``ambiguous`` marks texts whose nearest codeword leads the next by less than ``lead``.
    Null texts and texts without a letter are ``und`` with score 0, as is everything if the
    model knows no language.  Columns of ``docs`` with these three names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = NgramFeatures()
        for column in texts:
            values, parts = column.to_pylist(), []
            for a, b in slices(values, map(len, values), _SLICE_BYTES):
                best, score, ahead = sent.value.decode(sent.value.margins(values[a:b], features))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array([sent.value.languages[i] for i in best], pa.string()), pa.array(score), pa.array(ahead)], ["lang", "score", "lead"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("lead", pa.float64())]))

    known = has_letter(text_col) & F.lit(bool(model.languages))
    if not model.languages:
        found = F.lit(None).cast("struct<lang:string,score:double,lead:double>")
    else:
        found = F.arrow_udf(predict, "struct<lang:string,score:double,lead:double>")(utf8(text_col))
    rows = docs.withColumn("__found", found).withColumn("__known", known)
    return rows.withColumns({
        "lang_pred": F.when(F.col("__known"), F.col("__found.lang")).otherwise(UNKNOWN),
        "score": F.when(F.col("__known"), F.col("__found.score")).otherwise(0.0),
        "ambiguous": F.when(F.col("__known"), F.col("__found.lead") < lead).otherwise(True)}).drop("__found", "__known")
