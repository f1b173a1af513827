"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds."""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import utf8
from tessera.llm.tokens import TokenizerFile
from tessera.llm.words import slices

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
_CHARACTER = 1 << 24  # symbols from here on are characters that are no piece
_LONG_WORD = 1000
_KNOWN_WORDS = 300_000
_SLICE_BYTES = 1 << 20


def _single_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("tessera-single-bytes", _single_bytes)


def _gather(pool: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``first .. first + count`` of ``pool`` one after the other, and where each run begins."""
    total = np.concatenate(([0], np.cumsum(count)))
    return pool[np.arange(total[-1]) + np.repeat(first - total[:-1], count)], total


class Pieces:
    """The pieces of a model and the pairs that merge into them.

    Supports byte-pair models that leave texts as they are but for spaces, put one
    space in front and fall back to bytes; any other model is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, rules, kind = proto.trainer_spec, proto.normalizer_spec, proto.SentencePiece
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix \
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix \
                or not rules.escape_whitespaces or {p.type for p in proto.pieces} - {kind.NORMAL, kind.UNKNOWN, kind.CONTROL, kind.BYTE}:
            raise ValueError("only byte-pair models with byte fallback and no normalisation are supported")
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        self.byte = np.zeros(256, np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == kind.BYTE:
                self.byte[int(p.piece[1:-1], 16)] = i

        score = np.array([p.score for p in proto.pieces])
        order = np.unique(-score, return_inverse=True)[1]
        symbol = {c: normal.get(c, _CHARACTER + ord(c)) for p in normal for c in p} | normal
        pairs = sorted((symbol[p[:k]] << 32 | symbol[p[k:]], i) for p, i in normal.items()
                       for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol)
        self.pair, self.merged = (np.array(x, np.int64).reshape(-1) for x in (tuple(zip(*pairs)) or ((), ())))
        self.rank = order[self.merged]
        # a merge that can be followed at once by one of the same rank or a better one
        follow = np.full(len(score), NEVER)
        for half in (self.pair >> 32, self.pair & 0xFFFFFFFF):
            piece = half < _CHARACTER
            np.minimum.at(follow, half[piece], self.rank[piece])
        self.restless = (follow <= order)[self.merged]
        single = sorted((ord(p), i) for p, i in normal.items() if len(p) == 1)
        self.code, self.single = (np.array(x, np.int64).reshape(-1) for x in (tuple(zip(*single)) or ((), ())))
        # words are what merges never cross: spaces stand only at the front of pieces, or alone
        apart = not any(SPACE in p.lstrip(SPACE) for p in normal)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)")

        surface = [p.piece.replace(SPACE, " ").encode() if p.type == kind.NORMAL else bytes([int(p.piece[1:-1], 16)])
                   if p.type == kind.BYTE else trainer.unk_surface.encode() if p.type == kind.UNKNOWN else b"" for p in proto.pieces]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.size = np.array([len(s) for s in surface])
        self.at = np.cumsum(self.size) - self.size
        self.spaced = np.array([p.type == kind.NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair its place among the merges, and its rank (``NEVER`` if it does not merge)."""
        if not len(self.pair):
            return np.zeros(len(left), np.int64), np.full(len(left), NEVER)
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return place, np.where(self.pair[place] == pair, self.rank[place], NEVER)

    def symbols(self, text: str) -> np.ndarray:
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        place = np.searchsorted(self.code, code)
        known = place < len(self.code)
        known[known] = self.code[place[known]] == code[known]
        out = code + _CHARACTER
        out[known] = self.single[place[known]]
        return out

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words in order, and how many each word has.

        All words are merged at once.  A round finds the best rank in each word and merges
        its pairs of that rank from the left on; then the arrays are compacted and words
        without a pair left are set aside.  Where a merge might allow a better one, or an
        equal one further left, only the leftmost pair of the word merges in that round.
        """
        symbol = self.symbols("".join(words))
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        place, rank = self.look_up(symbol[:-1], symbol[1:])
        place, rank = np.append(place, 0), np.append(rank, NEVER)
        rank[np.flatnonzero(np.diff(word))] = NEVER
        while len(symbol):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(np.append(start, len(word)))
            best = np.minimum.reduceat(rank, start)
            if (best == NEVER).any():
                over = np.repeat(best == NEVER, size)
                done.append((word[over], symbol[over]))
                word, symbol, place, rank = word[~over], symbol[~over], place[~over], rank[~over]
                continue
            found = np.flatnonzero(rank == np.repeat(best, size))
            owner = word[found]
            first = np.diff(owner, prepend=-1) != 0
            single = np.zeros(len(words), bool)
            single[owner[self.restless[place[found]]]] = True
            # of pairs that overlap, every other one merges, beginning with the leftmost
            run = np.diff(found, prepend=-2) != 1
            step = np.arange(len(found)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            left = found[np.where(single[owner], first, step % 2 == 0)]
            symbol[left] = self.merged[place[left]]
            stay = np.ones(len(symbol), bool)
            stay[left + 1] = False
            stale = np.zeros(len(symbol), bool)
            stale[left] = True
            stale[left[left > 0] - 1] = True
            stale[np.maximum(left - 2, 0)] = True  # its right neighbour may just have been merged away
            word, symbol, place, rank, stale = word[stay], symbol[stay], place[stay], rank[stay], stale[stay]
            at = np.flatnonzero(stale)
            at = at[at + 1 < len(symbol)]
            place[at], rank[at] = self.look_up(symbol[at], symbol[at + 1])
            rank[at[word[at] != word[at + 1]]] = NEVER
            rank[-1:] = NEVER
        word, symbol = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (zip(*done) if done else ((), ())))
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def merge_long(self, word: str) -> np.ndarray:
        """The same for one very long word: the best pair first, from a queue, so time stays near linear."""
        symbol = self.symbols(word)
        place, rank = self.look_up(symbol[:-1], symbol[1:])
        queue = [(int(rank[i]), int(i), int(self.merged[place[i]]), 2) for i in np.flatnonzero(rank != NEVER)]
        heapq.heapify(queue)
        symbol, n = symbol.tolist(), len(symbol)
        size, before = [1] * n, list(range(-1, n - 1))
        merges = self.lookup_table()
        while queue:
            _, i, piece, span = heapq.heappop(queue)
            j = i + size[i]
            if not size[i] or j >= n or size[i] + size[j] != span or merges.get(symbol[i] << 32 | symbol[j], (0, -1))[1] != piece:
                continue
            symbol[i], size[i], size[j] = piece, span, 0
            if i + span < n:
                before[i + span] = i
            for a, b in ((before[i], i), (i, i + span)):
                if a >= 0 and b < n and (next_one := merges.get(symbol[a] << 32 | symbol[b])):
                    heapq.heappush(queue, (next_one[0], a, next_one[1], size[a] + size[b]))
        return np.array([s for s, k in zip(symbol, size) if k], np.int64)

    @lru_cache(maxsize=1)
    def lookup_table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair.tolist(), zip(self.rank.tolist(), self.merged.tolist())))

    def ids(self, symbol: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of merged words; characters that are no piece become the pieces of their bytes."""
        strange = np.flatnonzero(symbol >= _CHARACTER)
        if not len(strange):
            return symbol, size
        raw = [chr(c).encode() for c in (symbol[strange] - _CHARACTER).tolist()]
        width = np.ones(len(symbol), np.int64)
        width[strange] = [len(r) for r in raw]
        out = np.repeat(symbol, width)
        out[np.repeat(symbol >= _CHARACTER, width)] = self.byte[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.add.reduceat(np.append(width, 0), np.cumsum(size) - size) * (size > 0)


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Pieces:
    """The merge table, built once in a worker process."""
    return Pieces(model)


class PieceCodec:
    """Encodes and decodes batches of texts; remembers the words it has met, up to a limit."""

    def __init__(self, model: bytes):
        self.pieces = _loaded(model)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.first, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        short, long = [w for w in words if len(w) <= _LONG_WORD], [w for w in words if len(w) > _LONG_WORD]
        ids, size = self.pieces.ids(*self.pieces.merge(short))
        parts, sizes = [ids], [size]
        for word in long:
            symbol = self.pieces.merge_long(word)
            ids, size = self.pieces.ids(symbol, np.array([len(symbol)]))
            parts.append(ids)
            sizes.append(size)
        self.known.update(zip(short + long, range(len(self.known), len(self.known) + len(words))))
        count = np.concatenate(sizes)
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.pool = np.concatenate([self.pool, *(p.astype(np.int32) for p in parts)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, begin and end ids included, and where each text's ids begin (one more entry than texts)."""
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        found = [self.pieces.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = [w for own in found for w in own]
        new = set(words).difference(self.known)
        if new:
            self._learn(sorted(new))
        entry = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ids, at = _gather(self.pool, self.first[entry], self.count[entry])
        bounds = at[np.concatenate(([0], np.cumsum([len(own) for own in found], dtype=np.int64)))]
        ids = np.insert(ids, np.stack([bounds[:-1], bounds[1:]], axis=1).reshape(-1), [self.pieces.begin, self.pieces.end] * len(texts))
        return ids, bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of runs of ids: the space put in front when encoding goes, and bytes that are no UTF-8 become U+FFFD."""
        p = self.pieces
        raw, at = _gather(p.surface, p.at[ids], p.size[ids])
        text, out = raw.tobytes(), []
        silent = np.flatnonzero(p.size[ids] == 0)  # bytes on both sides of such an id are no one character
        for i, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            a, b = np.searchsorted(silent, (i, end))
            parts = []
            for stop in (*silent[a:b].tolist(), end):
                if stop > i:
                    begin = at[i] + (not parts and p.spaced[ids[i]])
                    parts.append(text[begin:at[stop]].decode(errors="tessera-single-bytes"))
                i = stop + 1
            out.append("".join(parts))
        return out


def _packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data = ids.astype("<u4").tobytes()
    return pa.array([data[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary())


def encoded(docs: DataFrame, model: TokenizerFile, id_col: str = "doc_id", text_col: str = "text", round_trip: bool = False) -> DataFrame:
    """Ids of every whole text, exactly as the sentencepiece library gives them with begin and end ids.

    Returns ``<id_col>, n_tokens, ids`` with one row per input row; ``ids`` holds little-endian
    unsigned 32-bit integers.  With ``round_trip`` a column ``decoded`` gives the text that the
    ids stand for.  A null text counts as empty and has the begin and end ids alone; ids of
    rows may repeat or be null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model.data)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(sent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                ids, bounds = codec.encode([t.decode() for t in texts[a:b]])
                columns = {"id": batch.column(0).slice(a, b - a), "n_tokens": pa.array(np.diff(bounds)), "ids": _packed(ids, bounds)}
                if round_trip:
                    columns["decoded"] = pa.array(codec.decode(ids, bounds), pa.string())
                yield pa.record_batch(columns)

    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids binary" + ", decoded string" * round_trip
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decoded(rows: DataFrame, model: TokenizerFile, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``<id_col>, text``: the text of every row's ids (packed as :func:`encoded` does); null ids give a null text."""
    sent = rows.sparkSession.sparkContext.broadcast(model.data)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(sent.value)
        for batch in batches:
            packed = batch.column(1).to_pylist()
            for a, b in slices(packed, (len(p or b"") for p in packed), _SLICE_BYTES):
                ids = np.frombuffer(b"".join(p or b"" for p in packed[a:b]), "<u4").astype(np.int64)
                bounds = np.concatenate(([0], np.cumsum([len(p or b"") // 4 for p in packed[a:b]], dtype=np.int64)))
                texts = [t if p is not None else None for t, p in zip(codec.decode(ids, bounds), packed[a:b])]
                yield pa.record_batch({"id": batch.column(0).slice(a, b - a), "text": pa.array(texts, pa.string())})

    rows = rows.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
