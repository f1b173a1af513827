"""Token ids of texts, as the tokenizer's own library gives them."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tessera.llm.words import WordHasher

_KNOWN_WORDS = 1_000_000
_WORDS_A_TEXT = 32
_TEXTS_A_CALL = 64


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file, read once where the job starts and sent to the tasks.

    ``words_apart`` states that the tokenizer drops white space and encodes what stands
    between white space independently; then a task encodes each word once.
    """

    kind: str
    data: bytes
    words_apart: bool = False

    @classmethod
    def read(cls, path: str, words_apart: bool = False) -> TokenizerFile:
        kind = os.path.splitext(path)[1]
        if kind not in (".json", ".model"):
            raise ValueError(f"{path}: a .json (tokenizers) or .model (sentencepiece) file is expected")
        with open(path, "rb") as file:
            return cls(kind, file.read(), words_apart)

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.data).hexdigest()


@lru_cache(maxsize=1)
def _loaded(kind: str, data: bytes):
    """The library's tokenizer, loaded once in a worker process."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=data)
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes batches of UTF-8 texts, without begin, end or other added tokens.

    Words it has met are kept for the task that made it, ``_KNOWN_WORDS`` and a batch's
    new ones at most, so a worker process does not grow with the tasks it has run.
    """

    def __init__(self, file: TokenizerFile):
        self.words_apart = file.words_apart
        self.tokenizer = _loaded(file.kind, file.data)
        self.hasher = WordHasher()
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.pool: list[np.ndarray] = []
        self.pooled = 0

    def _whole(self, texts: list[str]) -> list[list[int]]:
        if hasattr(self.tokenizer, "encode_batch_fast"):
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return self.tokenizer.encode(texts, num_threads=1)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, several in a text; a token's offset tells whose it is."""
        groups = [words[i:i + _WORDS_A_TEXT] for i in range(0, len(words), _WORDS_A_TEXT)]
        ids, sizes = [], []
        for at in range(0, len(groups), _TEXTS_A_CALL):  # the library's results take far more room than the ids
            part = groups[at:at + _TEXTS_A_CALL]
            for group, e in zip(part, self.tokenizer.encode_batch([" ".join(g) for g in part], add_special_tokens=False)):
                ends = np.cumsum([len(w) + 1 for w in group])
                starts = np.fromiter((o[0] for o in e.offsets), np.int64, len(e.ids))
                ids.append(np.array(e.ids, np.int32))
                sizes.append(np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(group)))
        count = np.concatenate(sizes).astype(np.int32)
        first = self.pooled + np.cumsum(count) - count
        self.pool.append(np.concatenate(ids))
        self.pooled += int(count.sum())
        at = np.searchsorted(self.known, hashes)
        self.known, self.first, self.count = (np.insert(a, at, b) for a, b in ((self.known, hashes), (self.first, first), (self.count, count)))

    def _words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For every word its entry among the known words; where each text's words begin."""
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        text, starts, ends, hashes, bounds = self.hasher.locate(texts)
        distinct, where, entry = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        if new.any():
            self._learn(distinct[new], [text[starts[i]:ends[i]].decode() for i in where[new]])
            at = np.searchsorted(self.known, distinct)
        return at[entry], bounds

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each text."""
        if not self.words_apart:
            return np.array([len(ids) for ids in self._whole([t.decode() for t in texts])], np.int64)
        words, bounds = self._words(texts)
        return np.diff(np.concatenate(([0], np.cumsum(self.count[words], dtype=np.int64)))[bounds])

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        if not self.words_apart:
            return [np.array(ids, np.int32) for ids in self._whole([t.decode() for t in texts])]
        words, bounds = self._words(texts)
        self.pool = [np.concatenate([*self.pool, np.empty(0, np.int32)])]
        count = self.count[words].astype(np.int64)
        total = np.concatenate(([0], np.cumsum(count)))
        flat = self.pool[0][np.arange(total[-1]) - np.repeat(total[:-1] - self.first[words], count)]
        return np.split(flat, total[bounds[1:-1]]) if texts else []
