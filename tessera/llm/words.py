"""Words of UTF-8 texts as 64-bit hashes, and hashes of runs of words, a batch at a time.

A word is a run of bytes other than the six ASCII white-space characters, unless other
separators are named.  Texts are hashed in slices of about 256 KB cut between words, so
memory does not grow with the length of a text.  All arithmetic is modulo 2**64, which is
what ``uint64`` does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of texts; keeps its tables between calls within one task."""

    def __init__(self, fold_case: bool = False, separators: bytes = b"\t\n\x0b\x0c\r "):
        """``separators`` must include the space, which stands between joined texts."""
        byte = np.arange(256)
        self.space = np.isin(byte, list(separators))
        if fold_case:
            byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        self.value = mix(byte.astype(np.uint64) + np.uint64(1))
        self.power = self.inverse = np.empty(0, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.power):
            self.power = _powers(_BASE, n)
            self.inverse = _powers(pow(_BASE, -1, 2**64), n)

    def _slice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word of one slice."""
        self._grow(len(data) + 1)
        edge = np.diff(np.concatenate(([True], self.space[data], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[:len(data)], out=total[1:])
        return starts, ends, mix((total[ends] - total[starts]) * self.inverse[starts])

    def locate(self, texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts; start, end and hash of every word in them; where each text's words begin."""
        text = b" ".join(texts)
        joined = np.frombuffer(text, np.uint8)
        parts, at = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))], 0
        while at < len(joined):
            end = min(at + _SLICE, len(joined))
            while end < len(joined) and not self.space[joined[end]]:
                step = np.flatnonzero(self.space[joined[end:end + _SLICE]])
                end = end + int(step[0]) if len(step) else min(end + _SLICE, len(joined))
            starts, ends, hashes = self._slice(joined[at:end])
            parts.append((starts + at, ends + at, hashes))
            at = end
        starts, ends, hashes = (np.concatenate(p) for p in zip(*parts))
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        return text, starts, ends, hashes, np.concatenate(([0], np.searchsorted(starts, np.cumsum(sizes))))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words begin (one more entry than texts)."""
        return self.locate(texts)[3:]


def runs(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``length`` words from each position on (``len(words) - length + 1`` of them)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    spread = mix(words + np.uint64(2 * seed + 1)) if seed else words
    if length <= 8:
        total = np.zeros(n, np.uint64)
        for j in range(length):
            total += spread[j:j + n] * np.uint64(pow(_BASE, j, 2**64))
        return mix(total)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(spread * _powers(_BASE, len(words)), out=total[1:])
    return mix((total[length:] - total[:n]) * _powers(pow(_BASE, -1, 2**64), n))


def shingle_sets(texts: list[bytes], length: int, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``length``-word shingles.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, bounds = hasher(texts)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = words[a:b]
        out.append(np.unique(runs(own, min(length, len(own)))) if len(own) else own)
    return out


def slices(values: list, sizes: Iterator[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``values`` whose sizes add up to ``most``, or a single larger value."""
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > most:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(values):
        yield begin, len(values)
