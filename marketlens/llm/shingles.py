"""Hashed word shingles of whole texts.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.
A text's shingles are its runs of ``width`` consecutive words; a shorter text
has one shingle, its whole word sequence; a text without words has none.
Hashes have 64 bits and depend only on the words.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
MULTIPLIER = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(MULTIPLIER) + np.uint64(seed)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes all words of a byte string with a few vectorised passes.

    A word's hash is a polynomial in its bytes' random values. Prefix sums
    give every word's polynomial at once; the inverse power of its position
    then makes it independent of where the word stands.
    """

    def __init__(self):
        self.value = constants(256, 7)
        self.value[ord("A"):ord("Z") + 1] = self.value[ord("a"):ord("z") + 1]
        self.space = np.zeros(256, dtype=bool)
        self.space[list(WHITE_SPACE)] = True
        base = int(constants(1, 99)[0])
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up, self.down = _powers(base, PIECE_BYTES), _powers(self.inverse, PIECE_BYTES)

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all words."""
        data = np.frombuffer(text, dtype=np.uint8)
        starts, hashes, at = [], [], 0
        while at < len(data):
            end = min(len(data), at + PIECE_BYTES)
            if end < len(data):  # cut at the last white space, or after the word that fills the piece
                gaps = np.flatnonzero(self.space[data[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                else:
                    end = next((i for i in range(end, len(data)) if text[i] in WHITE_SPACE), len(data))
            s, h = self._piece(data[at:end])
            starts.append(s + at)
            hashes.append(h)
            at = end
        if not starts:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        return np.concatenate(starts), np.concatenate(hashes)

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        up, down = self.up, self.down
        if n > len(up):
            up, down = _powers(self.base, n), _powers(self.inverse, n)
        edges = np.diff(np.concatenate(([True], self.space[data], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.value[data] * up[:n], out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: list[bytes], hasher: WordHasher, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    starts, words = hasher.words(b" ".join(texts))
    cuts = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
    factors = constants(width, 1234)
    sums = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width if len(sums) else 0):
        sums += words[k:k + len(sums)] * factors[k]
    runs = mix(sums)
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            out.append(mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
