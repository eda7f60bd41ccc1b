"""64-bit hashes of words and word n-grams, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240101)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = _RANDOM.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_STEP[0])

#: Texts are hashed in blocks of this many bytes, as hashing takes about 60 bytes of memory for each.
HASHED_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space only.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the base, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 256), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


class Words:
    """Words of many texts: where each starts and ends, its hash, and which text it belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        self.data = LOWER[data]
        inside = word_bytes[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[:-1][offsets[1:] > offsets[:-1]]
        first[edges] = inside[edges]
        edges = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        last[edges] = inside[edges]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: The words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            lengths = self.ends - self.starts
            begin = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
            terms = _BYTE[self.data[inside]] * powers(int(lengths.max()))[place]
            self.hashes = mixed(np.add.reduceat(terms, begin) + lengths.astype(np.uint64))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they all lie in one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        total = np.full(count, n, np.uint64)
        for k in range(n):
            total += self.hashes[k:k + count] * _STEP[k + 1]
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return mixed(total), np.arange(n, count + n) <= end[:count]

    def whole(self, i: int) -> int:
        """Hash of all words of text i as one n-gram."""
        own = self.hashes[self.bounds[i]:self.bounds[i + 1]]
        return int(mixed(np.array([(own * _STEP[1:len(own) + 1]).sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64))[0])

    def normalized(self, first: int, n: int) -> bytes:
        """The n words from number ``first`` on, lower-cased and joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first:first + n], self.ends[first:first + n]))
