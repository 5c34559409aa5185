"""Hashed words and word shingles of whole text columns, computed in numpy.

Texts arrive as Arrow string arrays whose UTF-8 bytes lie in one buffer. Words
are found and hashed over that buffer at once, so no Python object is made per
word. A batch is worked through in blocks of half a megabyte, which fit a core's cache; only a single
longer text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([pow(0xC2B2AE3D27D4EB4F, j, 1 << 64) for j in range(1, 65)], np.uint64)

# White space as in [\x20\x09-\x0D]: the separators of plain words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters: the separators of words without punctuation.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SAME = np.arange(256, dtype=np.uint8)
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, as far as the longest block so far."""
    global _powers
    if _powers.shape[1] < n:
        rows = np.empty((2, n), np.uint64)
        rows[:, 0] = 1
        rows[0, 1:], rows[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(rows, axis=1)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts: text i has words offsets[i] to offsets[i + 1]."""

    first_row: int
    offsets: np.ndarray
    starts: np.ndarray  # byte range of each word within data
    ends: np.ndarray
    data: np.ndarray
    data_offsets: np.ndarray  # byte range of each text within data
    sums: np.ndarray  # running hash sums over the bytes, from which any span's hash follows

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes hash equally wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers_to(len(self.sums))[1][starts])

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)


def word_blocks(texts: pa.Array, lower: bool = True, separators: np.ndarray = SPACES) -> Iterator[Words]:
    """The words of every text, block by block; a NULL text has none.

    lower: hash A-Z as a-z. separators: which of the 256 byte values end a word.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    everything = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield _block(everything[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row, lower, separators)
        row = end


def _block(data: np.ndarray, bounds: np.ndarray, row: int, lower: bool, separators: np.ndarray) -> Words:
    inside = ~separators[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False  # no word crosses from one text into the next
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    forward = _powers_to(len(data) + 1)[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((_LOWER if lower else _SAME)[data].astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=sums[1:])
    return Words(row, np.searchsorted(starts, bounds), starts, ends, data, bounds, sums)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and the offsets of each text's runs.

    A text with fewer words has its whole sequence as one run; one without
    words has none.
    """
    counts = np.diff(words.offsets)
    last = np.repeat(words.offsets[1:], counts)
    at = np.arange(len(words.hashes))
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total += np.where(at + j < last, padded[j:j + len(at)] * _STEPS[j], np.uint64(0))
    first = np.repeat(words.offsets[:-1], counts)
    keep = (at + width <= last) | (at == first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(runs)])


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for words in word_blocks(texts):
        hashes, bounds = shingles(words, width)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])
