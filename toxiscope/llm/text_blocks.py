"""Words and slice hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive in Arrow batches.  ``text_blocks`` cuts a batch into runs of whole
texts of about a megabyte, so the arrays of one step stay small however many or
long the texts are (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
GOLDEN = 0x9E3779B97F4A7C15
BASES = (0x5851F42D4C957F2D, 0xD6E8FEB86659FD93)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of whole texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, own - own[0], data[own[0]:own[-1]]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64."""
    def up(b):
        factors = np.full(size, b, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)
    return up(base), up(pow(base, -1, 1 << 64))


class SliceHashes:
    """64-bit hashes of any slices of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        self.up, self.down = _powers(base, max(1 << 20, 1 << (len(values) + 2).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all slices of one length, by their start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])

    def without(self, starts: np.ndarray, ends: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """Hashes of the slices with the element at ``left_out`` removed."""
        return mix((self.sums[left_out] - self.sums[starts]) * self.down[starts]
                   + (self.sums[ends] - self.sums[left_out + 1]) * self.down[starts + 1])


def _class_table(lowered: bool, separators: set[int]) -> np.ndarray:
    """Byte -> byte to hash, 0 for separators; a zero byte in a word counts as 0x20, always a separator itself."""
    return np.array([0 if b in separators else b + 32 if lowered and 65 <= b <= 90 else b or 0x20 for b in range(256)], np.uint8)


#: Runs of ASCII letters and digits and of all non-ASCII characters, lower-cased from A-Z.
ALNUM = _class_table(True, {*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})
#: Runs of anything but ASCII white space, lower-cased from A-Z.
SPACED = _class_table(True, {0x20, *range(0x09, 0x0E)})
#: The same with their case as written.
AS_WRITTEN = _class_table(False, {0x20, *range(0x09, 0x0E)})


class Words:
    """Words of a block of texts: byte starts and ends, hashes, and each text's first word."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, table: np.ndarray = ALNUM):
        known = table[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = known != 0
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.hashes = SliceHashes(BYTE_VALUES[known]).of(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets)
        self.count = np.diff(self.first)

    def last_of_text(self) -> np.ndarray:
        """For each word, the number of the word after its text's last."""
        return np.repeat(self.first[1:], self.count)


def hash_of_word(word: str) -> int:
    raw = np.frombuffer(word.encode(), np.uint8)
    return int(Words(np.array([0, len(raw)]), raw).hashes[0])
