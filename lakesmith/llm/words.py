"""Words of many texts at once, as arrays of 64-bit hashes.

Texts arrive in Arrow batches.  Their bytes are hashed with running sums of
``table[byte] * base ** position``, so that the hash of any stretch of bytes (a
word, a prefix, an ending) is one subtraction, with no Python loop over words.
Words are what spaces and the ASCII controls 9 to 13 separate; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"
#: Bytes of text handled together; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_TABLE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_TABLE[ord("A") : ord("Z") + 1] = _TABLE[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of the base and of its inverse modulo 2 ** 64, made when first needed in a process."""

    def __init__(self):
        self.tables = [np.ones(1, dtype=np.uint64)] * 2

    def __reduce__(self):
        return _Powers, ()

    def up_to(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) <= n:
            steps = np.ones((2, max(n, BLOCK_BYTES) + 1), dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
            self.tables = [np.multiply.accumulate(row) for row in steps]
        return self.tables


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word i stands at bytes ``begin[i]`` to ``end[i]``; text d owns words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    sums: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def stretch(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes ``begin`` to ``end`` of each pair."""
        _, inverse = _POWERS.up_to(len(self.data))
        return mix((self.sums[end] - self.sums[begin]) * inverse[begin])


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BLOCK_BYTES`` bytes each, of one text at least."""
    offsets = _offsets(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield begin, end
        begin = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]


def split_words(texts: pa.Array, at_signs: bool = False) -> Words:
    """The words of ``texts``, which hold no nulls (see ``filled``).

    With ``at_signs`` all ASCII characters but letters and digits separate words.
    """
    offsets = _offsets(texts).astype(np.int64)
    source = texts.buffers()[2]
    data = np.frombuffer(source, dtype=np.uint8)[offsets[0] : offsets[-1]] if source else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    powers, _ = _POWERS.up_to(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_TABLE[data] * powers[: len(data)], out=sums[1:])
    inside = ~(_IS_BREAK if at_signs else _IS_SPACE)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    words = Words(data, sums, begin, end, np.searchsorted(begin, offsets), np.zeros(0, np.uint64))
    words.hashes = words.stretch(begin, end)
    return words


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """``texts`` with null as the empty text."""
    return texts.fill_null("") if texts.null_count else texts


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words gives one run of all its words; one without words none.
    """
    at = np.arange(len(words.hashes))
    begin, end = np.repeat(words.first[:-1], np.diff(words.first)), np.repeat(words.first[1:], np.diff(words.first))
    runs = words.hashes.copy()
    for step in range(1, size):
        following = at[: max(len(at) - step, 0)]
        more = following[following + step < end[following]]
        runs[more] = mix(runs[more] * np.uint64(_BASE) + words.hashes[more + step])
    keep = (at + size <= end) | ((at == begin) & (end - begin < size))
    return runs[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, given its word hashes."""
    n = max(len(hashes) - size + 1, 0)
    found = hashes[:n].copy()
    for step in range(1, size):
        found = mix(found * np.uint64(_BASE) + hashes[step : step + n])
    return found
