"""Vectorised hashes of words and word n-grams over whole Arrow text columns.

A text column arrives as one buffer of UTF-8 bytes. Words are found and hashed
with numpy over that buffer, without a Python object per word. Texts are
handled in chunks of about a million bytes, so memory follows the longest text
and not the batch. Texts are never cut.

Any span of a sequence ``v`` hashes to ``sum(v[i] * R**(i - lo)) mod 2**64``, then a
final mix. Prefix sums give this for all spans at once, whatever their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_ALNUM = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Byte classes: 0 separates words, other values belong to words.
SPACED = np.where(_SPACE, 0, 1).astype(np.uint8)
# Letters and digits apart from punctuation: "end.***" is "end" and ".***".
SPLIT_MARKS = np.where(_SPACE, 0, np.where(_ALNUM, 1, 2)).astype(np.uint8)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``R**i`` and ``R**-i`` for i below ``2**bits``."""
    def run(base: int) -> np.ndarray:
        out = np.ones(1 << bits, dtype=np.uint64)
        out[1:] = base
        return np.cumprod(out, dtype=np.uint64)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span ``values[lo:hi]``; equal contents hash alike anywhere."""
    if not len(lo):
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _powers(max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return mixed((sums[hi] - sums[lo]) * inverse[lo])


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``rows[i]:rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray  # byte offsets within the chunk
    ends: np.ndarray
    row_starts: np.ndarray  # byte offset at which each text starts

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and where each text's begin.

        A text of fewer than ``n`` words gives one run of all its words; a text
        without words gives none.
        """
        counts = self.counts()
        per_row = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        rows = np.concatenate([[0], np.cumsum(per_row)])
        lo = np.arange(rows[-1]) + np.repeat(self.rows[:-1] - rows[:-1], per_row)
        hi = np.minimum(lo + n, np.repeat(self.rows[1:], per_row))
        return span_hashes(self.hashes, lo, hi), rows


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACED,
               fold: bool = True) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    A word is a longest run of bytes of one non-zero class. ``fold`` hashes
    A-Z like a-z.
    """
    kind = classes[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # edge[i]: byte i doesn't continue byte i - 1
    if len(data):
        edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    is_word = kind[starts] > 0 if len(starts) else np.zeros(0, dtype=bool)
    starts, ends = starts[is_word], ends[is_word]
    hashes = span_hashes(LOWER[data] if fold else data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, offsets[:-1])


def text_chunks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` over a text column; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def segment_lists(values: np.ndarray, rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list per text from flat values and text boundaries."""
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(values, kind))
