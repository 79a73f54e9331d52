"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space and 0x09 to 0x0D.  Texts are read
straight from the column's byte buffer, whole, in slices of a few megabytes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters and digits; every byte of a character beyond ASCII counts as one.
SOLID = np.zeros(256, bool)
SOLID[48:58] = SOLID[65:91] = SOLID[97:123] = SOLID[128:] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int = 0) -> np.ndarray:
    """``n`` odd 64-bit numbers, the same in every process."""
    return mixed(np.arange(1 + seed, n + 1 + seed, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray      # all bytes
    offsets: np.ndarray   # where each text starts in data, and the end
    starts: np.ndarray    # where each word starts in data
    lengths: np.ndarray   # in bytes
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        data = LOWER[self.data] if lower else self.data
        inside = np.repeat(self.starts - np.cumsum(self.lengths) + self.lengths, self.lengths)
        at = np.arange(len(inside)) + inside
        place = at - np.repeat(self.starts, self.lengths)
        powers = np.cumprod(np.full(int(self.lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        terms = (data[at].astype(np.uint64) + np.uint64(1)) * powers[place]
        return mixed(np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths) ^ self.lengths.astype(np.uint64))

    def runs(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words of one text, and the index of each run's first word."""
        if len(hashes) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(len(hashes) - n + 1, np.uint64)
        for i, k in enumerate(constants(n)):
            total += hashes[i: len(hashes) - n + 1 + i] * k
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        whole = np.flatnonzero(text[: len(total)] == text[n - 1:])
        return mixed(total[whole]), whole

    def bare(self) -> Words:
        """The same words without up to four other signs at either end; at least one byte of each stays."""
        starts, lengths = self.starts.copy(), self.lengths.copy()
        for _ in range(4):
            lead = (lengths > 1) & ~SOLID[self.data[starts]]
            starts, lengths = starts + lead, lengths - lead
            lengths = lengths - ((lengths > 1) & ~SOLID[self.data[starts + lengths - 1]])
        return replace(self, starts=starts, lengths=lengths)

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The text that each word (by its index) belongs to."""
        return np.searchsorted(self.first, word, side="right") - 1

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.starts[i] + self.lengths[i]].tobytes()


def words_of(column: pa.Array) -> Words:
    """Words of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if column.offset or column.null_count:
        column = pa.concat_arrays([column])
    if len(column) == 0:
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), *(np.zeros(0, np.int64),) * 2, np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]: offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = ~BLANK[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    border = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[border] = solid[border]
    ends[border - 1] = solid[border - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    return Words(data, offsets, starts, lengths, np.searchsorted(starts, offsets))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The texts of the words to keep, one space between them."""
    starts, sizes = words.starts[keep], words.lengths[keep] + 1
    bounds = np.append(0, np.cumsum(keep))[words.first]
    full = bounds[1:] > bounds[:-1]
    sizes[bounds[1:][full] - 1] -= 1
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    out = words.data[np.minimum(at, len(words.data) - 1)] if len(at) else np.zeros(0, np.uint8)
    spaced = np.ones(len(sizes), bool)
    spaced[bounds[1:][full] - 1] = False
    out[ends[spaced] - 1] = 32
    offsets = np.append(0, ends)[bounds]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000):
    """Cut a batch into batches of about ``most`` bytes of text, at least one row each."""
    sizes = np.array([0 if n is None else n for n in pa.compute.binary_length(batch.column(column)).to_pylist()])
    start = size = 0
    for i, n in enumerate(sizes):
        size += n
        if size >= most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < len(sizes):
        yield batch.slice(start)
