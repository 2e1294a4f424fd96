"""Words, lines and their hashes for whole batches of texts, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Arrow hands a task its texts as one byte buffer with
offsets, so words are found and hashed for many documents at once; no Python
string is made for them.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts of one step inside a task: bounds a task's memory, not the text length.
SLICE_BYTES = 512 << 10

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table over byte values: True for the members."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACES = byte_set(b" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + n // 4, factor)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair, by prefix sums."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """The bytes of a batch of texts with their word and line boundaries.

    data: all bytes; offsets: where each text starts (one more at the end).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """From a string or binary column; null counts as empty."""
        if column.null_count:
            column = column.fill_null("" if pa.types.is_string(column.type) else b"")
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int32)[column.offset: column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
        return cls(data, offsets.astype(np.int64) - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that are no separator, and the
        index of each text's first run (one more at the end)."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(separator[self.data], out=inside[1:-1])
        cuts = self.offsets[1:-1]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        if len(self.data):  # a text's last word doesn't run into the next text
            cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
            starts[cuts] = inside[1:-1][cuts]
            ends[cuts - 1] = inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (word indexes) and hashes of all windows of `size` words that lie
    in one text; `first` is the index of each text's first word."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1])
    starts = np.flatnonzero(left >= size)
    return starts, range_hashes(words, starts, starts + size)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where its texts reach `size` bytes; no text is cut."""
    offsets = Texts.of(batch.column(column)).offsets
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of values[i:i + width] for each i (shorter at the end)."""
    n = len(values)
    blocks = -(-n // width) + 1
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])
