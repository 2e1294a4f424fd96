"""Texts that repeat themselves on the spot, such as "go on go on go on go on".

A run is a stretch of consecutive words with a period q: words q apart are equal,
and no word on either side carries that on.  It counts if it is long enough and
repeats its period often enough.

The search works on diagonals, pairs of word positions (i, i + lag):

1. Index.  A run of period q holds at least (repeats - 1) * q equal pairs on
   diagonal q.  Periods are taken in bands from q to 2q - 1; each band indexes
   the k-grams of the overlap that its runs are sure to have.  As k is no less
   than q, a k-gram inside a run comes next exactly q words later, so its next
   occurrence in the text is the only pair to look at.
2. Seeds.  These pairs, where their lag lies in the band.
3. Extension.  A seed grows both ways word by word.  A table of how far each
   diagonal is covered skips the other seeds of the same run.

A text stays whole in one task; all texts of a batch are indexed together.  Time
grows with n log n for n words, also for one word said a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.words import SPACES, Texts, mix, range_hashes, slices, window_hashes

MIN_LENGTH = 6
MIN_REPEATS = 4

_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_TYPES = "n_words long, runs array<struct<start: long, length: long, period: long>>"


def _equal_ahead(words: np.ndarray, a: int, b: int, most: int) -> int:
    """How many of words[a:] and words[b:] are equal one by one, up to `most`."""
    done, step = 0, 32
    while done < most:
        step = min(step, most - done)
        differ = words[a + done: a + done + step] != words[b + done: b + done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 4 * step
    return most


def _seeds(words: np.ndarray, first: np.ndarray, owner: np.ndarray, low: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose k-gram of `size` words comes next low to 2 * low - 1 words
    later in the same text, in order, and that lag."""
    at, hashes = window_hashes(words, first, size)
    hashes = mix(hashes ^ owner[at].astype(np.uint64))
    # Most k-grams stand alone in their part of the hash range and need no sorting.
    cell = (hashes >> np.uint64(64 - (8 * len(hashes)).bit_length())).astype(np.int64) if len(hashes) else at
    shared = np.bincount(cell)[cell] > 1
    at, hashes = at[shared], hashes[shared]
    order = np.argsort(hashes, kind="stable")
    lag = np.diff(at[order])
    near = np.flatnonzero((np.diff(hashes[order]) == 0) & (lag >= low) & (lag < 2 * low))
    near = near[np.argsort(order[near])]
    return at[order[near]], lag[near]


def find_runs(words: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of start, length and period, by start and period.

    `words` holds the word hashes of many texts, `first` the index of each text's
    first word and one more at the end.  Starts count from words[0].
    """
    if repeats < 3:
        raise ValueError("a run repeats its period 3 times or more")
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs, low = [], 1
    while repeats * low <= np.diff(first).max(initial=0):
        size = min(max(min_length - q, (repeats - 1) * q) for q in range(low, min(2 * low, min_length + low)))
        covered: dict[int, int] = {}
        for at, lag in zip(*(x.tolist() for x in _seeds(words, first, owner, low, size))):
            if at < covered.get(lag, 0):
                continue
            text = owner[at]
            end = at + _equal_ahead(words, at, at + lag, int(first[text + 1]) - at - lag)
            before = words[first[text]: at + lag][::-1]
            start = at - _equal_ahead(before, lag, 0, at - int(first[text]))
            covered[lag] = end
            if end + lag - start >= max(min_length, repeats * lag):
                runs.append((start, end + lag - start, lag))
        low *= 2
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _joined(texts: Texts, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> pa.Array:
    """For each text its given words, joined by one space."""
    last = np.ones(len(starts), bool)
    last[:-1] = owner[1:] != owner[:-1]
    size = ends - starts + ~last
    stop = np.cumsum(size)
    source = np.arange(size.sum()) + np.repeat(starts - stop + size, size)
    data = texts.data[np.minimum(source, len(texts.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    data[stop[~last] - 1] = ord(" ")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, size, len(texts))))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, repeats: int = MIN_REPEATS) -> DataFrame:
    """All columns of `docs` with n_words, runs and the collapsed text.

    runs: start (word number from 0), length and period of every run, by start,
    then period.  The text keeps the first period of each run: a word goes if any
    run holds it after that run's first `period` words.  What is left is joined by
    single spaces.  A null text has no words and no runs and becomes empty; rows
    given twice come back twice.  Columns called n_words or runs are replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_words", "runs")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts.of(part.column("text"))
                starts, ends, first = texts.runs(SPACES)
                runs = find_runs(range_hashes(texts.data, starts, ends), first, min_length, repeats)
                start, length, period = runs.T
                cover = np.zeros(len(starts) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.subtract.at(cover, start + length, 1)
                kept = np.cumsum(cover[:-1]) == 0
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                fields = [pa.array(x) for x in (start - first[owner[start]], length, period)]
                out = {c: part.column(c) for c in rest}
                out["text"] = _joined(texts, starts[kept], ends[kept], owner[kept])
                out["n_words"] = pa.array(np.diff(first).astype(np.int64))
                out["runs"] = pa.ListArray.from_arrays(np.searchsorted(start, first).astype(np.int32), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
                yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(*rest, F.col("text").cast("binary").alias("text"))
    schema = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in rest)
    out = rows.mapInArrow(run, f"{schema}text binary, {_TYPES}")
    return out.withColumn("text", F.col("text").cast("string"))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per text of `collapse_runs`: how many runs it has, the one that
    repeats most often (the first, then the one of the smallest period, among
    equals) and SHA-256 digests of all its runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("often"), (-r.start).alias("at"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.at")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
