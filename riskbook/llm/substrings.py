"""Removal of long passages that an earlier document already has.

A window is `window` consecutive words.  A word goes when a window covers it
whose word sequence also starts in a document with a smaller doc_id.

The search doubles its length level by level, and only what repeats at one
level is looked at on the next:

1. Half windows.  Of the half-length windows inside each full window, the one
   with the smallest hash speaks for it, so equal full windows send equal
   hashes and only about one word position in thirteen sends a row.
2. Full windows, at every position whose half window occurs in two documents.
   A window goes if the smallest doc_id that has it is another one.

Hashes have 64 bits.  A passage held by very many documents is one hash whose
smallest doc_id is found by partial aggregation; its rows return by a join that
Spark can split.  Rows with a null doc_id have no place in the order: they are
neither cut nor a reason to cut.  Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.corpus import documents, written
from riskbook.llm.words import (
    SPACES,
    Texts,
    range_hashes,
    sliding_minimum,
    slices,
    window_hashes,
)

WINDOW = 50

# A document is its id with a hash of its text, so that ids given twice by
# mistake don't mix the word positions of two texts.
KEY = ["doc_id", "text_hash"]


FIGURES = "n_words long, n_removed long, kept_sha256 string"


def _keyed(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(*more, "doc_id", F.hash("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))


def _full_windows(part: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, then for each full window its start, its text and the
    smallest hash among its half windows."""
    texts = Texts.of(part.column("text"))
    starts, ends, first = texts.runs(SPACES)
    words = range_hashes(texts.data, starts, ends)
    half = -(-window // 2)
    at, hashes = window_hashes(words, first, half)
    halves = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    halves[at] = hashes
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    full = np.flatnonzero(left >= window)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))[full]
    least = sliding_minimum(halves, window - half + 1)[full] if len(full) else np.zeros(0, np.uint64)
    return words, full, owner, least


def _rows(part: pa.RecordBatch, owner: np.ndarray, hashes: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    keys = {k: part.column(k).take(pa.array(owner)) for k in KEY}
    return pa.RecordBatch.from_pydict(keys | {"hash": pa.array(hashes.view(np.int64))} | {k: pa.array(v) for k, v in more.items()})


def _half_window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, owner, least = _full_windows(part, window)
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
                yield _rows(part, owner[new], least[new])

    return run


def _candidate_rows(window: int):
    """Full windows whose half window is among the repeated ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, full, owner, least = _full_windows(part, window)
                repeated = part.column("repeated").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                chosen = np.isin(least, repeated.view(np.uint64))
                full, owner = full[chosen], owner[chosen]
                texts = Texts.of(part.column("text"))
                first = texts.runs(SPACES)[2]
                yield _rows(part, owner, range_hashes(words, full, full + window),
                            word=(full - first[owner]).astype(np.int32))

    return run


def _shared(rows: DataFrame) -> DataFrame:
    """The hashes that occur in more than one document, with the smallest doc_id."""
    return (rows.groupBy("hash").agg(F.min("doc_id").alias("least_id"), F.max("doc_id").alias("most_id"))
            .where("least_id < most_id").select("hash", "least_id"))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document to cut: doc_id, text_hash, words (starts of its repeated windows)."""
    keyed = _keyed(docs.where("doc_id IS NOT NULL"))
    types = ", ".join(f"{k} {keyed.schema[k].dataType.simpleString()}" for k in KEY) + ", hash long"
    halves = written(keyed.mapInArrow(_half_window_rows(window), types), "half-windows")
    repeated = (halves.join(_shared(halves), "hash", "left_semi")
                .groupBy(*KEY).agg(F.collect_set("hash").alias("repeated")))
    full = written(keyed.join(repeated, KEY).mapInArrow(_candidate_rows(window), types + ", word int"), "full-windows")
    return (full.join(_shared(full), "hash").where("doc_id > least_id")
            .groupBy(*KEY).agg(F.collect_list("word").alias("words")))


def _cut(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, removed, digests, kept_texts = [], [], [], []
                marks = part.column("words")
                for k, text in enumerate(part.column("text").to_pylist()):
                    words = (text or b"").split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    if marks[k].is_valid:
                        at = np.unique(marks[k].values.to_numpy())
                        gone[at] += 1
                        np.subtract.at(gone, at + window, 1)
                    gone = np.cumsum(gone[:-1]) > 0
                    kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
                    counts.append(len(words))
                    removed.append(len(words) - len(kept))
                    digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
                    if with_text:
                        kept_texts.append(_without(text, gone) if len(kept) < len(words) else text)
                rest = part.drop_columns(["text", "words"])
                out = {name: rest.column(name) for name in rest.schema.names}
                out |= {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
                if with_text:
                    out["text"] = pa.array(kept_texts, pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    return run


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words and the white space after them."""
    texts = Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    starts = np.append(texts.runs(SPACES)[0], len(text))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    pieces, at = [], 0
    for begin, end in edges.reshape(-1, 2):
        pieces.append(text[at: starts[begin]])
        at = starts[end]
    return b"".join([*pieces, text[at:]])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by
    one space) per row of `docs`; with_text keeps all columns of `docs` and gives
    the text that is left."""
    own = {"doc_id", "text", "text_hash", "words", *(x.split()[0] for x in FIGURES.split(", "))}
    more = [c for c in docs.columns if c not in own] if with_text else []
    keyed = _keyed(docs, *more)
    schema = ", ".join(f"`{c}` {keyed.schema[c].dataType.simpleString()}" for c in [*more, *KEY]) + f", {FIGURES}" + ", text binary" * with_text
    rows = keyed.join(repeated_windows(docs, window), KEY, "left").select(*more, *KEY, "text", "words")
    out = rows.mapInArrow(_cut(window, with_text), schema).drop("text_hash")
    return out.withColumn("text", F.col("text").cast("string")) if with_text else out


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed and kept in every document of the corpus."""
    return remove_repeated_passages(documents(spark, data_dir), with_text=False)
