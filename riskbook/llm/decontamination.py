"""Benchmark passages in the corpus, copied or paraphrased.

1. One pass over all documents counts in how many passages each benchmark term
   occurs and builds the sketch for a randomised SVD of the TF-IDF matrix of all
   passages (rows) over those terms (columns): every task adds up its rows'
   share, so only one row per term leaves the tasks' sum.
2. The leading singular directions, completed by what they miss of the benchmark
   items, span a latent space that holds every item whole, in parts no longer than
   a window.  A second pass compares overlapping windows of every document with
   the parts there and keeps those that have much of a part's weight.  Other words
   in a window don't count, so neither they nor the size of the corpus hide a copy.
3. Each such place is then compared word by word: it is a leak if the longest
   common subsequence has most of the item's words, or a good part of them with
   the item's answer, its last sentence.

A benchmark is a set of queries of moderate size: its texts are held by the
driver and sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.corpus import documents
from riskbook.llm.words import Texts, byte_set, range_hashes, slices
from riskbook.sources.tables import read_table

WINDOW = 24
STRIDE = 12
DIRECTIONS = 16
# Share of a part's weight that a window must have.  Of the two windows over a
# whole copy of a part, one has at least half.
MIN_WEIGHT = 0.4
MIN_COMMON = 0.8
MIN_COMMON_WITH_ANSWER = 0.6
# Shorter items are leaks where they stand word for word; with fewer than
# LEAST_ITEM_WORDS an item can't be told from chance and is not looked for.
SHORT_ITEM_WORDS = 8
LEAST_ITEM_WORDS = 3
BLOCK_PARTS = 512
# Steps of STRIDE words compared with all parts at a time.
STEPS = 512
# Texts looked at in one step: a step's arrays take some 50 times as much.
STEP_BYTES = 1 << 19

_LETTERS = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_BETWEEN_WORDS = ~byte_set(_LETTERS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SENTENCE_END = re.compile(r"[.!?\n]+")


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without punctuation; first word of each text."""
    starts, ends, first = texts.runs(_BETWEEN_WORDS)
    return range_hashes(_LOWER[texts.data], starts, ends), first


def _words_of(texts: list[str]) -> list[np.ndarray]:
    hashes, first = _words(Texts.of(pa.array(texts, pa.string())))
    return [hashes[a:b] for a, b in zip(first[:-1], first[1:])]


class Terms:
    """Finds the benchmark's terms among word hashes."""

    def __init__(self, items: list[np.ndarray]):
        self.hashes = np.unique(np.concatenate(items))
        self.known = np.zeros(1 << 18, bool)
        self.known[self.hashes >> np.uint64(46)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are terms, and which terms they are."""
        maybe = np.flatnonzero(self.known[words >> np.uint64(46)])
        term = np.searchsorted(self.hashes, words[maybe])
        same = self.hashes[np.minimum(term, len(self.hashes) - 1)] == words[maybe]
        return maybe[same], term[same]


def _sketch(terms: Terms, test: np.ndarray):
    """Per task and term: passages that have it, and the passages' products with
    the random test matrix, added up.  One more row counts the passages."""
    n, k = test.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, found, sums = 0, np.zeros(n, np.int64), np.zeros((k, n))
        for batch in batches:
            for part in slices(batch, "text", STEP_BYTES):
                words, first = _words(Texts.of(part.column("text")))
                sizes = np.diff(first)
                each = -(-sizes // WINDOW)
                passages += int(each.sum())
                at, term = terms.find(words)
                if not len(at):
                    continue
                owner = np.searchsorted(first, at, "right") - 1
                passage = (np.cumsum(each) - each)[owner] + (at - first[owner]) // WINDOW
                pairs = np.unique(passage * n + term)
                found += np.bincount(pairs % n, minlength=n)
                begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
                products = np.add.reduceat(test[term], begins)
                row = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(at))))
                for d in range(k):
                    sums[d] += np.bincount(term, products[row, d], n)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(-1, n)), "found": pa.array(np.append(passages, found)), **{f"s{d}": pa.array(np.append(0.0, sums[d])) for d in range(k)}})

    return run


@dataclass
class Benchmark:
    """A block of items with their terms, the item of each part, and the share of
    each part's weight that a term has, by their product in the latent space."""

    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray]
    terms: Terms
    part_item: np.ndarray
    shares: np.ndarray


def _parts(n_words: int) -> list[tuple[int, int]]:
    """Where the parts of an item begin and end; all have WINDOW words if the item has."""
    ends = [min(k + WINDOW, n_words) for k in range(0, n_words, WINDOW)]
    return [(max(end - WINDOW, 0), end) for end in ends]


def _fit(docs: DataFrame, ids: list, texts: list[str]) -> Benchmark:
    items = _words_of(texts)
    answers = _words_of([([s for s in _SENTENCE_END.split(text) if s.strip()] or [""])[-1] for text in texts])
    terms = Terms(items)
    n = len(terms.hashes)
    test = np.random.default_rng(0).standard_normal((n, DIRECTIONS)).astype(np.float32)
    columns = [f"s{d}" for d in range(DIRECTIONS)]
    rows = (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(_sketch(terms, test), "term long, found long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("term").agg(*[F.sum(c).alias(c) for c in ["found", *columns]]).toPandas().sort_values("term"))  # one row per term
    if not len(rows):
        rows = rows.reindex(range(n + 1), fill_value=0)
    found = rows["found"].to_numpy(np.float64)
    weights = np.log((found[0] + 2) / (found[1:] + 1))
    # The counts' sketch is one of the weighted matrix too, with a scaled test matrix.
    sketch = weights[:, None] * rows[columns].to_numpy(np.float64)[1:]
    values, vectors = np.linalg.eigh((test / weights[:, None]).T @ sketch)
    values, vectors = values[values > 1e-9 * max(values.max(), 1e-9)], vectors[:, values > 1e-9 * max(values.max(), 1e-9)]
    leading = np.linalg.svd(sketch @ vectors / np.sqrt(values), full_matrices=False)[0] if len(values) else np.zeros((n, 0))
    parts = [(k, x[a:b]) for k, x in enumerate(items) for a, b in _parts(len(x))]
    vectors = np.stack([np.isin(terms.hashes, x) * weights for _, x in parts])
    lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    vectors /= lengths
    missed = vectors - (vectors @ leading) @ leading.T
    _, kept, rest = np.linalg.svd(missed, full_matrices=False)
    space = np.concatenate([leading, rest[kept > 1e-6].T], axis=1)
    shares = (weights[:, None] * space) @ (vectors @ space).T / lengths.T
    part_item = np.array([k for k, _ in parts])
    shares[:, [len(items[k]) < SHORT_ITEM_WORDS for k in part_item]] = 0
    return Benchmark(ids, items, answers, terms, part_item, shares.astype(np.float32))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _word_for_word(item: np.ndarray, words: np.ndarray, first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The texts in which an item begins at one of `starts`."""
    owner = np.searchsorted(first, starts, "right") - 1
    inside = starts + len(item) <= first[owner + 1]
    starts, owner = starts[inside], owner[inside]
    same = np.all(words[starts[:, None] + np.arange(len(item))] == item, axis=1)
    return np.unique(owner[same])


def _places(first: np.ndarray, at: np.ndarray, term: np.ndarray, bench: Benchmark) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """The windows that have much of a part of an item, by text and item."""
    # A window is a step of STRIDE words and the one after it.
    each = -(-np.diff(first) // STRIDE)
    before = np.cumsum(each) - each
    owner = np.repeat(np.arange(len(each)), each)
    text = np.searchsorted(first, at, "right") - 1
    step = before[text] + (at - first[text]) // STRIDE
    # Only steps of windows whose terms could make up enough of any part are compared.
    most = np.bincount(step, bench.shares.max(axis=1)[term], len(owner))
    near = most + np.append(most[1:] * (owner[1:] == owner[:-1]), 0) >= MIN_WEIGHT * 0.999
    kept = np.flatnonzero(near | np.append(False, near[:-1]))
    used = np.flatnonzero((near | np.append(False, near[:-1]))[step])
    term, step = term[used], np.searchsorted(kept, step[used])
    owner, begin = owner[kept], first[owner[kept]] + (kept - before[owner[kept]]) * STRIDE
    goes_on = np.append((owner[1:] == owner[:-1]) & (np.diff(kept) == 1), False)
    places: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for k in range(0, len(kept), STEPS):
        a, b = np.searchsorted(step, (k, k + STEPS + 1))
        if a == b:
            continue
        cuts = np.flatnonzero(np.concatenate(([True], step[a + 1: b] != step[a: b - 1])))
        sums = np.zeros((STEPS + 1, len(bench.part_item)), np.float32)
        sums[step[a:b][cuts] - k] = np.add.reduceat(bench.shares[term[a:b]], cuts)
        n = min(STEPS, len(kept) - k)
        sums[:n] += sums[1: n + 1] * goes_on[k: k + n, None]
        for window, part in zip(*(x.tolist() for x in np.nonzero(sums[:n] >= MIN_WEIGHT))):
            start = int(begin[k + window])
            places.setdefault((int(owner[k + window]), int(bench.part_item[part])), []).append((start, min(start + WINDOW, int(first[owner[k + window] + 1]))))
    return places


def _leaks(texts: Texts, bench: Benchmark) -> list[tuple[int, int, float]]:
    """(text, item, share of the item's words found in order) for each leak."""
    words, first = _words(texts)
    at, term = bench.terms.find(words)
    if not len(at):
        return []
    found = []
    for item, wanted in enumerate(bench.items):
        if len(wanted) < SHORT_ITEM_WORDS:
            begins = at[term == np.searchsorted(bench.terms.hashes, wanted[0])]
            found += [(int(text), item, 1.0) for text in _word_for_word(wanted, words, first, begins)]
    for (text, item), spans in _places(first, at, term, bench).items():
        wanted, best = bench.items[item], 0.0
        reach = len(wanted) + STRIDE  # the window may hold either end of the item
        for a, b in _joined(spans, reach):
            around = words[max(a - reach, first[text]): min(b + reach, first[text + 1])]
            share = common_words(wanted, around) / len(wanted)
            answer = bench.answers[item]
            if share >= MIN_COMMON or share >= MIN_COMMON_WITH_ANSWER and common_words(answer, around) >= MIN_COMMON * len(answer):
                best = max(best, share)
        if best:
            found.append((text, item, best))
    return found


def _joined(spans: list[tuple[int, int]], reach: int) -> list[tuple[int, int]]:
    """Neighbouring windows as one place, as long as it is no longer than an item's reach."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1] and b - out[-1][0] <= reach:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Benchmark]:
    rows = [r for r in benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().orderBy("item_id", "text").collect() if len(_words_of([r["text"]])[0]) >= LEAST_ITEM_WORDS]
    block, parts = [], 0
    for row in rows:
        more = len(_parts(len(_words_of([row["text"]])[0])))
        if block and parts + more > BLOCK_PARTS:
            yield _fit(docs, [r["item_id"] for r in block], [r["text"] for r in block])
            block, parts = [], 0
        block.append(row)
        parts += more
    if block:
        yield _fit(docs, [r["item_id"] for r in block], [r["text"] for r in block])


def _per_slice(bench: Benchmark, rows: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", STEP_BYTES):
                yield rows(part, _leaks(Texts.of(part.column("text")), bench))

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, common_share for every document that holds a benchmark item.

    Null and wordless texts on either side match nothing.  Items given twice and
    documents given twice each have rows of their own; no benchmark, no rows.
    """
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, common_share double"
    out = docs.sparkSession.createDataFrame([], schema)
    item_arrow = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type

    for bench in _blocks(docs, benchmark):
        def rows(part: pa.RecordBatch, found: list, bench: Benchmark = bench) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64())),
                "item_id": pa.array([bench.ids[i] for _, i, _ in found], item_arrow), "common_share": pa.array([s for _, _, s in found], pa.float64())})

        out = out.union(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_per_slice(bench, rows), schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that hold no benchmark item."""
    def rows(part: pa.RecordBatch, found: list) -> pa.RecordBatch:
        keep = np.ones(len(part), bool)
        keep[[t for t, _, _ in found]] = False
        return part.filter(pa.array(keep))

    out = docs
    for bench in _blocks(docs, benchmark):
        out = out.mapInArrow(_per_slice(bench, rows), out.schema)
    return out


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return benchmark_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
