"""Text quality as a short list of weighted rules, learned from labelled texts.

1. Statistics.  Every text becomes a few numbers that no language owns: shares of
   capitals, digits and symbols, marks per word, repeated words and lines.
2. Rules.  Boosted trees are grown on the labelled rows; every path from a root to
   a node is a rule, a conjunction such as `exclamations > 0.4 AND words > 12`.
3. Weights.  A logistic regression over the rules with a lasso penalty drops most
   of them and weighs the rest.
4. Scoring.  The rules that are left become one Spark column expression, so texts
   are scored where their statistics are, without the trees.

Only the fit sees labels.  It runs on the driver over at most MAX_LABELLED rows of
numbers; statistics and scores cover every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import boosting
from riskbook.llm.corpus import documents, written
from riskbook.llm.words import SPACES, Texts, byte_set, mix, range_hashes, slices, window_hashes
from riskbook.sources.tables import read_table

# Labelled rows that the fit reads at most.  If there are more, hashes of their ids
# choose a share of them that stays a tenth below this.
MAX_LABELLED = 20_000
TREES, DEPTH = 30, 3
PENALTY = 5e-4
LEAST_GOOD_SCORE = 0.7

_CAPITALS = byte_set(bytes(range(65, 91)))
_SMALL = byte_set(bytes(range(97, 123)))
_OTHER_SCRIPTS = byte_set(bytes(range(128, 256)))
_CODE_POINTS = byte_set(bytes([*range(128), *range(192, 256)]))
_PER_WORD = {
    "full_stops": byte_set(b".?"), "commas": byte_set(b",;:"), "exclamations": byte_set(b"!"), "separators": byte_set(b"|"),
    "symbols": byte_set(b"#$%&*+<=>@\\^_~"), "brackets": byte_set(b"()[]{}"), "quotes": byte_set(b"\"'`"), "digits": byte_set(b"0123456789"),
}
STATISTICS = ("words", "word_length", "capitals", "other_scripts", *_PER_WORD, "distinct_words", "echoes", "repeated_phrases", "repeated_lines", "words_per_line")
PHRASE = 4


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different values each of n texts has."""
    room = np.uint64(64 - n.bit_length())
    keys = np.sort((owner.astype(np.uint64) << room) | (values >> np.uint64(n.bit_length())))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> room).astype(np.int64), minlength=n)


def measure(texts: Texts) -> np.ndarray:
    """One row of STATISTICS per text; an empty text has zeros throughout."""
    n, data = len(texts), texts.data
    starts, ends, first = texts.runs(SPACES)
    words = np.diff(first)
    per_word, owner = np.maximum(words, 1), np.repeat(np.arange(n), words)
    hashes = mix(range_hashes(data, starts, ends))
    capitals, small = texts.per_text(_CAPITALS[data]), texts.per_text(_SMALL[data])
    letters = texts.per_text(_CODE_POINTS[data] & ~SPACES[data])
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    at, phrases = window_hashes(hashes, first, PHRASE)
    n_phrases = np.bincount(owner[at], minlength=n)
    begin, end, first_line = texts.runs(byte_set(b"\n"))
    lines, line_owner = np.diff(first_line), np.repeat(np.arange(n), np.diff(first_line))
    columns = [
        words, letters / per_word, capitals / np.maximum(capitals + small, 1), texts.per_text(_OTHER_SCRIPTS[data]) / np.maximum(np.diff(texts.offsets), 1),
        *(texts.per_text(members[data]) / per_word for members in _PER_WORD.values()),
        _distinct(hashes, owner, n) / per_word, np.bincount(owner[1:][same], minlength=n) / per_word,
        1 - _distinct(phrases, owner[at], n) / np.maximum(n_phrases, 1), 1 - _distinct(mix(range_hashes(data, begin, end)), line_owner, n) / np.maximum(lines, 1),
        words / np.maximum(lines, 1),
    ]
    return np.where((words > 0)[:, None], np.stack(columns, axis=1), 0.0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every row's whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(Texts.of(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.T.copy())], ["doc_id", *STATISTICS])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    types = "".join(f", {name} double" for name in STATISTICS)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}{types}")


@dataclass(frozen=True)
class Rule:
    """Holds where low < statistic <= high for each of `bounds`."""

    bounds: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def holds(self, rows: np.ndarray, names: tuple[str, ...]) -> np.ndarray:
        return np.logical_and.reduce([(rows[:, names.index(f)] > low) & (rows[:, names.index(f)] <= high) for f, low, high in self.bounds])

    def column(self) -> Column:
        parts = [F.col(f) > low for f, low, _ in self.bounds if np.isfinite(low)] + [F.col(f) <= high for f, _, high in self.bounds if np.isfinite(high)]
        both = parts[0]
        for part in parts[1:]:
            both &= part
        return both

    def __str__(self) -> str:
        return " AND ".join([f"{f} > {low:.4g}" for f, low, _ in self.bounds if np.isfinite(low)] + [f"{f} <= {high:.4g}" for f, _, high in self.bounds if np.isfinite(high)])


@dataclass(frozen=True)
class RuleEnsemble:
    start: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The chance of label 1 from a row's statistics."""
        odds = F.lit(self.start)
        for rule in self.rules:
            odds += F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_rules(trees: boosting.BoostedTrees, names: tuple[str, ...]) -> list[Rule]:
    """The path to every node below a root, each once; unsplit nodes add none."""
    found: dict[Rule, None] = {}
    for features, limits in zip(trees.features, trees.limits):
        paths: list[dict | None] = [{}]
        for k in range(2 * len(features)):
            parent, above = paths[k // 2], k % 2 == 1
            at, limit = names[features[k // 2]], float(limits[k // 2])
            if parent is None or not np.isfinite(limit):
                paths.append(None)
                continue
            low, high = parent.get(at, (-np.inf, np.inf))
            path = parent | {at: (max(low, limit), high) if above else (low, min(high, limit))}
            paths.append(path)
            found[Rule(tuple(sorted((f, *bounds) for f, bounds in path.items())))] = None
    return list(found)


def lasso_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = PENALTY, steps: int = 1000) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise the mean logistic loss plus penalty
    times the sum of absolute weights (accelerated proximal gradient)."""
    rows = np.column_stack((np.ones(len(rows)), rows))
    shrink = np.full(rows.shape[1], penalty)
    shrink[0] = 0
    pace = 4 / np.linalg.eigvalsh(rows.T @ rows / len(rows))[-1]
    weights = ahead = np.zeros(rows.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-(rows @ ahead))) - labels) / len(rows)
        moved = ahead - pace * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - pace * shrink, 0)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / grown * (new - weights)
        if np.abs(new - weights).max() < 1e-6:
            break
        weights, momentum = new, grown
    return float(new[0]), new[1:]


def fit_rules(rows: np.ndarray, labels: np.ndarray, names: tuple[str, ...] = STATISTICS) -> RuleEnsemble:
    """Rules and weights for 0/1 labels.  With one kind of label, or none, there
    are no rules and every score is about the share of label 1 (none: one half)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    rules = tree_rules(boosting.fit(rows, labels, trees=TREES, depth=DEPTH), names)
    if not rules:
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    start, weights = lasso_logistic(np.stack([rule.holds(rows, names) for rule in rules], axis=1).astype(float), labels)
    return RuleEnsemble(start, tuple(Rule(rule.bounds, float(w)) for rule, w in zip(rules, weights) if w))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all ids, fixed by their text, that no fit may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(statistics: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learns `quality` (0 or 1; null: no label) from rows that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("double").alias("label"))
    n, cells = known.count(), 1 << 30
    share = F.lit(True) if n <= MAX_LABELLED else F.pmod(F.xxhash64("doc_id"), F.lit(cells)) < int(0.9 * MAX_LABELLED / n * cells)
    rows = statistics.join(known.where(share), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label", *STATISTICS).limit(MAX_LABELLED)
    found = np.array([tuple(r) for r in rows.select(*STATISTICS, "label").collect()], float).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(found[:, :-1], found[:, -1])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with its score and whether it counts as good."""
    statistics = written(text_statistics(documents(spark, data_dir)), "text-statistics")
    model = fit_quality(statistics, read_table(spark, data_dir, "labels"))
    scored = statistics.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_GOOD_SCORE).cast("int"))
