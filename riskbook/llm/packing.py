"""Packing of documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut.  All pieces are then grouped into
as few sequences as possible by a grouping genetic algorithm: a solution is a
set of filled sequences, and a child takes well-filled sequences whole from one
parent, keeps those of the other that share no piece with them, opens some of the
emptier ones, and places what is left over by best fit.  The first solutions take
the pieces in random order; the crossovers bring them down to the fewest sequences.

The work is spread over pools of pieces drawn at random, of bounded size.  Each
pool is solved on several islands, Spark tasks with populations of their own;
between epochs each island's best solution moves on to the next island.  What
sits in loosely filled sequences at the end is pooled and packed anew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.corpus import documents, written
from riskbook.llm.token_counts import tokenizer_path
from riskbook.llm.token_ids import text_ids
from riskbook.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

POOL_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 8
CHILDREN = 128
# Mean chance of a sequence to be passed on whole, and of one to be opened again.
PASSED_ON = 0.3
OPENED = 0.3
# Sequences filled to at least this share stay as they are after the first packing.
WELL_FILLED = 0.98


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 for every piece of every row.

    Each text gets end_id after its ids, so a null or empty text is one piece of
    one token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder.encode(part.column("text").to_pylist())
                ends = np.cumsum(counts + 1)
                out = np.full(len(ids) + len(counts), end_id, "<u4")
                inner = np.ones(len(out), bool)
                inner[ends - 1] = False
                out[inner] = ids
                n = -(-(counts + 1) // size)
                owner = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                begins = (ends - counts - 1)[owner] + piece * size
                stops = np.minimum(begins + size, ends[owner])
                sums = [zlib.crc32(out[a:b]) for a, b in zip(begins.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()), "start": pa.array(piece * size),
                    "length": pa.array(stops - begins), "ids_crc32": pa.array(sums, pa.int64())})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, room: np.ndarray, size: int) -> np.ndarray:
    """Puts each length, in the given order, into the fullest bin that has room
    for it, or a new one; returns the bins, new ones numbered after `room`."""
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    there = 0  # bit r is set if a bin with room r is open
    for bin_no, r in enumerate(room.tolist()):
        open_bins[r].append(bin_no)
        there |= 1 << r
    out, n_bins = [], len(room)
    for length in lengths.tolist():
        fits = there >> length
        if fits:
            r = length + (fits & -fits).bit_length() - 1
            bins = open_bins[r]
            bin_no = bins.pop()
            if not bins:
                there ^= 1 << r
        else:
            r, bin_no = size, n_bins
            n_bins += 1
        out.append(bin_no)
        open_bins[r - length].append(bin_no)
        there |= 1 << (r - length)
    return np.array(out, np.int64)


class Solution:
    """Which bin each piece is in."""

    def __init__(self, bins: np.ndarray, lengths: np.ndarray, size: int):
        self.bins = np.unique(bins, return_inverse=True)[1]
        self.fill = np.bincount(self.bins, lengths).astype(np.int64)
        # Fewer bins first, then fuller ones beside emptier ones.
        self.cost = (len(self.fill), -float(((self.fill / size) ** 2).sum()))


def random_order(lengths: np.ndarray, size: int, random: np.random.Generator) -> Solution:
    """Pieces in random order, each by best fit."""
    order = random.permutation(len(lengths))
    bins = np.empty(len(lengths), np.int64)
    bins[order] = best_fit(lengths[order], np.zeros(0, np.int64), size)
    return Solution(bins, lengths, size)


def _drawn(weight: np.ndarray, mean: float, random: np.random.Generator) -> np.ndarray:
    """Draws a share `mean` of the bins, those of greater weight more often."""
    rank = np.empty(len(weight))
    rank[np.argsort(weight, kind="stable")] = (np.arange(len(weight)) + 0.5) / len(weight)
    return random.random(len(weight)) < 2 * mean * rank


def cross(a: Solution, b: Solution, lengths: np.ndarray, size: int, random: np.random.Generator) -> Solution:
    """A child with full bins of b, the bins of a beside them, and the rest by best fit."""
    taken = _drawn(b.fill, PASSED_ON, random)[b.bins]
    broken = _drawn(-a.fill, OPENED, random) | (a.fill < np.quantile(a.fill, 0.03))
    broken[a.bins[taken]] = True
    loose = np.flatnonzero(broken[a.bins] & ~taken)
    bins = np.where(taken, len(a.fill) + b.bins, a.bins)
    kept = np.setdiff1d(np.arange(len(bins)), loose, assume_unique=True)
    names, bins[kept] = np.unique(bins[kept], return_inverse=True)
    room = size - np.bincount(bins[kept], lengths[kept], len(names)).astype(np.int64)
    loose = loose[np.argsort(-lengths[loose], kind="stable")]
    bins[loose] = best_fit(lengths[loose], room, size)
    return Solution(bins, lengths, size)


def evolve(lengths: np.ndarray, size: int, seed: int, settlers: list[np.ndarray], population: int = POPULATION, children: int = CHILDREN) -> Solution:
    """The best solution of one island after an epoch."""
    random = np.random.default_rng(seed)
    living = [Solution(bins, lengths, size) for bins in settlers]
    while len(living) < population:
        living.append(random_order(lengths, size, random))
    least = -(-int(lengths.sum()) // size)
    for _ in range(children):
        living.sort(key=lambda s: s.cost)
        if living[0].cost[0] == least:
            break
        a, b = random.choice(len(living), 2, replace=False)
        child = cross(living[a], living[b], lengths, size, random)
        # A child as good as another is most likely its twin.
        if child.cost < living[-1].cost and all(child.cost != s.cost for s in living):
            living[-1] = child
    return min(living, key=lambda s: s.cost)


ISLAND_SCHEMA = "pool long, island int, keys binary, lengths binary, bins binary, n_bins long, looseness double"


def _epoch(size: int, epoch: int):
    """Rows hold a pool's pieces and the solutions that have come to the island."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                lengths = np.frombuffer(row["lengths"], np.int64)
                settlers = [np.frombuffer(x, np.int32) for x in row.pop("settlers")]
                best = evolve(lengths, size, hash((row["pool"], row["island"], epoch)) % (1 << 32), settlers)
                row |= {"bins": best.bins.astype(np.int32).tobytes(), "n_bins": best.cost[0], "looseness": best.cost[1]}
                yield pa.RecordBatch.from_pylist([row], schema=arrow)

    arrow = pa.schema([("pool", pa.int64()), ("island", pa.int32()), ("keys", pa.binary()), ("lengths", pa.binary()), ("bins", pa.binary()), ("n_bins", pa.int64()), ("looseness", pa.float64())])
    return run


def _pool_rows(key, pieces):
    """A pool as one row; its size is bounded by the number of pools."""
    pieces = pieces.sort_by("key")
    return pa.table({"pool": pa.array([key[0].as_py()], pa.int64()), "keys": pa.array([pieces["key"].to_numpy().tobytes()]), "lengths": pa.array([pieces["length"].to_numpy().tobytes()])})


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every piece of a solved pool with its bin, place there and the bin's fill."""
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            keys, lengths, bins = (np.frombuffer(row[c], t) for c, t in (("keys", np.int64), ("lengths", np.int64), ("bins", np.int32)))
            order = np.argsort(bins, kind="stable")
            keys, lengths, bins = keys[order], lengths[order], bins[order].astype(np.int64)
            before = np.cumsum(lengths) - lengths
            first = np.searchsorted(bins, bins)
            fill = np.bincount(bins, lengths).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "length": pa.array(lengths), "sequence_id": pa.array((row["pool"] << 32) + bins), "offset": pa.array(before - before[first]), "fill": pa.array(fill[bins])})


def pack(pieces: DataFrame, size: int, salt: int) -> DataFrame:
    """key, length, sequence_id, offset, fill for pieces given by key and length."""
    n_pools = max(1, -(-pieces.count() // POOL_PIECES))
    pools = (pieces.groupBy(F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(n_pools)).alias("pool"))
             .applyInArrow(_pool_rows, "pool long, keys binary, lengths binary"))
    islands = pools.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    state = islands.withColumn("settlers", F.array().cast("array<binary>"))
    for epoch in range(EPOCHS):
        solved = written(state.repartition("pool", "island").select("pool", "island", "keys", "lengths", "settlers").mapInArrow(_epoch(size, epoch), ISLAND_SCHEMA), "islands")
        moved = solved.select("pool", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bins").alias("settler"))
        state = solved.join(moved, ["pool", "island"]).withColumn("settlers", F.array("bins", "settler"))
    best = solved.groupBy("pool").agg(F.min_by(F.struct("keys", "lengths", "bins"), F.struct("n_bins", "looseness", "island")).alias("best"))
    return best.select("pool", "best.*").mapInArrow(_sequences, "key long, length long, sequence_id long, offset long, fill long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every row with its sequence_id and its offset there."""
    pieces = written(token_pieces(docs, tokenizer, size, end_id).withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    whole = pieces.where(F.col("length") == size).select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    first = written(pack(pieces.where(F.col("length") < size).select("key", "length"), size, 0), "packed")
    filled = F.col("fill") >= int(WELL_FILLED * size)
    again = pack(first.where(~filled).select("key", "length"), size, 1)
    placed = (whole.union(first.where(filled).select("key", "sequence_id", "offset"))
              .union(again.select("key", F.col("sequence_id") + F.lit(1 << 62), "offset")))
    return pieces.join(placed, "key").drop("key")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole corpus into training sequences."""
    return pack_documents(documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE))
