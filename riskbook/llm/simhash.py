"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit position that is set in over half of the
XXH64 hashes of a text's word shingles.  Documents link when their fingerprints
differ in few bits; linked documents form one group.

Links are found by deletion variants.  The 64 bits are cut into so few segments
that of two linked fingerprints one segment differs by at most one bit (for 4
bits: 3 segments).  Each segment is indexed once for each of its bits with that
bit left out, so such a pair meets under an equal key, and the whole fingerprint
is then checked.  Equal fingerprints are one row from the start.  Where many
different fingerprints meet under one key, only a spanning set of links leaves
the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.components import components
from riskbook.llm.corpus import documents, written
from riskbook.llm.words import SPACES, Texts, slices

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Under a key with more fingerprints than this, links are found by search from
# one fingerprint to the next instead of comparing all of them at once.
_COMPARED_AT_ONCE = 32


def _joined_words(texts: Texts) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case with one space between words, the words' starts
    and ends there, and the index of each text's first word."""
    starts, ends, first = texts.runs(SPACES)
    data = _LOWER[texts.data]
    keep = ~SPACES[texts.data]
    inner = np.ones(len(ends), bool)
    inner[first[1:][first[1:] > 0] - 1] = False  # the last words of texts
    keep[ends[inner]] = True
    data[ends[inner]] = 32
    place = np.cumsum(keep)
    return data[keep].tobytes(), place[starts] - 1 if len(starts) else starts, place[ends - 1] if len(ends) else ends, first


def fingerprints_of(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per text; zero where there is no word."""
    data, starts, ends, first = _joined_words(texts)
    n_words = np.diff(first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    out = np.zeros(len(texts), np.uint64)
    full = n_shingles > 0
    if not full.any():
        return out
    at = np.cumsum(n_shingles) - n_shingles
    begin = np.repeat(first[:-1] - at, n_shingles) + np.arange(n_shingles.sum())
    last = np.minimum(begin + shingle_words, np.repeat(first[1:], n_shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], HASH_SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist())), np.uint64, len(begin))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.add.reduceat(bits, at[full], axis=0, dtype=np.int32)
    out[full] = np.packbits(2 * votes > n_shingles[full, None], axis=1).view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (as a signed long) per row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = fingerprints_of(Texts.of(part.column("text")), shingle_words)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))})

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of the fewest segments of which one differs by at
    most one bit when the whole differs by at most max_bits."""
    n = max_bits // 2 + 1
    cuts = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """bit, part, fingerprint: each segment with each of its bits left out."""
    keys = [
        F.struct(F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(_signed(((1 << width) - 1) << at & ~(1 << bit)))).alias("part"))
        for at, width in _segments(max_bits) for bit in range(at, at + width)
    ]
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.bit", "key.part", "fingerprint")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _told_here(x: np.ndarray, y: np.ndarray, bit: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether this key is the first under which a pair meets."""
    diff = x ^ y
    first = np.full(len(diff), -1)
    for at, width in _segments(max_bits):
        part = (diff >> np.uint64(at)) & np.uint64((1 << width) - 1)
        lowest = np.bitwise_count((part & (~part + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        near = (first < 0) & (np.bitwise_count(part) <= 1)
        first[near] = at + np.where(part == 0, 0, lowest)[near]
    return first == bit


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all links among the fingerprints connect."""
    rest, found = prints, []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            x = waiting.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                new = rest[near]
                found.append((np.full(len(new), x), new))
                waiting.extend(new)
                rest = rest[~near]
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _links_under_keys(max_bits: int):
    """Reads rows sorted by key; a key's rows may span batches."""

    def links(bit: np.ndarray, part: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.ones(len(bit), bool)
        new[1:] = (bit[1:] != bit[:-1]) | (part[1:] != part[:-1])
        group = np.cumsum(new)
        sizes = np.bincount(group)[group]
        small = sizes <= _COMPARED_AT_ONCE
        g, b, p = group[small], bit[small], prints[small]
        for step in range(1, _COMPARED_AT_ONCE):
            meet = np.flatnonzero(g[step:] == g[:-step])
            if not len(meet):
                break
            meet = meet[np.bitwise_count(p[meet] ^ p[meet + step]) <= max_bits]
            meet = meet[_told_here(p[meet], p[meet + step], b[meet], max_bits)]
            yield _link_rows(p[meet], p[meet + step])
        for k in np.unique(group[~small]):
            yield _link_rows(*_spanning_links(prints[group == k], max_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []  # rows of the last key so far
        for batch in batches:
            if not len(batch):
                continue
            bit, part, prints = (batch.column(k).to_numpy() for k in range(3))
            rows = (bit, part, prints.view(np.uint64))
            if held and (held[0][0][0], held[0][1][0]) != (bit[0], part[0]):
                yield from links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            earlier = np.flatnonzero((bit != bit[-1]) | (part != part[-1]))
            if len(earlier):
                cut = earlier[-1] + 1
                yield from links(*(np.concatenate(x) for x in zip(*held, tuple(x[:cut] for x in rows))))
                held, rows = [], tuple(x[cut:] for x in rows)
            held.append(rows)
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return run


def _link_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links a, b between different fingerprints that differ by at most
    max_bits; they connect whatever all such links connect."""
    return (_variants(prints, max_bits).repartition("bit", "part").sortWithinPartitions("bit", "part")
            .mapInArrow(_links_under_keys(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id per row of `docs`.

    component_id is the smallest doc_id that links lead to, itself included.
    Texts without a word, nulls among them, have fingerprint zero and link like
    any other.  A row with a null doc_id joins the group of its fingerprint.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    firsts = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-firsts")
    links = close_fingerprints(firsts.select("fingerprint"), max_bits)
    for side in ("a", "b"):
        links = links.join(firsts.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id")), side)
    groups = components(links.select("a_id", "b_id"))
    firsts = (firsts.join(groups, firsts.first_id == groups.node, "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(firsts, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(documents(spark, data_dir))
