"""Token ids of a corpus on disk, compressed by a grammar per shard.

Documents are laid out in ascending doc_id order.  A shard is a run of documents
of bounded size.  Its ids are compressed by Re-Pair: frequent pairs of
neighbouring symbols are replaced by a new symbol, again and again, until no
pair pays for its rule or all 16-bit symbols are in use.  Many pairs are replaced
in one pass.

A shard is one row of a Parquet table, so any store that Spark reads will do:

part, shard      place in the order
doc_ids, ends    int64 arrays: the documents, and where each ends in the shard
n_unnamed        documents at the start of the shard whose doc_id is null (0 in doc_ids)
n_tokens         ids in the shard
rules            uint16 pairs; rule r stands for symbol first_rule + r
sizes            uint32 array: ids that each rule expands to
body             uint16 symbols

With `sizes`, a range of ids is found and expanded without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.corpus import documents, written
from riskbook.llm.token_counts import tokenizer_path
from riskbook.llm.token_ids import ragged_take, text_ids
from riskbook.llm.words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# A rule costs two symbols and a size; a pair must save more than that.
_LEAST_USES = 8
_RULES_A_PASS = 2500
_HASH_BITS = 17

SHARD_SCHEMA = "part int, shard int, doc_ids binary, n_unnamed long, ends binary, n_tokens long, first_rule int, rules binary, sizes binary, body binary"


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs), their expansion sizes, and the body, for ids under first_rule."""
    body = ids.astype(np.uint32)
    rules, sizes = np.zeros((0, 2), np.uint32), np.ones(first_rule, np.int64)
    room = (1 << 16) - first_rule
    while room and len(body) > 1:
        pairs = (body[:-1] << np.uint32(16)) | body[1:]
        ordered = np.sort(pairs)
        cuts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        uses = np.diff(cuts)
        often = np.flatnonzero(uses >= _LEAST_USES)
        if not len(often):
            break
        often = often[np.argsort(-uses[often], kind="stable")][: min(_RULES_A_PASS, room)]
        chosen = ordered[cuts[often]]
        # A small hash table finds the chosen pairs; of two in one slot the more frequent stays.
        slot = _slot(chosen)
        keep = np.sort(np.unique(slot, return_index=True)[1])
        chosen, slot = chosen[keep], slot[keep]
        table = np.zeros(1 << _HASH_BITS, np.uint32)
        symbol = np.zeros(1 << _HASH_BITS, np.uint32)
        table[slot] = chosen
        symbol[slot] = first_rule + len(rules) + np.arange(len(chosen))
        slot = _slot(pairs)
        at = np.flatnonzero((table[slot] == pairs) & (symbol[slot] > 0))
        # Of overlapping places every second one is replaced, from the left.
        run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[place % 2 == 0]
        body[at] = symbol[slot[at]]
        keep = np.ones(len(body), bool)
        keep[at + 1] = False
        body = body[keep]
        new = np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1)
        rules, room = np.concatenate([rules, new]), room - len(new)
        sizes = np.append(sizes, sizes[new].sum(axis=1))
    return rules.astype(np.uint16), sizes[first_rule:].astype(np.uint32), body.astype(np.uint16)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(2654435761)) >> np.uint32(32 - _HASH_BITS)


class Shard:
    """A compressed shard as read from its row."""

    def __init__(self, row: dict):
        self.first_rule = row["first_rule"]
        self.rules = np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
        self.body = np.frombuffer(row["body"], np.uint16)
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.n_unnamed = row["n_unnamed"]
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.sizes = np.concatenate([np.ones(self.first_rule, np.int64), np.frombuffer(row["sizes"], np.uint32)])
        self._stops: np.ndarray | None = None

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        while len(big := np.flatnonzero(symbols >= self.first_rule)):
            widths = np.ones(len(symbols), np.int64)
            widths[big] = 2
            place = np.cumsum(widths) - widths
            out = np.empty(len(symbols) + len(big), np.uint16)
            out[place] = symbols
            pairs = self.rules[symbols[big] - self.first_rule]
            out[place[big]], out[place[big] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def ids(self) -> np.ndarray:
        """All ids of the shard; each rule is expanded only once."""
        if not len(self.rules):
            return self.body
        spread = self.expand(np.arange(self.first_rule, self.first_rule + len(self.rules), dtype=np.uint16))
        known = np.concatenate([np.arange(self.first_rule, dtype=np.uint16), spread])
        starts = np.cumsum(self.sizes) - self.sizes
        return known[ragged_take(starts[self.body], self.sizes[self.body])]

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids start..end of the shard, expanding only the symbols that hold them."""
        if self._stops is None:
            self._stops = np.cumsum(self.sizes[self.body])
        a, b = np.searchsorted(self._stops, start, "right"), np.searchsorted(self._stops, end, "left") + 1
        before = int(self._stops[a - 1]) if a else 0
        return self.expand(self.body[a:b])[start - before: end - before]


def write_shards(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encodes every text of `docs`, adds end_id to each, and writes the shards.

    doc_id is a whole number.  Null texts count as empty.  Rows with equal doc_ids
    stay side by side; those with a null doc_id come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = text_ids(tokenizer), TaskContext.get().partitionId(), 0
        first_rule = encoder.tokenizer.get_vocab_size()
        for batch in batches:
            for texts in slices(batch, "text", 4 << 20):
                ids, counts = encoder.encode(texts.column("text").to_pylist())
                ends = np.cumsum(counts + 1)
                with_ends = np.full(len(ids) + len(counts), end_id, ids.dtype)
                inner = np.ones(len(with_ends), bool)
                inner[ends - 1] = False
                with_ends[inner] = ids
                rules, sizes, body = compress(with_ends, first_rule)
                doc_ids = texts.column("doc_id")
                row = (part, shard, doc_ids.fill_null(0).to_numpy().tobytes(), doc_ids.null_count, ends.tobytes(), len(with_ends), first_rule, rules.tobytes(), sizes.tobytes(), body.tobytes())
                yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=arrow)
                shard += 1

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names = [x.split()[0] for x in SHARD_SCHEMA.split(", ")]
    arrow = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in SHARD_SCHEMA.split(", ")])
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            # The hash spreads the documents of one id, or of none, over tasks.
            .withColumn("hash", F.xxhash64("text")).repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").drop("hash"))
    return written(rows.mapInArrow(run, SHARD_SCHEMA), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document, decoded from its shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                shard = Shard(row)
                ids = shard.ids().astype("<u4")
                begins = np.concatenate(([0], shard.ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), shard.ends.tolist())]
                unnamed = np.arange(len(shard.doc_ids)) < shard.n_unnamed
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(shard.doc_ids, mask=unnamed), "start": pa.array(begins + row["before"]), "n_tokens": pa.array(shard.ends - begins), "ids_crc32": pa.array(sums, pa.int64())})

    # One number per shard of some million ids: parts first, then shards within parts.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    earlier = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", within.alias("within")).join(parts.select("part", earlier.alias("earlier")), "part")
    rows = shards.join(starts.select("part", "shard", (F.col("earlier") + F.col("within")).alias("before")), ["part", "shard"])
    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as compressed token shards and reads every document back."""
    return read_documents(write_shards(documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE)))
