"""Token counts by merging all words of a batch at the same time.

The vocabulary is byte-pair encoding over words: a text is cut at white space
and by a pattern, each word becomes one symbol per byte, and the neighbouring
pair of the lowest rank is merged until no pair has a rank.  Here the distinct
words of a batch lie end to end in one array, and each round merges the lowest
pair of every word at once; what is left per word is its token count.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskbook.llm.corpus import documents
from riskbook.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048

# Words whose counts a task remembers; beyond that it starts anew.
_REMEMBERED = 800_000

# White space as the vocabulary's pattern has it; str.split() knows four more.
_UNUSUAL = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def white_space_split(text: str) -> list[str]:
    return [x for x in _WHITE_SPACE.split(text) if x] if _UNUSUAL.search(text) else text.split()


class MergeRanks:
    """The merges of a vocabulary as arrays, and the words counted so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ending = spec["model"]["end_of_word_suffix"] or ""
        self.symbols = vocab
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b.removesuffix(self.ending) + self.ending * b.endswith(self.ending)] if self.ending else vocab[a + b] for a, b in merges])
        self.rules = Tokenizer.from_file(path)
        special = [t["content"] for t in spec["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.counts: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; len(ranks) where it has none."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.ranks))

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word (in the vocabulary's byte letters, not empty)."""
        sizes = np.array([len(w) for w in words])
        symbols = np.array([self.symbols[c] for w in words for c in [*w[:-1], w[-1] + self.ending]])
        out, word = sizes.copy(), np.arange(len(words))
        none = len(self.ranks)
        owner = np.repeat(word, sizes)
        rank = np.full(len(symbols), none)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            # the lowest rank of each word and, of equal ones, the first place
            best = np.minimum.reduceat(rank * len(symbols) + np.arange(len(symbols)), starts)
            lowest, place = np.divmod(best, len(symbols))
            merging = lowest < none
            place, lowest = place[merging], lowest[merging]
            out[owner[place]] -= 1
            symbols[place] = self.merged[lowest]
            keep = np.repeat(merging, np.diff(np.append(starts, len(symbols))))
            keep[place + 1] = False
            place = (np.cumsum(keep) - 1)[place]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for at in (place, place[place > 0] - 1):  # the pairs that a merged symbol is in
                inner = at[at + 1 < len(symbols)]
                inner = inner[owner[inner] == owner[inner + 1]]
                rank[at] = none
                rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Counts pieces of text that hold no white space."""
        plain, total = pieces, np.zeros(len(pieces), np.int64)
        owner = np.arange(len(pieces))
        if self.special and self.special.search(" ".join(pieces)):
            split = [self.special.split(piece) for piece in pieces]
            total += [len(parts) - 1 for parts in split]
            owner = np.array([k for k, parts in enumerate(split) for part in parts if part], int)
            plain = [part for parts in split for part in parts if part]
        # One call for all: a space between pieces can't change how they are cut.
        text = self.rules.normalizer.normalize_str(" ".join(plain))
        found = [x for x in self.rules.pre_tokenizer.pre_tokenize_str(text) if x[0]]
        if found:
            spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
            owner = owner[np.searchsorted(spaces, [place[0] for _, place in found])]
            place = {}
            at = [place.setdefault(word, len(place)) for word, _ in found]
            total += np.bincount(owner, self.count(list(place))[at], len(pieces)).astype(np.int64)
        self.counts.update(zip(pieces, total.tolist()))

    def text_counts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        if len(self.counts) > _REMEMBERED:
            self.counts = {}
        split = [white_space_split(text) for text in texts]
        new = set().union(*split) - self.counts.keys()
        if new:
            self._learn(list(new))
        return [sum(map(self.counts.__getitem__, pieces)) for pieces in split]


@functools.cache
def _merge_ranks(path: str) -> MergeRanks:
    return MergeRanks(path)


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit per row of `docs`.

    `tokenizer` is the path of a word-level byte-pair vocabulary in the format
    of the tokenizers library.  Counts are the library's without added tokens;
    special tokens written in a text count as one.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _merge_ranks(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = ranks.text_counts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"), "n_tokens": pa.array(counts, pa.int64())})

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    out = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document of the corpus."""
    return count_tokens(documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE))
