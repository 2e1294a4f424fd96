"""From raw documents to packed training sequences, stage by stage.

Each stage takes all that the one before it kept.  `run` writes every stage's
result to the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import decontamination, packing, quality, simhash, substrings
from riskbook.llm.corpus import documents, written
from riskbook.llm.token_counts import tokenizer_path
from riskbook.sources.tables import read_table


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `change` makes of the documents, with all their columns and n_chars as
    the text now is.  The other columns go through it under names that clash with
    none of its own."""
    names = [c if c in ("doc_id", "text") else f"document_column_{k}" for k, c in enumerate(docs.columns)]
    out = change(docs.toDF(*names))
    if "n_chars" in docs.columns:
        n_chars = names[docs.columns.index("n_chars")]
        out = out.withColumn(n_chars, F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*names).toDF(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that fail and documents that the rules reject."""
    return _changed(docs, lambda rows: quality.clean_lines(rows).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group.

    A document is its doc_id with its text, so another text under the same doc_id
    is judged by itself, and of a row given twice one stays.  Rows with a null
    doc_id all stay, as nothing tells them apart.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))

    def first_of_each(rows: DataFrame) -> DataFrame:
        groups = simhash.near_duplicate_groups(rows.select(key.alias("doc_id"), "text"))
        others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
        unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        return (rows.withColumn("key", key).withColumn("unnamed", unnamed)
                .join(others, "key", "left_anti").dropDuplicates(["key", "unnamed"]))

    return _changed(docs, first_of_each)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that earlier documents have; documents left without a word go."""
    return _changed(docs, lambda rows: substrings.remove_repeated_passages(rows).where("n_removed = 0 OR n_removed < n_words"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document, in pieces if it is long, in training sequences."""
    return packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
