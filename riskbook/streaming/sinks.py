"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Structured Streaming may replay a micro-batch after a failure.  Each batch's
output goes to its own folder named by batch id; a folder holding a
``_SUCCESS`` marker is never written again, so a replay adds nothing.  A
folder without the marker was left by an attempt that stopped half-way, maybe
with files already in place, so the replay replaces what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.sources.paths import path_exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Writes `df` as batch `batch_id` under `root` unless already committed."""
    path = batch_path(root, batch_id)
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batches under `root`, with their batch id."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(root)


def latest_batch(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The rows of the newest committed batch under `root`, or None."""
    batches = read_batches(spark, root, schema)
    newest = batches.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return batches.where(F.col("batch") == newest).drop("batch")
