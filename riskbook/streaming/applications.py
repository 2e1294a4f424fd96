"""Continuous scoring of loan applications, in place of a request endpoint.

Requests are read as a file stream.  Validation and the model's transform are
row-wise, so the streaming plan is the batch plan.  Each micro-batch is validated
once and writes its scores, its rejects and its counts per segment, each exactly
once.  A request stored twice (or read again after a restart) is dropped by request
id.  No watermark is set: late requests are scored like any other, so one key per
request id is kept, on the executors' disks (RocksDB) and in the checkpoint, not in
their memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskbook.operators.applications import score_applications, validate_applications
from riskbook.streaming.sinks import read_batches, write_batch_once

SEGMENT_COUNTS_SCHEMA = "risk_segment string, loan_count long"
SCORES_SCHEMA = "request_id long, default_probability double, risk_score double, risk_segment string"
REJECTS_SCHEMA = "request_id long, reason string"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's setting returns."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def file_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the parquet files matching `source` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


@dataclass
class ApplicationScoringStream:
    """Scores requests from `source` into `out_root`, with progress in `checkpoint_root`."""

    spark: SparkSession
    model: PipelineModel
    source: str
    schema: StructType
    out_root: str
    checkpoint_root: str
    max_files_per_trigger: int | None = None

    @property
    def scores_path(self) -> str:
        return f"{self.out_root}/scored_requests"

    @property
    def rejects_path(self) -> str:
        return f"{self.out_root}/rejected_requests"

    @property
    def segment_counts_path(self) -> str:
        return f"{self.out_root}/scored_per_segment"

    def _validated(self) -> DataFrame:
        stream = file_stream(self.spark, self.source, self.schema, self.max_files_per_trigger)
        return validate_applications(stream)

    def _write(self, validated: DataFrame, batch_id: int) -> None:
        validated = validated.persist(StorageLevel.DISK_ONLY)
        write_batch_once(score_applications(validated.where("valid"), self.model), self.scores_path, batch_id)
        write_batch_once(validated.where(~F.col("valid")).select("request_id", "reason"), self.rejects_path, batch_id)
        validated.unpersist()
        # Read back, as only committed scores count.
        scored = read_batches(self.spark, self.scores_path, SCORES_SCHEMA).where(F.col("batch") == batch_id)
        counts = scored.groupBy("risk_segment").agg(F.count(F.lit(1)).alias("loan_count"))
        write_batch_once(counts, self.segment_counts_path, batch_id)

    def run_available(self) -> None:
        """Processes every request available now, then stops (resumable)."""
        with state_on_disk(self.spark):
            query = (
                self._validated()
                .writeStream.foreachBatch(self._write)
                .option("checkpointLocation", f"{self.checkpoint_root}/requests")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def scores(self) -> DataFrame:
        return read_batches(self.spark, self.scores_path, SCORES_SCHEMA).drop("batch")

    def rejects(self) -> DataFrame:
        return read_batches(self.spark, self.rejects_path, REJECTS_SCHEMA).drop("batch")

    def segment_counts(self) -> DataFrame:
        """Scored requests per segment so far: a few rows from each micro-batch, added up."""
        counts = read_batches(self.spark, self.segment_counts_path, SEGMENT_COUNTS_SCHEMA)
        return counts.groupBy("risk_segment").agg(F.sum("loan_count").alias("loan_count"))
