"""Applying daily change extracts to the current loan table as they arrive.

Each micro-batch is collapsed to the latest line per loan id and appended to
a change log, one folder per batch id (written once, so replays after a
restart add nothing).  The current table is the loan file merged with the
change log by id, keeping the greatest extract time; the merge is idempotent
and order-free, so a late row never overrides a newer extract and a batch
seen twice changes nothing.  The merge happens on reading, so the current table
is right after every batch and no batch rewrites it; the merged table is
materialised when a run ends.  Status counts are carried from batch to batch: the
loans a batch touches leave their old status and enter their new one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskbook.operators.book import as_current, latest_per_loan, merge_updates
from riskbook.streaming.applications import file_stream
from riskbook.streaming.sinks import latest_batch, read_batches, write_batch_once

STATUS_COUNTS_SCHEMA = "loan_status string, loan_count long"
STATUS_LINE = ("id", "extracted_at", "loan_status")


def _per_status(loans: DataFrame, weight: int) -> DataFrame:
    return loans.groupBy("loan_status").agg((F.count(F.lit(1)) * weight).alias("loan_count"))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class LoanUpdateStream:
    """Streams extracts from `source` into a change log under `out_root`."""

    spark: SparkSession
    records: DataFrame
    source: str
    schema: StructType
    out_root: str
    checkpoint_root: str
    max_files_per_trigger: int | None = None

    @property
    def changes_path(self) -> str:
        return f"{self.out_root}/changes"

    @property
    def status_counts_path(self) -> str:
        return f"{self.out_root}/status_counts"

    def _apply_batch(self, batch: DataFrame, batch_id: int, status_counts: bool) -> None:
        write_batch_once(latest_per_loan(batch), self.changes_path, batch_id)
        if status_counts:
            write_batch_once(self._status_counts_after(batch_id), self.status_counts_path, batch_id)

    def run_available(self, status_counts: bool = False) -> None:
        """Applies every extract available now, then stops (resumable)."""
        stream = file_stream(self.spark, self.source, self.schema, self.max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(lambda df, i: self._apply_batch(df, i, status_counts))
            .option("checkpointLocation", f"{self.checkpoint_root}/loan_updates")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def changes(self) -> DataFrame:
        return read_batches(self.spark, self.changes_path, _ddl(self.schema)).drop("batch")

    def current(self) -> DataFrame:
        """The loan file with every logged change applied (latest line per id)."""
        return merge_updates(as_current(self.records), self.changes())

    def _status_counts_after(self, batch_id: int) -> DataFrame:
        """Loans per status once batch `batch_id` is applied.

        The whole book is counted with the first batch only.  Later ones start
        from the last counts and look up the loans changed since then.
        """
        records = as_current(self.records).select(*STATUS_LINE)
        changes = read_batches(self.spark, self.changes_path, _ddl(self.schema)).select("batch", *STATUS_LINE)
        counted = read_batches(self.spark, self.status_counts_path, STATUS_COUNTS_SCHEMA).where(F.col("batch") < batch_id)
        last = counted.agg(F.max("batch")).first()[0]
        if last is None:
            applied = changes.where(F.col("batch") <= batch_id).drop("batch")
            return _per_status(latest_per_loan(records.unionByName(applied)), 1)
        before = counted.where(F.col("batch") == last).drop("batch")
        is_new = F.col("batch") > last
        new = changes.where(is_new & (F.col("batch") <= batch_id)).drop("batch")
        touched = new.select("id").distinct()
        old = records.unionByName(changes.where(~is_new).drop("batch")).join(touched, "id", "left_semi")
        left, entered = latest_per_loan(old), latest_per_loan(old.unionByName(new))
        moved = before.unionByName(_per_status(left, -1)).unionByName(_per_status(entered, 1))
        return moved.groupBy("loan_status").agg(F.sum("loan_count").alias("loan_count")).where("loan_count > 0")

    def status_counts(self) -> DataFrame:
        """Loans per current status as of the last counted batch."""
        latest = latest_batch(self.spark, self.status_counts_path, STATUS_COUNTS_SCHEMA)
        return latest if latest is not None else _per_status(latest_per_loan(as_current(self.records).select(*STATUS_LINE)), 1)
