"""The job run log: append one record per run, and summarise runs per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.workspace import Workspace

RUN_LOG_SCHEMA = "id bigint, pipeline_name string, status string, run_timestamp timestamp_ntz, message string"
RUN_LOG_TABLE = "pipeline_run_logs"

_WHITE_SPACE = r"^\s+|\s+$"


class RunLog:
    """An append-only run log table in a workspace; assumes one writer at a time."""

    def __init__(self, ws: Workspace, table: str = RUN_LOG_TABLE):
        self.ws = ws
        self.table = table

    @property
    def spark(self) -> SparkSession:
        return self.ws.spark

    def ensure(self, existing: DataFrame | None = None) -> DataFrame:
        """Creates the log if absent, seeded with `existing` rows when given."""
        if not self.ws.exists(self.table):
            seed = existing if existing is not None else self.spark.createDataFrame([], RUN_LOG_SCHEMA)
            columns = [c.split(" ")[0] for c in RUN_LOG_SCHEMA.split(", ")]
            self.ws.replace(seed.select(*columns), self.table)
        return self.ws.read(self.table)

    def record(self, pipeline_name: str, status: str, message: str | None = None) -> DataFrame:
        """Appends one row: next id, the three values, the time of writing."""
        log = self.ensure()
        # The next id is read first (one small aggregate): a plan may not
        # read the table it appends to.
        new_id = (log.agg(F.max("id")).first()[0] or 0) + 1
        row = self.spark.range(1).select(
            F.lit(new_id).cast("long").alias("id"),
            F.lit(pipeline_name).cast("string").alias("pipeline_name"),
            F.lit(status).cast("string").alias("status"),
            F.localtimestamp().alias("run_timestamp"),
            F.lit(message).cast("string").alias("message"),
        )
        self.ws.append(row, self.table)
        return self.ws.read(self.table).where(F.col("id") == new_id)


def run_log_summary(log: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures, latest run time and its status."""
    job = F.lower(F.regexp_replace("pipeline_name", _WHITE_SPACE, ""))
    outcome = F.lower(F.regexp_replace("status", _WHITE_SPACE, ""))
    latest = F.struct(F.col("run_timestamp"), F.col("id"))
    return (
        log.groupBy(job.alias("job"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(outcome == "success").alias("successes"),
            F.count_if(outcome.isin("failed", "failure")).alias("failures"),
            F.max("run_timestamp").alias("last_run_at"),
            F.max_by("status", latest).alias("last_status"),
        )
        .orderBy(F.asc_nulls_last("job"))
    )
