"""Run-log jobs: record a run, and summarise the log per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.operators.run_log import RunLog, run_log_summary as summarise
from riskbook.sources import tables
from riskbook.workspace import Workspace


def log_job_run(
    spark: SparkSession,
    data_dir: str,
    pipeline_name: str = "loan_scoring",
    status: str = "SUCCESS",
    message: str | None = "scored the loan book",
) -> DataFrame:
    """Appends one record to a run log that starts as the delivered run_logs."""
    log = RunLog(Workspace.create(spark, "run_log"))
    log.ensure(tables.run_logs(spark, data_dir))
    return log.record(pipeline_name, status, message)


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise(tables.run_logs(spark, data_dir))


RUN_LOG_SUMMARY_SQL = """
SELECT job, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE outcome = 'success') AS successes,
       COUNT(*) FILTER (WHERE outcome IN ('failed', 'failure')) AS failures,
       max(run_timestamp) AS last_run_at,
       arg_max(status, struct_pack(t := run_timestamp, i := id)) AS last_status
FROM (SELECT *, lower(regexp_replace(pipeline_name, '^\\s+|\\s+$', '', 'g')) AS job,
             lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS outcome
      FROM run_logs)
GROUP BY job ORDER BY job NULLS LAST"""
