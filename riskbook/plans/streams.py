"""Streaming jobs over the folder's request and extract files.

Each job runs every micro-batch available now and stops.  With a shared folder in
the session's settings (``spark.riskbook.shared.dir``) its outputs and checkpoint
lie there, and the next run, in any session, resumes where this one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.plans.modeling import load_model, trained_model
from riskbook.sources import tables
from riskbook.streaming.applications import ApplicationScoringStream
from riskbook.streaming.loan_updates import LoanUpdateStream
from riskbook.workspace import Workspace


def application_stream(spark: SparkSession, data_dir: str, ws: Workspace) -> ApplicationScoringStream:
    return ApplicationScoringStream(
        spark=spark,
        model=load_model(trained_model(spark, data_dir).path),
        source=tables.table_files(data_dir, tables.LOAN_APPLICATIONS),
        schema=tables.loan_applications(spark, data_dir).schema,
        out_root=f"{ws.root}/stream",
        checkpoint_root=f"{ws.root}/checkpoints",
    )


def update_stream(spark: SparkSession, data_dir: str, ws: Workspace) -> LoanUpdateStream:
    return LoanUpdateStream(
        spark=spark,
        records=tables.loan_records(spark, data_dir),
        source=tables.table_files(data_dir, tables.LOAN_UPDATES),
        schema=tables.loan_updates(spark, data_dir).schema,
        out_root=f"{ws.root}/stream",
        checkpoint_root=f"{ws.root}/checkpoints",
    )


def _requests_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.shared(spark, "application_stream", data_dir)


def _updates_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """A new loan file starts a new stream, which applies all extracts to it."""
    return Workspace.shared(
        spark, "update_stream", data_dir, tables.table_version(spark, data_dir, tables.LOAN_RECORDS)
    )


def score_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = application_stream(spark, data_dir, _requests_workspace(spark, data_dir))
    stream.run_available()
    return stream.scores()


def stream_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = application_stream(spark, data_dir, _requests_workspace(spark, data_dir))
    stream.run_available()
    return stream.segment_counts()


def ingest_loan_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _updates_workspace(spark, data_dir)
    stream = update_stream(spark, data_dir, ws)
    stream.run_available()
    return ws.replace(stream.current(), "current_loans")


def stream_latest_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = update_stream(spark, data_dir, _updates_workspace(spark, data_dir))
    stream.run_available(status_counts=True)
    return stream.status_counts()
