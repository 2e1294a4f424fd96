"""Raw input tables as delivered: one Parquet dataset per table in a folder.

``<data_dir>/<table>.parquet`` holds each table.  The readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.sources.paths import files_version

LOAN_RECORDS = "loan_records"
LOAN_UPDATES = "loan_updates"
LOAN_APPLICATIONS = "loan_applications"
UPLOAD_FILES = "upload_files"
RUN_LOGS = "run_logs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_RECORDS)


def loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_UPDATES)


def loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_APPLICATIONS)


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_FILES)


def run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_LOGS)


def table_files(data_dir: str, name: str) -> str:
    """A glob over the table's parquet files in `data_dir`, for file streams.

    Files dropped later whose names start with the table name join the stream.
    """
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Changes whenever a table's files do."""
    return files_version(spark, table_path(data_dir, name))
