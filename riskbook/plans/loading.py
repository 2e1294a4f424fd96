"""The scheduled full load of the delivered loan file into ``fact_loans``.

Stages: *extract* copies the delivered rows to a new staging path (the input
is never written), *transform* lower-cases the headers, and *load* checks that
every value parses before it replaces ``fact_loans`` with typed rows and serial
ids.  The check is one aggregate pass; nothing is replaced when it fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import FACT_COLUMNS
from riskbook.operators.cleaning import (
    lowercase_headers,
    raise_on_violations,
    typed_loan_columns,
    violation_flags,
)
from riskbook.operators.keys import dense_row_ids
from riskbook.operators.partitioning import spread
from riskbook.plans.oracle_sql import with_fact_loans
from riskbook.sources import tables
from riskbook.workspace import Workspace

FACT_TABLE = "fact_loans"


@dataclass
class LoadReport:
    fact: DataFrame
    shapes: list[tuple[str, int, int]]
    workspace: Workspace


def scheduled_load(
    spark: SparkSession, raw: DataFrame, ws: Workspace, table: str = FACT_TABLE
) -> LoadReport:
    """Stage, check and load `raw` (rows of the loan file) into `table`."""
    staged_path = ws.new_path("extract")
    extracted = Observation("extract")
    spread(raw).observe(extracted, F.count(F.lit(1)).alias("rows")).write.parquet(staged_path)
    n_rows = int(extracted.get["rows"])
    staged = spark.read.parquet(staged_path)

    # One parsing pass writes the typed rows and counts values that do not
    # parse; fact_loans is only replaced when there are none.
    transformed = lowercase_headers(staged)
    flags = violation_flags(with_issue_date=True)
    typed = transformed.select(
        F.col("id").alias("_source_id"),
        *typed_loan_columns(with_issue_date=True).values(),
        *[flag.alias(f"_bad_{name}") for name, flag in flags.items()],
    )
    checked = Observation("parse")
    typed_path = ws.new_path("typed")
    counts = [F.count_if(F.col(f"_bad_{name}")).alias(name) for name in flags]
    typed.observe(checked, *counts).drop(*[f"_bad_{name}" for name in flags]).write.parquet(typed_path)
    ws.discard(staged_path)
    raise_on_violations(checked.get, "scheduled load")

    typed = spark.read.parquet(typed_path)
    fact = dense_row_ids(typed, "_source_id", "id", n_rows=n_rows).select(*FACT_COLUMNS)
    loaded = Observation("load")
    written = ws.replace(fact.observe(loaded, F.count(F.lit(1)).alias("rows")), table)
    ws.discard(typed_path)
    shapes = [
        ("extract", n_rows, len(raw.columns)),
        ("transform", n_rows, len(transformed.columns)),
        ("load", int(loaded.get["rows"]), len(written.columns)),
    ]
    return LoadReport(written, shapes, ws)


def book_workspace(spark: SparkSession, data_dir: str, label: str) -> Workspace:
    """Where jobs on the loan file of `data_dir`, as it is now, keep their tables."""
    return Workspace.of_inputs(spark, label, tables.table_version(spark, data_dir, tables.LOAN_RECORDS))


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fact_loans`` of the loan file in `data_dir`, loaded once per delivery.

    Reports and models read the typed book the scheduled load writes.  The load
    runs again only when the files have changed.
    """
    ws = book_workspace(spark, data_dir, "loan_book")
    if ws.exists(FACT_TABLE):
        return ws.read(FACT_TABLE)
    return scheduled_load(spark, tables.loan_records(spark, data_dir), ws).fact


def ingest_scheduled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the scheduled load of `data_dir`'s loan file; returns fact_loans.

    Reports and models on the same file read what it wrote.
    """
    ws = book_workspace(spark, data_dir, "loan_book")
    return scheduled_load(spark, tables.loan_records(spark, data_dir), ws).fact


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns each stage of the scheduled load handled."""
    ws = Workspace.create(spark, "scheduled_load")
    report = scheduled_load(spark, tables.loan_records(spark, data_dir), ws)
    return spark.createDataFrame(report.shapes, "stage string, row_count bigint, column_count int")


# Reference SQL of the jobs above, over the raw loan_records table.

INGEST_SCHEDULED_LOANS_SQL = with_fact_loans("SELECT * FROM fact_loans")

STAGE_SHAPES_SQL = with_fact_loans("""
SELECT stage, row_count, column_count FROM (
  SELECT 1 AS k, 'extract' AS stage, (SELECT COUNT(*) FROM loan_records) AS row_count,
         (SELECT CAST(COUNT(*) AS INTEGER) FROM (DESCRIBE loan_records))
           AS column_count
  UNION ALL
  SELECT 2, 'transform', (SELECT COUNT(*) FROM loan_records),
         (SELECT CAST(COUNT(*) AS INTEGER) FROM (DESCRIBE loan_records))
  UNION ALL
  SELECT 3, 'load', (SELECT COUNT(*) FROM fact_loans), 11
) ORDER BY k""")
