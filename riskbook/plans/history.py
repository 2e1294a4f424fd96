"""Jobs on the book's past: its full history, and how loans move between statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.functions.parsing import blank_to_null
from riskbook.operators import history
from riskbook.plans.book import TEXT_COLUMNS
from riskbook.plans.oracle_sql import text_sql
from riskbook.sources import tables
from riskbook.workspace import Workspace

HISTORY_TABLE = "loan_history"


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every loan line; extracts are added to the stored history."""
    records, updates = tables.loan_records(spark, data_dir), tables.loan_updates(spark, data_dir)
    ws = Workspace.shared(spark, "loan_history", tables.table_version(spark, data_dir, tables.LOAN_RECORDS))
    if ws.exists(HISTORY_TABLE):
        new = history.versions(records.limit(0), updates)
        return ws.replace(history.add_versions(ws.read(HISTORY_TABLE), new), HISTORY_TABLE)
    return ws.replace(history.with_validity(history.versions(records, updates)), HISTORY_TABLE)


def monthly_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the loans of each status stand a month later; reads ids, times and statuses only."""
    rows = history.versions(tables.loan_records(spark, data_dir), tables.loan_updates(spark, data_dir), "loan_status")
    return history.roll_rates(history.with_validity(rows).withColumn("loan_status", blank_to_null("loan_status")))


# Reference SQL of the jobs above, over the raw tables.

VERSIONS_CTE = f"""versions AS (
  SELECT id, valid_from, {', '.join(TEXT_COLUMNS)} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id, valid_from ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in TEXT_COLUMNS)}) AS rn
    FROM (SELECT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM loan_records
          UNION ALL BY NAME
          SELECT * EXCLUDE (extracted_at), CAST(extracted_at AS TIMESTAMP) AS valid_from FROM loan_updates))
  WHERE rn = 1)"""

LOAN_HISTORY_SQL = f"""WITH {VERSIONS_CTE}
SELECT id, valid_from, LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to, {', '.join(TEXT_COLUMNS)}
FROM versions"""

# The status of every loan at every month start, one row each.
MONTHLY_ROLL_RATES_SQL = f"""WITH {VERSIONS_CTE}, starts AS (
  SELECT unnest(generate_series(date_trunc('month', MIN(valid_from)), date_trunc('month', MAX(valid_from)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month_start
  FROM versions),
states AS (
  SELECT id, month_start, arg_max(struct_pack(s := {text_sql('loan_status')}), coalesce(valid_from, TIMESTAMP '0001-01-01')) AS state
  FROM versions JOIN starts ON valid_from IS NULL OR valid_from < month_start GROUP BY id, month_start),
rolls AS (
  SELECT CAST(a.month_start AS DATE) AS month, a.state.s AS from_status, b.state.s AS to_status, COUNT(*) AS loan_count
  FROM states a JOIN states b ON a.id = b.id AND b.month_start = a.month_start + INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, 100.0 * loan_count / SUM(loan_count) OVER (PARTITION BY month, from_status) AS roll_rate FROM rolls"""
