"""Warehouse rebuild: three dimensions, the star fact and three marts.

Every table is rebuilt from ``fact_loans`` on each run.  Parquet
tables have no multi-table transaction, so the rebuild is repeatable (a rerun
on the same input gives the same tables) but not atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import marts
from riskbook.plans.loading import loan_book
from riskbook.plans.oracle_sql import (
    RISKY_SQL,
    half_up_pct_sql,
    money_mean_sql,
    money_sum_sql,
    with_fact_loans,
)
from riskbook.workspace import Workspace

WAREHOUSE_TABLES = (
    "dim_grade",
    "dim_home_ownership",
    "dim_loan_status",
    "fact_loans_warehouse",
    "mart_portfolio_kpis",
    "mart_risk_by_grade",
    "mart_status_distribution",
)


def write_dimensions(fact: DataFrame, ws: Workspace) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Writes the three dimensions; returns them and their row counts."""
    dims, dim_rows = {}, {}
    for table, column, id_name in marts.DIMENSIONS:
        dims[table] = ws.replace(marts.dimension(fact, column, id_name), table)
        dim_rows[table] = dims[table].count()
    return dims, dim_rows


def build_warehouse(fact: DataFrame, ws: Workspace) -> DataFrame:
    """Rebuilds the seven tables in `ws`; returns (table_name, row_count) by name."""
    spark = ws.spark
    dims, dim_rows = write_dimensions(fact, ws)
    counts = dict(dim_rows)
    written = {
        "fact_loans_warehouse": marts.star_fact(fact, dims, dim_rows),
        "mart_portfolio_kpis": marts.mart_portfolio_kpis(fact),
        "mart_status_distribution": marts.mart_status_distribution(fact),
        "mart_risk_by_grade": marts.mart_risk_by_grade(fact),
    }
    for name, df in written.items():
        counts[name] = ws.replace(df, name).count()
    rows = [(name, counts[name]) for name in sorted(counts)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _one_table(spark: SparkSession, data_dir: str, name: str, df_of_fact) -> DataFrame:
    ws = Workspace.create(spark, name)
    return ws.replace(df_of_fact(loan_book(spark, data_dir)), name)


def build_loan_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the star schema and marts; lists the tables with row counts."""
    ws = Workspace.create(spark, "warehouse")
    return build_warehouse(loan_book(spark, data_dir), ws)


def dim_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_table(spark, data_dir, "dim_grade",
                      lambda f: marts.dimension(f, "grade", "grade_id"))


def dim_home_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_table(spark, data_dir, "dim_home_ownership",
                      lambda f: marts.dimension(f, "home_ownership", "home_ownership_id"))


def dim_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_table(spark, data_dir, "dim_loan_status",
                      lambda f: marts.dimension(f, "loan_status", "loan_status_id"))


def fact_loans_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star fact, with dimensions rebuilt alongside it."""
    ws = Workspace.create(spark, "fact_loans_warehouse")
    fact = loan_book(spark, data_dir)
    dims, dim_rows = write_dimensions(fact, ws)
    return ws.replace(marts.star_fact(fact, dims, dim_rows), "fact_loans_warehouse")


def mart_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_table(spark, data_dir, "mart_portfolio_kpis", marts.mart_portfolio_kpis)


def mart_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_table(spark, data_dir, "mart_status_distribution", marts.mart_status_distribution)


def mart_risk_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_table(spark, data_dir, "mart_risk_by_grade", marts.mart_risk_by_grade)


def vintage_risk_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and exposure by issue month and grade, written as a mart."""
    return _one_table(spark, data_dir, "mart_vintage_risk", marts.vintage_risk_by_grade)


def flag_risky_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row's id and status with its never-null risky flag."""
    fact = loan_book(spark, data_dir)
    return marts.flag_risky(fact).select("id", "loan_status", "is_risky")


# Reference SQL of the jobs above, over the raw loan_records table.

MART_RISK_BY_GRADE_SQL = with_fact_loans(f"""
SELECT grade, COUNT(*) AS loan_count,
       {money_sum_sql('loan_amnt')} AS total_exposure,
       {money_mean_sql('loan_amnt')} AS avg_loan_amount,
       {money_mean_sql('int_rate')} AS avg_interest_rate,
       {money_mean_sql('annual_inc')} AS avg_annual_income,
       CAST(COUNT(*) FILTER (WHERE {RISKY_SQL}) AS BIGINT) AS risky_loans,
       {half_up_pct_sql(f'COUNT(*) FILTER (WHERE {RISKY_SQL})', 'COUNT(*)')} AS risk_rate
FROM fact_loans GROUP BY grade ORDER BY grade NULLS LAST""")

MART_PORTFOLIO_KPIS_SQL = with_fact_loans(f"""
SELECT COUNT(*) AS total_loans,
       {money_sum_sql('loan_amnt')} AS total_loan_amount,
       {money_mean_sql('loan_amnt')} AS avg_loan_amount,
       {money_mean_sql('int_rate')} AS avg_interest_rate,
       {money_mean_sql('annual_inc')} AS avg_annual_income
FROM fact_loans""")

MART_STATUS_DISTRIBUTION_SQL = with_fact_loans(f"""
SELECT loan_status, COUNT(*) AS loan_count,
       {half_up_pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM fact_loans)')} AS percentage_share
FROM fact_loans GROUP BY loan_status ORDER BY loan_count DESC, loan_status NULLS LAST""")


def _dimension_sql(column: str, id_name: str) -> str:
    return with_fact_loans(f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY encode({column})) AS BIGINT) AS {id_name}, {column}
FROM (SELECT DISTINCT {column} FROM fact_loans WHERE {column} IS NOT NULL)""")


DIM_GRADE_SQL = _dimension_sql("grade", "grade_id")
DIM_HOME_OWNERSHIP_SQL = _dimension_sql("home_ownership", "home_ownership_id")
DIM_LOAN_STATUS_SQL = _dimension_sql("loan_status", "loan_status_id")

BUILD_LOAN_WAREHOUSE_SQL = with_fact_loans("""
SELECT * FROM (
  SELECT 'dim_grade' AS table_name, CAST(COUNT(DISTINCT grade) AS BIGINT) AS row_count FROM fact_loans
  UNION ALL SELECT 'dim_home_ownership', COUNT(DISTINCT home_ownership) FROM fact_loans
  UNION ALL SELECT 'dim_loan_status', COUNT(DISTINCT loan_status) FROM fact_loans
  UNION ALL SELECT 'fact_loans_warehouse', COUNT(*) FROM fact_loans
  UNION ALL SELECT 'mart_portfolio_kpis', 1
  UNION ALL SELECT 'mart_risk_by_grade', (SELECT COUNT(*) FROM (SELECT DISTINCT grade FROM fact_loans))
  UNION ALL SELECT 'mart_status_distribution',
    (SELECT COUNT(*) FROM (SELECT DISTINCT loan_status FROM fact_loans))
) ORDER BY table_name""")

VINTAGE_RISK_BY_GRADE_SQL = with_fact_loans(f"""
SELECT issue_d, grade, COUNT(*) AS loan_count,
       {money_sum_sql('loan_amnt')} AS total_exposure,
       {money_mean_sql('int_rate')} AS avg_interest_rate,
       CAST(COUNT(*) FILTER (WHERE {RISKY_SQL}) AS BIGINT) AS risky_loans,
       {half_up_pct_sql(f'COUNT(*) FILTER (WHERE {RISKY_SQL})', 'COUNT(*)')} AS risk_rate
FROM fact_loans GROUP BY issue_d, grade ORDER BY issue_d NULLS LAST, grade NULLS LAST""")

FLAG_RISKY_LOANS_SQL = with_fact_loans(f"""
SELECT id, loan_status, {RISKY_SQL} AS is_risky FROM fact_loans""")
