"""The daily refresh: change extracts into the book, its marts and its scores.

A run adds the extracts to the stored history, takes the current book from it,
rebuilds the marts, scores the loans whose line changed with the stored model, and
reports the book after each extract.  All of that is one release: a run that fails
leaves the tables of the run before in place.  Either way the run log gets a record.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import FEATURES
from riskbook.operators import history, marts, modeling, score_reports
from riskbook.operators.cleaning import complete_features, raise_on_violations, typed_loan_columns, violation_counts
from riskbook.operators.run_log import RunLog
from riskbook.plans.history import VERSIONS_CTE
from riskbook.plans.modeling import load_model, trained_model
from riskbook.plans.oracle_sql import RISKY_SQL, half_up_pct_sql, number_sql, text_sql
from riskbook.releases import Release
from riskbook.sources import tables
from riskbook.workspace import Workspace

JOB = "daily_change_refresh"


def refreshed_scores(book: DataFrame, model: PipelineModel, earlier: DataFrame | None) -> DataFrame:
    """Scores of all complete loans; `earlier` scores stay where the line is the same."""
    line = ["id", "extracted_at"]
    loans = complete_features(book).select(*line, *FEATURES)

    def scored(rows: DataFrame) -> DataFrame:
        return score_reports.with_scores(modeling.predict(model, rows, "default_probability"))

    if earlier is None:
        return scored(loans)
    lines, old = loans.select(*line), earlier.select(*line)
    same = (lines["id"] == old["id"]) & lines["extracted_at"].eqNullSafe(old["extracted_at"])
    kept = earlier.alias("e").join(lines.alias("l"), F.expr("e.id = l.id AND e.extracted_at <=> l.extracted_at"), "left_semi")
    return kept.unionByName(scored(loans.join(old, same, "left_anti")))


def refresh(records: DataFrame, updates: DataFrame, ws: Workspace, model_path: str) -> Release:
    """Writes and publishes a release from the last one and the extracts."""
    last, new = Release.current(ws), Release.draft(ws, model_path)
    if last:
        versions = history.add_versions(last.read("loan_history"), history.versions(records.limit(0), updates))
    else:
        versions = history.with_validity(history.versions(records, updates))
    versions = new.write(versions, "loan_history")
    raise_on_violations(versions.agg(*violation_counts(with_issue_date=False)).first().asDict(), "change extracts")

    typed = typed_loan_columns(with_issue_date=False)
    book = new.write(history.as_of(versions).select("id", F.col("valid_from").alias("extracted_at"), *typed.values()), "current_loans")
    new.write(marts.mart_portfolio_kpis(book), "mart_portfolio_kpis")
    new.write(marts.mart_status_distribution(book), "mart_status_distribution")
    new.write(marts.mart_risk_by_grade(book), "mart_risk_by_grade")
    earlier = last.read("loan_risk_scores") if last and last.label == model_path else None
    new.write(refreshed_scores(book, load_model(model_path), earlier), "loan_risk_scores")
    amounts = versions.select("id", "valid_from", typed["loan_amnt"], typed["loan_status"])
    new.write(history.book_after_each_extract(amounts), "book_after_each_extract")
    new.publish()
    return new


def logged_refresh(records: DataFrame, updates: DataFrame, ws: Workspace, log: RunLog, model_path: str) -> DataFrame:
    """Runs the refresh and records it, also if it fails; returns its report."""
    try:
        report = refresh(records, updates, ws, model_path).read("book_after_each_extract")
    except Exception as error:
        log.record(JOB, "FAILED", f"{type(error).__name__}: {error}")
        raise
    log.record(JOB, "SUCCESS", f"extracts: {report.count()}")
    return report.orderBy("extracted_at")


def daily_change_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the stored book up to date; returns size and risk after each extract."""
    ws = Workspace.shared(spark, "daily_refresh", tables.table_version(spark, data_dir, tables.LOAN_RECORDS))
    log = RunLog(ws)
    log.ensure(tables.run_logs(spark, data_dir))
    records, updates = tables.loan_records(spark, data_dir), tables.loan_updates(spark, data_dir)
    return logged_refresh(records, updates, ws, log, trained_model(spark, data_dir).path)


# Reference SQL: the whole book at every extract, one row per loan and extract.
DAILY_CHANGE_REFRESH_SQL = f"""WITH {VERSIONS_CTE}, typed AS (
  SELECT id, valid_from, {number_sql('loan_amnt')} AS loan_amnt, {text_sql('loan_status')} AS loan_status,
         ROW_NUMBER() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS k FROM versions),
extracts AS (SELECT valid_from AS extracted_at, COUNT(*) FILTER (WHERE k = 1) AS new_loans, COUNT(*) FILTER (WHERE k > 1) AS changed_loans
             FROM typed WHERE valid_from IS NOT NULL GROUP BY valid_from),
book AS (
  SELECT extracted_at, id, arg_max(struct_pack(a := loan_amnt, s := loan_status), k) AS line
  FROM typed JOIN extracts ON valid_from IS NULL OR valid_from <= extracted_at GROUP BY ALL),
flat AS (SELECT extracted_at, line.a AS loan_amnt, line.s AS loan_status FROM book)
SELECT extracted_at, new_loans, changed_loans, COUNT(*) AS loan_count,
       CAST(SUM(CAST(loan_amnt AS DECIMAL(38,6))) AS DOUBLE) AS total_exposure,
       COUNT(*) FILTER (WHERE {RISKY_SQL}) AS risky_loans,
       {half_up_pct_sql(f'COUNT(*) FILTER (WHERE {RISKY_SQL})', 'COUNT(*)')} AS risk_rate
FROM flat JOIN extracts USING (extracted_at) GROUP BY ALL ORDER BY extracted_at"""
