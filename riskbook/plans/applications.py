"""Batch scoring of loan applications received by the online endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import applications as ops
from riskbook.plans.modeling import load_model, trained_model
from riskbook.sources import tables
from riskbook.workspace import Workspace


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every request; writes the rejected ones with their reason."""
    ws = Workspace.create(spark, "applications")
    checked = ws.replace(ops.validate_applications(tables.loan_applications(spark, data_dir)), "validated")
    ws.replace(checked.where(~F.col("valid")).select("request_id", "reason"), "rejected_applications")
    return checked


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores valid requests with the saved model (loaded once per run)."""
    ws = Workspace.create(spark, "applications")
    checked = ws.replace(ops.validate_applications(tables.loan_applications(spark, data_dir)), "validated")
    ws.replace(checked.where(~F.col("valid")).select("request_id", "reason"), "rejected_applications")
    model = load_model(trained_model(spark, data_dir).path)
    return ws.replace(ops.score_applications(checked.where("valid"), model), "application_scores")


def _field_sql(f: str, numeric: bool) -> tuple[str, str]:
    """(value, problem) SQL of one field over `b`, a body that is valid JSON."""
    kind = f"json_type(b, '$.{f}')"
    text = f"json_extract_string(b, '$.{f}')"
    if numeric:
        value = (
            f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_matches({text}, "
            r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') "
            f"THEN TRY_CAST(trim({text}, ' \t\n\r\f' || chr(11)) AS DOUBLE) END"
        )
        value = f"CASE WHEN isfinite({value}) THEN {value} END"
    else:
        value = f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END"
    problem = (
        f"CASE WHEN {kind} IS NULL OR {kind} = 'NULL' THEN 'missing_{f}' "
        f"WHEN ({value}) IS NULL THEN 'bad_{f}' END"
    )
    return value, problem


def _validate_sql() -> str:
    fields = [(f, f in ops.NUMERIC_FEATURES) for f in ops.APPLICATION_FIELDS]
    parts = {f: _field_sql(f, numeric) for f, numeric in fields}
    problems = ", ".join(p for _, p in parts.values())
    values = ",\n       ".join(f"CASE WHEN reason IS NULL THEN {v} END AS {f}" for f, (v, _) in parts.items())
    return f"""
WITH r AS (SELECT DISTINCT request_id, body FROM loan_applications),
j AS (SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM r),
c AS (SELECT *, CASE WHEN b IS NULL THEN 'bad_json' ELSE coalesce({problems}) END AS reason FROM j)
SELECT request_id, reason IS NULL AS valid, reason,
       {values}
FROM c"""


VALIDATE_APPLICATIONS_SQL = _validate_sql()
