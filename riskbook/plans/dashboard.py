"""Portfolio dashboard jobs: each figure for the default filter choice.

With no choice made, both filters offer every non-null value, so rows with a
null grade or status drop out of every figure (the marts keep them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import FACT_COLUMNS
from riskbook.operators import portfolio, score_reports
from riskbook.operators.keys import dense_row_ids
from riskbook.plans.loading import loan_book
from riskbook.sources import tables
from riskbook.workspace import Workspace
from riskbook.plans.oracle_sql import RISKY_SQL, money_mean_sql, money_sum_sql, with_fact_loans


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.filter_portfolio(loan_book(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.filter_options(loan_book(spark, data_dir))


def filtered_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filtered(spark, data_dir)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_kpis(_filtered(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.status_counts(_filtered(spark, data_dir))


def exposure_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.exposure_by_grade(_filtered(spark, data_dir))


def rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.rate_by_grade(_filtered(spark, data_dir))


def risk_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.risk_rate_by_grade(_filtered(spark, data_dir))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.segment_risk(_filtered(spark, data_dir))


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.top_risk_segments(portfolio.segment_risk(_filtered(spark, data_dir)))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.amount_box_stats(_filtered(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.amount_outliers(_filtered(spark, data_dir))


def loan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.loan_preview(_filtered(spark, data_dir))


def _long(df: DataFrame, figure: str, labels: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One figure in long form: (figure, label, metric, value)."""
    if labels:
        label = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in labels])
    else:
        label = F.lit(None).cast("string")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(figure).alias("figure"), label.alias("label"), F.inline(cells))


def dashboard_figures(
    book: DataFrame,
    scores: DataFrame,
    grades: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Every dashboard figure for one filter choice, as (figure, label, metric, value).

    Portfolio figures follow the filters; the options offered and the score
    figures cover the whole book.
    """
    chosen = portfolio.filter_portfolio(book, grades, statuses)
    segments = portfolio.segment_risk(chosen)
    options = portfolio.filter_options(book).withColumn("offered", F.lit(1))
    parts = [
        _long(options, "filter_options", ["field", "value"], ["offered"]),
        _long(portfolio.loan_preview(chosen), "loan_preview", ["id", "grade", "loan_status"],
              ["loan_amnt", "int_rate", "annual_inc"]),
        _long(score_reports.score_preview(scores), "score_preview", ["id", "risk_segment"],
              ["default_probability", "risk_score"]),
        _long(portfolio.portfolio_kpis(chosen), "portfolio_kpis", [],
              ["total_loans", "total_exposure", "avg_interest_rate", "avg_annual_income", "risk_rate"]),
        _long(portfolio.status_counts(chosen), "status_counts", ["loan_status"], ["loan_count"]),
        _long(portfolio.exposure_by_grade(chosen), "exposure_by_grade", ["grade"], ["loan_amnt"]),
        _long(portfolio.rate_by_grade(chosen), "rate_by_grade", ["grade"], ["int_rate"]),
        _long(portfolio.risk_rate_by_grade(chosen), "risk_rate_by_grade", ["grade"],
              ["loan_count", "risky_loans", "risk_rate"]),
        _long(portfolio.top_risk_segments(segments), "top_risk_segments", ["grade", "home_ownership"],
              ["rank", "loan_count", "total_exposure", "avg_interest_rate", "risky_loans", "risk_rate"]),
        _long(portfolio.amount_box_stats(chosen), "amount_box_stats", ["grade"],
              ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"]),
        _long(score_reports.score_kpis(scores), "score_kpis", [],
              ["avg_risk_score", "high_risk_loans", "avg_default_probability_pct"]),
        _long(score_reports.segment_counts(scores), "segment_counts", ["risk_segment"], ["loan_count"]),
        _long(score_reports.score_histogram(scores), "score_histogram", ["bin"], ["bin_start", "loan_count"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def uploaded_book(kept: DataFrame) -> DataFrame:
    """Kept upload rows as a loan book: ids follow (file, line); no issue month."""
    keyed = kept.withColumn("_key", F.shiftleft(F.col("file_id"), 32) + F.col("line"))
    numbered = dense_row_ids(keyed.drop("file_id", "line"), "_key", "id")
    return numbered.withColumn("issue_d", F.lit(None).cast("date")).select(*FACT_COLUMNS)


def portfolio_dashboard(
    spark: SparkSession,
    data_dir: str,
    grades: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Upload, then refresh every figure for a choice of grades and statuses.

    Accepted uploads replace the book the portfolio figures read, as an upload
    does on the dashboard; the score figures read the stored scores of the loan
    book, which an upload leaves as they were until the scoring job runs again.
    """
    from riskbook.plans.modeling import stored_scores
    from riskbook.plans.uploads import parse_files, uploaded_loans

    ws = Workspace.create(spark, "dashboard")
    kept, rejected = uploaded_loans(parse_files(tables.upload_files(spark, data_dir), ws))
    ws.replace(rejected, "rejected_uploads")
    uploaded = ws.replace(kept, "uploaded_loans")
    book = ws.replace(uploaded_book(uploaded), "fact_loans") if not uploaded.isEmpty() else loan_book(spark, data_dir)
    scores = stored_scores(spark, data_dir)
    return ws.replace(dashboard_figures(book, scores, grades, statuses), "dashboard_figures")


# Reference SQL of the jobs above, over the raw loan_records table.

FILTERED_CTE = "filtered AS (SELECT * FROM fact_loans WHERE grade IS NOT NULL AND loan_status IS NOT NULL)"


def _on_filtered(select: str, *ctes: str) -> str:
    return with_fact_loans(select, FILTERED_CTE, *ctes)


FILTER_OPTIONS_SQL = with_fact_loans("""
SELECT field, value FROM (
  SELECT DISTINCT 'grade' AS field, grade AS value FROM fact_loans WHERE grade IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'loan_status', loan_status FROM fact_loans WHERE loan_status IS NOT NULL
) ORDER BY field, encode(value)""")

FILTERED_LOANS_SQL = _on_filtered("SELECT * FROM filtered")

PORTFOLIO_KPIS_SQL = _on_filtered(f"""
SELECT COUNT(*) AS total_loans,
       coalesce({money_sum_sql('loan_amnt')}, 0.0) AS total_exposure,
       {money_mean_sql('int_rate')} AS avg_interest_rate,
       {money_mean_sql('annual_inc')} AS avg_annual_income,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE {RISKY_SQL}) * 100.0 / COUNT(*)
            ELSE 0.0 END AS risk_rate
FROM filtered""")

STATUS_COUNTS_SQL = _on_filtered("""
SELECT loan_status, COUNT(*) AS loan_count FROM filtered
GROUP BY loan_status ORDER BY loan_count DESC, encode(loan_status)""")

EXPOSURE_BY_GRADE_SQL = _on_filtered(f"""
SELECT grade, coalesce({money_sum_sql('loan_amnt')}, 0.0) AS loan_amnt FROM filtered
GROUP BY grade ORDER BY encode(grade)""")

RATE_BY_GRADE_SQL = _on_filtered(f"""
SELECT grade, {money_mean_sql('int_rate')} AS int_rate FROM filtered
GROUP BY grade ORDER BY encode(grade)""")

RISK_RATE_BY_GRADE_SQL = _on_filtered(f"""
SELECT grade, COUNT(loan_amnt) AS loan_count,
       COUNT(*) FILTER (WHERE {RISKY_SQL}) AS risky_loans,
       CASE WHEN COUNT(loan_amnt) > 0
            THEN COUNT(*) FILTER (WHERE {RISKY_SQL}) * 100.0 / COUNT(loan_amnt) END AS risk_rate
FROM filtered GROUP BY grade ORDER BY encode(grade)""")

SEGMENTS_CTE = f"""segments AS (
SELECT grade, home_ownership, COUNT(loan_amnt) AS loan_count,
       coalesce({money_sum_sql('loan_amnt')}, 0.0) AS total_exposure,
       {money_mean_sql('int_rate')} AS avg_interest_rate,
       COUNT(*) FILTER (WHERE {RISKY_SQL}) AS risky_loans,
       CASE WHEN COUNT(loan_amnt) > 0
            THEN COUNT(*) FILTER (WHERE {RISKY_SQL}) * 100.0 / COUNT(loan_amnt) END AS risk_rate
FROM filtered WHERE home_ownership IS NOT NULL GROUP BY grade, home_ownership)"""

SEGMENT_RISK_SQL = _on_filtered("SELECT * FROM segments", SEGMENTS_CTE)

TOP_RISK_SEGMENTS_SQL = _on_filtered("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY risk_rate DESC NULLS LAST, total_exposure DESC,
         encode(grade), encode(home_ownership)) AS INTEGER) AS rank, *
FROM segments
ORDER BY rank LIMIT 20""", SEGMENTS_CTE)

QUARTILES_CTE = """quartiles AS (
SELECT grade, n, xs,
       xs[CAST(floor(p1) AS BIGINT) + 1] + (xs[CAST(ceil(p1) AS BIGINT) + 1] - xs[CAST(floor(p1) AS BIGINT) + 1]) * (p1 - floor(p1)) AS q1,
       xs[CAST(floor(p2) AS BIGINT) + 1] + (xs[CAST(ceil(p2) AS BIGINT) + 1] - xs[CAST(floor(p2) AS BIGINT) + 1]) * (p2 - floor(p2)) AS median,
       xs[CAST(floor(p3) AS BIGINT) + 1] + (xs[CAST(ceil(p3) AS BIGINT) + 1] - xs[CAST(floor(p3) AS BIGINT) + 1]) * (p3 - floor(p3)) AS q3
FROM (
  SELECT grade, n, xs,
         greatest(0.0, least(n - 1.0, n * 0.25 - 0.5)) AS p1,
         greatest(0.0, least(n - 1.0, n * 0.5 - 0.5)) AS p2,
         greatest(0.0, least(n - 1.0, n * 0.75 - 0.5)) AS p3
  FROM (SELECT grade, COUNT(*) AS n, list(loan_amnt ORDER BY loan_amnt) AS xs
        FROM filtered WHERE loan_amnt IS NOT NULL GROUP BY grade)))"""

AMOUNT_BOX_STATS_SQL = _on_filtered("""
SELECT grade, CAST(n AS BIGINT) AS n, q1, median, q3,
       list_min(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
       list_max(list_filter(xs, lambda x: x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
       CAST(len(list_filter(xs, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS BIGINT)
         AS outlier_count
FROM quartiles ORDER BY encode(grade)""", QUARTILES_CTE)

AMOUNT_OUTLIERS_SQL = _on_filtered("""
SELECT f.id, f.grade, f.loan_amnt,
       CASE WHEN f.loan_amnt < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM filtered f JOIN quartiles q ON f.grade = q.grade
WHERE f.loan_amnt < q.q1 - 1.5 * (q.q3 - q.q1) OR f.loan_amnt > q.q3 + 1.5 * (q.q3 - q.q1)""",
    QUARTILES_CTE)

LOAN_PREVIEW_SQL = _on_filtered("SELECT * FROM filtered ORDER BY id LIMIT 100")
