"""Jobs that keep the loan book current and clean, and check its quality.

They read the delivered loan file and the daily change extracts, dedupe
repeated lines, merge extracts by loan id, set aside lines that would break a
load, load a capped script extract, round-trip the book through CSV, and
report data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskbook.domain import LOAN_COLUMNS
from riskbook.operators import book, marts, quality
from riskbook.operators.cleaning import (
    raise_on_violations,
    typed_loan_columns,
    violation_counts,
    violation_flags,
)
from riskbook.plans.loading import loan_book
from riskbook.plans.oracle_sql import (
    MISSING_LIST,
    RISKY_SQL,
    half_up_pct_sql,
    money_mean_sql,
    money_sum_sql,
    number_sql,
    text_sql,
    with_fact_loans,
)
from riskbook.sources import csv_files, tables
from riskbook.sources.stored_order import first_lines
from riskbook.workspace import Workspace

SCRIPT_LINE_CAP = 500_000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
QUANTILE_STEPS = 200


def dedupe_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.dedupe_lines(tables.loan_records(spark, data_dir))


def current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan file with every change extract applied (latest line per loan)."""
    records = book.as_current(tables.loan_records(spark, data_dir))
    return book.merge_updates(records, tables.loan_updates(spark, data_dir))


def upsert_loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the extracts into the current loan table and writes it."""
    ws = Workspace.create(spark, "current_loans")
    return ws.replace(current_loans(spark, data_dir), "current_loans")


def typed_current_book(current: DataFrame) -> DataFrame:
    """Current lines with amount, rate and income parsed; bad values fail."""
    flags = violation_flags(with_issue_date=False)
    read = ("loan_amnt", "int_rate", "annual_inc")
    counts = current.agg(*[F.count_if(flags[c]).alias(c) for c in read]).first().asDict()
    raise_on_violations(counts, "current book")
    typed = typed_loan_columns(with_issue_date=False)
    return current.select(
        "id", typed["loan_amnt"], typed["int_rate"], typed["annual_inc"], "grade", typed["loan_status"]
    )


RISK_COLUMNS = ("id", "extracted_at", "loan_amnt", "int_rate", "annual_inc", "grade", "loan_status")


def current_risk_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk-by-grade mart over the book as it stands after the extracts.

    Only the columns the mart reads take part in the merge by loan id.
    """
    ws = Workspace.create(spark, "current_risk")
    records = book.as_current(tables.loan_records(spark, data_dir)).select(*RISK_COLUMNS)
    updates = tables.loan_updates(spark, data_dir).select(*RISK_COLUMNS)
    current = ws.replace(book.merge_updates(records, updates), "current_risk_lines")
    return ws.replace(marts.risk_by_grade(typed_current_book(current)), "current_risk_by_grade")


def quarantine(records: DataFrame, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Writes quarantined lines with their reason and the clean lines; returns both."""
    flagged = records.withColumn("reason", book.quarantine_reason())
    staged = ws.replace(flagged, "flagged_lines")
    held = ws.replace(staged.where(F.col("reason").isNotNull()), "quarantined_lines")
    clean = ws.replace(staged.where(F.col("reason").isNull()).drop("reason"), "clean_lines")
    return held, clean


def quarantine_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "quarantine")
    held, _ = quarantine(tables.loan_records(spark, data_dir), ws)
    return held.select("id", "reason")


def capped_load(raw: DataFrame, ws: Workspace, n: int = SCRIPT_LINE_CAP) -> DataFrame:
    """Loads the first n lines' nine loan columns into fact_loans (strict numbers)."""
    lines = first_lines(raw, n)
    counts = lines.agg(*violation_counts(with_issue_date=False)).first().asDict()
    raise_on_violations(counts, "capped load")
    typed = typed_loan_columns(with_issue_date=False)
    return ws.replace(lines.select(*[typed[c] for c in LOAN_COLUMNS]), "fact_loans")


def ingest_loan_file_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "capped_load")
    return capped_load(tables.loan_records(spark, data_dir), ws)


LOAN_FILE_SCHEMA = StructType(
    [StructField("id", LongType())]
    + [
        StructField(c, StringType())
        for c in (
            "loan_amnt", "term", "int_rate", "installment", "grade", "sub_grade", "emp_title",
            "emp_length", "home_ownership", "annual_inc", "verification_status", "issue_d",
            "loan_status", "purpose", "title", "zip_code", "addr_state", "dti", "revol_util",
            "description",
        )
    ]
)


def read_loan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the loan file as header CSV to a new folder and reads it back."""
    ws = Workspace.create(spark, "csv_round_trip")
    path = ws.new_path("loan_records_csv")
    csv_files.write_csv(tables.loan_records(spark, data_dir).select(*LOAN_FILE_SCHEMA.names), path)
    return csv_files.read_csv(spark, path, LOAN_FILE_SCHEMA)


def data_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four data checks, written as a report table."""
    ws = Workspace.create(spark, "quality")
    return ws.replace(quality.data_quality_report(loan_book(spark, data_dir)), "data_quality_report")


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of amount per grade, from one sketch per grade.

    A sketch answers fixed shares only, so it is asked for every half percent.
    The answer nearest to the middle of the wanted row is that very row in
    grades of up to 100 loans, and at most 0.3 % of the rows away in larger ones.
    """
    fact = loan_book(spark, data_dir).where(F.col("grade").isNotNull() & F.col("loan_amnt").isNotNull())
    steps = F.percentile_approx("loan_amnt", [i / QUANTILE_STEPS for i in range(QUANTILE_STEPS + 1)], 10_000)

    def quantile(p: float) -> Column:
        row = F.round(F.lit(p) * (F.col("n") - 1))
        return F.col("steps")[F.round((row + 0.5) / F.col("n") * QUANTILE_STEPS).cast("int")]

    return (
        fact.groupBy("grade")
        .agg(F.count(F.lit(1)).alias("n"), steps.alias("steps"))
        .select("grade", "n", *[quantile(p).alias(name) for name, p in QUARTILES.items()])
        .orderBy("grade")
    )


# Reference SQL of the jobs above, over the raw tables.

TEXT_COLUMNS = LOAN_FILE_SCHEMA.names[1:]

DEDUPE_LOAN_RECORDS_SQL = "SELECT DISTINCT * FROM loan_records"

CURRENT_CTE = """current_loans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST) AS rn
    FROM (SELECT *, CAST(NULL AS TIMESTAMP) AS extracted_at FROM loan_records
          UNION ALL BY NAME
          SELECT * REPLACE (CAST(extracted_at AS TIMESTAMP) AS extracted_at) FROM loan_updates))
  WHERE rn = 1)"""

UPSERT_LOAN_UPDATES_SQL = f"WITH {CURRENT_CTE}\nSELECT id, {', '.join(TEXT_COLUMNS)}, extracted_at FROM current_loans"

LATEST_STATUS_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT loan_status, COUNT(*) AS loan_count FROM current_loans GROUP BY loan_status"""

CURRENT_RISK_BY_GRADE_SQL = f"""WITH {CURRENT_CTE}, typed AS (
  SELECT grade, {text_sql('loan_status')} AS loan_status, {number_sql('loan_amnt')} AS loan_amnt,
         {number_sql('int_rate', percent=True)} AS int_rate, {number_sql('annual_inc')} AS annual_inc
  FROM current_loans)
SELECT grade, COUNT(*) AS loan_count,
       {money_sum_sql('loan_amnt')} AS total_exposure,
       {money_mean_sql('loan_amnt')} AS avg_loan_amount,
       {money_mean_sql('int_rate')} AS avg_interest_rate,
       {money_mean_sql('annual_inc')} AS avg_annual_income,
       CAST(COUNT(*) FILTER (WHERE {RISKY_SQL}) AS BIGINT) AS risky_loans,
       {half_up_pct_sql(f'COUNT(*) FILTER (WHERE {RISKY_SQL})', 'COUNT(*)')} AS risk_rate
FROM typed GROUP BY grade ORDER BY grade NULLS LAST"""


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {MISSING_LIST})"


def _bad_sql(c: str, percent: bool = False) -> str:
    return f"(NOT {_missing_sql(c)} AND {number_sql(c, percent)} IS NULL)"


QUARANTINE_LOAN_LINES_SQL = f"""
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN {_bad_sql('loan_amnt')} OR {_bad_sql('installment')} OR {_bad_sql('annual_inc')}
         OR {_bad_sql('int_rate', True)} THEN 'unparsable'
    WHEN {_missing_sql('loan_amnt')} OR {_missing_sql('int_rate')} OR {_missing_sql('annual_inc')}
         OR {_missing_sql('loan_status')} THEN 'incomplete'
    WHEN {number_sql('loan_amnt')} <= 0 THEN 'amount_not_positive'
    WHEN {number_sql('int_rate', True)} <= 0 THEN 'rate_not_positive' END AS reason
  FROM loan_records)
WHERE reason IS NOT NULL"""

INGEST_LOAN_FILE_CAPPED_SQL = f"""
SELECT {number_sql('loan_amnt')} AS loan_amnt, {text_sql('term')} AS term,
       {number_sql('int_rate', True)} AS int_rate, {number_sql('installment')} AS installment,
       {text_sql('grade')} AS grade, {text_sql('emp_length')} AS emp_length,
       {text_sql('home_ownership')} AS home_ownership, {number_sql('annual_inc')} AS annual_inc,
       {text_sql('loan_status')} AS loan_status
FROM loan_records LIMIT {SCRIPT_LINE_CAP}"""

READ_LOAN_CSV_SQL = "SELECT id, " + ", ".join(f"nullif({c}, '') AS {c}" for c in TEXT_COLUMNS) + " FROM loan_records"

DATA_QUALITY_SUITE_SQL = with_fact_loans("""
, c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE loan_amnt <= 0) AS bad_amounts,
         COUNT(*) FILTER (WHERE int_rate <= 0) AS bad_rates,
         COUNT(*) FILTER (WHERE loan_amnt IS NOT NULL AND int_rate IS NOT NULL AND installment IS NOT NULL
                          AND annual_inc IS NOT NULL AND grade IS NOT NULL AND home_ownership IS NOT NULL
                          AND term IS NOT NULL) AS scorable
  FROM fact_loans)
SELECT 'loans_not_empty' AS "check", n AS observed, n > 0 AS passed FROM c
UNION ALL SELECT 'amount_positive', bad_amounts, bad_amounts = 0 FROM c
UNION ALL SELECT 'rate_positive', bad_rates, bad_rates = 0 FROM c
UNION ALL SELECT 'scores_exist', scorable, scorable > 0 FROM c""")
