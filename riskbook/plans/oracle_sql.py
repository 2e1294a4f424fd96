"""Reference SQL (DuckDB dialect) that states what the loan-book jobs return.

Tests run these over the same input tables, registered as views under their
names, and compare with the Spark jobs.  ``FACT_LOANS_CTE`` restates the
scheduled load: missing tokens become null, numbers are read after removing
'%' from the rate, issue months become dates, and ids follow the source id.
"""

MISSING_LIST = "('', 'n/a', 'N/A', 'NA', 'NaN', 'nan', 'NULL', 'null', 'None')"


def number_sql(column: str, percent: bool = False) -> str:
    text = f"replace({column}, '%', '')" if percent else column
    return (
        f"CASE WHEN {column} IS NULL OR {column} IN {MISSING_LIST} THEN NULL "
        f"ELSE TRY_CAST(regexp_replace({text}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def text_sql(column: str) -> str:
    return f"CASE WHEN {column} IN {MISSING_LIST} THEN NULL ELSE {column} END"


ISSUE_MONTH_SQL = (
    "CASE WHEN issue_d IS NULL OR issue_d IN " + MISSING_LIST + " THEN NULL "
    "WHEN regexp_matches(issue_d, '^[A-Za-z]{3}-[0-9]{4}$') THEN make_date("
    "CAST(right(issue_d, 4) AS INTEGER), "
    "list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], "
    "left(issue_d, 3)), 1) "
    "ELSE TRY_CAST(issue_d AS DATE) END"
)

FACT_LOANS_CTE = f"""
fact_loans AS (
  SELECT
    CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS id,
    {number_sql('loan_amnt')} AS loan_amnt,
    {text_sql('term')} AS term,
    {number_sql('int_rate', percent=True)} AS int_rate,
    {number_sql('installment')} AS installment,
    {text_sql('grade')} AS grade,
    {text_sql('emp_length')} AS emp_length,
    {text_sql('home_ownership')} AS home_ownership,
    {number_sql('annual_inc')} AS annual_inc,
    {ISSUE_MONTH_SQL} AS issue_d,
    {text_sql('loan_status')} AS loan_status
  FROM loan_records
)"""

RISKY_SQL = (
    "coalesce(loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)', "
    "'Late (16-30 days)'), false)"
)


def money_sum_sql(column: str) -> str:
    return f"CAST(SUM(CAST({column} AS DECIMAL(38,6))) AS DOUBLE)"


def money_mean_sql(column: str) -> str:
    return f"({money_sum_sql(column)} / COUNT({column}))"


def half_up_pct_sql(part: str, whole: str) -> str:
    return f"(CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100)"


def with_fact_loans(select: str, *ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {FACT_LOANS_CTE}{extra}\n{select}"
