"""The star schema and the three marts built over ``fact_loans``.

Each function is a plan over the fact table: grouping aggregates run partial
aggregation map-side, so only one row per group and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.measures import count_rows, exact_mean, exact_sum
from riskbook.functions.risk import is_risky
from riskbook.functions.rounding import percentage_half_up
from riskbook.operators.keys import dense_row_ids, surrogate_keys
from riskbook.operators.partitioning import BROADCAST_ROWS

DIMENSIONS = (
    ("dim_grade", "grade", "grade_id"),
    ("dim_home_ownership", "home_ownership", "home_ownership_id"),
    ("dim_loan_status", "loan_status", "loan_status_id"),
)


def flag_risky(df: DataFrame, column: str = "is_risky") -> DataFrame:
    """Adds a never-null boolean: the status is one of the risky statuses."""
    return df.withColumn(column, is_risky("loan_status"))


def dimension(df: DataFrame, column: str, id_name: str) -> DataFrame:
    """Distinct non-null values of `column` numbered 1.. in UTF-8 byte order."""
    return surrogate_keys(df, column, id_name)


def star_fact(
    fact: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None,
    row_id: str | None = "id",
) -> DataFrame:
    """Swaps grade, ownership and status for dimension ids and adds loan_id.

    Left joins keep every fact row; a null value gets a null id.  A dimension
    is broadcast only when its row count is known and below the limit.
    """
    out = fact
    for table, column, id_name in DIMENSIONS:
        dim = dims[table].select(column, id_name)
        rows = (dim_rows or {}).get(table)
        if rows is not None and rows <= BROADCAST_ROWS:
            dim = F.broadcast(dim)
        out = out.join(dim, on=column, how="left")
    if row_id is None:
        out = dense_row_ids(out.withColumn("_h", F.xxhash64(*out.columns)), "_h", "loan_id").drop("_h")
    else:
        out = out.withColumn("loan_id", F.col(row_id).cast("long"))
    return out.select(
        "loan_id", "loan_amnt", "term", "int_rate", "installment", "emp_length", "annual_inc",
        "grade_id", "home_ownership_id", "loan_status_id",
    )


def mart_portfolio_kpis(fact: DataFrame) -> DataFrame:
    """One row: loan count, total and mean amount, mean rate, mean income."""
    return fact.agg(
        count_rows().alias("total_loans"),
        exact_sum("loan_amnt").alias("total_loan_amount"),
        exact_mean("loan_amnt").alias("avg_loan_amount"),
        exact_mean("int_rate").alias("avg_interest_rate"),
        exact_mean("annual_inc").alias("avg_annual_income"),
    )


def share_of_total(df: DataFrame, keys: list[str], count: str = "loan_count",
                   share: str = "percentage_share") -> DataFrame:
    """Row count per key and its share of all rows (2 dp, half up, exact).

    The grand total is a scalar subquery over `df`, computed once, so no
    window over all groups is needed.
    """
    total = df.select(count_rows()).scalar()
    return (
        df.groupBy(*keys)
        .agg(count_rows().alias(count))
        .withColumn(share, percentage_half_up(F.col(count), total))
    )


def mart_status_distribution(fact: DataFrame) -> DataFrame:
    """Count and share (2 dp, half up) per status, null status included."""
    return share_of_total(fact, ["loan_status"]).orderBy(
        F.desc("loan_count"), F.asc_nulls_last("loan_status")
    )


def risk_by_grade(fact: DataFrame) -> DataFrame:
    """Per grade (null included): count, exposure, means, risky count, risk rate."""
    return (
        fact.groupBy("grade")
        .agg(
            count_rows().alias("loan_count"),
            exact_sum("loan_amnt").alias("total_exposure"),
            exact_mean("loan_amnt").alias("avg_loan_amount"),
            exact_mean("int_rate").alias("avg_interest_rate"),
            exact_mean("annual_inc").alias("avg_annual_income"),
            F.count_if(is_risky("loan_status")).alias("risky_loans"),
        )
        .withColumn("risk_rate", percentage_half_up(F.col("risky_loans"), F.col("loan_count")))
        .orderBy(F.asc_nulls_last("grade"))
    )


mart_risk_by_grade = risk_by_grade


def vintage_risk_by_grade(fact: DataFrame) -> DataFrame:
    """Per issue month and grade (nulls kept): loans, exposure, mean rate, risk.

    The vintage view shows how each month's loans of a grade have performed;
    risk_rate is 100 * risky / loans, half up to 2 dp like the marts.
    """
    return (
        fact.groupBy("issue_d", "grade")
        .agg(
            count_rows().alias("loan_count"),
            exact_sum("loan_amnt").alias("total_exposure"),
            exact_mean("int_rate").alias("avg_interest_rate"),
            F.count_if(is_risky("loan_status")).alias("risky_loans"),
        )
        .withColumn("risk_rate", percentage_half_up(F.col("risky_loans"), F.col("loan_count")))
        .orderBy(F.asc_nulls_last("issue_d"), F.asc_nulls_last("grade"))
    )
