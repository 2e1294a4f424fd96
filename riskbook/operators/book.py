"""Keeping the loan book current: dedupe, merge change extracts, quarantine.

Merging keeps, per loan id, the line with the greatest extract time.  It is
written as a grouped ``max`` over a struct led by the extract time, which is
associative and commutative: partial aggregation collapses a loan with many
updates map-side, and applying the same extracts twice, or in another order,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.parsing import is_missing, number_is_bad, parse_number

# Sorts before any real extract time, so never-updated lines lose to updates.
NEVER_EXTRACTED = "0001-01-01 00:00:00"

QUARANTINE_REASONS = ("unparsable", "incomplete", "amount_not_positive", "rate_not_positive")


def dedupe_lines(records: DataFrame) -> DataFrame:
    """One row per distinct line (every column equal, nulls equal)."""
    return records.dropDuplicates()


def as_current(records: DataFrame) -> DataFrame:
    """The delivered file as a current-loan table: extracted_at is null."""
    return records.withColumn("extracted_at", F.lit(None).cast("timestamp"))


def latest_per_loan(rows: DataFrame, key: str = "id", version: str = "extracted_at") -> DataFrame:
    """Per key, the row with the greatest version (null versions lose)."""
    others = [c for c in rows.columns if c not in (key, version)]
    rank = F.coalesce(F.col(version), F.lit(NEVER_EXTRACTED).cast("timestamp"))
    packed = F.struct(rank.alias("_rank"), F.col(version).alias(version), *[F.col(c) for c in others])
    return (
        rows.groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others], F.col(f"_latest.{version}").alias(version))
    )


def merge_updates(current: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """The current table after applying change extracts by key."""
    columns = current.columns
    return latest_per_loan(current.unionByName(updates.select(*columns)), key).select(*columns)


def quarantine_reason():
    """The first rule a raw loan line breaks, or null for a clean line."""
    unparsable = (
        number_is_bad("loan_amnt")
        | number_is_bad("installment")
        | number_is_bad("annual_inc")
        | number_is_bad("int_rate", percent=True)
    )
    incomplete = is_missing("loan_amnt") | is_missing("int_rate") | is_missing("annual_inc") | is_missing(
        "loan_status"
    )
    return (
        F.when(unparsable, F.lit("unparsable"))
        .when(incomplete, F.lit("incomplete"))
        .when(parse_number("loan_amnt") <= 0, F.lit("amount_not_positive"))
        .when(parse_number("int_rate", percent=True) <= 0, F.lit("rate_not_positive"))
    )


def with_quarantine_reason(records: DataFrame, column: str = "reason") -> DataFrame:
    return records.withColumn(column, quarantine_reason())
