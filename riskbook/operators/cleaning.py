"""Header cleanup, projections and typed loan rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.domain import FEATURES, LOAN_COLUMNS
from riskbook.functions.parsing import (
    blank_to_null,
    issue_month_is_bad,
    number_is_bad,
    parse_issue_month,
    parse_number,
)

AMOUNT_COLUMNS = ("loan_amnt", "installment", "annual_inc")
TEXT_COLUMNS = ("term", "grade", "emp_length", "home_ownership", "loan_status")


class LoadError(ValueError):
    """A load stopped before writing anything: the input broke a rule."""


def clean_header(name: str) -> str:
    """Lower-case, strip surrounding white space, turn each space into '_'."""
    return name.lower().strip().replace(" ", "_")


def clashing_names(names: list[str]) -> list[str]:
    """Names occurring more than once, each once, in order of first occurrence."""
    counts = Counter(names)
    seen: list[str] = []
    for n in names:
        if counts[n] > 1 and n not in seen:
            seen.append(n)
    return seen


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames columns by :func:`clean_header`; two names cleaning to one fail."""
    names = [clean_header(c) for c in df.columns]
    clash = clashing_names(names)
    if clash:
        raise LoadError(f"headers clash after cleaning: {clash}")
    return df.toDF(*names)


def lowercase_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def missing_columns(df: DataFrame, required=LOAN_COLUMNS) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def project_loans(df: DataFrame, columns=LOAN_COLUMNS) -> DataFrame:
    """The loan columns in order; an absent one fails."""
    absent = missing_columns(df, columns)
    if absent:
        raise LoadError(f"missing required columns: {absent}")
    return df.select(*columns)


def project_lenient(df: DataFrame, columns) -> DataFrame:
    """The columns in order; an absent one is filled with null text."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )


def typed_loan_columns(with_issue_date: bool = True) -> dict[str, Column]:
    """Typed expressions of the loan columns, by output name.

    Missing-value tokens become null in every column; other text is kept
    exactly as delivered (never trimmed).
    """
    exprs: dict[str, Column] = {}
    for c in LOAN_COLUMNS:
        if c == "int_rate":
            exprs[c] = parse_number(c, percent=True).alias(c)
        elif c in AMOUNT_COLUMNS:
            exprs[c] = parse_number(c).alias(c)
        else:
            exprs[c] = blank_to_null(c).alias(c)
    if with_issue_date:
        exprs["issue_d"] = parse_issue_month("issue_d").alias("issue_d")
    return exprs


def violation_flags(with_issue_date: bool = True) -> dict[str, Column]:
    """Per parsed column, whether a non-missing value does not parse."""
    flags = {c: number_is_bad(c) for c in AMOUNT_COLUMNS}
    flags["int_rate"] = number_is_bad("int_rate", percent=True)
    if with_issue_date:
        flags["issue_d"] = issue_month_is_bad("issue_d")
    return flags


def violation_counts(with_issue_date: bool = True) -> list[Column]:
    """Per parsed column, the count of non-missing values that do not parse."""
    return [F.count_if(flag).alias(c) for c, flag in violation_flags(with_issue_date).items()]


def raise_on_violations(counts: dict[str, int], what: str) -> None:
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise LoadError(f"{what}: values that do not parse, by column: {bad}")


def drop_incomplete_loans(df: DataFrame) -> DataFrame:
    """Rows with loan_amnt, int_rate, annual_inc and loan_status all present."""
    return df.dropna(subset=["loan_amnt", "int_rate", "annual_inc", "loan_status"])


def complete_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """Rows having all model features."""
    return df.dropna(subset=list(features))

