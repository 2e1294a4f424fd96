"""Aggregate expressions for money and rates.

Amounts and rates are summed as decimals with 18 places, so totals and means do
not depend on the order in which partitions are combined (a double sum does).
Values that such a decimal can't hold, from 1e15 on or not finite, are summed as
doubles beside them, so no value is lost and none stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,18)"
LARGEST = 1e15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Sum of non-null values as a double; null when there are none."""
    c = _col(c).cast("double")
    usual = F.abs(c) < LARGEST
    exact = F.sum(F.when(usual, c).cast(MONEY)).cast("double")
    others = F.sum(F.when(~usual, c))
    return F.when(others.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + others)


def exact_mean(c: str | Column) -> Column:
    """Unweighted mean of non-null values; null when there are none."""
    c = _col(c)
    return exact_sum(c) / F.count(c)


def count_rows() -> Column:
    return F.count(F.lit(1))
