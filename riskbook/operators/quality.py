"""Data-quality checks of the loan book and the scores.

All four checks come from one aggregate pass over ``fact_loans`` and are
reported as (check, observed, passed) rows; a gate then fails the run when any
check failed, after the report is written.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.domain import FEATURES


class DataQualityError(RuntimeError):
    """At least one data-quality check failed."""


def data_quality_report(fact: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """loans_not_empty, amount_positive, rate_positive, scores_exist.

    scores_exist counts the rows of `scores`, the stored scores; without them it
    counts the loans that can be scored.
    """
    counts = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loan_amnt") <= 0).alias("bad_amounts"),
        F.count_if(F.col("int_rate") <= 0).alias("bad_rates"),
        F.count_if(reduce(and_, [F.col(c).isNotNull() for c in FEATURES])).alias("scorable"),
    )

    if scores is not None:
        stored = scores.agg(F.count(F.lit(1)).alias("scorable"))
        counts = counts.drop("scorable").join(F.broadcast(stored))

    def check(name, observed, passed):
        return F.struct(
            F.lit(name).alias("check"), observed.cast("long").alias("observed"), passed.alias("passed")
        )

    rows, amounts, rates, scores = (F.col(c) for c in ("rows", "bad_amounts", "bad_rates", "scorable"))
    return counts.select(
        F.inline(
            F.array(
                check("loans_not_empty", rows, rows > 0),
                check("amount_positive", amounts, amounts == 0),
                check("rate_positive", rates, rates == 0),
                check("scores_exist", scores, scores > 0),
            )
        )
    )


def raise_on_failed_checks(report: DataFrame) -> None:
    failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise DataQualityError(f"data-quality checks failed: {failed}")
