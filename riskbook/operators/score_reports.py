"""Reports over scored loans: bands, headline figures, counts and quantiles.

Every function takes a DataFrame of scores (one row per loan, with a default
probability in [0, 1]) and aggregates it with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.domain import HIGH_RISK
from riskbook.functions.measures import count_rows
from riskbook.functions.risk import risk_score, risk_segment
from riskbook.functions.rounding import round_half_even

# Probabilities are summed as decimals with this scale (order-independent).
PROBABILITY = "decimal(38,12)"
HISTOGRAM_BINS = 50
PREVIEW_ROWS = 100
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def with_scores(df: DataFrame, probability: str = "default_probability", closed: str = "right") -> DataFrame:
    """Adds risk_score (2 dp, half to even) and the segment of the rounded score."""
    return df.withColumn("risk_score", risk_score(F.col(probability))).withColumn(
        "risk_segment", risk_segment(F.col("risk_score"), closed)
    )


def score_bands(scores: DataFrame, probability: str = "default_probability") -> DataFrame:
    """Score and both segment rules side by side; they differ at 20 and 50."""
    score = F.col("risk_score")
    return scores.select(
        "id",
        F.col(probability).alias("default_probability"),
        round_half_even(F.col(probability), 4).alias("probability_4dp"),
        risk_score(F.col(probability)).alias("risk_score"),
    ).select(
        "*",
        risk_segment(score, "right").alias("segment_batch"),
        risk_segment(score, "left").alias("segment_online"),
    )


def _mean(c: Column, decimal_type: str) -> Column:
    return F.sum(c.cast(decimal_type)).cast("double") / F.count(c)


def score_kpis(scores: DataFrame) -> DataFrame:
    """Mean risk score, count of high-risk loans, mean probability in percent."""
    return scores.agg(
        _mean(F.col("risk_score"), "decimal(38,6)").alias("avg_risk_score"),
        F.count_if(F.col("risk_segment") == HIGH_RISK).alias("high_risk_loans"),
        (_mean(F.col("default_probability"), PROBABILITY) * F.lit(100.0)).alias(
            "avg_default_probability_pct"
        ),
    )


def segment_counts(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("risk_segment")
        .agg(count_rows().alias("loan_count"))
        .orderBy(F.desc("loan_count"), F.asc_nulls_last("risk_segment"))
    )


def score_histogram(scores: DataFrame, bins: int = HISTOGRAM_BINS, top: float = 100.0) -> DataFrame:
    """Counts in `bins` equal bins over [0, top]; `top` itself is in the last bin."""
    width = top / bins
    b = F.greatest(F.lit(1), F.least(F.lit(bins), (F.floor(F.col("risk_score") / width) + 1).cast("int")))
    return (
        scores.where(F.col("risk_score").isNotNull())
        .groupBy(b.alias("bin"))
        .agg(count_rows().alias("loan_count"))
        .select(
            "bin",
            ((F.col("bin") - 1) * width).cast("double").alias("bin_start"),
            (F.col("bin") * width).cast("double").alias("bin_end"),
            "loan_count",
        )
        .orderBy("bin")
    )


def score_preview(scores: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    return (
        scores.select("id", "default_probability", "risk_score", "risk_segment")
        .orderBy("id")
        .limit(n)
    )


def approx_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(q, value) rows: approximate quantiles from one mergeable sketch."""
    probs = [float(p) for p in probs]
    values = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column), probs, accuracy).alias("values")
    )
    qs = F.array(*[F.lit(p) for p in probs])
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")
    ).where(F.col("value").isNotNull())


def approx_score_quantiles(scores: DataFrame, probs: Sequence[float] = DECILES) -> DataFrame:
    return approx_quantiles(scores, "risk_score", probs).orderBy("q")
