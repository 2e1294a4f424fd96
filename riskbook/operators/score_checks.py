"""Do the scores hold?  Their drift, what happened next, and their calibration."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.risk import is_risky
from riskbook.operators.score_reports import HISTOGRAM_BINS, PROBABILITY

# Statuses of loans that are still being repaid without trouble.
SOUND_STATUSES = ("Current", "In Grace Period")


def _bin(score: Column, bins: int) -> Column:
    """Equal bins of scores from 0 to 100, numbered from 1; 100 is in the last."""
    return F.least(F.floor(score * bins / 100.0) + 1, F.lit(bins)).cast("int")


def score_drift(applications: DataFrame, book: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Each day's scores (day, risk_score) beside those of the book (risk_score).

    Every day has all bins.  drift is the largest gap between the two cumulative
    shares on that day, null without a scored book.  Windows run over the counted
    bins, `bins` rows a day, never over scores.
    """
    days = applications.groupBy("day", _bin(F.col("risk_score"), bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    loans = book.where("risk_score IS NOT NULL").groupBy(_bin(F.col("risk_score"), bins).alias("bin")).agg(F.count(F.lit(1)).alias("loans"))
    all_bins = book.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    whole = Window.partitionBy("day")
    below = whole.orderBy("bin")
    grid = (
        days.select("day").distinct().select("day", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        .join(days, ["day", "bin"], "left").join(all_bins.join(loans, "bin", "left"), "bin").fillna(0, ["n", "loans"])
        .withColumn("day_applications", F.sum("n").over(whole)).withColumn("book_loans", F.sum("loans").over(whole))
    )
    gap = F.abs(F.sum("n").over(below) / F.col("day_applications") - F.try_divide(F.sum("loans").over(below), "book_loans"))
    return grid.withColumn("gap", gap).select(
        "day", "bin", "day_applications", F.col("n").alias("application_count"), (F.col("n") / F.col("day_applications")).alias("application_share"),
        "book_loans", F.try_divide("loans", "book_loans").alias("book_share"), F.max("gap").over(whole).alias("drift"),
    ).orderBy("day", "bin")


def score_backtest(scored: DataFrame, later: DataFrame) -> DataFrame:
    """Per risk segment, how many loans sound when scored turned risky afterwards.

    `scored` has id, loan_status at that time, default_probability and risk_segment;
    `later` has id and loan_status, any number of rows a loan, each loan counted once.
    """
    turned = later.where(is_risky("loan_status")).select("id").distinct().withColumn("turned", F.lit(1))
    sound = scored.where(F.col("loan_status").isin(*SOUND_STATUSES)).join(turned, "id", "left")
    return sound.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("loan_count"),
        (F.sum(F.col("default_probability").cast(PROBABILITY)).cast("double") / F.count(F.lit(1))).alias("mean_probability"),
        F.count("turned").alias("turned_risky"),
        (F.lit(100.0) * F.count("turned") / F.count(F.lit(1))).alias("turned_rate"),
    )


def fit_calibration(held_out: DataFrame, label: str, probability: str = "default_probability") -> IsotonicRegressionModel:
    """The never-falling function of `probability` that is closest to `label`.

    Fit it on rows the model has not seen.  Equal probabilities are pooled first;
    each task then pools its stretch of them, so what is merged last is small.
    """
    points = held_out.groupBy(probability).agg(F.avg(F.col(label).cast("double")).alias(label), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=probability, labelCol=label, weightCol="weight", predictionCol="calibrated_probability").fit(points)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Adds calibrated_probability: the fitted value, between two fitted
    probabilities the line that joins them, beyond them all the nearest one."""
    return model.transform(scores)
