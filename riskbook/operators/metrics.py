"""Model evaluation: ROC AUC and the classification report.

Both reduce the scored rows to small aggregates first (counts per distinct
score, or the 2 x 2 confusion counts), so no row-level data is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.operators.keys import running_total
from riskbook.workspace import stored


def roc_auc(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row: auc, positives, negatives.

    AUC is the share of (positive, negative) pairs in which the positive has
    the larger score, ties counting one half; null when a class is absent.
    Scores are first collapsed to (score, positives, negatives), then a
    bucketed running total gives the negatives below each score.
    """
    per_score = (
        df.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )
    ranked = running_total(stored(per_score), F.col("s"), ["s"], "neg", "neg_below")
    totals = ranked.agg(
        # Twice the pair count, so ties (half a pair) stay whole numbers.
        F.sum(F.col("pos").cast("decimal(18,0)") * (F.col("neg_below") * 2 + F.col("neg")).cast("decimal(19,0)")).alias("twice_wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return totals.select(
        F.when((p > 0) & (n > 0), F.col("twice_wins").cast("double") / (p.cast("double") * n.cast("double") * 2))
        .alias("auc"),
        p.cast("long").alias("positives"),
        n.cast("long").alias("negatives"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, p * r * 2.0 / (p + r)).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    y, yhat = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y != 1) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat != 1)).alias("fn"),
        F.count_if((y != 1) & (yhat != 1)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("row"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("class_0", p0, r0, f1_0, s0),
        row("class_1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro_avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, n),
        row("weighted_avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return c.select(F.inline(rows))
