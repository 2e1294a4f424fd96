import pytest

from riskbook.functions.risk import risk_segment
from riskbook.functions.rounding import percentage_half_up, round_half_even
from riskbook.operators import metrics, score_reports
from pyspark.sql import functions as F

LABELS = [0, 0, 1, 1, 0, 1]
PROBS = [0.1, 0.4, 0.4, 0.8, 0.5, 0.5]


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame(list(zip(LABELS, PROBS)), "label int, probability double")
    row = metrics.roc_auc(df).first()
    assert row.auc == pytest.approx(7 / 9)
    assert (row.positives, row.negatives) == (3, 3)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.6)], "label int, probability double")
    assert metrics.roc_auc(df).first().auc is None


def test_classification_report_values(spark):
    df = spark.createDataFrame(
        [(y, int(p > 0.5)) for y, p in zip(LABELS, PROBS)], "label int, prediction int"
    )
    got = {r.row: r for r in metrics.classification_report(df).collect()}
    assert (got["class_0"].precision, got["class_0"].recall, got["class_0"].f1) == pytest.approx((0.6, 1, 0.75))
    assert (got["class_1"].precision, got["class_1"].recall, got["class_1"].f1) == pytest.approx((1, 1 / 3, 0.5))
    assert got["accuracy"].precision == pytest.approx(2 / 3) and got["accuracy"].support == 6
    assert got["class_0"].support == 3 and got["class_1"].support == 3


def test_zero_over_zero_gives_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    got = {r.row: r for r in metrics.classification_report(df).collect()}
    assert got["class_1"].precision == 0.0 and got["class_1"].f1 == 0.0


def test_rounding_rules(spark):
    df = spark.createDataFrame([(23, 160), (201, 20000), (1, 3)], "part long, whole long")
    got = [r[0] for r in df.select(percentage_half_up(F.col("part"), F.col("whole"))).collect()]
    assert got == [14.38, 1.01, 33.33]
    one = spark.createDataFrame([(1.015,), (0.125,)], "x double")
    assert [r[0] for r in one.select(round_half_even(F.col("x"), 2)).collect()] == [1.01, 0.12]


@pytest.mark.parametrize(
    "score, batch, online",
    [(0.0, "Low Risk", "Low Risk"), (19.99, "Low Risk", "Low Risk"), (20.0, "Low Risk", "Medium Risk"),
     (20.01, "Medium Risk", "Medium Risk"), (50.0, "Medium Risk", "High Risk"),
     (50.01, "High Risk", "High Risk"), (100.0, "High Risk", "High Risk")],
)
def test_segment_boundaries(spark, score, batch, online):
    df = spark.createDataFrame([(score,)], "s double")
    row = df.select(risk_segment(F.col("s"), "right"), risk_segment(F.col("s"), "left")).first()
    assert tuple(row) == (batch, online)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (99.99,), (100.0,)], "risk_score double")
    got = [(r.bin, r.loan_count) for r in score_reports.score_histogram(df).collect()]
    assert got == [(1, 1), (2, 1), (50, 2)]
