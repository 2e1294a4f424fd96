import datetime

import pytest

from riskbook.domain import FEATURES
from riskbook.operators import score_checks as ops
from riskbook.sources import tables


def pooled(points):
    """Pool adjacent violators over {probability: [labels]}, one value at a time."""
    blocks = []
    for p in sorted(points):
        blocks.append([sum(points[p]), len(points[p]), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    return {p: total / n for total, n, ps in blocks for p in ps}


def test_drift_without_a_book(spark):
    day = datetime.date(2019, 1, 1)
    scores = spark.createDataFrame([(day, 100.0), (day, 0.0), (day, 2.0)], "day date, risk_score double")
    rows = ops.score_drift(scores, scores.limit(0)).collect()
    assert [r.bin for r in rows if r.application_count] == [1, 2, 50] and len(rows) == 50
    assert all((r.book_loans, r.book_share, r.drift) == (0, None, None) for r in rows)


def test_backtest_counts_each_loan_once(spark):
    scored = spark.createDataFrame([(1, "Current", 0.1, "Low Risk"), (2, "In Grace Period", 0.2, "Low Risk"), (3, "Default", 0.9, "High Risk"), (4, None, 0.3, "Low Risk")],
                                   "id long, loan_status string, default_probability double, risk_segment string")
    later = spark.createDataFrame([(1, "Default"), (1, "Charged Off"), (1, "Current"), (2, None), (9, "Default")], "id long, loan_status string")
    assert [tuple(r) for r in ops.score_backtest(scored, later).collect()] == [("Low Risk", 2, pytest.approx(0.15), 1, 50.0)]
