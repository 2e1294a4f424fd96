import pytest
from riskbook.plans import dashboard
from tests.oracle import assert_matches

CASES = [
    (dashboard.filter_options, dashboard.FILTER_OPTIONS_SQL, True),
    (dashboard.filtered_loans, dashboard.FILTERED_LOANS_SQL, False),
    (dashboard.portfolio_kpis, dashboard.PORTFOLIO_KPIS_SQL, True),
    (dashboard.status_counts, dashboard.STATUS_COUNTS_SQL, True),
    (dashboard.exposure_by_grade, dashboard.EXPOSURE_BY_GRADE_SQL, True),
    (dashboard.rate_by_grade, dashboard.RATE_BY_GRADE_SQL, True),
    (dashboard.risk_rate_by_grade, dashboard.RISK_RATE_BY_GRADE_SQL, True),
    (dashboard.segment_risk, dashboard.SEGMENT_RISK_SQL, False),
    (dashboard.top_risk_segments, dashboard.TOP_RISK_SEGMENTS_SQL, True),
    (dashboard.amount_box_stats, dashboard.AMOUNT_BOX_STATS_SQL, True),
    (dashboard.amount_outliers, dashboard.AMOUNT_OUTLIERS_SQL, False),
    (dashboard.loan_preview, dashboard.LOAN_PREVIEW_SQL, True),
]


@pytest.mark.parametrize("job, sql, ordered", CASES)
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    assert_matches(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job, sql, ordered", CASES)
def test_odd_tables(spark, odd_dir, job, sql, ordered):
    assert_matches(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
