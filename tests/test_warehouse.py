import pytest

from riskbook.plans import warehouse
from riskbook.plans.loading import loan_book
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (warehouse.mart_risk_by_grade, warehouse.MART_RISK_BY_GRADE_SQL, True),
        (warehouse.mart_portfolio_kpis, warehouse.MART_PORTFOLIO_KPIS_SQL, True),
        (warehouse.mart_status_distribution, warehouse.MART_STATUS_DISTRIBUTION_SQL, True),
        (warehouse.dim_grade, warehouse.DIM_GRADE_SQL, False),
        (warehouse.dim_home_ownership, warehouse.DIM_HOME_OWNERSHIP_SQL, False),
        (warehouse.dim_loan_status, warehouse.DIM_LOAN_STATUS_SQL, False),
        (warehouse.build_loan_warehouse, warehouse.BUILD_LOAN_WAREHOUSE_SQL, True),
        (warehouse.flag_risky_loans, warehouse.FLAG_RISKY_LOANS_SQL, False),
        (warehouse.vintage_risk_by_grade, warehouse.VINTAGE_RISK_BY_GRADE_SQL, True),
    ],
)
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    assert_matches(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


def test_odd_tables(spark, odd_dir):
    assert_matches(warehouse.mart_risk_by_grade(spark, odd_dir), odd_dir,
                   warehouse.MART_RISK_BY_GRADE_SQL, ordered=True)


def test_star_ids_lead_back_to_the_values(spark, odd_dir):
    fact = {r.id: r for r in loan_book(spark, odd_dir).collect()}
    star = warehouse.fact_loans_warehouse(spark, odd_dir).collect()
    assert sorted(r.loan_id for r in star) == sorted(fact)
    for name, job in (("grade", warehouse.dim_grade), ("home_ownership", warehouse.dim_home_ownership), ("loan_status", warehouse.dim_loan_status)):
        values = {r[f"{name}_id"]: r[name] for r in job(spark, odd_dir).collect()}
        assert sorted(values) == list(range(1, len(values) + 1))
        assert all(values.get(r[f"{name}_id"]) == fact[r.loan_id][name] for r in star)


def test_rebuild_is_repeatable(spark, sf_dir):
    first = warehouse.build_loan_warehouse(spark, sf_dir).collect()
    second = warehouse.build_loan_warehouse(spark, sf_dir).collect()
    assert first == second
