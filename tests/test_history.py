import datetime

import pytest
from pyspark.sql import functions as F

from riskbook.operators import history as ops
from riskbook.operators.cleaning import LoadError
from riskbook.operators.run_log import RunLog
from riskbook.plans import book, daily_refresh, history, modeling
from riskbook.releases import Release
from riskbook.sources import tables
from riskbook.workspace import Workspace
from tests.oracle import assert_matches, normalized

CASES = [
    (history.loan_history, history.LOAN_HISTORY_SQL, False),
    (history.monthly_roll_rates, history.MONTHLY_ROLL_RATES_SQL, False),
    (daily_refresh.daily_change_refresh, daily_refresh.DAILY_CHANGE_REFRESH_SQL, True),
]


@pytest.mark.parametrize("job, sql, ordered", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    assert_matches(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql, ordered=ordered)


def rows(df):
    return normalized(df.select(*sorted(df.columns)).collect())


def test_extracts_may_come_late_repeated_and_in_any_order(spark, sf_dir):
    records, updates = tables.loan_records(spark, sf_dir), tables.loan_updates(spark, sf_dir)
    whole = ops.with_validity(ops.versions(records, updates)).cache()
    late = F.pmod(F.xxhash64("id", "extracted_at"), F.lit(3)) == 0
    none = records.limit(0)
    grown = ops.with_validity(ops.versions(records, updates.where(~late)))
    for part in (updates.where(late), updates.orderBy(F.rand(3))):
        grown = ops.add_versions(grown, ops.versions(none, part))
    assert rows(grown) == rows(whole)
    current = ops.as_of(whole).withColumnRenamed("valid_from", "extracted_at").drop("valid_to")
    assert rows(current) == rows(book.current_loans(spark, sf_dir))


def test_book_as_of_an_extract(spark):
    day = [datetime.datetime(2019, 1, d, 2) for d in range(1, 5)]
    versions = spark.createDataFrame([(1, None, "a"), (1, day[1], "b"), (1, day[3], "c"), (2, day[2], "x")], "id long, valid_from timestamp, s string")
    whole = ops.with_validity(versions)
    assert [sorted(r.s for r in ops.as_of(whole, d).collect()) for d in day] == [["a"], ["b"], ["b", "x"], ["c", "x"]]


def test_months_of_no_extract(spark):
    empty = spark.createDataFrame([(1, None, None, "Current")], "id long, valid_from timestamp, valid_to timestamp, loan_status string")
    assert ops.roll_rates(empty).count() == 0


def test_refresh_adds_up_over_days_and_survives_a_bad_extract(spark, sf_dir):
    records, updates = tables.loan_records(spark, sf_dir), tables.loan_updates(spark, sf_dir)
    model = modeling.trained_model(spark, sf_dir).path
    middle = updates.selectExpr("percentile_approx(extracted_at, 0.5)").first()[0]
    ws = Workspace.create(spark, "refresh_test")
    log = RunLog(ws)
    daily_refresh.logged_refresh(records, updates.where(F.col("extracted_at") <= middle), ws, log, model)
    daily_refresh.logged_refresh(records, updates.where(F.col("extracted_at") > middle), ws, log, model)
    grown = Release.current(ws)

    once = Workspace.create(spark, "refresh_test")
    whole = daily_refresh.refresh(records, updates, once, model)
    assert grown.tables() == whole.tables()
    for name in whole.tables():
        assert rows(grown.read(name)) == rows(whole.read(name)), name

    bad = updates.limit(1).withColumn("loan_amnt", F.lit("12 apples"))
    with pytest.raises(LoadError):
        daily_refresh.logged_refresh(records, bad.withColumn("extracted_at", F.lit(datetime.datetime(2020, 1, 1))), ws, log, model)
    assert Release.current(ws).path == grown.path
    assert [r.status for r in log.ensure().orderBy("id").collect()] == ["SUCCESS", "SUCCESS", "FAILED"]
