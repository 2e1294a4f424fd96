import datetime

from riskbook.operators.run_log import RunLog
from riskbook.plans import monitoring
from riskbook.workspace import Workspace
from tests.oracle import assert_matches


def test_summary_matches_reference_sql(spark, sf_dir):
    assert_matches(monitoring.run_log_summary(spark, sf_dir), sf_dir, monitoring.RUN_LOG_SUMMARY_SQL,
                   ordered=True)


def test_summary_odd_rows(spark, odd_dir):
    assert_matches(monitoring.run_log_summary(spark, odd_dir), odd_dir, monitoring.RUN_LOG_SUMMARY_SQL,
                   ordered=True)


def test_log_appends_next_id(spark, sf_dir):
    before = datetime.datetime.now()
    row = monitoring.log_job_run(spark, sf_dir, "nightly_refresh", "SUCCESS", "ok").collect()
    existing = spark.read.parquet(f"{sf_dir}/run_logs.parquet").agg({"id": "max"}).first()[0]
    assert len(row) == 1 and row[0].id == existing + 1
    assert row[0].pipeline_name == "nightly_refresh" and row[0].message == "ok"
    assert row[0].run_timestamp >= before - datetime.timedelta(hours=24)


def test_log_created_when_absent(spark):
    log = RunLog(Workspace.create(spark, "empty_log"))
    first = log.record("job", "SUCCESS", None).first()
    second = log.record("job", "FAILED", "trace").first()
    assert (first.id, second.id) == (1, 2)
    assert log.ensure().count() == 2
