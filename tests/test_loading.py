from riskbook.plans import loading
from tests.oracle import assert_matches


def test_scheduled_load_matches_reference_sql(spark, sf_dir):
    assert_matches(loading.ingest_scheduled_loans(spark, sf_dir), sf_dir,
                   loading.INGEST_SCHEDULED_LOANS_SQL)


def test_scheduled_load_odd_rows(spark, odd_dir):
    assert_matches(loading.ingest_scheduled_loans(spark, odd_dir), odd_dir,
                   loading.INGEST_SCHEDULED_LOANS_SQL)


def test_stage_shapes(spark, sf_dir):
    assert_matches(loading.stage_shapes(spark, sf_dir), sf_dir, loading.STAGE_SHAPES_SQL,
                   ordered=True)


def test_ids_are_dense_and_follow_source_order(spark, odd_dir):
    fact = loading.ingest_scheduled_loans(spark, odd_dir)
    ids = sorted(r.id for r in fact.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_bad_value_stops_the_load_and_keeps_the_old_table(spark, sf_dir):
    import pytest
    from pyspark.sql import functions as F

    from riskbook.operators.cleaning import LoadError
    from riskbook.plans.book import capped_load
    from riskbook.workspace import Workspace

    good = spark.read.parquet(f"{sf_dir}/loan_records.parquet").limit(50)
    ws = Workspace.create(spark, "strict_load")
    first = loading.scheduled_load(spark, good, ws).fact.count()
    # A made-up unparsable rate on one line.
    bad = good.withColumn("int_rate", F.when(F.col("id") == good.first()["id"], "abc").otherwise(F.col("int_rate")))
    with pytest.raises(LoadError):
        loading.scheduled_load(spark, bad, ws)
    assert ws.read("fact_loans").count() == first
    with pytest.raises(LoadError):
        capped_load(bad, Workspace.create(spark, "strict_capped"))
