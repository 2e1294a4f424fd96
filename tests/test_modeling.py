from pyspark.sql import functions as F

from riskbook.operators import modeling as ops
from riskbook.operators.partitioning import spread_evenly
from riskbook.plans import modeling
from tests.oracle import assert_matches


def test_training_set_matches_reference_sql(spark, sf_dir):
    assert_matches(modeling.training_set(spark, sf_dir), sf_dir, modeling.TRAINING_SET_SQL)


def test_split_matches_reference_sql(spark, sf_dir):
    assert_matches(modeling.stratified_split(spark, sf_dir), sf_dir, modeling.STRATIFIED_SPLIT_SQL)


def test_split_on_odd_rows(spark, odd_dir):
    assert_matches(modeling.stratified_split(spark, odd_dir), odd_dir, modeling.STRATIFIED_SPLIT_SQL)


def test_class_weights_match_reference_sql(spark, sf_dir):
    assert_matches(modeling.class_weights(spark, sf_dir), sf_dir, modeling.CLASS_WEIGHTS_SQL,
                   ordered=True)


def test_quotas_by_largest_remainder():
    assert ops.split_quotas({0: 8, 1: 2}) == {0: 2, 1: 0}
    q = ops.split_quotas({0: 7, 1: 3})
    assert sum(q.values()) == 2 and q == {0: 1, 1: 1}
    assert ops.split_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert ops.split_quotas({0: 1, 1: 1}) == {0: 0, 1: 1}


def test_split_ignores_partitioning(spark):
    rows = spark.range(1, 2001).select(
        F.col("id"), (F.col("id") % 5 == 0).cast("int").alias("default_flag")
    )
    a = ops.stratified_split(rows).where("split = 'test'").select("id").collect()
    b = ops.stratified_split(rows.repartition(7)).where("split = 'test'").select("id").collect()
    assert sorted(r.id for r in a) == sorted(r.id for r in b)
    counts = {r.default_flag: r["count"] for r in
              ops.stratified_split(rows).where("split = 'test'").groupBy("default_flag").count().collect()}
    assert counts == {0: 320, 1: 80}


def test_rows_are_spread_evenly_however_they_are_stored(spark):
    rows = spark.range(0, 20_000, 1, 1).union(spark.range(0, 10, 1, 9))
    sizes = spread_evenly(rows, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 20_010 and max(r["count"] for r in sizes) <= 1010


def test_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "default_flag int")
    got = {r.default_flag: r.weight for r in ops.class_weights(df).collect()}
    assert got == {0: 0.625, 1: 2.5}


def test_unseen_category_encodes_to_zeros(spark):
    fit_rows = spark.createDataFrame(
        [(1, 1.0, 2.0, 3.0, 4.0, g, "RENT", " 36 months") for g in "ABC"],
        "id long, loan_amnt double, int_rate double, installment double, annual_inc double, "
        "grade string, home_ownership string, term string",
    )
    encoder = ops.fit_encoder(fit_rows)
    other = fit_rows.withColumn("grade", F.when(F.col("grade") == "A", "C").otherwise("Z"))
    got = {tuple(r.features) for r in ops.encode_features(other, encoder).collect()}
    # Blocks: grade A, B, C; ownership RENT; term ' 36 months'; then the four numbers.
    assert got == {(0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0),
                   (0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0)}


def test_model_laws(spark, sf_dir):
    metrics = {r.metric: r.value for r in modeling.train_default_model(spark, sf_dir).collect()}
    n = modeling.training_set(spark, sf_dir).count()
    assert metrics["train_rows"] + metrics["test_rows"] == n
    assert metrics["test_auc"] >= 0.62
    for k, v in metrics.items():
        if k not in ("train_rows", "test_rows"):
            assert 0.0 <= v <= 1.0
    preds = modeling.predict_test_rows(spark, sf_dir)
    assert preds.count() == metrics["test_rows"]
    assert preds.where("probability < 0 OR probability > 1").count() == 0
    assert preds.where("(probability > 0.5) <> (prediction = 1)").count() == 0
    same = modeling.save_and_reload_model(spark, sf_dir)
    assert same.where("probability <> probability_reloaded").count() == 0


def test_book_scores_follow_batch_rule(spark, sf_dir):
    scores = modeling.score_loan_book(spark, sf_dir)
    assert scores.count() == modeling.training_set(spark, sf_dir).count()
    bad = scores.where(
        "NOT ((risk_score <= 20 AND risk_segment = 'Low Risk') OR "
        "(risk_score > 20 AND risk_score <= 50 AND risk_segment = 'Medium Risk') OR "
        "(risk_score > 50 AND risk_segment = 'High Risk'))"
    )
    assert bad.count() == 0


def test_encoding_matches_reference_sql(spark, sf_dir):
    assert_matches(modeling.encode_features(spark, sf_dir), sf_dir, modeling.ENCODE_FEATURES_SQL)
