"""The rule classifier on held-out texts, and its parts on small numbers."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.llm import boosting
from riskbook.llm import rule_classifier as rules
from riskbook.llm.corpus import documents
from riskbook.sources.tables import read_table


def test_scores_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = rules.quality_scores(spark, folder)
    assert scores.count() == documents(spark, folder).count()
    assert scores.where("NOT (score BETWEEN 0 AND 1) OR predicted <> int(score >= 0.7)").count() == 0
    labels = read_table(spark, folder, "labels").where("quality IS NOT NULL")
    right = {r.quality: r.right for r in scores.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.97 and right[1] > 0.97


def test_odd_tables(spark, odd_dir):
    assert rules.quality_scores(spark, odd_dir).where("score IS NULL OR held_out IS NULL").count() == 0


def test_statistics(spark):
    texts = [(1, "One two, TWO two!\nOne two, TWO two!", "x"), (2, None, "x"), (3, " \n ", "x"), (1, "é | 12", "x")]
    rows = rules.text_statistics(spark.createDataFrame(texts, "doc_id long, text string, words string")).collect()
    first = next(r for r in rows if r.words == 8)
    assert (first.word_length, first.capitals, first.commas, first.exclamations) == (3.5, 8 / 24, 2 / 8, 2 / 8)
    assert (first.distinct_words, first.echoes, first.repeated_lines, first.words_per_line) == (4 / 8, 0, 0.5, 4)
    assert first.repeated_phrases == pytest.approx(1 / 5)
    assert sum(sum(r[1:]) == 0 for r in rows) == 2
    assert next(r for r in rows if r.words == 3).separators == 1 / 3


def test_columns_score_as_the_rules_do(spark):
    r = np.random.default_rng(3)
    names = ("a", "b", "c")
    data = r.random((3000, 3))
    labels = ((data[:, 0] > 0.3) & (data[:, 1] <= 0.6) | (data[:, 2] > 0.9)).astype(float)
    model = rules.fit_rules(data[:2000], labels[:2000], names)
    odds = model.start + sum(rule.weight * rule.holds(data, names) for rule in model.rules)
    frame = spark.createDataFrame([(k, *map(float, row)) for k, row in enumerate(data)], "k long, a double, b double, c double")
    scores = np.array([x.score for x in frame.select("k", model.score().alias("score")).orderBy("k").collect()])
    assert np.allclose(scores, 1 / (1 + np.exp(-odds)))
    assert ((scores > 0.5) == labels)[2000:].mean() > 0.97
    assert 0 < len(model.rules) < len(rules.tree_rules(boosting.fit(data[:2000], labels[:2000], trees=rules.TREES, depth=rules.DEPTH), names))


def test_lasso_weights_are_optimal():
    r = np.random.default_rng(5)
    rows = (r.random((400, 12)) < 0.4).astype(float)
    labels = (r.random(400) < 1 / (1 + np.exp(1 - 3 * rows[:, 0] + 2 * rows[:, 1]))).astype(float)
    start, weights = rules.lasso_logistic(rows, labels, penalty=0.02, steps=20_000)
    slope = rows.T @ (1 / (1 + np.exp(-start - rows @ weights)) - labels) / 400
    used = weights != 0
    assert 2 <= used.sum() < 12
    assert np.allclose(slope[used], -0.02 * np.sign(weights[used]), atol=1e-4)
    assert (np.abs(slope[~used]) <= 0.02 + 1e-4).all()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1.0, 1.0], 2.5 / 3), ([0.0], 0.25)])
def test_labels_of_one_kind(labels, score):
    model = rules.fit_rules(np.zeros((len(labels), len(rules.STATISTICS))), np.array(labels))
    assert not model.rules and 1 / (1 + math.exp(-model.start)) == pytest.approx(score)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert rules.text_statistics(empty).count() == 0
    model = rules.fit_quality(rules.text_statistics(empty), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert model.rules == ()
