"""Inputs that once lost rows, digits or text; all content is made up."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from riskbook.functions.measures import exact_mean, exact_sum
from riskbook.functions.parsing import decimal_or_null
from riskbook.operators.applications import validate_applications
from riskbook.operators.quality import data_quality_report
from riskbook.plans.loading import loan_book
from riskbook.sources.stored_order import first_lines
from riskbook.streaming.sinks import batch_path, write_batch_once
from riskbook.workspace import Workspace

GOOD = '"loan_amnt": 1, "int_rate": 2, "installment": 3, "annual_inc": 4, "home_ownership": "OWN", "term": " 36 months"'


def test_first_lines_of_many_small_csv_files(spark, tmp_path):
    for k in range(100):
        (tmp_path / f"f{k:03}.csv").write_text("a\n" + "".join(f"{3 * k + i}\n" for i in range(3)))
    rows = first_lines(spark.read.csv(str(tmp_path), header=True), 200).collect()
    assert sorted(int(r.a) for r in rows) == list(range(200))


@pytest.mark.parametrize("body, reason", [
    ('{"grade": "A", %s}' % GOOD, None),
    ('{"grade": 5, "grade": "A", %s}' % GOOD, None),
    ('{"grade": "A", "note": {"x": [1, "}"]}, %s}' % GOOD, None),
    ('{"grade": "A", "grade": 5, %s}' % GOOD, "bad_grade"),
    ('{"grade": "A", "grade": {"a": 1}, %s}' % GOOD, "bad_grade"),
    ("{'grade': 'A'}", "bad_json"),
    ('{"grade": "A", %s} xyz' % GOOD, "bad_json"),
    ('{"grade": "A", %s}{"grade": "A"}' % GOOD, "bad_json"),
])
def test_bodies_must_be_one_json_object(spark, body, reason):
    assert validate_applications(spark.createDataFrame([(1, body)], "request_id long, body string")).first().reason == reason


def test_number_before_a_next_line_mark_is_no_number(spark):
    df = spark.createDataFrame([("12\u0085",), ("12\n",), ("x",)], "t string")
    assert [r[0] for r in df.select(decimal_or_null("t")).collect()] == [None, 12.0, None]


def test_sums_keep_small_and_large_values(spark):
    def total(*values):
        return tuple(spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v"), exact_mean("v")).first())

    assert total(1e-7, 3e-7) == (4e-7, 2e-7)
    assert total(1e33, 1.0)[0] == 1e33
    assert total(float("inf"), 1.0)[0] == float("inf")
    assert total(None, None) == (None, None)


def test_a_failed_write_keeps_the_old_table(spark):
    ws = Workspace.create(spark, "robust")
    ws.replace(spark.range(3), "t")
    with pytest.raises(Exception, match="boom"):
        ws.replace(spark.range(5).select(F.raise_error(F.lit("boom")).cast("long").alias("id")), "t")
    assert ws.read("t").count() == 3
    assert ws.replace(ws.read("t").where("id > 0"), "t").count() == 2


def test_a_half_written_batch_is_replaced(spark, tmp_path):
    write_batch_once(spark.range(3), str(tmp_path), 7)
    (tmp_path / "batch=7" / "_SUCCESS").unlink()
    assert write_batch_once(spark.range(3), str(tmp_path), 7)
    assert spark.read.parquet(batch_path(str(tmp_path), 7)).count() == 3


def test_a_new_delivery_under_an_old_name_is_read(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/loan_records.parquet")
    for n in (20, 50):
        lines.limit(n).write.mode("overwrite").parquet(str(tmp_path / "loan_records.parquet"))
        assert loan_book(spark, str(tmp_path)).count() == n


def test_scores_exist_reads_the_stored_scores(spark, data_root):
    fact = loan_book(spark, f"{data_root}/sf0.001")
    for n in (0, 4):
        check = {r.check: r for r in data_quality_report(fact, spark.range(n)).collect()}["scores_exist"]
        assert (check.observed, check.passed) == (n, n > 0)
