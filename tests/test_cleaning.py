import datetime

import pytest
from pyspark.sql import functions as F

from riskbook.functions import parsing
from riskbook.operators import cleaning


def test_header_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Loan Amnt", " Int Rate ", "TERM"])
    assert cleaning.normalize_headers(df).columns == ["loan_amnt", "int_rate", "term"]
    assert cleaning.lowercase_headers(df).columns == ["loan amnt", " int rate ", "term"]
    clash = spark.createDataFrame([(1, 2)], ["Loan Amnt", "loan_amnt"])
    with pytest.raises(cleaning.LoadError):
        cleaning.normalize_headers(clash)
    assert cleaning.clashing_names(["a", "b", "a", "c", "b", "a"]) == ["a", "b"]


def test_projections(spark):
    df = spark.createDataFrame([("1", "A")], ["loan_amnt", "grade"])
    assert cleaning.missing_columns(df) == [
        "term", "int_rate", "installment", "emp_length", "home_ownership", "annual_inc", "loan_status"]
    with pytest.raises(cleaning.LoadError):
        cleaning.project_loans(df)
    lenient = cleaning.project_lenient(df, ["grade", "term", "loan_amnt"])
    assert lenient.columns == ["grade", "term", "loan_amnt"] and lenient.first().term is None


def test_incomplete_rows(spark):
    rows = [(1.0, 2.0, 3.0, "Current", 1.0, "A", "RENT", " 36 months"),
            (None, 2.0, 3.0, "Current", 1.0, "A", "RENT", " 36 months"),
            (1.0, 2.0, 3.0, None, 1.0, "A", "RENT", " 36 months"),
            (1.0, 2.0, 3.0, "Current", None, "A", "RENT", " 36 months")]
    df = spark.createDataFrame(
        rows, "loan_amnt double, int_rate double, annual_inc double, loan_status string, "
              "installment double, grade string, home_ownership string, term string")
    assert cleaning.drop_incomplete_loans(df).count() == 2
    assert cleaning.complete_features(df).count() == 2


def test_value_parsing(spark):
    # Made-up cell values covering the missing tokens and number formats.
    values = ["12000", " 12000.5 ", "1e3", "-5", ".5", "12k", "1,000", "n/a", "NaN", "", None, "N/A ", "1d"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parsing.parse_number("v")).collect()]
    assert got == [12000.0, 12000.5, 1000.0, -5.0, 0.5, None, None, None, None, None, None, None, None]
    bad = [r[0] for r in df.select(parsing.number_is_bad("v")).collect()]
    assert bad == [False, False, False, False, False, True, True, False, False, False, False, True, True]
    rates = spark.createDataFrame([("13.49%",), (" 13.49%",), ("0%",), ("%5",)], "v string")
    assert [r[0] for r in rates.select(parsing.parse_number("v", percent=True)).collect()] == [
        13.49, 13.49, 0.0, 5.0]


def test_issue_months(spark):
    values = ["Dec-2015", "2016-02-01", "Sep-2019", "Foo-2015", "2016-13-01", "n/a", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(parsing.parse_issue_month("v"), parsing.issue_month_is_bad("v")).collect()]
    assert got == [
        (datetime.date(2015, 12, 1), False), (datetime.date(2016, 2, 1), False),
        (datetime.date(2019, 9, 1), False), (None, True), (None, True), (None, False), (None, False)]


def test_missing_tokens_become_null_in_text(spark):
    df = spark.createDataFrame([("n/a",), ("None",), ("none",), (" 36 months",)], "v string")
    assert [r[0] for r in df.select(parsing.blank_to_null(F.col("v"))).collect()] == [
        None, None, "none", " 36 months"]
