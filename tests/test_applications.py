"""Request validation against Python's own JSON reader, and scoring laws."""

import json
import math
import re

import pytest

from riskbook.operators import applications as ops
from riskbook.plans import applications

NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", re.ASCII)
NUMERIC = ["loan_amnt", "int_rate", "installment", "annual_inc"]
TEXT = ["grade", "home_ownership", "term"]


def expected(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    values = {}
    for f in NUMERIC + TEXT:
        v = doc.get(f)
        if v is None:
            return f"missing_{f}", None
        if f in NUMERIC:
            if isinstance(v, bool):
                return f"bad_{f}", None
            if isinstance(v, (int, float)):
                x = float(v)
            elif isinstance(v, str) and NUMBER.match(v):
                x = float(v.strip(" \t\n\r\f\v"))
            else:
                return f"bad_{f}", None
            if not math.isfinite(x):
                return f"bad_{f}", None
            values[f] = x
        else:
            if not isinstance(v, str):
                return f"bad_{f}", None
            values[f] = v
    return None, values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python_reader(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bodies = {r.request_id: r.body for r in spark.read.parquet(f"{d}/loan_applications.parquet").collect()}
    got = {r.request_id: r for r in applications.validate_applications(spark, d).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        reason, values = expected(body)
        row = got[rid]
        assert row.reason == reason, (body, row)
        assert row.valid == (reason is None)
        if values:
            assert [row[f] for f in NUMERIC + TEXT] == [values[f] for f in NUMERIC + TEXT]


def test_tricky_bodies(spark):
    # Made-up request bodies covering each rejection rule.
    bodies = [
        '{"loan_amnt": 1, "int_rate": "13.5", "installment": " 2 ", "annual_inc": 1e3,'
        ' "grade": "Z", "home_ownership": "RENT ", "term": "36 months", "client_ref": "x"}',
        '{"loan_amnt": "12k", "int_rate": 1, "installment": 1, "annual_inc": 1,'
        ' "grade": "A", "home_ownership": "RENT", "term": " 36 months"}',
        '{"loan_amnt": 1, "int_rate": "13.5%", "installment": 1, "annual_inc": 1,'
        ' "grade": "A", "home_ownership": "RENT", "term": " 36 months"}',
        '{"loan_amnt": 1, "int_rate": 1, "installment": 1, "annual_inc": 1, "grade": 5,'
        ' "home_ownership": "RENT", "term": " 36 months"}',
        '{"loan_amnt": 1, "int_rate": 1, "installment": null, "annual_inc": 1, "grade": "A",'
        ' "home_ownership": "RENT", "term": " 36 months"}',
        '{"loan_amnt": 1, "int_rate": 1',
        '',
        '[1, 2]',
        '{"loan_amnt": 1, "loan_amnt": 2, "int_rate": 1, "installment": 1, "annual_inc": 1,'
        ' "grade": "A", "home_ownership": "RENT", "term": " 36 months"}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    got = {r.request_id: r for r in ops.validate_applications(df).collect()}
    assert got[0].valid and got[0].grade == "Z" and got[0].installment == 2.0 and got[0].annual_inc == 1000.0
    assert got[0].home_ownership == "RENT "
    assert [got[i].reason for i in range(1, 8)] == [
        "bad_loan_amnt", "bad_int_rate", "bad_grade", "missing_installment", "bad_json", "bad_json", "bad_json"]
    assert got[8].valid and got[8].loan_amnt == 2.0


def test_scores_follow_online_rule(spark, sf_dir):
    scores = applications.score_applications(spark, sf_dir)
    valid = applications.validate_applications(spark, sf_dir).where("valid").count()
    assert scores.count() == valid
    assert scores.where("default_probability < 0 OR default_probability > 1").count() == 0
    bad = scores.where(
        "NOT ((risk_score < 20 AND risk_segment = 'Low Risk') OR "
        "(risk_score >= 20 AND risk_score < 50 AND risk_segment = 'Medium Risk') OR "
        "(risk_score >= 50 AND risk_segment = 'High Risk'))"
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_reference_sql(spark, data_root, folder):
    from tests.oracle import assert_matches

    d = f"{data_root}/{folder}"
    assert_matches(applications.validate_applications(spark, d), d, applications.VALIDATE_APPLICATIONS_SQL)
