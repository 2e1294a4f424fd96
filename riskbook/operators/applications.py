"""Scoring requests: validate JSON bodies, then score valid applications.

Fields are parsed into Spark's VARIANT type, which keeps each JSON token's
type, so "a number or a string holding a number" and "must be a JSON string"
are decided exactly, in the JVM, with no per-row Python.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.domain import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskbook.functions.parsing import is_decimal_text
from riskbook.functions.risk import risk_score, risk_segment
from riskbook.functions.rounding import round_half_even
from riskbook.operators.modeling import predict

APPLICATION_FIELDS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# Every field keeps its JSON token; of a repeated key the last value counts.
_BODY_SCHEMA = ", ".join([*(f"`{f}` variant" for f in APPLICATION_FIELDS), "`_malformed` string"])
_STRICT_JSON = {"columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false"}


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def _one_object(body: Column) -> Column:
    """Whether brackets open and close once around all of the text.

    The JSON reader stops after the first value, so what follows is checked here.
    """
    skeleton = F.regexp_replace(body, r'"(?:[^"\\]++|\\.)*+"', "")
    brackets = F.regexp_replace(skeleton, r"[^{}\[\]]", "")
    state = F.aggregate(
        F.filter(F.split(brackets, ""), lambda x: x != ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed")),
        lambda s, x: F.struct(
            (s["depth"] + F.when(x.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (s["closed"] + F.when((s["depth"] == 1) & x.isin("}", "]"), 1).otherwise(0)).alias("closed"),
        ),
    )
    once = (brackets == "{}") | ((state["depth"] == 0) & (state["closed"] == 1))
    return skeleton.rlike(r"(?s)\A\s*\{.*\}\s*\z") & once


def _field_checks(body: Column) -> tuple[Column, dict[str, tuple[Column, Column, Column]]]:
    """Whether the body is a JSON object, and per field (absent or null, bad, value)."""
    doc = F.from_json(body, _BODY_SCHEMA, _STRICT_JSON)
    checks = {}
    for f in APPLICATION_FIELDS:
        node = doc[f]
        kind = F.schema_of_variant(node)
        text = F.try_variant_get(node, "$", "string")
        if f in NUMERIC_FEATURES:
            as_number = F.when(
                kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL"),
                _finite(F.try_variant_get(node, "$", "double")),
            )
            as_text = F.when(
                (kind == "STRING") & is_decimal_text(text),
                _finite(F.trim(text, F.lit(" \t\n\r\f\u000b")).cast("double")),
            )
            value = F.coalesce(as_number, as_text)
        else:
            value = F.when(kind == "STRING", text)
        checks[f] = (node.isNull() | F.is_variant_null(node), value.isNull(), value)
    is_object = F.coalesce(doc.isNotNull() & doc["_malformed"].isNull() & _one_object(body), F.lit(False))
    return is_object, checks


def validate_applications(requests: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per distinct request_id: valid, first reason, parsed fields.

    With deduplicate=False the caller has already removed stored copies.
    """
    is_object, checks = _field_checks(F.col("body"))
    reason = F.when(~is_object, F.lit("bad_json"))
    for f, (absent, bad, _) in checks.items():
        reason = reason.when(absent, F.lit(f"missing_{f}")).when(bad, F.lit(f"bad_{f}"))
    distinct = requests.dropDuplicates(["request_id"]) if deduplicate else requests
    checked = distinct.select(
        "request_id", reason.alias("reason"), *[checks[f][2].alias(f) for f in APPLICATION_FIELDS]
    )
    valid = F.col("reason").isNull()
    return checked.select(
        "request_id",
        valid.alias("valid"),
        "reason",
        *[F.when(valid, F.col(f)).alias(f) for f in APPLICATION_FIELDS],
    )


def score_applications(valid: DataFrame, model: PipelineModel) -> DataFrame:
    """Probability (4 dp), score (2 dp) and online segment of each valid request."""
    scored = predict(model, valid.select("request_id", *APPLICATION_FIELDS), "q")
    return scored.select(
        "request_id",
        round_half_even(F.col("q"), 4).alias("default_probability"),
        risk_score(F.col("q")).alias("risk_score"),
    ).withColumn("risk_segment", risk_segment(F.col("risk_score"), closed="left"))
