"""The default model: training rows, exact stratified split, features, forest.

The encoder and the random forest are one MLlib ``Pipeline`` fitted on the
training part only, so scoring a batch or a stream is one ``transform``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskbook.functions.risk import default_flag
from riskbook.operators.keys import running_total
from riskbook.operators.partitioning import spread_evenly

LABEL = "default_flag"
TEST_FRACTION = 0.2
SEED = 42
TREES = 100
# The forest is depth-limited: deeper trees cost more and do not score better
# on held-out loans (test AUC is flat from depth 6 to 10).
MAX_DEPTH = 6
HASH_BITS = 60
# The forest keeps a count per tree with every row, some 700 bytes in all, and
# reads them again for each level of the trees.
ROWS_PER_FIT_TASK = 250_000


def training_set(fact: DataFrame) -> DataFrame:
    """Labelled rows (status may be null) having all seven features."""
    return fact.dropna(subset=list(FEATURES)).select(
        "id", *FEATURES, default_flag("loan_status").alias(LABEL)
    )


def _seeded_hash(key: str, seed: int):
    """A 60-bit number from md5('<seed>:<key>'): independent of partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


def split_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(f * n), the rest by largest remainder.

    Ties on the remainder go to the larger class label first.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    t = math.ceil(round(test_fraction * n, 9))
    quotas = {c: (t * m) // n for c, m in class_counts.items()}
    remainders = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), -c))
    for c in remainders[: t - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def _by_class(label: str, values: dict):
    """A literal per class value, as a CASE over the (few) classes."""
    expr = None
    for c, v in sorted(values.items()):
        hit = F.col(label) == c
        expr = F.when(hit, F.lit(v)) if expr is None else expr.when(hit, F.lit(v))
    return expr


def stratified_split(
    rows: DataFrame, key: str = "id", label: str = LABEL, seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Adds split = 'test' | 'train' with exact per-class test quotas.

    Rows are ranked within their class by a seeded hash of the key; the rank
    comes from a bucketed running count over (class, hash), so a class that
    holds most rows is still numbered by many tasks.
    """
    per_class = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {int(r[label]): int(r["n"]) for r in per_class}
    quotas = split_quotas(counts, test_fraction)
    starts, acc = {}, 0
    for c in sorted(counts):
        starts[c] = acc
        acc += counts[c]
    hashed = rows.withColumn("_h", _seeded_hash(key, seed)).withColumn("_one", F.lit(1).cast("long"))
    order_key = F.col(label).cast("long") * F.lit(1 << HASH_BITS) + F.col("_h")
    ranked = running_total(hashed, order_key, [label, "_h", key], "_one", "_before", n_rows=acc)
    start, quota = _by_class(label, starts), _by_class(label, quotas)
    is_test = (F.col("_before") - start) < quota
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h", "_one", "_before")


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: train count and balanced weight m / (2 * m_c)."""
    total = train.select(F.count(F.lit(1))).scalar()
    return (
        train.groupBy(label)
        .agg(F.count(F.lit(1)).alias("train_count"))
        .withColumn("weight", total.cast("double") / (F.col("train_count") * 2.0))
        .orderBy(label)
    )


def with_class_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Adds each row's balanced weight (class counts are collected: one per class)."""
    rows = train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    m = sum(r["n"] for r in rows)
    weights = {r[label]: m / (2.0 * r["n"]) for r in rows}
    return train.withColumn(out, _by_class(label, weights) if weights else F.lit(1.0))


def encoder_stages() -> list:
    """Index each category in sorted order (unseen values get their own index),
    one-hot encode without the unseen slot, then append the raw numbers."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc",
                      handleInvalid="keep")
        for c in CATEGORICAL_FEATURES
    ]
    # The indexer's extra "unseen" index is the last category, which the
    # encoder drops: k slots per block, and an unseen value is all zeros.
    one_hot = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES] + list(NUMERIC_FEATURES),
        outputCol="features",
    )
    return [*indexers, one_hot, assembler]


def fit_encoder(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=encoder_stages()).fit(rows)


def encode_features(rows: DataFrame, encoder: PipelineModel | None = None) -> DataFrame:
    """(id, features array<double>): one-hot blocks, then the four numbers."""
    encoder = encoder or fit_encoder(rows)
    return encoder.transform(rows).select("id", vector_to_array("features").alias("features"))


@dataclass
class ForestSettings:
    trees: int = TREES
    max_depth: int = MAX_DEPTH
    seed: int = SEED


def fit_default_model(train: DataFrame, settings: ForestSettings | None = None) -> PipelineModel:
    """Encoder plus balanced random forest, fitted on `train` only."""
    settings = settings or ForestSettings()
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
        probabilityCol="probability_vector",
        rawPredictionCol="raw_prediction",
        predictionCol="forest_prediction",
    )
    weighted = with_class_weights(train.withColumn(LABEL, F.col(LABEL).cast("double")))
    weighted = spread_evenly(weighted, ROWS_PER_FIT_TASK)
    fitted = Pipeline(stages=[*encoder_stages(), forest]).fit(weighted)
    # A copy drops the forest's training summary, which holds the session and
    # cannot be shipped to executors with the model.
    return fitted.copy()


def predict(model: PipelineModel, rows: DataFrame, out: str = "probability") -> DataFrame:
    """Adds the probability of default (class 1) and drops model columns."""
    scored = model.transform(rows)
    extra = [c for c in scored.columns if c not in rows.columns]
    return scored.withColumn(out, vector_to_array("probability_vector")[1]).drop(*extra)
