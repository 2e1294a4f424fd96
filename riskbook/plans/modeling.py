"""Model jobs: label, split, fit, evaluate, save, and score the loan book.

The default model of a loan file is fitted once (by the training job or on first
use); later jobs, and other sessions with the same shared folder, load it from
where it was saved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import metrics, modeling, score_reports
from riskbook.plans.loading import book_workspace, loan_book
from riskbook.plans.oracle_sql import with_fact_loans
from riskbook.sources import tables
from riskbook.workspace import Workspace, stored

LABEL = modeling.LABEL
SCORES_TABLE = "loan_risk_scores"
SAVED_MODEL = "saved_model"  # one row: where the newest fitted pipeline lies


@dataclass
class TrainedModel:
    model: PipelineModel
    path: str
    split: DataFrame
    metrics: DataFrame


def _split(fact: DataFrame, ws: Workspace) -> DataFrame:
    """Training rows with their split, written once (the split collects quotas)."""
    return ws.replace(modeling.stratified_split(modeling.training_set(fact)), "training_split")


def evaluation(model: PipelineModel, split: DataFrame) -> DataFrame:
    """(metric, value): split sizes, test AUC and the classification report."""
    test = modeling.predict(model, split.where(F.col("split") == "test"))
    prediction = (F.col("probability") > 0.5).cast("int").alias("prediction")
    test = stored(test.select(LABEL, "probability", prediction))
    sizes = split.groupBy().agg(
        F.count_if(F.col("split") == "train").cast("double").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("double").alias("test_rows"),
    )
    auc = metrics.roc_auc(test, LABEL, "probability").select(F.col("auc").alias("test_auc"))
    report = stored(metrics.classification_report(test, LABEL, "prediction"))
    by_row = {
        "accuracy": ("precision", "accuracy"),
        "class_1": [("precision", "precision_1"), ("recall", "recall_1"), ("f1", "f1_1")],
        "class_0": [("precision", "precision_0"), ("recall", "recall_0"), ("f1", "f1_0")],
    }
    parts = [
        sizes.select(F.lit("train_rows").alias("metric"), F.col("train_rows").alias("value")),
        sizes.select(F.lit("test_rows").alias("metric"), F.col("test_rows").alias("value")),
        auc.select(F.lit("test_auc").alias("metric"), F.col("test_auc").alias("value")),
        report.where(F.col("row") == "accuracy").select(
            F.lit("accuracy").alias("metric"), F.col("precision").alias("value")
        ),
    ]
    for row_name in ("class_1", "class_0"):
        for column, metric in by_row[row_name]:
            parts.append(
                report.where(F.col("row") == row_name).select(
                    F.lit(metric).alias("metric"), F.col(column).alias("value")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_and_evaluate(
    fact: DataFrame, ws: Workspace, settings: modeling.ForestSettings | None = None
) -> TrainedModel:
    """Labels, splits, fits on the train part, saves the pipeline, evaluates."""
    split = _split(fact, ws)
    model = modeling.fit_default_model(split.where(F.col("split") == "train"), settings)
    path = ws.new_path("default_model")
    model.write().overwrite().save(path)
    report = ws.replace(evaluation(model, split), "model_metrics")
    ws.replace(split.sparkSession.createDataFrame([(path,)], "path string"), SAVED_MODEL)
    return TrainedModel(model, path, split, report)


_MODELS: dict[tuple, TrainedModel] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    return (id(spark), tables.table_version(spark, data_dir, tables.LOAN_RECORDS))


def trained_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    """The default model for `data_dir`: the saved one, or fitted on first use."""
    key = _key(spark, data_dir)
    if key not in _MODELS:
        ws = book_workspace(spark, data_dir, "default_model")
        if ws.exists(SAVED_MODEL):
            path = ws.read(SAVED_MODEL).first()["path"]
            _MODELS[key] = TrainedModel(load_model(path), path, ws.read("training_split"), ws.read("model_metrics"))
        else:
            _MODELS[key] = train_and_evaluate(loan_book(spark, data_dir), ws)
    return _MODELS[key]


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.training_set(loan_book(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "split")
    return _split(loan_book(spark, data_dir), ws).select("id", LABEL, "split")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.encode_features(modeling.training_set(loan_book(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "split")
    split = _split(loan_book(spark, data_dir), ws)
    return modeling.class_weights(split.where(F.col("split") == "train"))


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits, evaluates and saves the default model; returns its metrics."""
    ws = book_workspace(spark, data_dir, "default_model")
    trained = train_and_evaluate(loan_book(spark, data_dir), ws)
    _MODELS[_key(spark, data_dir)] = trained
    return trained.metrics


def predict_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = trained_model(spark, data_dir)
    test = trained.split.where(F.col("split") == "test")
    return modeling.predict(trained.model, test).select(
        "id", LABEL, "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the fitted model and of a saved-and-reloaded copy."""
    trained = trained_model(spark, data_dir)
    ws = Workspace.create(spark, "model_copy")
    path = ws.new_path("default_model")
    trained.model.write().overwrite().save(path)
    reloaded = load_model(path)
    rows = modeling.training_set(loan_book(spark, data_dir))
    first = modeling.predict(trained.model, rows, "probability")
    both = modeling.predict(reloaded, first, "probability_reloaded")
    return both.select("id", "probability", "probability_reloaded")


def score_book(fact: DataFrame, model: PipelineModel) -> DataFrame:
    """Every loan with all seven features, scored by the batch rule."""
    complete = fact.dropna(subset=list(modeling.FEATURES)).select("id", *modeling.FEATURES)
    scored = modeling.predict(model, complete, "default_probability")
    return score_reports.with_scores(scored, "default_probability", closed="right")


def score_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the book with the saved model and replaces loan_risk_scores."""
    model = load_model(trained_model(spark, data_dir).path)
    ws = book_workspace(spark, data_dir, "scoring")
    return ws.replace(score_book(loan_book(spark, data_dir), model), SCORES_TABLE)


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the last scoring of the book wrote; scores it if none has run yet."""
    ws = book_workspace(spark, data_dir, "scoring")
    return ws.read(SCORES_TABLE) if ws.exists(SCORES_TABLE) else score_loan_book(spark, data_dir)


TRAINING_SET_SQL = with_fact_loans("""
SELECT id, loan_amnt, int_rate, installment, annual_inc, grade, home_ownership, term,
       CAST(coalesce(loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)',
                                     'Late (16-30 days)'), false) AS INTEGER) AS default_flag
FROM fact_loans
WHERE loan_amnt IS NOT NULL AND int_rate IS NOT NULL AND installment IS NOT NULL
  AND annual_inc IS NOT NULL AND grade IS NOT NULL AND home_ownership IS NOT NULL
  AND term IS NOT NULL""")

STRATIFIED_SPLIT_SQL = with_fact_loans("""
SELECT id, default_flag, CASE WHEN r < quota THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quotas USING (default_flag)""",
    "ts AS (SELECT id, CAST(coalesce(loan_status IN ('Charged Off', 'Default', "
    "'Late (31-120 days)', 'Late (16-30 days)'), false) AS INTEGER) AS default_flag FROM fact_loans "
    "WHERE loan_amnt IS NOT NULL AND int_rate IS NOT NULL AND installment IS NOT NULL "
    "AND annual_inc IS NOT NULL AND grade IS NOT NULL AND home_ownership IS NOT NULL "
    "AND term IS NOT NULL)",
    "counts AS (SELECT default_flag, COUNT(*) AS n FROM ts GROUP BY default_flag)",
    "tot AS (SELECT SUM(n) AS n_all, CAST(ceil(0.2 * SUM(n)) AS BIGINT) AS t FROM counts)",
    "base AS (SELECT c.default_flag, (tot.t * c.n) // tot.n_all AS q, (tot.t * c.n) % tot.n_all AS rem "
    "FROM counts c, tot)",
    "quotas AS (SELECT default_flag, q + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, default_flag DESC) "
    "<= (SELECT t FROM tot) - (SELECT SUM(q) FROM base) THEN 1 ELSE 0 END AS quota FROM base)",
    "ranked AS (SELECT id, default_flag, ROW_NUMBER() OVER (PARTITION BY default_flag ORDER BY "
    "('0x' || substr(md5('42:' || id), 1, 15))::BIGINT, id) - 1 AS r FROM ts)",
)

CLASS_WEIGHTS_SQL = STRATIFIED_SPLIT_SQL.replace(
    "SELECT id, default_flag, CASE WHEN r < quota THEN 'test' ELSE 'train' END AS split\n"
    "FROM ranked JOIN quotas USING (default_flag)",
    "SELECT default_flag, COUNT(*) AS train_count,\n"
    "       (SELECT COUNT(*) FROM ranked JOIN quotas USING (default_flag) WHERE r >= quota)"
    " / (2.0 * COUNT(*)) AS weight\n"
    "FROM ranked JOIN quotas USING (default_flag) WHERE r >= quota\n"
    "GROUP BY default_flag ORDER BY default_flag",
)


def _categories_sql(column: str) -> str:
    return (
        f"(SELECT list(v ORDER BY encode(v)) FROM (SELECT DISTINCT {column} AS v FROM ts)) AS {column}_cats"
    )


ENCODE_FEATURES_SQL = with_fact_loans(
    """
SELECT id,
       list_transform(grade_cats, lambda c: CASE WHEN c = grade THEN 1.0 ELSE 0.0 END)
       || list_transform(home_ownership_cats, lambda c: CASE WHEN c = home_ownership THEN 1.0 ELSE 0.0 END)
       || list_transform(term_cats, lambda c: CASE WHEN c = term THEN 1.0 ELSE 0.0 END)
       || [loan_amnt, int_rate, installment, annual_inc] AS features
FROM ts, cats""",
    "ts AS (SELECT * FROM fact_loans WHERE loan_amnt IS NOT NULL AND int_rate IS NOT NULL "
    "AND installment IS NOT NULL AND annual_inc IS NOT NULL AND grade IS NOT NULL "
    "AND home_ownership IS NOT NULL AND term IS NOT NULL)",
    "cats AS (SELECT " + ", ".join(_categories_sql(c) for c in ("grade", "home_ownership", "term")) + ")",
)
