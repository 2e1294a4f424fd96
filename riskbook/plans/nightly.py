"""The nightly refresh: every batch job of the loan book, in order, logged.

Steps: the scheduled load, the change extracts, the warehouse rebuild, model
training, book scoring and the data-quality checks.  Each step appends one
record to the run log (SUCCESS with its counts, or FAILED with the error);
a failed step stops the steps that depend on it.  The quality step writes its
report first and then fails when any check failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import marts, quality
from riskbook.operators.run_log import RunLog
from riskbook.plans import book, modeling, warehouse
from riskbook.plans.loading import scheduled_load
from riskbook.sources import tables
from riskbook.workspace import Workspace


class NightlyRefresh:
    def __init__(self, spark: SparkSession, data_dir: str, ws: Workspace, log: RunLog):
        self.spark, self.data_dir, self.ws, self.log = spark, data_dir, ws, log
        self.logged_ids: list[int] = []
        self.fact: DataFrame | None = None

    def _step(self, name: str, job: Callable[[], str]) -> bool:
        try:
            message, status = job(), "SUCCESS"
        except Exception as error:  # every failure is recorded in the run log
            message, status = f"{type(error).__name__}: {error}", "FAILED"
        self.logged_ids.append(self.log.record(name, status, message).first()["id"])
        return status == "SUCCESS"

    def load(self) -> str:
        report = scheduled_load(self.spark, tables.loan_records(self.spark, self.data_dir), self.ws)
        self.fact = report.fact
        return "; ".join(f"{stage}: {rows} rows, {cols} columns" for stage, rows, cols in report.shapes)

    def updates(self) -> str:
        current = self.ws.replace(book.current_loans(self.spark, self.data_dir), "current_loans")
        mart = self.ws.replace(marts.risk_by_grade(book.typed_current_book(current)), "current_risk_by_grade")
        return f"current loans: {current.count()}; grades: {mart.count()}"

    def build_warehouse(self) -> str:
        built = warehouse.build_warehouse(self.fact, self.ws).collect()
        return "; ".join(f"{r.table_name}: {r.row_count}" for r in built)

    def train(self) -> str:
        trained = modeling.train_and_evaluate(self.fact, self.ws)
        self.model_path = trained.path
        return "; ".join(f"{r.metric}={r.value:.4f}" for r in trained.metrics.collect())

    def score(self) -> str:
        model = modeling.load_model(self.model_path)
        scores = self.ws.replace(modeling.score_book(self.fact, model), modeling.SCORES_TABLE)
        return f"scored loans: {scores.count()}"

    def check(self) -> str:
        report = self.ws.replace(quality.data_quality_report(self.fact, self.ws.read_or_empty(modeling.SCORES_TABLE, "id long")), "data_quality_report")
        quality.raise_on_failed_checks(report)
        return "; ".join(f"{r.check}={r.observed}" for r in report.collect())

    def run(self) -> DataFrame:
        if self._step("daily_loan_load", self.load):
            self._step("loan_updates", self.updates)
            self._step("warehouse_build", self.build_warehouse)
            if self._step("model_training", self.train):
                self._step("loan_scoring", self.score)
            self._step("quality_checks", self.check)
        return self.records()

    def records(self) -> DataFrame:
        return self.log.ensure().where(F.col("id").isin(self.logged_ids)).orderBy("id")

    def run_or_fail(self) -> DataFrame:
        """As run(), but raises once every step is logged if any of them failed."""
        failed = [r["pipeline_name"] for r in self.run().where("status = 'FAILED'").collect()]
        if failed:
            raise RuntimeError(f"nightly steps failed: {', '.join(failed)}")
        return self.records()


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the nightly chain; returns the run-log records it appended."""
    ws = Workspace.shared(spark, "nightly", data_dir)
    log = RunLog(ws)
    log.ensure(tables.run_logs(spark, data_dir))
    return NightlyRefresh(spark, data_dir, ws, log).run()
