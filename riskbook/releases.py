"""Sets of tables that appear together or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskbook.sources.paths import child_names
from riskbook.workspace import Workspace

POINTER = "current_release"


class Release:
    """Tables in one folder.  Nobody sees them until `publish`, which changes a
    single row; until then readers keep the release before, also after a failure."""

    def __init__(self, ws: Workspace, path: str, label: str = ""):
        self.ws, self.path, self.label = ws, path, label

    @classmethod
    def draft(cls, ws: Workspace, label: str = "") -> Release:
        """An empty release; `label` says what its tables were made with."""
        return cls(ws, ws.new_path("release"), label)

    @classmethod
    def current(cls, ws: Workspace) -> Release | None:
        """The release published last, if any."""
        if not ws.exists(POINTER):
            return None
        row = ws.read(POINTER).first()
        return cls(ws, row["path"], row["label"])

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.ws.spark.read.parquet(f"{self.path}/{name}")

    def tables(self) -> list[str]:
        return sorted(child_names(self.ws.spark, self.path))

    def publish(self) -> None:
        row = self.ws.spark.createDataFrame([(self.path, self.label)], "path string, label string")
        self.ws.replace(row, POINTER)
