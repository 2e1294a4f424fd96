"""Where jobs keep the tables they write.

A :class:`Workspace` is a catalog database over a folder.  By default every run
gets a folder and database of its own under the checkpoint directory of the
cluster (``spark.checkpoint.dir``).  Sessions that name a common folder in
``spark.riskbook.shared.dir`` reopen each other's workspaces there, so a book
loaded or a model trained by one job serves the next.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskbook.sources.paths import child_names, delete_path

SHARED_FOLDER = "spark.riskbook.shared.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode, a private folder is
    created and registered as the checkpoint folder (the way tests run).  On a
    cluster an unset folder is an error: machine-local folders are not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="riskbook-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def stored(df: DataFrame) -> DataFrame:
    """`df` written once to the checkpoint folder, for plans that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A catalog database plus a folder for staged and written tables.

    Each write of a table goes to a new folder ``tables/<name>/v<number>``, and
    the catalog then points there.  Opening the workspace again finds the newest
    complete version of every table; older ones stay until someone clears them.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._staging: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/tables'"
        )
        for name in child_names(spark, f"{self.root}/tables"):
            self._open_newest(name)

    def _versions(self, name: str) -> list[str]:
        return sorted(child_names(self.spark, f"{self.root}/tables/{name}"))

    def _open_newest(self, name: str) -> None:
        for version in reversed(self._versions(name)):
            path = f"{self.root}/tables/{name}/{version}"
            if "_SUCCESS" in child_names(self.spark, path):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
                self.spark.catalog.createTable(f"{self.database}.{name}", path, "parquet")
                return

    @classmethod
    def create(cls, spark: SparkSession, label: str = "run", root: str | None = None) -> Workspace:
        """A fresh workspace under `root` (default: the checkpoint folder)."""
        token = uuid.uuid4().hex[:12]
        safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
        base = root.rstrip("/") if root else checkpoint_root(spark)
        return cls(spark, f"{base}/riskbook/{safe}-{token}", f"rb_{safe}_{token}")

    @classmethod
    def shared(cls, spark: SparkSession, label: str, *inputs: object) -> Workspace:
        """The workspace of `label` for these inputs, as earlier sessions left it.

        Without a common folder in the session's settings it is a fresh one.
        """
        folder = spark.conf.get(SHARED_FOLDER, None)
        if not folder:
            return cls.create(spark, label)
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]
        return cls(spark, f"{folder.rstrip('/')}/{label}-{digest}", f"rb_{label}_{digest}")

    @classmethod
    def of_inputs(cls, spark: SparkSession, label: str, inputs: tuple) -> Workspace:
        """As `shared`, and the same object for the rest of the session, so jobs
        on the same inputs find each other's tables without a common folder too."""
        key = (id(spark), label, inputs)
        if key not in _OPEN:
            _OPEN[key] = cls.shared(spark, label, inputs)
        return _OPEN[key]

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """The table, or an empty frame of `schema` when it does not exist."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Makes `df` the content of table `name`; returns the written table.

        The catalog changes only after the write, so a failed write leaves the
        old table as it was, and `df` may read that table.
        """
        number = 1 + max((int(v[1:]) for v in self._versions(name)), default=0)
        new = self.qualified(f"{name}_{uuid.uuid4().hex[:8]}")
        path = f"{self.root}/tables/{name}/v{number:08d}"
        df.write.format("parquet").option("path", path).saveAsTable(new)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {self.qualified(name)}")
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Adds the rows of `df` to table `name`, which must exist."""
        df.write.mode("append").format("parquet").saveAsTable(self.qualified(name))
        return self.read(name)

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database))

    def new_path(self, label: str) -> str:
        """A path that no earlier write used, for staging files."""
        path = f"{self.root}/{label}-{uuid.uuid4().hex[:8]}"
        self._staging.add(path)
        return path

    def discard(self, path: str) -> None:
        """Removes staging files at a path that this object gave out."""
        self._staging.remove(path)
        delete_path(self.spark, path)

    def __repr__(self) -> str:
        return f"Workspace({self.database!r}, {self.root!r})"


_OPEN: dict[tuple, Workspace] = {}
