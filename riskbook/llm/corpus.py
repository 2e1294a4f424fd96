"""Tables of the corpus and how jobs keep intermediate tables.

Intermediate tables are written once under the cluster's shared checkpoint
folder and read back, so a lost executor costs no recomputation of the steps
before them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskbook.sources.tables import read_table
from riskbook.workspace import checkpoint_root


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a new table in the shared folder."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/riskbook/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
