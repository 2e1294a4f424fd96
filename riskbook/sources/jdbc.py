"""Copying a table to an external relational database and reading it back.

The write replaces the external table; the read splits it into ranges of a
numeric key so every executor reads one range in parallel.  Both need the
database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_external_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replaces `table` with the rows of `df` (column names and types kept)."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties)


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str,
    bounds: tuple[int, int],
    partitions: int,
) -> DataFrame:
    """Reads `table` split into `partitions` ranges of `key` between `bounds`."""
    low, high = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=low, upperBound=high, numPartitions=partitions,
        properties=properties,
    )


def copy_and_read_back(df: DataFrame, url: str, table: str, properties: dict[str, str], key: str = "id",
                       rows_per_partition: int = 1_000_000) -> DataFrame:
    """Replaces the external table with `df`, then reads it back in key ranges."""
    stats = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    replace_external_table(df, url, table, properties)
    if stats["n"] == 0:
        return df.sparkSession.read.jdbc(url, table, properties=properties)
    partitions = max(1, -(-stats["n"] // rows_per_partition))
    return read_in_ranges(df.sparkSession, url, table, properties, key, (stats["lo"], stats["hi"]), partitions)
