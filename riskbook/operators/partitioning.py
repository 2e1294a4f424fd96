"""Where rows go: spreading small inputs over the cores, and broadcasts of a checked size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables of a few columns up to this many rows are broadcast to a join; larger
# ones (free-text values at scale) take a shuffled join.
BROADCAST_ROWS = 1_000_000


def spread(df: DataFrame) -> DataFrame:
    """`df` over at least the default parallelism (small inputs arrive in few files).

    Inputs that already have that many partitions are left as they are, so
    large inputs are not shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def spread_evenly(df: DataFrame, rows_per_task: int) -> DataFrame:
    """`df` in even partitions of at most about `rows_per_task` rows.

    For steps that keep much more memory per row than the stored files show.
    """
    n_rows = df.count()
    if n_rows <= rows_per_task:
        return spread(df)
    return df.repartition(max(math.ceil(n_rows / rows_per_task), df.sparkSession.sparkContext.defaultParallelism))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """`df`, marked for broadcast if a count finds at most BROADCAST_ROWS rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
