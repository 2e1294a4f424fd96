"""Global numbering and running totals without a single-task window.

An unpartitioned window (``Window.orderBy(...)``) sends every row to one task.
Instead the rows are cut into ordered buckets at fixed bounds taken from
approximate quantiles of a numeric sort key; each bucket's total is computed
(a result the size of the bucket count), the running offsets are joined back,
and rows are numbered inside their bucket by a partitioned window.  All passes
see the same fixed bounds, so they agree.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.workspace import stored

# Rows handled by one numbering task; the bucket count follows from it.
ROWS_PER_BUCKET = 1_000_000


def byte_order_key(c: str | Column) -> Column:
    """A long that never decreases as text increases in UTF-8 byte order.

    It is the first seven bytes read as a big-endian number, so values that
    share those bytes tie and are ordered by the full text afterwards.
    """
    c = F.col(c) if isinstance(c, str) else c
    hex_prefix = F.rpad(F.substring(F.hex(F.encode(c, "UTF-8")), 1, 14), 14, "0")
    return F.conv(hex_prefix, 16, 10).cast("long")


def _bucket_bounds(df: DataFrame, key: Column, n_rows: int | None, rows_per_bucket: int) -> list[float]:
    """Bounds that cut `df` along `key` into buckets of about `rows_per_bucket`
    rows, and into one bucket per core at least, so that the output of the
    numbering (often a table written next) is spread over them."""
    if n_rows is None:
        n_rows = df.count()
    n_buckets = max(math.ceil(n_rows / rows_per_bucket), df.sparkSession.sparkContext.defaultParallelism)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    # A quarter bucket of rank error, but no finer than 1e-5 of the rows, so
    # the sketch stays small with many buckets (sizes then vary by a few x).
    error = max(1.0 / (4 * n_buckets), 1e-5)
    found = df.select(key.cast("double").alias("key")).approxQuantile("key", probs, error) if probs else []
    return [-math.inf, *sorted({b for b in found if math.isfinite(b)}), math.inf]


def _in_buckets(df: DataFrame, key: Column, bounds: list[float]) -> DataFrame:
    """Adds `_bucket`, the number of the bucket that holds `key`."""
    if len(bounds) == 2:
        return df.withColumn("_bucket", F.lit(0))
    cut = Bucketizer(splits=bounds, inputCol="_bucket_key", outputCol="_bucket_no", handleInvalid="keep")
    keyed = cut.transform(df.withColumn("_bucket_key", key.cast("double")))
    return keyed.withColumn("_bucket", F.col("_bucket_no").cast("int")).drop("_bucket_key", "_bucket_no")


def _offsets(bucketed: DataFrame, total: Column) -> DataFrame:
    """One row per bucket: the total of all buckets before it.

    Stored, so that rows are added up once however often the numbering runs;
    the window without partitions sees one row per bucket, never the rows.
    """
    totals = bucketed.groupBy("_bucket").agg(F.coalesce(total, F.lit(0)).alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_bucket")) - F.col("_total")
    return stored(totals.select("_bucket", before.alias("_offset")))


def _running(bucketed: DataFrame, offsets: DataFrame, order_cols: list, weight: str, out: str) -> DataFrame:
    win = (
        Window.partitionBy("_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The broadcast side has one row per ROWS_PER_BUCKET rows or core.
    return (
        bucketed.withColumn("_within", F.sum(weight).over(win) - F.col(weight))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_offset")
    )


def running_total(
    df: DataFrame,
    bucket_key: Column,
    order_cols: list[str | Column],
    weight: str,
    out: str,
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds `out`: the sum of `weight` over all rows strictly before each row.

    Rows are ordered by `order_cols`; `bucket_key` is a numeric column that
    never decreases along that order (usually the first order column).
    Ties in `order_cols` are broken arbitrarily but consistently within a run.
    `df` is read several times: pass a table, or a plan that is cheap to repeat.
    """
    bucketed = _in_buckets(df, bucket_key, _bucket_bounds(df, bucket_key, n_rows, rows_per_bucket))
    return _running(bucketed, _offsets(bucketed, F.sum(weight)), order_cols, weight, out)


def dense_row_ids(
    df: DataFrame,
    order_col: str,
    name: str,
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Numbers every row 1..n in ascending `order_col` (a numeric column).

    Bounds and offsets come from `order_col` alone.  Whole rows move twice:
    equal rows are collapsed to one row with a copy count (partial aggregation
    runs map-side, so a value repeated millions of times costs one row per
    task), then numbered in their bucket and expanded with consecutive numbers.
    """
    cols = df.columns
    key = F.col(order_col)
    bucketed = _in_buckets(df, key, _bucket_bounds(df, key, n_rows, rows_per_bucket))
    collapsed = bucketed.groupBy("_bucket", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    collapsed = collapsed.withColumn("_tie", F.xxhash64(*cols))
    numbered = _running(
        collapsed, _offsets(bucketed, F.count(F.lit(1))), [order_col, "_tie"], "_copies", "_before"
    )
    ids = F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_copies")))
    return numbered.select(ids.alias(name), *cols)


def surrogate_keys(
    df: DataFrame, column: str, id_name: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Distinct non-null values of `column`, numbered 1.. in UTF-8 byte order."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    values = stored(values.withColumn("_one", F.lit(1).cast("long")))
    numbered = running_total(
        values, byte_order_key(column), [column], "_one", "_before", rows_per_bucket=rows_per_bucket
    )
    return numbered.select((F.col("_before") + 1).alias(id_name), column)
