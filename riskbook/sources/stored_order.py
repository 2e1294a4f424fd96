"""Rows in the order they are stored: files in path order, rows in file order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stored_position(raw: DataFrame) -> DataFrame:
    """Adds (_file, _split, _row): where each row sits in the stored files.

    Parquet gives the row's index in its file.  Other file sources (CSV) give
    the split's start offset and the row's place in the task reading that
    split, taken at the scan; the file splits are fixed for a session, so two
    passes see the same positions.
    """
    located = raw.select("*", F.col("_metadata.file_path").alias("_file"))
    try:
        return located.select(
            "*", F.lit(0).cast("long").alias("_split"), F.col("_metadata.row_index").alias("_row")
        )
    except AnalysisException:
        in_task = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        return located.select(
            "*", F.col("_metadata.file_block_start").alias("_split"), in_task.alias("_row")
        )


def first_lines(raw: DataFrame, n: int) -> DataFrame:
    """The first n rows in stored order: files in path order, rows in file order.

    Each file split's row count is collected (one row per split) and turned
    into a starting offset; a row is kept when offset + its position is below
    n.  Nothing is sorted and no row passes through the driver.
    """
    located = _stored_position(raw)
    sizes = sorted(
        (r["_file"], r["_split"], r["rows"], r["first"])
        for r in located.groupBy("_file", "_split")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("_row").alias("first")).collect()
    )
    offsets, acc = {}, 0
    for path, split, rows, first in sizes:
        if acc >= n:
            break
        # A task may read several files, so a file's rows start at `first` there.
        offsets[f"{path}#{split}"] = acc - first
        acc += rows
    if not offsets:
        return raw.limit(0)
    start = F.element_at(
        F.create_map(*[x for k, o in offsets.items() for x in (F.lit(k), F.lit(o).cast("long"))]),
        F.concat_ws("#", F.col("_file"), F.col("_split").cast("string")),
    )
    return located.where(start.isNotNull() & (start + F.col("_row") < n)).drop("_file", "_split", "_row")
