"""Header CSV files with full quoting rules, written and read by Spark.

Spark's CSV defaults trim values on write and split quoted line breaks on
read; both change loan values (' 36 months' is a distinct category).  These
helpers fix the dialect: quotes are doubled, fields holding a delimiter,
quote or line break are quoted, nothing is trimmed, and null and empty text
both become an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskbook.sources.paths import path_exists
from riskbook.sources.stored_order import first_lines

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes header CSV files to `path`, which must not exist yet."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True) -> DataFrame:
    """Reads header CSV files with `schema`; headers must match it by name and order.

    multiLine keeps a quoted value with line breaks in one row, at the cost of
    reading each file in one task; turn it off for files known to have none.
    """
    options = dict(READ_OPTIONS, multiLine=str(multi_line).lower())
    return spark.read.options(**options).schema(schema).csv(path)


def csv_scan(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = True) -> DataFrame:
    """Reads header CSV files at `path`, every column as text unless `infer`.

    A path that does not exist fails before any job runs.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    options = dict(READ_OPTIONS, multiLine=str(multi_line).lower(), inferSchema=str(infer).lower())
    options.pop("enforceSchema")
    return spark.read.options(**options).csv(path)


def csv_scan_head(spark: SparkSession, path: str, n: int, infer: bool = False) -> DataFrame:
    """The first n rows of the header CSV files at `path`, in stored order."""
    return first_lines(csv_scan(spark, path, infer), n)
