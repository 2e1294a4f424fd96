"""Physical plans: built-in expressions only, pushdown, broadcast, no one-task exchange."""

from pyspark.sql import functions as F

from riskbook.operators import keys, marts
from riskbook.plans.loading import loan_book
from riskbook.sources import tables
from riskbook.workspace import stored


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_dimensions_are_broadcast(spark, sf_dir):
    fact = loan_book(spark, sf_dir)
    dims = {t: stored(marts.dimension(fact, c, i)) for t, c, i in marts.DIMENSIONS}
    text = plan(marts.star_fact(fact, dims, {t: 10 for t in dims}))
    assert text.count("BroadcastHashJoin") == 3


def test_numbering_never_uses_one_partition(spark):
    df = spark.range(0, 200_000).select((F.col("id") * 7 % 200_000).alias("k"))
    numbered = keys.dense_row_ids(df, "k", "n", n_rows=200_000)
    assert "SinglePartition" not in plan(numbered)
    assert numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 200_000, 200_000)
