"""Connected components of a graph held as a table of links.

Large-star and small-star steps take turns: each node hands its neighbours its
smallest neighbour, until every component is a star around its smallest node.
Both steps are a minimum by node (aggregated before the shuffle) and a join
that Spark can split, so a node with very many links slows no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.corpus import written


def _star(links: DataFrame) -> DataFrame:
    """Every neighbour b of a, and a itself, linked to the least of a and its b's."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node of its component) for all linked nodes.

    `links` has two columns of node ids; order, repeats and self-links don't
    matter.  Nulls are dropped.  A component of n nodes takes about log n rounds.
    """
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"{a} <> {b}").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        links = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(links)
        links = written(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), "links")
        last, state = state, _state(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
