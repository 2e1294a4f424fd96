"""Shards of equal row counts that keep linked documents together.

Documents with equal texts are linked.  All documents start spread over the shards;
then, round after round, the members of a group move to the shard where most of their
neighbours are, as far as its quota allows (balanced label propagation).  Every link
inside a shard is one edge less that is cut.

Members of a group are alike, so the rounds move counts per (group, shard), not
rows: a group is at most one row for each shard, however many documents it has.
Admission needs only sums per shard.

The rounds leave some groups between full shards.  So at the end the groups stand in
line, each whole and as near to its fullest shard as the ones before it allow, and
documents without a link fill the gaps.  The line is cut into equal shards: a cut parts
one group at most, whatever the groups' sizes, and counts differ by at most one.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.corpus import documents, written
from riskbook.operators.keys import running_total

SHARDS = 24
# Rows that one task numbers at a time.
BUCKET_ROWS = 50_000
# The rounds end when fewer of the linked documents than this share move in one.
SETTLED = 0.001


def _share(*columns: str | Column) -> Column:
    """A number in [0, 1) drawn by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(1 << 30)


def _round(cells: DataFrame, quotas: list[int], seed: int) -> DataFrame:
    """Moves counts towards each group's fullest shard that still has room."""
    rank = F.struct("n", F.xxhash64("group", "shard"))
    # A shard is taken by the groups that are fullest there; others are about to leave it.
    settled = rank == F.max(rank).over(Window.partitionBy("group"))  # a group has a row per shard at most
    load = (cells.withColumn("settled", settled).groupBy("shard")
            .agg(F.sum(F.when(F.col("settled"), F.col("n")).otherwise(0)).alias("load")))  # one row per shard
    cells = cells.join(F.broadcast(load), "shard").withColumn("room", F.greatest(F.get(F.array(*map(F.lit, quotas)), F.col("shard")) - F.col("load"), F.lit(0)).cast("double"))
    best = (cells.groupBy("group").agg(F.max(F.when(F.col("room") >= 1, F.struct(rank.alias("rank"), "shard", "room"))).alias("best"))
            .select("group", "best.*").select("group", "rank", F.col("shard").alias("target"), F.col("room").alias("target_room")))
    wishes = cells.join(best, "group", "left").withColumn("wish", F.coalesce(rank < F.col("rank"), F.lit(False)))
    wishes = written(wishes.select("group", "shard", "n", "target", "target_room", "wish"), "wishes")
    demand = wishes.where("wish").groupBy("target").agg(F.sum("n").alias("demand"))  # one row per shard
    admitted = F.least(F.lit(1.0), F.col("target_room") / F.col("demand"))
    # A group is let in whole or not at all, unless it is large for a shard: then its
    # smallest counts come first, up to its part of the room.
    own = Window.partitionBy("group", "wish")
    wished, before = F.sum("n").over(own), F.sum("n").over(own.orderBy("n", "shard")) - F.col("n")
    allowed = F.when(wished >= max(quotas) / 100, F.floor(wished * admitted)).when(_share("group", F.lit(seed)) < admitted, wished).otherwise(0)
    moved = F.greatest(F.lit(0), F.least(F.col("n"), allowed - before))
    moves = wishes.join(F.broadcast(demand), "target", "left").withColumn("moved", F.when(F.col("wish"), moved).otherwise(0).cast("long"))
    parts = F.array(F.struct("shard", (F.col("n") - F.col("moved")).alias("n"), F.lit(0).cast("long").alias("moved")), F.struct(F.col("target").alias("shard"), F.col("moved").alias("n"), "moved"))
    return (moves.select("group", F.explode(parts).alias("part")).select("group", "part.*").where("n > 0")
            .groupBy("group", "shard").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved")))


def numbered(rows: DataFrame, by: str, key: str, n_rows: int) -> DataFrame:
    """Adds `number`, gapless from 0 within each value of `by`.

    Rows are numbered in hash buckets of bounded size; the buckets' counts give
    where each bucket begins.
    """
    n_buckets = max(1, -(-n_rows // BUCKET_ROWS))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(n_buckets)))
    sizes = rows.groupBy(by, "bucket").agg(F.count("*").alias("size"))
    begins = sizes.select(by, "bucket", (F.sum("size").over(Window.partitionBy(by).orderBy("bucket")) - F.col("size")).alias("begin"))
    place = F.row_number().over(Window.partitionBy(by, "bucket").orderBy(key)) - 1
    return (rows.withColumn("place", place).join(begins, [by, "bucket"])
            .withColumn("number", F.col("begin") + F.col("place")).drop("bucket", "place", "begin"))


def _settled_groups(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """group, n, shard (where most of it ended) and before (rows of the groups before
    it in the order of shards) for every group of two documents and more."""
    cells = (rows.withColumn("shard", F.floor(_share("key") * len(quotas)).cast("int")).groupBy("group", "shard").agg(F.count("*").alias("n"))
             .withColumn("members", F.sum("n").over(Window.partitionBy("group"))).where("members > 1").drop("members"))
    cells = written(cells, "shard-cells")
    for k in count():
        cells = written(_round(cells, quotas, k), "shard-cells")
        sums = cells.agg(F.sum("moved").alias("moved"), F.sum("n").alias("n")).first()
        if not sums["moved"] or sums["moved"] < SETTLED * sums["n"]:
            break
    groups = cells.groupBy("group").agg(F.sum("n").alias("n"), F.max(F.struct("n", "shard"))["shard"].alias("shard"))
    groups = written(groups.withColumn("line", F.col("shard") + _share("group")), "shard-groups")
    return running_total(groups, F.col("line"), ["line", "group"], "n", "before").select("group", "n", "shard", "before")


def _places_in_line(loads: list[int], quotas: list[int]) -> list[int]:
    """Where each shard's groups begin in the line: at the shard's own begin, but after
    the groups before them and early enough for all that follow."""
    begins, end, left = [], 0, sum(loads)
    for load, own in zip(loads, accumulate(quotas, initial=0)):
        begins.append(min(max(own, end), sum(quotas) - left))
        end = begins[-1] + load
        left -= load
    return begins


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard per row of `docs`.

    Row counts of shards differ by at most one.  Null texts count as empty; they
    are equal texts like any others.  grown_shard is null: this law has no
    promise about a further shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                               F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("key")), "shard-rows")
    n_rows = rows.count()
    even, extra = divmod(n_rows, shards)
    quotas = [even + (shard < extra) for shard in range(shards)]
    groups = written(_settled_groups(rows, quotas), "shard-groups")

    linked = numbered(rows.join(groups, "group"), "group", "key", n_rows)
    load = {r["shard"]: r["n"] for r in groups.groupBy("shard").agg(F.sum("n").alias("n")).collect()}  # one row per shard
    loads = [load.get(shard, 0) for shard in range(shards)]
    begins = _places_in_line(loads, quotas)
    shift = F.array(*[F.lit(begin - before).cast("long") for begin, before in zip(begins, accumulate(loads, initial=0))])
    columns = ["doc_id", "size", "text_crc32"]
    in_line = linked.select(*columns, (F.col("before") + F.col("number") + F.get(shift, "shard")).alias("place"))

    single = numbered(rows.join(groups, "group", "left_anti").withColumn("all", F.lit(0)), "all", "key", n_rows)
    # A free document comes after all groups whose place begins at or before its own.
    passed = [(begin - before, n) for begin, before, n in zip(begins, accumulate(loads, initial=0), loads)]
    skipped = sum((F.when(F.col("number") >= free, n).otherwise(0) for free, n in passed), F.lit(0).cast("long"))
    placed = in_line.union(single.select(*columns, (F.col("number") + skipped).alias("place")))

    wide = extra * (even + 1)  # places in the shards that have one row more
    shard = F.when(F.col("place") < wide, F.floor(F.col("place") / (even + 1))).otherwise(extra + F.floor((F.col("place") - wide) / max(even, 1)))
    first = F.col("shard") * even + F.least("shard", F.lit(extra))
    return placed.withColumn("shard", shard.cast("int")).select(
        *columns, F.lit("rows").alias("law"), "shard", (F.col("place") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the corpus."""
    return shard_documents(documents(spark, data_dir))
