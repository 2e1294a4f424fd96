"""Bucketed numbering against brute force, with many buckets forced."""

import random

from pyspark.sql import functions as F

from riskbook.operators import keys


def test_running_total_many_buckets(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 500), rng.randint(1, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, s long, w long")
    got = keys.running_total(df, F.col("s"), ["s", "k"], "w", "before", rows_per_bucket=100)
    got = {r.k: r.before for r in got.collect()}
    acc, want = 0, {}
    for k, s, w in sorted(rows, key=lambda r: (r[1], r[0])):
        want[k] = acc
        acc += w
    assert got == want


def test_dense_ids_with_copies_and_a_hot_key(spark):
    rng = random.Random(5)
    # A third of the rows are copies of one line.
    rows = [(7, "hot")] * 1000 + [(rng.randint(0, 10_000), f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "src long, v string")
    got = keys.dense_row_ids(df, "src", "id", rows_per_bucket=50).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(got, key=lambda r: r.id)
    assert [r.src for r in by_id] == sorted(r[0] for r in rows)
    hot = sorted(r.id for r in got if r.v == "hot")
    assert hot == list(range(hot[0], hot[0] + 1000))


def test_surrogate_keys_follow_byte_order(spark):
    # Made-up values with shared prefixes, case and non-ASCII text.
    values = ["RENT", "rent", "Mortgage ", "MORTGAGE", "OWN", "ÖWN", "OWNER", "OWN\t", "a" * 20, "a" * 19 + "b"]
    df = spark.createDataFrame([(v,) for v in values * 3] + [(None,)], "home_ownership string")
    got = keys.surrogate_keys(df, "home_ownership", "id", rows_per_bucket=2).collect()
    want = sorted(set(values), key=lambda v: v.encode("utf-8"))
    assert [r.home_ownership for r in sorted(got, key=lambda r: r.id)] == want
    assert sorted(r.id for r in got) == list(range(1, len(want) + 1))
