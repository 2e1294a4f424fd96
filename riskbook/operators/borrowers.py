"""Loans of one borrower, found without a common borrower id.

Two loans are one borrower's if what they say of the borrower agrees more often than
chance explains.  Agreeing on a rare value says more than agreeing on a common one, and
the more loans there are, the more agreement it takes.  How often two loans of one
borrower agree on each trait, and how many such pairs there are, is learned from the
loans by expectation maximisation; nobody has to label pairs.

Only loans that agree on three traits are compared, each with the next one in the order
of the other traits: where loans stand between two others and agree with them as well,
these traits can't tell the borrowers apart anyway.  So comparisons grow with the
loans, however many of them share a place or a job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.domain import REPAYING_STATUSES
from riskbook.functions.parsing import blank_to_null, parse_issue_month, parse_number
from riskbook.functions.measures import exact_sum
from riskbook.operators.partitioning import broadcast_if_small
from riskbook.workspace import stored

TRAITS = ("place", "job", "employed_since", "income", "home")
BLOCKS = (
    ("place", "job", "income"),
    ("place", "job", "employed_since"),
    ("place", "employed_since", "income"),
    ("job", "employed_since", "income"),
)
MIN_PROBABILITY = 0.9


def _text(column: str) -> Column:
    return F.lower(F.regexp_replace(F.trim(blank_to_null(column)), r"\s+", " "))


def borrower_traits(loans: DataFrame) -> DataFrame:
    """id and what each raw loan line says of its borrower; null where it says nothing.

    '10+ years' in a job leaves open when it began.
    """
    years = F.when(F.col("emp_length").startswith("<"), 0).otherwise(F.regexp_extract("emp_length", r"^\s*([0-9]) year", 1).try_cast("int"))
    return loans.select(
        "id",
        F.concat_ws(" ", _text("addr_state"), _text("zip_code")).alias("place"),
        _text("emp_title").alias("job"),
        (F.year(parse_issue_month("issue_d")) - years).alias("employed_since"),
        F.round(parse_number("annual_inc")).cast("long").alias("income"),
        _text("home_ownership").alias("home"),
    ).withColumn("place", F.when(F.col("place").contains(" "), F.col("place")))


def _with_rarity(traits: DataFrame) -> DataFrame:
    """Adds <trait>_bits: how rare the loan's value is, as minus its share's logarithm."""
    known = traits.agg(*[F.count(t).alias(t) for t in TRAITS]).first()
    for t in TRAITS:
        shares = traits.where(F.col(t).isNotNull()).groupBy(t).agg((-F.log2(F.count("*") / F.lit(max(known[t], 1)))).alias(f"{t}_bits"))
        traits = traits.join(broadcast_if_small(shares), t, "left")
    return traits


def compared_pairs(traits: DataFrame) -> DataFrame:
    """id, other_id, agreement (one of 1, 0 and ? for each trait) and bits (the rarity
    of all that agrees) for every two loans that are compared."""
    found = None
    for block in BLOCKS:
        rest = [t for t in TRAITS if t not in block]
        following = F.lead(F.struct("id", *TRAITS)).over(Window.partitionBy(*block).orderBy(*rest, "id"))
        pairs = traits.dropna(subset=list(block)).withColumn("other", following).where("other IS NOT NULL")
        found = pairs if found is None else found.unionByName(pairs)
    same = {t: F.col(t) == F.col(f"other.{t}") for t in TRAITS}
    agreement = F.concat(*[F.when(same[t], "1").when(~same[t], "0").otherwise("?") for t in TRAITS])
    bits = sum((F.when(same[t], F.col(f"{t}_bits")).otherwise(0.0) for t in TRAITS), F.lit(0.0))
    return found.select(
        F.least("id", "other.id").alias("id"), F.greatest("id", "other.id").alias("other_id"),
        agreement.alias("agreement"), F.round(bits).cast("int").alias("bits"),
    ).distinct()


@dataclass
class MatchModel:
    """What is learned: the logarithm (base 2) of the odds that any two loans are one
    borrower's, and what agreeing and differing on each trait adds to it."""

    prior: float
    agree: np.ndarray
    differ: np.ndarray

    def odds(self) -> Column:
        parts = [
            F.when(F.substring("agreement", k + 1, 1) == "1", float(self.agree[k])).when(F.substring("agreement", k + 1, 1) == "0", float(self.differ[k])).otherwise(0.0)
            for k in range(len(TRAITS))
        ]
        return sum(parts, F.lit(float(self.prior)) + F.col("bits"))


def learn_matches(pairs: DataFrame, loans: int, chance: np.ndarray, rounds: int = 200) -> MatchModel:
    """Fits the model to the counts of each agreement and rarity, a few thousand at most.

    `chance` is how often two loans picked at random agree on each trait.
    """
    rows = pairs.groupBy("agreement", "bits").count().orderBy("agreement", "bits").collect()
    marks = np.array([list(r["agreement"]) for r in rows]).reshape(-1, len(TRAITS))
    same, other = marks == "1", marks == "0"
    bits, counts = np.array([r["bits"] for r in rows], float), np.array([r["count"] for r in rows], float)
    all_pairs = max(loans * (loans - 1) / 2, 1.0)
    matches, often = 0.01 * loans + 1.0, np.full(len(TRAITS), 0.9)
    for _ in range(rounds):
        model = MatchModel(np.log2(matches / all_pairs), np.log2(often), np.log2((1 - often) / (1 - np.minimum(chance, 0.99))))
        odds = model.prior + bits + same @ model.agree + other @ model.differ
        weight = counts / (1 + np.exp2(-np.clip(odds, -500, 500)))
        matches = max(weight.sum(), 1e-3)
        # One agreeing and one differing pair are added, so that no trait becomes a must.
        often = (weight @ same + 1) / (weight @ (same | other) + 2)
    return model


def linked_loans(loans: DataFrame) -> DataFrame:
    """id, other_id, probability for loans that are most likely of one borrower.

    `loans` has one raw line per loan id.  Lines that say too little are never linked.
    """
    traits = stored(_with_rarity(borrower_traits(loans)))
    pairs = stored(compared_pairs(traits))
    facts = traits.agg(F.count("*").alias("n"), *[F.avg(F.pow(F.lit(2.0), -F.col(f"{t}_bits"))).alias(t) for t in TRAITS]).first()
    model = learn_matches(pairs, facts["n"], np.array([facts[t] or 0.0 for t in TRAITS]))
    probability = 1 / (1 + F.pow(F.lit(2.0), -model.odds()))
    return pairs.select("id", "other_id", probability.alias("probability")).where(F.col("probability") >= MIN_PROBABILITY)


def borrower_ids(loans: DataFrame, links: DataFrame) -> DataFrame:
    """id, borrower_id: the smallest id among the loans that links connect."""
    both = stored(links.select("id", "other_id").union(links.select("other_id", "id")))
    labels, last = both.select("id", F.col("id").alias("borrower_id")).distinct(), None
    while True:
        # A loan takes the smallest label around it, then the label of that loan.
        near = both.join(labels.withColumnRenamed("id", "other_id"), "other_id").select("id", "borrower_id")
        least = near.union(labels).groupBy("id").agg(F.min("borrower_id").alias("borrower_id"))
        further = least.select(F.col("id").alias("borrower_id"), F.col("borrower_id").alias("further"))
        labels = stored(least.join(further, "borrower_id").select("id", F.col("further").alias("borrower_id")))
        state = labels.agg(F.sum(F.col("borrower_id").cast("decimal(38,0)"))).first()[0]
        if state == last:
            break
        last = state
    return loans.select("id").join(labels, "id", "left").select("id", F.coalesce("borrower_id", "id").alias("borrower_id"))


def borrower_totals(loans: DataFrame) -> DataFrame:
    """Per borrower: the loans, how many are still being repaid, and their amounts."""
    loans = stored(loans.select("id", "emp_title", "emp_length", "addr_state", "zip_code", "issue_d", "annual_inc", "home_ownership", "loan_amnt", "loan_status"))
    amount = parse_number("loan_amnt")
    repaying = blank_to_null("loan_status").isin(*REPAYING_STATUSES)
    return loans.join(borrower_ids(loans, linked_loans(loans)), "id").groupBy("borrower_id").agg(
        F.count("*").alias("loans"),
        F.count_if(repaying).alias("open_loans"),
        F.coalesce(exact_sum(amount), F.lit(0.0)).alias("borrowed"),
        F.coalesce(exact_sum(F.when(repaying, amount)), F.lit(0.0)).alias("open_amount"),
    )
