"""The loan book with its past: every version of a loan line and when it held.

A version holds from its extract until the loan's next one; the line of the loan
file comes before all extracts (`valid_from` is null) and the latest line is open
(`valid_to` is null).  Order of arrival plays no part: a late row takes its place
by extract time and splits the interval it falls into.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riskbook.functions.risk import is_risky
from riskbook.functions.rounding import percentage_half_up

_EXPOSURE = "decimal(38,6)"


def _by_time() -> WindowSpec:
    return Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))


def versions(records: DataFrame, updates: DataFrame, *columns: str) -> DataFrame:
    """id, valid_from and `columns` (default: all) of the loan file and its extracts."""
    columns = columns or tuple(c for c in records.columns if c != "id")
    first = records.select("id", F.lit(None).cast("timestamp").alias("valid_from"), *columns)
    return first.unionByName(updates.select("id", F.col("extracted_at").cast("timestamp").alias("valid_from"), *columns))


def with_validity(rows: DataFrame) -> DataFrame:
    """Adds valid_to.  Copies of a row become one version; should one extract hold
    two different lines of a loan, the greater one counts, as in the current book.

    Copies are collapsed before the shuffle, so a line delivered millions of times
    costs one row per task.
    """
    line = [c for c in rows.columns if c not in ("id", "valid_from")]
    once = rows.groupBy("id", "valid_from").agg(F.max(F.struct(*line)).alias("line"))
    return once.select("id", "valid_from", F.lead("valid_from").over(_by_time()).alias("valid_to"), "line.*")


def add_versions(history: DataFrame, new: DataFrame) -> DataFrame:
    """The history with new versions in their places; known ones change nothing.

    Only loans that `new` names are put in order again; the others pass through.
    """
    ids = new.select("id").distinct()
    touched = history.join(ids, "id", "left_semi").drop("valid_to")
    return history.join(ids, "id", "left_anti").unionByName(with_validity(touched.unionByName(new)))


def as_of(history: DataFrame, moment: datetime.datetime | None = None) -> DataFrame:
    """The book as it stood right after the extract at `moment` (default: now)."""
    if moment is None:
        return history.where("valid_to IS NULL")
    at = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def utc_date(moment: str | Column) -> Column:
    """A timestamp's UTC date, whatever the session's zone."""
    day = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(datetime.date(1970, 1, 1)), day)


def month_number(moment: str | Column) -> Column:
    """Months since year 0 of a timestamp's UTC month."""
    date = utc_date(moment)
    return F.year(date) * 12 + F.month(date) - 1


def roll_rates(history: DataFrame) -> DataFrame:
    """Per month and status at its start: how many loans end it in which status.

    `history` has id, valid_from, valid_to and loan_status.  A version knows the
    first and last month start it covers, so a loan that stays as it is for years
    is one row: equal spans are counted first and spread over months afterwards.
    """
    span = history.agg(F.min(month_number("valid_from")).alias("first"), F.max(month_number("valid_from")).alias("last")).first()
    if span["first"] is None:
        return history.sparkSession.createDataFrame([], "month date, from_status string, to_status string, loan_count bigint, roll_rate double")
    months = span["last"] - span["first"] + 1  # month starts are numbered 0..months
    first = F.when(F.col("valid_from").isNull(), 0).otherwise(month_number("valid_from") - span["first"] + 1)
    last = F.when(F.col("valid_to").isNull(), months).otherwise(month_number("valid_to") - span["first"])
    seen = history.select("id", "valid_from", "loan_status", first.alias("first"), last.alias("last")).where("first <= last")
    spans = (
        seen.withColumn("then", F.lead(F.struct("loan_status")).over(_by_time()))
        .groupBy("loan_status", "then", "first", "last").agg(F.count(F.lit(1)).alias("loans"))
    )
    stays = F.when(F.col("first") < F.col("last"), F.transform(F.sequence("first", F.col("last") - 1), lambda m: F.struct(m.alias("m"), F.col("loan_status").alias("to_status"))))
    moves = F.when(F.col("last") < months, F.array(F.struct(F.col("last").alias("m"), F.col("then.loan_status").alias("to_status"))))
    none = F.array().cast("array<struct<m: int, to_status: string>>")
    steps = spans.select(F.col("loan_status").alias("from_status"), "loans", F.inline(F.concat(F.coalesce(stays, none), F.coalesce(moves, none))))
    counts = steps.groupBy("m", "from_status", "to_status").agg(F.sum("loans").alias("loan_count"))
    month = F.col("m") + span["first"]
    from_all = F.sum("loan_count").over(Window.partitionBy("m", "from_status"))
    return counts.select(
        F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "from_status", "to_status", "loan_count", (F.lit(100.0) * F.col("loan_count") / from_all).alias("roll_rate"),
    )


def book_after_each_extract(history: DataFrame) -> DataFrame:
    """Size and risk of the book after every extract, from differences alone.

    `history` has id, valid_from, loan_amnt (a number) and loan_status.  Each
    version adds what it changes against the loan's version before it; the sums per
    extract, one row each, are then added up along time.
    """
    now = F.struct(F.col("loan_amnt").try_cast(_EXPOSURE).alias("amount"), is_risky("loan_status").cast("int").alias("risky"))
    steps = history.select("id", "valid_from", now.alias("now")).withColumn("old", F.lag("now").over(_by_time()))
    new, extract = F.col("old").isNull(), F.col("valid_from").isNotNull()

    def change(value) -> Column:
        return F.sum(value("now") - F.when(new, 0).otherwise(value("old")))

    sums = steps.groupBy("valid_from").agg(
        F.count_if(new & extract).alias("new_loans"),
        F.count_if(~new).alias("changed_loans"),
        F.count_if(new).alias("loans"),
        change(lambda side: F.coalesce(F.col(f"{side}.amount"), F.lit(0).cast(_EXPOSURE))).alias("amount"),
        change(lambda side: F.col(f"{side}.amount").isNotNull().cast("int")).alias("amounts"),
        change(lambda side: F.col(f"{side}.risky")).alias("risky"),
    )
    so_far = Window.orderBy(F.asc_nulls_first("valid_from")).rowsBetween(Window.unboundedPreceding, 0)
    totals = sums.select("*", *[F.sum(c).over(so_far).alias(f"all_{c}") for c in ("loans", "amount", "amounts", "risky")])
    return totals.where("valid_from IS NOT NULL").select(
        F.col("valid_from").alias("extracted_at"), "new_loans", "changed_loans",
        F.col("all_loans").alias("loan_count"),
        F.when(F.col("all_amounts") > 0, F.col("all_amount").cast("double")).alias("total_exposure"),
        F.col("all_risky").cast("long").alias("risky_loans"),
        percentage_half_up(F.col("all_risky"), F.col("all_loans")).alias("risk_rate"),
    ).orderBy("extracted_at")
