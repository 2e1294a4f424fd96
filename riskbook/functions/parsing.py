"""Column expressions that read text values of loan files.

Everything here is a native Spark expression (regex, cast, when), so parsing
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.domain import MISSING_TOKENS, MONTH_ABBREVIATIONS

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_YEAR_PATTERN = r"^([A-Za-z]{3})-([0-9]{4})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null or one of the missing-value tokens (exact match)."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def blank_to_null(c: str | Column) -> Column:
    """The text value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip_percent(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), "%", "")


def is_decimal_text(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_or_null(c: str | Column) -> Column:
    """The value read as a decimal number, or null when it is not one."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c, F.lit(" \t\n\r\f\u000b")).cast("double"))


def number_is_bad(c: str | Column, percent: bool = False) -> Column:
    """True when a non-missing value does not read as a decimal number."""
    c = _col(c)
    text = strip_percent(c) if percent else c
    return ~is_missing(c) & ~is_decimal_text(text)


def parse_number(c: str | Column, percent: bool = False) -> Column:
    """Missing gives null; otherwise the decimal value (after removing '%').

    Values that do not parse also give null here: strict jobs first count
    them with :func:`number_is_bad` and stop before writing anything.
    """
    c = _col(c)
    text = strip_percent(c) if percent else c
    return F.when(~is_missing(c), decimal_or_null(text))


def _month_number(abbrev: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, abbrev)


def parse_issue_month(c: str | Column) -> Column:
    """'Mon-YYYY' gives the first of that month, 'YYYY-MM-DD' that date."""
    c = _col(c)
    month = _month_number(F.regexp_extract(c, MONTH_YEAR_PATTERN, 1))
    year = F.regexp_extract(c, MONTH_YEAR_PATTERN, 2)
    month_year = F.when(
        c.rlike(MONTH_YEAR_PATTERN) & (month > 0), F.make_date(year.cast("int"), month, F.lit(1))
    )
    iso = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(~is_missing(c), F.coalesce(month_year, iso))


def issue_month_is_bad(c: str | Column) -> Column:
    c = _col(c)
    return ~is_missing(c) & parse_issue_month(c).isNull()
