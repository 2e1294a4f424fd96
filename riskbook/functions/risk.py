"""Risk flags, scores and segments as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.domain import (
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    RISKY_STATUSES,
    SEGMENT_CUTS,
)
from riskbook.functions.rounding import round_half_even


def is_risky(status: str | Column = "loan_status", statuses=RISKY_STATUSES) -> Column:
    """True for an exactly matching risky status; null status is not risky."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status.isin(*statuses), F.lit(False))


def default_flag(status: str | Column = "loan_status") -> Column:
    return is_risky(status).cast("int")


def risk_score(probability: Column) -> Column:
    """Probability in percent, rounded half to even to 2 dp."""
    return round_half_even(probability * F.lit(100.0), 2)


def risk_segment(score: Column, closed: str = "right") -> Column:
    """Segment of a (rounded) risk score.

    closed='right' is the batch rule: (-1, 20] Low, (20, 50] Medium,
    (50, 100] High, anything else null.  closed='left' is the online rule:
    below 20 Low, below 50 Medium, else High.  They differ at exactly 20 and 50.
    """
    low, high = SEGMENT_CUTS
    if closed == "right":
        return (
            F.when((score > -1.0) & (score <= low), F.lit(LOW_RISK))
            .when((score > low) & (score <= high), F.lit(MEDIUM_RISK))
            .when((score > high) & (score <= 100.0), F.lit(HIGH_RISK))
        )
    if closed == "left":
        return (
            F.when(score < low, F.lit(LOW_RISK))
            .when(score < high, F.lit(MEDIUM_RISK))
            .when(score.isNotNull(), F.lit(HIGH_RISK))
        )
    raise ValueError("closed must be 'right' or 'left'")

