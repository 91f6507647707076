"""Payment outcomes, and the coarser statuses and labels used as model targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

# Ordered from best to worst.
PAID_OUTCOMES = ("early", "on_time", "late_minor", "late_major")
UNPAID = "unpaid"
OUTCOMES = (*PAID_OUTCOMES, UNPAID)

# A payment up to this many business days after the due date is only a minor delay.
GRACE_DAYS = 5


def payment_outcome(delay: Column) -> Column:
    """Map a delay in business days to a payment outcome. A null delay means unpaid."""
    return (
        when(delay.isNull(), UNPAID)
        .when(delay < 0, "early")
        .when(delay == 0, "on_time")
        .when(delay <= GRACE_DAYS, "late_minor")
        .otherwise("late_major")
    )


def payment_status(outcome: Column) -> Column:
    """Map an outcome to ``current`` or ``late``, defaulting to ``unpaid``."""
    return (
        when(outcome.isin("early", "on_time", "late_minor"), "current")
        .when(outcome == "late_major", "late")
        .otherwise(UNPAID)
    )


def risk_label(outcome: Column, positive: Sequence[str] = ("late", UNPAID)) -> Column:
    """Return 1 if the outcome's status is in ``positive``, else 0."""
    return payment_status(outcome).isin(*positive).cast("int")
