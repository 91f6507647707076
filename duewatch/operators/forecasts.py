"""Forecast collections on open invoices using a life table of historical payments.

An invoice's age is the number of calendar days since its due date, and may be negative. The table
has one row per age, so its size is bounded by the date range regardless of invoice volume. Open
invoices are right-censored: they count as at risk at every age observed so far, as in the
Kaplan-Meier estimator.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    product,
    sequence,
    zeroifnull,
)

from duewatch.functions.numbers import sum_money
from duewatch.operators.joins import lookup_join
from duewatch.sources.scratch import scratch_table

HORIZON_DAYS = (7, 14, 30, 60)


def expected_collections(
    receivables: DataFrame, as_of: date, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Return open and expected amounts per horizon for each company with open invoices.

    Rows are deduplicated on invoice ID, company, due date and amount; an invoice is paid if any of
    its duplicates is. Credits and invoices without an amount are excluded.
    """
    invoices = scratch_table(
        receivables.where(col("amount") > 0)
        .groupBy("invoice_id", "company_id", "due_date", "amount")
        .agg(
            F.min("issue_date").alias("issue_date"),
            F.min("paid_date").alias("paid_date"),
        )
        .drop("invoice_id")
    )
    probabilities = compute_payment_probabilities(
        compute_daily_payment_rates(invoices, as_of), horizons
    )
    open_by_age = (
        invoices.where(col("paid_date").isNull())
        .groupBy("company_id", _age_on(lit(as_of)).alias("age"))
        .agg(count("*").alias("n"), sum_money("amount").alias("amount"))
        .withColumn("horizon_days", explode(lit(list(horizons))))
    )
    expected_amount = col("amount").cast("double") * zeroifnull("chance")
    return (
        lookup_join(open_by_age, probabilities, ["age", "horizon_days"], "left")
        .groupBy("company_id", "horizon_days")
        .agg(
            F.sum("n").alias("n_open"),
            sum_money("amount").alias("open_amount"),
            F.sum(expected_amount).alias("expected_amount"),
        )
    )


def compute_daily_payment_rates(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute the hazard rate (share of at-risk invoices paid) for each ``age`` with payments.

    An invoice is at risk from issue to payment, but only before ``as_of``. To avoid exploding it
    into one row per day, it is added to a running count on its first day and removed after its last.
    """
    issue_age = _age_on(col("issue_date"))
    paid_age = _age_on(col("paid_date"))
    last_age = least(paid_age, _age_on(lit(as_of)) - 1)
    intervals = invoices.select(
        issue_age.alias("first"),
        last_age.alias("last"),
        (paid_age == last_age).alias("paid"),
    )
    events = intervals.where("first <= last").selectExpr(
        "stack(2, first, 1, 0, false, last, 0, 1, paid) AS (age, enters, leaves, paid)"
    )
    event_counts = [F.sum(name).alias(name) for name in ("enters", "leaves")]
    by_age = events.groupBy("age").agg(*event_counts, count_if("paid").alias("paid"))
    still_at_risk = F.sum(col("enters") - col("leaves")).over(Window.orderBy("age"))
    hazard_rate = col("paid") / (still_at_risk + col("leaves"))
    return by_age.select("age", hazard_rate.alias("rate")).where(col("rate") > 0)


def compute_payment_probabilities(
    rates: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the probability (``chance``) of payment within ``horizon_days`` for each ``age``.

    Combinations with zero probability are omitted.
    """
    start_ages = sequence(col("age") - col("horizon_days") + 1, "age")
    return (
        rates.withColumn("horizon_days", explode(lit(list(horizons))))
        .withColumn("age", explode(start_ages))
        .groupBy("age", "horizon_days")
        .agg((1 - product(1 - col("rate"))).alias("chance"))
    )


def _age_on(date_col: Column) -> Column:
    return datediff(date_col, "due_date")
