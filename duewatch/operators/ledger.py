"""Build the ledger from raw invoices: one labelled row per company and due date.

Raw invoices may be heavily skewed by company. They are first deduplicated to one row per due date,
with partial aggregation before the shuffle. After that, a company has at most one row per calendar
day, which bounds every per-company window here and in the feature operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from duewatch.functions.business_days import BusinessCalendar
from duewatch.functions.columns import evaluate_once
from duewatch.functions.outcomes import GRACE_DAYS, payment_outcome
from duewatch.functions.tax_ids import company_id
from duewatch.functions.times import timestamp_ntz_lit
from duewatch.schemas import LEDGER, LEDGER_KEY, TIMESTAMP

# The billing mode of fleets that pay after being invoiced; no other mode can be late.
CREDIT_BILLING_MODE = 1

# Known year typos in due dates, mapped to the correct year.
YEAR_TYPOS = {2102: 2022}


def label_invoices(
    invoices: DataFrame,
    calendar: BusinessCalendar,
    keep: Sequence[str] = ("invoice_id",),
    year_typos: Mapping[int, int] = YEAR_TYPOS,
) -> DataFrame:
    """Derive the company ID, cleaned dates, maturity date, delay and outcome of each raw invoice.

    An invoice matures on the first business day after the grace period, when it becomes known
    whether it was paid within that period. The raw columns in ``keep`` are passed through.
    """
    parsed_cols = evaluate_once(
        company_id=company_id(col("cnpj_frota")),
        issue_date=col("fim_periodo").cast("date"),
        due_date=_repair_year(col("vencimento").cast("date"), year_typos),
        paid_date=col("data_pagamento").cast("date"),
    )
    due_date = col("due_date")
    enriched = invoices.select("*", parsed_cols).select(
        *keep,
        "company_id",
        col("modalidade_da_frota").alias("billing_mode"),
        "issue_date",
        "due_date",
        "paid_date",
        calendar.add_days(due_date, GRACE_DAYS + 1).alias("maturity_date"),
        col("valor_total").alias("amount"),
        col("transacoes").alias("txn_count"),
        calendar.days_between(due_date, col("paid_date")).alias("delay"),
    )
    return enriched.withColumn("outcome", payment_outcome(col("delay")))


def is_receivable() -> Column:
    """True for a labelled invoice of a known company, billed on credit and due after its issue."""
    return (
        col("company_id").isNotNull()
        & (col("billing_mode") == CREDIT_BILLING_MODE)
        & (col("due_date") > col("issue_date"))
    )


def is_mature(as_of: Column) -> Column:
    """True for a labelled invoice whose maturity date starts before the ``as_of`` timestamp."""
    return col("maturity_date").cast(TIMESTAMP) < as_of


def may_mature_from(cutoff: date, calendar: BusinessCalendar) -> Column:
    """Build a file-skipping predicate, false only for raw invoices that matured before ``cutoff``.

    Filtering on the raw due date is safe because correcting a year typo never makes it later.
    """
    return col("vencimento") >= timestamp_ntz_lit(
        calendar.days_before(cutoff, GRACE_DAYS + 1)
    )


def get_settled_invoices(
    invoices: DataFrame, calendar: BusinessCalendar, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled receivables that had matured at extraction time."""
    labelled = label_invoices(invoices, calendar, keep=[*keep, "data_consulta"])
    return labelled.where(is_receivable() & is_mature(col("data_consulta")))


def build_settled_ledger(
    invoices: DataFrame, calendar: BusinessCalendar, tasks: int | None = None
) -> DataFrame:
    """Build the training ledger, using only invoices whose outcome is settled.

    If ``tasks`` is set, repartition by company into that many partitions; otherwise Spark decides.
    """
    return _reduce_to_ledger(get_settled_invoices(invoices, calendar), (), tasks)


def build_open_ledger(
    invoices: DataFrame,
    calendar: BusinessCalendar,
    within: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build the scoring ledger, which includes open invoices as unpaid even before they are due.

    A separate ledger is built for each combination of the ``within`` columns. If ``tasks`` is set,
    repartition by company into that many partitions; otherwise Spark decides.
    """
    receivables = label_invoices(invoices, calendar, keep=within).where(is_receivable())
    return _reduce_to_ledger(receivables, within, tasks)


def severity_sort_key() -> Column:
    """Build a struct that sorts a due date's worst invoice first; ``unpack_worst`` decodes it.

    Unpaid comes first, then the longest delay, the largest amount, the earliest issue, the earliest
    payment and the fewest transactions. Null amounts and counts sort last.
    """
    return struct(
        (-col("delay")).alias("minus_delay"),
        col("amount").isNull().alias("lacks_amount"),
        (-col("amount")).alias("minus_amount"),
        "issue_date",
        "paid_date",
        col("txn_count").isNull().alias("lacks_count"),
        "txn_count",
        "maturity_date",
    )


def unpack_worst(daily_df: DataFrame) -> DataFrame:
    """Expand the ``worst`` struct, a minimum of ``severity_sort_key``, into invoice columns."""
    worst = col("worst")
    passthrough_cols = ("paid_date", "maturity_date", "issue_date", "txn_count")
    return daily_df.withColumns(
        {
            **{name: worst[name] for name in passthrough_cols},
            "amount": -worst["minus_amount"],
            "delay": -worst["minus_delay"],
            "outcome": payment_outcome(-worst["minus_delay"]),
        }
    ).drop("worst")


def keep_worst_per_day(labelled: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the worst invoice per company and due date. The others are dropped, not summed."""
    return unpack_worst(
        labelled.groupBy(*within, *LEDGER_KEY).agg(
            F.min(severity_sort_key()).alias("worst")
        )
    )


def follows_default(within: Sequence[str] = ()) -> Column:
    """True if the company has an earlier unpaid invoice. Expects one row per company and day."""
    preceding_rows = (
        Window.partitionBy(*within, "company_id")
        .orderBy("due_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return count(when(col("paid_date").isNull(), 1)).over(preceding_rows) > 0


def truncate_at_first_default(
    daily_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Drop the rows after each company's first unpaid due date, as they add no information."""
    flagged = daily_df.withColumn("_cut", follows_default(within))
    return flagged.where(~col("_cut")).drop("_cut")


def get_latest_invoices(ledger: DataFrame) -> DataFrame:
    """Return each company's full latest ledger row, with the date and delay of its last payment."""
    payment = when(
        col("paid_date").isNotNull(), struct("due_date", "paid_date", "delay")
    )
    return (
        ledger.groupBy("company_id")
        .agg(
            F.max(struct(*LEDGER.names[1:])).alias("latest"),
            F.max(payment).alias("payment"),
        )
        .select(
            "company_id",
            "latest.*",
            col("payment.paid_date").alias("last_paid_date"),
            col("payment.delay").alias("last_delay"),
        )
    )


def sample_companies(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample companies by a deterministic hash of seed and company ID, keeping all their rows."""
    n_buckets = 1 << 32
    bucket = pmod(xxhash64(lit(seed), "company_id"), lit(n_buckets))
    return df.where(bucket < fraction * n_buckets)


def _reduce_to_ledger(
    receivables: DataFrame, within: Sequence[str], tasks: int | None = None
) -> DataFrame:
    # An unpaid invoice always ranks worst on its due date, so deduplicating first loses no default.
    daily_df = keep_worst_per_day(receivables, within)
    if tasks:
        daily_df = daily_df.repartition(tasks, *within, "company_id")
    return truncate_at_first_default(daily_df, within).select(*within, *LEDGER.names)


def _repair_year(date_col: Column, year_typos: Mapping[int, int]) -> Column:
    corrections = [
        when(year(date_col) == typo, add_months(date_col, 12 * (correct_year - typo)))
        for typo, correct_year in year_typos.items()
    ]
    return coalesce(*corrections, date_col)
