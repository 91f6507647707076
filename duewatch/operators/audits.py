"""Data quality checks on the raw extracts and reports on rows dropped when building the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from duewatch.functions.business_days import BusinessCalendar
from duewatch.functions.numbers import sum_money
from duewatch.functions.outcomes import OUTCOMES, payment_outcome
from duewatch.functions.tax_ids import company_id, format_tax_id, normalize_tax_id
from duewatch.operators import ledger
from duewatch.operators.joins import lookup_join
from duewatch.schemas import DATE, LEDGER_KEY, MONEY_TOTAL, TIMESTAMP

# Possible cleaning results for a raw invoice, in rule evaluation order.
DROP_REASONS = (
    "bad_tax_id",
    "other_mode",
    "no_due_date",
    "due_not_after_issue",
    "not_mature",
    "after_first_unpaid",
    "same_day",
    "kept",
)


def summarize_date_ranges(df: DataFrame, table_name: str) -> DataFrame:
    """Return the min date, max date, row count and null count of each date or timestamp column."""
    range_structs = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            F.min(field.name).cast(DATE).alias("min_date"),
            F.max(field.name).cast(DATE).alias("max_date"),
            count("*").alias("n_rows"),
            (count("*") - count(field.name)).alias("n_null"),
        )
        for field in df.schema
        if field.dataType in (DATE, TIMESTAMP)
    ]
    return df.agg(array(*range_structs).alias("ranges")).select(inline("ranges"))


def build_tax_id_directory(invoices_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return each valid tax ID in standard format, with counts of raw variants, rows and branches."""
    invoice_tax_ids_df = invoices_df.select(
        col("cnpj_frota").alias("text"), lit(1).alias("billed")
    )
    account_tax_ids_df = accounts_df.select(
        col("cnpj").alias("text"), lit(0).alias("billed")
    )
    variants_df = (
        invoice_tax_ids_df.unionByName(account_tax_ids_df)
        .groupBy("text")
        .agg(
            F.sum("billed").alias("invoices"),
            F.sum(1 - col("billed")).alias("accounts"),
        )
    )
    normalized_df = variants_df.groupBy(
        normalize_tax_id(col("text")).alias("digits")
    ).agg(
        count("*").alias("n_spellings"),
        F.sum("invoices").alias("n_invoice_rows"),
        F.sum("accounts").alias("n_account_rows"),
    )
    formatted_df = normalized_df.where(col("digits").isNotNull()).select(
        format_tax_id(col("digits")).alias("tax_id"),
        company_id(col("digits")).alias("company_id"),
        *normalized_df.columns[1:],
    )
    # Window partition size is bounded because only six digits follow the eight-digit company ID.
    return formatted_df.withColumn(
        "n_branches", count("*").over(Window.partitionBy("company_id"))
    )


def build_drop_report(invoices_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Report the rows and amount dropped by each cleaning rule, counting each invoice exactly once."""
    checks = {
        "bad_tax_id": col("company_id").isNotNull(),
        "other_mode": col("billing_mode") == ledger.CREDIT_BILLING_MODE,
        "no_due_date": col("due_date").isNotNull(),
        "due_not_after_issue": col("due_date") > col("issue_date"),
        "not_mature": ledger.is_mature(col("data_consulta")),
    }
    failure_reason = coalesce(
        *[when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    )
    # Null out the keys of invalid rows so that they aggregate to one row per failure reason.
    group_keys = [
        when(col("failed").isNull(), col(name)).alias(name) for name in LEDGER_KEY
    ]
    daily_df = ledger.unpack_worst(
        ledger.label_invoices(invoices_df, calendar, keep=["data_consulta"])
        .withColumn("failed", failure_reason)
        .groupBy("failed", *group_keys)
        .agg(
            count("*").alias("n_rows"),
            sum_money("amount").alias("total"),
            F.min(ledger.severity_sort_key()).alias("worst"),
        )
    )
    breakdown_df = daily_df.select(
        coalesce("failed", when(ledger.follows_default(), "after_first_unpaid")).alias(
            "lost"
        ),
        coalesce("amount", lit(0)).alias("worst_amount"),
        "n_rows",
        "total",
    ).selectExpr(
        "stack(2,"
        " coalesce(lost, 'kept'), 1L, CAST(worst_amount AS decimal(29, 2)),"
        " coalesce(lost, 'same_day'), n_rows - 1, total - worst_amount"
        ") AS (reason, n_rows, amount)"
    )
    reason_structs = []
    for reason_no, reason in enumerate(DROP_REASONS, start=1):
        matches_reason = col("reason") == reason
        reason_structs.append(
            struct(
                lit(reason_no).alias("reason_no"),
                lit(reason).alias("reason"),
                coalesce(F.sum(when(matches_reason, col("n_rows"))), lit(0)).alias(
                    "n_rows"
                ),
                sum_money(when(matches_reason, col("amount"))).alias("amount"),
            )
        )
    return breakdown_df.agg(array(*reason_structs).alias("lines")).select(
        inline("lines")
    )


def find_first_defaults(settled_df: DataFrame) -> DataFrame:
    """Return each company's first unpaid due date and a summary of its subsequent invoices."""
    due_date = col("due_date")
    first_unpaid_date = col("first_unpaid_date")
    min_unpaid_date = F.min(when(col("paid_date").isNull(), due_date))
    defaults_df = (
        settled_df.groupBy("company_id")
        .agg(
            min_unpaid_date.alias("first_unpaid_date"),
            datediff(min_unpaid_date, F.min(due_date)).alias("days_to_default"),
        )
        .where(first_unpaid_date.isNotNull())
    )
    # Keep the default date, with a null invoice ID, so that every defaulted company has a row.
    later_id = when(due_date > first_unpaid_date, col("invoice_id")).alias("later_id")
    later_invoices_df = (
        lookup_join(
            settled_df.select(*LEDGER_KEY, "invoice_id", "paid_date"),
            defaults_df,
            ["company_id"],
        )
        .where(due_date >= first_unpaid_date)
        .groupBy(*defaults_df.columns, later_id)
        .agg(count("paid_date").alias("payments"), F.max(due_date).alias("due_date"))
    )
    return later_invoices_df.groupBy(*defaults_df.columns).agg(
        count("later_id").alias("n_later"),
        count(when(col("payments") > 0, col("later_id"))).alias("n_later_paid"),
        F.max(when(due_date > first_unpaid_date, due_date)).alias("last_due_date"),
    )


def find_same_day_conflicts(settled_df: DataFrame) -> DataFrame:
    """Report duplicate ledger keys and what is dropped by deduplicating to the worst invoice."""
    n_outcomes = sum(F.max((col("outcome") == name).cast("int")) for name in OUTCOMES)
    daily_df = settled_df.groupBy(*LEDGER_KEY).agg(
        count("*").alias("n_rows"),
        count_distinct("invoice_id").alias("n_invoices"),
        n_outcomes.alias("n_outcomes"),
        payment_outcome(F.min("delay")).alias("best_outcome"),
        sum_money("amount").alias("total"),
        F.min(ledger.severity_sort_key()).alias("worst"),
    )
    dropped_amount = col("total") - coalesce("amount", lit(0))
    return (
        ledger.truncate_at_first_default(ledger.unpack_worst(daily_df))
        .where(col("n_rows") > 1)
        .select(
            *LEDGER_KEY,
            "n_rows",
            "n_invoices",
            "n_outcomes",
            col("outcome").alias("kept_outcome"),
            "best_outcome",
            col("amount").alias("kept_amount"),
            dropped_amount.cast(MONEY_TOTAL).alias("dropped_amount"),
        )
    )
