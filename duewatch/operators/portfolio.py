"""Portfolio-level invoice reports.

Each report first aggregates by calendar period or profile value, so subsequent windows and row
expansions run on a small table regardless of portfolio size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
    year,
)

from duewatch.functions.numbers import sum_money
from duewatch.functions.outcomes import OUTCOMES, UNPAID, risk_label
from duewatch.functions.times import format_month
from duewatch.operators.features import PROFILE_FEATURES, with_profile
from duewatch.operators.profiles import trait_label

# Maximum days past due (inclusive) of each aging bucket, and the label for anything older.
AGE_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90, "91_120": 120}
OLDEST_BUCKET = "over_120"

# Label for a rolled-up trait in subtotal rows.
ALL_VALUES = "(all)"

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def monthly_outcome_mix(ledger: DataFrame) -> DataFrame:
    """Total invoices, companies and amounts by due month and outcome, with the prior month's share."""
    counts = ledger.groupBy(
        trunc("due_date", "month").alias("due_month"), "outcome"
    ).agg(
        count("*").alias("n_invoices"),
        count_distinct("company_id").alias("n_companies"),
        sum_money("amount").alias("amount"),
        avg("delay").alias("mean_delay"),
    )
    metrics_entry = struct("outcome", struct(*counts.columns[2:]))
    monthly = counts.groupBy("due_month").agg(
        map_from_entries(collect_list(metrics_entry)).alias("by_outcome"),
        F.sum("n_invoices").alias("n_month"),
    )
    all_outcomes = (
        monthly.withColumn("outcome", explode(lit(list(OUTCOMES))))
        .withColumn("figures", try_element_at("by_outcome", col("outcome")))
        .select("due_month", "outcome", "n_month", "figures.*")
        .fillna(0, ["n_invoices", "n_companies", "amount"])
        .withColumn("share", col("n_invoices") / col("n_month"))
    )
    outcome_window = Window.partitionBy("outcome").orderBy("due_month")
    is_consecutive = lag("due_month").over(outcome_window) == add_months(
        "due_month", -1
    )
    return all_outcomes.select(
        *counts.columns[:-1],
        "share",
        "mean_delay",
        when(is_consecutive, lag("share").over(outcome_window)).alias("previous_share"),
    )


def outcome_transitions(ledger: DataFrame) -> DataFrame:
    """Compute quarterly roll rates between the outcomes of each company's consecutive invoices."""
    company_window = Window.partitionBy("company_id").orderBy("due_date")
    transitions = ledger.select(
        trunc("due_date", "quarter").alias("due_quarter"),
        lag("outcome").over(company_window).alias("from_outcome"),
        col("outcome").alias("to_outcome"),
        datediff("due_date", lag("due_date").over(company_window)).alias("gap"),
    )
    keys = ["due_quarter", "from_outcome", "to_outcome"]
    counts = (
        transitions.where(col("gap").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("n_pairs"), avg("gap").alias("mean_gap_days"))
    )
    rate = col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy(*keys[:2]))
    return counts.select(*keys, "n_pairs", rate.alias("rate"), "mean_gap_days")


def receivables_aging(
    receivables: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate open invoices by state and aging bucket, excluding any with a paid duplicate."""
    open_invoices = (
        receivables.groupBy("invoice_id", "company_id", "due_date", "amount")
        .agg(count("paid_date").alias("payments"))
        .where(col("payments") == 0)
    )
    days_past_due = datediff(lit(as_of), "due_date")
    bucket_cases = [
        when(days_past_due <= max_days, name) for name, max_days in AGE_BUCKETS.items()
    ]
    bucket = coalesce(*bucket_cases, lit(OLDEST_BUCKET))
    by_company = open_invoices.groupBy("company_id", bucket.alias("bucket")).agg(
        count("*").alias("n_invoices"), sum_money("amount").alias("amount")
    )
    return (
        with_profile(by_company, profiles)
        .groupBy(trait_label("state").alias("state"), "bucket")
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            count("*").alias("n_companies"),
            sum_money("amount").alias("amount"),
        )
    )


def vintage_default_curves(ledger: DataFrame) -> DataFrame:
    """Count billed companies and cumulative defaults by age for each monthly new-company cohort."""
    month = trunc("due_date", "month")
    # The collected set is bounded: at most one entry per company and calendar month.
    companies = ledger.groupBy("company_id").agg(
        F.min(month).alias("cohort"),
        F.max(when(col("outcome") == UNPAID, month)).alias("default_month"),
        collect_set(month).alias("months"),
    )
    active_months = (
        companies.withColumn("month", explode("months"))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("billed"),
            count_if(col("month") == col("default_month")).alias("defaults"),
        )
    )
    # Forward-fill cohort totals across months without invoices.
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    end = add_months(F.max("month").over(Window.partitionBy()), 1)
    span = months_between(coalesce(lead("month").over(cohort_window), end), "month")
    curves = active_months.withColumns(
        {
            "n_companies": first("billed").over(cohort_window),
            "n_defaulted": F.sum("defaults").over(cohort_window),
            "span": span.cast("int"),
        }
    )
    return curves.withColumn(
        "later", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "cohort",
        (months_between("month", "cohort").cast("int") + col("later")).alias(
            "age_months"
        ),
        "n_companies",
        when(col("later") == 0, col("billed")).otherwise(0).alias("n_billed"),
        "n_defaulted",
        (col("n_defaulted") / col("n_companies")).alias("default_rate"),
    )


def late_rate_by_profile(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute late rates for every combination of profile traits, including all subtotals."""
    by_company = ledger.groupBy("company_id").agg(
        count("*").alias("n_invoices"),
        lit(1).alias("n_companies"),
        F.sum(risk_label(col("outcome"))).alias("n_late"),
        count_if(col("outcome") == UNPAID).alias("n_unpaid"),
    )
    count_cols = by_company.columns[1:]
    totals = [F.sum(name).alias(name) for name in count_cols]
    by_profile = (
        with_profile(by_company, profiles)
        .groupBy(*[trait_label(name).alias(name) for name in PROFILE_FEATURES])
        .agg(*totals)
    )
    return (
        by_profile.cube(*PROFILE_FEATURES)
        .agg(*totals)
        .fillna(ALL_VALUES, PROFILE_FEATURES)
        .withColumn("late_rate", col("n_late") / col("n_invoices"))
    )


def delay_quantiles(receivables: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of payment delays per due month and overall.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    monthly = (
        receivables.where(col("paid_date").isNotNull())
        .groupBy(trunc("due_date", "month").alias("month"), "delay")
        .count()
    )
    period = explode(array(format_month(col("month")), lit("all")))
    histogram = (
        monthly.withColumn("period", period)
        .groupBy("period", "delay")
        .agg(F.sum("count").alias("n"))
    )
    period_window = Window.partitionBy("period")
    cumulative, total = (
        F.sum("n").over(window)
        for window in (period_window.orderBy("delay"), period_window)
    )
    cumulative_counts = histogram.withColumns({"through": cumulative, "total": total})
    quantiles = [
        F.min(when(col("through") * 100 >= col("total") * k, col("delay"))).alias(
            f"p{k}"
        )
        for k in (50, 90, 99)
    ]
    return cumulative_counts.groupBy("period").agg(
        F.sum("n").alias("n_rows"), *quantiles
    )


def billed_company_estimates(receivables: DataFrame) -> DataFrame:
    """Estimate distinct billed and ``late_major`` companies per issue month and trailing year.

    Only monthly HyperLogLog sketches are shuffled; the trailing year is the union of twelve.
    """
    id_exprs = {
        "companies": col("company_id"),
        "late_companies": when(col("outcome") == "late_major", col("company_id")),
    }
    monthly_sketches = receivables.groupBy(
        trunc("issue_date", "month").alias("issue_month")
    ).agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in id_exprs.items()
        ],
    )
    year_window = Window.orderBy(
        year("issue_month") * 12 + F.month("issue_month")
    ).rangeBetween(-11, 0)
    return monthly_sketches.select(
        "issue_month",
        "n_rows",
        *[hll_sketch_estimate(name).alias(name) for name in id_exprs],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(year_window)).alias(
                f"{name}_12m"
            )
            for name in id_exprs
        ],
    )
