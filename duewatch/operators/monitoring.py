"""Model monitoring: segment metrics, backtests, training-serving skew and collection worklists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    trunc,
    when,
)

from duewatch.functions.numbers import is_probability
from duewatch.functions.outcomes import UNPAID, risk_label
from duewatch.functions.times import timestamp_ntz_lit, format_month
from duewatch.operators.features import with_profile
from duewatch.operators.joins import lookup_join
from duewatch.operators.metrics import METRICS, compute_ranking_metrics
from duewatch.operators.profiles import trait_label
from duewatch.schemas import EXPERIMENT_KEY, LEDGER_KEY, TIMESTAMP
from duewatch.sources.scratch import checkpoint

# A payment only matches a score if it was extracted within this period after scoring.
MATCH_PERIOD = timedelta(days=90)

# Relative and absolute tolerance for treating two feature values as equal.
_SKEW_TOLERANCE = 1e-6


def compute_metrics_by_segment(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each experiment's metrics separately by due month, state and owner role."""
    traits = ["state", "owner_role"]
    enriched = lookup_join(
        scored, profiles.select("company_id", *traits), ["company_id"], "left"
    )
    segments = enriched.withColumns(
        {
            "month": format_month(col("due_date")),
            **{name: trait_label(name) for name in traits},
        }
    ).unpivot(
        [*EXPERIMENT_KEY, "label", "score"], ["month", *traits], "dimension", "segment"
    )
    group_cols = [*EXPERIMENT_KEY, "dimension", "segment"]
    return compute_ranking_metrics(segments, group_cols).select(
        *group_cols, "n_rows", "n_positive", *METRICS
    )


def backtest_live_scores(ledger: DataFrame, live_scores: DataFrame) -> DataFrame:
    """Evaluate the latest score as of each due date against the actual outcome, per due month."""
    scored_by_due_date = col("scored_at").cast("date") <= col("due_date")
    matched = checkpoint(
        ledger.join(
            _get_latest_scores(live_scores, scored_by_due_date), LEDGER_KEY, "left"
        ).select(
            trunc("due_date", "month").alias("due_month"),
            risk_label(col("outcome")).alias("label"),
            "score",
        )
    )
    counts = matched.groupBy("due_month").agg(count("*").alias("n_invoices"))
    return counts.join(
        compute_ranking_metrics(matched.dropna(), ["due_month"]), "due_month"
    ).select(
        *counts.columns,
        col("n_rows").alias("n_scored"),
        "n_positive",
        "mean_score",
        *METRICS,
    )


def compute_training_serving_skew(
    serving: DataFrame, training: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare serving and training values for the same invoices, per ``run_date`` and feature.

    A company has at most one training row per day and one serving row per run date, so the join
    has no hot keys.
    """
    features_sql = f"CAST(array({', '.join(features)}) AS array<double>)"
    # Using the company as the only equi-join key avoids reshuffling the large training table.
    same_invoice = expr("company_id = _company AND datediff(due_date, _due) = 0")
    pairs = serving.selectExpr(
        "run_date", *LEDGER_KEY, f"{features_sql} AS served"
    ).join(
        training.selectExpr(
            "company_id AS _company", "due_date AS _due", f"{features_sql} AS trained"
        ),
        same_invoice,
        "left",
    )
    training_value = col("trained")[col("index")]
    difference = F.abs(col("value") - training_value)
    is_close = difference <= _SKEW_TOLERANCE * greatest(F.abs(training_value), lit(1.0))
    return (
        pairs.select(
            "run_date", "trained", posexplode("served").alias("index", "value")
        )
        .select(
            "run_date", "index", when(is_close, 0.0).otherwise(difference).alias("gap")
        )
        .groupBy("run_date", "index")
        .agg(
            lit(list(features))[col("index")].alias("feature"),
            count("*").alias("n_served"),
            count("gap").alias("n_pairs"),
            count_if(col("gap") > 0).alias("n_different"),
            avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
        .drop("index")
    )


def match_scores_to_payments(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Join scores, by company and due date, to payments extracted up to ``MATCH_PERIOD`` later.

    A day's payments may be heavily skewed towards one company, but each company has few scores.
    """
    scored_at = col("scored_at")
    in_match_period = col("data_consulta").between(scored_at, scored_at + MATCH_PERIOD)
    return (
        lookup_join(payments, scores, LEDGER_KEY)
        .where(in_match_period)
        .select(
            "score_id",
            "update_id",
            "invoice_id",
            *LEDGER_KEY,
            "score",
            "delay",
            "outcome",
        )
        .withColumn("label", risk_label(col("outcome")))
    )


def filter_candidate_payments(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Keep payments recent enough to match any of ``scores``, so the scan can skip older files."""
    return payments.where(col("data_consulta") >= _min_timestamp(scores, "scored_at"))


def filter_candidate_scores(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep scores recent enough to match any of ``payments``."""
    return scores.where(
        col("scored_at") >= _min_timestamp(payments, "data_consulta") - MATCH_PERIOD
    )


def build_collection_worklist(
    ledger: DataFrame,
    live_scores: DataFrame,
    profiles: DataFrame,
    as_of: date,
    top_n: int,
) -> DataFrame:
    """Return each state's ``top_n`` open invoices by amount at risk, using scores up to ``as_of``."""
    is_available = col("scored_at") < timestamp_ntz_lit(as_of + timedelta(days=1))
    open_invoices = ledger.where((col("outcome") == UNPAID) & (col("amount") > 0))
    scored = open_invoices.join(
        _get_latest_scores(live_scores, is_available), LEDGER_KEY
    )
    candidates = with_profile(scored, profiles).select(
        trait_label("state").alias("state"),
        *LEDGER_KEY,
        "amount",
        "score",
        (col("score") * col("amount")).alias("amount_at_risk"),
    )
    order_cols = (F.round("amount_at_risk", 6).desc(), "company_id")
    # Spark applies the limit per task before the shuffle, so a large state is never fully shuffled.
    position = row_number().over(Window.partitionBy("state").orderBy(*order_cols))
    ranked = candidates.select(
        "state", position.alias("position"), *candidates.columns[1:]
    )
    return ranked.where(col("position") <= top_n)


def _min_timestamp(df: DataFrame, column: str) -> Column:
    return lit(df.agg(F.min(column).cast("string")).first()[0]).cast(TIMESTAMP)


def _get_latest_scores(live_scores: DataFrame, condition: Column) -> DataFrame:
    """Return the latest valid score that satisfies ``condition`` for each company and due date."""
    return (
        live_scores.where(is_probability(col("score")) & condition)
        .groupBy(*LEDGER_KEY)
        .agg(max_by("score", struct("scored_at", "score_id")).alias("score"))
    )
