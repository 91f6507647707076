"""Build the feature tables: 138 payment history features and 4 company profile features."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from duewatch.functions.outcomes import PAID_OUTCOMES
from duewatch.operators import delays, history, tasks, timelines
from duewatch.operators.timelines import Timeline, rebatch_by_company
from duewatch.schemas import (
    DOUBLE,
    INT,
    LEDGER,
    LEDGER_KEY,
    LONG,
    PROFILES,
    build_schema,
)
from duewatch.sources.buckets import BucketSpec
from duewatch.sources.stages import Stage, StageStore

# Pickle the timelines module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(timelines)

HISTORY_FEATURES = sorted(
    [
        *delays.DELAY_FEATURES,
        *(name for measure in history.MEASURES for name in measure.features),
    ]
)
PROFILE_FEATURES = PROFILES.names[1:]
FEATURES = [*HISTORY_FEATURES, *PROFILE_FEATURES]
TEXT_FEATURES = ("owner_role", "state")

# Invoices in a company's warm-up period have too little history to train on.
WARM_UP_DAYS = 60

# Each stage preserves its input columns and adds one feature family.
FEATURE_STAGES = {
    "counts": partial(history.with_history_in_place, measures=[history.COUNTS]),
    "delays": delays.with_delay_features,
    "amounts": partial(history.with_history_in_place, measures=[history.AMOUNTS]),
    "transactions": partial(
        history.with_history_in_place, measures=[history.TRANSACTIONS]
    ),
}

# The feature that is summed to produce each stage's control total.
_CONTROL_FEATURES = {
    "counts": "n_invoices",
    "delays": "tenure_days",
    "amounts": "amount_late_major_all",
    "transactions": "txn_late_major_all",
}


def with_features(ledger: DataFrame, size_hint: int | None = None) -> DataFrame:
    """Add all history features to every ledger row, with a single shuffle by company.

    ``size_hint`` is an estimated row count for sizing partitions. If omitted, the ledger is counted.
    """
    # Each step sorts its input. Add the few delay features first to avoid sorting wide rows.
    delays_df = delays.with_delay_features(
        history.repartition_by_company(ledger, size_hint)
    )
    df = history.with_history_in_place(
        delays_df, history.MEASURES, delays.DELAY_FEATURES
    )
    other_cols = [name for name in df.columns if name not in delays.DELAY_FEATURES]
    return df.selectExpr(*other_cols, *delays.DELAY_FEATURES)


def build_in_stages(ledger: DataFrame, store: StageStore) -> Iterator[Stage]:
    """Add the history features one family at a time, yielding each stage once it is persisted.

    Only the narrow ledger is shuffled. Stage outputs are bucketed by company, so the next stage
    and the profile join reuse that partitioning.
    """
    n_buckets = ledger.count() // tasks.ROWS_PER_TASK + 1
    df = ledger
    bucket_spec = BucketSpec.at_least(ledger.sparkSession, n_buckets, *LEDGER_KEY)
    for name, add_features in FEATURE_STAGES.items():
        stage = store.run(
            name, partial(add_features, bucket_spec.dealt(df)), bucket_spec
        )
        df = stage.rows
        yield stage


def build_stage_report(stages: Iterable[Stage]) -> DataFrame:
    """Report each persisted stage's reuse status, row and column counts, and control total."""
    summaries = [
        stage.rows.agg(
            lit(stage_no).alias("stage_no"),
            lit(stage.name).alias("stage"),
            lit(stage.reused).alias("reused"),
            count("*").alias("n_rows"),
            lit(len(stage.rows.columns)).alias("n_columns"),
            coalesce(F.sum(_CONTROL_FEATURES[stage.name]), lit(0.0)).alias("total"),
        )
        for stage_no, stage in enumerate(stages, start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def compute_latest_features(ledger: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each company's latest ledger row with its history features.

    Matches the corresponding row of ``with_features``, but needs only one aggregation.
    """
    group_keys = [*within, "company_id"]
    latest_first = (
        Window.partitionBy(*group_keys)
        .orderBy(desc("due_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = ledger.select(
        "*",
        (row_number().over(latest_first) - 1).alias("_places_before"),
        datediff(first("due_date").over(latest_first), "due_date").alias(
            "_days_before"
        ),
        first("issue_date").over(latest_first).alias("_as_of"),
    )
    agg_exprs = [
        *[f"max_by({name}, due_date) AS _last_{name}" for name in LEDGER.names[1:]],
        "max(_days_before) AS tenure_days",
        *history.total_aggregates("_as_of"),
        *delays.summary_aggregates("_days_before", "_places_before"),
    ]
    totals = ranked.groupBy(*group_keys).agg(*map(expr, agg_exprs))
    return (
        history.with_derived_features(totals)
        .selectExpr("*", *delays.statistics_from_summaries())
        .selectExpr(
            *group_keys,
            *[f"_last_{name} AS {name}" for name in LEDGER.names[1:]],
            *HISTORY_FEATURES,
        )
    )


def drop_warm_up_rows(df: DataFrame) -> DataFrame:
    """Drop warm-up rows. Call this after building features, so they still count as history."""
    return df.where(col("tenure_days") > WARM_UP_DAYS)


def with_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the company profiles. ``df`` must have at most one row per company and day."""
    # If both sides are partitioned by company, Spark reshuffles the one with fewer partitions.
    # Coalescing discards the profiles' partitioning, so they are shuffled instead of the wide rows.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(profiles.coalesce(n_partitions), "company_id", "left")


def build_training_table(features_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the keys, outcome and all features, excluding columns that would leak the target."""
    training_df = drop_warm_up_rows(features_df).selectExpr(
        *LEDGER_KEY, "outcome", *HISTORY_FEATURES
    )
    return with_profile(training_df, profiles)


def build_training_rows(
    ledger: DataFrame,
    profiles: DataFrame,
    wanted: Sequence[str] = FEATURES,
    size_hint: int | None = None,
) -> DataFrame:
    """Compute the ``build_training_table`` rows with the ``wanted`` features from the ledger.

    Profiles are joined while rows are narrow, and history is then aggregated in Arrow batches, so
    no row is shuffled or sorted after its features are added. ``size_hint`` is an estimated row
    count for sizing partitions. If omitted, the ledger is counted.
    """
    n_rows = ledger.count() if size_hint is None else size_hint
    df = with_profile(history.repartition_by_company(ledger, n_rows), profiles)
    formulas = dict(
        reversed(sql.rsplit(" AS ", 1)) for sql in delays.statistics_from_summaries()
    )
    for measure in history.MEASURES:
        formulas.update(measure.derived)
    exprs = {
        name: formulas.get(name, name) for name in [*LEDGER_KEY, "outcome", *wanted]
    }
    required = {"tenure_days", *re.findall(r"\w+", " ".join(exprs.values()))}
    keep_cols = [name for name in exprs if name in df.columns]
    agg_df = _aggregate_by_batch(
        history.repartition_by_company(df, n_rows), keep_cols, required
    )
    return drop_warm_up_rows(agg_df).selectExpr(
        *[f"{sql} AS {name}" for name, sql in exprs.items()]
    )


def pack_history(df: DataFrame) -> DataFrame:
    """Replace the history features with a single ``history`` array, ordered by feature name."""
    array_expr = (
        f"CAST(array({', '.join(HISTORY_FEATURES)}) AS array<double>) AS history"
    )
    exprs = (array_expr if name in HISTORY_FEATURES else name for name in df.columns)
    return df.selectExpr(*dict.fromkeys(exprs))


def _aggregate_by_batch(
    df: DataFrame, keep_cols: Sequence[str], required: Collection[str]
) -> DataFrame:
    """Return ``keep_cols`` with the ``required`` totals and delay summaries.

    ``df`` must already be partitioned by company.
    """
    dtypes = {"tenure_days": INT, "n_invoices": LONG}
    value_exprs = {}
    total_specs = []
    summary_specs = []
    for measure, outcome in product(history.MEASURES, PAID_OUTCOMES):
        all_windows = {
            measure.total(outcome, x): days for x, days in history.HORIZONS.items()
        }
        if windows := {
            name: days for name, days in all_windows.items() if name in required
        }:
            # Sum monetary amounts as integer cents.
            is_money, column = measure == history.AMOUNTS, f"_{measure.prefix}"
            value_exprs[column] = (
                f"bigint({measure.value}{' * 100' if is_money else ''}) AS {column}"
            )
            dtypes.update(dict.fromkeys(windows, DOUBLE if is_money else LONG))
            total_specs.append(
                (column, outcome, measure.ages_from, list(windows.values()), is_money)
            )
    for horizon, days in history.HORIZONS.items():
        if stats := [
            stat for stat in delays.SUMMARIES if f"_{stat}_{horizon}" in required
        ]:
            dtypes.update(
                {f"_{x}_{horizon}": DOUBLE if x == "median" else LONG for x in stats}
            )
            summary_specs.append((days, stats))
    output_cols = [*keep_cols, *dtypes]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_company(batches):
            timeline = Timeline(batch)
            arrays = [timeline.tenure().astype(np.int32), timeline.n_matured()]
            for *total_args, is_money in total_specs:
                sums = timeline.totals(*total_args)
                arrays += [
                    (x / 100).astype(float) if is_money else x.astype(np.int64)
                    for x in sums
                ]
            for days, stats in summary_specs:
                summary_fns = timeline.delay_summaries(days)
                arrays += [summary_fns[stat]() for stat in stats]
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *arrays], output_cols
            )

    input_df = df.selectExpr(
        *keep_cols, "issue_date", "maturity_date", "delay", *value_exprs.values()
    )
    schema = StructType([*input_df.select(*keep_cols).schema, *build_schema(**dtypes)])
    return input_df.sortWithinPartitions(*LEDGER_KEY).mapInArrow(
        aggregate_batches, schema
    )
