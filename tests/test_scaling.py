"""Tests of the operators that handle skewed keys and large groups, and of the main query plans."""

import random
import re
from collections import Counter
from itertools import accumulate, islice, pairwise

import pytest
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from duewatch.operators import features, joins
from duewatch.operators.components import connected_components
from duewatch.operators.joins import bloom_prefilter, lookup_join, compute_salt_counts
from duewatch.operators.monitoring import match_scores_to_payments
from duewatch.operators.ordering import with_running_totals, with_position
from duewatch.plans import extraction, extraction_sql, features_sql
from duewatch.plans.accounts import load_or_build_profiles
from duewatch.plans.features import feature_stage_store, build_lazy_training_table
from duewatch.plans.invoices import get_or_build_ledger
from duewatch.plans.reports import collection_worklist
from duewatch.plans.workspace import Workspace
from duewatch.session import meanwhile
from duewatch.sources import stages
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 = 0 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 40_000, numPartitions=8).selectExpr(
        key_expr, "id % 3 AS payload"
    )


def explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 30_000, 7).selectExpr("int(id) AS key", "-id AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = lookup_join(skewed, spark.range(40_000).toDF("key"), ["key"], "left")
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.3 * sum(sizes)


def test_salt_counts_cover_only_hot_keys_and_scale_with_frequency(spark, skewed):
    assert compute_salt_counts(spark.range(200_000), col("id")) == {}
    salt_counts = compute_salt_counts(skewed, coalesce("key", lit(-1)))
    assert salt_counts.keys() == {7} and 8 <= salt_counts[7] <= 9


def test_salted_lookup_preserves_column_pruning(
    spark, medium_data, as_if_large, capsys
):
    invoices_df = spark.read.parquet(f"{medium_data}/invoices.parquet")
    modes_df = spark.range(3).selectExpr("int(id) AS modalidade_da_frota")
    plan = explain_plan(
        lookup_join(invoices_df, modes_df, modes_df.columns).select("invoice_id"),
        capsys,
    )
    assert "_salt" in plan and "observacao" not in plan


@pytest.mark.parametrize(("text_length", "broadcast"), [(10, True), (1_000, False)])
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, skewed, as_if_large, capsys, text_length, broadcast
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")
    keys_df = spark.range(5_000).where("id % 100 = 0")
    lookup_df = keys_df.selectExpr("id AS key", f"repeat('x', {text_length}) AS text")
    assert (
        "Broadcast" in explain_plan(lookup_join(skewed, lookup_df, ["key"]), capsys)
    ) == broadcast


@pytest.mark.parametrize(("max_blocks", "most_strangers"), [(2**20, 0.02), (200, 0.25)])
def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, capsys, max_blocks, most_strangers
):
    monkeypatch.setattr(joins, "_MAX_BLOCKS", max_blocks)
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    filtered_df = bloom_prefilter(spark.range(200_000), keys_df, ["id"])
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 20_000 and false_positives < most_strangers * 180_000
    assert (
        explain_plan(filtered_df, capsys).count("Exchange hashpartitioning") == 1
    ), "only the filter's own"


def test_unmatched_invoices_are_filtered_before_shuffle(
    spark, medium_data, as_if_large, monkeypatch
):
    shuffled_counts = []
    salted_join = joins.salted_join

    def salted_join_spy(df, *args):
        shuffled_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    extract_df = extraction.recent_billing_extract(spark, medium_data)
    assert_matches_sql(extract_df, extraction_sql.RECENT_EXTRACT, medium_data)
    n_unmatched = (
        Workspace(spark, medium_data).input("invoices").count() - extract_df.count()
    )
    assert 0 <= shuffled_counts[0] - extract_df.count() < 0.05 * n_unmatched


def test_payment_matching_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    key_exprs = ["string(key) AS company_id", "DATE '2023-08-01' AS due_date"]
    timestamp = "TIMESTAMP_NTZ '2023-08-01'"
    payment_exprs = [
        "1 AS update_id",
        "1 AS invoice_id",
        "0 AS delay",
        "'on_time' AS outcome",
    ]
    payments_df = skewed.selectExpr(
        *key_exprs, *payment_exprs, f"{timestamp} AS data_consulta"
    )
    keys_df = spark.range(40_000).toDF("key")
    scores_df = keys_df.selectExpr(
        *key_exprs, "key AS score_id", "0.5D AS score", f"{timestamp} AS scored_at"
    )
    matched_df = match_scores_to_payments(scores_df, payments_df)
    sizes = [
        size for _, size in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.4 * sum(sizes)


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), n, rng.randint(-5, 9))
        for n in range(900)
    ]
    df = make_df(spark, rows, "name string, n int, value int")
    actual = (
        with_running_totals(df, ["name"], [desc("n")], ["value"])
        .orderBy(desc("n"))
        .collect()
    )
    assert len(actual) == len(rows)
    for name in ("big", "small", None):
        group = [row for row in actual if row.name == name]
        expected_totals = list(accumulate(row.value for row in group))
        assert [row.value_running for row in group] == expected_totals
        assert {row.value_total for row in group} == {expected_totals[-1]}


def test_positions_without_group_keys(spark, as_if_large):
    actual = with_position(spark.range(500), [], [desc("id")]).collect()
    assert sorted(actual) == [(n, 500 - n) for n in range(500)]


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *pairwise(range(20)),
        *pairwise(shuffled_nodes),
        (50, 51),
        (51, 52),
        (52, 50),
        (60, 60),
    ]
    star_edges = [(999, n) for n in range(200, 500)]
    edges_df = make_df(
        spark,
        [(max(pair), min(pair)) for pair in edges + star_edges],
        "high int, low int",
    )
    roots = dict(connected_components(edges_df).collect())
    assert Counter(roots.values()) == {0: 19, 50: 2, 100: 39, 200: 300}
    assert roots == {
        node: max(n for n in (0, 50, 100, 200) if n < node) for node in roots
    }


def test_worklist_limit_is_applied_before_shuffle(spark, small_data, capsys):
    plan = explain_plan(collection_worklist(spark, small_data), capsys)
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)


def test_training_table_compiles_to_single_native_plan(spark, small_data, capsys):
    plan = explain_plan(build_lazy_training_table(Workspace(spark, small_data)), capsys)
    for forbidden in (
        "Python",
        "InArrow",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") == 3
    assert "observacao" not in plan


def test_background_job_inherits_scheduler_pool_and_propagates_errors(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "features")
    try:
        with meanwhile(
            spark, lambda: sc.getLocalProperty(pool_property)
        ) as pool_future:
            with meanwhile(spark, lambda: 1 / 0) as failing_future:
                assert spark.range(3).count() == 3
    finally:
        sc.setLocalProperty(pool_property, None)
    assert pool_future.done() and pool_future.result() == "features"
    with pytest.raises(ZeroDivisionError):
        failing_future.result()


def test_feature_stages_are_not_reshuffled_even_after_restart(
    spark, small_data, tmp_path, as_if_large, monkeypatch, capsys
):
    exchange_counts = []
    save_table = stages.save_table

    def save_table_spy(df, *args, **kwargs):
        exchange_counts.append(explain_plan(df, capsys).count("Exchange"))
        return save_table(df, *args, **kwargs)

    def run_stages(session):
        workspace = Workspace(session, small_data, str(tmp_path / "a b's"))
        return features.build_in_stages(
            get_or_build_ledger(workspace), feature_stage_store(workspace)
        )

    monkeypatch.setattr(stages, "save_table", save_table_spy)
    interrupted = list(islice(run_stages(spark.newSession()), 2))
    resumed = list(run_stages(spark))
    assert [stage.reused for stage in interrupted + resumed] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert exchange_counts == [1, 0, 0, 0]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    table = features.build_training_table(
        resumed[-1].rows, load_or_build_profiles(Workspace(spark, small_data))
    )
    assert (
        explain_plan(table, capsys).count("Exchange") == 1
    ), "only that of the profiles"
    assert_matches_sql(
        features.pack_history(table), features_sql.PACKED_TRAINING_TABLE, small_data
    )
