"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from duewatch import cli
from duewatch.llm import jobs, jobs_sql
from duewatch.sources.scratch import scratch_table
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table, split_words


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def join_held_out_rows(table_name, result, data_dir):
    rows = result.toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows.doc_id
    ]
    return rows[rows.held_out].merge(
        pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.cut_repeated_bytes, jobs_sql.BYTE_DEDUP_SQL),
        (jobs.cut_repeated_passages, jobs_sql.PASSAGE_DEDUP_SQL),
        (jobs.group_similar_documents, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.group_similar_embeddings, jobs_sql.EMBEDDING_GROUPS_SQL),
        (jobs.apply_quality_rules, jobs_sql.TEXT_METRICS_SQL),
        (jobs.mine_hard_negatives, jobs_sql.HARD_NEGATIVES_SQL),
    ],
    ids=["bytes", "passages", "documents", "embeddings", "measures", "negatives"],
)
def test_job_matches_reference_sql(spark, small_data, job, sql):
    expected = run_sql(sql, small_data)
    assert_same_rows(job(spark, small_data).select(expected.column_names), expected)


def test_unigram_baseline_matches_sql_and_model_outperforms_it(spark, small_data):
    scores = jobs.score_likelihood(spark, small_data)
    held_out_ids = tuple(
        n for n in range(scores.count()) if zlib.crc32(str(n).encode()) % 7 == 2
    )
    expected = run_sql(
        jobs_sql.unigram_scores_sql(f"doc_id NOT IN {held_out_ids}"), small_data
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.where("held_out").toPandas()
    assert (
        set(held_out.doc_id) == set(held_out_ids)
        and held_out.score.sum() > held_out.base_score.sum()
    )


def test_predicts_quality_of_held_out_documents(spark, medium_data):
    held_out = join_held_out_rows(
        "labels", jobs.score_quality(spark, medium_data), medium_data
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_predicts_language_of_held_out_documents(spark, medium_data):
    held_out = join_held_out_rows(
        "documents", jobs.identify_languages(spark, medium_data), medium_data
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_packing_uses_near_minimal_sequence_count(spark, medium_data):
    pieces = jobs.pack_documents(spark, medium_data).toPandas()
    assert (
        pieces.sequence_id.nunique() <= pieces.length.sum() // jobs.SEQUENCE_TOKENS + 2
    )
    assert pieces.groupby("sequence_id").length.sum().max() == jobs.SEQUENCE_TOKENS


def test_mixture_meets_token_budget_and_approximates_domain_weights(spark, medium_data):
    sampled = jobs.mix_sources(spark, medium_data).toPandas()
    leaves = sampled.groupby(["lang", "source"])
    tokens = sampled.groupby("domain").n_tokens.sum()
    texts = pd.read_parquet(Path(medium_data, "documents.parquet")).text
    assert tokens.sum() == sum(len(split_words(text)) + 1 for text in texts)
    assert (leaves.n_tokens.sum() == leaves.leaf_budget.max()).all()
    assert leaves.is_cut.sum().max() == 1
    assert dict(tokens / tokens.sum()) == pytest.approx(
        jobs.SOURCE_TREE[0].weights, abs=0.03
    )


def test_cli_exposes_all_jobs():
    assert len(cli.discover_jobs([jobs])) == 13
    assert "pack_documents" in cli.build_parser([jobs]).format_help()


def test_each_pipeline_stage_applies_its_transformation(spark, small_data):
    sample = pd.read_parquet(Path(small_data, "documents.parquet"))
    base_text = sample.text[
        sample.text.map(lambda text: len(set(text.split()))).idxmax()
    ]
    # Synthetic test data: a near duplicate, a quotation, and edge-case texts.
    synthetic = [
        f"{base_text} end",
        f"This opens a quotation: {base_text[200:900]}",
        *EDGE_CASE_TEXTS,
    ]
    rows = sample.values.tolist() + [
        (n, text, None, None, 0) for n, text in enumerate(synthetic, 1000)
    ]
    docs = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, small_data))
        assert docs.columns == columns
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    identified, deduplicated, trimmed, mixed = stage_outputs
    assert {1000, 1001} <= identified.keys() and identified.keys().isdisjoint(
        range(1002, 1005)
    )
    assert len(identified.keys() & set(sample.doc_id)) >= 0.99 * len(sample)
    assert 1000 not in deduplicated and deduplicated[1001] == synthetic[1]
    assert trimmed[1001].strip() == "This opens a quotation:"
    assert mixed.items() < trimmed.items() and len(mixed) > len(trimmed) / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_data)
    assert sorted(row.doc_id for row in packed.where("piece = 0").collect()) == sorted(
        mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_duplicates_nulls_and_long_text(spark, name, stage):
    rng = random.Random(0)
    texts = [
        random_text(rng, 200_000),
        *(random_text(rng, 300) for _ in range(20)),
        None,
        "",
    ]
    rows = [(n, text, "en", "src0", 0) for n, text in enumerate(texts)]
    rows += [*rows[1:21], (None, random_text(rng, 30), None, None, None)]
    docs = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    result = stage(spark, docs, "unused")
    input_counts = Counter(row[:2] for row in rows)
    if name == "packing":
        pieces = Counter(result.select("doc_id", "piece").collect())
        assert (
            all(pieces[doc_id, 0] == n for (doc_id, _), n in input_counts.items())
            and pieces[0, 48]
        )
        return
    output_counts = Counter(result.select("doc_id", "text").collect())
    assert (
        result.columns == docs.columns
        and output_counts
        and output_counts.items() <= input_counts.items()
    )
    if name != "mixing":
        assert list(input_counts - output_counts) == (
            [(21, None), (22, "")] if name == "language_id" else []
        )


def test_pipeline_handles_empty_corpus(spark, small_data, tmp_path):
    empty_df = spark.read.parquet(f"{small_data}/documents.parquet").limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
