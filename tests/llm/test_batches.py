"""Tests for the low-level helpers that operators run inside Spark tasks."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import arrays, exchange, linking
from duewatch.llm.batches import split_tables
from duewatch.llm.texts import WordUnits
from tests.builders import make_df
from tests.llm.corpora import reference_connected_components, split_words

texts = st.lists(
    st.none() | st.text("aZ[@é\x00\x1f \t\n\r\x0b\x0c ", max_size=30), max_size=8
)


@settings(deadline=None)
@given(texts, st.booleans())
def test_word_splitting_matches_regex_reference(batch, lower):
    words = WordUnits.of(pa.array(["skipped", *batch], pa.string())[1:], lower)
    tokens = [word.decode()[:-1] for word in words.each().to_pylist()]
    actual = [tokens[start:end] for start, end in pairwise(words.offsets)]
    assert actual == [split_words(text, lower) for text in batch]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=24).map(bytes))
def test_substrings_and_hashes_match_python_slices(data):
    ranges = [(a, b - a) for a in range(len(data) + 1) for b in range(a, len(data) + 1)]
    starts, sizes = np.array(ranges).T
    expected = [data[start : start + size] for start, size in ranges]
    values = np.frombuffer(data, np.uint8)
    assert arrays.substrings(values, starts, sizes).to_pylist() == expected
    hashes = arrays.substring_hashes(values, starts, sizes)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 20), st.integers(-5, 20))))
def test_star_edges_preserve_connected_components(edges):
    star_edges = linking.to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    roots = reference_connected_components(range(-5, 21), edges)
    assert dict(zip(*star_edges.to_pydict().values())) == {
        n: r for n, r in roots.items() if n != r
    }


def test_split_tables_keeps_all_rows_intact():
    table = pa.table({"text": ["x" * 3000, None, "y" * 50_000, "", "z" * 3000]})
    chunks = list(split_tables([table], 4000))
    assert len(chunks) == 3 and pa.concat_tables(chunks).equals(table)


def test_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 4)
    edges = make_df(
        spark, [(n + 1, n) for n in range(12) if n != 5], linking.EDGE_SCHEMA
    ).repartition(3)
    roots = dict(linking.find_component_roots(edges).collect())
    assert roots == {n: 0 if n < 6 else 6 for n in range(13) if n not in (0, 6)}


@pytest.mark.parametrize(("per_task", "shuffles"), [(32, 1), (3, 2), (1, 3)])
def test_routes_records_to_shards_with_minimal_shuffles(
    spark, monkeypatch, per_task, shuffles
):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    monkeypatch.setattr(exchange, "SHARDS_PER_TASK", per_task)

    def assign_shards(tables):
        return (
            table.append_column("shard", [table["id"].to_numpy() % 37])
            for table in tables
        )

    def aggregate_shard(tables):
        ids = pa.concat_tables(tables)["id"].to_numpy()
        yield pa.table(
            {"shard": ids[:1] % 37, "n": [len(set(ids))], "kinds": [len(set(ids % 37))]}
        )

    blocks = exchange.shuffle_write(spark.range(5000), assign_shards, 37)
    result_df = exchange.shuffle_read(
        blocks, aggregate_shard, "shard int, n int, kinds int", 37
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    shard_sizes = Counter(n % 37 for n in range(5000))
    assert sorted(result_df.collect()) == [
        (shard, shard_sizes[shard], 1) for shard in range(37)
    ]
