"""Exact passage deduplication across documents, using prefix-partitioned suffix trees.

The word-level suffix tree of a corpus is far too large for one machine. ``prefix_groups``
partitions the suffixes by variable-length prefix into groups that fit in memory, and each task
builds the subtrees for its prefixes. The tree is sparse: it contains only the suffixes sampled by
``fragments``.

An internal node represents a right-maximal repeat. Grouping its leaves by their preceding words
makes it left-maximal too. A node of depth d whose leaves also share the preceding ``length - d``
words is a repeated window. Words are compared exactly, never by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duewatch.llm import arrays
from duewatch.llm.batches import MB, Tables, map_tables, split_tables
from duewatch.llm.fragments import (
    SPAN_SCHEMA,
    FragmentBatch,
    RepeatTracker,
    Windows,
    find_gaps,
    merge_spans,
    with_spans,
)
from duewatch.llm.frames import select_id_and_text
from duewatch.llm.prefix_groups import FragmentSource, search_groups
from duewatch.llm.texts import WordUnits, is_space
from duewatch.sources.scratch import scratch_space, scratch_table


def find_repeated_passages(
    docs: DataFrame, length: int = 50, seed: int = 8, group_bytes: int = 4 * MB
) -> DataFrame:
    """Find and remove every ``length``-word window that also occurs in a document with a lower ID.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based,
    end-exclusive word offsets) and the remaining ``text`` for each row. Retained words keep their
    trailing whitespace. Matching uses the original input, and repeats within a single document are
    preserved. ``seed`` is the maximum prefix length used to partition suffixes; neither it nor
    ``group_bytes`` affects the result.

    Null text is returned as empty, and long text is never truncated. Rows with a null ID are
    excluded from matching and left unchanged. Rows that share an ID count as one document, whose
    spans are removed from each of them. Other columns are ignored; empty input gives empty output.
    """
    windows = Windows(WordUnits, length, min(seed, length))
    sources = [FragmentSource.of_documents(docs, windows)]
    prefix_lengths = range(1, windows.seed + 1)
    with scratch_space(docs.sparkSession):
        matches = search_groups(
            sources,
            windows,
            prefix_lengths,
            group_bytes,
            _find_repeats_bottom_up,
            SPAN_SCHEMA,
        )
        spans = scratch_table(merge_spans(matches))
    docs_with_spans = with_spans(select_id_and_text(docs), spans, "spans")
    schema = (
        f"{docs_with_spans.schema.toNullable().toDDL()}, n_words long, n_removed long"
    )
    return map_tables(docs_with_spans, _remove_word_spans, schema).select(
        "doc_id", "n_words", "n_removed", "spans", col("text").cast("string")
    )


class SuffixTree:
    """Pointer-free subtrees over a set of anchored suffixes.

    ``leaves`` is the suffix array and ``forks`` is the longest common prefix (LCP) array:
    ``forks[i]`` is the depth, in words, of the lowest common ancestor of leaves i - 1 and i.
    """

    def __init__(self, fragments: FragmentBatch):
        suffixes = fragments.units.substrings(fragments.anchors, fragments.suffix_sizes)
        self.words = arrays.factorize(fragments.units.each())
        self.leaves = pc.sort_indices(suffixes).to_numpy().astype(np.int64)
        starts = fragments.anchors[self.leaves]
        sizes = fragments.suffix_sizes[self.leaves]
        self.forks = np.zeros(len(starts), np.int64)
        active = np.arange(1, len(starts))
        for depth in range(fragments.windows.length):
            active = active[np.minimum(sizes[active - 1], sizes[active]) > depth]
            left = self.words[starts[active - 1] + depth]
            right = self.words[starts[active] + depth]
            active = active[left == right]
            self.forks[active] += 1

    def nodes(self, depth: int) -> np.ndarray:
        """Return the ID of each leaf's highest ancestor with a depth of at least ``depth``."""
        return np.cumsum(self.forks < depth)


def _find_repeats_bottom_up(group: FragmentBatch) -> Tables:
    """Find repeats by traversing the tree bottom-up, adding one word of left context per step."""
    length = group.windows.length
    seed = group.windows.seed
    # Skip seeds that occur only once, since their subtrees have no internal nodes.
    has_duplicate_seed = arrays.is_duplicated(
        arrays.factorize(group.units.substrings(group.anchors, seed))
    )
    fragments = FragmentBatch(group.table.filter(has_duplicate_seed), group.windows)
    tree = SuffixTree(fragments)
    repeats = RepeatTracker(fragments)
    anchors = fragments.anchors[tree.leaves]
    leads = fragments.leads[tree.leaves]
    active = np.arange(len(anchors))
    context_ids = tree.nodes(seed)
    for lead in range(length - seed + 1):
        node_ids = tree.nodes(length - lead)[active]
        repeats.note(
            tree.leaves[active], lead, arrays.factorize(node_ids << 32 | context_ids)
        )
        can_extend = arrays.is_duplicated(context_ids) & (leads[active] > lead)
        active = active[can_extend]
        context_ids = arrays.factorize(
            context_ids[can_extend] << 32 | tree.words[anchors[active] - lead - 1]
        )
    yield repeats.spans()


def _remove_word_spans(tables: Tables) -> Tables:
    for table in split_tables(tables):
        n_words = WordUnits.of(table["text"]).sizes
        n_removed = np.zeros_like(n_words)
        texts = table["text"].fill_null(b"").to_pylist()
        for row, spans in enumerate(table["spans"].to_pylist()):
            if spans:
                retained_ranges = find_gaps(spans, n_words[row])
                n_removed[row] = n_words[row] - sum(
                    end - start for start, end in retained_ranges
                )
                texts[row] = _extract_word_ranges(texts[row], retained_ranges)
        columns = {
            "text": pa.array(texts, pa.binary()),
            "n_words": n_words,
            "n_removed": n_removed,
        }
        yield pa.table({"doc_id": table["doc_id"], "spans": table["spans"], **columns})


def _extract_word_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    space_mask = is_space(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(
        np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(text)
    )
    word_offsets[0] = 0
    return b"".join(
        text[word_offsets[start] : word_offsets[end]] for start, end in ranges
    )
