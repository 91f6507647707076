"""Near-duplicate detection using LSH banding over HyperMinHash sketches of word shingles.

Documents that share a band key form a bucket. Buckets are neither capped nor exploded into pairs:

1. Documents with identical shingle sets are deduplicated, keeping the smallest ID.
2. Every member of a bucket is compared with its first member. This connects most near-duplicate
   groups in linear time, regardless of their size.
3. Buckets that still span multiple components are merged when the same documents collide in many
   bands, so those documents are assigned to tiles once rather than once per band.
4. In a large bucket, each document is first compared with a few neighbours. Documents with too much
   unique text to match, such as pages generated from one template, are then pruned.
5. The remaining pairs are compared, skipping those already in the same component.

Comparisons run in tiles of bounded size. A pair must pass the collision-corrected Jaccard estimate
before it is verified on the full sets, and a tile emits only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duewatch.llm import arrays
from duewatch.llm.batches import Tables, map_groups, map_tables, split_tables
from duewatch.llm.frames import (
    select_id_and_text,
    hint_shuffle_join,
    shuffle_partitions,
)
from duewatch.llm.hyperminhash import HyperMinHash
from duewatch.llm.linking import EDGE_SCHEMA, find_component_roots
from duewatch.llm.texts import WordUnits
from duewatch.operators.joins import salted_join
from duewatch.sources.scratch import scratch_space, scratch_table

# Each side of a tile holds about TILE_SHINGLES shingles. A document counts as at least _MIN_LOAD
# shingles, which also bounds the number of pairs per tile.
TILE_SHINGLES = 2**21
_MIN_LOAD = 2**9

# For parallelism, members outside a bucket's largest component are split into up to _DEFAULT_BLOCKS
# blocks of at least _SMALL_BLOCK_LOAD. More blocks, and so more replication per document, are needed
# only once their load exceeds that many full tile sides.
_DEFAULT_BLOCKS = 8
_SMALL_BLOCK_LOAD = 32 * _MIN_LOAD

# A large side compared with only a few documents is split into smaller blocks, down to this multiple
# of the small side's load. This balances the tasks, and replicating the small side adds little shuffle.
_SIDE_RATIO = 4

# A bucket is large if it has more components than a tile side can hold documents. Each of its
# members is first compared with about _NEIGHBOURS others.
_LARGE_BUCKET_SIZE = TILE_SHINGLES // _MIN_LOAD
_NEIGHBOURS = 64

# Above this pair count, a tile first bounds overlaps using its _COMMON_SHINGLES most frequent shingles.
_PAIR_COUNT_THRESHOLD = 2**12
_COMMON_SHINGLES = 1024

# Pairs estimated up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
)
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, registers binary, shingles binary"
_SHINGLE_SCHEMA = "doc_id long, component long, n_shingles long, shingle long"

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose ``words``-word shingle sets have at least ``percent`` Jaccard similarity."""

    words: int = 5
    percent: int = 80
    sketch: HyperMinHash = HyperMinHash()

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the overlap must be 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts."""
        words = WordUnits.of(texts, lower=True)
        widths = np.minimum(words.sizes, self.words)
        counts = np.where(widths > 0, words.sizes - widths + 1, 0)
        starts = np.repeat(words.offsets[:-1], counts) + arrays.positions_in_list(
            counts
        )
        hashes = words.hashes(starts, np.repeat(widths, counts))
        offsets = arrays.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], arrays.list_sums(is_first[:-1], offsets)

    def describe(self, documents: Tables) -> Tables:
        """Compute each document's shingle set, 128-bit set fingerprint, sketch and band keys."""
        for batch in split_tables(documents):
            shingles, sizes = self.shingle_sets(batch["text"])
            offsets, registers = arrays.sizes_to_offsets(sizes), self.sketch.registers(
                shingles, sizes
            )
            hash_sums = [
                arrays.list_sums(hashes, offsets)
                for hashes in (shingles, arrays.mix64(shingles))
            ]
            yield pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": arrays.rows_as_binary(np.column_stack(hash_sums)),
                    "bands": arrays.rows_as_lists(self.sketch.band_keys(registers)),
                    "registers": arrays.rows_as_binary(registers),
                    "shingles": arrays.as_binary(shingles, offsets),
                }
            )

    def verify(self, tile: pa.Table) -> Tables:
        """Yield edges between a tile's components, verified by exact Jaccard similarity."""
        shingles, offsets = arrays.from_binary(tile["shingles"], np.uint64)
        sizes = np.diff(offsets)
        old_labels = tile["component"].to_numpy()
        new_labels = old_labels.copy()
        for row, candidates in self._likely_partners(tile, new_labels):
            probe_set = shingles[offsets[row] : offsets[row + 1]]
            counts = sizes[candidates]
            candidate_sets = shingles[
                np.repeat(offsets[candidates], counts)
                + arrays.positions_in_list(counts)
            ]
            is_shared = (
                probe_set.take(np.searchsorted(probe_set, candidate_sets), mode="clip")
                == candidate_sets
            )
            overlap = arrays.list_sums(is_shared, arrays.sizes_to_offsets(counts))
            matches = candidates[
                100 * overlap >= self.percent * (len(probe_set) + counts - overlap)
            ]
            merged_labels = new_labels[np.append(matches, row)]
            new_labels[np.isin(new_labels, merged_labels)] = merged_labels.min()
        yield pa.table({"high": old_labels, "low": new_labels}).filter(
            old_labels != new_labels
        )

    def _likely_partners(
        self, tile: pa.Table, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row with its candidates in other components that pass the Jaccard estimate.

        The ``asks`` column flags probe rows, and ``answers`` flags the rows to compare them with.
        """
        registers = arrays.rows_from_binary(
            tile["registers"], np.uint16, self.sketch.buckets
        )
        sizes, is_probe, is_target = (
            tile[name].to_numpy() for name in ("n_shingles", "asks", "answers")
        )
        probabilities = self.sketch.zero_count_chances(sizes)
        threshold = self.percent / 100
        for row, max_overlap in _overlap_bounds(tile, np.flatnonzero(is_probe)):
            can_match = is_target & (
                100 * max_overlap >= self.percent * (sizes + sizes[row] - max_overlap)
            )
            candidates = np.flatnonzero(can_match & (components != components[row]))
            if not len(candidates):
                continue
            estimates, n_used = self.sketch.jaccard(
                registers[row],
                registers[candidates],
                probabilities[candidates] @ probabilities[row],
            )
            margin = _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used)
            if len(likely_matches := candidates[estimates >= threshold - margin]):
                yield row, likely_matches


def _overlap_bounds(
    tile: pa.Table, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``rows`` with an upper bound on its intersection size with every set in the tile.

    A matrix product counts the most frequent shingles exactly. The remaining overlap is bounded by
    the smaller of the two sets' counts of other shingles that occur more than once in the tile.
    """
    shingles, offsets = arrays.from_binary(tile["shingles"], np.uint64)
    n_remaining = np.diff(offsets)
    incidence = np.zeros((len(tile), 0), np.float32)
    if len(rows) * len(tile) > _PAIR_COUNT_THRESHOLD:
        codes = arrays.factorize(shingles)
        counts = np.bincount(codes)
        ranks = np.argsort(np.argsort(-counts))[codes]
        n_shared = np.count_nonzero(counts > 1)
        incidence = np.zeros((len(tile), min(n_shared, _COMMON_SHINGLES)), np.float32)
        is_common = ranks < incidence.shape[1]
        incidence[arrays.parent_indices(n_remaining)[is_common], ranks[is_common]] = 1
        n_remaining = arrays.list_sums(~is_common & (ranks < n_shared), offsets)
    for chunk in np.array_split(rows, len(rows) // 256 + 1):
        for row, common_overlap in zip(chunk, incidence[chunk] @ incidence.T):
            yield row, common_overlap.astype(np.int64) + np.minimum(
                n_remaining, n_remaining[row]
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest ID) and ``kept``.

    ASCII letters are lowercased. A text shorter than the shingle width forms a single shingle. Null
    texts and texts without words never match. Neither do rows with a null ID, which are kept with a
    null component. Texts are compared without truncation, and the threshold is inclusive. Rows with
    a duplicate ID each get a result but count as one document for matching. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with scratch_space(docs.sparkSession) as materialize:
        signatures = materialize(
            map_tables(texts, similarity.describe, _SIGNATURE_SCHEMA)
        )
        distinct_docs = materialize(
            signatures.where(is_linkable)
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
        )
        roots = _find_duplicate_components(
            texts, distinct_docs, similarity, materialize
        )
        components = _with_component(distinct_docs, roots).select(
            "fingerprint", "component"
        )
        labelled = salted_join(
            signatures.where(is_linkable), components, ["fingerprint"], "inner"
        )
        all_docs = labelled.unionByName(
            signatures.where(~is_linkable), allowMissingColumns=True
        )
        component = coalesce("component", "doc_id")
        is_kept = component.eqNullSafe(col("doc_id")).alias("kept")
        return scratch_table(
            all_docs.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns."""
    duplicates = near_duplicate_groups(docs, similarity).where(~col("kept"))
    return docs.join(
        hint_shuffle_join(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _find_duplicate_components(
    texts: DataFrame,
    distinct_docs: DataFrame,
    similarity: ShingleSimilarity,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` among documents with distinct shingle sets."""
    members = materialize(_bucket_members(distinct_docs, similarity.percent))
    # Shingle sets are larger than their texts, so store them only for documents that share a bucket.
    candidates = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = materialize(
        map_tables(candidates, similarity.describe, _SHINGLE_SET_SCHEMA)
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(shingle_sets, "doc_id")
        return materialize(
            map_groups(
                tiles,
                "tile",
                similarity.verify,
                EDGE_SCHEMA,
                shuffle_partitions(shingle_sets),
            )
        )

    def update_roots(roots: DataFrame, assignments: DataFrame) -> DataFrame:
        edges = verify_tiles(assignments)
        return roots if edges.isEmpty() else find_component_roots(edges.union(roots))

    roots = find_component_roots(verify_tiles(_assign_first_member_tiles(members)))
    other_members = _with_component(members.where(col("doc_id") != col("first")), roots)
    unresolved = _merge_buckets_across_bands(other_members, materialize)
    large_buckets = _find_large_buckets(unresolved)
    if not large_buckets.isEmpty():
        flagged = materialize(
            salted_join(unresolved, large_buckets, ["bucket"], "left")
        )
        large_bucket_docs = flagged.where("circles IS NOT NULL")
        small_bucket_docs = flagged.where("circles IS NULL")
        roots = update_roots(roots, _assign_neighbour_tiles(large_bucket_docs))
        shingles = materialize(
            _explode_shingles(_with_component(large_bucket_docs, roots), shingle_sets)
        )
        eligible_docs = large_bucket_docs.join(
            _cross_component_candidates(shingles, similarity.percent), "doc_id"
        )
        unresolved = materialize(
            _with_component(small_bucket_docs.unionByName(eligible_docs), roots)
        )
    return update_roots(
        roots,
        _seats_across_components(unresolved, _multi_component_buckets(unresolved)),
    )


def _bucket_members(distinct_docs: DataFrame, percent: int) -> DataFrame:
    """Return members of multi-document buckets, with the bucket's ``first`` ID and ``blocks`` count."""
    size = col("n_shingles")
    # A very small set can only reach the threshold against an identical set.
    entries = distinct_docs.where(100 * size >= percent * (size + 1)).select(
        "doc_id",
        greatest(size, lit(_MIN_LOAD)).alias("load"),
        explode("bands").alias("bucket"),
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("doc_id"),
            _num_blocks(F.sum("load"), min_by("load", "doc_id")),
            count("*"),
        )
        .toDF("bucket", "first", "blocks", "n")
        .where(col("n") > 1)
    )
    return salted_join(entries, shared_buckets.drop("n"), ["bucket"], "inner")


def _assign_first_member_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare a bucket's first member with a block of the others, once per pair."""
    tile = _tile_key(_block(col("blocks")))
    return (
        members.where(col("doc_id") != col("first"))
        .groupBy("first", "doc_id")
        .agg(F.min(tile).alias("tile"))
        .selectExpr("tile", "stack(2, first, true, doc_id, false) AS (doc_id, asks)")
        .distinct()
        .withColumns({"component": col("doc_id"), "answers": ~col("asks")})
    )


def _multi_component_buckets(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the buckets that have members outside their largest (``main``) component.

    ``stray_blocks`` is the number of blocks for those members, and ``cost`` is the total load of the
    bucket's tiles. Each of ``extra_cols`` is aggregated to its minimum.
    """
    min_aggs = [F.min(name).alias(name) for name in extra_cols]
    loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"), *min_aggs
    )
    main_load = F.max("load")
    non_main_load = F.sum("load") - F.max("load")
    parallel_blocks = least(
        ceil(non_main_load / _SMALL_BLOCK_LOAD), count("*") - 1, lit(_DEFAULT_BLOCKS)
    )
    non_main_blocks = greatest(parallel_blocks, ceil(non_main_load / TILE_SHINGLES))
    main_blocks = _num_blocks(main_load, try_divide(non_main_load, non_main_blocks))
    return (
        loads.groupBy("bucket")
        .agg(
            F.max(struct("load", "component"))["component"].alias("main"),
            main_blocks.alias("main_blocks"),
            non_main_blocks.alias("stray_blocks"),
            (
                (main_load + non_main_load) * non_main_blocks
                + non_main_load * main_blocks
            ).alias("cost"),
            *min_aggs,
        )
        .where(col("stray_blocks") > 0)
    )


def _merge_buckets_across_bands(
    members: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return the members of multi-component buckets, merging buckets with the same ``crowd`` key.

    The key is the smallest component ID or first-member ID associated with any of a bucket's members.
    Merging can only add candidate pairs, and is applied only where it lowers the total tile load.
    """
    merge_key = least("component", F.min("first").over(Window.partitionBy("doc_id")))
    columns = ["doc_id", "component", "load"]
    members = materialize(members.select("bucket", *columns, merge_key.alias("crowd")))
    bucket_costs = materialize(
        _multi_component_buckets(members, "crowd").select("bucket", "crowd", "cost")
    )
    unmerged = materialize(
        salted_join(
            members.drop("crowd"), bucket_costs.drop("cost"), ["bucket"], "inner"
        )
    )

    merged = unmerged.select(col("crowd").alias("bucket"), *columns).distinct()
    negated_costs = _multi_component_buckets(merged).selectExpr(
        "bucket AS crowd", "-cost AS cost"
    )
    gains = (
        negated_costs.union(bucket_costs.drop("bucket"))
        .groupBy("crowd")
        .agg(F.sum("cost").alias("gain"))
    )
    bucket = when(col("gain") > 0, col("crowd")).otherwise(col("bucket"))
    rebucketed = salted_join(unmerged, gains, ["crowd"], "inner").select(
        bucket.alias("bucket"), *columns
    )
    return materialize(rebucketed.distinct())


def _find_large_buckets(members: DataFrame) -> DataFrame:
    """Return buckets above ``_LARGE_BUCKET_SIZE`` with their neighbour tile count, ``circles``."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    n_tiles = ceil(F.sum("load") / (_NEIGHBOURS * _MIN_LOAD)).alias("circles")
    sizes = component_loads.groupBy("bucket").agg(n_tiles, count("*").alias("n"))
    return sizes.where(col("n") > _LARGE_BUCKET_SIZE).drop("n")


def _assign_neighbour_tiles(members: DataFrame) -> DataFrame:
    """Hash each member into one tile shared with a few other members of its bucket."""
    tile = _tile_key(_block(col("circles"))).alias("tile")
    side_flags = {"asks": lit(True), "answers": lit(True)}
    return members.select(tile, "doc_id", "component").withColumns(side_flags)


def _explode_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    def explode_batches(tables: Tables) -> Tables:
        for batch in split_tables(tables, column="shingles"):
            shingles, offsets = arrays.from_binary(batch["shingles"], np.int64)
            rows = batch.drop_columns("shingles").take(
                arrays.parent_indices(np.diff(offsets))
            )
            yield rows.append_column("shingle", pa.array(shingles))

    doc_components = members.select("doc_id", "component").distinct()
    with_shingles = doc_components.join(
        shingle_sets.select("doc_id", "n_shingles", "shingles"), "doc_id"
    )
    return map_tables(with_shingles, explode_batches, _SHINGLE_SCHEMA)


def _cross_component_candidates(shingles: DataFrame, percent: int) -> DataFrame:
    """Return documents that share at least ``percent`` of their shingles with all other components combined."""
    component_ranges = shingles.groupBy("shingle").agg(
        F.min("component"), F.max("component")
    )
    shared_shingles = component_ranges.toDF("shingle", "lowest", "highest").where(
        "lowest < highest"
    )
    return (
        salted_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id")
        .agg((100 * count("*") >= percent * F.min("n_shingles")).alias("able"))
        .where("able")
        .drop("able")
    )


def _seats_across_components(members: DataFrame, divided: DataFrame) -> DataFrame:
    """Assign tiles that compare members outside a bucket's main component with all its members."""
    non_main_blocks = col("stray_blocks")
    own = col("own")
    other = col("other")
    in_main = col("component") == col("main")
    # Non-main blocks are numbered first; the lower-numbered block of each pair is the probe side.
    own_block = when(in_main, non_main_blocks + _block(col("main_blocks"))).otherwise(
        _block(non_main_blocks)
    )
    n_paired_blocks = when(in_main, non_main_blocks).otherwise(
        non_main_blocks + col("main_blocks")
    )
    return (
        salted_join(members, divided, ["bucket"], "inner")
        .withColumn("own", own_block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            _tile_key(greatest(own, other) * non_main_blocks + least(own, other)).alias(
                "tile"
            ),
            "bucket",
            "doc_id",
            "component",
            (own <= other).alias("asks"),
            (own >= other).alias("answers"),
        )
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _num_blocks(load: Column, other_load: Column) -> Column:
    """Return the block count for a side of size ``load`` compared with one of size ``other_load``."""
    block_load = least(
        greatest(_SIDE_RATIO * other_load, lit(_SMALL_BLOCK_LOAD)), lit(TILE_SHINGLES)
    )
    return ceil(load / block_load)


def _tile_key(number: Column) -> Column:
    """Build consecutive keys for a bucket's tiles so that they go to different tasks."""
    return shiftright(xxhash64("bucket"), 1) + number


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)
