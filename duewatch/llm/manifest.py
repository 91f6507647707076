"""Merkle manifest of a corpus: a single root hash and an inclusion proof for each document.

Each source has a tree over its documents, ordered by ID. The source subroots, ordered by source
name, are the leaves of a top-level tree. Digests are SHA-256, stored and concatenated as hex.

Leaves are split into aligned, fixed-size partitions, each of which hashes its own subtree. Upper
levels are computed with a butterfly all-reduce. In round r, partitions whose indices differ only in
digit r exchange roots, and each such group computes the parent hash independently. The hashes that
a partition receives form its upper proof, so no top-down pass is needed, and group size is bounded
by the fanout regardless of source size. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from duewatch.llm.frames import hint_shuffle_join
from duewatch.operators.joins import lookup_join, salted_join
from duewatch.operators.ordering import with_running_totals
from duewatch.sources import files
from duewatch.sources.scratch import scratch_space, scratch_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Left and right sibling hashes of each node on the path from leaf to root.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"

# Metadata file holding the root hash and tree config of a saved manifest.
MANIFEST_FILENAME = "manifest.json"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree settings: leaves hash the ``fields`` columns, and nodes have up to ``fanout`` children.

    ``local_levels`` is the number of levels hashed within a partition. It does not affect digests.
    """

    fields: Sequence[str] = FIELDS
    fanout: int = 16
    local_levels: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "a node needs two children, and a partition one level of its own"
            )

    def leaf(self) -> Column:
        """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
        values = [F.col(name).cast("string") for name in self.fields]
        encoded = [
            concat(octet_length(col).cast("string"), lit(":"), col) for col in values
        ]
        return sha2(concat(*[coalesce(field, lit("-")) for field in encoded]), 256)


@dataclass(frozen=True)
class Manifest:
    """Leaf hashes and positions, plus the roots and upper proof of each partition.

    A full proof is larger than most documents, so proofs are assembled on read.
    """

    shape: MerkleTreeConfig
    leaves: DataFrame
    partitions: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
    ) -> Manifest:
        """Hash each row of ``docs`` in full and build the Merkle trees.

        Null hashes differently from any string, including the empty string. Rows with a null source
        form the first tree, and null IDs sort first within a tree. Ties on ID are broken by digest,
        and each duplicate row gets its own leaf. The root of a single-leaf tree is that leaf. Extra
        columns are ignored; empty input produces an empty manifest.
        """
        with scratch_space(docs.sparkSession) as store:
            # A unique row ID lets any number of duplicates be spread across range partitions.
            hashed = store(
                _hash_leaves(docs, config).withColumn(
                    "n", monotonically_increasing_id()
                )
            )
            leaves = _with_group_position(
                hashed, ["tree"], ["doc_id", "leaf", "n"]
            ).drop("n")
            leaves = scratch_table(leaves.withColumnRenamed("seat", "position"))
            reduced = store(
                butterfly_all_reduce(
                    store(_partition_roots(leaves, config)), config.fanout
                )
            )

            subroots = reduced.where(F.col("seat") == 0).select("tree", "node")
            sources = store(_with_group_position(subroots, [], ["tree"]))
            top_tree = butterfly_all_reduce(
                sources.withColumn("tree", lit("")), config.fanout
            )
            top_proofs = sources.select("tree", "seat").join(
                top_tree.selectExpr("seat", "node AS root", "proof AS top"), "seat"
            )
            partitions = salted_join(
                reduced, hint_shuffle_join(top_proofs.drop("seat")), ["tree"], "inner"
            )
            columns = [
                "seat AS part",
                "node AS subroot",
                "root",
                "concat(proof, top) AS upper",
            ]
            return cls(
                config, leaves, scratch_table(partitions.selectExpr("tree", *columns))
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest saved at ``path``. Raise if it is incomplete or the roots mismatch."""
        metadata = files.read_json(spark, files.join(path, MANIFEST_FILENAME))
        if metadata is None:
            raise FileNotFoundError(f"no complete manifest at {path}")
        tables = [
            spark.read.parquet(files.join(path, name))
            for name in ("leaves", "partitions")
        ]
        manifest = cls(MerkleTreeConfig(**metadata["shape"]), *tables)
        if manifest.root() != metadata["root"]:
            raise ValueError(
                f"the tables at {path} do not belong to its {MANIFEST_FILENAME}"
            )
        return manifest

    def save(self, path: str) -> None:
        """Write both tables to an unused ``path``, then the root hash, which may be published."""
        self.leaves.write.parquet(files.join(path, "leaves"))
        self.partitions.write.parquet(files.join(path, "partitions"))
        metadata = {"root": self.root(), "shape": asdict(self.shape)}
        files.write_json(
            self.leaves.sparkSession, files.join(path, MANIFEST_FILENAME), metadata
        )

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if it is empty."""
        first_row = self.partitions.select("root").first()
        return first_row.root if first_row else None

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each changed ``doc_id`` with its ``change`` type: added, removed or altered.

        No text is read, and sources with an unchanged subroot are skipped. A document that moved to
        another source counts as altered, and an extra duplicate of a row counts as added. All rows
        with a null ID are treated as one document.
        """
        if list(self.shape.fields) != list(previous.shape.fields):
            raise ValueError("manifests of different columns cannot be compared")
        new_roots, old_roots = (
            x.partitions.select("tree", "subroot") for x in (self, previous)
        )
        deltas = self.leaves.withColumn("gain", lit(1)).unionByName(
            previous.leaves.withColumn("gain", lit(-1))
        )
        change_type = when(F.min("gain") > 0, "added").when(
            F.max("gain") < 0, "removed"
        )
        return (
            lookup_join(
                deltas,
                new_roots.intersect(old_roots).select("tree"),
                ["tree"],
                "left_anti",
            )
            .groupBy("doc_id", "leaf")
            .agg(F.sum("gain").alias("gain"))
            .where(F.col("gain") != 0)
            .groupBy("doc_id")
            .agg(change_type.otherwise("altered").alias("change"))
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, source ``subroot``, ``root`` and ``proof`` for each leaf."""
        return self._with_proofs(self.leaves)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs``, each verified against the current document in ``docs``.

        ``folded_root`` is the recomputed root and ``verified`` is whether it matches ``root``. They
        are null and false for missing documents and for changed documents with a null ID. Among
        rows that share an ID, an unchanged row is preferred, then the one with the lowest digest.
        """
        current = scratch_table(
            _hash_leaves(docs, self.shape).select("doc_id", "leaf").distinct()
        )
        unchanged = current.select("leaf", F.col("leaf").alias("unchanged"))
        min_hash_by_id = current.groupBy("doc_id").agg(F.min("leaf").alias("lowest"))
        joined = salted_join(
            self.leaves, hint_shuffle_join(min_hash_by_id), ["doc_id"], "left"
        )
        joined = salted_join(joined, hint_shuffle_join(unchanged), ["leaf"], "left")
        joined = joined.select(
            *self.leaves.columns, coalesce("unchanged", "lowest").alias("now")
        )
        return (
            self._with_proofs(joined, "now")
            .withColumn("folded_root", fold(F.col("now"), F.col("proof")))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("now")
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        fanout, steps = self.shape.fanout, []
        for level in range(self.shape.local_levels):
            index = floor(F.col("place") / fanout**level).cast("int")
            children = F.slice(f"level_{level}", index - index % fanout + 1, fanout)
            steps.append(_proof_step(children, index % fanout))
        height = sum(
            (F.col("size") > fanout**level).cast("int") for level in range(len(steps))
        )
        proof = concat(F.slice(array(*steps), 1, height), "upper")
        return (
            _with_local_levels(leaves, self.shape, extra_cols)
            .join(hint_shuffle_join(self.partitions), ["tree", "part"])
            .select("*", posexplode("members").alias("place", "member"))
            .select("member.*", "subroot", "root", proof.alias("proof"))
            .drop("position")
        )


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from ``leaf`` and its proof. Return null if ``leaf`` is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        before, after = (array_join(step[side], "") for side in ("before", "after"))
        return sha2(concat(before, node, after), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and left to right."""
    return _digest(
        flatten(transform(proof, lambda step: concat(step.before, step.after)))
    )


def butterfly_all_reduce(subtrees: DataFrame, fanout: int) -> DataFrame:
    """For each subtree, return the full tree's root as ``node`` and the ``proof`` leading to it.

    ``subtrees`` must be materialized. Each row holds the root hash ``node`` and index ``seat`` of
    one of the ``size`` subtrees of a ``tree``.
    """
    max_size = subtrees.agg(F.max("size")).first()[0] or 0
    df = subtrees.withColumn("proof", array().cast(PROOF_SCHEMA))
    stride = 1
    while stride < max_size:
        df = _butterfly_round(df, stride, fanout)
        stride *= fanout
    return df.where(F.col("seat") < F.col("size"))


def _butterfly_round(df: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Exchange roots among subtrees ``stride`` apart. Fully reduced trees pass through unchanged.

    An incomplete last subtree would leave some groups in the next round without its root, so each
    group pads its missing indices with placeholder rows. This at most doubles a tree's row count.
    """
    is_active = F.col("size") > stride
    has_next_round = F.col("size") > stride * fanout
    digit = when(is_active, expr(f"seat DIV {stride}") % fanout).otherwise(0)
    members = F.col("members")
    nodes = F.col("members.node")
    index = F.col("place")
    group_size = when(has_next_round, fanout).otherwise(size(members))
    previous_proof = get(members, index)["proof"]
    extended_proof = concat(previous_proof, array(_proof_step(nodes, index)))
    return (
        df.groupBy("tree", "size", (F.col("seat") - digit * stride).alias("first"))
        .agg(sort_array(collect_list(struct("seat", "node", "proof"))).alias("members"))
        .withColumn("node", when(is_active, _digest(nodes)).otherwise(nodes[0]))
        .withColumn("place", explode(sequence(lit(0), group_size - 1)))
        .select(
            "tree",
            "size",
            "node",
            (F.col("first") + index.cast("long") * stride).alias("seat"),
            when(is_active, extended_proof).otherwise(previous_proof).alias("proof"),
        )
    )


def _hash_leaves(docs: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    # Build a non-null key that preserves the sort order of source, with nulls first.
    tree_key = coalesce(concat(lit("+"), F.col("source").cast("string")), lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        tree_key.alias("tree"), doc_id.alias("doc_id"), config.leaf().alias("leaf")
    )


def _with_group_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based position in its group as ``seat``, and the group's ``size``."""
    counted = with_running_totals(
        df.withColumn("row", lit(1)), group_by, order_by, ["row"]
    )
    return counted.selectExpr(
        *df.columns, "row_running - 1 AS seat", "row_total AS size"
    )


def _partition_roots(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    return _with_local_levels(leaves, config).select(
        "tree",
        expr(f"(size - 1) DIV {config.fanout**config.local_levels} + 1").alias("size"),
        F.col("part").alias("seat"),
        F.col(f"level_{config.local_levels}")[0].alias("node"),
    )


def _with_local_levels(
    leaves: DataFrame, config: MerkleTreeConfig, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per partition, with its ``members`` and the hashes at each subtree level."""
    fanout = config.fanout
    part_id = expr(f"position DIV {fanout**config.local_levels}").alias("part")
    members = sort_array(
        collect_list(struct("position", "doc_id", "leaf", *extra_cols))
    )
    df = leaves.groupBy("tree", part_id).agg(
        F.max("size").alias("size"), members.alias("members")
    )
    df = df.withColumn("level_0", F.col("members.leaf"))
    for level in range(config.local_levels):
        nodes = F.col(f"level_{level}")
        parents = when(
            F.col("size") > fanout**level, _hash_parents(nodes, fanout)
        ).otherwise(nodes)
        df = df.withColumn(f"level_{level + 1}", parents)
    return df


def _hash_parents(nodes: Column, fanout: int) -> Column:
    starts = sequence(lit(1), size(nodes), lit(fanout))
    return transform(starts, lambda start: _digest(F.slice(nodes, start, fanout)))


def _proof_step(children: Column, index: Column) -> Column:
    """Return the left and right siblings of the node at zero-based ``index`` in ``children``."""
    before = F.slice(children, 1, index)
    after = F.slice(children, index + 2, size(children))
    return struct(before.alias("before"), after.alias("after"))


def _digest(digests: Column) -> Column:
    return sha2(array_join(digests, ""), 256)
