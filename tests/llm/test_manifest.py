"""Tests for the Merkle manifest against reference trees built level by level in memory."""

from hashlib import sha256
from shutil import copytree

import pytest
from pyspark.sql.functions import array, col

from duewatch.llm import manifest
from duewatch.llm.manifest import Manifest, MerkleTreeConfig, fold, proof_digest
from tests.llm.corpora import EDGE_CASE_TEXTS, table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each input node's inclusion proof (its siblings at each level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            group = groups[pos // fanout]
            proof.append((group[: pos % fanout], group[pos % fanout + 1 :]))
        nodes, positions = [digest(group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def expected_proofs(rows, fanout):
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    subtrees = []
    for source in sources:
        leaves = sorted(
            (row[0] is not None, row[0], leaf_hash(row))
            for row in rows
            if row[1] == source
        )
        subtrees.append(
            (leaves, *build_merkle_tree([leaf for *_, leaf in leaves], fanout))
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for (leaves, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def actual_proofs(spark, rows, shape):
    proof_rows = Manifest.of(table(spark, rows, SCHEMA), shape).proofs().collect()
    return [(*row[:4], [tuple(step) for step in row.proof]) for row in proof_rows]


def make_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 10007 - 50, source, "en", n, f"Text {n}")
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [
        (
            MerkleTreeConfig(fanout=3, local_levels=1),
            [1, 2, 3, 4, 9, 10, 27, 28, 29, 55, 82, 100],
        ),
        (MerkleTreeConfig(), [1, 16, 17, 256, 257, 4097, *[2] * 11]),
    ],
    ids=["deep", "default"],
)
def test_proofs_match_reference_tree(spark, as_if_large, shape, sizes):
    rows = make_corpus({f"s{n}": size for n, size in enumerate(sizes)})
    assert sorted(actual_proofs(spark, rows, shape)) == sorted(
        expected_proofs(rows, shape.fanout)
    )


def test_proofs_match_reference_for_edge_case_rows(spark):
    # In UTF-16 the last two sources would sort in the opposite order.
    rows = make_corpus(dict.fromkeys([None, "", "-", "Z", "a", "～", "😀"], 2))
    rows += [
        (7, "a", None, None, text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]
    ]
    rows += [(None, None, None, None, None)] * 3 + rows[:2]
    shape = MerkleTreeConfig(fanout=2, local_levels=1)
    actual = actual_proofs(spark, rows, shape)
    expected = expected_proofs(rows, 2)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_single_leaf_is_root_and_empty_manifest_has_no_audit_rows(spark):
    docs = table(spark, make_corpus({"only": 1}), SCHEMA)
    proofs = Manifest.of(docs).proofs()
    (row,) = proofs.withColumn("siblings", proof_digest(col("proof"))).collect()
    assert row.leaf == row.subroot == row.root and (row.proof, row.siblings) == (
        [],
        digest([]),
    )
    assert Manifest.of(docs.limit(0)).audit(docs).isEmpty()


def test_audit_detects_changed_and_missing_documents(spark):
    rows = make_corpus({"a": 40, None: 5}) + [
        (20_000, "a", "en", 1, text) for text in "xyz"
    ]
    changed = (*rows[0][:4], "other")
    moved = (rows[1][0], "b", *rows[1][2:])
    baseline = Manifest.of(
        table(spark, rows, SCHEMA), MerkleTreeConfig(fanout=4, local_levels=1)
    )
    audit = baseline.audit(table(spark, [changed, moved, *rows[3:], rows[3]], SCHEMA))
    actual = audit.withColumn("original", fold(col("leaf"), col("proof"))).collect()
    assert len(actual) == len(rows) and all(row.original == row.root for row in actual)
    failed = {row.doc_id: row for row in actual if not row.verified}
    assert (
        failed.keys() == {row[0] for row in rows[:3]}
        and failed[rows[2][0]].folded_root is None
    )
    node = leaf_hash(changed)
    for left_siblings, right_siblings in failed[changed[0]].proof:
        node = digest([*left_siblings, node, *right_siblings])
    assert failed[changed[0]].folded_root == node


def test_butterfly_padding_at_most_doubles_row_count(spark):
    size = 4**3 + 1
    nodes = spark.range(size).selectExpr(
        "'' AS tree", f"{size} AS size", "id AS seat", "string(id) AS node"
    )
    nodes = nodes.withColumn("proof", array().cast(manifest.PROOF_SCHEMA))
    row_counts = []
    for stride in (1, 4, 16, 64):
        nodes = manifest._butterfly_round(nodes, stride, 4)
        row_counts.append(nodes.count())
    assert (
        row_counts == [68, 80, 128, 128]
        and nodes.select("node").distinct().count() == 1
    )


def test_saved_manifest_supports_audit_and_diff(spark, tmp_path):
    rows = make_corpus({"kept": 30, None: 5, "edited": 40, "gone": 1})
    shape = MerkleTreeConfig(fanout=3)
    Manifest.of(table(spark, rows, SCHEMA), shape).save(str(tmp_path))
    saved = Manifest.load(spark, str(tmp_path))
    assert saved.root() == expected_proofs(rows, 3)[0][3]

    *unchanged, nulled, moved, removed = rows
    updated = [
        *unchanged,
        (*nulled[:4], None),
        (moved[0], "new", *moved[2:]),
        unchanged[-1],
    ]
    updated = table(spark, [*updated, (None, None, None, None, "")], SCHEMA)
    failed = saved.audit(updated).where("NOT verified").collect()
    assert {row.doc_id for row in failed} == {nulled[0], moved[0], removed[0]}
    assert dict(Manifest.of(updated, shape).changes_since(saved).collect()) == {
        nulled[0]: "altered",
        moved[0]: "altered",
        removed[0]: "removed",
        unchanged[-1][0]: "added",
        None: "added",
    }
    assert saved.changes_since(saved).isEmpty()


def test_load_requires_complete_manifest_with_matching_root(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, path)
    Manifest.of(table(spark, [], SCHEMA)).save(path)
    assert Manifest.load(spark, path).root() is None
    for name in ("leaves", "partitions"):
        copytree(tmp_path / name, tmp_path / "copy" / name)
    # Use a fake root hash that does not match the copied tables.
    (tmp_path / "copy" / manifest.MANIFEST_FILENAME).write_text(
        '{"root": "0f", "shape": {}}'
    )
    with pytest.raises(ValueError, match="do not belong"):
        Manifest.load(spark, str(tmp_path / "copy"))
