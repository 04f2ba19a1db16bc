import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS_SCHEMA, generate_prose
from tests.support import to_multiset, create_df, get_executed_plan
from tickerloom.llm.merkle import MerkleLayout, Manifest, compute_root_from_proof

PROOF_COLUMNS = ("key", "leaf", "subroot", "root", "proof")


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes, fanout):
    """Return the Merkle root and each leaf's inclusion proof (its sibling hashes at each level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout=16):
    leaves_by_source = defaultdict(list)
    for row in rows:
        leaves_by_source[row[3]].append(
            (row[0] is not None, row[0], reference_leaf_hash(*row))
        )
    sources = sorted(
        leaves_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaf_groups = [sorted(leaves_by_source[source]) for source in sources]
    subtrees = [
        reference_tree([leaf for *_, leaf in leaves], fanout) for leaves in leaf_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaf_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def make_rows_with_source_sizes(sizes):
    sources = [f"s{i}" for i, size in enumerate(sizes) for _ in range(size)]
    return [
        (n * 7919 % 10007 - 50, f"text {n}", "en", s, n) for n, s in enumerate(sources)
    ]


def table(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


@pytest.mark.parametrize(
    ("layout", "sizes"),
    [
        (MerkleLayout(), [1, 2, 15, 16, 17, 255, 256, 257, 4097]),
        (MerkleLayout(fanout=3, block_levels=1), [*range(1, 32), 81, 82, 85, 163]),
        (MerkleLayout(fanout=2, block_levels=3), [1]),
    ],
)
def test_roots_and_proofs_of_unbalanced_trees_match_brute_force(
    shuffling_spark, layout, sizes
):
    rows = make_rows_with_source_sizes(sizes)
    proofs_df = Manifest.of(table(shuffling_spark, rows), layout).proofs()
    actual_df = proofs_df.select(
        *PROOF_COLUMNS, compute_root_from_proof("leaf", "proof")
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row, row[3]) for row in reference_manifest(rows, layout.fanout)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    sources = [None, "", "+", "\uffff", "😀", "Z", "a"]
    rows = [(n, "é", None, source, None) for n, source in enumerate(sources)]
    rows += [(1, None, "", "a", 0), (1, "", "", "a", 0), (1, "-", None, "a", 1)]
    rows += [(None, None, None, None, None)] * 40 + [
        (9, generate_prose(1, 300_000), "en", "a", -1)
    ]
    colliding_columns = dict.fromkeys(
        ["leaf", "tree", "key", "root", "block", "size"], F.lit("mine")
    )
    docs = table(spark, rows).withColumns(colliding_columns)
    verification_df = Manifest.of(docs).verify(docs)
    assert to_multiset(verification_df, *PROOF_COLUMNS, "verified") == to_multiset(
        (*r, True) for r in reference_manifest(rows)
    )


def test_published_manifest_detects_changed_missing_and_added_rows(spark, out):
    rows = make_rows_with_source_sizes([300, 3])
    Manifest.of(table(spark, rows)).publish(out)
    manifest = Manifest.read(spark, out)
    expected = {row[0]: row for row in reference_manifest(rows)}
    # Deliberately corrupt a copy of the table.
    edited = (rows[0][0], "forged", *rows[0][2:])
    moved = (*rows[1][:3], "s1", rows[1][4])
    added = (10**6, "new", "en", "s0", 3)
    corrupted_df = table(spark, [edited, moved, added, *rows[3:]])

    def recompute_root(row):
        node = reference_leaf_hash(*row)
        for left_siblings, right_siblings in expected[row[0]][-1]:
            node = sha256(left_siblings, node, right_siblings)
        return node

    verification_df = manifest.verify(corrupted_df)
    assert manifest.root() == expected[rows[0][0]][
        3
    ] and verification_df.count() == len(rows)
    assert to_multiset(
        verification_df.filter("not verified"), "key", "folded_root"
    ) == to_multiset(
        [
            (edited[0], recompute_root(edited)),
            (moved[0], recompute_root(moved)),
            (rows[2][0], None),
        ]
    )
    assert to_multiset(manifest.unlisted(corrupted_df), "key") == to_multiset(
        row[:1] for row in (edited, moved, added)
    )


def test_per_row_proofs_are_not_shuffled(shuffling_spark):
    docs = table(shuffling_spark, make_rows_with_source_sizes([20]))
    plan = get_executed_plan(Manifest.of(docs).verify(docs))
    assert plan.rindex("posexplode") < plan.index("Exchange") and "Python" not in plan


def test_empty_table_has_no_root(spark):
    manifest = Manifest.of(table(spark, []))
    assert manifest.root() is None and manifest.verify(table(spark, [])).collect() == []
