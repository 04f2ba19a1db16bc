import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    generate_edge_case_texts,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df
from tickerloom.llm.gray_index import GrayIndex, IndexPage, gray_rank
from tickerloom.llm.simhash import simhash, group_by_simhash


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, width=3):
    words = split_on_whitespace((text or "").encode().lower().decode())
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts_by_id, radius=2):
    """Return (id, fingerprint, minimum id in its connected component) per text by comparing all pairs."""
    fingerprints = {n: reference_fingerprint(text) for n, text in texts_by_id.items()}
    pairs = combinations(fingerprints, 2)
    near_pairs = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return [
        (n, fingerprints[n], min_id)
        for n, min_id in reference_components(fingerprints, near_pairs).items()
    ]


def families(count, num_seeds, max_flips):
    """Generate distinct, clustered fingerprints, mostly by flipping a few bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(num_seeds)),
    ]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_flips))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


def create_fingerprints_df(spark, fingerprints):
    return create_df(
        spark, "fingerprint bigint", [(signed(bits),) for bits in fingerprints]
    ).repartition(3)


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_brute_force(spark, width):
    texts = [None, "", " \t\n", "A", "a b", "É é", "x\xa0y z", "a b c d", "a a a a a b"]
    texts += [
        *generate_edge_case_texts(300),
        generate_prose(1),
        generate_prose(2, 70_000),
    ]
    result_df = create_documents_df(spark, texts).withColumn(
        "bits", simhash(F.col("text"), width)
    )
    assert collect_by_doc_id(result_df, "bits") == [
        signed(reference_fingerprint(text, width)) for text in texts
    ]


def test_consecutive_gray_ranks_are_one_bit_apart(spark):
    ranks = [start + n for start in (0, 2**63 - 50, 2**64 - 100) for n in range(100)]
    gray_codes = [rank ^ rank >> 1 for rank in ranks]
    sorted_df = create_fingerprints_df(spark, gray_codes).orderBy(
        gray_rank(F.col("fingerprint"))
    )
    assert [row.fingerprint for row in sorted_df.collect()] == list(
        map(signed, gray_codes)
    )


@pytest.mark.parametrize("size", [1, 2, 4, 5, 17, 700])
@pytest.mark.parametrize("radius", [0, 2, 5])
def test_page_search_returns_exactly_the_pairs_within_radius(size, radius):
    probes = np.array(families(900, 10, 3), np.uint64)
    page_fingerprints = probes[:size]
    expected = np.nonzero(
        np.bitwise_count(probes[:, None] ^ page_fingerprints) <= radius
    )
    assert np.array_equal(IndexPage(page_fingerprints).search(probes, radius), expected)


@pytest.mark.parametrize(
    "index",
    [
        GrayIndex(),
        GrayIndex(2, page_rows=7, fanout=6, sources_at_once=9),
        GrayIndex(3, 64),
    ],
)
def test_connected_components_match_brute_force_at_any_page_size(
    shuffling_spark, index
):
    fingerprints = families(1200, 150, 4)
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= index.radius
    ]
    edges = index.links(create_fingerprints_df(shuffling_spark, fingerprints)).collect()
    actual = reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == reference_components(fingerprints, near_pairs)


def test_internal_nodes_prune_pages_outside_radius(spark):
    gray_code_expr = "shiftleft(id ^ shiftright(id, 1), 54)"
    pages_df = spark.range(1024).selectExpr(
        "id as node", f"{gray_code_expr} ones", f"{gray_code_expr} | {2**54 - 1} anys"
    )
    pairs_df = GrayIndex(fanout=8).pairs_in_reach(pages_df, 1024)
    assert to_multiset(pairs_df, "differences") == {
        (0,): 1024,
        (1,): 512 * 10,
        (2,): 512 * 45,
    }


def test_dense_cluster_produces_star_edges_instead_of_all_pairs(spark):
    dense_cluster = range(2**13)
    edges = GrayIndex().links(create_fingerprints_df(spark, dense_cluster)).collect()
    assert set(reference_components(dense_cluster, edges).values()) == {0}
    assert len(edges) < 2 * len(dense_cluster)


def test_exact_and_near_duplicate_groups_match_brute_force(shuffling_spark):
    rng = random.Random(0)
    texts = [generate_prose(n, 400) for n in range(10)]
    for n in range(150):
        texts.append(f"{rng.choice(texts)} {generate_prose(-n, rng.randint(1, 6))}")
    texts += [texts[30].upper()] * 80 + [None, "", "\n"]
    rng.shuffle(texts)
    result_df = group_by_simhash(
        create_documents_df(shuffling_spark, texts), index=GrayIndex(page_rows=16)
    )
    expected = reference_groups(dict(enumerate(texts)))
    assert to_multiset(result_df) == to_multiset(
        (n, signed(bits), min_id, n == min_id) for n, bits, min_id in expected
    )
    assert len({min_id for *_, min_id in expected}) < len(
        {bits for _, bits, _ in expected}
    )


def test_handles_null_ids_duplicate_ids_and_column_name_conflicts(spark):
    rows = [
        (5, generate_prose(1)),
        (5, generate_prose(1)),
        (None, generate_prose(1)),
        (None, generate_prose(2)),
        (8, ""),
        (7, None),
    ]
    docs = create_documents_df(spark, [text for _, text in rows], [n for n, _ in rows])
    docs = docs.withColumns(
        dict.fromkeys(["fingerprint", "component_id", "node"], F.lit("mine"))
    )
    assert to_multiset(
        group_by_simhash(docs), "doc_id", "component_id", "kept"
    ) == to_multiset(
        [
            *[(5, 5, True)] * 2,
            (None, 5, False),
            (None, None, True),
            (8, 7, False),
            (7, 7, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(create_documents_df(spark, [])).collect() == []
