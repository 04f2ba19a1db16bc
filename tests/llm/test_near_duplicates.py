import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    split_on_whitespace,
)
from tests.support import to_multiset
from tickerloom.llm import near_duplicates
from tickerloom.llm.minhash import NUM_HASHES, MinHashSimilarity, to_signature_matrix
from tickerloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickerloom.scratch import materialise_with_metrics


def reference_groups(texts, width):
    word_lists = [
        split_on_whitespace((text or "").encode().lower().decode()) for text in texts
    ]
    shingle_starts = [
        range(max(len(words) - width + 1, bool(words))) for words in word_lists
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in starts}
        for words, starts in zip(word_lists, shingle_starts)
    ]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and set_a
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize(("width", "most_edits"), [(2, 12), (5, 5)])
def test_near_threshold_groups_in_split_buckets_match_brute_force(
    shuffling_spark, width, most_edits
):
    rng = random.Random(0)
    texts = [generate_prose(n, 150) for n in range(8)]
    for _ in range(300):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.randint(1, most_edits), rng)
        )
    texts += [texts[20]] * 150 + [
        texts[0] + generate_prose(n, 60) for n in range(10, 60)
    ]
    texts += [
        "a",
        "A",
        " a\n",
        "a b",
        "É",
        "é",
        "x\xa0y",
        "x y",
        None,
        "",
        " \t",
        " \t",
    ]
    rng.shuffle(texts)
    docs = create_documents_df(shuffling_spark, texts)
    groups_df = find_near_duplicate_groups(docs, MinHashSimilarity(width), block_rows=4)
    assert to_multiset(groups_df) == to_multiset(reference_groups(texts, width))


def make_templated_page(page_id, num_unique_words):
    """Build a page of 110 shared template words followed by words unique to that page."""
    return f"{make_numbered_words(-110, 0)} {make_numbered_words(100 * page_id, 100 * page_id + num_unique_words)}"


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(candidates_df, *args):
        candidates_df, (num_pairs,) = materialise_with_metrics(
            candidates_df, F.sum(F.size("partners"))
        )
        pair_counts.append(num_pairs or 0)
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    pages = [make_templated_page(n, 20) for n in range(5000)]
    texts = [*pages, *[f"{text} more" for text in pages[:500]]]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), MinHashSimilarity(shingle_words=2)
    )
    assert collect_by_doc_id(groups_df, "component_id") == [*range(5000), *range(500)]
    assert sum(pair_counts) < 20 * len(texts)


def test_pages_above_and_below_overlap_bound_match_brute_force(shuffling_spark):
    texts = [
        make_templated_page(n, num_unique)
        for n, num_unique in enumerate([*range(11, 24)] * 15 + [9, 60])
    ]
    docs = create_documents_df(shuffling_spark, texts)
    groups_df = find_near_duplicate_groups(
        docs, MinHashSimilarity(shingle_words=2), block_rows=64
    )
    assert to_multiset(groups_df) == to_multiset(reference_groups(texts, 2))


def test_tie_break_on_equal_id_and_text_is_independent_of_row_order(spark):
    df_a, df_b = (
        create_documents_df(spark, [generate_prose(1)]).withColumn("lang", F.lit(code))
        for code in "ab"
    )
    deduplicated = to_multiset(drop_near_duplicates(df_a.union(df_b)))
    assert (
        deduplicated.total() == 1
        and to_multiset(drop_near_duplicates(df_b.union(df_a))) == deduplicated
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = [
        make_numbered_words(0, 90),
        make_numbered_words(10, 100),
        make_numbered_words(20, 110),
        make_numbered_words(31, 121),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), MinHashSimilarity(shingle_words=1)
    )
    assert collect_by_doc_id(groups_df, "component_id") == [0, 0, 0, 3]


def test_long_texts_are_compared_without_truncation(spark):
    head = make_numbered_words(0, 100_000)
    tail = make_numbered_words(100_000, 200_000)
    texts = [
        f"{head} {tail}",
        f"{head} {make_numbered_words(-100_000, 0)}",
        f"new start {head} {tail}",
    ]
    assert collect_by_doc_id(
        find_near_duplicate_groups(create_documents_df(spark, texts)), "component_id"
    ) == [0, 1, 0]


@pytest.mark.parametrize(("shift", "least", "most"), [(10, 0.997, 1), (30, 0, 0)])
def test_candidate_filter_keeps_pairs_at_threshold_and_prunes_half_similar_pairs(
    shift, least, most
):
    similarity = MinHashSimilarity(shingle_words=1)
    pair_ids = np.arange(3000)
    texts = [
        make_numbered_words(1000 * n + s, 1000 * n + s + 90)
        for s in (0, shift)
        for n in pair_ids
    ]
    sketches = similarity.sketch(pa.array(texts, pa.large_string()))
    hash_matches = np.equal(
        *np.split(to_signature_matrix(sketches.field("signature")), 2)
    )
    band_rows = similarity.band_rows
    is_candidate = (
        hash_matches[:, : NUM_HASHES // band_rows * band_rows]
        .reshape(len(pair_ids), -1, band_rows)
        .all(axis=2)
        .any(axis=1)
    )
    retained_pairs = similarity.survivors(
        sketches, pair_ids[is_candidate], pair_ids[is_candidate] + len(pair_ids)
    )
    assert is_candidate.any() and least <= len(retained_pairs) / len(pair_ids) <= most


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
    ]
    docs = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs = docs.withColumns(
        dict.fromkeys(["key", "node", "doc", "identity"], F.lit("mine"))
    )
    assert to_multiset(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == to_multiset(
        [*[(5, 5, True)] * 4, (None, 5, False), (None, None, True), (7, 7, True)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", F.left("text", F.lit(40)))
    ) == to_multiset(
        [(5, text_a[:40]), (5, text_b[:40]), (None, text_c[:40]), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
