import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import to_multiset, create_df, run_sql
from tickerloom.operators import near_names as name_join
from tickerloom.operators.similar_sets import (
    MAX_FALSE_NEGATIVE_RATE,
    ITEMS_PER_CHUNK,
    choose_lsh_bands,
    find_similar_sets,
)
from tickerloom.plans.positions.analytics import similar_portfolios


def brute_force_similar_pairs(sets, threshold):
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    scored = [
        (a, b, shared, shared / len(sets[a] | sets[b])) for a, b, shared in overlaps
    ]
    return to_multiset(pair for pair in scored if pair[3] >= threshold)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.7, 0.95])
def test_lsh_bands_respect_max_false_negative_rate(threshold):
    num_bands, hashes_per_band = choose_lsh_bands(threshold)
    assert (1 - threshold**hashes_per_band) ** num_bands <= MAX_FALSE_NEGATIVE_RATE


@pytest.mark.parametrize("part_items", [ITEMS_PER_CHUNK, 13])
def test_find_similar_sets_matches_brute_force(shuffling_spark, part_items):
    rng = random.Random(5)
    base_sets = [rng.sample(range(400), size) for size in (1, 10, 30, 200)]
    sets = {
        f"o{n:03}": {item for item in rng.choice(base_sets) if rng.random() < 0.85}
        | {999}
        for n in range(120)
    }
    sets |= {"edge_a": set(range(1000, 1010)), "edge_b": set(range(1000, 1007))}
    members = [(owner, item) for owner, items in sets.items() for item in items]
    df = create_df(shuffling_spark, "owner string, item int", members * 2)
    assert to_multiset(
        find_similar_sets(df, 0.7, part_items)
    ) == brute_force_similar_pairs(sets, 0.7)


def test_similar_portfolios_matches_brute_force(spark, rough_data):
    _, rows = run_sql(
        """select upper(rtrim(portcode)), upper(rtrim(security_symbol))
           from holdings where security_symbol ilike 'cs%'""",
        rough_data,
    )
    sets = defaultdict(set)
    for portcode, symbol in rows:
        sets[portcode].add(symbol)
    assert (
        to_multiset(similar_portfolios(spark, rough_data))
        == brute_force_similar_pairs(sets, 0.7)
        != to_multiset([])
    )


def get_similar_name_pairs(spark, *name_lists):
    return to_multiset(
        name_join.fuzzy_match_names(
            *[create_df(spark, "name string", zip(names)) for names in name_lists]
        )
    )


def test_fuzzy_match_finds_every_pair_within_two_edits(spark):
    rng, alphabet = random.Random(6), "ABÉ 𝒳"

    def apply_random_edits(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    lengths = [*range(1, 26)] * 4 + [300]
    references = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {
        apply_random_edits(name) for name in sorted(references) for _ in range(4)
    } - {""}
    pairs = [
        (a, b, edit_distance(a, b))
        for a in queries
        for b in references
        if abs(len(a) - len(b)) < 3
    ]
    assert get_similar_name_pairs(spark, queries, references) == to_multiset(
        pair for pair in pairs if pair[2] <= 2
    )


def test_fuzzy_match_resplits_common_prefix_names_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(11)
    calls = []
    original_materialise = name_join.materialise_counted
    monkeypatch.setattr(
        name_join,
        "materialise_counted",
        lambda *args: calls.append(1) or original_materialise(*args),
    )
    references = {str(rng.randrange(10**4, 10**5)) for _ in range(1500)}
    queries = {str(rng.randrange(10 ** rng.choice([4, 5, 6]))) for _ in range(300)}
    format_name = "Managed Account Series {}".format
    pairs = [
        (format_name(a), format_name(b), edit_distance(a, b))
        for a in queries
        for b in references
    ]
    actual = get_similar_name_pairs(
        spark, map(format_name, queries), map(format_name, references)
    )
    assert actual == to_multiset(pair for pair in pairs if pair[2] <= 2)
    assert len(calls) == 2
