"""All names, addresses and numbers in these tests are synthetic."""

import math
import random
import re
from collections import Counter

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, create_documents_df
from tests.support import to_multiset, get_executed_plan
from tickerloom.llm import sanitisation
from tickerloom.llm.personal_data import find_pii_spans
from tickerloom.llm.sanitisation import Sanitiser, make_taxonomy_generaliser


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
]


def identifiers_by_hand(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, is_valid) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans)


def sanitise_texts(spark, texts, **options):
    return collect_by_doc_id(
        Sanitiser(**options).report(create_documents_df(spark, texts)), "sanitised"
    )


def test_pii_spans_match_reference_patterns(spark):
    fragments = [
        *"0129..  -+@_(é😀\n",
        "ab",
        "255",
        "256",
        "0" * 12,
        "x@y.z",
        "1.2.3",
        "+1 555 0100",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "9" * 11]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    actual = collect_by_doc_id(
        create_documents_df(spark, texts).withColumn(
            "s", find_pii_spans(F.col("text"))
        ),
        "s",
    )
    assert [[span[:4] for span in spans] for spans in actual] == [
        *map(identifiers_by_hand, texts)
    ]
    assert len({span.kind for spans in actual for span in spans}) == 4


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    public_texts = [
        "write to the marketing team about the market",
        "the team is at home",
    ] * 3
    texts = [
        "write to Marwick at the home m@example.org",
        "Zyxt is at 10.0.0.1 😀 zyxt",
        *public_texts,
    ]
    assert sanitise_texts(spark, texts) == [
        "write to mar* at the home [EMAIL]",
        "[REDACTED] is at [IP] 😀 [REDACTED]",
        *public_texts,
    ]


def test_chooses_most_specific_safe_generalisation(spark):
    places = {
        "ardel": "fenshire",
        "brill": "fenshire",
        "corve": "moorland",
        "quay": "quay",
    }
    generaliser = make_taxonomy_generaliser(
        places | {"fenshire": "norland", "moorland": "norland"}
    )
    public_texts = ["Brill marketing 1990 team"] * 3
    texts = [
        "Ardel Corve Marketeer Marwick Mungo 1994 Quay a@example.org",
        *public_texts,
    ]
    assert sanitise_texts(spark, texts, generalise=generaliser) == [
        "fenshire norland marke* mar* [REDACTED] 199* [REDACTED] [EMAIL]",
        *public_texts,
    ]


@pytest.mark.parametrize(
    ("disclosure", "least_texts", "crowded"),
    [(1.0, 1, 32), (0.7, 1, 32), (0.5, 3, 32), (0.7, 1, 0), (0.5, 2, 1)],
)
def test_terms_are_masked_by_pointwise_mutual_information(
    shuffling_spark, monkeypatch, disclosure, least_texts, crowded
):
    monkeypatch.setattr(sanitisation, "CROWDED_ENTITIES", crowded)
    rng, corpus = random.Random(1), []
    for _ in range(150):
        hosts = rng.sample(range(12), rng.choice([0, 0, 1, 2])) + [99] * rng.randrange(
            2
        )
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(6)]
        words += [
            f"near{n}" for n in range(12) if rng.random() < 0.01 + (n in hosts) / 2
        ]
        words += [f"twin{n}" for n in hosts]
        corpus += [(tuple(f"10.0.0.{n}" for n in hosts), tuple(words))] * rng.choice(
            [1, 1, 3]
        )
    doc_freq = Counter(item for hosts, words in corpus for item in {*hosts, *words})

    def discloses(word, host):
        cooccurrences = [doc for doc in corpus if host in doc[0] and word in doc[1]]
        pmi = math.log(
            len(cooccurrences) * len(corpus) / doc_freq[host] / doc_freq[word]
        )
        threshold = disclosure * math.log(len(corpus) / doc_freq[host])
        return len(set(cooccurrences)) >= least_texts and pmi >= threshold - 1e-12

    def build_expected_text(hosts, words):
        masked_words = [
            "[REDACTED]" if any(discloses(w, host) for host in hosts) else w
            for w in words
        ]
        return " ; ".join(["[IP]"] * len(hosts) + masked_words)

    actual = sanitise_texts(
        shuffling_spark,
        [" ; ".join(hosts + words) for hosts, words in corpus],
        disclosure=disclosure,
        least_texts=least_texts,
        generalise=lambda term: F.array().cast("array<string>"),
    )
    assert actual == [
        build_expected_text(*doc) for doc in corpus
    ] and "[REDACTED]" in "".join(actual)


def test_overlapping_identifiers_are_fully_masked(spark):
    texts = ["\ufeff+4 111 1111 1117\ufeff!", "1.2.3.4@5.6.7.8"]
    assert sanitise_texts(spark, texts) == ["\ufeff[PHONE]\ufeff!", "[EMAIL]"]


def test_long_runs_and_large_contact_list_are_not_truncated(spark):
    long_runs = [
        "a" * 1_000_000 + "@",
        "1" * 1_000_000 + ".5",
        "1 " * 300_000,
        "+1" + "(" * 300_000,
    ]
    contact_list = "; ".join(f"user{n}x u{n}@example.org" for n in range(20_000))
    actual = sanitise_texts(
        spark, [*long_runs, "x@" + "y." * 200_000, contact_list, "useful"]
    )
    assert actual == [
        *long_runs,
        "[EMAIL].",
        "; ".join(["use* [EMAIL]"] * 20_000),
        "useful",
    ]


@pytest.mark.parametrize("directories", [1, 3])
def test_contact_lists_with_profile_pages_avoid_quadratic_pair_explosion(
    spark, monkeypatch, directories
):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    user_ids = range(1000, 3000)
    pages = [f"use{n} u{n}@example.org" for n in user_ids]
    entries = [f"{page} use{n}room" for n, page in zip(user_ids, pages)]
    contact_lists = ["; ".join(entries[300 * start :]) for start in range(directories)]
    actual = sanitise_texts(spark, [*pages, *contact_lists])
    masked_pages = [f"use{n // 100}* [EMAIL]" for n in user_ids]
    masked_entries = [
        f"{page} use{n // 100}*" for n, page in zip(user_ids, masked_pages)
    ]
    assert actual == [
        *masked_pages,
        *["; ".join(masked_entries[300 * start :]) for start in range(directories)],
    ]
    assert max(row_counts) < 10 * len(pages)


def test_handles_nulls_duplicates_and_column_name_conflicts(spark):
    docs = create_documents_df(
        spark, [None, "", "a@b.cd", "a@b.cd", "a@b.cd"], [0, 1, 2, 2, None]
    )
    docs = docs.withColumns(
        dict.fromkeys(["spans", "doc", "key", "term"], F.lit("mine"))
    )
    rewritten_df = Sanitiser().rewrite(docs)
    assert rewritten_df.columns == docs.columns
    assert to_multiset(rewritten_df) == to_multiset(
        docs.replace("a@b.cd", "[EMAIL]").replace(6, 7, "n_chars")
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(rewritten_df))


def test_empty_input_returns_no_rows(spark):
    assert sanitise_texts(spark, []) == []
