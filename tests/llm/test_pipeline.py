import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_prose
from tests.support import to_multiset, create_df
from tickerloom.llm.queries import PACKING_TOKENIZER
from tickerloom.llm.vocabulary import resolve_tokenizer_path
from tickerloom.scratch import materialise


def write_corpus(spark, corpus_dir, docs, labels):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(
    shuffling_spark, tmp_path
):
    clean = {n: generate_prose(n, 50 + n % 300) for n in range(700)}
    short = {1000 + n: generate_prose(-n, 45) for n in range(1, 30)}
    low_quality = {
        2000 + n: " | ".join(generate_prose(2000 + n).split()) for n in range(150)
    }
    duplicates = {3000: clean[250], 3001: clean[250] + " more"}
    # The email addresses are synthetic.
    with_pii = {
        4000 + n: f"{generate_prose(4000 + n, 300)} user{n}@example.org"
        for n in range(30)
    }
    texts_by_id = {**clean, **short, **low_quality, **duplicates, **with_pii}
    edge_cases = [(5000, None), (5001, ""), (7, clean[7]), (None, clean[8])]
    ids, texts = zip(*texts_by_id.items(), *edge_cases)
    colliding_columns = dict.fromkeys(
        ["score", "kept", "doc", "key", "spans", "length"], F.lit("mine")
    )
    docs = create_documents_df(shuffling_spark, texts, ids).withColumns(
        colliding_columns
    )
    labels = [(n, int(n not in low_quality)) for n in texts_by_id if n % 2]
    corpus_dir = write_corpus(shuffling_spark, tmp_path, docs, labels)

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(shuffling_spark, docs, corpus_dir))
        outputs[name] = docs.collect()
    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in outputs.items()
    }

    assert set(ids_by_stage["quality_classifier"]) - {5000, 5001} == {
        *texts_by_id,
        None,
    } - set(low_quality)
    assert (5000 in ids_by_stage["quality_classifier"]) == (
        5001 in ids_by_stage["quality_classifier"]
    )
    assert set(ids_by_stage["quality_rules"]) == {*clean, *duplicates, *with_pii, None}
    assert (
        sorted(ids_by_stage["near_duplicates"])
        == sorted(ids_by_stage["personal_data"])
        == [*clean, *with_pii]
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    token_counts = {
        sequence.doc_id: sequence.doc_tokens for sequence in outputs["packing"]
    }
    for row in outputs["personal_data"]:
        assert row.text == clean.get(row.doc_id) or row.text.endswith("[EMAIL]")
        assert row.n_chars == len(row.text) and row.kept == "mine"
        assert (
            token_counts[row.doc_id]
            == len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", [1, 2, 3, 3, 4, None]),
        ("quality_rules", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("personal_data", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    texts = [
        None,
        "",
        generate_prose(3),
        generate_prose(3),
        generate_prose(4, 150_000),
        generate_prose(5),
    ]
    colliding_columns = {
        "doc": F.create_map(F.lit("text"), F.lit(1)),
        "odd.name": F.lit(1),
    }
    docs = create_documents_df(spark, texts, [1, 2, 3, 3, 4, None]).withColumns(
        colliding_columns
    )
    corpus_dir = write_corpus(spark, tmp_path, docs, [(None, 1), (3, None)])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert to_multiset(per_doc_df, "doc_id") == to_multiset(zip(expected))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, create_documents_df(spark, []), [])
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
