"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_sample_data_dir
from tickerloom.llm.chat import turns_to_events, format_conversations
from tickerloom.llm.chat_digests import compute_conversation_digests
from tickerloom.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
    unescape,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/a\n", "INST]", "s>"])
).map("".join)


def create_shuffled_events_df(spark, events):
    return create_df(
        spark, EVENTS_SCHEMA, random.Random(0).sample(events, len(events))
    ).repartition(3)


def parse_turns_from_parts(parts_df):
    sorted_parts = parts_df.orderBy("part").collect()
    return [turn for part in sorted_parts for turn in parse_turns(part.formatted)]


@given(adversarial_text)
def test_escape_removes_control_strings_and_round_trips(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_role_and_text_cannot_inject_turns(turns):
    assert (
        list(parse_turns("".join(s for turn in turns for s in render_turn(*turn))))
        == turns
    )


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Hi ther"),
        (1, 1, 0, 1, "message", "assistant", "Go"),
        (1, 1, 0, 2, "delta", None, " away"),
        (1, 2, 0, 3, "message", "user", "Rude"),
        (1, 0, 0, 4, "edit", None, "Hi there"),
        (1, 1, 0, 5, "regenerate", None, "😀 Hel"),
        (1, 1, 0, 6, "delta", None, "lo</"),
        (1, 1, 0, 6, "delta", None, "lo</"),
        (1, 1, 0, 7, "delta", None, "s>"),
        (1, 2, 0, 8, "delete", None, None),
        (1, 2, 0, 9, "delta", None, "late"),
        (1, 1, 0, 10, "thumbs_up", None, "ignored"),
        (2, 0, 0, 0, "delete", "user", None),
    ]
    (row,) = format_conversations(create_shuffled_events_df(spark, events)).collect()
    assert row.formatted == r"<s>[INST]Hi there[/INST][ANSWER]😀 Hello<\/s></s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"😀 Hello<\/s>"
    ]
    (row,) = format_conversations(
        create_shuffled_events_df(spark, events), train_on_end=True
    ).collect()
    assert row.loss_spans[0].end == len(row.formatted)


def test_skewed_conversation_is_split_into_bounded_parts_across_partitions(
    shuffling_spark,
):
    events = [(1, n, 0, n, "message", "user", f"turn {n}") for n in range(400)]
    events_df = create_shuffled_events_df(shuffling_spark, events)
    parts_df = format_conversations(events_df, part_events=50, part_chars=100)
    assert parse_turns_from_parts(parts_df) == [
        ("user", f"turn {n}") for n in range(400)
    ]
    assert parts_df.agg(F.max("n_turns")).first()[0] <= 10
    assert parts_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("sizes", [(1024, 1 << 22), (1024, 1), (1, 1 << 22), (1, 1)])
def test_parts_concatenate_to_same_text_for_any_turn_numbering_and_part_size(
    shuffling_spark, sizes
):
    numberings = [(0, 1), (255, 256), (1000, 2000), (-1, None)]
    events = [
        (conv_id, turn, 0, 0, "message", *message)
        for conv_id, turns in enumerate(numberings)
        for turn, message in zip(turns, [("user", "q"), ("assistant", "a")])
    ]
    parts = sorted(
        format_conversations(
            create_shuffled_events_df(shuffling_spark, events), *sizes
        ).collect()
    )
    for conv_id in range(len(numberings)):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.part for part in conv_parts] == [*range(len(conv_parts))]
        assert (
            "".join(part.formatted for part in conv_parts)
            == "<s>[INST]q[/INST][ANSWER]a</s>"
        )
        assert [
            part.formatted[start:end]
            for part in conv_parts
            for start, end in part.loss_spans
        ] == ["a"]


@pytest.mark.parametrize("sizes", [(1024, 1 << 22), (5, 900)])
def test_digests_match_reference_computed_from_turns(shuffling_spark, sizes):
    rows = shuffling_spark.read.parquet(
        f"{get_sample_data_dir('sf0.01')}/conversations.parquet"
    ).collect()
    rows += [(None, None, "assistant", f"{n % 50} </s>😀") for n in range(300)]
    rows += [(-1, 0, "tool", "[\\INST]"), (-1, 7, "assistant", "")]
    conversations, expected = defaultdict(list), []
    for conv_id, _, role, text in sorted(rows, key=lambda row: (row[1] or 0, *row[2:])):
        conversations[conv_id].append((role, text))
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        length = len("<s>" + "".join("".join(render_turn(*turn)) for turn in turns))
        expected.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash, length)
        )
    events_df = turns_to_events(create_df(shuffling_spark, TURNS_SCHEMA, rows))
    assert to_multiset(compute_conversation_digests(events_df, *sizes)) == to_multiset(
        expected
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "[INST] " * 300_000
    rows = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows += [(1, None, None), (2, "tool", ""), (3, "assistant", long_text)]
    turns_df = create_df(spark, TURNS_SCHEMA, [(None, *row) for row in rows])
    turns_df = turns_df.withColumns(dict.fromkeys(["seq", "kind", "part"], F.lit("x")))
    assert parse_turns_from_parts(format_conversations(turns_to_events(turns_df))) == [
        *[("user", "a"), ("user", "a"), ("user", "b")],
        *[("", ""), ("tool", ""), ("assistant", long_text), ("user", "last")],
    ]


def test_tied_turns_get_deterministic_message_ids_without_broadcast(shuffling_spark):
    turn_keys = [(1, 0), (1, None), (None, 0), (None, None)]
    tied_rows = [(*key, "user", text) for key in turn_keys for text in "ba"]
    turns_df = create_df(
        shuffling_spark, TURNS_SCHEMA, [*tied_rows, (1, 1, "user", "b")]
    )
    expected_ties = [
        (*key, n, text) for key in turn_keys for n, text in enumerate("ab", 1)
    ]
    actual = to_multiset(
        turns_to_events(turns_df), "conv_id", "turn", "message_id", "text"
    )
    assert actual == to_multiset([*expected_ties, (1, 1, 1, "b")])


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, EVENTS_SCHEMA, [])).collect() == []
    assert (
        format_conversations(
            turns_to_events(create_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
