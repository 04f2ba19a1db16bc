"""Parse and hash formatted conversations to verify that the template and loss mask are lossless."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickerloom.llm.chat import MAX_PART_CHARS, MAX_PART_EVENTS, render_parts
from tickerloom.llm.chat_template import parse_turns, unescape
from tickerloom.llm.conversations import aggregate_parts, repartition_and_sort_parts

DIGESTS_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(
    events_df: DataFrame,
    part_events: int = MAX_PART_EVENTS,
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Compute per-conversation counts and digests of the `format_conversations` output.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256`
    hashes the unescaped texts covered by the loss mask. An unsplit conversation is hashed by the
    task that rendered it; the parts of a split one are streamed through a single task because
    SHA-256 is sequential. Edge cases are handled as in `format_conversations`.
    """
    unsplit_df, split_df = render_parts(events_df, part_events, part_chars)
    digests_df = aggregate_parts(unsplit_df, _digest_conversation, DIGESTS_SCHEMA)
    if split_df is None:
        return digests_df
    return digests_df.union(
        aggregate_parts(
            repartition_and_sort_parts(split_df), _digest_conversation, DIGESTS_SCHEMA
        )
    )
