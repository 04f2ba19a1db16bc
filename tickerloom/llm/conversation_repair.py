"""Repair conversations so that user and assistant alternate after an optional system message.

Roles are identified by their first letter. Each row is assigned the first fault that applies:

- blank: the text is empty or contains only ASCII whitespace;
- duplicate: the same role and text appeared earlier in the conversation;
- truncated: the last non-whitespace character is not one of `.!?`.

Keeping a row (K) is free, reassigning its role to user or assistant (R) costs 2, inserting an empty
message (I) costs 2 and deleting a row (D) costs 3. Blank and duplicate rows must be deleted, and
retaining a truncated row costs 1. Spark detects the faults and applies the edits; `edit_search`
never receives message text.

Long conversations are split into parts, which separate tasks search for every pair of entry and
exit states. A tree reduction using the same search then selects the states at the part boundaries,
so the result is still optimal for the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.llm import edit_search as search
from tickerloom.llm.conversations import (
    conversation_join_key,
    aggregate_parts,
    repartition_and_sort_parts,
    add_group_row_number,
    split_by_length,
)
from tickerloom.llm.expressions import text_hash_key
from tickerloom.operators.joins import lookup, spread
from tickerloom.scratch import materialise

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = ".!?"
FAULT_CODES = {
    "blank": search.BLANK,
    "duplicate": search.DUPLICATE,
    "truncated": search.TRUNCATED,
}
COUNT_COLUMNS = ("gaps", *FAULT_CODES, "illegal", "cost")

_PART_KEYS = ["conv", "part"]
_SORT_COLUMNS = ["turn", "role", "text"]
_ROUTES_SCHEMA = "array<struct<entry int, exit int, cost bigint, via array<int>>>"
_EDIT_SCRIPT_SCHEMA = (
    "struct<cost bigint, edits array<struct<edit string, rows_read int, state int>>>"
)


def _make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row. Intended for small argument values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(map_rows, return_type)


def _find_edit_script(roles: str, faults: str, entry: int, exit: int) -> tuple:
    path = search.cheapest_edits(roles, faults, entry, exit)
    return sum(move.cost for move in path), [
        (m.label, *m.target) for m in path if m.label
    ]


def _merge_routes(parts: list[list[dict]]) -> list[search.Route]:
    return search.find_routes_through_parts(
        [[search.Route(**r) for r in routes] for routes in parts]
    )


def _detect_faults(turns_df: DataFrame) -> DataFrame:
    """Return one row per part with its sorted `messages`, role and fault codes, and fault counts.

    In the input, `seen` flags rows that duplicate one in an earlier part, and `before` holds the
    turn and role that precede the part's first row.
    """
    part_window = Window.partitionBy(_PART_KEYS).orderBy(_SORT_COLUMNS)
    duplicate_window = Window.partitionBy(*_PART_KEYS, "role", "text")
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", search.BLANK)
        .when(
            F.col("seen") | (F.col("at") > F.min("at").over(duplicate_window)),
            search.DUPLICATE,
        )
        .when(~last_char.isin(*SENTENCE_TERMINATORS), search.TRUNCATED)
        .otherwise(search.SOUND)
    )
    previous_row = F.coalesce(
        F.lag(F.struct("turn", "role")).over(part_window), "before"
    )
    role_transition = F.expr("left(before.role, 1) || left(role, 1)")
    return (
        turns_df.withColumns(
            {"at": F.row_number().over(part_window), "before": previous_row}
        )
        .withColumn("fault", fault)
        .groupBy(_PART_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("at", *_SORT_COLUMNS, "fault"))).alias(
                "messages"
            ),
            F.expr("sum(greatest(turn - before.turn - 1, 0)) as gaps"),
            *[
                F.count_if(F.col("fault") == code).alias(name)
                for name, code in FAULT_CODES.items()
            ],
            F.count_if(~role_transition.isin("su", "ua", "au")).alias("illegal"),
            F.bool_or("is_last").alias("is_last"),
        )
        .withColumns(
            {
                "roles": F.expr(
                    "concat_ws('', transform(messages, m -> rpad(m.role, 1)))"
                ),
                "faults": F.concat_ws("", "messages.fault"),
            }
        )
    )


def _with_boundary_states(
    df: DataFrame, entry: Column | int, exit: Column | int
) -> DataFrame:
    return df.withColumns({"entry": F.lit(entry), "exit": F.lit(exit)})


def _build_unsplit_parts(turns_df: DataFrame) -> DataFrame:
    null_row = F.lit(None).cast("struct<turn bigint, role string>")
    single_part_columns = {
        "part": F.expr("0L"),
        "seen": F.lit(False),
        "before": null_row,
        "is_last": F.lit(True),
    }
    return _with_boundary_states(
        _detect_faults(turns_df.withColumns(single_part_columns)),
        search.START,
        search.DONE,
    )


def _assign_parts(turns_df: DataFrame, part_rows: int) -> DataFrame:
    """Assign the rows of long conversations to parts and add context from earlier parts."""
    numbered_df = add_group_row_number(
        turns_df, "conv", _SORT_COLUMNS, "place"
    ).withColumns(
        {
            "part": F.expr(f"place div {part_rows}"),
            "said": text_hash_key(F.concat_ws(":", F.length("role"), "role", "text")),
        }
    )
    first_seen_df = numbered_df.groupBy("conv", "said").agg(
        F.min("part").alias("first_part")
    )
    boundary_rows_df = numbered_df.where(f"(place + 1) % {part_rows} = 0").selectExpr(
        "conv", "part + 1 as part", "struct(turn, role) as before"
    )
    return (
        lookup(numbered_df, first_seen_df, ["conv", "said"], "inner")
        .join(boundary_rows_df, _PART_KEYS, "left")
        .selectExpr(
            *_PART_KEYS,
            *_SORT_COLUMNS,
            "part > first_part as seen",
            "before",
            "place + 1 = size as is_last",
        )
    )


def _resolve_boundary_states(
    routes_df: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Return (conv, part, entry, exit) by recursively merging the `routes` of adjacent parts.

    `max_parts` is the maximum number of parts in any conversation.
    """
    if max_parts <= 1:
        return _with_boundary_states(
            routes_df.select(_PART_KEYS), search.START, search.DONE
        )
    sorted_routes = F.sort_array(F.collect_list(F.struct("part", "routes")))["routes"]
    merged_df = materialise(
        routes_df.groupBy("conv", F.expr(f"part div {fan_in} as wider"))
        .agg(sorted_routes.alias("routes"))
        .select(
            "conv",
            F.col("wider").alias("part"),
            _make_row_udf(_merge_routes, _ROUTES_SCHEMA)("routes"),
        )
        .toDF(*_PART_KEYS, "routes")
    )
    resolved_df = merged_df.join(
        _resolve_boundary_states(merged_df, -(-max_parts // fan_in), fan_in), _PART_KEYS
    )
    via_expr = "filter(routes, route -> route.entry = entry and route.exit = exit)[0].via as via"
    return (
        resolved_df.selectExpr(*_PART_KEYS, via_expr)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("via") - 2)))
        .selectExpr("conv", f"part * {fan_in} + at", "via[at]", "via[at + 1]")
        .toDF(*_PART_KEYS, "entry", "exit")
    )


def _build_split_parts(turns_df: DataFrame, part_rows: int, fan_in: int) -> DataFrame:
    parts_df = materialise(_detect_faults(_assign_parts(turns_df, part_rows)))
    search_columns = ["roles", "faults", "is_last"]
    routes = _make_row_udf(search.routes_through_rows, _ROUTES_SCHEMA)(
        *search_columns
    ).alias("routes")
    routes_df = spread(
        parts_df.select(*_PART_KEYS, *search_columns), *_PART_KEYS
    ).select(*_PART_KEYS, routes)
    max_parts = parts_df.agg(F.max("part")).first()[0] + 1
    return parts_df.join(
        materialise(_resolve_boundary_states(routes_df, max_parts, fan_in)), _PART_KEYS
    )


def _apply_edits(parts: DataFrame) -> DataFrame:
    """Apply each part's minimum-cost edits; return (conv_id, part, *COUNT_COLUMNS, audit, messages)."""

    def build_message(step: Column) -> Column:
        source_row = F.when(
            step["edit"] != "I", F.get("messages", step["rows_read"] - 1)
        )
        assigned_role = F.when(step["state"] == search.AFTER_USER, "user").otherwise(
            "assistant"
        )
        return F.struct(
            F.when(step["edit"] == "K", source_row["role"])
            .otherwise(assigned_role)
            .alias("role"),
            F.coalesce(source_row["text"], F.lit("")).alias("text"),
            source_row["turn"].alias("turn"),
            step["edit"].alias("edit"),
        )

    non_delete_edits = F.filter("script.edits", lambda step: step["edit"] != "D")
    edit_script = _make_row_udf(_find_edit_script, _EDIT_SCRIPT_SCHEMA)(
        "roles", "faults", "entry", "exit"
    )
    return parts.withColumn("script", edit_script).select(
        "conv.conv_id",
        "part",
        *COUNT_COLUMNS[:-1],
        "script.cost",
        F.concat_ws("", "script.edits.edit").alias("audit"),
        F.transform(non_delete_edits, build_message).alias("messages"),
    )


def _summarise_repairs(parts: Iterator[dict]) -> dict:
    counts = Counter()
    audit = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        counts.update({name: part[name] for name in COUNT_COLUMNS})
        audit.append(part["audit"])
        if part["listing"]:
            digest.update(f"{separator}{part['listing']}".encode())
            separator = "\n"
    return {**counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


@dataclass(frozen=True)
class RepairResult:
    """Repaired parts of unsplit conversations (`whole`) and of split ones (`split`), if any."""

    whole: DataFrame
    split: DataFrame | None

    def messages(self) -> DataFrame:
        """Return the repaired messages as (conv_id, part, position, role, text, turn, edit).

        Message order is given by (part, position). Inserted messages have a null turn.
        """
        parts_df = self.whole if self.split is None else self.whole.union(self.split)
        exploded_df = parts_df.select(
            "conv_id", "part", F.posexplode("messages").alias("position", "row")
        )
        return exploded_df.select("conv_id", "part", "position", "row.*")

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return each conversation's fault counts, repair `cost`, edit script (`audit`) and digest.

        `gaps` counts skipped turn numbers, and `illegal` counts invalid role transitions between
        adjacent rows. `repaired_sha256` hashes the `role:text` lines; SHA-256 is sequential, so a
        split conversation's parts are streamed through a single task. Any conv_id in `expected_df`
        that has no rows is reported as an empty conversation.
        """
        lines = F.transform(
            "messages", lambda row: F.concat_ws(":", row["role"], row["text"])
        )
        transcript = F.concat_ws("\n", lines)
        report_columns = ["conv_id", *COUNT_COLUMNS, "audit"]
        report_df = self.whole.select(
            *report_columns, F.sha2(transcript, 256).alias("repaired_sha256")
        )
        if self.split is not None:
            parts_df = repartition_and_sort_parts(
                self.split.select(*report_columns, "part", transcript.alias("listing"))
            )
            report_df = report_df.union(
                aggregate_parts(
                    parts_df, _summarise_repairs, report_df.schema[1:].toDDL()
                )
            )
        if expected_df is None:
            return report_df
        defaults = {**dict.fromkeys(COUNT_COLUMNS, 0), **_summarise_repairs(iter(()))}
        keyed_df = report_df.select(conversation_join_key(), *report_df.columns[1:])
        joined_df = (
            expected_df.select(conversation_join_key())
            .distinct()
            .join(keyed_df, "conv", "full")
        )
        return joined_df.select("conv.conv_id", *report_df.columns[1:]).fillna(defaults)


def repair_conversations(
    turns_df: DataFrame, part_rows: int = 256, fan_in: int = 64
) -> RepairResult:
    """Repair (conv_id, turn, role, text) rows at minimum cost.

    Among equal-cost repairs, the edit script that sorts first in ASCII order is chosen. A task
    collects at most `part_rows` messages or `fan_in` part summaries per group; neither setting
    affects the result.

    Rows are ordered by turn (nulls first), then role, then text. Null roles and texts are treated
    as empty, so a null text is blank, and null conv_ids form one conversation. Repeated rows count
    as duplicates, and texts are compared in full regardless of length. Extra columns are ignored,
    and empty input produces no rows.
    """
    if part_rows < 1 or fan_in < 2:
        raise ValueError("part_rows must be at least 1 and fan_in at least 2")

    def normalise_turns(df: DataFrame) -> DataFrame:
        turn = F.col("turn").cast("bigint")
        return df.select(conversation_join_key(), turn, "role", "text").fillna(
            "", ["role", "text"]
        )

    short_df, long_df = split_by_length(
        turns_df.select("conv_id", *_SORT_COLUMNS), part_rows
    )
    split_df = (
        None
        if long_df is None
        else _apply_edits(
            _build_split_parts(normalise_turns(long_df), part_rows, fan_in)
        )
    )
    return RepairResult(
        _apply_edits(_build_unsplit_parts(normalise_turns(short_df))), split_df
    )
