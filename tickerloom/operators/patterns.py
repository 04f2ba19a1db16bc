"""Wildcard pattern matching on accounting symbols.

A rule matches a symbol if its pattern occurs anywhere in it, ignoring case. `%` matches any
sequence of characters, `_` any single character, `[a-c]` one character in the class and `[^a-c]`
one character not in it. All other characters are literals.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import with_pushdown_barrier, literal_struct_array
from tickerloom.session import get_shuffle_partitions

# Limits on the rules sent to every task: the number of rules and the characters per rule.
MAX_MAP_SIDE_RULES = 256
MAX_MAP_SIDE_CHARS = 512
ANCHOR_LENGTH = 4

_MATCH_FIELDS = ("entry_name", "kind", "short_name")

_CHAR_CLASS_PATTERN = r"\[[^\]]*\]"


def _escape_char(character: Column) -> Column:
    return F.concat(F.lit(r"\x{"), F.hex(F.ascii(character)), F.lit("}"))


def _concat_or_null(parts: Column) -> Column:
    """Concatenate an array of strings, returning null if any element is null."""
    return F.aggregate(parts, F.lit(""), lambda acc, part: F.concat(acc, part))


def _char_class_to_regex(token: Column) -> Column:
    def to_char_range(member: Column) -> Column:
        low = F.substring(member, 1, 1)
        high = F.substring(member, -1, 1)
        return F.when(
            low <= high, F.concat(_escape_char(low), F.lit("-"), _escape_char(high))
        )

    prefix, body = (
        F.regexp_extract(token, r"(?s)\A(\[\^?+)(.*)\]", group) for group in (1, 2)
    )
    members = F.regexp_extract_all(body, F.lit(r"(?s).-.|."), 0)
    return F.when(
        body != "",
        F.concat(
            prefix, _concat_or_null(F.transform(members, to_char_range)), F.lit("]")
        ),
    )


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a Java regex for matching normalised symbols.

    Returns null if the pattern is null or contains a malformed character class.
    """

    def token_to_regex(token: Column) -> Column:
        return (
            F.when(token.startswith("["), _char_class_to_regex(token))
            # Each segment between two `%` is an atomic group, which prevents backtracking into it.
            .when(token == "%", ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(_escape_char(token))
        )

    tokens = F.regexp_extract_all(
        F.upper(pattern), F.lit(f"(?s){_CHAR_CLASS_PATTERN}|."), 0
    )
    return F.concat(
        F.lit("(?s:(?>"),
        _concat_or_null(F.transform(tokens, token_to_regex)),
        F.lit("))"),
    )


def _longest_literal(pattern: Column) -> Column:
    """Return the pattern's longest literal substring, which may be empty.

    Every matching symbol contains this substring, so its suffix serves as the join key (anchor).
    """
    literals = F.split(F.upper(pattern), f"{_CHAR_CLASS_PATTERN}|[%_]")
    by_length = F.transform(
        literals, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return F.array_max(by_length)["text"]


def _candidate_anchors(symbol: Column) -> Column:
    def ngrams(length: int) -> Column:
        return F.regexp_extract_all(symbol, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)

    return F.array_distinct(
        F.concat(F.lit([""]), *map(ngrams, range(1, ANCHOR_LENGTH + 1)))
    )


@cache
def _matcher_columns() -> tuple[Column, ...]:
    """Return the columns that compile a rule to a matcher, cached as the expressions are large."""
    pattern = F.col("symbol_pattern")
    return (
        (F.length(F.concat_ws("", *_MATCH_FIELDS, pattern)) > MAX_MAP_SIDE_CHARS).alias(
            "bulky"
        ),
        F.struct(*_MATCH_FIELDS).alias("rule"),
        wildcard_to_regex(pattern).alias("regex"),
        _longest_literal(pattern).alias("literal"),
    )


def _matches_rule(symbol_column: str, matcher: Column) -> Column:
    return F.contains(symbol_column, matcher["literal"]) & F.regexp_like(
        symbol_column, matcher["regex"]
    )


def _join_rule_matches(
    symbols: DataFrame, symbol_column: str, matchers: DataFrame
) -> DataFrame:
    """Add matching rules as `hits`, using an equi-join on anchors to scale to any number of rules.

    The join key can be skewed: any anchor may occur in every symbol, and the empty one always does.
    Symbols are therefore salted across all partitions, and the rules are replicated for each salt.
    """
    num_salts = get_shuffle_partitions(symbols.sparkSession)
    salted_matchers = matchers.select(
        F.struct("rule", "regex", "literal").alias("matcher"),
        F.right("literal", F.lit(ANCHOR_LENGTH)).alias("anchor"),
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("salt"),
    )
    salted_symbols = symbols.select(
        "*",
        F.explode_outer(_candidate_anchors(F.col(symbol_column))).alias("anchor"),
        F.pmod(F.hash(symbol_column), F.lit(num_salts)).alias("salt"),
    )
    # Every symbol has an empty-anchor row; keeping it preserves symbols that match no rule.
    candidates = salted_symbols.join(salted_matchers, ["anchor", "salt"], "left")
    candidates = candidates.filter("matcher is not null or nvl(anchor, '') = ''")
    matched_rule = F.when(
        _matches_rule(symbol_column, F.col("matcher")), F.col("matcher.rule")
    )
    return candidates.groupBy(symbols.columns).agg(
        F.collect_list(matched_rule).alias("hits")
    )


def with_rule_matches(
    symbols: DataFrame,
    symbol_column: str,
    rules: DataFrame,
    map_side_rules: int = MAX_MAP_SIDE_RULES,
) -> DataFrame:
    """Add `hits`: the (entry_name, kind, short_name) of each rule matching the normalised symbol.

    Input rows and rule names must both be unique. Up to `map_side_rules` rules are evaluated
    map-side, so a small, manually maintained list needs no join or shuffle. Rules with the shortest
    literals take priority, since a join is least selective for them; the rest are joined.
    """
    matchers = rules.select(*_matcher_columns())
    ranked = matchers.orderBy("bulky", F.length("literal"), "rule.entry_name")
    top_rows = ranked.selectExpr("if(bulky, null, struct(*)) as matcher").take(
        map_side_rules + 1
    )
    map_side_matchers = [
        row.matcher.asDict(True) for row in top_rows[:map_side_rules] if row.matcher
    ]

    matcher_array = literal_struct_array(
        map_side_matchers, matchers.schema.toNullable().toDDL()
    )
    matches = F.filter(
        matcher_array, lambda matcher: _matches_rule(symbol_column, matcher)
    )["rule"]
    if len(map_side_matchers) < len(top_rows):
        is_map_side = F.col("rule.entry_name").isin(
            [matcher["rule"]["entry_name"] for matcher in map_side_matchers]
        )
        symbols = _join_rule_matches(
            symbols, symbol_column, matchers.filter(~is_map_side)
        )
        matches = F.concat(matches, "hits")
    return symbols.withColumn("hits", with_pushdown_barrier(F.sort_array(matches)))


def exclude_by_pattern(df: DataFrame) -> DataFrame:
    """Drop rows whose `hits` include an exclusion rule."""
    return df.filter(~F.array_contains("hits.kind", "exclusion"))


def override_by_pattern(df: DataFrame, column: str) -> DataFrame:
    """Explode to one row per override in `hits`, replacing `column` with its short name if set."""
    overrides = F.filter("hits", lambda rule: rule["kind"] == "override")
    exploded = df.withColumn("override", F.explode_outer(overrides["short_name"]))
    return exploded.withColumn(column, F.coalesce("override", column)).drop(
        "override", "hits"
    )
