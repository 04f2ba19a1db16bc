"""Finding e-mail addresses, IP addresses, card and phone numbers, and rewriting texts by spans.

Everything is a built-in expression whose cost is close to linear in the length of the text. A span
is a struct of `SPAN`; it counts code points from 0 and excludes its end.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.llm.expressions import prefix_scan

SPAN_SCHEMA = "struct<start int, precedence int, end int, kind string, value string, replacement string>"
UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def weigh(digit: Column, from_end: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(from_end % 2 == 1, doubled).otherwise(digit).cast("int")

    weights = F.transform(F.split(F.reverse(_extract_digits(match)), ""), weigh)
    luhn_sum = F.aggregate(weights, F.lit(0), lambda total, weight: total + weight)
    return F.length(_extract_digits(match)).between(12, 19) & (luhn_sum % 10 == 0)


class PiiType(NamedTuple):
    """`clue` is a cheap pattern that every match contains; `normalise` unites its spellings."""

    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    normalise: Callable[[Column], Column]


# Possessive quantifiers and look-behinds keep long runs from being rescanned or recursed into.
PII_TYPES = {
    "email": PiiType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    "ip": PiiType(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        lambda match: match,
    ),
    "card": PiiType(
        "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    "phone": PiiType(
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
}


def find_matches(text: Column, pattern: str) -> Column:
    """The (start, end, value) of each leftmost, non-overlapping match."""

    def place(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            prefix_scan(strides, operator.add),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def make_span(
    match: Column, precedence: int, kind: Column, value: Column, new: Column
) -> Column:
    return F.struct(
        match["start"], F.lit(precedence), match["end"], kind, value, new
    ).cast(SPAN_SCHEMA)


def empty_spans() -> Column:
    return F.array().cast(f"array<{SPAN_SCHEMA}>")


def find_pii_spans(text: Column) -> Column:
    """The spans of all `KINDS`, by start and then in their order; none for a null text.

    Each kind is matched by itself, so spans may overlap. A match that fails its check is dropped.
    """

    def of_kind(precedence: int, name: str) -> Column:
        kind = PII_TYPES[name]
        placeholder = F.lit(f"[{name.upper()}]")
        valid = F.filter(
            find_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )

        def span(match: Column) -> Column:
            value = kind.normalise(match["value"])
            return make_span(match, precedence, F.lit(name), value, placeholder)

        return F.when(text.rlike(kind.clue), F.transform(valid, span)).otherwise(
            empty_spans()
        )

    return F.sort_array(
        F.concat(*[of_kind(n, name) for n, name in enumerate(PII_TYPES)])
    )


def with_max_span_end(
    spans: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Give `body` a function that tells how far the sorted spans before an index extend."""
    return evaluate_once(
        prefix_scan(spans["end"], F.greatest),
        lambda reach: body(lambda at: F.coalesce(F.get(reach, at - 1), F.lit(0))),
    )


def rewrite(text: Column, spans: Column) -> Column:
    """Put the replacements of sorted spans into a text. A span within another adds nothing.

    The text is sliced as UTF-32, where finding a position does not take a scan from the start.
    """

    def assemble(wide: Column, reach: Callable[[Column], Column]) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            piece = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(UTF32_BOM), piece), "UTF-32")

        def up_to_end(span: Column, at: Column) -> Column:
            new = F.concat(stretch(reach(at), span["start"]), span["replacement"])
            return F.when(span["end"] > reach(at), new)

        rest = stretch(reach(F.size(spans)), F.length(text))
        return F.concat_ws("", F.transform(spans, up_to_end), rest)

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda wide: with_max_span_end(spans, lambda reach: assemble(wide, reach)),
    )
