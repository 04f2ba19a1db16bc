"""Similarity join that finds every pair of names within an edit distance of two.

Two edits affect at most two of a name's segments, so the remaining text is unchanged apart from its
offset. Joining on a hash of that text, the *signature*, finds every pair. A signature covers most
of the name, so a common suffix such as "Holdings Inc" does not produce candidates by itself, and
the number of signatures does not grow with name length.

Names that follow the same template can still share a signature. They differ only in the removed
segments, so instead of joining on a hot signature, the algorithm is reapplied to the removed text.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import with_pushdown_barrier, literal_struct_array
from tickerloom.operators.joins import lookup, salted_inner_join, spread
from tickerloom.scratch import materialise, materialise_counted

MAX_EDITS = 2
SEGMENTS = 8

_LENGTH_OFFSETS = range(-MAX_EDITS, MAX_EDITS + 1)
# Possible length changes of the two edited segments. Known names define the segment boundaries.
_LENGTH_DELTAS = {
    "wanted": [
        (a, b)
        for a in _LENGTH_OFFSETS
        for b in _LENGTH_OFFSETS
        if abs(a) + abs(b) <= MAX_EDITS
    ],
    "known": [(0, 0)],
}
_SEGMENT_SPLITS = {
    side: [
        {"one": first, "two": second, "one_grew": first_delta, "two_grew": second_delta}
        for first, second in combinations(range(SEGMENTS), 2)
        for first_delta, second_delta in deltas
    ]
    for side, deltas in _LENGTH_DELTAS.items()
}


def _generate_signatures(df: DataFrame, side: str) -> DataFrame:
    """Return the signature and removed text for each way of removing two segments from `text`."""
    first, second, first_delta, second_delta = map(
        F.col, ("one", "two", "one_grew", "two_grew")
    )
    base_length = F.col("length") - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return (segment * base_length / SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("text", start + 1, end - start)

    start1 = segment_start(first)
    end1 = segment_start(first + 1) + first_delta
    start2 = segment_start(second) + first_delta
    end2 = segment_start(second + 1) + first_delta + second_delta
    remainder = (
        F.left("text", start1),
        slice_text(end1, start2),
        slice_text(end2, F.col("length")),
    )
    splits = literal_struct_array(
        _SEGMENT_SPLITS[side], "one int, two int, one_grew int, two_grew int"
    )
    return (
        spread(df.select(side, "signature", "text").distinct(), F.xxhash64(side))
        .withColumn("length", F.length("text"))
        .select("*", F.inline(splits))
        .select(
            side,
            F.xxhash64("signature", base_length, first, second, *remainder).alias(
                "signature"
            ),
            F.concat(slice_text(start1, end1), slice_text(start2, end2)).alias("text"),
            (base_length > SEGMENTS).alias("divisible"),
        )
    )


def _find_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Find signatures on both sides, flagged `crowded` if joining costs more than re-splitting."""
    wanted_count = F.count("wanted")
    known_count = F.count("known")
    split_cost = wanted_count * len(_SEGMENT_SPLITS["wanted"]) + known_count * len(
        _SEGMENT_SPLITS["known"]
    )
    is_hot = F.bool_or("divisible") & (wanted_count * known_count > split_cost)
    groups = signatures.groupBy("signature")
    return groups.agg(
        F.when(wanted_count * known_count > 0, is_hot).alias("crowded")
    ).dropna()


def fuzzy_match_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Return (wanted, known, distance) for name pairs within `MAX_EDITS` of each other.

    Both inputs are single-column DataFrames of names.
    """
    sides = {
        side: names.toDF(side).withColumns({"signature": F.lit(0), "text": F.col(side)})
        for side, names in (("wanted", wanted), ("known", known))
    }
    candidates, has_hot_keys = [], True
    while has_hot_keys:
        signatures = _generate_signatures(sides["wanted"], "wanted").unionByName(
            _generate_signatures(sides["known"], "known"), allowMissingColumns=True
        )
        shared, has_hot_keys = materialise_counted(
            _find_shared_signatures(signatures), F.col("crowded")
        )
        # A semi join can only broadcast the shared signatures, whose size Spark knows.
        matched = materialise(lookup(signatures, shared, "signature", "left_semi"))
        matched = materialise(lookup(matched, shared, "signature"))
        matched_by_side = {side: matched.filter(F.isnotnull(side)) for side in sides}
        join_inputs = [
            matched_by_side[side].filter("not crowded").select(side, "signature")
            for side in sides
        ]
        candidates.append(salted_inner_join(*join_inputs, "signature"))
        sides = {side: df.filter("crowded") for side, df in matched_by_side.items()}
    return (
        reduce(DataFrame.union, candidates)
        .select("wanted", "known")
        .distinct()
        .withColumn(
            "distance",
            with_pushdown_barrier(F.levenshtein("wanted", "known", MAX_EDITS)),
        )
        .filter("distance >= 0")
    )
