"""A Jaccard similarity join that finds candidate pairs by MinHash LSH and verifies them exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import semi_join, lookup, salted_inner_join, spread
from tickerloom.scratch import materialise

MAX_HASHES_PER_BAND = 8
MAX_BANDS = 64
# Maximum probability of missing a pair of sets whose similarity is exactly the threshold.
MAX_FALSE_NEGATIVE_RATE = 0.001
# Slices per set when hashing: enough to split a huge set, few enough for map-side aggregation.
SET_SLICES = 16
# Approximate maximum number of items per chunk when intersecting two sets.
ITEMS_PER_CHUNK = 2048


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the most selective (bands, hashes per band) within `MAX_FALSE_NEGATIVE_RATE`."""
    if not 0 < threshold < 1:
        raise ValueError(
            f"the similarity threshold must lie between 0 and 1, not {threshold}"
        )
    for hashes_per_band in range(MAX_HASHES_PER_BAND, 0, -1):
        num_bands = math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE)
            / math.log1p(-(threshold**hashes_per_band))
        )
        if num_bands <= MAX_BANDS:
            break
    return num_bands, hashes_per_band


def _assign_lsh_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Return (set_id, size, bucket, earlier) for each LSH bucket that a set shares with another.

    `earlier` lists the set's shared buckets that sort before this one.
    """
    num_bands, hashes_per_band = choose_lsh_bands(threshold)
    min_hashes = [
        F.min(F.xxhash64("item", "band", F.lit(seed)))
        for seed in range(hashes_per_band)
    ]
    bucketed = materialise(
        spread(members, "set_id", F.pmod(F.hash("item"), F.lit(SET_SLICES)))
        .select("set_id", F.xxhash64("item").alias("item"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"), F.count("*").alias("size"))
    )
    return (
        semi_join(
            bucketed, bucketed.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
        .select("*", F.posexplode("buckets").alias("place", "bucket"))
        .selectExpr("set_id", "size", "bucket", "slice(buckets, 1, place) as earlier")
    )


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of sets that are close enough in size, once each from their first shared bucket."""
    buckets = materialise(_assign_lsh_buckets(members, threshold))
    left, right = (
        buckets.toDF(side, f"size_{side}", "bucket", f"earlier_{side}") for side in "ab"
    )
    return (
        salted_inner_join(left, right, "bucket")
        .filter("a < b")
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
        )
        .filter(~F.arrays_overlap("earlier_a", "earlier_b"))
        .selectExpr("a", "b", "size_a + size_b as sizes")
    )


def _add_intersection_size(
    candidates: DataFrame, members: DataFrame, chunk_size: int
) -> DataFrame:
    """Add `shared` by hash-partitioning both sets of a pair and intersecting the matching chunks.

    The chunk count is a power of two, so each set needs few partitionings across all its pairs.
    """
    num_chunks = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("sizes") / (2 * chunk_size))))
    ).cast("int")
    pairs = materialise(candidates.withColumn("parts", num_chunks))
    chunk_counts = pairs.select(
        F.explode(F.array("a", "b")).alias("set_id"), "parts"
    ).distinct()
    chunks = materialise(
        lookup(members, chunk_counts, "set_id", "inner")
        .groupBy("set_id", "parts", F.pmod(F.hash("item"), "parts").alias("part"))
        .agg(F.collect_list("item").alias("items"))
    )
    chunk_pairs = pairs.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    for side in "ab":
        join_keys = [side, "parts", "part"]
        chunk_pairs = lookup(
            chunk_pairs, chunks.toDF(*join_keys, f"items_{side}"), join_keys, "inner"
        )
    intersection_size = F.sum(F.size(F.array_intersect("items_a", "items_b")))
    return chunk_pairs.groupBy(candidates.columns).agg(
        intersection_size.alias("shared")
    )


def find_similar_sets(
    members: DataFrame, threshold: float, chunk_size: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return (owner_a, owner_b, shared, similarity) for owners whose sets meet a Jaccard threshold.

    `members` holds (owner, item). Identical sets are deduplicated before the search, and their
    owners are always paired. Other pairs are found by MinHash LSH. The returned values are exact.
    """
    members = materialise(members.distinct())
    fingerprint = F.struct(
        F.count("*"), *[F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    )
    fingerprints = members.groupBy("owner").agg(
        fingerprint.alias("print"), F.count("*").alias("size")
    )
    set_ids = fingerprints.groupBy("print").agg(F.min("owner").alias("set_id"))
    owners = materialise(lookup(fingerprints, set_ids, "print", "inner").drop("print"))
    distinct_sets = owners.filter("owner = set_id")
    set_members = lookup(members, distinct_sets, "owner", "left_semi").toDF(
        "set_id", "item"
    )

    similar_pairs = (
        _add_intersection_size(
            _find_candidate_pairs(set_members, threshold), set_members, chunk_size
        )
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) as similarity")
        .filter(F.col("similarity") >= threshold)
    )
    self_pairs = distinct_sets.selectExpr(
        "set_id as a", "set_id as b", "size as shared", "1d as similarity"
    )
    left_owners = owners.selectExpr("set_id as a", "owner as one")
    with_left_owner = materialise(
        similar_pairs.union(self_pairs).join(left_owners, "a")
    )
    return (
        salted_inner_join(
            with_left_owner, owners.selectExpr("set_id as b", "owner as other"), "b"
        )
        .filter("a != b or one < other")
        .withColumns(
            {"owner_a": F.least("one", "other"), "owner_b": F.greatest("one", "other")}
        )
        .select("owner_a", "owner_b", "shared", "similarity")
    )
