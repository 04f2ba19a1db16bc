"""Find near-duplicate groups with MinHash LSH, sequential Bayesian pruning and exact verification.

Identical texts are deduplicated into one node, and nodes that share a signature band share an LSH
bucket. Only the connected components are needed, so already connected nodes are never compared:

1. Each bucket member is compared with the bucket's most central member. This connects a cluster
   of copies of any size with about one comparison per member.
2. When many small components share a bucket, as with pages built from one template, their shingles
   are counted. Components with too many unique shingles cannot be linked to each other. They form
   one cohort (the `camp` column), within which comparisons are skipped; every other component is
   its own cohort.
3. If a bucket is still dense, as with a cluster that has no centre, each member is compared with
   the members of its own block, which also takes linear time.
4. If a bucket still spans several cohorts, the members outside its largest cohort are compared
   with all others, in tiles of bounded size. No bucket is capped and no candidate is lost.

Candidate pairs are never materialised as rows. Components are split into shards of bounded size
(the `shelf` column), and pairs that survive pruning are shuffled as requests (node, shelf,
partners), each comparing one node with a list of nodes in one shard. A text that is similar to
thousands of others is therefore shuffled once per shard rather than once per pair.
"""

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import batches
from tickerloom.llm.expressions import wrap_in_struct, text_hash_key
from tickerloom.llm.minhash import NUM_HASHES, MinHashSimilarity
from tickerloom.operators.graph import connected_components
from tickerloom.operators.joins import semi_join, lookup, salt_skewed_keys, spread
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.skipping import flag_bloom_matches, apply_bloom_filter
from tickerloom.scratch import materialise, materialise_counted

BLOCK_ROWS = 512
PAIR_BATCH_SIZE = 1 << 18
# A long text takes one extra slot in its shard per this many shingles.
SHINGLES_PER_SLOT = 1000
# Above this many components per bucket, counting their shingles is cheaper than comparing them.
DENSE_BUCKET_GROUPS = 32
# Cohort id for components that cannot be linked to each other. Never collides with a node id.
ISOLATED_COHORT = -1

REQUESTS_SCHEMA = "node bigint, shelf bigint, partners array<bigint>"


def _find_shared_buckets(nodes: DataFrame, band_rows: int) -> DataFrame:
    """Return (bucket, node, size) for the LSH buckets that contain more than one node."""
    bands = [
        F.xxhash64(
            F.lit(offset), F.substring("sketch.signature", offset + 1, band_rows)
        )
        for offset in range(0, NUM_HASHES - band_rows + 1, band_rows)
    ]
    bucketed = nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    return lookup(bucketed, bucket_sizes.filter("size > 1"), "bucket", "inner")


def _build_star_requests(
    members: DataFrame, candidates: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Build requests comparing each member with its bucket's centre, a single-node shard."""

    def survives_pruning(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        combined = pa.concat_arrays([left, right])
        return pa.array(
            np.isin(
                indices, similarity.survivors(combined, indices, indices + len(left))
            )
        )

    sketches = candidates.select("node", "sketch")
    centres = (
        lookup(members, candidates.select("node", "centrality"), "node", "inner")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node"))["node"].alias("shelf"))
    )
    return (
        lookup(members, centres, "bucket", "inner")
        .select("node", "shelf")
        .filter("node != shelf")
        .distinct()
        .transform(lookup, sketches.toDF("shelf", "centre"), "shelf", "inner")
        .transform(lookup, sketches, "node", "inner")
        .filter(F.arrow_udf(survives_pruning, "boolean")("sketch", "centre"))
        .select("node", "shelf", F.array("shelf").alias("partners"))
    )


def _hash_range_partition(num_partitions: Column) -> Column:
    """Partition nodes by hash range, so that each block's nodes span only a few shards."""
    return F.floor(F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40 * num_partitions)


def _assign_shards(
    candidates: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Return (node, sketch, component, places, shelf); `places` is the component's slot count."""
    nodes = _with_component(candidates.select("node", "sketch"), components)
    total_slots = F.sum(F.expr(f"1 + sketch.n_shingles div {SHINGLES_PER_SLOT}")).alias(
        "places"
    )
    shard_id = F.xxhash64(
        "component", _hash_range_partition(F.ceil(F.col("places") / block_rows))
    )
    sized_nodes = lookup(
        nodes, nodes.groupBy("component").agg(total_slots), "component", "inner"
    )
    return sized_nodes.withColumn("shelf", shard_id)


def _find_dense_bucket_nodes(
    members: DataFrame, sharded_nodes: DataFrame, block_rows: int
) -> DataFrame:
    """Return (node, component) for small components that share a bucket with many others."""
    small_components = sharded_nodes.filter(F.col("places") <= block_rows).select(
        "node", "component"
    )
    memberships = lookup(
        members.filter(F.col("size") > DENSE_BUCKET_GROUPS),
        small_components,
        "node",
        "inner",
    )
    memberships = memberships.select("bucket", "component").distinct()
    dense_buckets = (
        memberships.groupBy("bucket")
        .count()
        .filter(F.col("count") > DENSE_BUCKET_GROUPS)
    )
    return semi_join(
        small_components,
        lookup(memberships, dense_buckets, "bucket", "left_semi"),
        "component",
    )


def _find_isolated_nodes(
    dense_nodes: DataFrame, candidates: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return the nodes of the components in `dense_nodes` that cannot be linked to each other.

    Suppose s of a text's n shingles occur in other components of `dense_nodes`. Two texts from
    different components share at most the mean of their s values. So if s / (2n - s) is below the
    threshold for both texts, their Jaccard similarity is too.
    """
    hashes = batches.make_text_udf(similarity.hashed_sets, "array<bigint>")(
        "text"
    ).alias("hashes")
    texts = dense_nodes.join(candidates.select("node", "text"), "node")
    shingle_sets = materialise(texts.select("node", "component", hashes))
    shingles = shingle_sets.selectExpr(
        "node", "component", "explode(hashes) as shingle"
    )
    is_common = (F.min("component") != F.max("component")).alias("is_common")
    common_shingles = shingles.groupBy("shingle").agg(is_common).filter("is_common")
    counts = (
        lookup(shingles, common_shingles, "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    num_shared = F.coalesce("count", F.lit(0))
    is_linkable = F.bool_or(
        similarity.reaches(num_shared, 2 * F.size("hashes") - num_shared)
    )
    components = (
        shingle_sets.join(counts, "node", "left")
        .groupBy("component")
        .agg(is_linkable.alias("linkable"))
    )
    return dense_nodes.join(
        components.filter("not linkable"), "component", "left_semi"
    ).select("node")


def _assign_cohorts(
    sharded_nodes: DataFrame, isolated_nodes: DataFrame | None, block_rows: int
) -> DataFrame:
    """Add each node's cohort as `camp`. Large components are better handled as their own cohort."""
    if isolated_nodes is None:
        return sharded_nodes.withColumn("camp", F.col("component"))
    flagged = sharded_nodes.join(
        isolated_nodes.withColumn("camp", F.lit(ISOLATED_COHORT)), "node", "left"
    )
    shared_cohort = F.when(F.col("places") <= block_rows, F.col("camp"))
    return flagged.withColumn("camp", F.coalesce(shared_cohort, "component"))


def _find_mixed_buckets(
    members: DataFrame, cohort_nodes: DataFrame, block_rows: int
) -> DataFrame:
    """Return (bucket, largest, inner, outer): block counts inside and outside the largest cohort."""
    member_cohorts = lookup(
        members, cohort_nodes.select("node", "camp"), "node", "inner"
    )
    cohort_sizes = member_cohorts.groupBy("bucket", "camp").count()
    buckets = cohort_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "camp"))["camp"].alias("largest"),
        F.ceil(F.max("count") / block_rows).alias("inner"),
        F.ceil((F.sum("count") - F.max("count")) / block_rows).alias("outer"),
    )
    return buckets.filter(F.col("outer") > 0)


def _build_tiles(
    members: DataFrame, cohort_nodes: DataFrame, buckets: DataFrame, exhaustive: bool
) -> DataFrame:
    """Return one (low, high, members) row per pair of blocks to compare.

    If `exhaustive`, this is every pair that includes an outer block. Otherwise each block is
    paired only with itself.
    """
    in_largest = F.col("camp") == F.col("largest")
    inner = F.col("inner")
    outer = F.col("outer")
    if exhaustive:
        block = F.when(in_largest, outer + _hash_range_partition(inner)).otherwise(
            _hash_range_partition(outer)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
        )
    else:
        block = _hash_range_partition(inner + outer)
        paired_blocks = F.array("block")
    tile_members = (
        lookup(members, buckets, "bucket", "inner")
        .transform(lookup, cohort_nodes, "node", "inner")
        .withColumn("block", block)
        .withColumn("other", F.explode(paired_blocks))
        .select(
            "bucket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            F.struct("block", *cohort_nodes.columns).alias("member"),
        )
    )
    tiles = spread(tile_members, "bucket", "low", "high").groupBy(
        "bucket", "low", "high"
    )
    return tiles.agg(F.sort_array(F.collect_list("member")).alias("members")).drop(
        "bucket"
    )


def _prune_tiles(
    tiles: pa.RecordBatch, similarity: MinHashSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield requests for the pairs across each tile's blocks that survive pruning.

    The node from the smaller component is the requester.
    """
    members = tiles["members"].flatten()
    offsets = batches.sizes_to_offsets(
        pc.list_value_length(tiles["members"]).to_numpy()
    )
    fields = ("block", "node", "component", "camp", "places", "shelf")
    block, node, component, cohort, slots, shard = (
        members.field(f).to_numpy() for f in fields
    )
    tile_idx = batches.offsets_to_row_indices(offsets)
    is_low, is_high = (
        block == tiles[side].to_numpy()[tile_idx] for side in ("low", "high")
    )
    high_starts = offsets[1:] - np.bincount(tile_idx[is_high], minlength=len(tiles))
    first_partner = np.maximum(high_starts[tile_idx], np.arange(len(node)) + 1)
    partner_counts = np.where(is_low, offsets[1:][tile_idx] - first_partner, 0)
    for chunk in batches.iter_slices(partner_counts, PAIR_BATCH_SIZE):
        left_idx = np.repeat(np.arange(chunk.start, chunk.stop), partner_counts[chunk])
        pairs = np.stack(
            [left_idx, batches.ranges(first_partner[chunk], partner_counts[chunk])]
        )
        pairs = pairs[:, np.not_equal(*component[pairs]) & np.not_equal(*cohort[pairs])]
        pairs = pairs[:, similarity.survivors(members.field("sketch"), *pairs)]
        requester, partner = np.where(np.less(*slots[pairs]), pairs, pairs[::-1])
        pair_table = pa.table(
            {"node": node[requester], "shelf": shard[partner], "partner": node[partner]}
        )
        requests = pair_table.group_by(["node", "shelf"], False).aggregate(
            [("partner", "list")]
        )
        yield from requests.rename_columns({"partner_list": "partners"}).to_batches()


def _build_tile_requests(tiles: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    def prune_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield from _prune_tiles(batch, similarity)

    return (
        tiles.mapInArrow(prune_partition, REQUESTS_SCHEMA)
        .groupBy("node", "shelf")
        .agg(_collect_partners())
    )


def _collect_partners() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners")


def _confirmed(
    requests: DataFrame,
    candidates: DataFrame,
    similarity: MinHashSimilarity,
    block_rows: int,
) -> DataFrame:
    """Return at most one edge (a, b) per request, to a partner whose exact similarity is high enough.

    One edge suffices because a shard's nodes are already connected. Each shard's requests are
    salted into blocks; a task holds one block's partners in memory and streams its requests.
    """

    def verify_block(rows: Iterator[dict]) -> Iterator[dict]:
        partner_shingles = {}
        for row in rows:
            shingles = similarity.shingle_set(row["text"])
            if row["partners"] is None:
                partner_shingles[row["node"]] = shingles
            else:
                matches = (
                    node
                    for node in row["partners"]
                    if similarity.are_alike(shingles, partner_shingles[node])
                )
                yield from (
                    {"a": row["node"], "b": node} for node in islice(matches, 1)
                )

    def verify_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in record_batches for row in batch.to_pylist())
        blocks = groupby(rows, lambda row: (row["shelf"], row["_block"]))
        edges = (edge for _, block in blocks for edge in verify_block(block))
        while chunk := list(islice(edges, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    # Materialise again after salting, or the groupBy below would keep a hot shard in one partition.
    salted_requests = materialise(
        salt_skewed_keys(materialise(requests), "shelf", block_rows)
    )
    partners = salted_requests.groupBy("shelf", "_block").agg(_collect_partners())
    partners = partners.select("shelf", "_block", F.explode("partners").alias("node"))
    return (
        salted_requests.unionByName(partners, allowMissingColumns=True)
        .transform(lookup, candidates.select("node", "text"), "node", "inner")
        .transform(spread, "shelf", "_block")
        .sortWithinPartitions("shelf", "_block", F.isnotnull("partners"))
        .mapInArrow(verify_partition, "a bigint, b bigint")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(df, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashSimilarity, block_rows: int
) -> DataFrame:
    """Return (node, component) for the nodes that have a near duplicate."""
    members = materialise(_find_shared_buckets(nodes, similarity.band_rows))
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    candidate_nodes, num_candidates = materialise_counted(
        nodes.join(centrality, "node")
    )
    texts = docs.select(text_hash_key(F.col("text")).alias("key"), "text")
    texts = apply_bloom_filter(
        texts, candidate_nodes, "key", num_candidates
    ).dropDuplicates(["key"])
    candidates = materialise(texts.join(candidate_nodes, "key"))

    requests = _build_star_requests(members, candidates, similarity)
    edges = _confirmed(requests, candidates, similarity, block_rows)
    components = materialise(connected_components(edges))

    sharded_nodes = materialise(_assign_shards(candidates, components, block_rows))
    dense_nodes, num_dense_nodes = materialise_counted(
        _find_dense_bucket_nodes(members, sharded_nodes, block_rows)
    )
    isolated_nodes = (
        materialise(_find_isolated_nodes(dense_nodes, candidates, similarity))
        if num_dense_nodes
        else None
    )

    for exhaustive in (False, True):
        cohort_nodes = _assign_cohorts(sharded_nodes, isolated_nodes, block_rows)
        is_dense = F.col("outer") > 1
        buckets, num_dense_buckets = materialise_counted(
            _find_mixed_buckets(members, cohort_nodes, block_rows), is_dense
        )
        exhaustive = exhaustive or not num_dense_buckets
        tiles = _build_tiles(
            members,
            cohort_nodes,
            buckets if exhaustive else buckets.filter(is_dense),
            exhaustive,
        )
        requests = _build_tile_requests(tiles, similarity)
        edges, num_edges = materialise_counted(
            _confirmed(requests, candidates, similarity, block_rows)
        )
        if num_edges:
            components = materialise(connected_components(edges.union(components)))
        if exhaustive:
            return components
        sharded_nodes = materialise(_assign_shards(candidates, components, block_rows))


def _row_identity(doc_id: Column, key: Column) -> Column:
    """Build a composite row key that sorts by ascending id, with null ids last."""
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), key.alias("key")
    )


def _assign_groups(
    docs: DataFrame, similarity: MinHashSimilarity, block_rows: int
) -> DataFrame:
    """Return (n_shingles, identity, first) per row; `first` is its group's minimum identity."""
    sketch_udf = batches.make_text_udf(
        similarity.sketch, "struct<n_shingles bigint, signature binary>"
    )
    rows = materialise(
        docs.select(
            "doc_id",
            text_hash_key(F.col("text")).alias("key"),
            sketch_udf("text").alias("sketch"),
        )
    )
    distinct_sketches = (
        rows.filter("sketch.n_shingles > 0").select("key", "sketch").distinct()
    )
    nodes = materialise(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(docs, nodes, similarity, block_rows)

    identity = _row_identity(F.col("doc_id"), F.col("key")).alias("identity")
    rows = lookup(rows, _with_component(nodes.select("key", "node"), components), "key")
    rows = materialise(rows.select("sketch.n_shingles", identity, "component"))
    linkable_rows = rows.filter("component is not null")
    representatives = linkable_rows.groupBy("component").agg(
        F.min("identity").alias("first")
    )
    unlinkable_rows = rows.filter("component is null").withColumn(
        "first", F.col("identity")
    )
    return lookup(linkable_rows, representatives, "component", "inner").unionByName(
        unlinkable_rows
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    `component_id` is the smallest id in the row's connected component of near duplicates, and
    `kept` is true when that is the row's own id. Null texts and texts without words are never
    linked, and very long texts are compared in full. Rows are linked by text only, so ids may be
    null or duplicated; `component_id` is null only if every id in the group is null. Extra columns
    are ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, similarity, block_rows).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "first.doc_id as component_id",
        "identity.doc_id <=> first.doc_id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by a hash of
    all columns. Rows that the Bloom filter rules out as duplicates are not shuffled.
    """
    grouped = _assign_groups(docs, similarity, block_rows)
    identity_counts = grouped.groupBy(
        "identity", F.expr("identity != first as goes")
    ).count()
    duplicates, num_duplicates = materialise_counted(
        identity_counts.filter("goes or count > 1")
    )
    identity = _row_identity(F.col("doc.doc_id"), text_hash_key(F.col("doc.text")))
    flagged = flag_bloom_matches(
        wrap_in_struct(docs).withColumn("identity", identity),
        duplicates,
        "identity",
        num_duplicates,
    )
    deduplicated = first_per_key(
        flagged.filter("may_match"), ["identity"], [F.sha2(F.to_json("doc"), 256)]
    )
    retained = deduplicated.join(duplicates.filter("goes"), "identity", "left_anti")
    return flagged.filter("not may_match").unionByName(retained).select("doc.*")
