"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, and each
(block, shard) pair is scored in its own cogroup. Nothing is broadcast. Each group keeps the top k
candidates per query. These partial results are tree-reduced, so no task sees more than `fan_in`
lists for one query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tickerloom.scratch import materialise

# Maximum vector components per block or shard (32 MB as doubles).
MAX_SHARD_COMPONENTS = 1 << 22
# Maximum scores computed per matrix multiplication.
MAX_TILE_SCORES = 1 << 21
MAX_SCORE = 2**63 - 1


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _select_exact_dtype(queries: np.ndarray, shard: np.ndarray) -> type:
    """Return the fastest dtype in which integer dot products cannot round or overflow."""
    max_abs = [float(np.abs(matrix, dtype=float).max()) for matrix in (queries, shard)]
    score_bound = max_abs[0] * max_abs[1] * shard.shape[1]
    if shard.dtype.kind == "f" or score_bound < 2**53:
        return np.float64
    return np.int64 if score_bound < 2**62 else object


def _top_k_indices(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (rows, columns) of each row's top k allowed scores, breaking ties by lowest column."""
    scores = np.where(allowed, scores, scores.min())
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    is_above = scores > cutoff
    is_tied = (scores == cutoff) & allowed
    remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )


def _top_k_in_shard(queries: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Array:
    """Return each query's top k candidates in the shard as (cost, id), where cost is -score."""
    shard = shard.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(shard["vector"], width)
    result_dtype = right.dtype
    exact_dtype = _select_exact_dtype(left, right)
    left = left.astype(exact_dtype)
    right = right.astype(exact_dtype)
    hit_lists = []
    tile_rows = max(MAX_TILE_SCORES // len(candidate_ids), 1)
    for start in range(0, len(query_ids), tile_rows):
        scores = left[start : start + tile_rows] @ right.T
        if exact_dtype is object:
            scores = scores.clip(-MAX_SCORE, MAX_SCORE).astype(result_dtype)
        rows, columns = _top_k_indices(
            scores, query_ids[start : start + tile_rows, None] != candidate_ids, k
        )
        fields = [-scores[rows, columns].astype(result_dtype), candidate_ids[columns]]
        offsets = pa.array(
            np.searchsorted(rows, np.arange(len(scores) + 1)), pa.int32()
        )
        hits = pa.StructArray.from_arrays(fields, ["cost", "id"])
        hit_lists.append(pa.ListArray.from_arrays(offsets, hits))
    return pa.concat_arrays(hit_lists)


def is_finite(vector: Column) -> Column:
    """Return true if the vector has no null, NaN or infinite components, else false or null."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    return df.where(F.isnotnull("vec_id") & is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )


def _shard_and_replicate(
    df: DataFrame, key: str, bucket_spec: tuple[str, int], replica_spec: tuple[str, int]
) -> DataFrame:
    """Hash rows into buckets by `key` and replicate them once per bucket of the other side.

    Each spec is (output column name, number of buckets).
    """
    return df.select(
        F.pmod(F.xxhash64(key), F.lit(bucket_spec[1]))
        .cast("int")
        .alias(bucket_spec[0]),
        F.explode(F.sequence(F.lit(0), F.lit(replica_spec[1] - 1))).alias(
            replica_spec[0]
        ),
        "id",
        "vector",
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_shard_components: int = MAX_SHARD_COMPONENTS,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top k candidates by inner product as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`; extra columns are ignored. Ties are broken by smaller
    id, and a query never matches its own id. Integer vectors give exact bigint scores that saturate
    at +-(2^63 - 1); other types give doubles. Rows with a null id, a null vector or a null or
    non-finite component are dropped, and shorter vectors are zero-padded. Duplicate candidates are
    ranked separately; queries are deduplicated by id, keeping the smallest vector. If either input
    is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint" if all(isinstance(t, IntegralType) for t in input_types) else "double"
    )
    queries = (
        _filter_valid_vectors(queries, element_type)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    # Materialised row ids spread even duplicate rows across shards and are stable on task retries.
    indexed_df = _filter_valid_vectors(candidates, element_type).withColumn(
        "row", F.monotonically_increasing_id()
    )
    queries, candidates = materialise(queries), materialise(indexed_df)

    shape_aggs = F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    counts, widths = zip(
        queries.agg(*shape_aggs).first(), candidates.agg(*shape_aggs).first()
    )
    width = max(widths)
    num_blocks, num_shards = (
        max(math.ceil(count * width / max_shard_components), 1) for count in counts
    )
    num_shards = max(
        num_shards, queries.sparkSession.sparkContext.defaultParallelism // num_blocks
    )

    schema = StructType.fromDDL(
        f"query_id bigint, shard int, best array<struct<cost {element_type}, id bigint>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return arrow_schema.empty_table()
        top_hits = _top_k_in_shard(block, shard, width, k)
        return pa.table([block["id"], block["shard"], top_hits], schema=arrow_schema)

    query_groups = _shard_and_replicate(
        queries, "id", ("block", num_blocks), ("shard", num_shards)
    ).groupBy("block", "shard")
    candidate_groups = _shard_and_replicate(
        candidates, "row", ("shard", num_shards), ("block", num_blocks)
    ).groupBy("block", "shard")
    hits_df = query_groups.cogroup(candidate_groups).applyInArrow(search_shard, schema)

    merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        hits_df = hits_df.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged_hits)
        num_shards = math.ceil(num_shards / fan_in)
    ranked_df = hits_df.select(
        "query_id", F.posexplode(F.sort_array("best")).alias("place", "hit")
    )
    return ranked_df.selectExpr(
        "query_id", "place + 1 as rank", "hit.id as vec_id", "-hit.cost as score"
    )
