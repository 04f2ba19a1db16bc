"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint, so the text itself is never shuffled.
Fingerprints are deduplicated before the search, so any number of exact duplicates costs the same
to search as a single document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import batches
from tickerloom.llm.gray_index import GrayIndex
from tickerloom.operators.graph import connected_components
from tickerloom.operators.joins import lookup
from tickerloom.scratch import materialise

HASH_SEED = 42
FINGERPRINT_BITS = 64
# Maximum number of shingles materialised as Python objects at a time.
SHINGLE_BATCH_SIZE = 1 << 16


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined `width`-word shingle, and per-text offsets."""
    words, text_offsets = batches.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = batches.ranges(text_offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)

    all_words = pa.LargeListArray.from_arrays(
        [0, len(words)], words.cast(pa.large_binary())
    )
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    byte_offsets = batches.sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        spans = zip(
            byte_offsets[starts[batch]].tolist(),
            (byte_offsets[ends[batch]] - 1).tolist(),
        )
        shingles = [joined[start:end] for start, end in spans]
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes[batch] = np.fromiter(digests, np.uint64, len(shingles))
    return hashes, batches.sizes_to_offsets(shingle_counts)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, width)
    shingle_counts = np.diff(offsets)
    non_empty = np.flatnonzero(shingle_counts)
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), offsets[non_empty])
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a bigint: the bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are all n-grams of
    `shingle_words` words, including duplicates; a shorter text forms a single shingle. Tied bits
    are 0. A null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return batches.make_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "bigint"
    )(text)


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Group near-duplicate (doc_id, text) rows into (doc_id, fingerprint, component_id, kept).

    `fingerprint` is the text's `simhash`. Fingerprints within Hamming distance `index.radius` are
    linked, with no false negatives. `component_id` is the smallest id in the connected component,
    and `kept` is true where it equals `doc_id`. Null and empty texts have fingerprint 0 and are
    linked like any other; long texts are not truncated. Ids may be null or duplicated: each input
    row produces one output row, and `component_id` is null only if all ids in the component are
    null. Extra columns are ignored, and empty input gives empty output.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialise(docs.select("doc_id", fingerprint))
    distinct_df = materialise(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(index.links(distinct_df)).toDF(
        "fingerprint", "component"
    )
    grouped_df = materialise(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    min_ids_df = grouped_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    mapping_df = lookup(grouped_df, min_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return lookup(hashed_df, mapping_df, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id as kept"
    )
