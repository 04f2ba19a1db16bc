"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length pieces, plus one piece per set bit of the remaining
length. Each piece is one sequence, so sequences are never padded and never cross document
boundaries. Sequences are bucketed by length, and each bucket yields batches with a constant number
of tokens.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import batches
from tickerloom.llm.document_encoder import DocumentEncoder
from tickerloom.session import get_shuffle_partitions

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def _split_power_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every piece, longest first within each document."""
    piece_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // piece_lengths
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(piece_lengths, len(doc_lengths)), counts.ravel()
    )


def decompose_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and return one row per piece, without a shuffle."""
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = DocumentEncoder(Path(tokenizer_path).read_text("utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_documents(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice, texts in batches.iter_text_slices(
                batch["text"], batches.WIDE_SLICE_BYTES
            ):
                ids, doc_offsets = broadcast_encoder.value(texts)
                ids = np.insert(ids, doc_offsets[1:], end_id)
                doc_lengths = np.diff(doc_offsets) + 1
                doc_indices, piece_lengths = _split_power_of_two(
                    doc_lengths, max_length
                )
                piece_offsets = batches.sizes_to_offsets(piece_lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": piece_offsets[:-1]
                        - batches.sizes_to_offsets(doc_lengths)[doc_indices],
                        "length": piece_lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": batches.pack_token_ids(ids, piece_offsets).cast(
                            pa.binary()
                        ),
                    }
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        split_documents, PIECES_SCHEMA
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 8192,
    lanes: int | None = None,
) -> DataFrame:
    """Pack (doc_id, text) into sequences, one per row, with `ids` as little-endian uint32.

    `start` is the piece's token offset in its document, `bucket` is log2 of its `length`, and
    `ids_crc32` is a checksum. Each bucket is hash-partitioned into `lanes` partitions (by default
    the session's shuffle partition count), and rows are numbered in hash order within each. This
    splits large buckets, randomises their batches, and keeps `sequence_id` and `batch_id`
    deterministic across retries. Only the last batch of a partition may hold fewer than
    `batch_tokens` tokens.

    A null or empty text yields only the end token, and long texts are never truncated. Rows with a
    null or duplicate id are packed like any other, extra columns are ignored, and empty input
    returns no rows.
    """
    if batch_tokens % max_length or batch_tokens < 1:
        raise ValueError("batch_tokens must be a multiple of max_length")
    lanes = lanes or get_shuffle_partitions(docs.sparkSession)
    num_partitions = lanes * max_length.bit_length()
    key_columns = ["doc_id", "start", "doc_tokens", "ids_crc32"]
    pieces = (
        decompose_documents(docs, tokenizer_path, end_id, max_length)
        .withColumns(
            {"ids_crc32": F.crc32("ids"), "bucket": F.bit_count(F.col("length") - 1)}
        )
        .withColumn("draw", F.xxhash64(*key_columns))
        .withColumn("cell", F.col("bucket") * lanes + F.pmod("draw", F.lit(lanes)))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("cell").orderBy("draw", *key_columns))
        - 1
    )
    id_columns = {
        "sequence_id": F.expr(f"bigint(place) * {num_partitions} + cell"),
        "batch_id": F.expr(
            f"(place * length div {batch_tokens}) * {num_partitions} + cell"
        ),
    }
    return (
        pieces.withColumn("place", row_index)
        .withColumns(id_columns)
        .drop("draw", "cell", "place")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by length, keeping each batch's rows contiguous."""
    sorted_sequences = sequences.sortWithinPartitions(
        "length", "batch_id", "sequence_id"
    )
    sorted_sequences.write.partitionBy("length").parquet(path)
