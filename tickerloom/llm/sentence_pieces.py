"""SentencePiece encoding and decoding of text columns, without a shuffle.

Each batch of texts is split at character boundaries that no piece can span. The distinct segments
are concatenated and matched against the vocabulary using a suffix array. The sentencepiece library
only supplies the vocabulary and the normaliser.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickerloom.functions.columns import with_pushdown_barrier
from tickerloom.llm import batches
from tickerloom.llm.piece_lattice import PieceLattice

SPACE_MARKER = "▁"
PAIR_HASH_BITS = 20
ENCODE_SLICE_BYTES = 4 << 20
DECODE_SLICE_IDS = 1 << 18

# Protobuf markers: the tag that starts a piece record, and the suffix of a user-defined symbol.
PIECE_TAG, USER_DEFINED = b"\x0a", b"\x18\x04"


def _iter_piece_records(model_proto: bytes) -> Iterator[bytes]:
    """Yield the model's raw piece records, since the library does not expose every piece type."""
    offset = 0
    while model_proto.startswith(PIECE_TAG, offset):
        varint = re.match(
            rb"[\x80-\xff]*[\x00-\x7f]", model_proto[offset + 1 : offset + 6]
        )[0]
        start = offset + 1 + len(varint)
        offset = start + sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint))
        yield model_proto[start:offset]


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    pairs = code_points[:-1] * np.uint32(65599) + code_points[1:]
    return (pairs * np.uint32(2654435761)) >> np.uint32(32 - PAIR_HASH_BITS)


class PieceCodec:
    """Encoder and decoder for a serialised model. Each worker builds its lookup tables lazily."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the SentencePiece model must have byte fallback")
        self._serialised = model_proto
        self._added_prefix = (
            model.normalize("a").removesuffix("a").replace(SPACE_MARKER, " ")
        )
        self._symbols = {
            model.id_to_piece(piece_id): piece_id
            for piece_id, record in enumerate(_iter_piece_records(model_proto))
            if record.endswith(USER_DEFINED)
        }

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _lattice(self) -> PieceLattice:
        return PieceLattice(self._model)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask indexed by character-pair hash, true where no piece contains the pair.

        Hash collisions are safe: they only skip a possible split.
        """
        pieces = pa.array(list(self._lattice.scores), pa.large_string())
        code_points, offsets = batches.to_code_points(pieces)
        separable = np.ones(1 << PAIR_HASH_BITS, bool)
        separable[np.delete(_hash_char_pairs(code_points), offsets[1:-1] - 1)] = False
        return separable

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self._surface, range(len(self._model))), pa.large_binary())

    @cached_property
    def _symbol_pattern(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self._symbols, key=len, reverse=True)))
        )

    def _cuts(
        self, normalised: pa.Array, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of split points between characters. A user-defined symbol is one segment."""
        split_mask = self._separable[_hash_char_pairs(code_points)]
        if not self._symbols:
            return split_mask
        is_segment_start = np.concatenate([[True], split_mask, [True]])
        for text, text_offset in zip(normalised.tolist(), offsets):
            for match in self._symbol_pattern.finditer(text):
                start = text_offset + match.start()
                end = text_offset + match.end()
                is_segment_start[start:end] = False
                is_segment_start[start] = is_segment_start[end] = True
        return is_segment_start[1:-1]

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        packed = self._lattice.encode(segments)
        if not self._symbols:
            return packed
        ids = np.array(list(self._symbols.values()))
        indices = pc.index_in(
            segments, pa.array(list(self._symbols), pa.large_string())
        )
        return pc.coalesce(
            batches.pack_token_ids(ids, np.arange(len(ids) + 1)).take(indices), packed
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self._model.normalize, texts.tolist()), pa.large_string()
        )
        code_points, offsets = batches.to_code_points(normalised)
        segments, offsets = batches.split_into_segments(
            normalised, offsets, self._cuts(normalised, code_points, offsets)
        )
        ids, offsets = batches.encode_segments(segments, offsets, self._encode_segments)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for row_slice in batches.iter_slices(lengths, DECODE_SLICE_IDS):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._model)), ids, self._model.unk_id()
            )
            data, byte_offsets = batches.get_byte_buffers(self._surfaces.take(ids))
            for text_bytes in np.split(
                data, byte_offsets[np.cumsum(lengths[row_slice])[:-1]]
            ):
                texts.append(
                    str(text_bytes, "utf-8", "replace").removeprefix(self._added_prefix)
                )
        return pa.array(texts, pa.string())

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        fields = [ids, pc.equal(self.decode(ids), texts)]
        return pa.StructArray.from_arrays(fields, ["ids", "round_trip"])


def _broadcast_codec(df: DataFrame, model_path: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        PieceCodec(Path(model_path).read_bytes())
    )


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace the `ids` column with the piece ids of `text`.

    The model must be BPE or unigram, with byte fallback. A user-defined symbol is always one piece;
    overlapping symbols are matched leftmost first, then longest. No BOS or EOS piece is added. Null
    and empty texts produce no ids, long texts are not truncated, duplicate rows are each encoded,
    and empty input gives empty output. Merges with equal scores are applied leftmost first.
    """
    codec = _broadcast_codec(docs, model_path)
    encode_udf = batches.make_text_udf(
        lambda t: codec.value.encode(t), "array<int>", ENCODE_SLICE_BYTES
    )
    return docs.withColumn("ids", with_pushdown_barrier(encode_udf("text")))


def encode_verified(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Like `encode`, but also add `round_trip`, which is true if the ids decode to the input text.

    Both steps run in one Python worker, whereas `encode` followed by `decode` needs two per task.
    """
    codec = _broadcast_codec(docs, model_path)
    return_type = "struct<ids array<int>, round_trip boolean>"
    encode_udf = batches.make_text_udf(
        lambda t: codec.value.encode_verified(t), return_type, ENCODE_SLICE_BYTES
    )
    result = encode_udf("text")
    return docs.withColumns({"ids": result["ids"], "round_trip": result["round_trip"]})


def decode(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`.

    A null list decodes to an empty string, null and unknown ids to the model's unknown piece, and
    invalid UTF-8 to U+FFFD. As in the sentencepiece library, a literal U+2581 decodes to a space.
    """
    codec = _broadcast_codec(df, model_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))
