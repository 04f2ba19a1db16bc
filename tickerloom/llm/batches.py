"""Process Arrow batches of text within a task using bounded memory.

Ragged data is a flat array plus `offsets`: row n spans offsets[n] to offsets[n + 1].
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
# For operations that run once per distinct word in a slice and so benefit from larger slices.
WIDE_SLICE_BYTES = 8 << 20
# Encoding stores several numbers per input byte, and these should fit in the CPU cache.
SEGMENT_BATCH_BYTES = 256 << 10
# Fixed cost added to each row's text size, which also caps the number of rows per slice.
ROW_OVERHEAD_BYTES = 2 << 10

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_slices(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive row slices within `max_cost`. An oversized row gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield slices of whole texts totalling about `max_bytes`, with nulls as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for rows in iter_slices(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    ):
        yield rows, texts[rows]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column one slice at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_slices(texts, max_bytes)]
        )

    return F.arrow_udf(process_batch, return_type)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a large string or large binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = get_byte_buffers(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def split_into_segments(
    texts: pa.Array, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments. `split_mask` has one flag per pair of adjacent code points."""
    data, _ = get_byte_buffers(texts)
    is_boundary = np.ones(offsets[-1] + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    byte_offsets = np.flatnonzero(np.append(is_utf8_start_byte(data), True))[boundaries]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, offsets)


def flatten_non_empty(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, returning the non-empty values and their row offsets."""
    is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(pa.array(is_non_empty)),
        sizes_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    dict_encoded = strings.dictionary_encode()
    distinct = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[dict_encoded.indices.to_numpy()]


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `width` words. A shorter, non-empty row produces one shingle."""
    sizes = np.diff(offsets)
    remaining = np.repeat(offsets[1:], sizes) - np.arange(len(word_hashes))
    padded = np.append(word_hashes, np.zeros(width, np.uint64))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(width):
        hashes = (
            hashes + padded[shift : shift + len(word_hashes)] * (remaining > shift)
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shingle_counts = np.maximum(sizes - width + 1, sizes > 0)
    return hashes[ranges(offsets[:-1], shingle_counts)], sizes_to_offsets(
        shingle_counts
    )


def count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = (np.sort(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:]))
    return np.array(
        [len(row) - np.count_nonzero(row[1:] == row[:-1]) for row in rows], np.int64
    )


class CharacterClassifier:
    """Map code points to categories 0 to 254, caching the result of `classify` per character."""

    _UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._known = np.full(sys.maxunicode + 1, self._UNSEEN, np.uint8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        categories = self._known[code_points]
        uncached = np.unique(code_points[categories == self._UNSEEN])
        self._known[uncached] = [
            self._kind_of(chr(code_point)) for code_point in uncached
        ]
        return self._known[code_points] if len(uncached) else categories


def pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's token ids into one binary value of little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_segments(
    segments: pa.Array, offsets: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and row offsets. `encode` maps each distinct segment to its packed ids."""
    dict_encoded = segments.dictionary_encode()
    batches = iter_slices(
        pc.binary_length(dict_encoded.dictionary).to_numpy(), SEGMENT_BATCH_BYTES
    )
    packed = pa.chunked_array(
        [encode(dict_encoded.dictionary[batch]) for batch in batches], pa.large_binary()
    )
    data, segment_offsets = get_byte_buffers(
        packed.combine_chunks().take(dict_encoded.indices)
    )
    return data.view("<u4"), segment_offsets[offsets] // 4
