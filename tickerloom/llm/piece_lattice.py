"""Segment text into vocabulary pieces using a suffix array.

The text is indexed, each piece's range of occurrences is found by binary search, and the resulting
lattice edges are relaxed in position order. A unigram model keeps the best-scoring path (Viterbi).
BPE has no path score, but its output is the only path on which every pair of adjacent pieces is
unchanged when re-encoded in isolation (Berglund and van der Merwe, 2023), so this compatibility
check replaces the score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickerloom.llm import batches

# Maximum positions per suffix array. Longer text is indexed in chunks but relaxed as one lattice.
INDEX_POSITIONS = 1 << 19
# Size of the cache of compatibility results for adjacent pieces; a prime.
MATCH_CACHE_SLOTS = 2_097_143
NO_PIECE_ID = -1

# (starts, ends, piece ids) of the edges that start at the same offset within their segments.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as SentencePiece does not expose the type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _suffix_array(code_points: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Return the indices of the first `size` suffixes, sorted by their first `depth` code points.

    Uses prefix doubling. Keys are re-ranked only when doubling them would overflow.
    """
    keys = np.cumsum(np.bincount(code_points) > 0)[code_points]
    prefix_length = 1
    while prefix_length < depth:
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        prefix_length *= 2
    return np.argsort(keys[:size])


class PieceLattice:
    """Encodes normalised text using the vocabulary of a SentencePiece model with byte fallback."""

    def __init__(self, model: SentencePieceProcessor):
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._pieces = [model.id_to_piece(i) for i in range(len(model))]
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        ids.sort(key=self._pieces.__getitem__)
        self.scores = {self._pieces[i]: model.get_score(i) for i in ids}
        self._ids = np.array(ids)
        # The last entry is for `NO_PIECE_ID`: a single character, encoded with byte fallback.
        self._sizes = np.array([*map(len, self._pieces), 1])
        self._width = max(map(len, self.scores))
        self._lowest = np.array(list(self.scores))
        self._highest = np.array(
            [piece.ljust(self._width, "\U0010ffff") for piece in self.scores]
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._relax = (
            self._relax_by_score if _is_unigram(model) else self._relax_by_merges
        )
        self._verdicts = np.full(MATCH_CACHE_SLOTS, -1)

    def _occurrences(
        self, code_points: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece that begins in the first `size` code points."""
        padded = np.append(
            code_points[: size + self._width], np.zeros(self._width, code_points.dtype)
        )
        suffixes = np.ndarray(size, self._lowest.dtype, padded, strides=padded.strides)
        suffix_array = _suffix_array(padded, size, depth=self._width)
        sorted_suffixes = suffixes[suffix_array]
        first_match = np.searchsorted(sorted_suffixes, self._lowest, "left")
        counts = np.searchsorted(sorted_suffixes, self._highest, "right") - first_match
        return suffix_array[batches.ranges(first_match, counts)], np.repeat(
            self._ids, counts
        )

    def _edges(self, code_points: np.ndarray, positions: np.ndarray) -> Iterator[Edges]:
        for offset in range(0, len(code_points), INDEX_POSITIONS):
            starts, ids = self._occurrences(
                code_points[offset:], min(INDEX_POSITIONS, len(code_points) - offset)
            )
            order = np.argsort(positions[offset + starts])
            starts, ids = offset + starts[order], ids[order]
            ends = starts + self._sizes[ids]
            boundaries = np.flatnonzero(np.diff(positions[starts])) + 1
            for low, high in zip([0, *boundaries], [*boundaries, len(starts)]):
                yield starts[low:high], ends[low:high], ids[low:high]

    def _stay_apart(self, prev_id: int, piece_id: int) -> bool:
        """Return whether applying BPE merges to two pieces' characters yields the same pieces."""
        expected = [self._pieces[i] for i in (prev_id, piece_id) if i != NO_PIECE_ID]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols == expected

    def _may_follow(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Batched, cached `_stay_apart`. A cache slot holds a pair key with the result in its low bit."""
        pair_keys = (prev_ids + 1) * len(self._pieces) + piece_ids
        entries = self._verdicts[pair_keys % MATCH_CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, first_idx, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            results = list(
                map(
                    self._stay_apart,
                    prev_ids[misses[first_idx]],
                    piece_ids[misses[first_idx]],
                )
            )
            entries[misses] = (2 * unique_keys + results)[inverse]
            self._verdicts[pair_keys[misses] % MATCH_CACHE_SLOTS] = entries[misses]
        return entries & 1 == 1

    def _relax_by_merges(self, edges: Iterator[Edges], last_piece: np.ndarray) -> None:
        for starts, ends, piece_ids in edges:
            accepted = np.flatnonzero(last_piece[ends] == NO_PIECE_ID)
            accepted = accepted[
                self._may_follow(last_piece[starts[accepted]], piece_ids[accepted])
            ]
            last_piece[ends[accepted]] = piece_ids[accepted]

    def _relax_by_score(self, edges: Iterator[Edges], last_piece: np.ndarray) -> None:
        piece_scores = np.array([self.scores.get(piece, 0.0) for piece in self._pieces])
        best_scores = np.zeros(len(last_piece))
        for starts, ends, piece_ids in edges:
            scores = best_scores[starts] + piece_scores[piece_ids]
            accepted = (last_piece[ends] == NO_PIECE_ID) | (scores > best_scores[ends])
            last_piece[ends[accepted]], best_scores[ends[accepted]] = (
                piece_ids[accepted],
                scores[accepted],
            )

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return each segment's packed token ids, with byte fallback for uncovered characters."""
        code_points, offsets = batches.to_code_points(segments)
        # Terminate each segment with a NUL, which SentencePiece never allows in a piece.
        terminated = np.insert(code_points, offsets[1:], 0)
        starts = offsets + np.arange(len(offsets))
        positions = np.arange(len(terminated)) - np.repeat(starts[:-1], np.diff(starts))
        last_piece = np.full(len(terminated), NO_PIECE_ID)
        self._relax(self._edges(terminated, positions), last_piece)

        on_path = np.zeros(len(terminated), bool)
        cursors = starts[1:] - 1
        while len(cursors := cursors[positions[cursors] > 0]):
            on_path[cursors] = True
            cursors = cursors - self._sizes[last_piece[cursors]]

        utf8_bytes, byte_offsets = batches.get_byte_buffers(segments)
        is_start_byte = batches.is_utf8_start_byte(utf8_bytes)
        char_ends = np.flatnonzero(positions)[np.cumsum(is_start_byte) - 1]
        needs_fallback = last_piece[char_ends] == NO_PIECE_ID
        emit_mask = on_path[char_ends] & (is_start_byte | needs_fallback)
        ids = np.where(
            needs_fallback, self._byte_ids[utf8_bytes], last_piece[char_ends]
        )
        return batches.pack_token_ids(
            ids[emit_mask], batches.sizes_to_offsets(emit_mask)[byte_offsets]
        )
