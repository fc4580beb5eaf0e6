"""Segment a batch of words into vocabulary pieces using a suffix array.

The words are concatenated and their suffixes sorted. Two binary searches per piece find the range of suffixes
that start with it, and each match is a lattice edge. Edges are sorted by position and relaxed one position at a
time, vectorised across all words.

Unigram models select the edge with the highest cumulative score at each position (Viterbi). BPE does not maximise
a total score. Instead, a piece sequence is the BPE segmentation if and only if every adjacent pair, encoded in
isolation, yields the same two pieces. BPE therefore selects the edge that is compatible with the preceding piece,
and exactly one such edge exists at each position.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import lengths_to_offsets, ranges
from tillcast.llm.piece_model import NORMAL, UNKNOWN, PieceModel

# Unigram models score an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

MAX_CACHED_PAIRS = 500_000
PAIR_SLOTS = 1_000_003


class _PairCompatibilityCache(dict):
    """Cache of whether one BPE piece can follow another, keyed by ``previous_id * vocab_size + piece_id``."""

    def __init__(self, texts: list[str], scores: dict[str, float]):
        self.texts, self.scores = texts, scores

    @cached_property
    def _latest(self) -> np.ndarray:
        """Direct-mapped cache in which each slot holds its most recent key, with the result in the lowest bit."""
        return np.full(PAIR_SLOTS, -1)

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        """Look up an array of keys, falling back to per-key lookups only for direct-mapped cache misses."""
        entries = self._latest[keys % PAIR_SLOTS]
        is_miss = entries >> 1 != keys
        missed_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
        new_entries = missed_keys << 1 | np.fromiter(
            map(self.__getitem__, missed_keys.tolist()), bool
        )
        self._latest[missed_keys % PAIR_SLOTS], entries[is_miss] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & 1 == 1

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        previous_id, piece_id = divmod(key, len(self.texts))
        self[key] = self._stay_apart(self.texts[previous_id], self.texts[piece_id])
        return self[key]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` preserves the split. The unknown piece is empty and never merges."""
        symbols = list(left + right)
        get_score = self.scores.get
        no_merge_score = -np.inf
        while len(symbols) > 1:
            merge_scores = [
                get_score(first + second, no_merge_score)
                for first, second in pairwise(symbols)
            ]
            best_score = max(merge_scores)
            if best_score == no_merge_score:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return not right or symbols[-1] == right


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, returning the sorted positions and prefixes."""
    depth = max(depth, 8)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )
    # Presort by the first eight bytes as an integer so the slower string sort runs on nearly sorted input.
    starts = starts[
        np.argsort(windows[starts, :8].view(">u8").ravel().astype(np.uint64))
    ]
    suffixes = windows[starts].view(f"S{depth}").ravel()
    order = np.argsort(suffixes, kind="stable")
    return starts[order], suffixes[order]


class PieceLattice:
    def __init__(self, model: PieceModel):
        # Sort shortest first: ties resolve to the later edge, matching SentencePiece's preference for the longer piece.
        normal_ids = sorted(
            model.ids_of(NORMAL),
            key=lambda piece_id: (
                len(model.pieces[piece_id].encode()),
                model.pieces[piece_id],
            ),
        )
        encoded = [model.pieces[piece_id].encode() for piece_id in normal_ids]
        self.ids = np.array(normal_ids, np.int32)
        self.lengths = np.array([len(piece) for piece in encoded], np.int32)
        self.depth = int(self.lengths.max()) + 1
        self.lowest = np.array(encoded, f"S{self.depth}")
        self.highest = np.array(
            [piece + b"\xff" for piece in encoded], f"S{self.depth}"
        )

        self.unknown = model.ids_of(UNKNOWN)[0]
        byte_values = model.byte_values()
        self.byte_ids = np.array(sorted(byte_values, key=byte_values.get), np.int32)
        self.is_character = np.array([len(piece) == 1 for piece in model.pieces])
        self.scores = np.array(model.scores)
        self.scores[self.unknown] = self.scores[normal_ids].min() - UNKNOWN_PENALTY

        texts = [
            piece if kind == NORMAL else ""
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        merge_scores = {
            model.pieces[piece_id]: model.scores[piece_id] for piece_id in normal_ids
        }
        self.can_follow = (
            _PairCompatibilityCache(texts, merge_scores) if model.is_bpe else None
        )

    def segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment each word ``data[offsets[i]:offsets[i + 1]]``, returning flattened piece ids and per-word counts."""
        starts, ends, pieces = self._edges(data, offsets)
        # A position that no edge crosses splits the lattice into independent spans, which are relaxed together.
        crossing_counts = np.cumsum(
            np.bincount(starts + 1, minlength=len(data) + 1)
            - np.bincount(ends, minlength=1)
        )
        split_points = np.flatnonzero(crossing_counts == 0)
        best_start, best_piece = self._relax(starts, ends, pieces, split_points)

        on_path = crossing_counts == 0
        positions = best_start[split_points[1:]]
        while len(positions := positions[~on_path[positions]]):
            on_path[positions] = True
            positions = best_start[positions]
        boundaries = np.flatnonzero(on_path)
        return self._spell_unknown(
            data, offsets, boundaries, best_piece[boundaries[1:]]
        )

    def _edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match within a word and of every unknown character."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        positions, suffixes = suffix_array(data, char_starts, self.depth)
        first_match = np.searchsorted(suffixes, self.lowest)
        match_counts = np.searchsorted(suffixes, self.highest) - first_match
        starts = positions[ranges(first_match, match_counts)]
        pieces = np.repeat(self.ids, match_counts)
        ends = starts + np.repeat(self.lengths, match_counts)
        in_word = (
            ends <= np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))[starts]
        )

        in_vocab = np.zeros(len(data), bool)
        in_vocab[starts[self.is_character[pieces]]] = True
        oov_indices = np.flatnonzero(~in_vocab[char_starts])
        return (
            np.concatenate([char_starts[oov_indices], starts[in_word]]),
            np.concatenate(
                [
                    np.append(char_starts, np.int32(len(data)))[oov_indices + 1],
                    ends[in_word],
                ]
            ),
            np.concatenate(
                [np.full(len(oov_indices), self.unknown, np.int32), pieces[in_word]]
            ),
        )

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        split_points: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's backpointer (edge start and id) on the best path from the previous split point."""
        size = split_points[-1] + 1
        span_offsets = np.append(0, ranges(1, np.diff(split_points)))
        steps = span_offsets.astype(np.min_scalar_type(span_offsets.max()))[ends]
        # Paths restart at every split point using the initial state at position 0, where no edge ends.
        state = np.arange(size, dtype=np.int32)
        state[split_points] = 0
        best_score = np.full(size, -np.inf)
        best_start = np.zeros(size, np.int32)
        best_piece = np.full(size, self.unknown)
        best_score[0] = 0.0

        order = np.argsort(steps, kind="stable")
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
            start = starts[lo:hi]
            end = ends[lo:hi]
            piece = pieces[lo:hi]
            previous_state = state[start]
            if self.can_follow is None:
                path_score = best_score[previous_state] + self.scores[piece]
                np.maximum.at(best_score, end, path_score)
                is_selected = path_score == best_score[end]
            else:
                is_selected = self.can_follow.of_all(
                    best_piece[previous_state] * len(self.scores) + piece
                )
            best_start[end[is_selected]], best_piece[end[is_selected]] = (
                start[is_selected],
                piece[is_selected],
            )
        return best_start, best_piece

    def _spell_unknown(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        boundaries: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters if the vocabulary has byte pieces."""
        use_fallback = (pieces == self.unknown) & bool(len(self.byte_ids))
        token_counts = np.where(use_fallback, np.diff(boundaries), 1)
        ids = np.repeat(pieces, token_counts)
        token_offsets = lengths_to_offsets(token_counts)
        fallback_bytes = data[
            ranges(boundaries[:-1][use_fallback], token_counts[use_fallback])
        ]
        ids[ranges(token_offsets[:-1][use_fallback], token_counts[use_fallback])] = (
            self.byte_ids[fallback_bytes]
        )
        return ids, np.diff(token_offsets[np.searchsorted(boundaries, offsets)])
