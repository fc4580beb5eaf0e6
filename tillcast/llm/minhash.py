"""Executor-side near-duplicate detection: build MinHash sketches, merge posting lists and compare shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_by_weight,
    flatten,
    from_matrix,
    mix64,
    lengths_to_offsets,
    ranges,
    rank_within_groups,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
    to_matrix,
    to_numpy,
    to_struct_array,
)
from tillcast.llm.texts import Words, window_hashes

# A token packs a signature coordinate and its value into one integer, with the coordinate in the low bits.
COORDINATE_BITS = 8
COORDINATE_MASK = (1 << COORDINATE_BITS) - 1

PARITY_WORDS = 32
PAIR_BATCH_SIZE = 1 << 15
COORDINATE_BATCH_SIZE = 8

# Maximum fraction of a posting's per-round candidate limit that a single component may use.
SINGLE_COMPONENT_FRACTION = 1 / 16

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, digest: struct<low: bigint, high: bigint>, tokens: array<bigint>, "
    "short_values: array<tinyint>, parity: array<bigint>>"
)
CANDIDATE_COLUMNS = ["token", "doc_id", "other_id"]
CANDIDATE_SCHEMA = ", ".join(f"{name} bigint" for name in CANDIDATE_COLUMNS)


def _popcount_rows(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and MinHash settings.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. Signatures have ``coordinates`` values. ``miss_rate`` is the accepted probability that a pair
    exactly at the threshold matches on too few of them to be compared. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.coordinates <= COORDINATE_MASK
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def min_matches(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)), 1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes, and the per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        # Pad non-empty texts shorter than one shingle so that they yield exactly one.
        padded_counts = np.maximum(words.counts, self.shingle_words)
        padded_offsets = lengths_to_offsets(padded_counts)
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = (padded_counts - self.shingle_words + 1) * (words.counts > 0)
        shingles = window_hashes(hashes, self.shingle_words)[
            ranges(padded_offsets[:-1], counts)
        ]

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = run_offsets(shingles, lengths_to_row_indices(counts))[:-1]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct for each text's shingle set.

        ``digest`` identifies the set, ``tokens`` is its MinHash signature and ``short_values`` holds one byte per
        coordinate. Every shingle flips one bit of ``parity``, so the Hamming distance between two parity bitmaps
        is a lower bound on the number of differing shingles.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = np.zeros((len(texts), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(
            mix64(coordinates + GOLDEN_RATIO_64) | 1
        ):
            min_hashes[sizes > 0, coordinate] = np.minimum.reduceat(
                shingles * multiplier, offsets[:-1][sizes > 0]
            )
        values = mix64(min_hashes)

        parity = np.zeros(len(texts) * PARITY_WORDS, np.uint64)
        parity_indices = lengths_to_row_indices(sizes) * PARITY_WORDS + (
            (shingles >> 6) % PARITY_WORDS
        ).view(np.int64)
        np.bitwise_xor.at(parity, parity_indices, np.uint64(1) << (shingles & 63))
        low, high = (
            row_sums(hashes, offsets, np.uint64).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=to_struct_array(low=low, high=high),
            tokens=from_matrix(
                (values << COORDINATE_BITS | coordinates).view(np.int64)
            ),
            short_values=from_matrix(values.astype(np.int8)),
            parity=from_matrix(parity.view(np.int64).reshape(-1, PARITY_WORDS)),
        )

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the Jaccard threshold, using their full shingle sets."""
        sets = (
            np.split(shingles, offsets[1:])[:-1]
            for shingles, offsets in map(self.shingle_sets, (left_texts, right_texts))
        )
        is_linked = []
        for left, right in zip(*sets):
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            is_linked.append(
                100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)
            )
        return pa.array(is_linked, pa.bool_())


class TileCandidateGenerator:
    """Generates candidate pairs from a batch of tiles. A tile holds one or two blocks of a posting list."""

    def __init__(self, tiles: pa.RecordBatch, similarity: SimilarityConfig):
        self.similarity = similarity
        self.max_misses = similarity.coordinates - similarity.min_matches
        postings, counts = flatten(tiles["postings"])
        tile_indices = lengths_to_row_indices(counts)
        # Single-block tiles skip pairs in the same component; two-block tiles skip pairs in the same block.
        is_single_block = to_numpy(tiles["first_block"]) == to_numpy(
            tiles["second_block"]
        )
        group_keys = np.where(
            is_single_block[tile_indices],
            to_numpy(postings.field("component_id")),
            postings.field("block"),
        )
        order = np.lexsort(
            [to_numpy(postings.field("doc_id")), group_keys, tile_indices]
        )
        postings, group_offsets = postings.take(order), run_offsets(
            tile_indices, group_keys[order]
        )
        self.first_partner = np.repeat(group_offsets[1:], np.diff(group_offsets))
        self.n_partners = (
            lengths_to_offsets(counts)[1:][tile_indices] - self.first_partner
        )

        self.tokens = to_numpy(tiles["token"])[tile_indices]
        self.doc_ids, self.components, self.sizes = (
            to_numpy(postings.field(name))
            for name in ("doc_id", "component_id", "n_shingles")
        )
        self.short_values = to_matrix(
            postings.field("short_values"), similarity.coordinates
        )
        self.parity = to_matrix(postings.field("parity"), PARITY_WORDS)
        prefix_tokens, prefix_lengths = flatten(postings.field("prefix"))
        self.prefixes = np.zeros(self.short_values.shape, np.int64)
        self.prefixes[
            lengths_to_row_indices(prefix_lengths),
            to_numpy(prefix_tokens) & COORDINATE_MASK,
        ] = prefix_tokens

    def candidates(self, max_candidates: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``max_candidates`` pairs per posting. A token-only row marks a list with more candidates."""
        for chunk in chunk_by_weight(self.n_partners, PAIR_BATCH_SIZE):
            left = np.repeat(np.arange(chunk.start, chunk.stop), self.n_partners[chunk])
            right = ranges(self.first_partner[chunk], self.n_partners[chunk])
            for predicate in (
                self._are_comparable,
                self._meet_here_first,
                self._collide_enough,
                self._may_overlap_enough,
            ):
                mask = predicate(left, right)
                left, right = left[mask], right[mask]

            is_selected = self._are_likeliest(left, right, max_candidates)
            yield pa.record_batch(
                [self.tokens[left], self.doc_ids[left], self.doc_ids[right]],
                CANDIDATE_COLUMNS,
            ).filter(is_selected)
            pending_tokens = np.unique(self.tokens[left[~is_selected]])
            yield pa.record_batch(
                [pending_tokens, *[pa.nulls(len(pending_tokens), pa.int64())] * 2],
                CANDIDATE_COLUMNS,
            )

    def _differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _popcount_rows(self.parity[left] ^ self.parity[right])

    def _may_overlap_enough(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, using parity Hamming distance as a lower bound on differing shingles."""
        percent = self.similarity.min_percent
        scaled_limit = (100 - percent) * (self.sizes[left] + self.sizes[right])
        return (100 + percent) * self._differences(left, right) <= scaled_limit

    def _are_likeliest(
        self, left: np.ndarray, right: np.ndarray, max_candidates: int
    ) -> np.ndarray:
        """Select the closest candidates round-robin across components, since one edge merges a whole component."""
        distances = self._differences(left, right)
        rank = rank_within_groups([left, self.components[right]], [distances])
        return (rank_within_groups([left], [rank, distances]) < max_candidates) & (
            rank < max_candidates * SINGLE_COMPONENT_FRACTION
        )

    def _are_comparable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self.sizes[left], self.sizes[right]
        passes_size_filter = 100 * np.minimum(
            *sizes
        ) >= self.similarity.min_percent * np.maximum(*sizes)
        return passes_size_filter & (self.components[left] != self.components[right])

    def _meet_here_first(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Deduplicate pairs by keeping each only in the posting list of its lowest shared prefix coordinate."""
        current_coordinates = self.tokens[left] & COORDINATE_MASK
        pending = np.arange(len(left))
        is_first = np.zeros(len(left), bool)
        for start in range(0, self.similarity.coordinates, COORDINATE_BATCH_SIZE):
            prefix_batch = self.prefixes[:, start : start + COORDINATE_BATCH_SIZE]
            left_tokens = prefix_batch[left[pending]]
            matches = (left_tokens == prefix_batch[right[pending]]) & (left_tokens != 0)
            has_match = matches.any(axis=1)
            is_first[pending] = has_match & (
                start + matches.argmax(axis=1) == current_coordinates[pending]
            )
            pending = pending[~has_match]
        return is_first

    def _collide_enough(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check for enough matches across all coordinates, without scanning the long posting lists.

        Comparing one-byte values can overcount matches but never undercounts them.
        """
        return (
            np.count_nonzero(
                self.short_values[left] != self.short_values[right], axis=1
            )
            <= self.max_misses
        )
