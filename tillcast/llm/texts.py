"""Executor-side text utilities: vectorised access to the bytes, characters and words of an Arrow batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_by_weight,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
    to_numpy,
)

# Intermediate arrays are many times larger than the input text, so each batch is processed in slices.
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19

SPACE, TAB, CARRIAGE_RETURN = 0x20, 0x09, 0x0D


def map_texts(
    func: Callable[..., pa.Array],
    text: ColumnOrName,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
    beside: Sequence[ColumnOrName] = (),
) -> Column:
    """Apply ``func`` as an Arrow UDF to row slices of ``text`` and of any extra columns in ``beside``.

    Individual texts are never split. Invalid UTF-8 bytes in ``text`` are first replaced with U+FFFD.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = chunk_by_weight(
            to_numpy(pc.binary_length(columns[0]).fill_null(0)), slice_bytes
        )
        result = pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        # Python workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(process_batch, result_type)(F.make_valid_utf8(text), *beside)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text. Null text is treated as empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and the offsets of each text. Null text is treated as empty."""
    codes = np.frombuffer(
        str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return codes, lengths_to_offsets(to_numpy(pc.utf8_length(texts).fill_null(0)))


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it only once per distinct character."""
    counts = np.bincount(codes)
    unique_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes.tolist()]
    return lookup[codes]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on, reading zeros beyond the end."""
    hashes = values.astype(np.uint64)
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-offset] += values[offset:]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the whole batch."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_offsets = utf8_bytes(texts)
        in_word = cls._in_word(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            data,
            byte_offsets,
            starts,
            lengths.astype(np.int32),
            np.searchsorted(starts, byte_offsets),
        )

    @staticmethod
    def _in_word(data: np.ndarray) -> np.ndarray:
        return (data != SPACE) & ((data < TAB) | (data > CARRIAGE_RETURN))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), counts

    def strings(self) -> pa.StringArray:
        return from_utf8_bytes(
            self.data[self._in_word(self.data)], lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunk(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts]
                << (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint8)
            )

        hashes = hash_chunk(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_tail_chunks)
        offset = 8 * ranges(1, n_tail_chunks)
        tail = mix64(
            hash_chunk(self.starts[word] + offset, self.lengths[word] - offset)
            + offset.astype(np.uint64)
        )
        hashes[long_words] += row_sums(
            tail, lengths_to_offsets(n_tail_chunks), np.uint64
        )
        return mix64(hashes + self.lengths.astype(np.uint64))
