"""SentencePiece encoding and decoding of full texts, with token ids that match the SentencePiece library.

Both operations are row-wise over Arrow batches and require no shuffle.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.llm.arrays import (
    chunk_by_weight,
    distinct,
    flatten,
    lengths_to_offsets,
    row_sums,
    to_list_array,
    to_struct_array,
)
from tillcast.llm.piece_lattice import PieceLattice
from tillcast.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from tillcast.llm.texts import (
    BATCH_BYTES,
    SPACE,
    from_utf8_bytes,
    map_texts,
    utf8_bytes,
)

# Each distinct word in a batch is segmented once. The distinct words are indexed in chunks of this size.
LATTICE_BYTES = 1 << 17
DECODE_TOKENS = 1 << 18

UNKNOWN_TEXT = " ⁇ "
ENCODED_SCHEMA = "struct<token_ids: array<int>, round_trip: boolean>"


class _Encoder:
    def __init__(self, model: PieceModel):
        self.lattice = PieceLattice(model)
        self.add_dummy_prefix = model.add_dummy_prefix
        self.remove_extra_whitespace = model.remove_extra_whitespace

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._words(self._normalise(texts))
        unique_words, word_indices = distinct(words)
        data, offsets = utf8_bytes(unique_words)
        chunk_offsets = (
            offsets[chunk.start : chunk.stop + 1]
            for chunk in chunk_by_weight(np.diff(offsets), LATTICE_BYTES)
        )
        ids, counts = zip(
            *(
                self.lattice.segment(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                for bounds in chunk_offsets
            )
        )

        ids_by_word = to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        ).take(word_indices)
        ids, offsets = (
            ids_by_word.flatten().to_numpy(),
            ids_by_word.offsets.to_numpy()[word_offsets],
        )
        if not len(self.lattice.byte_ids):
            ids, offsets = self._join_unknown(ids, offsets)
        return to_list_array(ids, offsets, texts.is_null())

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self.remove_extra_whitespace:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self.add_dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    @staticmethod
    def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, with leading spaces, and each text's word offset. Pieces never cross word boundaries."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def _join_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.lattice.unknown) | (
            ids[:-1] != self.lattice.unknown
        )
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(
            row_sums(keep_mask[:-1], offsets)
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        special_surfaces = {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        surfaces = [
            special_surfaces.get(kind, piece).encode()
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        for piece_id, value in model.byte_values().items():
            surfaces[piece_id] = bytes([value])
        prefix = (
            b" " if model.add_dummy_prefix or model.remove_extra_whitespace else b""
        )
        initial_surfaces = [
            text.removeprefix(prefix) if kind == NORMAL else text
            for text, kind in zip(surfaces, model.kinds)
        ]
        # The second half of the lookup table holds each piece's surface form at the start of a text.
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self.is_shown = np.array(model.kinds) != CONTROL
        self.unknown = model.ids_of(UNKNOWN)[0]

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._texts(token_ids[chunk])
                for chunk in chunk_by_weight(flatten(token_ids)[1], DECODE_TOKENS)
            ]
        )

    def _texts(self, token_ids: pa.Array) -> pa.Array:
        values, counts = flatten(token_ids)
        ids = values.fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.is_shown)), ids, self.unknown)
        keep_mask = self.is_shown[ids]
        ids = ids[keep_mask]
        counts = row_sums(keep_mask, lengths_to_offsets(counts))
        offsets = lengths_to_offsets(counts)
        ids[offsets[:-1][counts > 0]] += len(self.is_shown)
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(ids), offsets, token_ids.is_null()), b""
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    None if raw is None else _decode_utf8_lossy(raw)
                    for raw in joined.to_pylist()
                ],
                pa.string(),
            )


def _decode_utf8_lossy(raw: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise ``docs``, adding or overwriting the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` indicates whether the ids decode to exactly the original text. It is false only when the model
    itself is lossy, such as for a literal U+2581. Empty text yields no ids; null text yields null ids and 0 tokens.
    """
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def encode(texts: pa.Array) -> pa.Array:
        token_ids = encoder(texts)
        return to_struct_array(
            token_ids=token_ids,
            round_trip=pc.equal(decoder(token_ids), texts).fill_null(True),
        )

    encoded = map_texts(encode, "text", ENCODED_SCHEMA, BATCH_BYTES)
    n_tokens = F.coalesce(F.array_size(encoded["token_ids"]), F.lit(0)).cast("long")
    return docs.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": n_tokens,
            "round_trip": encoded["round_trip"],
        }
    )


def decode(token_ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control pieces are skipped, null and out-of-range ids decode as the unknown piece, and each byte piece that is
    not part of a valid UTF-8 sequence decodes as U+FFFD.
    """
    decoder = _Decoder(model)

    def decode_pieces(batch: pa.Array) -> pa.Array:
        return decoder(batch)

    return F.arrow_udf(decode_pieces, "string")(token_ids)
