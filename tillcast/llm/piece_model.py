"""Parse the vocabulary and tokenisation settings from a SentencePiece model file."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the public sentencepiece_model.proto.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, WHITESPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACE = 4
ESCAPE_WHITESPACE = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, LENGTH_PREFIXED = 0, 2
FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}

SPACE_MARK = "▁"


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("Not a SentencePiece model: a number is cut off")


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values (integers or raw bytes) keyed by field number."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
        elif wire_type == LENGTH_PREFIXED:
            size, start = _read_varint(message, position)
            value = message[start : start + size]
            position = start + size
        elif wire_type in FIXED_WIRE_TYPE_SIZES:
            value = message[position : position + FIXED_WIRE_TYPE_SIZES[wire_type]]
            position = position + FIXED_WIRE_TYPE_SIZES[wire_type]
        else:
            raise ValueError("Not a SentencePiece model: unknown wire type")
        fields[field_number].append(value)
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(messages)).items()
    }


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram vocabulary indexed by piece id, with the U+2581 marker replaced by a plain space."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file on the driver. Executors receive the vocabulary through the task closure."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model, raising ``ValueError`` for unsupported features that would affect token ids."""
        fields = _parse_fields(content)
        trainer = _parse_settings(*fields[TRAINER_SPEC])
        normalizer = _parse_settings(*fields[NORMALIZER_SPEC])
        entries = [_parse_settings(entry) for entry in fields[PIECES]]
        pieces = [
            entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        kinds = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        feature_checks = {
            "no unknown piece": UNKNOWN not in kinds,
            "a type other than BPE and unigram": model_type not in (BPE, UNIGRAM),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
            "a character normalisation map": normalizer.get(CHARACTER_MAP),
            "unescaped white space": not normalizer.get(ESCAPE_WHITESPACE, True),
            "white space as a suffix": trainer.get(WHITESPACE_AS_SUFFIX),
            "pieces that span words": any(
                re.search("[^ ] ", piece) for piece in pieces
            ),
        }
        if unsupported := [
            feature for feature, present in feature_checks.items() if present
        ]:
            raise ValueError(
                f"Unsupported SentencePiece model: it has {', '.join(unsupported)}"
            )
        return cls(
            pieces=pieces,
            scores=[
                struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            is_bpe=model_type == BPE,
            add_dummy_prefix=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespace=bool(normalizer.get(REMOVE_EXTRA_WHITESPACE, True)),
        )

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def byte_values(self) -> dict[int, int]:
        """Map the id of each byte fallback piece, such as ``<0x0A>``, to its byte value."""
        return {
            piece_id: int(self.pieces[piece_id].strip("<>"), 16)
            for piece_id in self.ids_of(BYTE)
        }
