import random
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import create_df
from tillcast.llm import jobs, piece_model
from tillcast.llm.inputs import PIECE_MODEL_FILE, tokenizer_file
from tillcast.llm.piece_model import PieceModel
from tillcast.llm.pieces import decode, encode_documents


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL_FILE)
    )


def generate_random_texts(fragments, count):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def build_model_proto(scores: dict[str, float], model_type: int) -> bytes:
    """Build a serialized SentencePiece model that collapses whitespace and has no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + bytes([3 << 3, piece_model.UNKNOWN])]
    pieces += [
        encode_field(1, text.encode()) + bytes([2 << 3 | 5]) + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, bytes([3 << 3, model_type]))
        + encode_field(3, b"")
    )


def test_job_token_ids_match_sentencepiece_library(spark, small, library):
    rows = collect_sorted_by_id(jobs.piece_ids(spark, small))
    assert [row["token_ids"] for row in rows] == library.encode(
        [row["text"] for row in stored(small, "documents")]
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_encodes_and_decodes_edge_case_long_and_random_texts(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        " " * 100 + "x",
        "=" * 77,
        "mark▁inside",
        generate_text(0, 200_000),
        "one",
    ]
    texts += generate_random_texts(
        [" ", "  ", "\n", "a", "e", "t", "h", "-", "=", "é", "梦", "🦉", "▁"], 1000
    )
    texts += generate_random_texts(model.pieces, 2000)
    docs = documents(spark, texts).withColumn("token_ids", F.lit("clash"))
    rows = collect_sorted_by_id(
        encode_documents(docs, model).withColumn("decoded", decode("token_ids", model))
    )
    assert rows[0] == dict(
        doc_id=0, text=None, token_ids=None, n_tokens=0, round_trip=True, decoded=None
    )
    assert [row["token_ids"] for row in rows[1:]] == library.encode(texts[1:])
    assert [row["decoded"] for row in rows[1:]] == [
        text.replace("▁", " ") for text in texts[1:]
    ]
    assert [row["round_trip"] for row in rows[1:]] == [
        "▁" not in text for text in texts[1:]
    ]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_null_or_empty_input_yields_no_tokens(spark, model, texts):
    assert [
        row["n_tokens"]
        for row in collect_sorted_by_id(
            encode_documents(documents(spark, texts), model)
        )
    ] == [0] * len(texts)


def test_decodes_control_tokens_invalid_ids_and_truncated_utf8(spark, model, library):
    word_id = library.piece_to_id("▁the")
    truncated_utf8_ids = [library.piece_to_id(piece) for piece in ("<0xE2>", "<0x82>")]
    in_vocab_sequences = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [*truncated_utf8_ids, word_id],
        [],
    ]
    ids_df = create_df(
        spark,
        enumerate([*in_vocab_sequences, [None, -1, 10**6]]),
        "doc_id int, ids array<int>",
    )
    texts = [
        row["text"]
        for row in collect_sorted_by_id(ids_df.withColumn("text", decode("ids", model)))
    ]
    assert texts == [library.decode(ids) for ids in in_vocab_sequences[:3]] + [
        "",
        " ⁇ " * 3,
    ]


@pytest.mark.parametrize("model_type", [piece_model.UNIGRAM, piece_model.BPE])
def test_custom_vocabulary_with_ties_and_unknown_characters(spark, model_type):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3,
        "c": -4,
        "ab": -4,
        "ba": -4,
        "aa": -6,
        "▁a": -3.5,
        "abc": -9,
        "▁ab": -5,
    }
    model_proto = build_model_proto(scores, model_type)
    library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    texts = generate_random_texts(["a", "a", "b", "b", "c", " ", "x", "é"], 500)
    rows = collect_sorted_by_id(
        encode_documents(documents(spark, texts), PieceModel.parse(model_proto))
    )
    assert [row["token_ids"] for row in rows] == library.encode(texts)


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="pieces that span words"):
        PieceModel.parse(build_model_proto({"a▁b": -1}, piece_model.BPE))
