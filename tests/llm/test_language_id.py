import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted_by_id, documents, stored
from tests.support import create_df
from tillcast.errors import DataQualityError
from tillcast.llm import jobs, kneser_ney
from tillcast.llm.inputs import read_corpus_table
from tillcast.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_identifier,
    identify_languages,
)

SCHEMA = "text string, lang string"
SENTENCES = [
    "the cat sat on the mat",
    "then the rat ate that hat",
    "a cat is not a rat",
]


def reference_probability(ngram: str) -> float:
    counts = {
        4: Counter(
            ("^^^" + text)[i : i + 4] for text in SENTENCES for i in range(len(text))
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    probability = 1 / (kneser_ney.LETTER_SYMBOLS + 1)
    for order in (1, 2, 3, 4):
        suffix, count_of_counts = ngram[-order:], Counter(counts[order].values())
        discount = np.clip(
            count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2]), 0.1, 0.9
        )
        if successor_counts := [
            count for gram, count in counts[order].items() if gram[:-1] == suffix[:-1]
        ]:
            probability = (
                max(counts[order][suffix] - discount, 0)
                + discount * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


def fit_sentence_models(spark, max_ngrams):
    counts = Counter(kneser_ney.ngram_keys(pa.array(SENTENCES))[0].tolist())
    counts_df = create_df(
        spark,
        [("en", *item) for item in counts.items()],
        "lang string, key bigint, count bigint",
    )
    return kneser_ney.estimate_models(counts_df, max_ngrams)


def test_cross_entropy_matches_reference_formula(spark):
    padded = "^^^that cat zig"
    expected = -np.mean(
        [
            np.log2(reference_probability(padded[i : i + 4]))
            for i in range(len(padded) - 3)
        ]
    )
    model = fit_sentence_models(spark, 1000)["en"]
    entropies, _ = kneser_ney.cross_entropies(
        [model], pa.array(["x", " That, 12 CAT\nzig"])
    )
    assert entropies[1, 0] == pytest.approx(expected)


def test_distributed_model_matches_local_model_and_is_normalized(spark):
    distributed_model = fit_sentence_models(spark, 48)
    local_model = fit_sentence_models(spark, 1000)["en"]
    assert (
        distributed_model.entries.count()
        == sum(len(keys) for keys, _ in local_model.shares)
        > 48
    )
    contexts = np.unique(
        kneser_ney.ngram_keys(pa.array(["the cat zz"]))[0] >> kneser_ney.SYMBOL_BITS
    )
    keys = (
        (contexts[:, None] << kneser_ney.SYMBOL_BITS)
        + np.arange(1, kneser_ney.LETTER_SYMBOLS + 2)
    ).ravel()
    result = (
        distributed_model.probabilities(spark.createDataFrame(pa.table({"key": keys})))
        .toArrow()
        .sort_by("key")
    )
    probabilities = result["probabilities"].combine_chunks().flatten().to_numpy()
    assert np.array_equal(probabilities, local_model.probabilities(keys))
    assert probabilities.reshape(len(contexts), -1).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("max_ngrams", [10, 200])
def test_max_ngrams_does_not_prune_rare_ngrams(spark, max_ngrams):
    examples = create_df(
        spark, [*((text, "en") for text in SENTENCES), ("q", "aa"), ("x", "zz")], SCHEMA
    )
    identifier = fit_language_identifier(examples, max_ngrams=max_ngrams)
    padded = "^^^that cat zig"
    expected = -np.mean(
        [
            np.log2(reference_probability(padded[i : i + 4]))
            for i in range(len(padded) - 3)
        ]
    )
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, ["that cat zig", None]), identifier)
    )
    assert [row["lang_pred"] for row in rows] == ["en", "und"]
    assert [row["cross_entropy"] for row in rows] == [pytest.approx(expected), None]


def test_local_and_distributed_predictions_match(spark, tiny, no_broadcasts):
    examples = read_corpus_table(spark, tiny, "documents")
    texts = [
        None,
        "",
        "12 !?",
        "совсем другой язык",
        *(row["text"] for row in stored(tiny, "documents")),
    ]
    # Synthetic text containing invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT -1L AS doc_id, CAST(X'74FF6865' AS string) AS text"
    )
    docs = documents(spark, texts).union(invalid_utf8_df).union(invalid_utf8_df)
    docs = docs.withColumns(
        dict.fromkeys(["score", "row", "number", "batch", "result"], F.lit("mine"))
    )
    local = fit_language_identifier(examples)
    distributed = fit_language_identifier(examples, max_ngrams=100)
    assert distributed.calibration == local.calibration
    expected, actual = (
        identify_languages(docs, identifier).drop("text")
        for identifier in (local, distributed)
    )
    assert actual.dtypes == expected.dtypes and collect_sorted_by_id(
        actual
    ) == collect_sorted_by_id(expected)


def test_held_out_accuracy(spark, small):
    rows = collect_sorted_by_id(jobs.document_languages(spark, small))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 for row in rows
    ]
    held_out = [
        (row, doc["lang"])
        for row, doc in zip(rows, stored(small, "documents"))
        if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == lang for row, lang in held_out]) >= 0.97
    assert np.mean([row["rejected"] for row, _ in held_out]) <= 0.03
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_rejects_unseen_languages_and_texts_without_letters(spark, small):
    identifier = fit_language_identifier(
        read_corpus_table(spark, small, "documents"), reject_share=0.03
    )
    german = (
        " ".join(
            row["text"] for row in stored(small, "documents") if row["lang"] == "de"
        )
        * 3
    )
    texts = [
        None,
        "",
        "12 !? ́",
        "совсем другой язык " * 9,
        "yksi kaksi kolme neljä viisi " * 9,
        german,
        german,
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("clash"), "lang": F.lit("fr")}
    )
    rows = collect_sorted_by_id(identify_languages(docs, identifier))
    assert [
        (row["lang_pred"], row["score"], row["cross_entropy"]) for row in rows[:3]
    ] == [("und", 0, None)] * 3
    assert [row["rejected"] for row in rows] == [True] * 5 + [False] * 2
    assert (
        rows[3]["lang_pred"] in identifier.models
        and rows[5]["lang_pred"] == rows[6]["lang_pred"] == "de"
    )


@pytest.mark.parametrize(
    "examples, expected",
    [
        ([], ("und", 0.0)),
        (
            [
                ("same", "zz"),
                ("same", "aa"),
                (None, "bb"),
                ("42", "cc"),
                ("same", None),
            ],
            ("aa", 0.5),
        ),
    ],
)
def test_ties_and_missing_examples(spark, examples, expected):
    identifier = fit_language_identifier(create_df(spark, examples, SCHEMA))
    assert (
        identify_languages(documents(spark, ["same"]), identifier)
        .select("lang_pred", "score")
        .first()
        == expected
    )


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(DataQualityError, match="too many"):
        fit_language_identifier(
            create_df(spark, [("a", str(n)) for n in range(MAX_LANGUAGES + 1)], SCHEMA)
        )
