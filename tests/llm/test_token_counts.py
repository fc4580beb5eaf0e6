import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import create_df
from tillcast.llm import jobs
from tillcast.llm.inputs import RANK_FILE, tokenizer_file
from tillcast.llm.token_counts import (
    SegmentedText,
    TokenCounter,
    apply_edits,
    count_tokens,
    with_edits,
)

EDITS_SCHEMA = "doc_id bigint, edit_no int, start int, length int, replacement string"

texts = st.lists(
    st.sampled_from([*"  \n\t'lsve1.!é日。 😀", "the", "'ll", " and"]), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_file(RANK_FILE))


@pytest.fixture(scope="module")
def whole_count():
    """Return a reference token counter that encodes the full text with Hugging Face ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_job_matches_reference_tokenizer(spark, tiny, whole_count):
    rows = collect_sorted_by_id(jobs.token_counts(spark, tiny))
    assert [row["n_tokens"] for row in rows] == [
        whole_count(row["text"]) for row in stored(tiny, "documents")
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts,
    st.lists(st.tuples(st.integers(-2, 90), st.integers(-1, 25), texts), max_size=8),
    st.integers(1, 9),
)
def test_token_counts_stay_exact_after_arbitrary_edits(
    counter, whole_count, text, edits, segment_chars
):
    segmented = SegmentedText(text, None, counter, segment_chars)
    for start, length, replacement in edits:
        segmented.replace(start, length, replacement)
        text = (
            text[: max(start, 0)] + replacement + text[max(start, 0) + max(length, 0) :]
        )
        assert (segmented.text, segmented.chars[1], segmented.n_tokens) == (
            text,
            len(text),
            whole_count(text),
        )


def test_edits_update_persisted_segment_trees_incrementally(
    spark, counter, whole_count, out
):
    long_text = generate_text(0, 100_000)
    original_texts = [*EDGE_CASE_TEXTS, long_text, None]
    docs = documents(spark, original_texts).withColumns(
        {"n_tokens": F.lit("clash"), "start": F.lit(5)}
    )
    count_tokens(docs.union(docs.filter("doc_id = 10")), counter).write.parquet(out)
    counts_df = spark.read.parquet(out)
    assert [row["n_tokens"] for row in collect_sorted_by_id(counts_df)] == [
        whole_count(text) for text in [*original_texts, None]
    ]

    edits = [
        (0, 1, 0, 0, "was null"),
        (3, 2, 2, 1, "ce"),
        (3, 1, 0, None, "a "),
        (3, 1, 0, None, "a "),
        (4, None, 5, 999, None),
        *((8, edit_no, 0, 0, f"v{edit_no} ") for edit_no in range(5000)),
        *((8, 1, start, 1, "beyond the end") for start in range(100, 5000)),
        (9, 1, 300_000, 7, " it's"),
        (5, 1, None, 3, "no start"),
        (None, 1, 0, 3, "no document"),
    ]
    edited_texts = {
        0: "was null",
        3: "a once",
        4: "  two",
        8: "v4999 " + original_texts[8],
    }
    edited_texts[9] = long_text[:300_000] + " it's" + long_text[300_007:]
    expected = [
        edited_texts.get(doc_id, text)
        for doc_id, text in enumerate([*original_texts, None])
    ]
    rows = collect_sorted_by_id(
        apply_edits(
            with_edits(counts_df, create_df(spark, edits, EDITS_SCHEMA)),
            "edits",
            counter,
        )
    )
    assert max(len(row["edits"] or ()) for row in rows) == 2
    assert [(row["text"], row["n_tokens"], row["start"]) for row in rows] == [
        (t, whole_count(t), 5) for t in expected
    ]
    assert 0 < rows[9]["reencoded_chars"] < 600 and rows[6]["reencoded_chars"] == 0


def test_handles_overlapping_duplicate_and_null_edits(spark, counter, whole_count):
    edits = [
        (6, 1, "B"),
        (4, 5, "A"),
        (4, 5, "A"),
        (13, -1, "!"),
        (14, 0, "?"),
        (-1, 3, "?"),
        (None, 1, "?"),
        None,
    ]
    schema = "doc_id int, text string, spans array<struct<start: int, length: int, replacement: string>>"
    docs = create_df(
        spark, [(0, "one two three", edits), (1, "gone", [(0, 4, None)])], schema
    )
    edited_df = apply_edits(count_tokens(docs, counter), "spans", counter)
    actual = [(row["text"], row["n_tokens"]) for row in collect_sorted_by_id(edited_df)]
    assert actual == [("one ABhree!", whole_count("one ABhree!")), ("", 0)]
    assert (
        edited_df._jdf.queryExecution().executedPlan().toString().count("over_texts")
        == 2
    )


def test_handles_empty_input(spark, counter):
    docs = with_edits(documents(spark, []), create_df(spark, [], EDITS_SCHEMA))
    assert apply_edits(count_tokens(docs, counter), "edits", counter).count() == 0
