import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    query_documents,
    generate_text,
    split,
)
from tests.support import assert_same_rows, create_df
from tillcast.llm import jobs, jobs_sql, repeats
from tillcast.llm.repeats import remove_repeats


def brute_force_remove_repeats(texts, width):
    seen, deduplicated = set(), []
    for words in map(split, texts):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
        seen.update(windows)
    return deduplicated


def test_job_matches_sql(spark, tiny):
    assert_same_rows(
        jobs.repeated_passages(spark, tiny),
        query_documents(tiny, jobs_sql.REPEATED_PASSAGES),
    )


@pytest.mark.parametrize("width, vocabulary", [(1, 3000), (4, 9), (13, 2), (50, 5000)])
def test_removed_spans_match_brute_force_and_reference_their_sources(
    spark, width, vocabulary
):
    rng = random.Random(width)
    boilerplate = generate_text(-1, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, rng.randrange(120), vocabulary) for seed in range(60)),
    ]
    for seed in range(300):
        excerpt = split(rng.choice(texts))[rng.randrange(30) :][
            : width + rng.randrange(-1, 9)
        ]
        texts.append(
            "\n".join(
                [
                    generate_text(seed, seed % 9),
                    " ".join(excerpt),
                    boilerplate * (seed % 2),
                    generate_text(-seed, 3),
                ]
            )
        )
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), width, shard_bytes=4000)
    )

    assert [split(row["text"]) for row in rows] == brute_force_remove_repeats(
        texts, width
    )
    for row, words in zip(rows, map(split, texts)):
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(split(row["text"])),
        )
        for start, length, source_id, source_start in map(dict.values, row["repeats"]):
            assert source_id < row["doc_id"] and length >= width
            assert (
                words[start : start + length]
                == split(texts[source_id])[source_start : source_start + length]
            )


def test_removes_maximal_spans_and_preserves_remaining_text(spark):
    long_text = generate_text(0, 200_000, 10**9)
    texts = [
        "x a b c d e f g y",
        "p\t q\na  b c\nd e f g \n r\n",
        long_text,
        f"start {long_text} end",
    ]
    result_df = remove_repeats(documents(spark, texts), 4)
    rows = collect_sorted_by_id(result_df)
    assert [row["text"] for row in rows] == [
        texts[0],
        "p\t q\nr\n",
        long_text,
        "start end",
    ]
    assert [tuple(span.values()) for row in rows for span in row["repeats"]] == [
        (2, 7, 0, 1),
        (1, 200_000, 2, 0),
    ]
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        >= 2
    )


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (None, "a b c x y z"),
        (7, "a b c x y z"),
        (8, None),
    ]
    docs = create_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"shard": F.lit("s"), "row": F.lit(1), "n_words": F.lit("clash")}
    )
    expected = [
        (-5, "a b c"),
        (-5, "a b c"),
        (None, "a b c x y z"),
        (7, "x y z"),
        (8, None),
    ]
    assert_same_rows(
        remove_repeats(docs, 3).select("doc_id", "text", "shard", "row"),
        [(*row, "s", 1) for row in expected],
    )
    assert remove_repeats(documents(spark, [])).count() == 0


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        repeats, "window_hashes", lambda values, width: np.zeros(len(values), np.uint64)
    )
    assert repeats._find_first_matching_windows(
        np.array([1, 2, 3, 2, 3, 1, 2]), np.arange(6), 2
    ).tolist() == [0, 1, 2, 1, 4, 0]
