import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    query_documents,
    generate_text,
    split,
    stored,
)
from tests.support import assert_same_rows, create_df
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.quality_rules import apply_quality_rules, fit_log_ratios

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_job_matches_sql_and_flags_low_quality_without_udfs_or_shuffles(spark, small):
    verdicts_df = jobs.quality_rule_verdicts(spark, small)
    table = verdicts_df.toArrow()
    assert_same_rows(
        table.select(["doc_id", *METRIC_COLUMNS]),
        query_documents(small, jobs_sql.BASE_QUALITY_MEASURES),
    )
    labels = {row["doc_id"]: row["quality"] for row in stored(small, "labels")}
    base_passed_rows = [row for row in table.to_pylist() if not row["base_failed"]]
    for label in (0, 1):
        predictions = [
            row["kept"]
            for row in base_passed_rows
            if labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(bool(label)) >= 0.95 * len(predictions) > 0
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "Exchange"))


def test_metrics_handle_edge_cases_long_texts_and_duplicate_rows(spark):
    half_repeated = " ".join(f"u{index}" for index in range(30)) + " a" * 30
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b a b",
        half_repeated,
        half_repeated + " a",
        generate_text(1, 200_000, 120),
    ]
    texts += [generate_text(seed, 47 + seed, 5 * seed) for seed in range(1, 7)]
    docs = documents(spark, texts).withColumns(
        {"kept": F.lit("clash"), "N_WORDS": F.lit(-1), "row": F.lit(7)}
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs.union(docs), [0.0]))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows[::2]] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert rows[::2] == rows[1::2]
    assert all(
        row["kept"] is not row["base_failed"] and row["row"] == 7 for row in rows
    )


def test_log_ratio_matches_manual_calculation(spark):
    docs = documents(spark, ["a b", "a!!", None])
    trusted_ids = create_df(spark, [(0,), (0,), (None,)], "doc_id bigint")
    ratios = fit_log_ratios(docs, trusted_ids, buckets=4096, prior=4 / 4096)
    # "a" is equally frequent in the trusted set and the corpus. A text's other three n-grams each have
    # a corpus frequency of 1/8 and a smoothed trusted frequency of 3/16 or 1/16.
    expected = [0.75 * math.log(1.5), 0.75 * math.log(0.5), 0]
    assert [
        row["log_ratio"]
        for row in collect_sorted_by_id(apply_quality_rules(docs, ratios))
    ] == pytest.approx(expected, abs=1e-5)


def test_empty_trusted_set_yields_zero_log_ratios(spark, no_broadcasts):
    empty_ids = create_df(spark, [], "doc_id bigint")
    assert (
        fit_log_ratios(documents(spark, ["a b c"]), empty_ids, buckets=8) == [0.0] * 8
    )
    assert (
        apply_quality_rules(
            documents(spark, []), fit_log_ratios(documents(spark, []), empty_ids)
        ).count()
        == 0
    )
