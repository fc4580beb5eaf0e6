from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tillcast.llm.mixing import MixTarget, mix_sources, solve_exponent

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 900 + ["mid"] * 200 + [None] * 60 + ["null"] * 40
ROWS = [
    (doc_id, "word " * (1 + doc_id % 19), source)
    for doc_id, source in enumerate(SOURCES)
]
TARGET = MixTarget(entropy=0.95, max_epochs=10, budget=1.0)


def compute_source_weights(sizes, exponent):
    return sizes**exponent / np.sum(sizes**exponent)


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    sizes = np.array([10.0, 1000.0])
    counts = np.array([2, 1])
    source_sizes = np.array([10.0, 10.0, 1000.0])
    weights = compute_source_weights(
        source_sizes,
        solve_exponent(sizes, counts, MixTarget(0.9, max_epochs=100, budget=1)),
    )
    assert -weights @ np.log(weights) == pytest.approx(0.9 * np.log(3))
    weights = compute_source_weights(
        source_sizes,
        solve_exponent(sizes, counts, MixTarget(0.9, max_epochs=3, budget=1)),
    )
    assert weights[0] * 1020 / 10 == pytest.approx(3)
    assert solve_exponent(sizes, counts, MixTarget(0.01)) == 1
    with pytest.raises(ValueError):
        MixTarget(max_epochs=1, budget=2)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(create_df(spark, ROWS, SCHEMA), TARGET).toArrow()


def test_each_source_meets_token_budget_with_even_repetition(mix):
    rows = mix.to_pylist()
    total_tokens = sum(1 + doc_id % 19 for doc_id, _, _ in ROWS)
    weights = {row["source"]: row["source_weight"] for row in rows}
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(
        weight * np.log(weight) for weight in weights.values()
    ) == pytest.approx(0.95 * np.log(4))
    sample_counts = Counter(row["doc_id"] for row in rows)
    for source, weight in weights.items():
        assert sum(
            row["n_tokens"] for row in rows if row["source"] == source
        ) == pytest.approx(weight * total_tokens, abs=10)
        source_sample_counts = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(source_sample_counts) - min(source_sample_counts) <= 1
    assert (
        len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
        and max(sample_counts.values()) > 2
    )


def test_sorted_mix_interleaves_sources_by_weight_and_reshuffles_each_epoch(mix):
    rows = mix.sort_by("mix_position").to_pylist()
    assert 0 <= rows[0]["mix_position"] and rows[-1]["mix_position"] < 1
    weight = next(row["source_weight"] for row in rows if row["source"] == "hot")
    assert np.mean([row["source"] == "hot" for row in rows[:400]]) == pytest.approx(
        weight, abs=0.06
    )
    orderings = [
        tuple(
            row["doc_id"]
            for row in rows
            if (row["source"], row["epoch"]) == ("null", n)
        )
        for n in range(3)
    ]
    assert len(set(orderings)) > 1 and len(set(map(frozenset, orderings))) == 1


def test_mix_does_not_depend_on_partitions_or_broadcasts(spark, mix, no_broadcasts):
    assert_same_rows(
        mix_sources(create_df(spark, ROWS[::-1], SCHEMA).repartition(3), TARGET), mix
    )


def test_balanced_sources_are_not_resampled_by_default(spark):
    rows = [(doc_id, text, f"source {doc_id % 4}") for doc_id, text, _ in ROWS]
    mixed_df = mix_sources(create_df(spark, rows, SCHEMA)).select("doc_id", "epoch")
    assert_same_rows(mixed_df, [(doc_id, 0) for doc_id, _, _ in rows])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (None, "x y", "a"),
        (3, "x", "a"),
        (3, "x", "a"),
        (4, "x " * 200_000, "a"),
    ]
    docs = create_df(spark, rows, SCHEMA).withColumns(
        {"epoch": F.lit("clash"), "draw": F.lit(1), "row": F.lit(2)}
    )
    upsampled_df = mix_sources(docs, MixTarget(budget=2)).select(
        "doc_id", "epoch", "draw", "row"
    )
    assert_same_rows(
        upsampled_df,
        [(doc_id, epoch, 1, 2) for doc_id in (None, 3, 3, 4) for epoch in (0, 1)],
    )
    assert mix_sources(create_df(spark, [], SCHEMA)).count() == 0
