import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import create_df
from tillcast.llm import jobs
from tillcast.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    classify_quality,
    document_statistics,
    fit_quality_model,
    isotonic_fit,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def scores(spark, small):
    return collect_sorted_by_id(jobs.quality_scores(spark, small))


def test_holdout_recall_is_high_for_both_classes(scores, small):
    labels = {row["doc_id"]: row["quality"] for row in stored(small, "labels")}
    assert [row["held_out"] for row in scores] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in scores
    ]
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores
    )


def test_scores_are_independent_of_holdout_labels_and_join_strategy(
    spark, scores, small, tmp_path, no_broadcasts
):
    holdout_ids = {row["doc_id"] for row in scores if row["held_out"]}
    flipped = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in holdout_ids)}
        for row in stored(small, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    rerun_scores = collect_sorted_by_id(jobs.quality_scores(spark, str(tmp_path)))
    assert [row["score"] for row in rerun_scores] == pytest.approx(
        [row["score"] for row in scores], abs=1e-6
    )


def test_document_statistics_for_short_and_null_text():
    text_stats, null_stats = document_statistics(
        pa.array(["Go go go! 42 go go go!", None])
    )
    stats = dict(zip(STATISTICS, text_stats))
    assert stats["log_words"] == pytest.approx(np.log(8))
    assert stats["doubled_word_share"] == pytest.approx(1 / 7)
    assert stats["repeated_word_share"] == pytest.approx(3 / 7)
    assert [
        22 * stats[f"{name}_share"] for name in ("capital", "digit", "other")
    ] == pytest.approx([1, 2, 2])
    assert not null_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierFeatures.draw(np.ones(3), 20_000, 2.0, seed=0)(points)
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_fit_pools_violators_by_weight():
    assert isotonic_fit(np.array([0, 3, 0, 2.0]), np.array([2, 3, 1, 2])).tolist() == [
        0,
        0.75,
        0.75,
        1,
    ]


def test_distributed_fit_matches_direct_ridge_solution_and_scores_edge_cases(spark):
    texts = [
        generate_text(seed, 80) if seed % 3 else "SPAM!! " * (40 + seed)
        for seed in range(30)
    ]
    targets = np.array([float(seed % 3 > 0) for seed in range(30)])
    labels = [
        *enumerate(targets.astype(int).tolist()),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (999, 0),
    ]
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    ).repartition(5)
    model = fit_quality_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), n_features=32, penalty=0.1
    )
    features = model.features(document_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(32),
        features.T @ (targets - targets.mean()),
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)

    duplicated_docs = docs.union(docs).withColumns(
        {"score": F.lit("clash"), "statistics": F.lit(1)}
    )
    rows = collect_sorted_by_id(classify_quality(duplicated_docs, model))
    assert [row["predicted"] for row in rows[:60:2]] == targets.tolist()
    assert len(rows) == 80 and all(
        0 <= row["score"] <= 1 and row["statistics"] == 1 for row in rows
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs = documents(spark, ["some text", None])
    model = fit_quality_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), n_features=8
    )
    assert [
        row["score"] for row in collect_sorted_by_id(classify_quality(docs, model))
    ] == [expected] * 2
    assert classify_quality(documents(spark, []), model).count() == 0


def test_ridge_inverse_does_not_hang_after_fork():
    script = """
import os, numpy
from tillcast.llm.quality_classifier import ridge_inverse
if os.fork():
    ridge_inverse(numpy.ones((256, 256)), 1.0)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )
