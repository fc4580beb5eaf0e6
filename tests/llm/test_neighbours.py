from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import stored
from tests.support import INF, NAN, assert_same_rows, create_df, collect_rows
from tillcast.llm import jobs, neighbours
from tillcast.llm.hilbert import hilbert_index
from tillcast.llm.neighbours import CurveSearchConfig, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(points, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            index
            for index in np.argsort(distances, kind="stable").tolist()
            if index != query_id
        ][:k]
        rows += [
            (query_id, rank + 1, index, float(distances[index]))
            for rank, index in enumerate(nearest)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_recall_generalizes_beyond_window_calibration_queries(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    points = np.array([row["embedding"] for row in stored(data_dir, "embeddings")])
    actual = collect_rows(
        jobs.embedding_neighbours(
            spark, data_dir, query_every=5, search=CurveSearchConfig(recall_queries=64)
        )
    )
    assert recall(actual, brute_force_knn(points, range(0, len(points), 5))) >= 0.9
    distances = [
        np.linalg.norm(points[query_id] - points[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances)


def test_small_window_has_high_recall_on_low_rank_data(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    rng = np.random.default_rng(0)
    points = rng.standard_normal((5000, 3)) @ rng.standard_normal((3, 32))
    vectors = create_df(spark, enumerate(points.tolist()), SCHEMA)
    actual = collect_rows(
        nearest_neighbours(
            vectors,
            vectors.filter("vec_id % 50 = 0"),
            search=CurveSearchConfig(window=25),
        )
    )
    assert recall(actual, brute_force_knn(points, range(0, 5000, 50))) >= 0.95


def test_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    points = np.array(
        [[1e6, 1.0]] * 300 + [[1e6, 1.0 + 1e-7 * step] for step in range(1, 20)]
    )
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1e6, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1e6, 1.0, 0.0],
    ]
    rows = [
        *enumerate(points.tolist()),
        (0, [1e6, 1.0]),
        (None, [1e6, 1.0]),
        *zip(range(-50, -500, -50), invalid_vectors),
    ]
    vectors = create_df(spark, rows, SCHEMA).withColumns(
        {"rank": F.lit("clash"), "copy": F.lit(99)}
    )
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), search=CurveSearchConfig(recall=1)
    )
    assert_same_rows(actual, brute_force_knn(points, range(0, len(points), 50)))


def test_handles_fewer_than_k_candidates(spark):
    vectors = create_df(spark, [(0, [1.0]), (1, [4.0]), (2, [2.0])], SCHEMA)
    assert_same_rows(
        nearest_neighbours(vectors, vectors.filter("vec_id = 0")),
        [(0, 1, 2, 1.0), (0, 2, 1, 3.0)],
    )
    for subset_df in (vectors.limit(0), vectors.filter("vec_id = 0")):
        assert nearest_neighbours(subset_df, subset_df).count() == 0
