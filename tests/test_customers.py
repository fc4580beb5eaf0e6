"""Test customer segmentation against a reference k-means, and churn prediction on held-out customers."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_csv_records,
    get_file_mtimes,
    line,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tillcast.errors import DataQualityError
from tillcast.models import churn
from tillcast.operators.customers import RFM_MEASURES
from tillcast.plans import customers, customers_sql
from tillcast.sources.outputs import OutputFolder


@pytest.fixture(scope="module")
def models(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("customers"))


@pytest.fixture(scope="module")
def segments(spark, small, models):
    return customers.customer_segmentation(spark, small, models).toPandas()


@pytest.fixture(scope="module")
def report(spark, small, models, segments):
    return (
        customers.churn_model_training(spark, small, models)
        .toPandas()
        .set_index("churn")
    )


def standardise(profiles, reference) -> np.ndarray:
    feature_cols = list(RFM_MEASURES)
    return (
        (profiles[feature_cols] - reference[feature_cols].mean())
        / reference[feature_cols].std(ddof=0)
    ).to_numpy(float)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def brute_force_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < 4:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(100):
        centroids = compute_centroids(
            points, squared_distances(points, centroids).argmin(axis=1)
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segmentation_converges_near_reference_kmeans_cost(small, segments):
    assert_same_rows(
        segments.drop(columns="cluster").itertuples(index=False),
        run_duckdb_query(small, customers_sql.CUSTOMER_RFM),
    )
    points = standardise(segments, segments)
    labels = segments["cluster"].to_numpy()
    distances = squared_distances(points, compute_centroids(points, labels))

    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(labels)), labels].sum() <= 1.05 * min(
        brute_force_cost(points, seed) for seed in range(20)
    )


def test_models_are_invariant_to_ledger_order_and_duplicates(
    spark, small, models, report, tmp_path
):
    lines = read_table_rows(small, "invoice_lines")
    reordered_dir = write_tables(
        tmp_path,
        invoice_lines=lines[::-1] + lines[:999],
        service_codes=read_table_rows(small, "service_codes"),
    )
    assert_same_rows(
        customers.churn_scores(spark, reordered_dir),
        customers.churn_scores(spark, small, models),
    )


def test_segment_profile_aggregates_stored_segments(spark, small, models, segments):
    aggregations = {
        "customer_id": "size",
        "churn": "sum",
        **dict.fromkeys(RFM_MEASURES, "mean"),
    }
    assert_same_rows(
        customers.segment_profile(spark, small, models),
        segments.groupby("cluster").agg(aggregations).itertuples(),
    )
    assert len(read_csv_records(f"{models}/customer_segments")) == len(segments)


def test_classifier_beats_majority_class_baseline_on_holdout(
    spark, small, models, segments, report
):
    holdout = (
        customers.churn_scores(spark, small, models)
        .where(churn.is_test_customer())
        .toPandas()
    )
    correct = holdout[holdout.churn == holdout.predicted_churn]
    precision = correct.churn.value_counts() / holdout.predicted_churn.value_counts()
    recall = correct.churn.value_counts() / holdout.churn.value_counts()

    assert report.customers.to_dict() == segments.churn.value_counts().to_dict()
    assert report.predicted.sum() == report.test_customers.sum() == len(holdout)
    assert 0.15 <= len(holdout) / len(segments) <= 0.25
    assert report.class_precision.to_dict() == pytest.approx(precision.to_dict())
    assert report.class_recall.to_dict() == pytest.approx(recall.to_dict())
    assert report.f1.to_dict() == pytest.approx(
        (2 / (1 / precision + 1 / recall)).to_dict()
    )
    assert set(report.accuracy) == {len(correct) / len(holdout)}
    assert report.accuracy[0] > report.customers.max() / len(segments)


def test_holdout_labels_do_not_leak_into_training(spark, segments):
    original_df = spark.createDataFrame(segments).coalesce(1)
    flipped_df = original_df.withColumn(
        "churn",
        F.when(churn.is_test_customer(), 1 - F.col("churn")).otherwise(F.col("churn")),
    )
    assert_same_rows(
        *(
            churn.score_churn(churn.fit_churn(df), original_df)
            for df in (original_df, flipped_df)
        )
    )


def test_scoring_uses_saved_model_without_refitting(spark, small, models, report):
    mtimes_before = get_file_mtimes(models)
    scores = customers.churn_scores(spark, small, models).toPandas()

    assert get_file_mtimes(models) == mtimes_before
    assert scores.churn_probability.between(0, 1).all()
    assert (scores.predicted_churn == (scores.churn_probability > 0.5)).all()
    assert scores.groupby("churn").churn_probability.mean().is_monotonic_increasing


def test_rerun_on_extended_ledger_scores_all_customers_without_refitting(
    spark, tmp_path, out
):
    def write_ledger(customer_count: int) -> str:
        timestamps = (
            datetime(2011, 1, 1) + timedelta(days=4 * n) for n in range(customer_count)
        )
        lines = [
            line(customer_id=n, quantity=n + 1, invoice_date=ts)
            for n, ts in enumerate(timestamps)
        ]
        return write_tables(tmp_path / "data", invoice_lines=lines, service_codes=[])

    initial_scores = customers.churn_scores(spark, write_ledger(40), out).toPandas()
    mtimes_before = get_file_mtimes(out)
    extended_dir = write_ledger(60)
    rerun_scores = customers.churn_scores(spark, extended_dir, out).toPandas()
    profile = customers.segment_profile(spark, extended_dir, out).toPandas()

    # The last 23 customers made a purchase within 88 days of the latest sale, so they have not churned.
    assert (len(initial_scores), initial_scores.churn.sum()) == (40, 17)
    assert (
        (len(rerun_scores), rerun_scores.churn.sum())
        == (profile.customers.sum(), profile.churned_customers.sum())
        == (60, 37)
    )
    assert get_file_mtimes(out) == mtimes_before
    assert (
        customers.churn_model_training(spark, extended_dir, out)
        .toPandas()
        .customers.sum()
        == 60
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_valid_requests_are_assigned_to_nearest_centroid(
    spark, request, models, segments, report, tables
):
    data_dir = request.getfixturevalue(tables)
    requests_df = spark.read.parquet(f"{data_dir}/churn_requests.parquet")
    results = (
        customers.score_churn_requests(spark, data_dir, models)
        .join(requests_df, "request_id")
        .toPandas()
    )
    amounts = results[["monetary", "avg_order_value"]]
    is_valid = (
        (results.recency >= 0)
        & (results.frequency >= 1)
        & (np.isfinite(amounts) & (amounts >= 0)).all(axis=1)
    )
    inliers = results[is_valid & (results[list(RFM_MEASURES)] < 1e9).all(axis=1)]
    centroids = compute_centroids(
        standardise(segments, segments), segments.cluster.to_numpy()
    )

    assert len(results) == requests_df.count()
    assert (results.status == np.where(is_valid, "scored", "invalid")).all()
    assert (
        results[["cluster", "churn_probability", "predicted_churn"]]
        .notna()
        .eq(is_valid, axis=0)
        .all(axis=None)
    )
    assert (
        inliers.cluster
        == squared_distances(standardise(inliers, segments), centroids).argmin(axis=1)
    ).all()
    lapsed = inliers[inliers.recency > 365]
    recent = inliers[inliers.recency < 30]
    assert lapsed.churn_probability.mean() > recent.churn_probability.mean()


@pytest.mark.parametrize("ids", [[1], [1, 2, 3], range(40)])
def test_identical_customers_form_one_segment(spark, tmp_path, out, ids):
    lines = [
        line(customer_id=customer_id, invoice_date=datetime(2011, 5, 5))
        for customer_id in ids
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[])
    assert collect_rows(customers.segment_profile(spark, data_dir, out)) == [
        (0, len(ids), 0, 1.0, 1.0, 2.5)
    ]
    assert_same_rows(
        customers.churn_scores(spark, data_dir, out),
        [(customer_id, 0, 0.0, 0) for customer_id in ids],
    )


def test_resegmentation_invalidates_saved_classifier(spark, tiny, awkward, out):
    customers.churn_model_training(spark, tiny, out, features=["frequency", "monetary"])
    assert (
        OutputFolder(spark, out).read_model("churn_model").stages[-1].numFeatures == 2
    )
    mtimes_before = get_file_mtimes(f"{out}/churn_model")
    customers.customer_segmentation(spark, awkward, out)
    customers.churn_scores(spark, awkward, out)
    assert (
        mtimes_before
        and not mtimes_before.items() & get_file_mtimes(f"{out}/churn_model").items()
    )


@pytest.mark.parametrize("kinds", [2, 4, 5])
def test_segment_count_is_capped_by_distinct_customer_profiles(spark, tmp_path, kinds):
    lines = [
        line(customer_id=customer_id, quantity=max(kinds - customer_id, 1))
        for customer_id in range(60)
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[])
    assert customers.segment_profile(spark, data_dir).count() == min(kinds, 4)


def test_ledger_without_customers(spark, empty, out):
    assert customers.segment_profile(spark, empty, out).isEmpty()
    assert customers.churn_scores(spark, empty, out).isEmpty()
    assert sorted(collect_rows(customers.churn_model_training(spark, empty, out))) == [
        (0, *[0] * 8),
        (1, *[0] * 8),
    ]
    with pytest.raises(DataQualityError, match="no customers"):
        customers.score_churn_requests(spark, empty, out)


def test_search_returns_first_page_and_exports_all_matches(spark, small, segments, out):
    page = customers.find_customers(spark, small, out, text=" ", shown=5).collect()
    assert [row.customer_id for row in page] == sorted(segments.customer_id)[:5]
    assert (
        {row.total_matches for row in page}
        == {len(read_csv_records(f"{out}/customer_matches"))}
        == {len(segments)}
    )
