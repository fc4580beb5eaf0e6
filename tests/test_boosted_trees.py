"""Test gradient-boosted trees against a brute-force reference implementation."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_demand_series
from tillcast.models import boosted
from tillcast.models.boosted import BoostedForecaster
from tillcast.operators import series
from tillcast.plans import features
from tillcast.plans.inputs import read_demand
from tillcast.settings import TRAINING_CUTOFF

EPOCH = date(1970, 1, 1)


def to_arrays(rows: list[tuple[date, int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([(day - EPOCH).days for day, _ in rows]), np.array(
        [units for _, units in rows], float
    )


def brute_force_tree(
    examples: np.ndarray, residuals: np.ndarray, splits: list[tuple], depth: int
):
    """Fit a regression tree by exhaustive split search and return a function mapping an example to its leaf mean."""

    def compute_split_cost(split: tuple) -> float:
        right_mask = examples[:, split[0]] > split[1]
        if min(right_mask.sum(), (~right_mask).sum()) < boosted.MIN_LEAF_EXAMPLES:
            return np.inf
        return sum(
            residuals[mask].var() * mask.sum() for mask in (right_mask, ~right_mask)
        )

    if (
        depth == 0
        or compute_split_cost(best_split := min(splits, key=compute_split_cost))
        == np.inf
    ):
        return lambda example: residuals.mean()
    feature, threshold = best_split
    right_mask = examples[:, feature] > threshold
    left_tree, right_tree = (
        brute_force_tree(examples[mask], residuals[mask], splits, depth - 1)
        for mask in (~right_mask, right_mask)
    )
    return lambda example: (right_tree if example[feature] > threshold else left_tree)(
        example
    )


def brute_force_forecast(
    days: np.ndarray, demand: np.ndarray, params: dict, horizon: int
) -> list[float]:
    build_examples = BoostedForecaster().examples
    examples = build_examples(days, demand)
    labels = demand[28:]
    bin_edges = np.quantile(
        examples,
        np.arange(1, boosted.NUM_BINS) / boosted.NUM_BINS,
        axis=0,
        method="lower",
    )
    splits = [
        (feature, threshold)
        for feature, column in enumerate(bin_edges.T)
        for threshold in np.unique(column)
    ]
    trees = []

    def predict(example: np.ndarray) -> float:
        return labels.mean() + params["learning_rate"] * sum(
            tree(example) for tree in trees
        )

    for _ in range(params["trees"]):
        trees.append(
            brute_force_tree(
                examples, labels - list(map(predict, examples)), splits, params["depth"]
            )
        )
    for _ in range(horizon):
        days = np.append(days, days[-1] + 1)
        demand = np.append(
            demand, max(predict(build_examples(days, np.append(demand, np.nan))[-1]), 0)
        )
    return list(demand[-horizon:])


def test_training_examples_match_feature_matrix(spark, awkward):
    feature_matrix = (
        features.feature_matrix(spark, awkward).toPandas().sort_values("demand_date")
    )
    histories = read_demand_series(awkward, date.max)
    for code, rows in feature_matrix.groupby("stock_code"):
        examples = BoostedForecaster().examples(*to_arrays(histories[code]))
        np.testing.assert_allclose(
            examples, rows.iloc[:, 3:].to_numpy(float), rtol=1e-9
        )


@pytest.mark.parametrize(
    ("rows", "level"), [(38, 20), (150, 20), (150, 10**9), (60, 0)]
)
def test_forecast_matches_brute_force_boosting(rows, level):
    rng = np.random.default_rng(rows)
    days = 15_000 + np.cumsum(rng.choice([1, 1, 1, 3], rows))
    demand = level * rng.gamma(2, 1, rows) * (1 + (days % 7 == 2))
    params = {"trees": 4, "learning_rate": 0.5, "depth": 3}
    forecaster = BoostedForecaster()

    (model,) = forecaster.learn(days, demand, [params])

    predicted = forecaster.project(model, days[-1] + np.arange(1, 11))["predicted"]
    assert list(predicted) == pytest.approx(
        brute_force_forecast(days, demand, params, 10)
    )


def test_model_parquet_round_trip_preserves_forecast(spark, tiny, out):
    forecaster = BoostedForecaster()
    series_df = series.filter_history_longer_than(
        series.pack_history(read_demand(spark, tiny), TRAINING_CUTOFF, 5), 37
    )
    series_df.select(
        "stock_code", "targets", forecaster.fit().alias("model")
    ).write.parquet(out)
    prediction_col = forecaster.predict(F.col("model"), F.col("targets.demand_date"))[
        "predicted"
    ]
    assert_same_rows(
        spark.read.parquet(out).select("stock_code", prediction_col),
        series_df.select("stock_code", forecaster.forecast()["predicted"]),
    )


def test_batch_training_matches_per_product_training():
    rng = np.random.default_rng(0)
    params = {"trees": 3, "learning_rate": 0.5, "depth": 3}
    series_specs = [(120, 20), (60, 0), (150, 10**9)]
    histories = [
        (15_000 + np.arange(num_rows), level * rng.gamma(2, 1, num_rows))
        for num_rows, level in series_specs
    ]
    forecaster = BoostedForecaster()
    for history, model in zip(
        histories, forecaster.learn_together(histories, params), strict=True
    ):
        np.testing.assert_equal(model, forecaster.learn(*history, [params])[0])


def test_node_indices_map_parents_to_children_across_all_trees():
    roots, left, right = map(list, boosted._build_node_indices(trees=2, depth=2))
    assert (roots, left, right) == ([0, 3], [1, 0, 1, 4, 4, 5], [2, 2, 3, 5, 6, 7])
