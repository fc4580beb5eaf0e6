"""Boosted forecaster: per-product gradient-boosted trees on calendar, lag and rolling features.

A product has only a few hundred examples, so its trees are trained inside the task that holds its series.
All products are trained in one pass, whereas trees pooled across products need one pass per tree level.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.dates import calendar_matrix
from tillcast.models.per_product import ProductForecaster, Record
from tillcast.operators.baselines import BASELINE_WINDOW, moving_average
from tillcast.operators.features import LAGS, ROLLING_WINDOWS

# Products with fewer training examples fall back to a moving average.
MIN_EXAMPLES = 10
FALLBACK_METHOD = f"ma_{BASELINE_WINDOW}"

MIN_LEAF_EXAMPLES = 5

# Number of quantile bins per feature; the bin edges are the candidate split thresholds.
NUM_BINS = 16

# Integers up to this magnitude, and their sums, are exact in float32.
EXACT_TOTAL = 2**23


def has_enough_history(lookback: int) -> Column:
    return F.size("history") >= lookback + MIN_EXAMPLES


def with_moving_average_fallback(predictions: Column, lookback: int) -> Column:
    """Return ``predicted`` and ``method``, using a moving average if the history is too short for ``lookback``."""
    boosted = F.struct(predictions.alias("predicted"), F.lit("boosted").alias("method"))
    fallback = F.struct(
        moving_average(BASELINE_WINDOW).alias("predicted"),
        F.lit(FALLBACK_METHOD).alias("method"),
    )
    return F.when(has_enough_history(lookback), boosted).otherwise(fallback)


def _bin_features(examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per feature, each example's quantile bin and each bin's exclusive lower threshold.

    A split sends one bin and all higher bins right. Bin 0 sends everything right, which represents an unsplit node.
    """
    values = np.ascontiguousarray(examples.T)
    bin_edges = np.sort(values)[
        :, np.arange(1, NUM_BINS) * (len(examples) - 1) // NUM_BINS
    ]
    bins = (values[:, None] > bin_edges[:, :, None]).sum(axis=1, dtype=np.uint8)
    return bins, np.insert(bin_edges, 0, -np.inf, axis=1)


def _right_child_sums(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, quantized: np.ndarray
) -> np.ndarray:
    """Return the right child's example count and residual sum for every node and candidate split."""
    # Pack both into one bincount pass: each example adds a unit that is more than twice any absolute residual sum.
    count_unit = 4 * EXACT_TOTAL
    totals = np.empty((num_nodes, len(bins), NUM_BINS))
    offsets = nodes * NUM_BINS
    weights = quantized + count_unit
    for feature, bin_ids in enumerate(bins):
        totals[:, feature] = np.bincount(
            offsets + bin_ids, weights, num_nodes * NUM_BINS
        ).reshape(num_nodes, NUM_BINS)
    counts = np.rint(totals * (1 / count_unit))
    histograms = np.array([counts, totals - counts * count_unit], np.float32)
    return (
        histograms.reshape(-1, NUM_BINS) @ np.tri(NUM_BINS, dtype=np.float32)
    ).reshape(2, num_nodes, -1)


def _find_best_splits(sums: np.ndarray) -> np.ndarray:
    """Return the split that most reduces each node's squared error, given right-child counts and residual sums."""
    (right_count, right_sum), (node_count, node_sum) = sums, sums[:, :, :1]
    count_product = right_count * (node_count - right_count)
    gain = np.square(right_sum * node_count - node_sum * right_count) / np.maximum(
        count_product, 1
    )
    return (
        gain * (np.minimum(right_count, node_count - right_count) >= MIN_LEAF_EXAMPLES)
    ).argmax(axis=1)


def _grow_trees(
    bins: np.ndarray, products: np.ndarray, residuals: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree per product. Return the splits in level order (left children first) and each example's leaf.

    Nodes are numbered across all ``products``. Only the smaller child is summed; its sibling comes from histogram
    subtraction. Residuals are quantized first, which makes the sums exact and the trees identical on any processor.
    """
    nodes = products
    num_nodes = int(products[-1]) + 1
    rows = np.arange(len(products))
    abs_errors = np.abs(residuals)
    product_ranges = pairwise(np.searchsorted(products, np.arange(num_nodes + 1)))
    scales = np.array(
        [abs_errors[start:end].sum() or 1.0 for start, end in product_ranges]
    )
    quantized = np.rint(residuals / scales[products] * EXACT_TOTAL)
    sums = _right_child_sums(bins, nodes, num_nodes, quantized)
    splits = []
    for level in range(1, depth + 1):
        splits.append(_find_best_splits(sums))
        features, split_bins = np.divmod(splits[-1], NUM_BINS)
        goes_right = (
            bins.take((features * len(rows))[nodes] + rows) >= split_bins[nodes]
        )
        if level < depth:
            right_is_smaller = (
                2 * sums[0, np.arange(num_nodes), splits[-1]] < sums[0, :, 0]
            )
            subset = np.flatnonzero(goes_right == right_is_smaller[nodes])
            smaller_sums = _right_child_sums(
                bins.take(subset, axis=1), nodes[subset], num_nodes, quantized[subset]
            )
            sums = np.concatenate([smaller_sums, sums - smaller_sums], axis=1)
            sums = sums.take(
                (np.arange(2 * num_nodes) + num_nodes * np.tile(right_is_smaller, 2))
                % (2 * num_nodes),
                axis=1,
            )
        nodes = nodes + num_nodes * goes_right
        num_nodes = 2 * num_nodes
    return np.concatenate(splits), nodes


def _build_node_indices(
    trees: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each tree's root index and each split's left and right child indices (leaf indices at the last level)."""
    size = 2**depth - 1
    tree_ids = np.arange(trees)[:, None]
    widths = np.repeat(2 ** np.arange(depth), 2 ** np.arange(depth))
    left = (
        np.arange(size)
        + widths
        + np.where(2 * widths > size, tree_ids * (size + 1) - size, tree_ids * size)
    )
    return tree_ids.ravel() * size, left.ravel(), (left + widths).ravel()


class BoostedForecaster(ProductForecaster):
    """Least-squares boosting (Friedman, 2001) on the features of the training matrix.

    Forecasts are recursive: each day's prediction is used as demand in the next day's features.
    """

    name = "boosted"
    default_settings = {"trees": 60, "learning_rate": 0.05, "depth": 3}
    model_type = (
        "struct<last_day: int, history_rows: int, recent: array<double>, mean: double, depth: int, "
        "features: array<int>, thresholds: array<double>, leaves: array<double>>"
    )

    def __init__(
        self, lags: Sequence[int] = LAGS, windows: Sequence[int] = ROLLING_WINDOWS
    ):
        self._lags = np.array(lags)
        self._windows = tuple(windows)
        self._memory = max(*lags, *windows)

    def min_rows(self, settings: Record) -> int:
        return self._memory + MIN_EXAMPLES

    def forecast(self, settings: Column | None = None) -> Column:
        return with_moving_average_fallback(
            super().forecast(settings)["predicted"], self._memory
        )

    def examples(self, days: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Build the feature matrix for all rows with a full lookback window."""
        time_features = self._known_in_advance(days[self._memory :], self._memory)
        return np.hstack(
            [
                time_features,
                self._demand_features(sliding_window_view(demand[:-1], self._memory)),
            ]
        )

    def learn(
        self,
        days: np.ndarray,
        demand: np.ndarray,
        candidates: Sequence[Record],
        *others: tuple[np.ndarray, np.ndarray],
    ) -> list[Record]:
        """For each candidate's settings, fit a model to this series and then to each series in ``others``."""
        return [
            model
            for settings in candidates
            for model in self._boost([(days, demand), *others], settings)
        ]

    def learn_together(
        self, histories: Sequence[tuple[np.ndarray, np.ndarray]], settings: Record
    ) -> list[Record]:
        return self.learn(*histories[0], [settings], *histories[1:])

    def _boost(
        self, histories: Sequence[tuple[np.ndarray, np.ndarray]], settings: Record
    ) -> list[Record]:
        """Train the products in one batch, as a single product's arrays are too small to amortize NumPy overhead."""
        bins, thresholds = zip(
            *(_bin_features(self.examples(*history)) for history in histories)
        )
        labels = [demand[self._memory :] for _, demand in histories]
        bins = np.ascontiguousarray(np.hstack(bins))
        products = np.repeat(np.arange(len(labels)), list(map(len, labels)))
        num_leaves = len(labels) * 2 ** settings["depth"]
        residuals, splits, leaves = (
            np.concatenate([y - y.mean() for y in labels]),
            [],
            [],
        )
        for _ in range(settings["trees"]):
            tree_splits, leaf_ids = _grow_trees(
                bins, products, residuals, settings["depth"]
            )
            means = np.bincount(leaf_ids, residuals, num_leaves) / np.maximum(
                np.bincount(leaf_ids, None, num_leaves), 1
            )
            splits.append(tree_splits)
            leaves.append(settings["learning_rate"] * means)
            residuals -= leaves[-1][leaf_ids]
        splits, leaves = (
            np.reshape(values, (-1, len(labels))).T.copy()
            for values in (splits, leaves)
        )
        return [
            {
                "last_day": int(days[-1]),
                "history_rows": len(days),
                "recent": demand[-self._memory :],
                "mean": labels[product].mean(),
                "depth": settings["depth"],
                "features": splits[product] // NUM_BINS,
                "thresholds": thresholds[product].take(splits[product]),
                "leaves": leaves[product],
            }
            for product, (days, demand) in enumerate(histories)
        ]

    def project(self, model: Record, days: np.ndarray) -> Record:
        features, thresholds, leaves = (
            np.asarray(model[name]) for name in ("features", "thresholds", "leaves")
        )
        roots, left, right = _build_node_indices(
            len(leaves) // 2 ** model["depth"], model["depth"]
        )
        steps = days - model["last_day"]
        future = self._known_in_advance(
            model["last_day"] + 1 + np.arange(steps.max(initial=0)),
            model["history_rows"],
        )
        demand = np.concatenate([model["recent"], np.empty(len(future))])
        for step, time_features in enumerate(future):
            example = np.concatenate(
                [
                    time_features,
                    self._demand_features(demand[step : step + self._memory]),
                ]
            )
            next_nodes = np.where(example[features] > thresholds, right, left)
            nodes = roots
            for _ in range(model["depth"]):
                nodes = next_nodes[nodes]
            demand[step + self._memory] = max(model["mean"] + leaves[nodes].sum(), 0.0)
        return {"predicted": demand[self._memory - 1 + steps]}

    def _known_in_advance(self, days: np.ndarray, row_offset: int) -> np.ndarray:
        return np.column_stack(
            [calendar_matrix(days), row_offset + np.arange(len(days))]
        )

    def _demand_features(self, recent_demand: np.ndarray) -> np.ndarray:
        """Compute the next day's lags, rolling means and rolling standard deviations for one window or a batch."""
        means, stddevs = [], []
        for window in self._windows:
            values = recent_demand[..., -window:]
            means.append(values.sum(axis=-1) / window)
            stddevs.append(
                np.sqrt(
                    np.square(values - means[-1][..., None]).sum(axis=-1)
                    / max(window - 1, 1)
                )
            )
        return np.concatenate([recent_demand.T[-self._lags], means + stddevs]).T
