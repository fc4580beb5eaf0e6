"""Autoregressive forecaster that predicts each product's next scaled value from its lagged values."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.models.per_product import ProductForecaster, Record
from tillcast.operators.baselines import SEASON_DAYS

# Strength of the shrinkage towards the same-weekday mean, as a number of pseudo-observations.
SHRINKAGE_EXAMPLES = 300.0


def _weekday_mean_weights(lookback: int) -> np.ndarray:
    is_same_weekday = np.arange(lookback, 0, -1) % SEASON_DAYS == 0
    return is_same_weekday / max(is_same_weekday.sum(), 1)


class SequenceForecaster(ProductForecaster):
    """A ridge autoregression over the last ``lookback`` rows of the min-max scaled history.

    Forecasting is recursive: each prediction is an input to the next. There is no upper bound, as the penalty
    keeps the weights near an average of past days, which neither diverges nor decays over the horizon.
    """

    name = "sequence"
    default_settings = {"lookback": 30}
    search_space = {"lookback": (14, 30, 45)}
    model_type = (
        "struct<last_day: int, lowest: double, spread: double, "
        "intercept: double, weights: array<double>, recent: array<double>>"
    )

    def min_rows(self, settings: Record) -> int:
        return settings["lookback"] + 1

    def learn(
        self, days: np.ndarray, demand: np.ndarray, candidates: Sequence[Record]
    ) -> list[Record]:
        demand_min = demand.min()
        demand_range = np.ptp(demand)
        scaled = (demand - demand_min) / (demand_range or 1.0)
        penalty = SHRINKAGE_EXAMPLES * (scaled.var() or 1.0)
        series_stats = {
            "last_day": int(days[-1]),
            "lowest": demand_min,
            "spread": demand_range,
        }
        models = []
        for settings in candidates:
            lookback = settings["lookback"]
            features = sliding_window_view(scaled[:-1], lookback)
            targets = scaled[lookback:]
            means = features.mean(axis=0)
            centred = features - means
            weights = np.linalg.solve(
                centred.T @ centred + penalty * np.eye(lookback),
                targets @ centred + penalty * _weekday_mean_weights(lookback),
            )
            intercept = targets.mean() - means @ weights
            models.append(
                {
                    **series_stats,
                    "intercept": intercept,
                    "weights": weights,
                    "recent": scaled[-lookback:],
                }
            )
        return models

    def project(self, model: Record, days: np.ndarray) -> Record:
        weights = np.asarray(model["weights"])
        intercept = model["intercept"]
        steps = days - model["last_day"]
        lookback = len(weights)
        scaled = np.concatenate([model["recent"], np.empty(steps.max(initial=0))])
        for end in range(lookback, len(scaled)):
            scaled[end] = max(
                intercept + weights.dot(scaled[end - lookback : end]), 0.0
            )
        return {
            "predicted": model["lowest"]
            + model["spread"] * scaled[lookback + steps - 1]
        }
