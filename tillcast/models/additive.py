"""Additive forecaster: a piecewise linear trend plus weekly, yearly and holiday effects.

The decomposition follows Taylor and Letham, "Forecasting at Scale" (2018). Every coefficient has a
normal prior, which makes the MAP estimate a ridge regression: one small linear system per
product, with no iterative solver and no randomness.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import DataQualityError
from tillcast.models.per_product import ProductForecaster, Record
from tillcast.operators.predictions import BAND_Z

# Optional components added to the trend.
EFFECTS = ("weekly", "yearly", "holidays")

YEAR_DAYS = 365.25
WEEKLY_HARMONICS = 3
YEARLY_HARMONICS = 10

# Number of trend changepoints, spaced evenly over the first CHANGEPOINT_RANGE fraction of the history.
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior standard deviations, relative to a product's mean demand and with time in years. The changepoint
# prior is multiplied by trend_flexibility, and the weekly and yearly priors by seasonality_strength.
LEVEL_PRIOR = 100.0
SLOPE_PRIOR = 0.5
CHANGEPOINT_PRIOR = 2.0
WEEKLY_PRIOR = 0.05
YEARLY_PRIOR = 0.02
HOLIDAY_PRIOR = 2.0

# Keeps the linear system non-singular for noise-free series.
MIN_NOISE_VARIANCE = 1e-6

# The calendar is serialized with every task, so its size is capped at a century of daily holidays.
MAX_HOLIDAYS = 36_525
MAX_HOLIDAY_NAMES = 366

DESIGN_CACHE_SIZE = 16
PRIOR_CACHE_SIZE = 1024


class DesignMatrix(NamedTuple):
    """The regressors for a set of days, and their Gram matrix."""

    terms: np.ndarray
    gram: np.ndarray


def _fourier_terms(days: np.ndarray, period: float, harmonics: int) -> np.ndarray:
    angles = np.outer(days % period, np.arange(1, harmonics + 1) * (2 * np.pi / period))
    return np.hstack([np.sin(angles), np.cos(angles)])


def _noise_scale(expected: np.ndarray) -> np.ndarray:
    """Return the noise multiplier for the expected relative demand. Higher demand has higher variance."""
    return 1.0 + np.maximum(expected, 0.0)


class AdditiveForecaster(ProductForecaster):
    """Additive model. Higher ``trend_flexibility`` or ``seasonality_strength`` regularizes that component less.

    ``holidays`` maps days to holiday names; days with the same name share one coefficient.
    """

    name = "additive"
    default_settings = {"trend_flexibility": 0.05, "seasonality_strength": 10.0}
    search_space = {
        "trend_flexibility": (0.01, 0.05, 0.1, 0.5),
        "seasonality_strength": (1.0, 5.0, 10.0),
    }
    model_type = "struct<first_day: int, last_day: int, level: double, coefficients: array<double>, noise: double>"
    forecast_type = (
        "struct<predicted: array<double>, lower: array<double>, upper: array<double>>"
    )

    def __init__(self, holidays: Mapping[int, str], effects: Sequence[str] = EFFECTS):
        if not set(effects) <= set(EFFECTS):
            raise ValueError(
                f"The effects are {', '.join(EFFECTS)}, not {', '.join(effects)}"
            )
        holidays = dict(sorted(holidays.items())) if "holidays" in effects else {}
        names, self._holiday_columns = np.unique(
            np.array(list(holidays.values()), dtype=object), return_inverse=True
        )
        self._holiday_days = np.array(list(holidays), dtype=np.int64)
        self._holiday_count = len(names)
        self._weekly_harmonics = WEEKLY_HARMONICS if "weekly" in effects else 0
        self._yearly_harmonics = YEARLY_HARMONICS if "yearly" in effects else 0
        self._designs: dict[tuple, DesignMatrix] = {}
        self._prior_variances: dict[tuple, np.ndarray] = {}

    @classmethod
    def with_calendar(
        cls, holidays_df: DataFrame, effects: Sequence[str] = EFFECTS
    ) -> "AdditiveForecaster":
        """Create a forecaster from a DataFrame of ``holiday_date`` and ``holiday_name``."""
        rows = holidays_df.select(F.unix_date("holiday_date"), "holiday_name").take(
            MAX_HOLIDAYS + 1
        )
        if (
            len(rows) > MAX_HOLIDAYS
            or len({name for _, name in rows}) > MAX_HOLIDAY_NAMES
        ):
            raise DataQualityError(
                f"A calendar holds at most {MAX_HOLIDAYS} holidays of {MAX_HOLIDAY_NAMES} names"
            )
        return cls(dict(rows), effects)

    def min_rows(self, settings: Record) -> int:
        return 2

    def learn(
        self, days: np.ndarray, demand: np.ndarray, candidates: Sequence[Record]
    ) -> list[Record]:
        date_range = {"first_day": int(days[0]), "last_day": int(days[-1])}
        terms, gram = self._design(days, **date_range)
        level = np.abs(demand).mean() or 1.0
        scaled_demand = demand / level
        moments = scaled_demand @ terms

        def solve_ridge(noise_variance: float, settings: Record) -> np.ndarray:
            system = gram.copy()
            system.ravel()[:: len(gram) + 1] += max(
                noise_variance, MIN_NOISE_VARIANCE
            ) / self._variances(settings)
            return np.linalg.solve(system, moments)

        # An initial fit estimates the noise variance, which sets the regularization strength.
        noise_variance = np.mean(
            (
                scaled_demand
                - terms @ solve_ridge(scaled_demand.var(), self.default_settings)
            )
            ** 2
        )
        models = []
        for settings in candidates:
            coefficients = solve_ridge(noise_variance, settings)
            fitted = terms @ coefficients
            noise = np.sqrt(
                np.mean(((scaled_demand - fitted) / _noise_scale(fitted)) ** 2)
            )
            models.append(
                {
                    **date_range,
                    "level": level,
                    "coefficients": coefficients,
                    "noise": noise,
                }
            )
        return models

    def project(self, model: Record, days: np.ndarray) -> Record:
        expected = (
            self._design(days, model["first_day"], model["last_day"]).terms
            @ model["coefficients"]
        )
        half_width = BAND_Z * model["noise"] * _noise_scale(expected)
        curves = {
            "predicted": expected,
            "lower": expected - half_width,
            "upper": expected + half_width,
        }
        return {
            name: model["level"] * np.maximum(curve, 0.0)
            for name, curve in curves.items()
        }

    def _design(self, days: np.ndarray, first_day: int, last_day: int) -> DesignMatrix:
        """Return the design matrix, using an LRU cache because most products share the same days."""
        key = (first_day, last_day, days.tobytes())
        design = self._designs.pop(key, None)
        if design is None:
            terms = self._terms(days, first_day, last_day)
            design = DesignMatrix(terms, terms.T @ terms)
        self._designs[key] = design
        if len(self._designs) > DESIGN_CACHE_SIZE:
            del self._designs[next(iter(self._designs))]
        return design

    def _terms(self, days: np.ndarray, first_day: int, last_day: int) -> np.ndarray:
        """Build the regressors: level, slope, changepoints, weekly and yearly Fourier terms, and holidays."""
        years = (days - first_day) / YEAR_DAYS
        history_years = (last_day - first_day) / YEAR_DAYS
        changepoints = np.arange(1, CHANGEPOINTS + 1) * (
            history_years * CHANGEPOINT_RANGE / CHANGEPOINTS
        )
        holiday_indicators = np.zeros((len(days), self._holiday_count))
        _, row_indices, holiday_indices = np.intersect1d(
            days, self._holiday_days, return_indices=True
        )
        holiday_indicators[row_indices, self._holiday_columns[holiday_indices]] = 1.0
        return np.column_stack(
            [
                np.ones(len(days)),
                years,
                np.maximum(years[:, None] - changepoints, 0.0),
                _fourier_terms(days, 7, self._weekly_harmonics),
                _fourier_terms(days, YEAR_DAYS, self._yearly_harmonics),
                holiday_indicators,
            ]
        )

    def _variances(self, settings: Record) -> np.ndarray:
        """Return the prior variances, cached because products share the same candidate settings."""
        key = (settings["trend_flexibility"], settings["seasonality_strength"])
        if key not in self._prior_variances:
            if len(self._prior_variances) == PRIOR_CACHE_SIZE:
                self._prior_variances.clear()
            self._prior_variances[key] = self._priors(settings) ** 2
        return self._prior_variances[key]

    def _priors(self, settings: Record) -> np.ndarray:
        """Return the prior standard deviations. Higher yearly harmonics shrink more, as histories span few years."""
        strength = settings["seasonality_strength"]
        yearly_priors = (
            YEARLY_PRIOR * strength / np.arange(1, self._yearly_harmonics + 1)
        )
        return np.concatenate(
            [
                [LEVEL_PRIOR, SLOPE_PRIOR],
                np.full(
                    CHANGEPOINTS, CHANGEPOINT_PRIOR * settings["trend_flexibility"]
                ),
                np.full(2 * self._weekly_harmonics, WEEKLY_PRIOR * strength),
                yearly_priors,
                yearly_priors,
                np.full(self._holiday_count, HOLIDAY_PRIOR),
            ]
        )
