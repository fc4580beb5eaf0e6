"""Forecasters that fit a separate small model for each product.

A forecaster implements two steps on NumPy arrays: fitting one series, and predicting given days from
a fitted model. This module wraps them in Arrow UDFs over packed series, so that Spark distributes
the work by product, and a fitted model is a struct that can be stored in any table.
"""

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from itertools import compress, product
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillcast

# Serialise the model code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillcast)

Record = Mapping[str, Any]

# Products fitted per batch: enough to amortise NumPy call overhead, and few enough to fit in the CPU cache.
PRODUCT_BATCH_SIZE = 32

VALUE_ERRORS = (ArithmeticError, LookupError, ValueError)


def _column_to_values(column: pa.Array) -> Sequence[Any]:
    """Convert an Arrow column to row values: NumPy views for numeric and date lists, otherwise Python objects."""
    if not pa.types.is_list(column.type) or pa.types.is_struct(column.type.value_type):
        return column.to_pylist()
    values = (
        column.values.view(pa.int32())
        if pa.types.is_date(column.type.value_type)
        else column.values
    )
    flat_values = values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return [flat_values[start:end] for start, end in zip(offsets, offsets[1:])]


def _safe_per_product_udf(
    row_func: Callable[..., Any],
    result_type: str,
    batch_func: Callable[[list[tuple]], list] | None = None,
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``row_func`` to each row and returns a ``value`` or a ``failure``.

    An error caused by a product's data is recorded for that product and does not affect the others.
    ``batch_func`` is the batched equivalent of ``row_func``. If it fails, the batch is retried row by row.
    """
    output_schema = f"struct<value: {result_type}, failure: string>"
    arrow_type = to_arrow_type(DataType.fromDDL(output_schema))

    def process_row(*args: Any) -> Record:
        try:
            return {"value": row_func(*args)}
        except VALUE_ERRORS as error:
            return {"failure": f"{type(error).__name__}: {error}"}

    def process_batch(rows: list[tuple]) -> list[Record]:
        if batch_func:
            with suppress(*VALUE_ERRORS):
                return [{"value": value} for value in batch_func(rows)]
        return [process_row(*row) for row in rows]

    def per_product(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*map(_column_to_values, columns)))
        batches = (
            rows[start : start + PRODUCT_BATCH_SIZE]
            for start in range(0, len(rows), PRODUCT_BATCH_SIZE)
        )
        with np.errstate(over="raise", divide="raise", invalid="raise"):
            return pa.array(
                [result for batch in batches for result in process_batch(batch)],
                arrow_type,
            )

    return F.arrow_udf(per_product, output_schema)


def _per_product_udf(
    row_func: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Wrap :func:`_safe_per_product_udf` to return only the value, which is null on failure."""
    return lambda *columns: _safe_per_product_udf(row_func, result_type)(*columns)[
        "value"
    ]


class ProductForecaster(ABC):
    """Base class for per-product forecasters. Dates are passed as days since 1970-01-01."""

    name: str
    default_settings: Record
    search_space: Mapping[str, Sequence[Any]]
    model_type: str
    forecast_type: str = "struct<predicted: array<double>>"

    @abstractmethod
    def min_rows(self, settings: Record) -> int:
        """Return the minimum number of history rows needed to fit a model."""

    @abstractmethod
    def learn(
        self, days: np.ndarray, demand: np.ndarray, candidates: Sequence[Record]
    ) -> list[Record]:
        """Fit one model of ``model_type`` for each of the candidate settings."""

    @abstractmethod
    def project(self, model: Record, days: np.ndarray) -> Record:
        """Return a ``forecast_type`` record for days after the model's history."""

    def learn_together(
        self, histories: Sequence[tuple[np.ndarray, np.ndarray]], settings: Record
    ) -> list[Record]:
        """Fit one model per ``(days, demand)`` history. Subclasses can override this to share work across products."""
        return [self.learn(days, demand, [settings])[0] for days, demand in histories]

    def fit(self, settings: Column | None = None) -> Column:
        """Fit a model to a packed series. The result is null if the history is too short or the fit fails."""
        fit_udf = _safe_per_product_udf(self._fit, self.model_type, self._fit_all)
        return fit_udf(*self._history(), self._chosen(settings))["value"]

    def predict(self, model: Column, dates: Column) -> Column:
        """Return a fitted model's forecast for an array of dates."""
        return _per_product_udf(self._predict, self.forecast_type)(model, dates)

    def forecast(self, settings: Column | None = None) -> Column:
        """Fit a packed series and predict its targets in a single round trip to Python."""
        return self.attempt_forecast(settings)["value"]

    def attempt_forecast(self, settings: Column | None = None) -> Column:
        """Return a struct with the :meth:`forecast` in ``value``, or the error message in ``failure``."""

        def fit_and_predict(days, demand, row_settings, target_days):
            return self._predict(self._fit(days, demand, row_settings), target_days)

        def fit_and_predict_batch(rows):
            return [
                self._predict(model, row[-1])
                for model, row in zip(self._fit_all(rows), rows)
            ]

        forecast_udf = _safe_per_product_udf(
            fit_and_predict, self.forecast_type, fit_and_predict_batch
        )
        return forecast_udf(
            *self._history(), self._chosen(settings), F.col("targets.demand_date")
        )

    def searching(self, grid: Mapping[str, Sequence[Any]]) -> Self:
        """Return a copy whose search space uses the values in ``grid`` where given, always including the defaults."""
        forecaster = copy.copy(self)
        forecaster.search_space = {
            name: tuple(
                sorted(
                    {
                        default,
                        *map(type(default), grid.get(name) or self.search_space[name]),
                    }
                )
            )
            for name, default in self.default_settings.items()
        }
        return forecaster

    def try_settings(self) -> tuple[Column, Column]:
        """Return two columns: the settings and ``predicted`` targets of every grid point, and any failure reason.

        Each series is sent to Python once for the whole grid, so candidates can share computation.
        """
        candidates = [
            dict(zip(self.search_space, values))
            for values in product(*self.search_space.values())
        ]

        def predict_candidates(days, demand, target_days):
            return [
                self.project(model, target_days)["predicted"]
                for model in self._learn(days, demand, candidates)
            ]

        grid_search_udf = _safe_per_product_udf(
            predict_candidates, "array<array<double>>"
        )
        result = grid_search_udf(*self._history(), F.col("targets.demand_date"))
        setting_arrays = (
            F.lit([candidate[name] for candidate in candidates]).alias(name)
            for name in self.search_space
        )
        return (
            F.arrays_zip(*setting_arrays, result["value"].alias("predicted")),
            result["failure"],
        )

    def settings(self, **overrides: Any) -> Column:
        """Build a literal settings struct for all products from the defaults and ``overrides``."""
        unknown_keys = overrides.keys() - self.default_settings.keys()
        if unknown_keys or any(value <= 0 for value in overrides.values()):
            raise ValueError(
                f"The {self.name} model takes positive {', '.join(self.default_settings)}, not {overrides}"
            )
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in {**self.default_settings, **overrides}.items()
            )
        )

    def _chosen(self, settings: Column | None) -> Column:
        return self.settings() if settings is None else settings

    def _history(self) -> tuple[Column, Column]:
        return F.col("history.demand_date"), F.col("history.demand")

    def _learn(
        self, days: np.ndarray, demand: np.ndarray, candidates: Sequence[Record]
    ) -> list[Record]:
        if not np.isfinite(demand).all():
            raise FloatingPointError("demand is not finite")
        return self.learn(days, demand, candidates)

    def _fit(
        self, days: np.ndarray, demand: np.ndarray, settings: Record
    ) -> Record | None:
        return (
            self._learn(days, demand, [settings])[0]
            if len(days) >= self.min_rows(settings)
            else None
        )

    def _fit_all(self, rows: Sequence[tuple]) -> list[Record | None]:
        """Fit rows that start with the arguments of :meth:`_fit`, batching valid rows with the first row's settings."""
        settings = rows[0][2]
        batch_mask = [
            row_settings == settings
            and len(days) >= self.min_rows(row_settings)
            and np.isfinite(demand).all()
            for days, demand, row_settings, *_ in rows
        ]
        histories = [row[:2] for row in compress(rows, batch_mask)]
        models = iter(self.learn_together(histories, settings) if histories else [])
        return [
            next(models) if is_batched else self._fit(*row[:3])
            for row, is_batched in zip(rows, batch_mask)
        ]

    def _predict(self, model: Record | None, days: np.ndarray) -> Record | None:
        return None if model is None else self.project(model, days)
