"""A linear autoregression pooled across all products, fitted in closed form in a single pass."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import array_sum, min_max_inverse
from tillcast.operators.series import last_values

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PooledAutoregression:
    """Predicts a scaled value from its lags; ``weights`` are ordered from the oldest lag to the newest."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, scaled_df: DataFrame, lookback: int) -> "PooledAutoregression":
        """Fit least squares on all sliding windows of the ``scaled`` series, which must be longer than ``lookback``.

        Each partition is reduced to one small cross-product matrix, and Spark sums these matrices.
        If the solution is not unique, the minimum-norm solution is returned.
        """
        width = lookback + 2

        def sum_cross_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((width, width))
            for batch in batches:
                for series in batch.column(0):
                    windows = sliding_window_view(
                        series.values.to_numpy(), lookback + 1
                    )
                    examples = np.column_stack([np.ones(len(windows)), windows])
                    moments += examples.T @ examples
            yield pa.record_batch(
                {"cell": np.arange(width * width), "moment": moments.ravel()}
            )

        partial_sums_df = scaled_df.select("scaled").mapInArrow(
            sum_cross_products, "cell bigint, moment double"
        )
        moments = np.zeros((width, width))
        for cell, moment in (
            partial_sums_df.groupBy("cell").agg(F.sum("moment")).collect()
        ):
            moments.flat[cell] = moment
        pseudoinverse = np.linalg.pinv(
            moments[:-1, :-1], rcond=RANK_TOLERANCE, hermitian=True
        )
        intercept, *weights = (pseudoinverse @ moments[:-1, -1]).tolist()
        return cls(intercept, tuple(weights))

    def roll_forward(self, steps: int) -> Column:
        """Recursively forecast demand ``steps`` ahead, clipping each scaled prediction at zero before reusing it."""
        lookback = len(self.weights)
        weights = F.lit(list(self.weights))

        def append_next(acc: Column, step: Column) -> Column:
            terms = F.zip_with(
                F.slice(acc, step, lookback),
                weights,
                lambda value, weight: value * weight,
            )
            return F.array_append(
                acc, F.greatest(self.intercept + array_sum(terms), F.lit(0.0))
            )

        series = F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)),
            last_values(F.col("scaled"), lookback),
            append_next,
        )
        scaled_forecast = F.slice(series, lookback + 1, steps)
        return F.transform(
            scaled_forecast,
            lambda value: min_max_inverse(value, F.col("lowest"), F.col("highest")),
        )
