"""The production model: a per-product blend of the additive and sequence forecasters, equally weighted unless tuned."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import explode_named_values
from tillcast.models.additive import AdditiveForecaster
from tillcast.models.per_product import ProductForecaster
from tillcast.models.sequence import SequenceForecaster
from tillcast.operators import series
from tillcast.operators.blending import EQUAL_WEIGHT, blend

OK = "ok"
SHORT_HISTORY = "short_history"
FAILED = "failed"

DEFAULT_SETTINGS = {
    **AdditiveForecaster.default_settings,
    **SequenceForecaster.default_settings,
    "additive_weight": EQUAL_WEIGHT,
}
SETTINGS_SCHEMA = "stock_code string, trend_flexibility double, seasonality_strength double, lookback int, additive_weight double"


def with_settings(packed_df: DataFrame, tuned_df: DataFrame | None = None) -> DataFrame:
    """Add one column per setting, using the product's value from ``tuned_df`` and falling back to the default."""
    defaults = {name: F.lit(value) for name, value in DEFAULT_SETTINGS.items()}
    if tuned_df is None:
        return packed_df.withColumns(defaults)
    tuned = {
        name: F.coalesce(name, default)
        for name, default in defaults.items()
        if name in tuned_df.columns
    }
    return packed_df.join(
        tuned_df.select("stock_code", *tuned), "stock_code", "left"
    ).withColumns(defaults | tuned)


def fit_statuses(
    forecasts_df: DataFrame, min_rows: Mapping[str, int], *passthrough_cols: str
) -> DataFrame:
    """Return one row per product and model with its fit status: ``ok``, ``short_history`` or ``failed``."""

    def get_status(model: str) -> Column:
        is_too_short = F.col("history_rows") < min_rows[model]
        return (
            F.when(is_too_short, SHORT_HISTORY)
            .when(F.col(model).isNull(), FAILED)
            .otherwise(OK)
        )

    statuses = explode_named_values(
        "model_name", "status", {model: get_status(model) for model in min_rows}
    )
    return forecasts_df.select(
        "stock_code", "history_rows", statuses, *passthrough_cols
    )


@dataclass(frozen=True)
class HybridForecaster:
    """Blends the additive and sequence forecasters. Fitted models are a DataFrame with one row per product."""

    additive: AdditiveForecaster
    sequence: SequenceForecaster = field(default_factory=SequenceForecaster)

    @property
    def components(self) -> tuple[ProductForecaster, ...]:
        return self.additive, self.sequence

    def min_rows(self) -> dict[str, int]:
        """Return the minimum number of history rows each component needs with its default settings."""
        return {
            model.name: model.min_rows(model.default_settings)
            for model in self.components
        }

    def fit(
        self, packed_df: DataFrame, cutoff: date, tuned_df: DataFrame | None = None
    ) -> DataFrame:
        """Fit both components and return each product's settings, models, cutoff and forecast ``targets``."""
        return with_settings(
            series.assert_no_holdout_leakage(packed_df, cutoff), tuned_df
        ).select(
            "stock_code",
            F.lit(cutoff).alias("cutoff"),
            F.size("history").alias("history_rows"),
            *DEFAULT_SETTINGS,
            *(
                model.fit(F.struct(*model.default_settings)).alias(model.name)
                for model in self.components
            ),
            "targets",
        )

    def predict(self, models_df: DataFrame) -> DataFrame:
        """Return both predictions, their blend and the additive interval per target, for products with both models."""
        dates = F.col("targets.demand_date")
        forecasts_df = models_df.withColumns(
            {
                model.name: model.predict(F.col(model.name), dates)
                for model in self.components
            }
        )
        daily_df = series.explode_targets(
            forecasts_df,
            {
                "additive_prediction": "additive.predicted",
                "sequence_prediction": "sequence.predicted",
                "lower_bound": "additive.lower",
                "upper_bound": "additive.upper",
            },
            keep=list(DEFAULT_SETTINGS),
        )
        return daily_df.withColumn("predicted_demand", blend(F.col("additive_weight")))

    def component_forecasts(self, packed_df: DataFrame) -> DataFrame:
        """Add a column of target predictions named after each component, without retaining the fitted models."""
        return packed_df.withColumns(
            {model.name: model.forecast()["predicted"] for model in self.components}
        )
