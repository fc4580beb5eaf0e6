"""Default business settings. Each job accepts the settings it uses as arguments."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import date, timedelta

from tillcast.errors import LeakageError

# Models are trained on demand up to this date; later dates form the holdout set.
TRAINING_CUTOFF = date(2011, 11, 9)
HORIZON_DAYS = 30
VALIDATION_DAYS = 30

# Minimum number of days with sales for a product to be eligible for forecasting.
MIN_ACTIVE_DAYS = 150

# Customers with no purchases for more than this many days are considered churned.
CHURN_AFTER_DAYS = 90

FIRST_WINDOW = "Window_1"
VALIDATION_WINDOW = "Window_3"
PRODUCTION_MODEL = "production"
UNKNOWN_PRODUCT = "UNKNOWN PRODUCT"
SEED = 42


def backtest_cutoffs(
    cutoff: date = TRAINING_CUTOFF, horizon_days: int = HORIZON_DAYS, windows: int = 3
) -> dict[str, date]:
    """Map consecutive backtest windows to their training cutoff dates. The last window ends at ``cutoff``."""
    return {
        f"Window_{index + 1}": cutoff - timedelta(days=horizon_days * (windows - index))
        for index in range(windows)
    }


@dataclass(frozen=True)
class SalesSelection:
    """Sales filters for a report. Dates are inclusive; None disables a filter and an empty list matches nothing."""

    countries: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None


ALL_SALES = SalesSelection()


@dataclass(frozen=True)
class ProductScope:
    """Product filters for a job. By default, selects all products with sales on at least ``min_active_days`` days.

    ``stock_codes`` restricts the scope to specific products, and ``top_products`` keeps the top N by demand.
    """

    min_active_days: int = MIN_ACTIVE_DAYS
    stock_codes: Sequence[str] = ()
    top_products: int | None = None

    def __post_init__(self) -> None:
        if self.top_products is not None and self.top_products < 1:
            raise ValueError(
                f"At least one top product must be kept, not {self.top_products}"
            )


ALL_ELIGIBLE_PRODUCTS = ProductScope()
ALL_PRODUCTS = ProductScope(min_active_days=0)


@dataclass(frozen=True)
class ModelWeights:
    """Relative weight of each forecaster in an ensemble. Weights do not need to sum to 1."""

    additive_weight: float = 1.0
    sequence_weight: float = 1.0
    boosted_weight: float = 1.0
    baseline_weight: float = 1.0

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.by_model():
            raise ValueError(
                f"Weights cannot be negative, and one must be positive: {self}"
            )

    def by_model(self) -> dict[str, float]:
        """Return the positive weights, keyed by model name."""
        return {
            name.removesuffix("_weight"): weight
            for name, weight in asdict(self).items()
            if weight > 0
        }


EQUAL_MODEL_WEIGHTS = ModelWeights()


TUNING_METRICS = ("mae", "rmse", "smape")


@dataclass(frozen=True)
class TuningSearch:
    """Validation metric to minimize and hyperparameter values to try in addition to the defaults.

    Falls back to the forecaster's own grid where no values are given.
    """

    metric: str = "mae"
    trend_flexibility: Sequence[float] = ()
    seasonality_strength: Sequence[float] = ()
    lookback: Sequence[int] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "metric", self.metric.lower())
        if self.metric not in TUNING_METRICS:
            raise ValueError(
                f"Unknown tuning metric {self.metric!r}; choose from {', '.join(TUNING_METRICS)}"
            )
        if any(value <= 0 for values in self.grid().values() for value in values):
            raise ValueError(f"The settings to try must be positive: {self.grid()}")

    def grid(self) -> dict[str, Sequence[float]]:
        return {
            name: values for name, values in asdict(self).items() if name != "metric"
        }


DEFAULT_TUNING_SEARCH = TuningSearch()


@dataclass(frozen=True)
class MonitoringPeriods:
    """Reference and current periods for drift monitoring, with inclusive bounds.

    Periods that are out of order or overlap the holdout are rejected on construction, so a job
    fails before reading any data.
    """

    reference_start: date = date(2011, 1, 1)
    reference_end: date = date(2011, 8, 11)
    current_start: date = date(2011, 8, 12)
    current_end: date = date(2011, 11, 7)
    holdout_after: date = TRAINING_CUTOFF

    def __post_init__(self) -> None:
        if (
            self.reference_start > self.reference_end
            or self.current_start > self.current_end
        ):
            raise ValueError(f"A period ends before it starts: {self}")
        if self.reference_end >= self.current_start:
            raise LeakageError(
                f"The reference period must end before the current one starts: {self}"
            )
        if self.current_end > self.holdout_after:
            raise LeakageError(
                f"Monitoring must not reach into the holdout after {self.holdout_after}"
            )

    def moved_to(self, cutoff: date) -> "MonitoringPeriods":
        """Return a copy with all dates shifted by the same offset so that ``holdout_after`` equals ``cutoff``."""
        offset = cutoff - self.holdout_after
        return MonitoringPeriods(*(day + offset for day in astuple(self)))


MONITORING_PERIODS = MonitoringPeriods()

# Retraining uses a shorter current period: the four full weeks of the validation window.
RETRAINING_PERIODS = MonitoringPeriods(
    reference_end=date(2011, 10, 10), current_start=date(2011, 10, 11)
)


@dataclass(frozen=True)
class StockPolicy:
    """Replenishment policy: supplier lead time, service level (probability of no stockout) and review interval."""

    lead_days: int = 7
    service_level: float = 0.95
    review_days: int = 14

    def __post_init__(self) -> None:
        if self.lead_days < 1:
            raise ValueError(
                f"The lead time must be at least one day, not {self.lead_days}"
            )
        if not 0.5 <= self.service_level < 1:
            raise ValueError(
                f"The service level must lie in [0.5, 1), not {self.service_level}"
            )
        if self.review_days < 0:
            raise ValueError(
                f"The review period cannot be negative: {self.review_days}"
            )


DEFAULT_STOCK_POLICY = StockPolicy()
