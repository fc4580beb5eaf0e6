"""Date expressions that are independent of the session time zone."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column
from tillcast.functions.numeric import NOISE_FLOOR

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(to_date(timestamp), "month")


def format_year_month(day: ColumnOrName) -> Column:
    return F.date_format(day, "yyyy-MM")


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year."""
    return F.date_part(F.lit("YEAROFWEEK"), as_column(day))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps, regardless of calendar day boundaries."""
    return F.date_part(F.lit("DAY"), end - start)


def week_number(day: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the 1-based week number of ``day``, counting seven-day periods from ``start_date``."""
    return (F.floor(F.datediff(day, start_date) / 7) + 1).cast("int")


def _build_cyclical_lookup(func, period: int) -> list[float]:
    """Build a sine or cosine lookup table for positions 0 to ``period`` inclusive."""
    values = (func(2 * math.pi * step / period) for step in range(period + 1))
    return [value if abs(value) >= NOISE_FLOOR else 0.0 for value in values]


def _encode_cyclical(func, position: Column, period: int) -> Column:
    return F.get(F.lit(_build_cyclical_lookup(func, period)), position)


def calendar_features(day: Column) -> dict[str, Column]:
    """Return calendar feature expressions keyed by name. All are known in advance of the date."""
    weekday, month = F.weekday(day), F.month(day)
    return {
        "day_of_week": weekday,
        "day_of_month": F.dayofmonth(day),
        "month": month,
        "year": F.year(day),
        "week_of_year": F.weekofyear(day),
        "day_of_year": F.dayofyear(day),
        "is_weekend": (weekday >= SATURDAY).cast("int"),
        "is_saturday": (weekday == SATURDAY).cast("int"),
        "sin_dow": _encode_cyclical(math.sin, weekday, 7),
        "cos_dow": _encode_cyclical(math.cos, weekday, 7),
        "sin_month": _encode_cyclical(math.sin, month, 12),
        "cos_month": _encode_cyclical(math.cos, month, 12),
    }


def calendar_matrix(epoch_days: np.ndarray) -> np.ndarray:
    """Compute :func:`calendar_features` as a NumPy matrix, for models that run inside a task.

    ``epoch_days`` holds days since 1970-01-01. The result has one column per feature.
    """
    dates = pa.array(epoch_days.astype(np.int32), pa.date32())
    extractors = (
        pc.day_of_week,
        pc.day,
        pc.month,
        pc.year,
        pc.iso_week,
        pc.day_of_year,
    )
    date_parts = [extract(dates).to_numpy() for extract in extractors]
    weekday, month = date_parts[0], date_parts[2]
    cycles = ((weekday, 7), (month, 12))
    cyclical_features = [
        np.take(_build_cyclical_lookup(func, period), position)
        for position, period in cycles
        for func in (math.sin, math.cos)
    ]
    return np.column_stack(
        [*date_parts, weekday >= SATURDAY, weekday == SATURDAY, *cyclical_features]
    )
