"""Tests for column expressions against hand-calculated values."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, create_df, collect_rows
from tillcast.functions import accuracy, dates, numeric, statistics, stock, text


def evaluate(spark, expression, rows, schema) -> list:
    return [
        row[0]
        for row in collect_rows(create_df(spark, rows, schema).select(expression))
    ]


def error(spark, metric_name, actual, predicted) -> float:
    metric = accuracy.get_metric(metric_name)(F.col("y"), F.col("p"))
    return evaluate(spark, metric, zip(actual, predicted), "y double, p double")[0]


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITE_SPACE) == {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }


def test_normalise_code_trims_only_surrounding_whitespace(spark):
    codes = [f"{space}a{space}1{space}" for space in text.WHITE_SPACE]
    codes += ["007", "\N{ZERO WIDTH SPACE}é", " ", "~ ", None]
    expected = [f"A{space}1" for space in text.WHITE_SPACE] + [
        "007",
        "\N{ZERO WIDTH SPACE}É",
        "",
        "~",
        None,
    ]
    assert (
        evaluate(spark, text.normalise_code("code"), zip(codes), "code string")
        == expected
    )


def test_partition_values_stay_unique_when_sanitised_names_collide(spark):
    names = ["a/b", "a:b", "A_b", "a_b", "", "x" * 500, "x" * 501]
    partition_values = evaluate(
        spark, text.safe_partition_value("name"), zip(names), "name string"
    )
    assert len({value.lower() for value in partition_values}) == len(names)
    assert all(
        value.replace("-", "").replace("_", "").isalnum() and len(value) < 200
        for value in partition_values
    )


def test_is_finite_is_false_for_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, NAN, INF, -INF]
    assert evaluate(spark, numeric.is_finite("x"), zip(values), "x double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_ceil_units_ignores_floating_point_error(spark):
    assert evaluate(
        spark, numeric.ceil_units("x"), zip([0.1 * 3 * 10, 3.00001, 0.0]), "x double"
    ) == [3, 4, 0]


def test_elapsed_days_ignores_date_boundaries_and_dst(spark):
    intervals = [
        (datetime(2011, 1, 1, 20), datetime(2011, 1, 2, 9)),
        (datetime(2011, 3, 26, 12), datetime(2011, 3, 27, 12)),
        (datetime(2011, 10, 29, 12, 30), datetime(2011, 10, 30, 12)),
    ]
    days = dates.elapsed_days(F.col("a"), F.col("b"))
    assert evaluate(spark, days, intervals, "a timestamp_ntz, b timestamp_ntz") == [
        0,
        1,
        0,
    ]


def test_iso_year_at_calendar_year_boundaries(spark):
    days = [date(2011, 1, 1), date(2011, 1, 3), date(2012, 12, 31)]
    assert evaluate(spark, dates.iso_year("day"), zip(days), "day date") == [
        2010,
        2011,
        2013,
    ]


@pytest.mark.parametrize(
    ("name", "actual", "predicted", "expected"),
    [
        ("MAE", [0, 10, 20, 0, 50], [2, 12, 18, 0, 48], 1.6),
        ("rmse", [0, 10, 20, 0, 50], [2, 12, 18, 0, 48], math.sqrt(3.2)),
        ("mape", [0, 10, 20, 0, 50], [2, 12, 18, 0, 48], (20 + 10 + 4) / 3),
        ("mape", [0, 0], [1, 2], 0),
        ("mape_epsilon", [0], [1], 1e7),
        ("sMAPE", [0, 0, 10], [5, 0, 30], 100),
        ("wmape", [10, 20, 30], [12, 18, 33], 700 / 60),
        ("wmape", [0, 0, 100, 0, 50], [2, 1, 95, 3, 48], 1300 / 150),
        ("wmape", [0, 0], [0, 0], 0),
        ("wmape", [0, 0], [0, 1], 100),
        *((name, [], [], 0) for name in accuracy.METRICS),
    ],
)
def test_error_metrics(spark, name, actual, predicted, expected):
    assert error(spark, name, actual, predicted) == pytest.approx(expected)


def test_unknown_metric_raises():
    with pytest.raises(ValueError, match="r2"):
        accuracy.get_metric("r2")


def test_kolmogorov_tail_matches_reference_values(spark):
    reference = {
        0.0: 1.0,
        0.05: 1.0,
        0.5: 0.963945,
        0.999999: 0.270001,
        1.0: 0.27,
        1.358099: 0.05,
        1.627624: 0.01,
        40.0: 0.0,
    }
    tail_probabilities = evaluate(
        spark, statistics.kolmogorov_tail(F.col("x")), zip(reference), "x double"
    )
    assert tail_probabilities == pytest.approx(list(reference.values()), abs=1e-6)


def test_ks_p_value_handles_very_large_and_empty_samples(spark):
    samples = [
        (89 / 1500, 1500, 1500),
        (1e-3, 10**12, 10**12),
        (0.0, 0, 0),
        (0.0, 5, 0),
    ]
    p_value = statistics.ks_p_value(F.col("d"), F.col("n"), F.col("m"))
    actual = evaluate(spark, p_value, samples, "d double, n bigint, m bigint")
    assert actual == pytest.approx([0.010178, 0, 1, 1], abs=1e-6)


def test_z_scores():
    assert [stock.z_score(level) for level in (0.5, 0.95, 0.99)] == pytest.approx(
        [0, 1.644854, 2.326348], abs=1e-6
    )
    for level in (0.2, 1.0, 1.05, NAN):
        with pytest.raises(ValueError, match="service level"):
            stock.z_score(level)


def test_stock_levels(spark):
    safety_stock = stock.safety_stock(
        F.col("std"), F.lit(7), F.lit(stock.z_score(0.95))
    )
    levels = F.array(
        safety_stock,
        *(
            stock.required_stock(F.lit(days), F.col("mean"), safety_stock)
            for days in (7, 21)
        ),
    )
    actual = evaluate(
        spark, levels, [(20.0, 10.0), (20.0, 0.0)], "mean double, std double"
    )
    assert actual == [[44, 184, 464], [0, 140, 420]]


def test_risk_levels(spark):
    cases = {
        (100, 150, 20): "HIGH",
        (30, 30, 40): "HIGH",
        (100, 115, 70): "MEDIUM",
        (100, 102, 20): "LOW",
        (0, 50, 0): "LOW",
        (10, 0, 0): "LOW",
    }
    historical_mean = F.col("past")
    mean = F.col("mean")
    std = F.col("std")
    level = stock.risk_level(
        stock.surge_factor(mean, historical_mean), stock.variation(mean, std)
    )
    assert evaluate(
        spark, level, cases, "past double, mean double, std double"
    ) == list(cases.values())
