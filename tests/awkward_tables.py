"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately malformed export lines.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import INF, NAN, make_demand_rows, line
from tillcast.settings import TRAINING_CUTOFF, backtest_cutoffs

HOLDOUT_END = TRAINING_CUTOFF + timedelta(days=30)

# Codes that are sensitive to trimming, type inference, CSV quoting or comparison by UTF-16 code unit.
EDGE_CASE_CODES = [
    "007",
    " w1 ",
    "W1",
    "w1",
    'a,"b"',
    "",
    "two\nlines\r\n",
    "back\\slash\\",
    "#1",
    "null",
    "～",
    "😀",
]


def _generate_invoice_lines(rng: random.Random, count: int) -> list[tuple]:
    pads = ["", "", "", " ", "\t", "\xa0", "　\n", " "]

    def perturb_key(text: str | None) -> str | None:
        return (
            None
            if text is None
            else rng.choice(pads) + rng.choice([text, text.lower()]) + rng.choice(pads)
        )

    def generate_line() -> tuple:
        timestamp = datetime(2010, 12, 1) + timedelta(
            days=rng.randrange(360), minutes=rng.choice([0, 90, 780, 1439])
        )
        return (
            perturb_key(
                rng.choice(
                    [
                        None,
                        "",
                        "C17",
                        "AC1",
                        *(str(rng.randrange(400)) for _ in range(8)),
                    ]
                )
            ),
            perturb_key(
                rng.choice(
                    [
                        None,
                        "",
                        "POST",
                        "É1",
                        "B 2",
                        "😀",
                        *["0000417A", "A1"] * 8,
                        f"{rng.randrange(20):04}",
                    ]
                )
            ),
            rng.choice(
                [None, None, "", " ", "MUG", "mug", "～ JUG", "😀 JUG", "😀" * 40]
            ),
            rng.choice([None, 0, -3, 50, 51, 10**9, *range(1, 20)]),
            rng.choice([None, *[timestamp] * 20]),
            rng.choice([None, 0.0, -0.0, -1.5, 0.001, *[2.5, 0.85, 19.99] * 6]),
            rng.choice(
                [None, None, 0, 17, *(rng.randrange(150, 200) for _ in range(4))]
            ),
            rng.choice(
                [
                    None,
                    "",
                    "ALL",
                    "Brévane",
                    "brévane",
                    "Corvessa ",
                    "Dunhollow",
                    f"Land {rng.randrange(9)}",
                ]
            ),
        )

    lines = [generate_line() for _ in range(count)]
    return lines + rng.sample(lines, count // 10)


def _build_edge_case_lines() -> list[tuple]:
    latest = datetime(2011, 12, 1, 6, 30)
    return [
        line(customer_id=None, invoice_date=latest),
        line(customer_id=1170, invoice_date=latest - timedelta(hours=13)),
        line(customer_id=1171, invoice_date=latest - timedelta(days=90)),
        line(
            customer_id=1172,
            invoice_date=latest - timedelta(days=90) + timedelta(microseconds=1),
        ),
        line(
            customer_id=1173,
            invoice=None,
            quantity=None,
            invoice_date=datetime(2011, 3, 27, 1, 30),
        ),
        line(customer_id=1174, invoice_date=None),
        line(
            stock_code=None,
            invoice_date=datetime(2010, 3, 14, 23, 59, 59),
            country="Corvessa",
        ),
        line(stock_code=None, invoice_date=datetime(2010, 3, 15), country="Corvessa"),
        line(
            invoice_date=datetime(2011, 9, 14, 23, 59, 59, 999999), country="Corvessa"
        ),
        line(invoice_date=datetime(2011, 9, 15), country="Corvessa"),
        line(stock_code="NAMELESS", description=None, quantity=10**9, price=1e3),
        line(stock_code="UNDATED", invoice_date=None, quantity=10**9, price=1e4),
        line(stock_code="TIE", description="😀", invoice_date=None),
        line(stock_code="TIE", description="～", invoice_date=None),
        line(
            stock_code="TIE", description=None, invoice=None, quantity=10**9, price=1e3
        ),
        *[line(invoice="HOT")] * 500,
    ]


def _build_export_lines() -> list[tuple]:
    def format_row(
        quantity="1",
        time="2011-03-04 09:05:00",
        price="1.5",
        customer="12.0",
        description="MUG",
    ) -> str:
        return f"007, a1 ,{description},{quantity},{time},{price},{customer},Brévane"

    quantities = [
        "-0",
        "+1",
        " 1",
        "1.0",
        "١",
        "1e3",
        '"7"',
        str(2**63),
        str(-(2**63)),
        "-",
    ]
    prices = [
        "-2",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        '"2,40"',
        "9" * 400,
        "1d",
        "01.50",
    ]
    customers = [
        "012",
        "12.00",
        "12.5",
        "-12",
        "nan",
        str(2**63),
        "0" * 30 + "5",
        '"5\n"',
    ]
    days = ["2011-02-29", "2012-02-29", "2011-03-27", "2011-3-4", "0000-01-01"]
    csv_lines = [
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
        *[
            "",
            ",,,,,,,",
            ",,,,,,",
            ",,,,,,,,",
            '"","","","","","","",""',
            "-- page --",
            "#,,,,,,,",
            format_row(),
            format_row(),
        ],
        *(
            format_row(description=text)
            for text in [
                '"A, ""B"""',
                '""""',
                '9" POT',
                '"OPEN',
                '"A"B',
                ' "A"',
                '"A" ',
                "\\",
            ]
        ),
        *(
            format_row(description=text)
            for text in ['"' + 'x""' * 30_000 + '"', "y" * 100_000, '"A\nB"', "😀", " "]
        ),
        *(format_row(quantity=text) for text in quantities),
        *(format_row(price=text) for text in prices),
        *(format_row(customer=text) for text in customers),
        *(format_row(time=f"{day} 01:30:00") for day in days),
        *(
            format_row(time=f"2011-03-04{time}")
            for time in ["", " 24:00:00", " 23:59:60", "T09:05:00", " 09:05:00.1"]
        ),
        *(
            format_row(time=f"{day} 00:00:00")
            for day in ["1582-10-10", "0001-01-01", "9999-12-31"]
        ),
    ]
    return [
        (index, "branch.csv", index + 1, text) for index, text in enumerate(csv_lines)
    ]


def _generate_demand_history(rng: random.Random) -> list[tuple]:
    def sample_demand(n_days: int, level: int = 20) -> list[int]:
        return [
            0 if day % 7 == 3 else rng.randrange(1, 2 * level) for day in range(n_days)
        ]

    rows = [
        *make_demand_rows("ZERO", [0] * 400, HOLDOUT_END),
        *make_demand_rows("FLAT", [7] * 370 + [9] * 30, HOLDOUT_END),
        *make_demand_rows(
            "HUGE", [10**6 + units for units in sample_demand(400)], HOLDOUT_END
        ),
        *make_demand_rows(
            "SPIKE", [*sample_demand(200), 10**7, *sample_demand(199)], HOLDOUT_END
        ),
        *make_demand_rows(
            "GAPS",
            [rng.choice([units, units, units, None]) for units in sample_demand(500)],
            HOLDOUT_END,
        ),
        *make_demand_rows(
            "PAUSED",
            [*sample_demand(250), *[None] * 200, *sample_demand(45)],
            HOLDOUT_END,
        ),
        *make_demand_rows("FALLING", list(range(400, 0, -2)), TRAINING_CUTOFF),
        *make_demand_rows("ENDED", sample_demand(300), date(2011, 6, 1)),
        *make_demand_rows(
            "RESUMED",
            [*sample_demand(300), *[None] * 25, *sample_demand(20)],
            HOLDOUT_END,
        ),
        *make_demand_rows("UNBORN", sample_demand(10), HOLDOUT_END),
    ]
    for length in (1, 2, 6, 7, 28, 29, 30, 31, 37, 38):
        rows += make_demand_rows(
            f"SHORT{length}", sample_demand(length + 30), HOLDOUT_END
        )
    # These series are eligible only because of their long holdout period.
    for length in (0, 1, 30, 31, 59, 60, 61, 70, 71, 75, 76):
        rows += make_demand_rows(
            f"YOUNG{length}",
            sample_demand(length + 200),
            TRAINING_CUTOFF + timedelta(days=200),
        )
    for code in EDGE_CASE_CODES:
        rows += make_demand_rows(
            code, sample_demand(220, rng.randrange(2, 50)), HOLDOUT_END
        )
    rng.shuffle(rows)
    return [
        (day, code, f"{'😀' * 25} {code} {day.month}", units)
        for day, code, _, units in rows
    ]


def _generate_predictions(
    rng: random.Random, cutoff: date, models: list[str], horizon_days: int
) -> list[tuple]:
    rows = []
    for model in models:
        for code in [
            *EDGE_CASE_CODES,
            "ZERO",
            "FLAT",
            "SHORT7",
            "UNBORN",
            "NEW",
            "SINGLE",
        ]:
            for step in range(1, 2 if code == "SINGLE" else horizon_days + 1):
                actual, predicted = float(rng.randrange(-1, 30)), rng.uniform(-5, 40)
                if code in ("ZERO", "FLAT"):
                    actual, predicted = 0.0, {"ZERO": 0.0, "FLAT": 0.1}[code]
                elif code == "W1":
                    predicted = float(round(predicted / 10))
                if rng.random() < 0.1:
                    actual, predicted = (
                        rng.choice([value, None, NAN, INF, -INF])
                        for value in (actual, predicted)
                    )
                day = cutoff + timedelta(days=step)
                rows.append(
                    (day, code, model, actual, NAN if model == "broken" else predicted)
                )
    return rows


def _generate_forecast_runs(rng: random.Random) -> list[tuple]:
    def generate_entries(prefix: str, names: list, values: list) -> list | None:
        entries = [
            {f"{prefix}_name": rng.choice(names), f"{prefix}_value": rng.choice(values)}
            for _ in range(6)
        ]
        return rng.choice([None, [], [None, *entries], entries, entries])

    metric_names = [
        None,
        "",
        "MAE",
        "mae",
        " mae",
        "val_mae",
        "VAL_MAE",
        "val_MAE",
        "holdout_mae",
        "sMAPE",
        "Rmse",
    ]
    metric_values = [None, NAN, INF, -INF, 0.1 + 0.2, 0.1 + 0.2, 2.0, 1e300]
    return [
        (
            rng.choice(["a:b/", "a?b*", "😀 ", "../", "x" * 300]) + str(run_index),
            rng.choice(
                [
                    "weekly",
                    "weekly",
                    "Weekly",
                    "küche/1",
                    "",
                    "007",
                    "a=b",
                    f"solo {run_index}",
                ]
            ),
            datetime(2011, 3, 27, rng.choice([0, 1, 2]), 30),
            rng.random() < 0.2,
            rng.choice([None, "", "named"]),
            rng.choice(["additive", "sequence"]),
            rng.choice([7, 30]),
            rng.choice([None, 14]),
            rng.choice([None, date(2011, 3, 4)]),
            generate_entries(
                "param", [None, "", "lr", "LR", "depth"], [None, "", "0.1", '{"a": 1}']
            ),
            generate_entries("metric", metric_names, metric_values),
            generate_entries("metric", metric_names, metric_values),
            generate_entries(
                "tag",
                [None, "run_name", "owner", " note"],
                [None, "", "NaN", "line\nbreak"],
            ),
        )
        for run_index in range(120)
    ]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 200

    invoice_lines = _generate_invoice_lines(rng, 2000) + _build_edge_case_lines()
    redelivered = [
        (f" {row[0].lower()}" if row[0] else row[0], *row[1:])
        for row in rng.sample(invoice_lines, 150)
    ]
    uploads = [
        (
            upload_id,
            TRAINING_CUTOFF - timedelta(days=day),
            code,
            rng.choice([0.0, -0.0, 2.5, 7.0]),
        )
        for upload_id in range(-2, 20)
        for code in rng.sample(["FLAT", "W1", "w1", "GAPS", "NEW", ""], 2)
        for day in rng.sample(range(130), 40)
    ]
    invalid_rows = [
        (None, "W1", 1.0),
        (TRAINING_CUTOFF, None, 1.0),
        (None, None, None),
        (None, None, NAN),
    ]
    invalid_rows += [
        (date(1969, 12, 31), "OLD", units) for units in (None, NAN, INF, -INF, -1.0)
    ]
    uploads += [(upload_id, *row) for upload_id, row in enumerate(invalid_rows)] + [
        (2, None, None, None),
        uploads[-1],
    ]
    models = ["additive", "sequence", "boosted", "baseline", "Additive", "broken"]
    backtest = [
        (window, *row)
        for window, cutoff in backtest_cutoffs().items()
        for row in _generate_predictions(rng, cutoff, [*models, f"only {window}"], 30)
    ]
    holdout = [
        (*row, *(rng.choice([None, NAN, INF, -2.0, 3.5]) for _ in range(2)))
        for row in _generate_predictions(
            rng, TRAINING_CUTOFF, [*models, "production", "candidate", "a/b"], 56
        )
    ]
    stock_counts = [
        (
            count_id,
            rng.choice([*EDGE_CASE_CODES[1:], "ZERO", "FLAT", "UNPLANNED"]),
            datetime(2011, 11, rng.randrange(1, 4)),
            rng.choice([None, -5, 0, 1, rng.randrange(400), rng.randrange(400)]),
        )
        for count_id in range(200)
    ]
    churn_requests = [
        (
            request_id,
            rng.choice([None, -1, 0, 10, 400, 2**31 - 1]),
            rng.choice([None, 0, 1, 5, 2**62]),
            *(
                rng.choice([None, NAN, INF, -1.0, 0.0, 0.0, 50.0, 50.0, 1e300])
                for _ in range(2)
            ),
        )
        for request_id in range(300)
    ]
    return {
        "invoice_lines": invoice_lines,
        "invoice_deliveries": [
            (rng.choice([1, 2, 5, 40]), *row)
            for row in _generate_invoice_lines(rng, 300) + redelivered * 2
        ],
        "invoice_exports": _build_export_lines(),
        "service_codes": [("POST",), ("BANK CHARGES",)],
        "shop_holidays": [
            (date(2010, 11, 22), "Fair"),
            (date(2011, 11, 21), "Fair"),
            (date(2011, 11, 28), "New"),
        ],
        "demand_history": _generate_demand_history(rng),
        "demand_uploads": uploads,
        "backtest_predictions": add_duplicates(backtest),
        "holdout_predictions": add_duplicates(holdout),
        "stock_counts": add_duplicates(stock_counts),
        "churn_requests": churn_requests,
        "forecast_runs": _generate_forecast_runs(rng),
    }
