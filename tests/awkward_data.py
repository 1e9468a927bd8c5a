"""Small edge-case tables. All values are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta

from tests.support import make_archive_rows, make_change_row, csv_text, line
from tillworks.sources.order_csv import STANDARD_HEADER

FIELD_VALUES = {
    "order_id": [f"O{i}" for i in range(60)],
    "order_date": [
        "2000-01-01",
        "2021-12-31",
        "2022-02-28",
        "2023-01-01",
        "2023-06-15",
        "2024-02-29",
        "2024-12-31",
    ],
    "ship_date": ["2021-01-01", "2023-01-02", "2024-03-01", "2025-01-03"],
    "ship_mode": ["Ground Saver", "Priority", "PRIORITY"],
    "customer_id": ["C0"] * 8 + [f"C{i}" for i in range(16)],
    "customer_name": [
        "Kim Lee",
        "kim lee",
        "Åsa O'Neil",
        'Bo "B" Ruiz',
        "NA",
        *(f"Buyer {n}" for n in range(6)),
    ],
    "segment": ["Household", "Enterprise"],
    "country": ["Velmarra"],
    "city": ["Lebroum", "#1 Falls", "Crème, Upper"],
    "state": ["Glornivia", "glornivia", "Torvixa", "Atlantis"],
    "postal_code": ["00350", "10680", "0"],
    "region": ["North-East", "NORTH-EAST", "Delta Coast", "o'neil's 3rd isle"],
    "product_id": ["P0"] * 8 + [f"P{i}" for i in range(16)],
    "category": ["Technology", "CAFÉ-BAR stock", "élan  vital", "Desk Goods"],
    "sub_category": ["Displays", "Tapes, Glues", "cables", "Cups & Plates"],
    "product_name": [
        'Rack 24"',
        "Pen, blue",
        "back\\slash\\",
        '\\"',
        '""',
        "Ø ring",
        "NULL",
        "long " * 2000,
    ],
    "sales": [
        "0",
        "0.004",
        "0.005",
        "-0.005",
        "1.005",
        "2.675",
        "-50",
        "50",
        "100",
        "200",
        "99.995",
        "12345678.9999",
    ],
    "quantity": [-2, 0, 1, 2, 3, 8],
    "discount": ["0", "0", "0.1", "0.2", "0.8", "0.8001", "-0.1", "15"],
    "profit": [
        "0",
        "-0.004",
        "0.005",
        "9.996",
        "9.995",
        "10",
        "20",
        "20.005",
        "40",
        "-10",
        "-60",
        "0.201",
        "250",
    ],
}
MAX_AMOUNT = "99999999999999.9999"
BOUNDARY_VALUES = {
    "order_date": ["0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31"],
    "ship_date": ["0001-01-01", "9999-12-31"],
    "sales": [MAX_AMOUNT, f"-{MAX_AMOUNT}", "0.0001"],
    "quantity": [2**31 - 1, -(2**31)],
    "discount": ["999999.9999", "-999999.9999"],
    # Vary the magnitudes, since huge margins that cancel exactly would leave only rounding noise to compare.
    "profit": [MAX_AMOUNT, *(str((-1) ** n * (10**14 - 3**n)) for n in range(24, 30))],
}
PADDING = [" ", "\t", "\xa0", " \xa0\t"]
MULTILINE_AND_UNICODE_TEXTS = [
    "two\nlines",
    "dos\r\nline",
    "old\rmac",
    "\u3000ideographic ",
    "\U0001f600 smile",
    "～ wave",
]
BAD_FIELDS = {
    "row_id": ["x1", "1.5", "99999999999999999999", "NA"],
    "order_date": [
        "2/30/2023",
        "13/1/2023",
        "1/2/23",
        "2023-03-07",
        "2023-02-30",
        "03/07/2023",
        " 3/7/2023 ",
        "NaN",
    ],
    "ship_date": ["pending", "N/A", "2023", "3/7/2023 10:00"],
    "sales": ['"$1,204.50"', "#REF!", " 12.5", "NULL", "123456789012345", '"7.25"'],
    "quantity": ["2.5", "3 pcs", "3000000000", '""'],
    "discount": ["20%", "1234567"],
    "product_name": ['"never closed', "a,b", '" NA "'],
}

SELECTIONS = [
    {"selection_id": 1},
    {"selection_id": 2, "years": [2024], "regions": [], "segments": None},
    {
        "selection_id": 3,
        "years": [2023, 2024, 2023, None],
        "regions": ["North-East", "Delta Coast", None],
    },
    {
        "selection_id": 4,
        "years": [2021, 2024],
        "categories": ["Technology"],
        "ship_modes": ["Priority"],
    },
    {
        "selection_id": 5,
        "regions": ["o'neil's 3rd isle", " North-East"],
        "segments": ["Enterprise"],
    },
    {"selection_id": 6, "regions": [None]},
    {"selection_id": 7, "years": [None]},
    {"selection_id": 8, "years": [2025]},
    {
        "selection_id": 2**40,
        "years": [2000],
        "regions": ["Delta Coast"],
        "categories": ["Desk Goods"],
    },
]
STATE_CODES = [
    {"state": "Glornivia", "state_abbrev": "GO"},
    {"state": "Torvixa", "state_abbrev": "TO"},
]


def random_field_values(rng: random.Random) -> dict:
    values = {name: rng.choice(options) for name, options in FIELD_VALUES.items()}
    for name in FIELD_VALUES:
        is_text = name not in (
            "order_date",
            "ship_date",
            "sales",
            "quantity",
            "discount",
            "profit",
        )
        draw = rng.random()
        if draw < 0.08:
            values[name] = None
        elif is_text and draw < 0.12:
            values[name] = rng.choice(["", *PADDING])
        elif is_text and draw < 0.2:
            values[name] = (
                rng.choice(["", *PADDING]) + values[name] + rng.choice(["", *PADDING])
            )
    return values


def edge_case_feed(rng: random.Random, num_changes: int = 200) -> list[dict]:
    """Build an out-of-order change feed with 20% of the changes duplicated and one redelivered 100 more times."""
    feed = []
    for change_id in range(num_changes):
        received_at = datetime(2025, 1, 30) + timedelta(
            hours=rng.choice([0, 23.99, 48, 49, 700, 720])
        )
        changed_at = received_at - timedelta(
            hours=rng.choice([-3, 0, 24, 24.0001, 300])
        )
        timestamps = (
            rng.choice([None, *[changed_at.isoformat()] * 9]),
            received_at.isoformat(),
        )
        change_type = rng.choice(["insert", "insert", "update", "INSERT"])
        feed.append(
            make_change_row(
                change_id,
                rng.randrange(350, 450),
                change_type,
                *timestamps,
                **random_field_values(rng),
            )
        )
    feed += feed[::5] + feed[:1] * 100
    rng.shuffle(feed)
    return feed


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [line(row_id, **random_field_values(rng)) for row_id in range(400)]
    lines += [
        {**original, "row_id": 2**40 + i} for i, original in enumerate(lines[:10])
    ]
    lines += [
        line(-1 - n, product_id=f"X{n // 2}", product_name=name)
        for n, name in enumerate(MULTILINE_AND_UNICODE_TEXTS)
    ]

    records = [
        csv_text(line(row_id % 100, **random_field_values(rng)))
        for row_id in range(150)
    ]
    bad_records = [
        csv_text(line(1), **{name: text})
        for name, texts in BAD_FIELDS.items()
        for text in texts
    ]
    files = {
        "first.csv": [
            STANDARD_HEADER,
            *records,
            "",
            STANDARD_HEADER,
            "1,2,3",
            "," * 20,
            "," * 21,
        ],
        "sent again.csv": [STANDARD_HEADER, *records[:20]],
        "faulty.csv": [STANDARD_HEADER.lower(), *bad_records],
        "headless.csv": records[:3],
        "bare.csv": [STANDARD_HEADER],
    }
    return {
        "order_lines": lines,
        "order_csv_records": make_archive_rows(files),
        "order_line_feed": edge_case_feed(rng),
        "state_codes": STATE_CODES,
        "filter_selections": SELECTIONS,
    }


def boundary_value_tables(seed: int = 8) -> dict[str, list[dict]]:
    """Build tables with ids, dates and amounts at the limits of their data types."""
    rng = random.Random(seed)
    row_ids = [-(2**63), 2**63 - 1, 2**63 - 2, *range(120)]

    def sample_values() -> dict:
        overrides = {
            name: rng.choice(options)
            for name, options in BOUNDARY_VALUES.items()
            if rng.random() < 0.2
        }
        return {
            **{name: rng.choice(options) for name, options in FIELD_VALUES.items()},
            **overrides,
        }

    timestamps = [
        "1969-12-31T23:59:59.5",
        "2025-01-31T23:59:59.999999",
        "2999-01-01T00:00",
    ]
    feed = [
        make_change_row(
            change_id,
            rng.choice(row_ids[:9]),
            "insert",
            rng.choice(timestamps),
            rng.choice(timestamps),
            **sample_values(),
        )
        for change_id in row_ids[:40]
    ]
    records = [csv_text(line(row_id, **sample_values())) for row_id in row_ids]
    return {
        "order_lines": [line(row_id, **sample_values()) for row_id in row_ids],
        "order_csv_records": make_archive_rows(
            {"limits.csv": [STANDARD_HEADER, *records, "," * 30_000, "\x00" + "," * 20]}
        ),
        "order_line_feed": feed,
        "state_codes": STATE_CODES,
        "filter_selections": [
            *SELECTIONS,
            {"selection_id": -(2**63), "years": [-(2**31), 1, 9999, 2**31 - 1]},
        ],
    }
