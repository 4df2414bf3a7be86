"""Edge-case dataset generator. All values, including the corrupted ones, are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schema

ROW_COUNT = 1500
STORED_AT = datetime(2024, 1, 1, tzinfo=UTC)

COMMON_LABELS = {
    "product_category": ["Phone", "Cases, Bands"],
    "model_name": [
        "Alpha",
        'Beta 13"',
        "Émeraude",
        "Gamma",
        "\uff5e wide",
        "\U0001f4f1 astral",
    ],
    "platform": ["Amazon", "Flipkart", "Corner Shop"],
    "condition": ["New", "New", "Used"],
    "sale_event": ["None", "None", "None", "Spring Sale", "Fête"],
    "stock_status": ["In Stock", "Low Stock", "Out of Stock", "Out of Stock"],
}
DAYS = [
    start + timedelta(days=offset)
    for start in (
        date(2020, 1, 30),
        date(2020, 2, 28),
        date(2020, 12, 31),
        date(2023, 1, 31),
    )
    for offset in range(3)
]
INVALID_DATES = [
    None,
    "",
    "soon",
    "2023-02-29",
    "2021-3-04",
    "2021-03",
    "2021-03-04T",
    "0000-01-01",
]
ALTERNATE_FORMAT_DATES = [
    "2021/03/04",
    "20210304",
    "03/04/2021",
    "13/01/2021",
    "2021-03-04\n",
    " 2019-05-05 ",
]
MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "-",
    ".",
    "n/a",
    "$5",
    "1,299.00",
    "1e2",
    "12%",
    "1.2.3",
]
MISPLACED_SIGNS = ["+-1", "- 1"]
EDGE_NUMBERS = [
    "5\t",
    "\uff15",
    " +.5 ",
    "7.",
    "-0.005",
    "19.99495",
    "99.995",
    "007",
    "9" * 40,
]
NUMBERS = {
    "launch_price_usd": ["100.00", "100.00", "300.00", "0.00"],
    "launch_price_inr": ["8300.00"],
    "current_price_usd": [
        "79.00",
        "80.00",
        "80.01",
        "81.00",
        "800.00",
        "0.00",
        "-1.00",
    ],
    "current_price_inr": ["6640.00"],
    "discount_pct": ["19.99", "20.00", "20.00", "5.00", "-1.01", "0.00", "41.37"],
    "rating": ["4.50", "4.55"],
    "reviews_count": ["12"],
}
AGES = [None, -1, 0, 1, 6, 7, 12, 13, 24, 25, 35, 36, 36, 37, 60]


def _random_label(rng: random.Random, column: str) -> str | None:
    label = rng.choice(COMMON_LABELS[column])
    dirty_labels = [
        None,
        "",
        "  ",
        f" {label} ",
        label.upper(),
        f"{label}\t",
        f"{label}\u00a0",
    ]
    if column == "sale_event":
        dirty_labels.append("No Event")
    return rng.choice(dirty_labels) if rng.random() < 0.08 else label


def _random_typed_measures(rng: random.Random) -> dict:
    values = {name: Decimal(rng.choice(choices)) for name, choices in NUMBERS.items()}
    values["reviews_count"] = int(values["reviews_count"])
    return {
        name: None if rng.random() < 0.08 else value for name, value in values.items()
    }


def _make_history_row(rng: random.Random) -> dict:
    labels = {column: _random_label(rng, column) for column in schema.LABEL_COLUMNS}
    return {"date": rng.choice([None, *DAYS]), **labels, **_random_typed_measures(rng)}


def _make_raw_row(rng: random.Random) -> dict:
    row = {column: _random_label(rng, column) for column in schema.LABEL_COLUMNS}
    use_dirty_date = rng.random() < 0.15
    row["date"] = (
        rng.choice(INVALID_DATES + ALTERNATE_FORMAT_DATES)
        if use_dirty_date
        else str(rng.choice(DAYS))
    )
    dirty_numbers = MALFORMED_NUMBERS + MISPLACED_SIGNS + EDGE_NUMBERS
    for name, choices in NUMBERS.items():
        row[name] = rng.choice(dirty_numbers if rng.random() < 0.3 else choices)
    return row


def _make_arrival_row(rng: random.Random) -> dict:
    row = _make_raw_row(rng) | {
        "delivered_at": datetime(2023, 2, rng.choice([3, 10]), 23, tzinfo=UTC)
    }
    edge_case_overrides = [
        {"date": "2018-12-31"},
        {"model_name": "Newcomer"},
        {"model_name": " " + "é" * 200},
        {"model_name": "m" * 201},
        {"sale_event": "e" * 101},
    ]
    return row | rng.choice(edge_case_overrides) if rng.random() < 0.05 else row


def _make_fact_row(rng: random.Random) -> dict:
    foreign_keys = {
        table.key: rng.choice([None, 99, *[2, 4, 6] * 8])
        for table in schema.LOOKUP_DIMENSIONS
    }
    return {
        "price_snapshot_key": rng.randrange(-ROW_COUNT, 20 * ROW_COUNT),
        "date_key": rng.choice([None, *DAYS]),
        "product_key": rng.choice([None, 99, *range(1, 9)]),
        **foreign_keys,
        "product_age_month": rng.choice(AGES),
        **_random_typed_measures(rng),
        "loaded_at": STORED_AT,
    }


def _make_calendar_row(day: date) -> dict:
    quarter = (day.month + 2) // 3
    values = (
        *(day, day.year, quarter, f"Q{quarter}"),
        *(day.month, f"{day:%B}", f"{day:%Y-%m}", int(f"{day:%Y%m}")),
        *(
            day.day,
            f"{day:%A}",
            day.isoweekday(),
            day.isocalendar().week,
            day.isoweekday() > 5,
        ),
    )
    return dict(zip(schema.DIM_DATE.columns, (*values, STORED_AT), strict=True))


def _make_product_rows(rng: random.Random) -> list[dict]:
    natural_keys = product(
        COMMON_LABELS["product_category"], [*COMMON_LABELS["model_name"][:4], "Gone"]
    )
    return [
        {
            "product_key": key,
            "product_category": category,
            "model_name": model,
            "first_seen_date": [date(2017, 1, 1), DAYS[0], DAYS[5], None][key % 4],
            "last_seen_date": [date(2030, 1, 1), DAYS[5], None][key % 3],
            "created_at": STORED_AT,
            "updated_at": rng.choice([None, STORED_AT]),
        }
        for key, (category, model) in enumerate(natural_keys, start=1)
    ]


def _make_lookup_rows(table: schema.Table) -> list[dict]:
    names = list(dict.fromkeys(COMMON_LABELS[table.labels[0]]))
    if table == schema.DIM_SALE_EVENT:
        names[-1] = "No Event"
    members = enumerate([*names, "Retired"], start=1)
    return [dict(zip(table.columns, (2 * n, name, STORED_AT))) for n, name in members]


def write_table(
    folder: Path, table_name: str, table_schema: StructType, rows: list[dict]
) -> None:
    """Write rows to a Parquet table in a data folder."""
    arrow_schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(table_schema)
    )
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema), folder / f"{table_name}.parquet"
    )


def write_edge_case_dataset(folder: Path, seed: int = 7) -> None:
    """Write the three source tables and the seven warehouse tables."""
    rng = random.Random(seed)
    for table_name, table_schema, make_row in [
        ("price_raw", schema.RAW_SCHEMA, _make_raw_row),
        ("price_history", schema.HISTORY_SCHEMA, _make_history_row),
        ("price_arrivals", schema.ARRIVALS_SCHEMA, _make_arrival_row),
        (schema.FACT.name, schema.FACT.schema, _make_fact_row),
    ]:
        rows = [make_row(rng) for _ in range(ROW_COUNT)]
        duplicates = [
            row | {"delivered_at": STORED_AT}
            for row in rng.choices(rows, k=ROW_COUNT // 10)
        ]
        write_table(folder, table_name, table_schema, rows + duplicates)

    dimension_rows = {
        schema.DIM_DATE: [_make_calendar_row(day) for day in DAYS[1:]],
        schema.DIM_PRODUCT: _make_product_rows(rng),
        **{table: _make_lookup_rows(table) for table in schema.LOOKUP_DIMENSIONS},
    }
    for table, rows in dimension_rows.items():
        write_table(folder, table.name, table.schema, rows)
