"""Test the analytics queries on small inputs with hand-computed expected results."""

import pytest

from pricetide.analytics import (
    availability,
    event_lift,
    lifecycle,
    markdowns,
    market,
    promotions,
)
from pricetide.catalog import equivalent_sql
from pricetide.sources.data_folder import DataFolder
from tests.support import history, listed, raw, rows, make_star_schema

COLUMNS = (
    "date",
    "platform",
    "sale_event",
    "stock_status",
    "current_price_usd",
    "discount_pct",
)
PHONE = [
    ("2021-01-31", "Amazon", "None", "In Stock", 950, 5),
    ("2021-01-31", "Amazon", "None", "In Stock", 930, 7),
    ("2021-02-01", "Amazon", "Sale", "Out of Stock", 800, 20),
    ("2021-02-10", "Amazon", "None", "Low Stock", 900, 10),
    ("2021-02-10", "Flipkart", "Sale", "In Stock", 700, 30),
    ("2021-08-01", "Amazon", "None", "In Stock", 850, 15),
    ("2021-08-02", "Amazon", "Sale", "Out of Stock", 820, 18),
    ("2021-08-03", "Amazon", "Sale", "In Stock", 800, 20),
]
LAPTOP_ROWS = [
    ("2021-01-03", "Flipkart", "None", "In Stock", 1980, "1.00"),
    ("2021-01-03", "Flipkart", "None", "In Stock", "1979.80", "1.01"),
    ("2024-02-29", "Flipkart", "None", "In Stock", 1900, None),
]


@pytest.fixture(scope="module")
def observed(spark):
    laptop = {"product_category": "Laptop", "model_name": "L1", "condition": "Used"}
    return history(
        spark,
        *(dict(zip(COLUMNS, row)) for row in PHONE),
        *(dict(zip(COLUMNS, row)) | laptop for row in LAPTOP_ROWS),
    )


def test_dataset_profile(observed):
    assert listed(market.dataset_profile(observed)) == [
        (11, "2021-01-03", "2024-02-29", 2, 2, 2)
    ]


def test_top_models_round_ties_away_from_zero(observed):
    assert listed(market.top_discounted_models(observed)) == [
        ("Phone - P1", "Phone", "P1", "15.63", 1),
        ("Laptop - L1", "Laptop", "L1", "1.01", 2),
    ]
    filtered_df = market.top_discounted_models(observed, min_observations=3)
    assert listed(filtered_df, "model_name", "observation_count") == [("P1", 8)]


def test_stockout_rate_excludes_low_stock(observed):
    assert listed(promotions.event_discount_stockout(observed)) == [
        ("Laptop", "None", "1.01", "0.00"),
        ("Phone", "Sale", "22.00", "50.00"),
        ("Phone", "None", "9.25", "0.00"),
    ]


def test_platform_without_rows_has_zero_count(observed):
    assert listed(market.platform_comparison(observed)) == [
        ("Laptop", "Used", None, "1953.27", None, "1.01", 0, 3),
        ("Phone", "New", "864.29", "700.00", "13.57", "30.00", 7, 1),
    ]
    assert (
        "corner_shop_count"
        in market.platform_comparison(observed, ["Corner Shop"]).columns
    )


def test_only_matched_price_change_requires_consecutive_months(observed):
    assert listed(market.monthly_price_change(observed))[2:] == [
        ("Phone", "2021-01-01", "940.00", "6.00", None, None),
        ("Phone", "2021-02-01", "800.00", "20.00", "-14.89", "14.00"),
        ("Phone", "2021-08-01", "823.33", "17.67", "2.92", "-2.33"),
    ]
    assert rows(market.matched_monthly_price_change(observed))[3:] == [
        ("Phone", "2021-02-01", 2, 1, 1, "-9.57"),
        ("Phone", "2021-08-01", 1, 0, 0, None),
    ]


def test_time_to_discount_counts_calendar_month_boundaries(observed):
    assert listed(markdowns.time_to_discount(observed)) == [
        ("Laptop", "L1", "2021-01-03", None, None, None, "Never reached 20% Discount"),
        ("Phone", "P1", "2021-01-31", "2021-02-01", 1, 1, "Reached 20%"),
    ]
    assert rows(markdowns.time_to_discount(observed, 5), "day_to_5pct_discount") == [
        (None,),
        (0,),
    ]


def test_controlled_lift_weights_cells_equally_and_requires_baseline(observed):
    assert listed(promotions.controlled_event_lift(observed)) == [
        ("Phone", "Sale", 2, 1, "19.50", "12.50", "7.00")
    ]


def test_prior_price_lookback_is_one_to_thirty_days(spark):
    days = ("2021-01-01", "2021-01-31", "2021-02-01")
    sales = [{"date": day, "sale_event": "Sale"} for day in days]
    df = history(spark, {"date": "2021-01-01", "current_price_usd": 1000}, *sales)
    assert rows(promotions.event_price_vs_prior(df)) == [
        ("Amazon", "Sale", 3, 1, 0, "-10.00")
    ]
    assert listed(promotions.event_price_vs_prior(df, 31), "matched_offers") == [(2,)]


def test_event_calendar_starts_new_period_after_long_gap(spark):
    days = ("2021-01-01", "2021-01-09", "2021-01-18")
    df = history(spark, {}, *({"date": day, "sale_event": "Sale"} for day in days))
    assert rows(promotions.event_calendar(df), "start_date", "end_date") == [
        ("2021-01-01", "2021-01-09"),
        ("2021-01-18", "2021-01-18"),
    ]


def test_stockout_spell_ends_on_day_with_any_stock(spark):
    days = (10, 10, 15, 20, 25)
    stockouts = [
        {"date": f"2021-01-{day}", "stock_status": "Out of Stock"} for day in days
    ]
    spells_df = availability.stockout_spells(
        history(spark, *stockouts, {"date": "2021-01-20"})
    )
    assert [row[4:] for row in rows(spells_df)] == [
        ("2021-01-10", "2021-01-15", 2, "2021-01-20", 10),
        ("2021-01-25", "2021-01-25", 1, None, None),
    ]


def test_missing_age_does_not_extend_rolling_window(spark):
    facts = [
        {"product_age_month": age, "discount_pct": 10 * age} for age in (0, 1, 1, 3)
    ]
    tables = make_star_schema(spark, facts, dim_product=[("Phone", "P1")])
    assert [row[1:] for row in rows(lifecycle.rolling_discount(tables))] == [
        (0, "0.00", 1, "0.00"),
        (1, "10.00", 3, "6.67"),
        (3, "30.00", 3, "16.67"),
    ]


def test_lift_is_null_without_baseline_rows(spark):
    tables = make_star_schema(spark, [{}], dim_sale_event=["Sale"])
    assert rows(event_lift.event_lift_overall(tables)) == [(1, 0, "10.00", None, None)]
    assert rows(event_lift.event_lift_by_event(tables)) == [
        ("Sale", 1, "10.00", None, None, None)
    ]


def test_register_lifecycle_view_replaces_existing_view(spark, awkward_folder):
    data = DataFolder(spark, awkward_folder)
    products_df = data.warehouse()["dim_product"]
    assert lifecycle.register_lifecycle_view(data.raw(), products_df).count() > 0
    lifecycle.register_lifecycle_view(raw(spark), products_df)
    assert spark.sql("SELECT * FROM product_lifecycle").count() == 0
