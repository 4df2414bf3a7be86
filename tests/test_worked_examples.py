"""Check metrics against hand-calculated values to catch errors shared across implementations."""

import pytest

from pricetide.analytics import (
    availability,
    event_lift,
    lifecycle,
    markdowns,
    market,
    overview,
    promotions,
)
from pricetide.models.erosion import price_erosion_fit
from pricetide.operators.calendar import build_calendar
from pricetide.operators.cleaning import date_layout_counts
from pricetide.plans.reports import findings
from pricetide.quality import constraints, load_checks, source_checks
from pricetide.schema import DIM_DATE, DIM_PRODUCT
from tests.support import arrivals, history, listed, raw, rows, make_star_schema

DIMENSION_MEMBERS = {
    "dim_product": [
        ("Phone", "P1", "2021-01-31"),
        ("Phone", "P2"),
        ("Watch", "W"),
        ("Watch", "X"),
    ],
    "dim_platform": ["Amazon", "Flipkart"],
    "dim_condition": ["New"],
    "dim_sale_event": ["None", "No Event", "Sale", "Unused"],
    "dim_stock_status": ["In Stock", "Low Stock", "Out of Stock"],
}
FACT_COLUMNS = (
    *("date_key", "product_key", "platform_key", "sale_event_key", "stock_status_key"),
    *(
        "product_age_month",
        "launch_price_usd",
        "current_price_usd",
        "discount_pct",
        "rating",
    ),
)
# Ages cover both sides of every bucket boundary. Event 3 is the only campaign with fact rows.
FACTS = [
    ("2021-01-31", 1, 1, 1, 1, 0, 100, 100, 0, 4),
    ("2021-03-31", 1, 1, 2, 1, 6, 100, 90, 10, 5),
    ("2021-04-01", 1, 1, 3, 3, 7, 100, 80, 20, None),
    ("2021-04-01", 2, 2, 1, 2, 12, 100, 90, None, None),
    ("2022-01-01", 2, 2, 3, 1, 13, 0, 90, 25, None),
    ("2022-01-01", 1, 1, 1, 1, 24, None, None, 20, None),
    ("2022-01-01", 3, 1, 1, 1, 25, None, 40, 30, None),
    ("2022-01-01", 3, 1, 1, 3, 36, 200, 50, 40, None),
    ("2022-01-01", 1, 1, 3, 2, 36, 120, 90, 50, None),
    ("2022-01-01", 3, 1, 1, 1, 37, 200, 30, 60, "4.02"),
]


def make_warehouse(spark, facts):
    dates_df = history(spark, {"date": "2021-01-01"}, {"date": "2022-01-01"})
    return make_star_schema(spark, facts, **DIMENSION_MEMBERS) | {
        DIM_DATE.name: build_calendar(dates_df)
    }


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(spark, [dict(zip(FACT_COLUMNS, fact)) for fact in FACTS])


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        # Non-null values: nine prices sum to 660, nine discounts to 255, three ratings to 13.02.
        (overview.overview_kpis, [(10, 3, "73.33", "28.33", "4.34")]),
        (
            availability.stock_status_mix,
            [
                ("In Stock", 6, "60.00"),
                ("Low Stock", 2, "20.00"),
                ("Out of Stock", 2, "20.00"),
            ],
        ),
        (
            overview.seasonal_trend,
            [
                (2021, 1, 2, "95.00", "5.00"),
                (2021, 2, 2, "85.00", "20.00"),
                (2022, 1, 6, "60.00", "37.50"),
            ],
        ),
        # The two phones tie at 90, and the row with a null price is excluded.
        (
            overview.top_priced_models,
            [
                (1, "Phone", "P1", 4, "90.00"),
                (2, "Phone", "P2", 2, "90.00"),
                (3, "Watch", "W", 3, "40.00"),
            ],
        ),
        (
            lifecycle.lifecycle_stage_summary,
            [
                ("01. 0-6 Months", 2, "5.00", "95.00"),
                ("02. 7-12 Months", 2, "20.00", "85.00"),
                ("03. 13-24 Months", 2, "22.50", "90.00"),
                ("04. 25-36 Months", 3, "40.00", "60.00"),
                ("05. 37+ Months", 1, "60.00", "30.00"),
            ],
        ),
        (
            lifecycle.early_late_erosion,
            [
                (
                    "5.00",
                    "45.00",
                    "40.00",
                    "800.00",
                    "90.00",
                    "30.00",
                    "-60.00",
                    "-66.67",
                )
            ],
        ),
        # A launch price of 0 yields a null index; rows with a null launch price are excluded.
        (
            lifecycle.lifecycle_price_index,
            [
                ("Phone", 0, 1, "100.00"),
                ("Phone", 6, 1, "90.00"),
                ("Phone", 7, 1, "80.00"),
                ("Phone", 12, 1, "90.00"),
                ("Phone", 13, 1, None),
                ("Phone", 36, 1, "75.00"),
                ("Watch", 36, 1, "25.00"),
                ("Watch", 37, 1, "15.00"),
            ],
        ),
        (
            lifecycle.category_retention_gap,
            [("Phone", "75.00", "0.00"), ("Watch", "25.00", "50.00")],
        ),
        # The average discount is 95 / 3 for event rows and 160 / 6 for non-event rows.
        (event_lift.event_lift_overall, [(3, 6, "31.67", "26.67", "5.00")]),
        (event_lift.event_coverage, [(10, 3, "30.00")]),
        # Watches have no event rows, and Flipkart's only non-event row has a null discount.
        (
            event_lift.event_lift_by_category,
            [
                ("Phone", 3, 3, "31.67", "10.00", "21.67"),
                ("Watch", 0, 3, None, "43.33", None),
            ],
        ),
        (
            event_lift.event_lift_by_platform,
            [
                ("Amazon", "Sale", 2, "35.00", "26.67", "8.33"),
                ("Flipkart", "Sale", 1, "25.00", None, None),
            ],
        ),
        (
            availability.supply_pressure_products,
            [
                ("Phone", "P1", 2, 3, "50.00", "0.00", "50.00", "0.00", "100.00"),
                ("Phone", "P2", 1, 1, "0.00", "100.00", "0.00", "0.00", "-100.00"),
                ("Watch", "W", 0, 3, None, "0.00", None, "33.33", None),
            ],
        ),
        (
            constraints.unused_members,
            [("dim_product", 4, "Watch - X"), ("dim_sale_event", 4, "Unused")],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_matches_expected_rows(warehouse, report, expected):
    assert rows(report(warehouse)) == expected


def test_findings_match_expected_metrics(warehouse):
    assert dict(listed(findings(warehouse), "metric", "metric_value")) == {
        "snapshot_count": "10.00",
        "product_count": "3.00",
        "avg_price_usd": "73.33",
        "avg_discount_pct": "28.33",
        "avg_rating": "4.34",
        "out_of_stock_pct": "20.00",
        "early_discount_pct": "5.00",
        "late_discount_pct": "45.00",
        "early_price_usd": "90.00",
        "late_price_usd": "30.00",
        "event_discount_pct": "31.67",
        "non_event_discount_pct": "26.67",
        "event_lift_pp": "5.00",
        "event_coverage_pct": "30.00",
    }


def test_empty_fact_table_yields_zero_counts_and_null_averages(spark):
    metrics = dict(
        listed(findings(make_warehouse(spark, [])), "metric", "metric_value")
    )
    assert (metrics.pop("snapshot_count"), metrics.pop("product_count")) == (
        "0.00",
        "0.00",
    )
    assert list(metrics.values()) == [None] * 12


def test_cube_counts_distinct_products_per_slice(warehouse):
    slices = {row[:4]: row[4:] for row in listed(overview.dashboard_cube(warehouse))}
    assert slices[None, None, None, None] == (10, 3, "73.33", "28.33", "4.34")
    assert slices[2022, "Phone", None, "Sale"] == (2, 2, "90.00", "37.50", None)
    assert slices[None, None, "Flipkart", None] == (2, 1, "90.00", "25.00", None)
    assert (2021, "Watch", None, None) not in slices


def test_price_erosion_fit_recovers_exponential_decay(spark):
    facts = [
        {"product_age_month": age, "current_price_usd": 800 / 2**age}
        for age in range(3)
    ]
    fits = rows(
        price_erosion_fit(
            make_warehouse(spark, [*facts, {"product_key": 3}]), horizon=3
        )
    )
    assert fits[0] == ("Phone", "New", 3, *map(pytest.approx, (80, 0.5, 10)))
    assert fits[1] == ("Watch", "New", 1, None, None, None)


def test_orphan_foreign_keys_counts_rows_and_distinct_values_ignoring_nulls(spark):
    facts = [{"product_key": key} for key in (1, 8, 8, 9, None)] + [
        {"date_key": "2020-12-31"}
    ]
    orphans_df = constraints.orphan_foreign_keys(make_warehouse(spark, facts))
    assert orphans_df.count() == 6
    assert rows(orphans_df.where("row_count > 0")) == [
        ("date_key", 1, 1),
        ("product_key", 3, 2),
    ]


def test_max_label_length_is_inclusive_and_ignores_padding(spark):
    labels_df = raw(
        spark, *({"platform": name} for name in (None, "", " ééé ", "éééé"))
    )
    assert rows(
        constraints.column_violations("t", labels_df, ["platform"], {"platform": 3})
    ) == [
        ("t", "platform", "max_length", 1),
        ("t", "platform", "not_null", 1),
    ]


def test_lifecycle_view_keeps_blank_labels_and_drops_negative_or_null_ages(
    spark, warehouse
):
    source_df = raw(
        spark,
        {"date": "2021-01-01", "discount_pct": "10.00005"},
        {"date": "2021-01-01", "discount_pct": "10"},
        {"date": "2021-08-01", "platform": None, "sale_event": " "},
        {"date": "2020-12-31"},
        {"model_name": "P2"},
        {"discount_pct": "n/a"},
    )
    lifecycle_df = lifecycle.product_lifecycle(source_df, warehouse[DIM_PRODUCT.name])
    assert rows(
        lifecycle_df, *lifecycle_df.columns[-4:], "platform_name", "sale_event_name"
    ) == [
        (0, "01. 0-6 Months", "10.000050", 2, "Amazon", "None"),
        (7, "02. 7-12 Months", "10.000000", 1, None, "No Event"),
    ]


def test_rejected_rows_report_first_failed_check(spark, warehouse):
    records = [
        {},
        {"sale_event": ""},
        {"date": "x", "platform": "?"},
        {"model_name": "p1"},
    ]
    records += [{"platform": None, "condition": "?"}, {"stock_status": "In Stock\t"}]
    reasons = rows(
        load_checks.rejected_rows(raw(spark, *records), warehouse), "reject_reason"
    )
    assert reasons == [("date",), ("platform",), ("product",), ("stock_status",)]


def test_ages_are_restated_only_across_a_month_boundary(spark):
    tables = make_warehouse(
        spark, [{}, {"product_key": 2}, {"product_key": 2, "date_key": None}]
    )
    late_df = arrivals(
        spark, {"date": "2021-01-01"}, {"date": "2020-12-31", "model_name": "P2"}
    )
    assert rows(
        load_checks.age_restatement(late_df, tables).drop("product_category")
    ) == [
        (1, "P1", "2021-01-31", "2021-01-01", 0, 1, 0),
        (2, "P2", None, "2020-12-31", None, 2, 1),
    ]


@pytest.fixture(scope="module")
def four_products(spark):
    """Build a history where A and B reach 20% off at months 0 and 3; C and D are censored at 1 and 5."""
    records = [
        ("A", "01-31", 20),
        ("B", "01-31", 10),
        ("B", "04-01", 30),
        ("C", "01-31", 0),
    ]
    records += [("C", "02-01", "19.99"), ("D", "01-31", 0), ("D", "06-30", 0)]
    return history(
        spark,
        *(
            {"model_name": model, "date": f"2021-{day}", "discount_pct": discount}
            for model, day, discount in records
        ),
    )


def test_median_months_to_discount_excludes_censored_products(four_products):
    assert rows(markdowns.median_months_to_discount(four_products)) == [
        (4, 2, 1, "1.5")
    ]


def test_markdown_ladder_evaluates_each_threshold_independently(four_products):
    assert rows(markdowns.markdown_ladder(four_products).drop("product_category")) == [
        (10, 4, 3, 2, "0.0"),
        (20, 4, 2, 1, "1.5"),
        (30, 4, 1, 0, "3.0"),
        (40, 4, 0, 0, None),
    ]


def test_censored_products_leave_the_risk_set(four_products):
    assert rows(
        markdowns.markdown_survival(four_products).drop("product_category")
    ) == [
        (0, 4, 1, 0, 0.75),
        (1, 3, 0, 1, 0.75),
        (3, 2, 1, 0, 0.375),
        (5, 1, 0, 1, 0.375),
    ]


def test_platform_gap_compares_daily_minimum_positive_prices(spark):
    offers = [
        (1, "Amazon", 100),
        (1, "Amazon", 90),
        (1, "Flipkart", 95),
        (2, "Amazon", 80),
    ]
    offers += [(2, "Flipkart", 80), (3, "Amazon", 70), (3, "Flipkart", 0)]
    source_df = history(
        spark,
        *(
            {
                "date": f"2021-01-0{day}",
                "platform": platform,
                "current_price_usd": price,
            }
            for day, platform, price in offers
        ),
    )
    assert rows(market.platform_same_day_gap(source_df)) == [
        ("Phone", "New", 2, 1, 1, 0, 1, "-2.50")
    ]


def test_condition_price_gap_normalizes_labels_and_uses_new_as_baseline(spark):
    offers = [
        ("A", "New", 90),
        ("A", "NEW", 110),
        ("A", "Used", 60),
        ("B", "new\n", 300),
    ]
    offers += [("B", "used", 300), ("C", "Used", 5)]
    source_df = history(
        spark,
        *(
            {"model_name": model, "condition": condition, "current_price_usd": price}
            for model, condition, price in offers
        ),
    )
    assert rows(market.condition_price_gap(source_df)) == [
        ("Phone", "Used", 2, 1, "90.00")
    ]


def test_event_calendar_normalizes_case_and_whitespace(spark):
    names = ("NONE", "None\n", "no event", "Sale", "Sale\xa0", "SALE")
    events_df = promotions.event_calendar(
        history(spark, *({"sale_event": name} for name in names))
    )
    assert rows(events_df, "sale_event", "row_count") == [("Sale", 3)]


def test_mix_effect_equals_raw_lift_minus_controlled_lift(spark):
    offers = [("Old", "None", 40), ("Old", "Sale", 45), ("Fresh", "None", 0)]
    source_df = history(
        spark,
        *(
            {"model_name": model, "sale_event": event, "discount_pct": discount}
            for model, event, discount in offers
        ),
    )
    lift_df = promotions.event_lift_raw_vs_controlled(source_df)
    assert rows(lift_df) == [("Sale", 1, 1, "5.00", "25.00", "20.00")]


def test_conversion_losses_counts_missing_valid_and_unparseable_values(spark):
    ratings = [{"rating": text} for text in (None, " ", "4.5", "99.995", "n/a", "4\t")]
    losses_df = source_checks.conversion_losses(raw(spark, *ratings, {"platform": " "}))
    assert rows(losses_df.where("column_name = 'rating'")) == [
        (None, "rating", 0, 1, 0),
        ("Amazon", "rating", 2, 1, 3),
    ]


def test_dates_are_parsed_by_format_without_rollover(spark):
    raw_dates = ("2024-02-29", " 2024-02-29", "2024/02/29", "20240229", "02/29/2024")
    raw_dates += ("29/02/2024", "20230229", None)
    assert rows(
        date_layout_counts(raw(spark, *({"date": text} for text in raw_dates)))
    ) == [
        ("MM/dd/yyyy", "2024-02-29", 1),
        ("unreadable", None, 3),
        ("yyyy-MM-dd", "2024-02-29", 2),
        ("yyyy/MM/dd", "2024-02-29", 1),
        ("yyyyMMdd", "2024-02-29", 1),
    ]


def test_duplicate_version_counts_are_exact_under_date_skew(spark):
    hot_key_rows = [{"reviews_count": i % 700, "rating": None} for i in range(3000)]
    source_df = history(
        spark, *hot_key_rows, *[{"platform": None}] * 2, {"condition": "Used"}
    )
    assert rows(
        source_checks.find_duplicate_observations(source_df),
        "row_count",
        "version_count",
    ) == [
        (2, 1),
        (3000, 700),
    ]
