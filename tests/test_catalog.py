"""Test that catalog queries are documented and mapped to the correct jobs."""

from pathlib import Path

import pytest

from pricetide.catalog import equivalent_sql, discover_queries

QUERIES = discover_queries()

OFFER_COLUMNS = "date product_category model_name platform condition sale_event"

# (key columns, value columns) for each model query that has no equivalent SQL.
EXPECTED_COLUMNS = {
    "event_lift_confidence": (
        "product_category sale_event",
        "model_count lift_pp lower_pp upper_pp",
    ),
    "event_lift_fixed_effects": (
        "product_category",
        "row_count event_row_count adjusted_lift_pp",
    ),
    "constant_mix_price_index": (
        "product_category month_start",
        "row_count price_index",
    ),
    "markdown_phase_onset": (
        "product_category",
        "row_count onset_age_month discount_at_onset_pct slope_before_pp slope_after_pp",
    ),
    "product_erosion_segments": (
        "product_key product_category model_name",
        "discount_0_6_pct discount_7_12_pct discount_13_24_pct segment",
    ),
    "discount_prediction": (
        OFFER_COLUMNS,
        "row_count actual_discount_pct predicted_discount_pct",
    ),
    "stockout_risk": (
        OFFER_COLUMNS,
        "row_count out_of_stock_rows stockout_probability",
    ),
    "category_discount_forecast": (
        "product_category month_start",
        "actual_discount_pct forecast_discount_pct",
    ),
    "promotion_plan": (
        "product_category platform_name sale_event_name",
        "market_rows event_rows event_lift_pp dependable_lift_pp budget_share_pct "
        "strategy promote_from_age_month late_erosion_pp_per_month",
    ),
}


def test_every_query_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_all_equivalent_sql_has_matching_query():
    assert equivalent_sql().keys() <= QUERIES.keys()


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_model_query_returns_one_row_per_key(spark, sample_folder, name):
    key_columns, value_columns = (columns.split() for columns in EXPECTED_COLUMNS[name])
    result = QUERIES[name](spark, sample_folder).toArrow()
    assert result.column_names == key_columns + value_columns
    assert result.group_by(key_columns).aggregate([]).num_rows == result.num_rows > 0
