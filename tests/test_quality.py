"""Tests for data quality checks, using deliberately invalid tables so a no-op check cannot pass."""

import pytest
from pyspark.sql import functions as F

from pricetide.errors import ConstraintError
from pricetide.operators.calendar import build_calendar
from pricetide.quality import constraints, load_checks, source_checks
from pricetide.schema import DIM_PRODUCT
from tests.support import (
    MONDAY,
    TUESDAY,
    arrivals,
    history,
    raw,
    rows,
    make_star_schema,
)

DIMENSION_MEMBERS = {
    "dim_product": [("Phone", "P1")],
    "dim_platform": ["Amazon"],
    "dim_condition": ["New"],
    "dim_sale_event": ["None"],
    "dim_stock_status": ["In Stock"],
}


def warehouse(spark, facts, **dimension_overrides):
    calendar_df = build_calendar(history(spark, {})).withColumn(
        "created_at", F.lit(MONDAY)
    )
    return make_star_schema(spark, facts, **DIMENSION_MEMBERS | dimension_overrides) | {
        "dim_date": calendar_df
    }


def make_rows_with_keys(*keys):
    return [{"price_snapshot_key": key} for key in keys]


def test_valid_warehouse_satisfies_constraints(spark):
    tables = warehouse(
        spark, make_rows_with_keys(-(2**63), -65, -64, -1, 0, 1, 32, 63, 64, 2**63 - 1)
    )
    constraints.enforce_dimension_constraints(tables)
    constraints.enforce_fact_constraints(tables)


@pytest.mark.parametrize(
    ("facts", "message"),
    [
        (make_rows_with_keys(62, 63, 63), "repeats a primary key"),
        (make_rows_with_keys(1, None), "null in a required column"),
        ([{"platform_key": None}], "null in a required column"),
        ([{"stock_status_key": 2}], "stock_status_key has no parent"),
        ([{"product_key": 2}], "product_key has no parent"),
    ],
)
def test_fact_constraint_violation_raises(spark, facts, message):
    with pytest.raises(ConstraintError, match=message):
        constraints.enforce_fact_constraints(warehouse(spark, facts))


def test_null_natural_key_in_dimension_raises(spark):
    tables = warehouse(spark, [], dim_product=[("Phone", None)])
    with pytest.raises(ConstraintError, match="dim_product has a null"):
        constraints.enforce_dimension_constraints(tables, [DIM_PRODUCT])


def test_duplicate_keys_are_reported_with_their_values(spark):
    products = [
        ("a, b", "c"),
        ("a", "b, c"),
        ("Phone", "P1"),
        ("Phone", "P1"),
        ("phone", "P1"),
    ]
    tables = warehouse(
        spark, make_rows_with_keys(5, 5, 5, 6), dim_product=products, dim_condition=[]
    )
    duplicates_df = constraints.repeated_keys(tables)
    assert rows(duplicates_df) == [
        ("dim_product", "unique", ["Phone", "P1"], 2),
        ("fact_price_snapshot", "primary", ["5"], 3),
    ]
    summary = rows(constraints.key_constraint_summary(tables, duplicates_df))
    assert len(summary) == 12
    assert ("dim_product", "unique", 5, 4, 1, 1) in summary
    assert ("dim_condition", "primary", 0, 0, 0, 0) in summary


@pytest.mark.parametrize(
    ("stored_event", "other_event", "kept"),
    [("None", "Sale", 1), ("Sale", "None", 1), ("Sale", "Sale", 0)],
)
def test_reconciliation_detects_dropped_blank_event_rows(
    spark, stored_event, other_event, kept
):
    source_df = raw(
        spark, {"sale_event": ""}, {"sale_event": other_event, "date": "junk"}
    )
    result_df = load_checks.reconcile_load(
        source_df, warehouse(spark, [], dim_sale_event=[stored_event])
    )
    assert rows(result_df, "raw_row_count", "fact_row_count") == [(2, kept)]


def test_discount_mismatch_tolerance_is_inclusive(spark):
    source_df = history(
        spark,
        *({"discount_pct": discount} for discount in ("8.99", "9", "11", "11.01"))
    )
    assert rows(source_checks.discount_price_mismatch(source_df))[0][2:] == (
        4,
        2,
        1,
        "50.00",
    )
    assert rows(
        source_checks.discount_price_mismatch(source_df, 2), "mismatch_rows"
    ) == [(0,)]


def test_case_collision_ties_are_broken_lexicographically(spark):
    source_df = raw(
        spark, *({"model_name": name} for name in ("éclair", " ÉCLAIR", "eclair"))
    )
    assert rows(source_checks.label_case_collisions(source_df)) == [
        ("model_name", "éclair", 2, 2, "ÉCLAIR", 1)
    ]


def test_row_counts_as_redelivered_only_if_in_earlier_delivery(spark):
    recent_row = {"date": "2026-01-04"}
    second_delivery = {"delivered_at": TUESDAY}
    source_df = arrivals(
        spark,
        recent_row,
        recent_row,
        recent_row | second_delivery,
        second_delivery | {"date": "2025-12-06"},
    )
    assert rows(source_checks.audit_deliveries(source_df)) == [
        (MONDAY, 2, 0, 0, 0, 1),
        (TUESDAY, 2, 1, 1, 0, 31),
    ]
