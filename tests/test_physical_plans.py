"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from pricetide.analytics import queries as analytics
from pricetide.catalog import equivalent_sql, discover_queries
from pricetide.operators.joins import BROADCAST_LIMIT_SETTING
from pricetide.operators.queries import fact_key_lookup
from pricetide.plans import reports
from pricetide.plans.deliveries import refresh_per_delivery
from pricetide.plans.warehouse import (
    IGNORE_CASE_PROPERTY,
    load_warehouse,
    refresh_dimensions,
)
from pricetide.quality import queries as quality
from pricetide.schema import DIM_PRODUCT, FACT, HISTORY_TABLE, RAW_TABLE
from pricetide.sources.data_folder import DataFolder
from tests.support import (
    NO_BROADCAST,
    arrivals,
    assert_same_table,
    measure_result_bytes,
    capture_executed_plans,
    physical_plan,
    run_sql,
    count_scans,
    settings,
)

ANALYTICS_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == analytics.__name__
]


@pytest.mark.parametrize("query", ANALYTICS_QUERIES)
def test_analytics_queries_avoid_python_udfs_and_use_only_equi_joins(
    spark, sample_folder, query
):
    plan = physical_plan(query(spark, sample_folder))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan)
    assert "price_inr" not in plan


def test_key_lookup_against_small_dimensions_avoids_shuffle(spark, sample_folder):
    assert not re.search(
        r"\bExchange\b", physical_plan(fact_key_lookup(spark, sample_folder))
    )


def test_fact_is_aggregated_before_joining_large_dimension(spark, sample_folder):
    with settings(spark, NO_BROADCAST):
        plan = physical_plan(analytics.lifecycle_price_index(spark, sample_folder))
    assert "Broadcast" not in plan
    assert "HashAggregate" in plan.partition("SortMergeJoin")[2]


@pytest.mark.parametrize(
    ("query", "pushed_filter"),
    [
        (analytics.category_retention_gap, "EqualTo(product_age_month,36)"),
        (analytics.controlled_event_lift, "EqualTo(sale_event,None)"),
        (analytics.platform_same_day_gap, "In(platform, [Amazon,Flipkart])"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_folder, query, pushed_filter):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed_filter in physical_plan(query(spark, sample_folder))


@pytest.mark.parametrize(
    "name",
    [
        "fact_key_lookup",
        "rejected_rows",
        "product_lifecycle",
        "dashboard_cube",
        "rolling_discount",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, sample_folder, name):
    with settings(spark, NO_BROADCAST):
        result = discover_queries()[name](spark, sample_folder).toArrow()
    assert_same_table(result, run_sql(sample_folder, equivalent_sql()[name]))


def test_lifecycle_view_scans_once_and_aggregates_before_sort_merge_join(
    spark, sample_folder
):
    with settings(spark, NO_BROADCAST):
        plans = capture_executed_plans(
            spark, lambda: analytics.product_lifecycle(spark, sample_folder)
        )
        plan = physical_plan(spark.table("product_lifecycle"))
    assert (count_scans(plans, RAW_TABLE), plan.count("FileScan")) == (0, 2)
    post_join_plan, _, pre_join_plan = plan.partition("SortMergeJoin")
    assert "Aggregate" not in post_join_plan and "partial_sum" in pre_join_plan


def test_load_salts_product_join_without_sampling_for_hot_keys(
    spark, store, sample_folder
):
    source_df = DataFolder(spark, sample_folder).raw()
    with settings(spark, NO_BROADCAST | {BROADCAST_LIMIT_SETTING: "9000"}):
        plans = capture_executed_plans(spark, lambda: load_warehouse(source_df, store))
    assert not any("Sample" in plan for plan in plans)
    (fact_write_plan,) = (plan for plan in plans if "salt" in plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", fact_write_plan)
    assert shuffle_inputs and not any(
        "platform#" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("refresh", "notes"),
    [(refresh_per_delivery, {}), (refresh_dimensions, {IGNORE_CASE_PROPERTY: True})],
)
def test_refresh_does_not_collect_existing_products_to_driver(
    spark, store, refresh, notes
):
    def make_delivery(day, product_count):
        names_df = spark.range(product_count).select(
            F.sha2(F.hex("id"), 512).alias("model_name")
        )
        return names_df.crossJoin(arrivals(spark, {"date": day}).drop("model_name"))

    existing_count, name_bytes = 20_000, 128
    refresh_dimensions(make_delivery("2021-01-31", existing_count), store)
    with store.transaction() as transaction:
        transaction.notes.update(notes)
    next_delivery_df = make_delivery("2021-02-01", existing_count + 1)
    collected_bytes = measure_result_bytes(
        spark, lambda: refresh(next_delivery_df, store)
    )
    assert collected_bytes < existing_count * name_bytes / 2
    aggregates = F.count("*"), F.max(DIM_PRODUCT.key), F.count("updated_at")
    assert store.read(DIM_PRODUCT.name).agg(*aggregates).first() == (
        existing_count + 1,
        existing_count + 1,
        existing_count,
    )


def test_reports_share_table_scans(spark, store, sample_folder):
    data_folder = DataFolder(spark, sample_folder)
    history_df = data_folder.history()
    warehouse = data_folder.warehouse()
    for job, table_name, expected_scans in [
        (lambda: reports.publish_analyst_report(history_df, store), HISTORY_TABLE, 3),
        (lambda: reports.findings(warehouse).collect(), FACT.name, 2),
        (lambda: reports.publish_warehouse_reports(warehouse, store), FACT.name, 3),
    ]:
        assert (
            count_scans(capture_executed_plans(spark, job), f"{table_name}.parquet")
            == expected_scans
        )


@pytest.mark.parametrize(
    ("query", "content"),
    [
        (quality.repeated_observations, "partial_collect_set"),
        (quality.delivery_audit, "sha2"),
    ],
)
def test_full_rows_are_aggregated_map_side_and_pruned_after_first_shuffle(
    spark, sample_folder, query, content
):
    plan = physical_plan(query(spark, sample_folder))
    *later_stages, first_stage = plan.split("Exchange hashpartitioning")
    assert "partial_count" in first_stage and content in first_stage
    assert "rating" not in later_stages[0] and "partial_collect" not in "".join(
        later_stages
    )
