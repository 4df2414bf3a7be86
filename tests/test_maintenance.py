"""Test jobs on an existing warehouse: incremental loads, repairs, case merges and reports."""

import pytest
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.catalog import equivalent_sql
from pricetide.errors import ConstraintError
from pricetide.operators.cleaning import clean_observations
from pricetide.operators.facts import (
    fact_rows,
    denormalize_fact,
    deduplicate_dimensions,
)
from pricetide.plans import case_merge, increments, queries, repair, views
from pricetide.plans.reports import WAREHOUSE_REPORTS
from pricetide.plans.warehouse import load_warehouse
from pricetide.schema import DIM_PLATFORM, DIM_PRODUCT, FACT
from pricetide.sources.data_folder import DataFolder
from tests.awkward_data import write_table
from tests.support import (
    MONDAY,
    TUESDAY,
    arrivals,
    assert_same_table,
    raw,
    rows,
    run_sql,
    make_star_schema,
)

EXPECTED_APPEND_SQL = """
    WITH added AS ({accepted}), ranges AS (
        SELECT
            product_category, model_name, product_key,
            least(first_seen_date, earliest) AS first_seen,
            greatest(last_seen_date, latest) AS last_seen,
            first_seen IS DISTINCT FROM first_seen_date AS has_moved
        FROM dim_product FULL JOIN (
            SELECT product_category, model_name, min(date) AS earliest, max(date) AS latest
            FROM added GROUP BY ALL
        ) USING (product_category, model_name)
    ), facts AS (
        SELECT
            product_category, model_name, true AS is_old, current_price_usd,
            if(has_moved AND date_key IS NOT NULL,
                date_diff('month', first_seen, date_key), product_age_month) AS age
        FROM fact_price_snapshot JOIN ranges USING (product_key)
        UNION ALL
        SELECT
            product_category, model_name, false, current_price_usd,
            date_diff('month', first_seen, date)
        FROM added JOIN ranges USING (product_category, model_name)
    )
    SELECT
        product_category, model_name, first_seen AS first_seen_date, last_seen AS last_seen_date,
        count(*) FILTER (is_old) AS old_rows,
        count(*) FILTER (NOT is_old) AS added_rows,
        coalesce(sum(age), 0)::BIGINT AS age_month_sum,
        coalesce(sum(current_price_usd), 0)::DECIMAL(28, 2) AS price_sum_usd
    FROM ranges LEFT JOIN facts USING (product_category, model_name)
    GROUP BY ALL
"""
EXPECTED_REPAIR_SQL = """
    SELECT
        fact.* REPLACE (
            date_diff(
                'month', least(first_seen_date, min(date_key) OVER (PARTITION BY product_key)),
                date_key
            )::INT AS product_age_month
        ) RENAME (price_snapshot_key AS old_snapshot_key)
    FROM (SELECT DISTINCT * FROM fact_price_snapshot) AS fact
    JOIN dim_product USING (product_key)
    JOIN dim_platform USING (platform_key)
    JOIN dim_condition USING (condition_key)
    JOIN dim_sale_event USING (sale_event_key)
    JOIN dim_stock_status USING (stock_status_key)
    WHERE date_key IS NOT NULL
"""


def test_overlapping_loads_append_each_delivery_exactly_once(spark, awkward_folder):
    products = queries.warehouse_incremental_load(spark, awkward_folder).toArrow()
    expected_sql = EXPECTED_APPEND_SQL.format(
        accepted=equivalent_sql()["stream_source_ingest"]
    )
    assert_same_table(
        products.drop_columns("product_key"), run_sql(awkward_folder, expected_sql)
    )
    keys = sorted(products["product_key"].to_pylist())
    assert keys == [
        *range(1, 11),
        *range(100, 90 + len(keys)),
    ], "old rows refer to the key 99"


def test_append_is_idempotent_and_updates_lifecycle_view(spark, store, tmp_path):
    raw(spark, {}).write.parquet(source := str(tmp_path / "source"))
    jobs.load(spark, source, store.root)
    arrivals_df = arrivals(
        spark, {"date": "2020-11-30", "sale_event": ""}, {"platform": None}
    )
    increments.append_deliveries(arrivals_df, store, TUESDAY)
    snapshot = store.snapshot()
    assert rows(snapshot[increments.DELIVERIES]) == [(MONDAY, TUESDAY, 1, 1)]
    assert rows(snapshot[increments.QUARANTINE], "platform") == [(None,)]
    facts = rows(denormalize_fact(snapshot), "product_age_month", "sale_event_name")
    assert facts == [(0, "None"), (2, "None")]
    view_rows = rows(
        views.lifecycle_view(snapshot), "product_age_month", "sale_event_name"
    )
    assert view_rows == [(0, "No Event"), (2, "None")]

    increments.append_deliveries(arrivals_df, store)
    assert store.snapshot().version == snapshot.version


def test_failed_append_does_not_record_delivery(spark, store):
    store.publish(make_star_schema(spark, [], dim_platform=["Amazon", "Amazon"]))
    with pytest.raises(ConstraintError):
        increments.append_deliveries(arrivals(spark, {}), store)
    assert increments.DELIVERIES not in store.snapshot()


def test_repair_reconciles_row_counts_and_is_idempotent(spark, awkward_folder):
    store = DataFolder(spark, awkward_folder).warehouse_copy()
    original_count, max_key = (
        store.read(FACT.name).agg(F.count("*"), F.max(FACT.key)).first()
    )
    repair.repair_warehouse(store, MONDAY)
    repaired = store.snapshot()
    fact = repair.fact_with_old_keys(repaired).toArrow()
    assert_same_table(
        fact.drop_columns(FACT.key), run_sql(awkward_folder, EXPECTED_REPAIR_SQL)
    )

    keys, old_keys = (
        set(fact[name].to_pylist()) for name in (FACT.key, repair.OLD_KEY_COLUMN)
    )
    assert len(keys) == fact.num_rows
    assert old_keys < keys and min(keys - old_keys) > max_key
    removed = dict(
        repaired[repair.QUARANTINE_TABLE].groupBy("reason").sum("row_count").collect()
    )
    assert {
        "copy",
        "no date_key",
        "no platform_key",
        "unknown product_key",
    } < removed.keys()
    assert fact.num_rows + sum(removed.values()) == original_count

    repair.repair_warehouse(store, TUESDAY)
    assert store.snapshot().version == repaired.version


def test_case_variants_stay_merged_in_later_loads(spark, store):
    initial = [{}, {"platform": "amazon"}, {"platform": "Ámazon"}]
    initial += [{"model_name": "p1", "date": "2020-11-30", "platform": None}]
    load_warehouse(raw(spark, *initial), store, MONDAY)
    case_merge.merge_case_variants(store, TUESDAY)
    members_df = case_merge.summarize_merged_members(store.snapshot())
    assert rows(members_df.where("merged_members > 1").drop("product_category")) == [
        ("dim_platform", "Amazon", None, None, 2, 2, 4),
        ("dim_product", "P1", "2020-11-30", "2021-01-31", 2, 3, 6),
    ]

    later = [
        {"platform": name, "product_category": "PHONE"}
        for name in ("AMAZON", "NEW", "new")
    ]
    assert load_warehouse(raw(spark, *later, later[-1]), store) == (4, 4)
    platforms = rows(store.read(DIM_PLATFORM.name), "platform_key", "platform_name")
    assert platforms == [(1, "Amazon"), (3, "Ámazon"), (4, "new")]
    assert rows(store.read(DIM_PRODUCT.name), "product_key", "updated_at") == [
        (1, TUESDAY)
    ]


def test_initial_load_applies_ignore_case_to_fact_and_view(spark, store, tmp_path):
    raw(spark, {}, {"model_name": "p1"}).write.parquet(
        source := str(tmp_path / "source")
    )
    jobs.load(spark, source, store.root, ignore_case=True)
    assert rows(denormalize_fact(store.snapshot()), "model_name") == [("P1",)] * 2
    view_rows = rows(
        views.lifecycle_view(store.snapshot()), "model_name", "source_row_count"
    )
    assert view_rows == [("P1", 2)]


def test_tables_remain_queryable_when_view_source_is_missing(spark, store, tmp_path):
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(3))
        views.SourceConfig(str(tmp_path / "gone")).note(transaction)
        transaction.notes[views.VIEW_PROPERTY] = "lost_view"
    views.register_sql_views(spark, store.root)
    assert spark.table("numbers").count() == 3 and not spark.catalog.tableExists(
        "lost_view"
    )


def test_duplicate_dimension_members_resolve_to_smallest_key(spark):
    products = [("Phone", "P1", "2020-12-01"), ("Phone", "P1", "2019-01-01")]
    tables = make_star_schema(
        spark,
        [],
        dim_product=products,
        dim_platform=["Other", "Amazon", "Amazon"],
        dim_condition=["New"],
        dim_sale_event=["None"],
        dim_stock_status=["In Stock"],
    )
    fact_df = fact_rows(
        clean_observations(raw(spark, {})), deduplicate_dimensions(tables)
    )
    assert rows(fact_df, "product_key", "platform_key", "product_age_month") == [
        (1, 2, 1)
    ]
