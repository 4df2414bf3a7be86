"""Tests for warehouse loads and dimension refreshes, including failure handling and recovery."""

from datetime import timedelta

import pytest
from pyspark import TaskContext

from pricetide.catalog import equivalent_sql
from pricetide.errors import ConstraintError, LabelTooLongError, NoValidDateError
from pricetide.operators.facts import denormalize_fact
from pricetide.operators.joins import BROADCAST_LIMIT_SETTING
from pricetide.plans import deliveries, queries
from pricetide.plans.recovery_drill import simulate_crash_recovery
from pricetide.plans.warehouse import (
    create_missing_tables,
    load_warehouse,
    refresh_dimensions,
    reload_fact,
)
from pricetide.quality.constraints import count_table_rows
from pricetide.schema import (
    DIM_PLATFORM,
    DIM_PRODUCT,
    FACT,
    KEYED_DIMENSIONS,
    STAR_SCHEMA,
)
from tests.support import (
    MONDAY,
    TUESDAY,
    arrivals,
    assert_same_table,
    raw,
    rows,
    run_sql,
    settings,
    make_star_schema,
)

DIRTY_ROWS = [
    {},
    {},
    {"date": "2021-02-01", "sale_event": "Spring Sale", "platform": " Amazon "},
    {"date": "2021-03-02", "sale_event": None, "discount_pct": "n/a", "rating": "100"},
    {"date": "junk", "model_name": "Undated", "platform": "Corner Shop"},
    {"date": "2021-03-03", "platform": " "},
    {"date": "2021-03-04", "model_name": None},
]


def get_table_row_counts(store) -> list[int]:
    counts = dict(count_table_rows(store.snapshot(), STAR_SCHEMA).collect())
    return [counts[table.name] for table in STAR_SCHEMA]


def test_create_missing_tables_creates_empty_typed_tables_idempotently(store):
    assert create_missing_tables(store) == [table.name for table in STAR_SCHEMA]
    snapshot = store.snapshot()
    for table in STAR_SCHEMA:
        assert snapshot[table.name].schema == table.schema.toNullable()
    assert get_table_row_counts(store) == [0] * 7
    assert create_missing_tables(store) == []
    assert store.snapshot().version == snapshot.version


def test_load_filters_invalid_rows_per_table(spark, store):
    source_df = raw(spark, *DIRTY_ROWS)
    assert load_warehouse(source_df, store, MONDAY) == (7, 4)
    snapshot = store.snapshot()
    assert get_table_row_counts(store) == [335, 1, 2, 1, 3, 1, 4]
    assert rows(
        denormalize_fact(snapshot), "product_age_month", "sale_event_name", "rating"
    ) == [
        (0, "None", "4.50"),
        (0, "None", "4.50"),
        (1, "Spring Sale", "4.50"),
        (2, "None", None),
    ]
    assert set(rows(snapshot[FACT.name], "loaded_at")) == {(MONDAY,)}
    assert snapshot[FACT.name].schema == FACT.schema.toNullable()

    assert all(
        change.is_empty for change in refresh_dimensions(source_df, store, TUESDAY)
    )
    assert store.snapshot().version == snapshot.version


def test_blank_event_rows_are_dropped_without_event_named_none(spark, store):
    assert load_warehouse(raw(spark, {"sale_event": " "}), store) == (1, 0)
    assert rows(store.read("dim_sale_event"), "sale_event_name") == [("No Event",)]
    assert load_warehouse(
        raw(spark, {"sale_event": " "}), store, blank_event="None"
    ) == (1, 1)


def test_product_upsert_only_extends_date_ranges_and_preserves_surrogate_keys(
    spark, store
):
    first_df = raw(spark, {}, {"model_name": "Gone"}, {"model_name": "Same"})
    second_df = raw(
        spark, {"date": "2020-05-05"}, {"model_name": "Same"}, {"model_name": "Added"}
    )
    refresh_dimensions(first_df, store, MONDAY, [DIM_PRODUCT])
    (change,) = refresh_dimensions(second_df, store, TUESDAY, [DIM_PRODUCT])
    assert (change.inserted, change.updated) == (1, 1)
    assert rows(store.read(DIM_PRODUCT.name).drop("product_category")) == [
        (1, "Gone", "2021-01-31", "2021-01-31", MONDAY, None),
        (2, "P1", "2020-05-05", "2021-01-31", MONDAY, TUESDAY),
        (3, "Same", "2021-01-31", "2021-01-31", MONDAY, None),
        (4, "Added", "2021-01-31", "2021-01-31", TUESDAY, None),
    ]


def test_lookup_dimension_refreshes_independently_without_valid_dates(spark, store):
    refresh_dimensions(raw(spark, {"date": None}), store, MONDAY, [DIM_PLATFORM])
    assert list(store.snapshot()) == [DIM_PLATFORM.name]
    assert rows(store.read(DIM_PLATFORM.name)) == [(1, "Amazon", MONDAY)]


@pytest.mark.parametrize(
    ("defect", "error"),
    [
        ({"date": "junk"}, NoValidDateError),
        ({"date": "junk", "platform": "p" * 101}, NoValidDateError),
        ({"model_name": "m" * 201}, LabelTooLongError),
        ({"stock_status": "s" * 101}, LabelTooLongError),
    ],
)
def test_failed_load_publishes_no_rows(spark, store, defect, error):
    with pytest.raises(error):
        load_warehouse(raw(spark, defect), store)
    assert get_table_row_counts(store) == [0] * 7


def test_label_length_check_applies_only_to_new_members(spark, store):
    source_df = raw(spark, {"platform": "p" * 101, "model_name": "m" * 200})
    refresh_dimensions(source_df, store, dimensions=[DIM_PLATFORM], check_lengths=False)
    changes = refresh_dimensions(
        source_df, store, dimensions=[DIM_PRODUCT, DIM_PLATFORM]
    )
    assert [change.inserted for change in changes] == [1, 0]


def test_constraint_violation_rolls_back_all_dimensions(spark, store):
    initial_snapshot = store.publish(
        make_star_schema(spark, [], dim_platform=["Amazon", "Amazon"])
    )
    with pytest.raises(ConstraintError, match="dim_platform repeats a unique key"):
        refresh_dimensions(raw(spark, {}), store, dimensions=KEYED_DIMENSIONS)
    assert store.snapshot().stored == initial_snapshot.stored
    assert store.superseded_folders() == []


def test_reload_with_orphan_date_key_preserves_existing_fact(spark, store):
    load_warehouse(raw(spark, {}), store)
    with pytest.raises(ConstraintError, match="date_key has no parent"):
        reload_fact(raw(spark, {}, {"date": "2030-01-01"}), store)
    assert rows(store.read(FACT.name), "date_key") == [("2021-01-31",)]


def test_failed_deliveries_roll_back_without_blocking_later_deliveries(spark, store):
    batches = [
        [{}, {}],
        [{"model_name": "Lost"}, {"condition": "c" * 101}],
        [{"date": "junk", "platform": "Lost"}],
        [
            {"model_name": "P2", "date": "2021-01-30"},
            {"model_name": "m" * 201, "date": None},
        ],
    ]
    records = [
        row | {"delivered_at": MONDAY + timedelta(microseconds=batch_index)}
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]
    report = rows(
        deliveries.refresh_per_delivery(arrivals(spark, *reversed(records)), store)
    )
    assert report[0][0] == MONDAY
    assert [row[1:] for row in report] == [
        ("committed", 2, 335, 1, 1, 1, 1, 1),
        ("label_too_long", 2, 335, 1, 1, 1, 1, 1),
        ("no_valid_date", 1, 335, 1, 1, 1, 1, 1),
        ("committed", 2, 336, 2, 1, 1, 1, 1),
    ]
    assert rows(store.read(DIM_PRODUCT.name), "product_key", "model_name") == [
        (1, "P1"),
        (2, "P2"),
    ]


def test_late_arriving_rows_restate_ages_and_overlong_labels_are_quarantined(
    spark, store
):
    source_df = raw(spark, {})
    load_warehouse(source_df, store)
    backdated = {"date": "2020-11-30"}
    late_df = arrivals(
        spark, backdated, backdated | {"model_name": "A0"}, {"platform": "p" * 101}
    )
    assert deliveries.load_new_data(source_df, late_df, store) == (3, 3)
    ages = rows(store.read(FACT.name), "product_key", "product_age_month")
    assert ages == [(1, 0), (1, 2), (2, 0)]
    assert rows(store.read(deliveries.QUARANTINE_TABLE), "platform") == [("p" * 101,)]
    assert store.read("dim_date").count() == 32 + 365


def test_failed_load_of_new_data_does_not_publish_quarantine_table(spark, store):
    create_missing_tables(store)
    initial_version = store.snapshot().version
    overlong_row = {"platform": "p" * 101}
    with pytest.raises(LabelTooLongError):
        deliveries.load_new_data(
            raw(spark, overlong_row), arrivals(spark, overlong_row), store
        )
    assert store.snapshot().version == initial_version


def test_load_recovers_from_crashes(spark, store):
    load_warehouse(raw(spark, {"date": "2021-12-31", "model_name": "Old"}), store)
    report_df = simulate_crash_recovery(raw(spark, *DIRTY_ROWS), store.root)
    counts = {(phase, name): count for phase, name, count in report_df.collect()}
    expected = {
        "stopped_in_dimensions": [1, 1, 1, 1, 1, 1, 1],
        "stopped_in_fact": [335, 2, 2, 1, 3, 1, 1],
        "finished": [335, 2, 2, 1, 3, 1, 4],
        "repeated": [335, 2, 2, 1, 3, 1, 4],
    }
    assert {
        phase: [counts[phase, t.name] for t in STAR_SCHEMA] for phase in expected
    } == expected
    products = rows(store.read(DIM_PRODUCT.name), "product_key", "model_name")
    assert products == [(1, "Old"), (2, "P1")]
    stale_folders = [
        folder for folder in store.superseded_folders() if FACT.name in folder
    ]
    assert (
        len(stale_folders) == 4
    ), "the empty, the old, the half-written and the repeated fact"


def test_source_task_retries_do_not_drop_or_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost, for the test")

    source_df = raw(spark, *({"model_name": f"P{i % 7}"} for i in range(40)))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        load_warehouse(
            source_df.coalesce(2).mapInArrow(fail_first_attempt, source_df.schema),
            store,
        )
    assert rows(denormalize_fact(store.snapshot()), "model_name") == rows(
        source_df, "model_name"
    )
    assert rows(store.read(DIM_PRODUCT.name), "product_key") == [
        (key,) for key in range(1, 8)
    ]


def test_reload_overwrites_fact_table_from_source(spark, awkward_folder):
    expected_sql = f"""
        WITH cleaned AS ({equivalent_sql()["clean_snapshots"]})
        SELECT
            date AS date_key, product_category, model_name,
            platform AS platform_name, condition AS condition_name,
            coalesce(sale_event, 'None') AS sale_event_name, stock_status AS stock_status_name,
            date_diff('month', least(first_seen_date, min(date) OVER product), date)::INT
                AS product_age_month,
            COLUMNS('_price_|discount|rating|reviews')
        FROM cleaned LEFT JOIN dim_product USING (product_category, model_name)
        WHERE date IS NOT NULL
        WINDOW product AS (PARTITION BY product_category, model_name)
        QUALIFY '' NOT IN (product_category, model_name, platform, condition, stock_status)
    """
    fact = queries.fact_reload(spark, awkward_folder).toArrow()
    assert len(fact[FACT.key].drop_null().unique()) == fact.num_rows
    assert_same_table(
        fact.drop_columns(FACT.key), run_sql(awkward_folder, expected_sql)
    )
