"""Tests that streaming results match batch results across micro-batch boundaries and replays."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricetide.catalog import equivalent_sql
from pricetide.schema import (
    ARRIVALS_SCHEMA,
    DIM_PRODUCT,
    HISTORY_SCHEMA,
    PRODUCT_COLUMNS,
)
from pricetide.session import STATE_STORE_SETTINGS, clone_session
from pricetide.sources.data_folder import DataFolder
from pricetide.sources.observations import stream_source
from pricetide.sources.store import TableStore, Transaction
from pricetide.streaming import ingest, monitors, queries
from pricetide.streaming.runner import await_all
from pricetide.workspace import get_shared_folder
from tests.support import (
    arrivals,
    assert_same_table,
    history,
    rows,
    count_rows_read,
    run_sql,
)

SCHEMAS = {"price_arrivals": ARRIVALS_SCHEMA, "price_history": HISTORY_SCHEMA}


def fail_if_in_batch() -> None:
    """Raise inside a micro-batch. Table setup runs on the main thread; batches run on another."""
    if threading.current_thread() is not threading.main_thread():
        raise OSError("stopped for the test")


class FailAfterCommitStore(TableStore):
    """Store that fails after committing a batch, before Spark checkpoints it, to force a replay."""

    def commit(self, transaction: Transaction) -> None:
        super().commit(transaction)
        fail_if_in_batch()


class FailBeforeCommitStore(TableStore):
    def commit(self, transaction: Transaction) -> None:
        fail_if_in_batch()
        super().commit(transaction)


class StreamInputFolder:
    """Input folder for a streaming file source."""

    def __init__(self, spark, folder: Path, table_name: str):
        folder.mkdir()
        self.folder = folder
        self.stream = stream_source(
            spark, str(folder), SCHEMAS[table_name], max_files_per_batch=1
        )

    def deliver(self, table):
        """Add a Parquet file atomically so a running stream never reads a partial file."""
        staging_path = self.folder.parent / "draft.parquet"
        pq.write_table(table, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def split_into_thirds(folder, table_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    chunk_size = table.num_rows // 3 + 1
    return [
        table.slice(offset, chunk_size) for offset in (2 * chunk_size, 0, chunk_size)
    ]


def test_late_rows_update_then_retract_milestone(spark, store, tmp_path):
    input_folder = StreamInputFolder(spark, tmp_path / "inbox", "price_history")
    steps = [
        (
            [{"discount_pct": 25}, {"date": "2021-03-01", "discount_pct": 25}],
            "2021-01-31",
        ),
        ([{"discount_pct": 5}], "2021-03-01"),
        ([{"date": "2021-03-01", "discount_pct": 5}], None),
    ]
    for row_overrides, expected_date in steps:
        input_folder.deliver(history(spark, *row_overrides).toArrow())
        await_all(monitors.track_markdowns(input_folder.stream, store))
        assert rows(
            store.read(monitors.MILESTONES_TABLE), "first_20pct_discount_date"
        ) == [(expected_date,)]


def test_ingest_accepts_or_quarantines_rows_exactly_once_across_restarts(
    spark, tmp_path, awkward_folder
):
    input_folder = StreamInputFolder(spark, tmp_path / "inbox", "price_arrivals")
    output_root = str(tmp_path / "out")
    for chunk in split_into_thirds(awkward_folder, "price_arrivals"):
        input_folder.deliver(chunk)
        await_all(ingest.ingest_arrivals(input_folder.stream, output_root))
    await_all(ingest.ingest_arrivals(input_folder.stream, output_root))

    accepted_table = ingest.read_ingested(spark, output_root).toArrow()
    assert_same_table(
        accepted_table,
        run_sql(awkward_folder, equivalent_sql()["stream_source_ingest"]),
    )
    arrivals_df = DataFolder(spark, awkward_folder).arrivals()
    quarantined_df = ingest.read_ingested(spark, output_root, ingest.QUARANTINE_TABLE)
    assert quarantined_df.exceptAll(arrivals_df).isEmpty()
    assert accepted_table.num_rows + quarantined_df.count() == arrivals_df.count()


def expected_products(folder):
    cleaning_sql = equivalent_sql()["clean_snapshots"].replace(
        "price_raw", "price_arrivals"
    )
    sql = f"""
        SELECT
            product_category, model_name,
            min(first_seen_date) AS first_seen_date, max(last_seen_date) AS last_seen_date
        FROM (
            SELECT product_category, model_name, first_seen_date, last_seen_date FROM dim_product
            UNION ALL
            SELECT product_category, model_name, date, date FROM ({cleaning_sql})
            WHERE date IS NOT NULL
                AND length(product_category) BETWEEN 1 AND 100
                AND length(model_name) BETWEEN 1 AND 200
        )
        GROUP BY ALL
    """
    return run_sql(folder, sql)


def test_committed_product_keys_are_stable_across_replays_and_later_batches(
    spark, tmp_path, awkward_folder
):
    input_folder = StreamInputFolder(spark, tmp_path / "inbox", "price_arrivals")
    for chunk in split_into_thirds(awkward_folder, "price_arrivals"):
        input_folder.deliver(chunk)
    store = DataFolder(spark, awkward_folder).warehouse_copy([DIM_PRODUCT])

    def read_keys():
        return set(rows(store.read(DIM_PRODUCT.name), "product_key", *PRODUCT_COLUMNS))

    initial_keys = read_keys()
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        await_all(
            ingest.upsert_products(
                input_folder.stream, FailAfterCommitStore(spark, store.root)
            )
        )
    keys_after_first_batch = read_keys()
    await_all(ingest.upsert_products(input_folder.stream, store))

    assert initial_keys < keys_after_first_batch < read_keys()
    assert sorted(key for key, *_ in read_keys()) == list(
        range(1, len(read_keys()) + 1)
    )
    expected = expected_products(awkward_folder)
    products_df = store.read(DIM_PRODUCT.name).select(expected.column_names)
    assert_same_table(products_df.toArrow(), expected)


def test_product_upsert_flags_only_new_products(spark, sample_folder):
    products_df = queries.stream_product_upsert(spark, sample_folder)
    existing_df = DataFolder(spark, sample_folder).warehouse()[DIM_PRODUCT.name]
    assert rows(products_df.where("NOT is_new"), "product_key") == rows(
        existing_df, "product_key"
    )
    expected = expected_products(sample_folder)
    assert_same_table(products_df.select(expected.column_names).toArrow(), expected)


def make_product_day_rows(template_df, products, days):
    """Expand a single template row into an Arrow table with one row per product per day."""
    row_index = F.explode(F.sequence(F.lit(0), F.lit(products * days - 1)))
    day = F.date_add(F.lit("2021-01-31"), (F.col("number") / products).cast("int"))
    column_overrides = {
        "model_name": F.concat(F.lit("P"), F.col("number") % products),
        "date": day.cast(template_df.schema["date"].dataType),
    }
    return (
        template_df.withColumn("number", row_index)
        .withColumns(column_overrides)
        .drop("number")
        .toArrow()
    )


def test_late_row_avoids_full_history_scan_and_leaves_no_temp_files(
    spark, store, tmp_path
):
    input_folder = StreamInputFolder(spark, tmp_path / "inbox", "price_history")
    input_folder.deliver(
        make_product_day_rows(
            history(spark, {"discount_pct": 25}), products=2000, days=100
        )
    )
    await_all(monitors.track_markdowns(input_folder.stream, store))
    initial_temp_files = set(
        Path(get_shared_folder(spark).removeprefix("file:")).rglob("part-*")
    )

    input_folder.deliver(
        history(spark, {"model_name": "P77", "discount_pct": 0}).toArrow()
    )
    rows_read = count_rows_read(
        spark, lambda: await_all(monitors.track_markdowns(input_folder.stream, store))
    )
    assert rows_read < 0.1 * 2000 * 100
    updated_df = store.read(monitors.MILESTONES_TABLE).where(
        "day_to_20pct_discount > 0"
    )
    assert rows(updated_df, "model_name", "day_to_20pct_discount") == [("P77", 1)]
    assert (
        set(Path(get_shared_folder(spark).removeprefix("file:")).rglob("part-*"))
        <= initial_temp_files
    )


def test_small_batch_avoids_full_product_dimension_scan(spark, store, tmp_path):
    input_folder = StreamInputFolder(spark, tmp_path / "inbox", "price_arrivals")
    input_folder.deliver(
        make_product_day_rows(arrivals(spark, {}), products=80_000, days=1)
    )
    await_all(ingest.upsert_products(input_folder.stream, store))

    input_folder.deliver(
        arrivals(spark, {"date": "2020-01-01"}, {"model_name": "P7 Plus"}).toArrow()
    )
    assert (
        count_rows_read(
            spark, lambda: await_all(ingest.upsert_products(input_folder.stream, store))
        )
        < 8000
    )
    upserted_df = store.read(DIM_PRODUCT.name).where(
        "updated_at IS NOT NULL OR product_key > 80000"
    )
    assert rows(upserted_df, "product_key", "model_name") == [
        (2, "P1"),
        (80_001, "P7 Plus"),
    ]


def test_stream_uses_rocksdb_state_store_on_unconfigured_session(
    spark, tmp_path, awkward_folder
):
    session = clone_session(spark)
    for key in STATE_STORE_SETTINGS:
        session.conf.unset(key)
    source_df = DataFolder(session, awkward_folder).arrivals_stream()
    await_all(
        query := monitors.track_latest_prices(
            source_df, TableStore(session, str(tmp_path))
        )
    )
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
