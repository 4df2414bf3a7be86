"""Test helpers for building small DataFrames and inspecting results."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, LongType, StructType

from pricetide import schema
from pricetide.frames import create_literal_df
from pricetide.operators.joins import BROADCAST_LIMIT_SETTING

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

MONDAY = datetime(2026, 1, 5, tzinfo=UTC)
TUESDAY = datetime(2026, 1, 6, tzinfo=UTC)

OBSERVATION = {
    "delivered_at": MONDAY,
    "date": "2021-01-31",
    "product_category": "Phone",
    "model_name": "P1",
    "platform": "Amazon",
    "condition": "New",
    "sale_event": "None",
    "stock_status": "In Stock",
    "launch_price_usd": "1000",
    "launch_price_inr": "83000",
    "current_price_usd": "900",
    "current_price_inr": "74700",
    "discount_pct": "10",
    "rating": "4.5",
    "reviews_count": "10",
}
FACT_ROW = {
    **OBSERVATION,
    **dict.fromkeys([schema.FACT.key, *schema.FOREIGN_KEYS], 1),
    "date_key": "2021-01-31",
    "product_age_month": 0,
    "loaded_at": MONDAY,
}

_CONVERSIONS = {DateType: date.fromisoformat, DecimalType: Decimal, LongType: int}


def _make_df(
    spark: SparkSession, fields: StructType, defaults: dict, overrides: tuple
) -> DataFrame:
    def cast_value(value: object, data_type: type) -> object:
        convert = _CONVERSIONS.get(data_type)
        return value if value is None or convert is None else convert(str(value))

    records = [defaults | override for override in overrides]
    values = [
        [cast_value(row.get(f.name), type(f.dataType)) for f in fields]
        for row in records
    ]
    return create_literal_df(spark, values, fields.toNullable())


def raw(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build string-typed observations, one row per dict of overrides to the defaults."""
    return _make_df(spark, schema.RAW_SCHEMA, OBSERVATION, overrides)


def arrivals(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build observations like `raw`, with a delivery timestamp."""
    return _make_df(spark, schema.ARRIVALS_SCHEMA, OBSERVATION, overrides)


def history(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build observations like `raw`, using the typed history schema."""
    return _make_df(spark, schema.HISTORY_SCHEMA, OBSERVATION, overrides)


def make_star_schema(
    spark: SparkSession, facts: list[dict], **members: list[str | tuple[str, str]]
) -> dict[str, DataFrame]:
    """Build fact and dimension tables, giving members sequential surrogate keys from 1."""
    tables = {schema.FACT.name: _make_df(spark, schema.FACT.schema, FACT_ROW, facts)}
    for table in schema.KEYED_DIMENSIONS:
        names = members.get(table.name, [])
        labels = [(name,) if isinstance(name, str) else name for name in names]
        records = [
            dict(zip(table.columns, (key, *row)))
            for key, row in enumerate(labels, start=1)
        ]
        tables[table.name] = _make_df(
            spark, table.schema, {"created_at": MONDAY}, records
        )
    return tables


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, converting dates and decimals to strings."""
    return [
        tuple(str(value) if type(value) in (date, Decimal) else value for value in row)
        for row in _to_tuples(df.select(*columns or df.columns).toArrow())
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows like `listed`, sorted with nulls first."""
    return sorted(listed(df, *columns), key=_nulls_first_key)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats have a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pairs = zip(
        *(
            sorted(_to_tuples(table), key=_nulls_first_key)
            for table in (actual, expected)
        )
    )
    for actual_row, expected_row in pairs:
        approx = (
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
            for x in expected_row
        )
        assert actual_row == tuple(approx)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run `action` with AQE disabled and return its queries' physical plans as strings."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(200)
        return [latest.apply(i) for i in range(latest.size())]

    last_id = max(
        (execution.executionId() for execution in get_executions()[-1:]), default=-1
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        action()
    return [
        e.physicalPlanDescription()
        for e in get_executions()
        if e.executionId() > last_id
    ]


def count_scans(plans: list[str], path_pattern: str) -> int:
    """Count the file scans in `plans` whose location matches `path_pattern`."""
    return len(re.findall(rf"Location: .*{path_pattern}", "\n".join(plans)))


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions quickly evict skipped stages. They ran no tasks, so ignore them.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def measure_result_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes an action's tasks send to the driver, e.g. broadcasts and sort samples."""
    return sum(stage.resultSize() for stage in _capture_stages(spark, action))
