"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.functions.predicates import all_of


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal from a small list or dict, using JSON to avoid one Py4J call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def apply_upserts(
    base: DataFrame, updates: Sequence[DataFrame], key_columns: Sequence[str]
) -> DataFrame:
    """Upsert each DataFrame in `updates` into `base` in order, using null-safe key matching.

    Each DataFrame must have at most one row per key. `base` is the probe side of the anti join,
    so it is not shuffled as long as the updates are small enough for Spark to broadcast.
    """
    if not updates:
        return base
    latest = updates[0]
    if len(updates) > 1:
        recency_window = Window.partitionBy(*key_columns).orderBy(
            F.desc("update_number")
        )
        latest = (
            union_all(
                df.withColumn("update_number", F.lit(i)) for i, df in enumerate(updates)
            )
            .withColumn("recency", F.row_number().over(recency_window))
            .where(F.col("recency") == 1)
        )
    updated_keys = union_all(updates).select(
        *(F.col(name).alias(f"new_{name}") for name in key_columns)
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in key_columns
    )
    return base.join(updated_keys, join_condition, "left_anti").unionByName(
        latest.select(*base.columns)
    )
