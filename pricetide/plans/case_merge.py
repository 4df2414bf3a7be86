"""Merge dimension members whose names differ only in case in an existing warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns, union_all
from pricetide.functions.conversions import fold_case
from pricetide.operators.dimensions import SEEN_RANGE, widened
from pricetide.operators.facts import (
    KEY_RESOLUTION_ORDER,
    apply_recomputed_ages,
    lowercase_labels,
    with_recomputed_ages,
)
from pricetide.operators.joins import join_dimension
from pricetide.plans.warehouse import (
    IGNORE_CASE_PROPERTY,
    current_run_time,
    fact_partitions,
)
from pricetide.quality.constraints import (
    enforce_dimension_constraints,
    enforce_fact_constraints,
)
from pricetide.schema import (
    DIM_PRODUCT,
    FACT,
    KEYED_DIMENSIONS,
    LOOKUP_DIMENSIONS,
    Table,
)
from pricetide.session import run_concurrently
from pricetide.sources.store import TableStore
from pricetide.workspace import materialize_as_table, scratch_space

MERGES_TABLE = "merged_members"

MEMBER_KEY_COLUMNS = ["table_name", "member_key"]


def _members_with_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the members of all keyed dimensions into one schema and add their fact aggregates."""
    aggregations = {
        "fact_rows": F.count("*"),
        "age_month_sum": F.sum("product_age_month"),
    }

    def get_key_columns(table: Table) -> list[Column]:
        return alias_columns(table_name=F.lit(table.name), member_key=F.col(table.key))

    def select_members(table: Table) -> DataFrame:
        product_cols = {
            col_name: F.col(col_name) if table == DIM_PRODUCT else F.lit(None)
            for col_name in ("product_category", *SEEN_RANGE)
        }
        attribute_cols = alias_columns(
            member_name=F.col(table.natural_key[-1]), **product_cols
        )
        return tables[table.name].select(*get_key_columns(table), *attribute_cols)

    def aggregate_usage(dimensions: Sequence[Table]) -> DataFrame:
        grouped_facts = tables[FACT.name].groupBy(*(table.key for table in dimensions))
        keys = F.array(*(F.struct(*get_key_columns(table)) for table in dimensions))
        return grouped_facts.agg(*alias_columns(**aggregations)).select(
            F.inline(keys), *aggregations
        )

    usage_df = (
        union_all(map(aggregate_usage, [[DIM_PRODUCT], LOOKUP_DIMENSIONS]))
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(*(F.sum(col_name).alias(col_name) for col_name in aggregations))
    )
    all_members = union_all(map(select_members, KEYED_DIMENSIONS))
    return all_members.join(usage_df, MEMBER_KEY_COLUMNS, "left").fillna(
        0, list(aggregations)
    )


def _build_merge_plan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each member that has case variants to its `survivor_key` and merged date range."""
    name_cols = ("product_category", "member_name")
    variant_window = Window.partitionBy("table_name", *map(fold_case, name_cols))
    survivor = F.min_by(
        "member_key", F.struct(-F.col("fact_rows"), *name_cols, "member_key")
    )
    window_cols = alias_columns(
        members=F.count("*").over(variant_window),
        survivor_key=survivor.over(variant_window),
        earliest=F.min("first_seen_date").over(variant_window),
        latest=F.max("last_seen_date").over(variant_window),
    )
    return (
        _members_with_usage(tables)
        .select(*MEMBER_KEY_COLUMNS, *name_cols, *window_cols)
        .where(F.col("members") > 1)
    )


def _filter_plan_for_table(table: Table, plan: DataFrame) -> DataFrame:
    table_plan = plan.where(F.col("table_name") == table.name)
    return table_plan.select(
        F.col("member_key").alias(table.key), "survivor_key", "earliest", "latest"
    )


def _select_survivors(
    table: Table, members: DataFrame, plan: DataFrame, run_time: datetime
) -> DataFrame:
    joined_df = members.join(_filter_plan_for_table(table, plan), table.key, "left")
    survivors = joined_df.where(
        F.coalesce("survivor_key", table.key) == F.col(table.key)
    )
    return (widened(survivors, run_time) if table == DIM_PRODUCT else survivors).select(
        *table.columns
    )


def _remap_fact_keys(fact_df: DataFrame, plan: DataFrame) -> DataFrame:
    first_seen_dates = _filter_plan_for_table(DIM_PRODUCT, plan).withColumnRenamed(
        "earliest", "first_seen_date"
    )
    fact_df = apply_recomputed_ages(with_recomputed_ages(fact_df, first_seen_dates))
    for table in KEY_RESOLUTION_ORDER:
        key_mapping = _filter_plan_for_table(table, plan).select(
            table.key, "survivor_key"
        )
        joined_df = join_dimension(fact_df, key_mapping, [table.key], "left")
        remapped_df = joined_df.withColumn(
            table.key, F.coalesce("survivor_key", table.key)
        )
        fact_df = remapped_df.select(*FACT.columns)
    return fact_df


def merge_case_variants(store: TableStore, run_time: datetime | None = None) -> None:
    """Deduplicate members by Unicode lowercase name and make later loads case-insensitive.

    The member with the most fact rows keeps its key and spelling; ties go to the name that sorts
    first. Fact rows are remapped to it, date ranges are merged and product ages are recomputed.
    The mapping is logged in `merged_members`. All changes are validated and committed atomically.
    """
    run_time = run_time or current_run_time()
    with scratch_space(store.spark), store.transaction() as transaction:
        transaction.notes[IGNORE_CASE_PROPERTY] = True
        plan = materialize_as_table(_build_merge_plan(transaction), "merge_plan")
        affected_tables = {
            name for (name,) in plan.select("table_name").distinct().collect()
        }
        if affected_tables or MERGES_TABLE not in transaction:
            merged_members = plan.where(F.col("member_key") != F.col("survivor_key"))
            transaction.append(
                MERGES_TABLE, merged_members.drop("members", "earliest", "latest")
            )
        if not affected_tables:
            return

        def rewrite_dimension(table: Table) -> None:
            members = _select_survivors(table, transaction[table.name], plan, run_time)
            transaction.replace(table.name, members)

        run_concurrently(
            store.spark,
            rewrite_dimension,
            [t for t in KEYED_DIMENSIONS if t.name in affected_tables],
        )
        transaction.replace(
            FACT.name, _remap_fact_keys(transaction[FACT.name], plan), fact_partitions()
        )
        lowercased_dimensions = {
            table.name: lowercase_labels(transaction[table.name], table.natural_key)
            for table in KEYED_DIMENSIONS
        }
        enforce_dimension_constraints(lowercased_dimensions, KEYED_DIMENSIONS)
        enforce_fact_constraints(transaction)


def summarize_merged_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each member with its fact aggregates and the number of original members it covers."""
    merge_counts = (
        tables[MERGES_TABLE]
        .groupBy("table_name", "survivor_key")
        .count()
        .toDF(*MEMBER_KEY_COLUMNS, "others")
    )
    merged_members = (1 + F.coalesce("others", F.lit(0))).alias("merged_members")
    name_cols = ("table_name", "product_category", "member_name")
    return (
        _members_with_usage(tables)
        .join(merge_counts, MEMBER_KEY_COLUMNS, "left")
        .select(*name_cols, *SEEN_RANGE, merged_members, "fact_rows", "age_month_sum")
    )
