"""Star schema constraint checks, implemented as Spark jobs because Parquet enforces none.

The report functions count violations in stored tables. The `enforce_` functions validate a load's
output after it is written and before it is published.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.errors import ConstraintError
from pricetide.frames import create_literal_df, alias_columns, union_all
from pricetide.functions.predicates import all_not_null, exceeds_max_length
from pricetide.operators.joins import prefilter_by_keys
from pricetide.schema import (
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    KEYED_DIMENSIONS,
    LOOKUP_DIMENSIONS,
    STAR_SCHEMA,
    Table,
)
from pricetide.session import run_concurrently
from pricetide.workspace import materialize_as_table

CONSTRAINT_COLUMNS = ("table_name", "constraint_kind")


def count_table_rows(
    warehouse: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Count the rows of each table, all in one stage."""
    tagged = union_all(
        warehouse[table.name].select(F.lit(i).alias("table_number"))
        for i, table in enumerate(tables)
    )
    counts = {
        table.name: F.count_if(F.col("table_number") == i)
        for i, table in enumerate(tables)
    }
    return tagged.agg(*alias_columns(**counts)).unpivot(
        [], list(counts), "table_name", "row_count"
    )


def _key_constraints(table: Table) -> dict[str, tuple[str, ...]]:
    unique = {"unique": table.natural_key} if table.natural_key else {}
    return {"primary": (table.key,)} | unique


def _key_value(table: Table, kind: str) -> list[Column]:
    """Return a row's value for one key constraint, in a schema common to all tables."""
    key = F.array(*_key_constraints(table)[kind]).cast("array<string>")
    return alias_columns(
        table_name=F.lit(table.name), constraint_kind=F.lit(kind), key_value=key
    )


def _dimension_key_values(
    warehouse: Mapping[str, DataFrame], dimensions: Sequence[Table]
) -> DataFrame:
    """Return each key value with its row count and whether all required columns are non-null."""

    def select_key_values(table: Table) -> DataFrame:
        values = F.array(
            *(F.struct(*_key_value(table, kind)) for kind in _key_constraints(table))
        )
        is_complete = all_not_null(*table.required_columns).alias("is_complete")
        return warehouse[table.name].select(F.inline(values), is_complete)

    return (
        union_all(map(select_key_values, dimensions))
        .groupBy(*CONSTRAINT_COLUMNS, "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_and("is_complete").alias("is_complete"),
        )
    )


def _key_block() -> Column:
    return F.shiftright(FACT.key, 6)


def _aggregate_key_bitmaps(fact: DataFrame) -> DataFrame:
    """Check each block of 64 consecutive fact keys for duplicates and null keys or load times.

    A block's keys are aggregated into a 64-bit bitmap before the shuffle. Loads assign consecutive
    keys, so this exact check shuffles 1/64 of the rows that grouping by key would.
    """
    key = F.col(FACT.key)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    metadata_columns = [
        name for name in FACT.required_columns if name not in FOREIGN_KEYS
    ]
    return fact.groupBy(_key_block().alias("block")).agg(
        (F.count(key) > F.bit_count(F.bit_or(bit))).alias("has_repeat"),
        F.bool_and(all_not_null(*metadata_columns)).alias("is_stamped"),
    )


def find_duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """Return each duplicate fact key with its `row_count`.

    When duplicates are few, blocks without any are filtered out before the shuffle.
    """
    blocks = materialize_as_table(
        _aggregate_key_bitmaps(fact).where("has_repeat").select("block"), "blocks"
    )
    candidates = prefilter_by_keys(fact.withColumn("block", _key_block()), blocks)
    counts = candidates.groupBy(FACT.key).agg(F.count("*").alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def repeated_keys(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate primary or unique key value with its row count."""
    fact_duplicates = find_duplicate_fact_keys(warehouse[FACT.name])
    return (
        _dimension_key_values(warehouse, DIMENSIONS)
        .drop("is_complete")
        .unionByName(fact_duplicates.select(*_key_value(FACT, "primary"), "row_count"))
        .where(F.col("row_count") > 1)
    )


def key_constraint_summary(
    warehouse: Mapping[str, DataFrame], duplicates: DataFrame
) -> DataFrame:
    """Summarize `repeated_keys` per primary and unique key, including keys with no violations."""
    constraints = create_literal_df(
        duplicates.sparkSession,
        [
            (table.name, kind)
            for table in STAR_SCHEMA
            for kind in _key_constraints(table)
        ],
        "table_name string, constraint_kind string",
    )
    violations = duplicates.groupBy(*CONSTRAINT_COLUMNS).agg(
        F.count("*").alias("repeated_keys"),
        F.sum(F.col("row_count") - 1).alias("surplus_rows"),
    )
    return (
        constraints.join(count_table_rows(warehouse, STAR_SCHEMA), "table_name")
        .join(violations, list(CONSTRAINT_COLUMNS), "left")
        .fillna(0)
        .withColumn("distinct_keys", F.col("row_count") - F.col("surplus_rows"))
        .select(
            *CONSTRAINT_COLUMNS,
            "row_count",
            "distinct_keys",
            "repeated_keys",
            "surplus_rows",
        )
    )


def column_violations(
    table_name: str,
    rows: DataFrame,
    required: Iterable[str] = (),
    length_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Per column and rule, the rows with a null in a required column or an over-long label."""
    rules = [(column, "not_null", ~all_not_null(column)) for column in required]
    for column, limit in (length_limits or {}).items():
        rules.append((column, "max_length", exceeds_max_length({column: limit})))
    violation_counts = [
        F.struct(
            *alias_columns(
                column_name=F.lit(column),
                rule=F.lit(rule),
                row_count=F.count_if(is_violation),
            )
        )
        for column, rule, is_violation in rules
    ]
    aggregated = rows.agg(F.array(*violation_counts).alias("findings"))
    return aggregated.select(
        F.lit(table_name).alias("table_name"), F.inline("findings")
    )


def _encode_join_key(dimension: Table) -> list[Column]:
    """Encode a key as (dimension index, numeric value) so one join checks all six dimensions."""
    value = (
        F.unix_date(dimension.key) if dimension == DIM_DATE else F.col(dimension.key)
    )
    return alias_columns(
        link=F.lit(DIMENSIONS.index(dimension)), key_value=value.cast("long")
    )


def unmatched_keys(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return each unmatched `foreign_key` and `key_value` with its `row_count`, including nulls."""

    def count_references(tables: Sequence[Table]) -> DataFrame:
        combinations = (
            warehouse[FACT.name].groupBy(*(table.key for table in tables)).count()
        )
        join_keys = F.array(*(F.struct(*_encode_join_key(table)) for table in tables))
        return combinations.select(F.inline(join_keys), "count")

    # Each aggregation reads only its own columns, and partial aggregation keeps its shuffle small.
    references = union_all(
        map(count_references, ([DIM_DATE], [DIM_PRODUCT], LOOKUP_DIMENSIONS))
    )
    parent_keys = union_all(
        warehouse[table.name].select(*_encode_join_key(table)) for table in DIMENSIONS
    )
    orphans = references.join(parent_keys, ["link", "key_value"], "left_anti")
    foreign_key = F.get(F.lit(list(FOREIGN_KEYS)), "link").alias("foreign_key")
    return orphans.groupBy(foreign_key, "key_value").agg(
        F.sum("count").alias("row_count")
    )


def orphan_foreign_keys(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned fact rows and distinct missing values per foreign key, ignoring nulls."""
    orphans = unmatched_keys(warehouse).where(all_not_null("key_value"))
    counts = orphans.groupBy("foreign_key").agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("missing_key_count")
    )
    all_foreign_keys = create_literal_df(
        counts.sparkSession, zip(FOREIGN_KEYS), "foreign_key string"
    )
    return all_foreign_keys.join(counts, "foreign_key", "left").fillna(0)


def unused_members(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the products and lookup members that no fact row references.

    A refresh never deletes, so retired and misspelt members accumulate in filter lists.
    """

    def find_unused(table: Table) -> DataFrame:
        referenced_keys = warehouse[FACT.name].select(table.key).distinct()
        columns = alias_columns(
            table_name=F.lit(table.name),
            member_key=F.col(table.key),
            member_name=F.concat_ws(" - ", *table.natural_key),
        )
        return (
            warehouse[table.name]
            .join(referenced_keys, table.key, "left_anti")
            .select(*columns)
        )

    return union_all(map(find_unused, KEYED_DIMENSIONS))


def _raise_on_violations(spark: SparkSession, *checks: Callable[[], DataFrame]) -> None:
    """Run the checks and raise `ConstraintError` with their distinct messages, if any.

    Each check returns a single-column DataFrame of messages.
    """

    def collect_messages(check: Callable[[], DataFrame]) -> list[str]:
        return [
            message
            for (message,) in check().toDF("problem").dropna().distinct().collect()
        ]

    if violations := set().union(*run_concurrently(spark, collect_messages, checks)):
        raise ConstraintError("; ".join(sorted(violations)))


def enforce_dimension_constraints(
    warehouse: Mapping[str, DataFrame], dimensions: Sequence[Table] = DIMENSIONS
) -> None:
    """Raise `ConstraintError` on any primary key, unique or not-null violation."""
    duplicate_message = F.format_string("%s repeats a %s key", *CONSTRAINT_COLUMNS)
    null_message = F.format_string("%s has a null in a required column", "table_name")
    violation = F.when(F.col("row_count") > 1, duplicate_message).when(
        ~F.col("is_complete"), null_message
    )
    key_values = _dimension_key_values(warehouse, dimensions)
    _raise_on_violations(key_values.sparkSession, lambda: key_values.select(violation))


def enforce_fact_constraints(warehouse: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintError` on any fact table primary key, not-null or foreign key violation.

    Each constrained column is read once.
    """
    null_message = f"{FACT.name} has a null in a required column"
    block_violations = F.array(
        F.when(F.col("has_repeat"), f"{FACT.name} repeats a primary key"),
        F.when(~F.col("is_stamped"), null_message),
    )
    orphan_message = F.format_string(f"{FACT.name}.%s has no parent", "foreign_key")
    foreign_key_violation = F.when(all_not_null("key_value"), orphan_message).otherwise(
        null_message
    )
    _raise_on_violations(
        warehouse[FACT.name].sparkSession,
        lambda: _aggregate_key_bitmaps(warehouse[FACT.name]).select(
            F.explode(block_violations)
        ),
        lambda: unmatched_keys(warehouse).select(foreign_key_violation),
    )
