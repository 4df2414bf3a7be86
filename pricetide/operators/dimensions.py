"""Extract dimension members from observations and plan upserts to the stored dimensions.

Members of all dimensions are processed together, keyed by `table_name` and the `labels` array, so
a refresh needs only one join and one sort. Members are never deleted and surrogate keys never
change, which keeps previously loaded facts valid.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import apply_upserts, collection_literal, alias_columns, union_all
from pricetide.functions.conversions import fold_case
from pricetide.functions.predicates import any_of, all_non_empty, all_not_null
from pricetide.operators.calendar import build_calendar
from pricetide.operators.ranking import with_row_number
from pricetide.schema import (
    BLANK_EVENT,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SALE_EVENT,
    DIMENSIONS,
    LOOKUP_DIMENSIONS,
    PRODUCT_COLUMNS,
    Table,
)
from pricetide.session import run_steps_concurrently
from pricetide.workspace import materialize

MEMBER_NATURAL_KEY = ("table_name", "labels")
SEEN_RANGE = ("first_seen_date", "last_seen_date")


@dataclass(frozen=True)
class DimensionUpsert:
    """The rows to upsert into one dimension, with insert and update counts."""

    table: Table
    rows: DataFrame
    inserted: int = 0
    updated: int = 0
    inserted_over_long: int = 0

    @property
    def is_empty(self) -> bool:
        return self.inserted + self.updated == 0

    def applied_to(self, stored: DataFrame) -> DataFrame:
        """Return the stored dimension with this upsert applied."""
        if self.updated:
            return apply_upserts(stored, [self.rows], [self.table.key])
        return stored.unionByName(self.rows)


def _seen_range(start_col: str = "date", end_col: str = "date") -> list[Column]:
    return alias_columns(
        first_seen_date=F.min(start_col), last_seen_date=F.max(end_col)
    )


def _widen_seen_range(start_col: str, end_col: str) -> dict[str, Column]:
    first_seen, last_seen = SEEN_RANGE
    return {
        first_seen: F.least(first_seen, start_col),
        last_seen: F.greatest(last_seen, end_col),
    }


def _member_columns(table: Table, columns: Sequence[str]) -> list[Column]:
    return alias_columns(
        table_name=F.lit(table.name), labels=F.array(*columns).cast("array<string>")
    )


def get_product_date_ranges(observations: DataFrame) -> DataFrame:
    """Return the first and last seen dates of each product with both labels and a valid date."""
    ranges = observations.groupBy(*PRODUCT_COLUMNS).agg(*_seen_range())
    return ranges.where(
        all_non_empty(*PRODUCT_COLUMNS) & all_not_null("first_seen_date")
    )


def sightings(
    observations: DataFrame,
    dimensions: Sequence[Table] = DIMENSIONS,
    per: Sequence[str] = (),
    blank_event: str = BLANK_EVENT,
) -> DataFrame:
    """Extract one row per dimension member and `per` group from cleaned observations.

    Products require a valid date and have a seen range, as does the calendar's single placeholder
    row, which has no labels. Lookup members come from all rows. A blank sale event maps to the
    member `blank_event`; other blank labels are skipped. `count` is the member's row count.
    """
    if DIM_SALE_EVENT in dimensions:
        observations = observations.fillna(blank_event, "sale_event")

    def aggregate_members(tables: list[Table], seen_range: list[Column]) -> DataFrame:
        labels = [label for table in tables for label in table.labels]
        members = F.array(
            *(F.struct(*_member_columns(table, table.labels)) for table in tables)
        )
        aggregates = [*seen_range, F.count("*").alias("count")]
        combinations = observations.groupBy(*per, *labels).agg(*aggregates)
        return combinations.select(*per, F.inline(members), *SEEN_RANGE, "count")

    # The two aggregations read different columns. Combining them would multiply the product
    # cardinality by the lookup cardinality.
    parts = []
    if dated_tables := [
        table for table in dimensions if table not in LOOKUP_DIMENSIONS
    ]:
        parts.append(
            aggregate_members(dated_tables, _seen_range()).where(
                all_not_null("first_seen_date")
            )
        )
    if lookup_tables := [table for table in dimensions if table in LOOKUP_DIMENSIONS]:
        parts.append(aggregate_members(lookup_tables, _null_seen_range()))
    return (
        union_all(parts)
        .where(F.forall("labels", lambda label: label != ""))
        .groupBy(*per, *MEMBER_NATURAL_KEY)
        .agg(*_seen_range(*SEEN_RANGE), F.sum("count").alias("count"))
    )


def get_product_row_counts(observed: DataFrame) -> DataFrame:
    """Return each product's labels and row `count` from the output of `sightings`."""
    labels = [F.get("labels", i).alias(name) for i, name in enumerate(PRODUCT_COLUMNS)]
    return observed.where(F.col("table_name") == DIM_PRODUCT.name).select(
        *labels, "count"
    )


def _null_seen_range() -> list[Column]:
    return [F.lit(None).cast("date").alias(bound) for bound in SEEN_RANGE]


def _union_stored_members(
    warehouse: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    return union_all(
        warehouse[table.name].select(
            *_member_columns(table, table.natural_key),
            F.col(table.key).alias("stored_key"),
            F.struct(
                *(SEEN_RANGE if table == DIM_PRODUCT else _null_seen_range())
            ).alias("stored_range"),
            "created_at",
        )
        for table in tables
    )


def _join_stored_members(
    observed: DataFrame, stored: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join observed members to stored members, forcing a sort-merge join.

    Both sides have one row per member, so there is no skew. Without the hint, Spark would size the
    stored members by their compressed files, then collect and broadcast them on every refresh.
    """
    return observed.join(stored.hint("merge"), list(join_keys), "left")


def normalize_member_case(
    observed: DataFrame, warehouse: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Merge members from `sightings` whose labels differ only in case.

    Uses the spelling of the stored member with the smallest key, or else the most frequent one.
    """
    folded_labels = F.transform("labels", fold_case).alias("folded")
    stored = (
        _union_stored_members(warehouse, tables)
        .groupBy("table_name", folded_labels)
        .agg(F.min_by("labels", "stored_key").alias("stored_labels"))
    )
    most_frequent_labels = F.min_by("labels", F.struct(-F.col("count"), "labels"))
    merged = observed.groupBy("table_name", folded_labels).agg(
        *_seen_range(*SEEN_RANGE),
        *alias_columns(labels=most_frequent_labels, count=F.sum("count")),
    )
    return (
        _join_stored_members(merged, stored, ["table_name", "folded"])
        .withColumn("labels", F.coalesce("stored_labels", "labels"))
        .select(*observed.columns)
    )


def _find_changed_members(
    stored: DataFrame, observed: DataFrame, max_used_keys: Mapping[str, int]
) -> DataFrame:
    """Return observed members that are new or extend their seen range, with their `member_key`.

    New keys continue from the maximum stored key in label order, so they do not depend on row
    order or partitioning, and gaps in the stored keys are not reused. Only new members are sorted,
    because a sort collects a sample of its input to the driver.
    """
    is_new = ~all_not_null("stored_key")
    widened_range = _widen_seen_range(
        *(f"stored_range.{bound}" for bound in SEEN_RANGE)
    )
    # Safe to broadcast: one row per dimension, regardless of data volume.
    max_stored_keys = stored.groupBy("table_name").agg(
        F.max("stored_key").alias("largest_key")
    )
    changed = materialize(
        _join_stored_members(observed, stored, MEMBER_NATURAL_KEY)
        .withColumns({"is_new": is_new, **widened_range})
        .where(is_new | (F.struct(*SEEN_RANGE) != F.col("stored_range")))
        .join(F.broadcast(max_stored_keys), "table_name", "left")
    )
    new_members = with_row_number(
        changed.where(is_new), ["labels"], "position", within="table_name"
    )
    max_used_key = collection_literal(dict(max_used_keys), "map<string, long>")[
        F.col("table_name")
    ]
    next_key = F.coalesce(F.greatest("largest_key", max_used_key), F.lit(0)) + F.col(
        "position"
    )
    members = new_members.unionByName(changed.where(~is_new), allowMissingColumns=True)
    return members.withColumn("member_key", F.coalesce("stored_key", next_key))


def _select_dimension_members(table: Table, members: DataFrame) -> DataFrame:
    """Filter `_find_changed_members` output to one dimension and add its key and label columns."""
    labels = {name: F.col("labels")[i] for i, name in enumerate(table.natural_key)}
    table_members = members.where(F.col("table_name") == table.name)
    return table_members.withColumns({table.key: F.col("member_key"), **labels})


def _build_keyed_upserts(
    members: DataFrame, tables: Sequence[Table], run_time: datetime
) -> list[DimensionUpsert]:
    is_new = F.col("is_new")
    is_too_long = any_of(
        (F.col("table_name") == table.name) & (F.length(F.get("labels", i)) > limit)
        for table in tables
        for i, limit in enumerate(table.length_limits.values())
    )
    change_counts = members.groupBy("table_name").agg(
        F.count_if(is_new), F.count_if(~is_new), F.count_if(is_new & is_too_long)
    )
    counts = {name: values for name, *values in change_counts.collect()}
    timestamped = members.withColumns(
        {
            "created_at": F.coalesce("created_at", F.lit(run_time)),
            "updated_at": F.when(~is_new, F.lit(run_time)),
        }
    )
    return [
        DimensionUpsert(
            table,
            _select_dimension_members(table, timestamped).select(*table.columns),
            *counts.get(table.name, ()),
        )
        for table in tables
    ]


def _build_calendar_upsert(
    stored: DataFrame, observed: DataFrame, run_time: datetime
) -> DimensionUpsert:
    days = build_calendar(
        observed.where(F.col("table_name") == DIM_DATE.name), *SEEN_RANGE
    )
    missing_days = days.join(stored, DIM_DATE.key, "left_anti").withColumn(
        "created_at", F.lit(run_time)
    )
    return DimensionUpsert(DIM_DATE, missing_days, inserted=missing_days.count())


def plan_dimension_upserts(
    warehouse: Mapping[str, DataFrame],
    observed: DataFrame,
    run_time: datetime,
    dimensions: Sequence[Table] = DIMENSIONS,
    max_used_keys: Mapping[str, int] | None = None,
) -> list[DimensionUpsert]:
    """Plan an upsert for each dimension from the output of `sightings`, which is evaluated once.

    New keys also start above `max_used_keys`, a high-water mark per table name. When it is given,
    `warehouse` only needs to contain the observed members.
    """
    keyed_tables = [table for table in dimensions if table != DIM_DATE]
    if keyed_tables:
        # The calendar's placeholder row matches no stored member, so it stays in the result.
        observed = _find_changed_members(
            _union_stored_members(warehouse, keyed_tables),
            observed,
            max_used_keys or {},
        )

    def plan_calendar() -> list[DimensionUpsert]:
        has_calendar = DIM_DATE in dimensions
        return (
            [_build_calendar_upsert(warehouse[DIM_DATE.name], observed, run_time)]
            if has_calendar
            else []
        )

    def plan_members() -> list[DimensionUpsert]:
        return (
            _build_keyed_upserts(observed, keyed_tables, run_time)
            if keyed_tables
            else []
        )

    calendar_upserts, member_upserts = run_steps_concurrently(
        observed.sparkSession, plan_calendar, plan_members
    )
    return calendar_upserts + member_upserts


def widens_range() -> Column:
    """Check whether `earliest` and `latest` extend a product's seen range or fill a null bound."""
    return F.struct(
        *alias_columns(**_widen_seen_range("earliest", "latest"))
    ) != F.struct(*SEEN_RANGE)


def widened(products: DataFrame, run_time: datetime) -> DataFrame:
    """Extend seen ranges to cover `earliest` and `latest`, setting `updated_at` on changed rows."""
    updated_at = F.when(widens_range(), run_time).otherwise(F.col("updated_at"))
    return products.withColumns(
        {**_widen_seen_range("earliest", "latest"), "updated_at": updated_at}
    )


def assign_product_keys(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys of all stored products and the keys a refresh would assign to new ones."""
    members = _union_stored_members({DIM_PRODUCT.name: stored}, [DIM_PRODUCT])
    changed = _find_changed_members(members, sightings(observations, [DIM_PRODUCT]), {})
    existing = stored.withColumn("is_new", F.lit(False))
    new = changed.where("is_new")
    parts = (existing, _select_dimension_members(DIM_PRODUCT, new))
    return union_all(
        part.select(DIM_PRODUCT.key, *PRODUCT_COLUMNS, "is_new") for part in parts
    )


def flag_new_members(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add `is_new` to `after`, flagging members whose keys were assigned since `before`."""
    max_key = before.agg(F.max(table.key)).scalar()
    return after.withColumn(
        "is_new", F.coalesce(F.col(table.key) > max_key, F.lit(True))
    )
