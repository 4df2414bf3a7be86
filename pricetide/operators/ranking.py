"""Global row numbering and ranking without a single-partition sort of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.frames import collection_literal, unique_column_name
from pricetide.workspace import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each value of `within`.

    Rows are range-partitioned, sorted and checkpointed so that numbering is stable across retries.
    Each partition is then offset by the row counts of the preceding partitions. Only those counts
    are collected, so `within` must be a low-cardinality string column; each group may have any
    number of rows.
    """
    group_key = F.col(within) if within else F.lit("")
    partition_id_col = unique_column_name("range_id", df)
    row_id_col = unique_column_name("row_id", df)
    sorted_df = materialize(
        df.orderBy(group_key, *order_by).withColumns(
            {
                partition_id_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(partition_id_col, group_key).agg(
        F.min(row_id_col).alias("first_id"), F.count("*")
    )
    rows_before = 0
    partition_offsets = {}
    group_offsets = {}
    for partition_id, group_value, first_id, row_count in sorted(
        partition_stats.collect(), key=lambda row: row.first_id
    ):
        partition_offsets.setdefault(partition_id, rows_before - first_id)
        group_offsets.setdefault(group_value, rows_before)
        rows_before += row_count

    offsets = [
        partition_offsets.get(partition_id, 0)
        for partition_id in range(max(partition_offsets, default=0) + 1)
    ]
    global_index = (
        F.col(row_id_col)
        + collection_literal(offsets, "array<long>")[F.col(partition_id_col)]
    )
    row_number = (
        global_index
        - collection_literal(group_offsets, "map<string, long>")[group_key]
        + 1
    )
    return sorted_df.withColumn(output_col, row_number).drop(
        partition_id_col, row_id_col
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows, numbered from 1. Each task emits only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)


def top_dense_ranks(
    df: DataFrame, score_col: str, max_rank: int, output_col: str
) -> DataFrame:
    """Return the rows with the `max_rank` highest distinct scores, along with their dense rank.

    Only the distinct top scores are ranked and broadcast, so any number of rows can tie.
    """
    top_scores = top_rows(
        df.select(score_col).distinct(), [F.desc(score_col)], max_rank, output_col
    )
    return df.join(F.broadcast(top_scores), score_col)


def global_window() -> WindowSpec:
    """Return an unpartitioned window for a small aggregate, such as one row per sale event.

    This avoids a second scan of the underlying data. All rows move to a single partition, so the
    input must be aggregated by a low-cardinality label, never by product or observation.
    """
    return Window.partitionBy()
