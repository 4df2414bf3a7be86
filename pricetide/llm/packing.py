"""Pack document pieces into training sequences with best-fit decreasing, without splitting them.

Best fit depends only on length, so equal-length pieces are interchangeable. The algorithm runs on
a length histogram and assigns whole runs of pieces at once. The plan's size depends only on the
capacity, and Spark applies it to any number of pieces. The result matches a single sequential pass
over the corpus, so no capacity is wasted at partition boundaries.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df, unique_column_name
from pricetide.operators.ranking import with_row_number
from pricetide.workspace import materialize_as_table


class CapacitySegmentTree:
    """A segment tree over remaining capacities. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._refresh(free_space)

    def pop_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run of sequences with the least free space that fits `length`, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


class Placement(NamedTuple):
    """A run of pieces assigned to consecutive sequences, with `per_sequence` pieces in each."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from piece counts by length. Ranks start at 1, longest first."""
    if invalid_lengths := [
        length for length in length_counts if not 0 < (length or 0) <= capacity
    ]:
        raise ValueError(
            f"pieces must have 1 to {capacity} tokens, not {invalid_lengths[0]}"
        )
    open_sequences = CapacitySegmentTree(capacity)
    plan = []
    num_opened = 0
    rank = 1
    for length, num_pending in sorted(length_counts.items(), reverse=True):
        while num_pending:
            best_fit = open_sequences.pop_tightest(length)
            if best_fit is None:
                num_needed = -(-num_pending // (capacity // length))
                best_fit = capacity, range(num_opened, num_opened + num_needed)
                num_opened += num_needed
            free_space, sequences = best_fit
            # Adding a piece only makes a sequence a tighter fit, so add as many as it can hold.
            per_sequence = min(free_space // length, num_pending)
            num_used = min(len(sequences), num_pending // per_sequence)
            num_placed = num_used * per_sequence
            offset = capacity - free_space
            plan.append(
                Placement(
                    length,
                    rank,
                    rank + num_placed - 1,
                    sequences.start,
                    per_sequence,
                    offset,
                )
            )
            open_sequences.add(free_space - per_sequence * length, sequences[:num_used])
            open_sequences.add(free_space, sequences[num_used:])
            rank = rank + num_placed
            num_pending = num_pending - num_placed
    return plan


def place_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and have no gaps. Equal-length pieces are placed in `doc_id`
    order, nulls first, and duplicates are placed separately. Other columns pass through, unless an
    output column overwrites them. Raises `ValueError` if a length is null or out of range.
    """
    row_id_col, rank_col, placement_col = (
        unique_column_name(prefix, pieces_df) for prefix in ("row", "rank", "run")
    )
    # The row ID lets the sort spread identical pieces across tasks, avoiding skew.
    materialized_df = materialize_as_table(
        pieces_df.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    length_counts = materialized_df.groupBy("length").count().collect()
    plan_schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan_df = create_literal_df(
        pieces_df.sparkSession,
        plan_best_fit(dict(length_counts), capacity),
        plan_schema,
    )

    placement = F.col(placement_col)
    length = F.col("length")
    join_condition = (length == placement["length"]) & F.col(rank_col).between(
        placement["first_rank"], placement["last_rank"]
    )
    index_in_run = F.col(rank_col) - placement["first_rank"]
    output_columns = {
        "sequence_id": placement["first_sequence"]
        + F.call_function("div", index_in_run, placement["per_sequence"]),
        "offset": placement["first_offset"]
        + index_in_run % placement["per_sequence"] * length,
    }
    return (
        with_row_number(
            materialized_df, [F.desc("length"), "doc_id", "piece", row_id_col], rank_col
        )
        .join(
            F.broadcast(plan_df.select(F.struct("*").alias(placement_col))),
            join_condition,
        )
        .withColumns(output_columns)
        .drop(row_id_col, rank_col, placement_col)
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and ordered `pieces` for attention masks."""
    piece = F.struct("offset", "length", "doc_id", "piece")
    token_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return placed_df.groupBy("sequence_id").agg(
        F.aggregate(
            token_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        ).alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
