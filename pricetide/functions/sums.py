"""Pre-aggregation, and aggregates that give the same results on raw and pre-aggregated data.

This lets a job scan its input once and reuse the partial aggregates across many analyses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.exact import Mean, mean, mean_of, mean_parts, share_of, total
from pricetide.functions.predicates import all_of, all_not_null

_ROW_COUNT_COLUMN = "summed_rows"


def pre_aggregate(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute sums and counts per `by` group and measure null pattern, so filters stay exact."""
    null_flags = [
        F.col(measure).isNull().alias(f"lacks_{measure}") for measure in measures
    ]
    aggregations = {_ROW_COUNT_COLUMN: F.count("*")} | mean_parts(*measures)
    return (
        df.groupBy(*by, *null_flags)
        .agg(*alias_columns(**aggregations))
        .select(*by, *aggregations)
    )


class Aggregates:
    """Expressions over a DataFrame's original rows, whether or not `pre_aggregate` was applied."""

    def __init__(self, df: DataFrame) -> None:
        self._is_summed = _ROW_COUNT_COLUMN in df.columns

    def has(self, *measures: str) -> Column:
        """Return a filter for rows where all of the given measures are non-null."""
        if self._is_summed:
            return all_of(mean_of(measure).denominator > 0 for measure in measures)
        return all_not_null(*measures)

    def count(self, where: Column | None = None) -> Column:
        if self._is_summed:
            return total(_ROW_COUNT_COLUMN, where)
        return F.count("*") if where is None else F.count_if(where)

    def share(self, condition: Column) -> Mean:
        return share_of(self.count(condition), self.count())

    def mean(self, measure: str, where: Column | None = None) -> Mean:
        return (
            mean_of(measure).pooled(where) if self._is_summed else mean(measure, where)
        )

    def sum(self, measure: str) -> Column:
        return self.mean(measure).numerator

    def mean_parts(self, *measures: str) -> dict[str, Column]:
        parts = mean_parts(*measures)
        return {name: F.sum(name) for name in parts} if self._is_summed else parts
