"""Predicates for validating labels and filtering rows."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def all_non_empty(*columns: str) -> Column:
    """Check that all columns (already trimmed) are non-null and non-empty. Never returns null."""
    return all_not_null(*columns) & all_of(F.col(column) != "" for column in columns)


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column's trimmed length exceeds its limit. Never returns null."""
    return any_of(
        all_not_null(column) & (F.length(F.trim(column)) > limit)
        for column, limit in max_lengths.items()
    )
