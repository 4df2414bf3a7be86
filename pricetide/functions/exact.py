"""Exact means, percentages and changes that are rounded only once, half away from zero.

Rounded means feed ranks, thresholds and month-over-month changes, so an error in the last digit
changes results. Spark's `avg` and decimal division already round their output, so casting it
causes double rounding. A `Ratio` keeps numerator and denominator separate until the final step.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import WindowSpec


def _null_unless(value: Column | str, where: Column | None) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return column if where is None else F.when(where, column)


def _as_decimal(number: Column) -> Column:
    """Convert an integer or a decimal of any scale to a decimal with the same value."""
    return number * F.lit(Decimal(1))


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    """Multiply in decimal arithmetic, since the product of two row counts can overflow 64 bits."""
    return _as_decimal(left) * right


@dataclass(frozen=True, eq=False)
class Ratio:
    """A quotient of integers or decimals; null if either is null or the denominator is zero."""

    numerator: Column
    denominator: Column

    def __sub__(self, other: Ratio) -> Ratio:
        return Ratio(
            _multiply_as_decimal(self.numerator, other.denominator)
            - _multiply_as_decimal(other.numerator, self.denominator),
            _multiply_as_decimal(self.denominator, other.denominator),
        )

    def percent_change_from(self, base: Ratio) -> Ratio:
        """Return the percent change from `base`: 100 * (self - base) / base."""
        return percentage(
            (self - base).numerator,
            _multiply_as_decimal(base.numerator, self.denominator),
        )

    def rounded(self, data_type: DecimalType) -> Column:
        """Round the quotient to `data_type`. Out-of-range values overflow as in any cast.

        Truncating to half a unit in the last decimal place first does not affect the result.
        """
        halves_per_unit = 2 * 10**data_type.scale
        half_unit_count = self._whole_quotient(self.numerator * halves_per_unit)
        half_unit = F.lit(1 / Decimal(halves_per_unit))
        return F.when(self.denominator != 0, half_unit_count * half_unit).cast(
            data_type
        )

    def as_double(self) -> Column:
        """Return the quotient as a double, for statistical calculations."""
        return F.try_divide(self.numerator, self.denominator).cast("double")

    def _whole_quotient(self, dividend: Column) -> Column:
        """Compute the integer quotient without `div`, which silently overflows beyond 64 bits."""
        multiple = _as_decimal(dividend - dividend % self.denominator)
        return (multiple / self.denominator).cast(DecimalType(30))


class Mean(Ratio):
    """A mean represented as the ratio of a sum to a count."""

    def pooled(self, where: Column | None = None) -> Mean:
        """Aggregate group means into a count-weighted mean, optionally filtered by `where`."""
        return Mean(
            F.sum(_null_unless(self.numerator, where)),
            F.sum(_null_unless(self.denominator, where)),
        )

    def over(self, window: WindowSpec) -> Mean:
        """Apply this aggregate as a window function."""
        return Mean(self.numerator.over(window), self.denominator.over(window))

    def _whole_quotient(self, dividend: Column) -> Column:
        """Divide using `div`: fast on integers, and safe since a mean is bounded by its inputs."""
        operands = (dividend.try_cast("long"), dividend)
        return F.coalesce(
            *(F.call_function("div", operand, self.denominator) for operand in operands)
        )


def mean(value: Column | str, where: Column | None = None) -> Mean:
    """Aggregate non-null values into a mean, optionally filtered by `where`."""
    column = _null_unless(value, where)
    return Mean(F.sum(column), F.count(column))


def mean_parts(*measures: str) -> dict[str, Column]:
    """Return named sum and count aggregates for `mean_of`. Unlike means, these are additive."""
    sums = {f"{measure}_sum": F.sum(measure) for measure in measures}
    return sums | {f"{measure}_count": F.count(measure) for measure in measures}


def mean_of(measure: str) -> Mean:
    """Build a measure's mean from its `mean_parts` columns."""
    return Mean(F.col(f"{measure}_sum"), F.col(f"{measure}_count"))


def percentage(numerator: Column, denominator: Column) -> Ratio:
    """Return 100 * numerator / denominator as an exact ratio."""
    return Ratio(numerator * 100, denominator)


def share_of(subset_count: Column, total_count: Column) -> Mean:
    """Return `subset_count` as a percentage of `total_count`, which must include it."""
    return Mean(subset_count * 100, total_count)


def share(condition: Column) -> Mean:
    """Return an aggregate for the percentage of rows matching `condition`."""
    return share_of(F.count_if(condition), F.count("*"))


def total(counts: Column | str, where: Column | None = None) -> Column:
    """Sum a column of counts, returning 0 instead of null when no rows match."""
    return F.coalesce(F.sum(_null_unless(counts, where)), F.lit(0))
