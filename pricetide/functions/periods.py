"""Column expressions for calendar months and product ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each lifecycle stage to its minimum age in months.
AGE_BUCKETS = {
    "01. 0-6 Months": 0,
    "02. 7-12 Months": 7,
    "03. 13-24 Months": 13,
    "04. 25-36 Months": 25,
    "05. 37+ Months": 37,
}


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def months_elapsed(start: Column | str, end: Column | str) -> Column:
    """Count calendar month boundaries crossed, so 31 January to 1 February is one month."""
    return month_index(end) - month_index(start)


def age_bucket(age: Column) -> Column:
    """Return the lifecycle stage for an age in months, or null if the age is null or negative."""
    stages = [
        F.when(age >= min_age, label)
        for label, min_age in reversed(AGE_BUCKETS.items())
    ]
    return F.coalesce(*stages)
