"""The calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.errors import NoValidDateError

DAYS_PER_TASK = 100_000


def build_calendar(
    df: DataFrame, start_col: str = "date", end_col: str = "date"
) -> DataFrame:
    """Build one row per day from the minimum `start_col` to the year end of the maximum `end_col`.

    Weeks start on Monday and use ISO 8601 numbering, while `year` is the calendar year, so
    3 January 2021 is in week 53 of 2021. Raises `NoValidDateError` if `df` has no valid date.
    """
    year_end = F.make_date(F.year(F.max(end_col)), F.lit(12), F.lit(31))
    first_day, last_day = df.agg(
        F.unix_date(F.min(start_col)), F.unix_date(year_end)
    ).first()
    if first_day is None:
        raise NoValidDateError("the source has no valid date")
    days = df.sparkSession.range(
        first_day, last_day + 1, 1, (last_day - first_day) // DAYS_PER_TASK + 1
    )
    day = F.col("date_key")
    return days.select(F.date_from_unix_date("id").alias("date_key")).select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter_number"),
        F.date_format(day, "QQQ").alias("quarter_name"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        F.date_format(day, "yyyyMM").cast("int").alias("year_month_number"),
        F.dayofmonth(day).alias("day_number"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) + 1).alias("day_of_week_number"),
        F.weekofyear(day).alias("week_number"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )
