"""Clean raw observations and convert them to typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from pricetide.functions.conversions import ISO_DATE, parse_date, parse_number
from pricetide.functions.predicates import (
    all_non_empty,
    all_not_null,
    exceeds_max_length,
)
from pricetide.schema import (
    METRIC_TYPE,
    MAX_LABEL_LENGTHS,
    LABEL_COLUMNS,
    MEASURE_TYPES,
    REQUIRED_LABEL_COLUMNS,
)

ACCEPTED_DATE_LAYOUTS = (ISO_DATE, "yyyy/MM/dd", "yyyyMMdd", "MM/dd/yyyy")
UNREADABLE = "unreadable"
ORIGINAL_COLUMN = "original"


def convert_values(
    source: DataFrame,
    date_formats: Sequence[str] = (ISO_DATE,),
    discount_type: DecimalType = METRIC_TYPE,
) -> DataFrame:
    """Convert the date and measure columns to their declared types; invalid values become null.

    Strings are parsed and other types are only cast. All other columns pass through unchanged.
    """

    def convert_column(name: str, data_type: DataType) -> Column:
        if not isinstance(source.schema[name].dataType, StringType):
            return F.col(name).try_cast(data_type)
        if isinstance(data_type, DateType):
            return F.coalesce(*(parse_date(F.col(name), fmt) for fmt in date_formats))
        return parse_number(F.col(name), data_type)

    target_types = {"date": DateType(), **MEASURE_TYPES, "discount_pct": discount_type}
    return source.withColumns(
        {
            name: convert_column(name, target_types[name])
            for name in source.columns
            if name in target_types
        }
    )


def clean_observations(
    source: DataFrame,
    date_formats: Sequence[str] = (ISO_DATE,),
    discount_type: DecimalType = METRIC_TYPE,
) -> DataFrame:
    """Trim the labels and apply `convert_values`. This is idempotent.

    No rows are dropped, because each consumer has its own validity rules. An empty sale event
    becomes null, while other empty labels stay empty.
    """
    labels = {label: F.trim(label) for label in LABEL_COLUMNS}
    labels["sale_event"] = F.nullif(labels["sale_event"], F.lit(""))
    return convert_values(source, date_formats, discount_type).withColumns(labels)


def clean_keeping_original(source: DataFrame) -> DataFrame:
    """Clean the rows, keeping their raw values in the `original` struct for quarantining."""
    return clean_observations(
        source.withColumn(ORIGINAL_COLUMN, F.struct(*source.columns))
    )


def is_storable() -> Column:
    """Check that a cleaned row has a date, all required labels and no label over its length limit.

    The result is never null.
    """
    return (
        all_not_null("date")
        & all_non_empty(*REQUIRED_LABEL_COLUMNS)
        & ~exceeds_max_length(MAX_LABEL_LENGTHS)
    )


def date_layout_counts(
    raw: DataFrame, date_formats: Sequence[str] = ACCEPTED_DATE_LAYOUTS
) -> DataFrame:
    """Count rows per date format and day, to show what accepting non-ISO formats would recover.

    Each date is counted under the first matching format; unparseable dates share one `unreadable`
    row. Parsing runs once per distinct string rather than once per row.
    """
    parsed_dates = {fmt: parse_date(F.col("date"), fmt) for fmt in date_formats}
    format_matches = [
        F.when(parsed.isNotNull(), fmt) for fmt, parsed in parsed_dates.items()
    ]
    return (
        raw.groupBy("date")
        .count()
        .groupBy(
            F.coalesce(*format_matches, F.lit(UNREADABLE)).alias("date_format"),
            F.coalesce(*parsed_dates.values()).alias("snapshot_date"),
        )
        .agg(F.sum("count").alias("row_count"))
    )
