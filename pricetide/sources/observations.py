"""Batch and streaming readers and a CSV writer for the flat price observation source."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pricetide.errors import SourceError
from pricetide.schema import ARRIVALS_SCHEMA, SOURCE_COLUMNS
from pricetide.sources.files import FileSystem

SOURCE_FORMATS = ("parquet", "orc", "csv", "table")

# Use RFC 4180 quoting and preserve whitespace in values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark error conditions that indicate a missing table or a missing or empty path.
_NOT_FOUND_CONDITIONS = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
)


@contextmanager
def _translate_not_found_errors(location: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_CONDITIONS:
            raise SourceError(f"no source found at {location}") from error
        raise


def _require_columns(
    actual_columns: Sequence[str], columns: Sequence[str], location: str
) -> None:
    missing = [
        column
        for column in columns
        if column not in {name.lower() for name in actual_columns}
    ]
    if missing:
        raise SourceError(
            f"the source at {location} lacks the columns {', '.join(missing)}"
        )


def read_source(
    spark: SparkSession,
    location: str,
    source_format: str = "parquet",
    columns: Sequence[str] = SOURCE_COLUMNS,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read `columns` from a source with their stored types. Column names are case-insensitive.

    `location` is a path, or a catalog table name for the `table` format. Raises `SourceError` if
    the source or any column is missing. `line_breaks_in_values` is passed to `read_csv`.
    """
    if source_format == "csv":
        return read_csv(spark, location, columns, line_breaks_in_values)
    with _translate_not_found_errors(location):
        if source_format == "table":
            source_df = spark.table(location)
        else:
            source_df = spark.read.format(source_format).load(location)
    _require_columns(source_df.columns, columns, location)
    return source_df.select(*columns)


def read_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Read new observations and their delivery timestamps from Parquet."""
    return read_source(spark, location, columns=ARRIVALS_SCHEMA.names)


def read_csv(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = SOURCE_COLUMNS,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read CSV files with a header row into string columns. Only empty values become null.

    All files must have the same header; a mismatched header or malformed record fails the read.
    Multiline CSV files are not splittable, so each is read by a single task. For more parallelism,
    provide multiple files or disable `line_breaks_in_values`.
    """
    options = {**CSV_OPTIONS, "multiLine": line_breaks_in_values}
    with _translate_not_found_errors(location):
        header = spark.read.options(**options).csv(location).columns
    _require_columns(header, columns, location)
    schema = StructType([StructField(name, StringType()) for name in header])
    reader = spark.read.schema(schema).options(
        **options, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(location).select(*columns)


def write_csv(df: DataFrame, location: str) -> None:
    """Write `df` to a new folder of CSV files that round-trip through `read_csv`."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).csv(location)


def stream_source(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Create a streaming DataFrame from a Parquet folder or a single Parquet file.

    A backlog is processed in micro-batches of up to `max_files_per_batch` files, so only one batch
    is reprocessed after a failure.
    """
    fs = FileSystem(spark, location)
    if fs.is_file(location):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        folder, _, file_name = fs.qualified(location).rpartition("/")
        location = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    with _translate_not_found_errors(location):
        return reader.parquet(location)
