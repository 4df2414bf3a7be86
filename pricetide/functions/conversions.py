"""Strict parsers for source strings that return null for malformed values instead of raising.

Spark's casts alone are too lenient: they accept `2021-03` as a date and `1e3` as a number, and they
ignore tabs and line breaks. Each parser therefore validates the format of the whole string first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

ISO_DATE = "yyyy-MM-dd"

_DATE_FIELDS = ("yyyy", "MM", "dd")

# For speed, these only reject invalid characters. The cast rejects a second sign or decimal point.
_DECIMAL_PATTERN = r"[ +-]*+[.0123456789]++ *+"
_INTEGER_PATTERN = r"[ +-]*+[0123456789]++ *+"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse `text` as a date in years 1 to 9999, ignoring surrounding spaces; null if invalid.

    `date_format` must contain `yyyy`, `MM` and `dd` once each; other characters match literally.
    """
    if any(date_format.count(field) != 1 for field in _DATE_FIELDS):
        raise ValueError(
            f"date layout {date_format!r} must hold yyyy, MM and dd once each"
        )
    pattern = re.sub(
        "|".join(_DATE_FIELDS),
        lambda match: rf"\d{{{len(match[0])}}}",
        re.escape(date_format),
    )
    trimmed = F.trim(text)
    fields = [
        F.substring(trimmed, date_format.index(field) + 1, len(field))
        for field in _DATE_FIELDS
    ]
    iso_text = text if date_format == ISO_DATE else F.concat_ws("-", *fields)
    is_year_zero = iso_text.contains("0000")
    return F.when(
        _is_full_match(trimmed, pattern) & ~is_year_zero, iso_text.try_cast("date")
    )


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal or integer string as `data_type`, rounding half away from zero."""
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DecimalType) else _INTEGER_PATTERN
    )
    return F.when(_is_full_match(text, pattern), text.try_cast(data_type))


def fold_case(label: Column | str) -> Column:
    """Lowercase the label using Unicode rules, independent of the system locale."""
    return F.collate(F.lower(F.collate(label, "UNICODE")), "UTF8_BINARY").cast("string")
