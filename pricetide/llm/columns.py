"""Column expressions and DataFrame helpers shared by the operators."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pricetide.frames import unique_column_name
from pricetide.llm.ragged import lengths_to_offsets, run_start_mask

# Approximate bytes of text processed at a time in Python, regardless of Spark's batch size.
SLICE_BYTES = 256 * 1024


def text_column(name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name("new_fields", df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each at most `slice_bytes` excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(run_start_mask(starts // slice_bytes))[1:]
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    text: Column,
    *extra_cols: Column
) -> Column:
    """Apply `func` to Arrow slices of `text` and `extra_cols`. `text` must not contain nulls."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again inside a filter.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        text, *extra_cols
    )


def replace_spans(name: str, spans: Column, replacement: str) -> Column:
    """Replace each span of a text column with `replacement`, merging overlapping spans.

    A span is a struct with `start` and an exclusive `end`, in code points.
    """
    text = text_column(name)
    # With starts and ends sorted separately, the i-th end precedes the next start only at a gap.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))

    def join_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            segment = utf32_text.substr(4 * start + 1, 4 * (end - start))
            # Prepend a byte order mark so the decoder does not strip one that is part of the text.
            return F.when(
                end >= start, F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")
            )

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), replacement)

    # UTF-32 is fixed-width, so gaps can be sliced without scanning from the start. Passing the text
    # as a lambda argument encodes it once instead of once per gap.
    replaced = F.transform(F.array(F.encode(text, "UTF-32")), join_gaps)[0]
    return F.when(F.size(spans) > 0, replaced).otherwise(F.col(name))
