"""Small test corpora. All texts, names, addresses and credentials are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zé ßa".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=word_count)
    return "".join(
        word + sep for word, sep in zip(words(rng, word_count), separators)
    ).capitalize()


def make_edge_case_rows() -> list[Row]:
    """Build rows covering null, empty, blank and long texts, null ids, and duplicate ids and rows."""
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 70)
    return [
        *((900, None), (901, ""), (902, " \t\r\n\v\f"), (903, ""), (None, None)),
        *(
            (904, duplicate_text),
            (904, duplicate_text),
            (904, generate_prose(rng, 60)),
            (None, duplicate_text),
        ),
        (905, generate_prose(rng, 120_000)),
        (906, "x" * 700_000),
        (907, "\U0001f642 ÉCOLE École\xa0école \0 \x1c \u2003 İ"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], id_column: str = "doc_id"
) -> DataFrame:
    return create_literal_df(spark, rows, f"{id_column} long, text string").coalesce(3)


def with_extra_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `columns` and a dotted column name, all set to the sentinel `mine`, plus a null column."""
    extra_columns = dict.fromkeys([*columns, "odd.name"], F.lit("mine"))
    return df.withColumns(extra_columns | {"nothing": F.lit(None).cast("string")})


def extra_columns_preserved(table: pa.Table, columns: Sequence[str]) -> bool:
    return all(
        set(table[name].to_pylist()) == {"mine"} for name in [*columns, "odd.name"]
    )


def to_row_multiset(table: pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(zip(*(table[name].to_pylist() for name in columns)))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits a batch."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost, for the test")

    return df.mapInArrow(inject_failure, df.schema)
