"""Read WARC records selected from an index using coalesced, ordered byte-range reads."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.frames import alias_columns
from pricetide.llm.warc.records import RESPONSE, REVISIT, Capture, decode_record
from pricetide.llm.warc.storage import to_record_batch, resolve_file_system
from pricetide.operators.joins import salted_join

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(Capture._fields, pa.string())
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class ReadSettings:
    """Settings for coalescing byte-range reads.

    Records at most `max_gap_bytes` apart are read together, since a seek would cost more.
    Files are divided into sections of `section_bytes`. All records in a read start in the same
    section, which bounds the read size and lets multiple tasks read a large file in parallel.
    """

    max_gap_bytes: int = 64 << 10
    section_bytes: int = 4 << 20


def plan_reads(
    entries: DataFrame, settings: ReadSettings = ReadSettings()
) -> DataFrame:
    """Coalesce index entries into range reads (`file`, `start`, `end`) with their `records`."""
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset = F.col("offset")
    end = F.col("offset") + F.col("length")
    section_window = Window.partitionBy("file", "section").orderBy("offset")
    after_gap = offset - F.lag(end).over(section_window) > settings.max_gap_bytes
    records = F.sort_array(F.collect_list(F.struct("offset", "length")))
    return (
        entries.select("file", "offset", "length")
        .withColumn("section", F.floor(offset / settings.section_bytes))
        # These rows are small but expensive to process, so AQE must not coalesce their partitions.
        .repartition(n_partitions, "file", "section")
        .withColumn("after_gap", after_gap)
        .withColumn("read", F.count_if("after_gap").over(section_window))
        .groupBy("file", "section", "read")
        .agg(*alias_columns(start=F.min(offset), end=F.max(end), records=records))
        .select("file", "start", "end", "records")
        .sortWithinPartitions("file", "start")
    )


def _read_captures(source: pa.NativeFile, read: dict) -> Iterator[Capture]:
    data = memoryview(source.read_at(read["end"] - read["start"], read["start"]))
    for record in read["records"]:
        start = record["offset"] - read["start"]
        try:
            if capture := decode_record(data[start : start + record["length"]]):
                yield capture
        except ValueError as error:
            raise ValueError(
                f"damaged record in {read['file']} at {record['offset']}"
            ) from error


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reads = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for file, file_reads in groupby(reads, itemgetter("file")):
        file_system, path = resolve_file_system(file)
        with file_system.open_input_file(path) as source:
            for read in file_reads:
                yield to_record_batch(
                    list(_read_captures(source, read)), _RECORD_SCHEMA
                )


def read_records(
    entries: DataFrame, settings: ReadSettings = ReadSettings()
) -> DataFrame:
    """Read one record from the archive for each of the given index entries.

    The columns are `page_id`, `url`, `record_type`, `refers_to` (the page ID of a revisit's original
    response), `payload_bytes`, `payload_digest` and `payload`. The size and digest describe the
    full payload even for revisits, whose `payload` is null. Duplicate entries yield duplicate rows.
    A corrupt record or digest mismatch fails the read.
    """
    records = plan_reads(entries, settings).mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    id_type = dict(entries.dtypes).get("page_id", "string")
    return records.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )


def read_pages(
    entries: DataFrame, index: DataFrame, settings: ReadSettings = ReadSettings()
) -> DataFrame:
    """Like `read_records`, but resolve each revisit's payload if its response is in `index`."""
    is_revisit = F.col("record_type") == REVISIT
    revisits = entries.where(is_revisit)
    originals = (
        index.where(F.col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(F.min(F.struct("file", "offset", "length")).alias("place"))
        .join(revisits.select("payload_digest").distinct(), "payload_digest")
        .select("place.*")
    )
    payloads = read_records(originals, settings).select("payload_digest", "payload")
    revisit_metadata = read_records(revisits, settings).drop("payload")
    resolved = salted_join(revisit_metadata, payloads, ["payload_digest"], "left")
    return read_records(entries.where(~is_revisit), settings).unionByName(resolved)
