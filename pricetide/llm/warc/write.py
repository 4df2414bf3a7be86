"""Write pages to WARC archives and index existing WARC files."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.frames import alias_columns
from pricetide.llm.columns import iter_text_slices, text_column
from pricetide.llm.warc.records import (
    DIGEST_PREFIX,
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    RESPONSE,
    REVISIT,
    encode_record,
    build_http_header,
    parse_record,
    scan_members,
    escape_target_uri,
)
from pricetide.llm.warc.storage import (
    INDEX_ARROW_SCHEMA,
    to_record_batch,
    resolve_file_system,
)
from pricetide.operators.joins import join_dimension
from pricetide.sources.files import FileSystem
from pricetide.workspace import materialize_as_table

INDEX_FOLDER, RECORDS_FOLDER = "index", "records"

_INDEX_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings.

    Payloads below `min_revisit_bytes` are not deduplicated, as a revisit would save no space.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 1 << 30
    compression_level: int = 1


class _TaskArchiveWriter:
    """Rolling WARC writer for one task attempt. Unique file names keep attempts from colliding."""

    def __init__(self, folder: str, date: str, settings: ArchiveSettings) -> None:
        self._folder = folder
        self._date = date
        self._settings = settings
        self._stream, self._file, self._size = None, "", 0

    def add(
        self,
        page_id: str | None,
        url: str | None,
        payload: bytes,
        digest: str,
        refers_to: str | None,
    ) -> tuple:
        """Write a response record, or a revisit if `refers_to` is set, and return its index row."""
        if self._stream is None or self._size >= self._settings.file_bytes:
            self._start_file()
        record_type = RESPONSE if refers_to is None else REVISIT
        http_header = build_http_header(len(payload))
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self._date,
            "WARC-Target-URI": escape_target_uri(url),
            "WARC-Payload-Digest": DIGEST_PREFIX + digest,
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID: page_id,
        }
        if record_type == REVISIT:
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = self._record_id(refers_to, digest)
            fields[REFERS_TO_PAGE_ID] = refers_to
        offset = self._size
        self._write(
            fields, http_header if record_type == REVISIT else http_header + payload
        )
        return (
            self._file,
            offset,
            self._size - offset,
            url,
            digest,
            record_type,
            page_id,
        )

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()

    def _record_id(self, *parts: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self._folder}#{parts}').urn}>"

    def _start_file(self) -> None:
        self.close()
        filename = f"{uuid4().hex}.warc.gz"
        fs, folder = resolve_file_system(self._folder)
        fs.create_dir(folder)
        self._stream = fs.open_output_stream(
            f"{folder}/{filename}", None, buffer_size=1 << 20
        )
        self._file, self._size = f"{self._folder}/{filename}", 0
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(filename),
            "WARC-Date": self._date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        self._write(fields, b"software: pricetide\r\nformat: WARC File Format 1.1\r\n")

    def _write(self, fields: dict, block: bytes) -> None:
        record = encode_record(fields, block, self._settings.compression_level)
        self._stream.write(record)
        self._size += len(record)


def _prepare_captures(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Build one row of `_TaskArchiveWriter.add` arguments per page, marking duplicate payloads."""
    payload = text_column("html").cast("binary")
    captures = pages.select(
        "page_id", "url", *alias_columns(payload=payload, digest=F.sha2(payload, 256))
    )
    duplicate_payloads = materialize_as_table(
        captures.groupBy("digest", F.octet_length("payload").alias("bytes"))
        .agg(*alias_columns(first=F.min("page_id"), pages=F.count("*")))
        .where(F.when(F.col("pages") > 1, F.col("bytes")) >= settings.min_revisit_bytes)
        .select("digest", "first"),
        "repeated_payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return join_dimension(captures, duplicate_payloads, ["digest"], "left").select(
        F.col("page_id").cast("string"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        "payload",
        "digest",
        refers_to.cast("string").alias("first"),
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as WARC records in a new folder and return the index.

    The index holds each record's `file`, `offset`, `length`, `url`, `payload_digest` (SHA-256),
    `record_type` and `page_id`. Spark commits the index, so it references only files from
    successful tasks. Failed attempts may leave orphan files, which are not part of the archive.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads are
    deduplicated: the page with the smallest `page_id` is written as a `response` and the others as
    `revisit` records. Rows tied on that ID are all responses, and null IDs sort last.

    A null URL is written as `about:blank` and stays null in the index. Empty input produces an
    empty index. Extra columns are ignored.
    """
    spark = pages.sparkSession
    folder = FileSystem(spark, folder).qualified(folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(
            _TaskArchiveWriter(f"{folder}/{RECORDS_FOLDER}", warc_date, settings)
        ) as writer:
            for batch in batches:
                for row_slice in iter_text_slices(batch["payload"], 4 << 20):
                    columns = (
                        column.to_numpy(zero_copy_only=False)
                        for column in batch[row_slice].columns
                    )
                    yield to_record_batch(
                        list(map(writer.add, *columns)), INDEX_ARROW_SCHEMA
                    )

    index = _prepare_captures(pages, settings).mapInArrow(
        write_partition, from_arrow_schema(INDEX_ARROW_SCHEMA)
    )
    page_id = F.col("page_id").cast(pages.select("page_id").schema[0].dataType)
    index.withColumn("page_id", page_id).write.parquet(f"{folder}/{INDEX_FOLDER}")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `write_archive` wrote under `folder`."""
    return spark.read.parquet(f"{folder}/{INDEX_FOLDER}")


def _scan_index_entries(file_uri: str) -> Iterator[tuple]:
    fs, path = resolve_file_system(file_uri)
    with fs.open_input_stream(path, None, buffer_size=1 << 20) as stream:
        for offset, length, raw_record in scan_members(stream):
            if record := parse_record(raw_record):
                metadata = (
                    record.url,
                    record.payload_digest,
                    record.record_type,
                    record.page_id,
                )
                yield file_uri, offset, length, *metadata


def index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Index the response and revisit records in a folder of `.warc.gz` files from any crawler.

    Each file is streamed once by a single task. Persist the result to avoid rescanning the files.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_uris = (
            file_uri for batch in batches for file_uri in batch["path"].to_pylist()
        )
        entries = (
            entry for file_uri in file_uris for entry in _scan_index_entries(file_uri)
        )
        while rows := list(islice(entries, _INDEX_BATCH_ROWS)):
            yield to_record_batch(rows, INDEX_ARROW_SCHEMA)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return listing.select("path").mapInArrow(
        scan_partition, from_arrow_schema(INDEX_ARROW_SCHEMA)
    )
