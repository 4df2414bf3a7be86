"""Round-trip tests for writing and reading WARC archives."""

import gzip
import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df
from pricetide.llm.warc.read import ReadSettings, plan_reads, read_pages, read_records
from pricetide.llm.warc.write import (
    RECORDS_FOLDER,
    ArchiveSettings,
    index_files,
    write_archive,
)
from tests.llm.corpus import (
    to_row_multiset,
    fail_first_task_attempt,
    generate_prose,
    with_extra_columns,
)
from tests.support import listed, rows

_RNG = random.Random(15)
HOT = generate_prose(_RNG, 100)
BORDERLINE = "é" * 50
# Rows are (page_id, url, html, expected ID of the referenced response or None).
PAGES = [
    *((n, f"http://h/{n}", generate_prose(_RNG, 300), None) for n in range(100, 160)),
    *(
        (n, "http://h/hot", HOT, 10 if n > 10 else None)
        for n in [*range(40, 9, -1), 10]
    ),
    (None, "http://h/", HOT, 10),
    (1, None, None, None),
    (2, "", "", None),
    (3, "http://h/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n", None),
    (4, "http://é/", BORDERLINE, None),
    (5, "http://é/", BORDERLINE, 4),
    *((n, "http://h/", "x" * 99, None) for n in (6, 7)),
    (8, "http://h/long", generate_prose(_RNG, 200_000), None),
]


def pages(spark, page_rows=PAGES):
    schema = "page_id long, url string, html string"
    return create_literal_df(spark, (page[:3] for page in page_rows), schema).coalesce(
        2
    )


def encode_payload(html):
    return (html or "").encode()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def index(spark, folder):
    pages_df = with_extra_columns(pages(spark), ["digest", "payload", "first"])
    return write_archive(
        pages_df, str(folder), settings=ArchiveSettings(file_bytes=40_000)
    )


def test_records_round_trip_as_responses_and_revisits(index):
    expected = [
        (
            page_id,
            len(payload := encode_payload(html)),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
        )
        + (("revisit", None) if refers_to else ("response", payload))
        for page_id, _, html, refers_to in PAGES
    ]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert to_row_multiset(read_records(index).toArrow(), *columns) == Counter(expected)
    assert to_row_multiset(index.toArrow(), "page_id", "url") == Counter(
        page[:2] for page in PAGES
    )


def test_resolves_payloads_for_selected_revisits(index):
    result = read_pages(index.where("page_id % 2 = 1"), index).toArrow()
    expected = [
        (page_id, encode_payload(html))
        for page_id, _, html, _ in PAGES
        if page_id and page_id % 2
    ]
    assert to_row_multiset(result, "page_id", "payload") == Counter(expected)


def test_files_are_valid_warc_and_can_be_reindexed(spark, folder, index):
    headers = []
    for file in (files := list((folder / RECORDS_FOLDER).iterdir())):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header_bytes, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_bytes.decode()))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    assert len(files) > 2 and len(headers) == len(PAGES) + len(files)
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids

    rebuilt_index_df = index_files(spark, str(folder / RECORDS_FOLDER))
    columns = ("file", "offset", "length", "payload_digest", "record_type")
    assert rows(rebuilt_index_df, *columns) == rows(index, *columns)


def test_reads_are_merged_across_small_gaps_within_a_section(spark):
    byte_ranges = [
        ("a", 25, 10),
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 41, 59),
        ("a", 100, 5),
        ("b", 0, 1),
    ]
    selected_df = create_literal_df(
        spark, byte_ranges, "file string, offset long, length long"
    )
    reads_df = plan_reads(selected_df, ReadSettings(max_gap_bytes=5, section_bytes=100))
    assert rows(reads_df.withColumn("records", F.col("records.offset"))) == [
        ("a", 0, 35, [0, 10, 25]),
        ("a", 41, 100, [41]),
        ("a", 100, 105, [100]),
        ("b", 0, 1, [0]),
    ]


def test_corrupt_record_raises_only_when_selected(spark, tmp_path):
    index_df = write_archive(pages(spark, PAGES[:6]), str(tmp_path))
    ((file, offset),) = listed(index_df.where("page_id = 101"), "file", "offset")
    with Path(file.removeprefix("file:")).open("r+b") as stream:
        stream.seek(offset + 200)
        stream.write(b"corrupted for the test")
    assert len(read_records(index_df.where("page_id <> 101")).collect()) == 5
    with pytest.raises(PythonException, match=f"damaged record .* at {offset}"):
        read_records(index_df).collect()


def test_task_retries_do_not_lose_or_duplicate_records(spark, tmp_path):
    index_df = write_archive(
        fail_first_task_attempt(pages(spark, PAGES[:70])), str(tmp_path)
    )
    assert rows(read_records(index_df), "page_id") == sorted(
        page[:1] for page in PAGES[:70]
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert not read_records(write_archive(pages(spark, []), str(tmp_path))).collect()
