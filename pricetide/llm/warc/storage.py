"""Executor-side file system access for WARC files, and the archive index schema."""

from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

INDEX_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
    }
)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)] or [[]] * len(schema), schema
    )
