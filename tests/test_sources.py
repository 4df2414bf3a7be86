"""Tests for reading source data from files and catalog tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pricetide.errors import ConfigurationError, SourceError
from pricetide.schema import SOURCE_COLUMNS
from pricetide.sources.observations import read_csv, read_source, write_csv
from pricetide.workspace import CHECKPOINT_SETTING, get_shared_folder, new_work_folder
from tests.support import raw, rows

# Synthetic values that CSV parsers often corrupt.
EDGE_CASE_STRINGS = [
    *(
        "None",
        "n/a",
        "null",
        "4.50",
        " padded ",
        " ",
        "#first",
        "date",
        "é軽\U0001f4f1",
    ),
    *('13" wide', '"', '""', '","', "a,b", "back\\slash\\", '\\"', "x" * 50_000),
    *("tab\t", "line\nbreak", "return\r", "both\r\n", "\n", "nul\0byte", "\ufeffmark"),
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    source_df = raw(
        spark,
        *(dict.fromkeys(SOURCE_COLUMNS, text) for text in EDGE_CASE_STRINGS),
        {},
        {},
    )
    write_csv(source_df.repartition(3), str(tmp_path / "csv"))
    assert rows(read_csv(spark, str(tmp_path / "csv"))) == rows(source_df)


def test_csv_reads_empty_and_null_as_null_without_dropping_rows(spark, tmp_path):
    source_df = raw(
        spark, dict.fromkeys(SOURCE_COLUMNS, ""), dict.fromkeys(SOURCE_COLUMNS)
    )
    write_csv(source_df, str(tmp_path / "csv"))
    assert rows(read_csv(spark, str(tmp_path / "csv"))) == [(None,) * 14] * 2


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, line_breaks):
    csv_path = tmp_path / "delivery.csv"
    csv_path.write_bytes(b"Note,Platform,Date\r\nhello,Amazon,2021-01-01\r\n")
    result_df = read_csv(spark, str(csv_path), ["date", "platform"], line_breaks)
    assert result_df.columns == ["date", "platform"]
    assert rows(result_df) == [("2021-01-01", "Amazon")]


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,platform\n2021-01-01,Amazon\n")
    (tmp_path / "b.csv").write_text("platform,date\nAmazon,2021-01-01\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), ["date", "platform"]).collect()


@pytest.mark.parametrize("source_format", ["parquet", "orc", "csv"])
def test_read_source_requires_all_requested_columns(spark, tmp_path, source_format):
    path = str(tmp_path / "source")
    raw(spark, {}).drop("rating").write.save(path, source_format, header=True)
    assert rows(read_source(spark, path, source_format, ["model_name"])) == [("P1",)]
    with pytest.raises(SourceError, match="lacks the columns rating"):
        read_source(spark, path, source_format)


@pytest.mark.parametrize("source_format", ["parquet", "orc", "csv"])
@pytest.mark.parametrize("location", ["absent", "."])
def test_missing_or_empty_source_folder_raises(
    spark, tmp_path, source_format, location
):
    with pytest.raises(SourceError):
        read_source(spark, str(tmp_path / location), source_format)


def test_read_source_supports_catalog_tables(spark):
    raw(spark, {}).createOrReplaceTempView("delivered_prices")
    assert read_source(spark, "delivered_prices", "table").count() == 1
    with pytest.raises(SourceError):
        read_source(spark, "undelivered_prices", "table")


def make_stub_session(master, conf):
    """Return a mock session, since a running one cannot change its master or checkpoint config."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_work_folders_are_unique_paths_under_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    first_path = new_work_folder(session, "job")
    second_path = new_work_folder(session, "job")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_local_session_does_not_require_checkpoint_config():
    assert Path(get_shared_folder(make_stub_session("local[2]", {}))).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_config(master):
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_stub_session(master, {}))
