"""End-to-end CLI tests, from argument parsing to published tables."""

import pytest

from pricetide.cli import main
from pricetide.sources.observations import write_csv
from tests.support import capture_executed_plans, raw, rows, settings


def test_loads_csv_and_exports_table(spark, store, tmp_path, capsys):
    source = str(tmp_path / "delivery")
    output = str(tmp_path / "export")
    write_csv(raw(spark, {}, {"platform": "Flipkart"}), source)
    root = store.root
    assert (
        main(["load", "--source", source, "--source-format", "csv", "--store", root])
        == 0
    )
    assert "fact_price_snapshot|        2" in capsys.readouterr().out
    assert (
        main(["show", "--table", "dim_platform", "--store", root, "--output", output])
        == 0
    )
    assert rows(spark.read.parquet(output), "platform_name") == [
        ("Amazon",),
        ("Flipkart",),
    ]


def test_stream_stops_after_processing_available_data(store, awkward_folder):
    source = f"{awkward_folder}/price_history.parquet"
    path_args = ["--source", source, "--store", store.root]
    assert main(["track", "--stream", "monthly-changes", *path_args]) == 0
    assert not store.read("monthly_figures").isEmpty()


def test_query_command_prints_result(spark, awkward_folder, capsys):
    assert main(["query", "--name", "dataset_profile", "--data", awkward_folder]) == 0
    assert "total_models" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["load", "refresh", "analyst-report", "findings-report"]
)
def test_missing_source_fails_before_writing(store, tmp_path, caplog, command):
    assert (
        main([command, "--source", str(tmp_path / "absent"), "--store", store.root])
        == 1
    )
    assert "no source found" in caplog.text
    assert not store.snapshot()


def test_adopted_warehouse_is_queryable_but_fails_validation_until_reloaded(
    store, awkward_folder, capsys, caplog
):
    store_args = ["--store", store.root]
    assert main(["adopt", "--data", awkward_folder, *store_args]) == 0
    assert main(["sql", "--statement", "SELECT * FROM dim_platform", *store_args]) == 0
    assert "Corner Shop" in capsys.readouterr().out
    assert main(["check", *store_args]) == 1
    assert "repeats a primary key" in caplog.text
    assert (
        main(["load", "--source", f"{awkward_folder}/price_raw.parquet", *store_args])
        == 0
    )
    assert main(["check", *store_args]) == 0


def test_single_csv_file_is_scanned_once_in_parallel(spark, store, tmp_path):
    source = str(tmp_path / "delivery")
    row = {"date": "2021/01/31", "sale_event": None}
    write_csv(raw(spark, *[row] * 2000).coalesce(1), source)
    command = [
        "load",
        "--source",
        source,
        "--source-format",
        "csv",
        "--store",
        store.root,
    ]
    command += [
        "--no-line-breaks-in-values",
        "--date-layouts",
        "yyyy/MM/dd",
        "--blank-event",
        "-",
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        plans = capture_executed_plans(spark, lambda: main(command))
    assert sum("Scan csv" in plan for plan in plans) == 1
    fact_df = store.read("fact_price_snapshot")
    assert fact_df.count() == 2000 and len(fact_df.inputFiles()) > 2


def test_reports_and_lifecycle_view_are_available_after_load(
    store, tmp_path, awkward_folder, capsys
):
    store_args = ["--store", store.root]
    report_args = [
        "warehouse-reports",
        *store_args,
        "--answers",
        str(tmp_path / "answers"),
    ]
    assert main(report_args) == main(["define-lifecycle-view", *store_args]) == 1
    assert (
        main(["load", "--source", f"{awkward_folder}/price_raw.parquet", *store_args])
        == 0
    )
    assert main(["define-lifecycle-view", *store_args]) == 0
    version = store.snapshot().version
    assert main([*report_args, "--report", "event_coverage"]) == 0
    assert (
        main(["sql", "--statement", "SELECT * FROM vw_product_lifecycle", *store_args])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "event_coverage|" in stdout and "01. 0-6 Months" in stdout
    assert store.snapshot().version == version
