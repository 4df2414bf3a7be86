"""Tests for the cleaning, ranking, calendar and skew-aware join operators."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetide.errors import NoValidDateError
from pricetide.operators.calendar import build_calendar
from pricetide.operators.cleaning import ACCEPTED_DATE_LAYOUTS, clean_observations
from pricetide.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    prefilter_by_keys,
    salted_join,
)
from pricetide.operators.ranking import with_row_number, top_dense_ranks
from pricetide.sources.data_folder import DataFolder
from tests.support import NO_BROADCAST, listed, raw, rows, settings

MANY_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def test_cleaning_is_idempotent(spark, awkward_folder):
    cleaned_df = clean_observations(DataFolder(spark, awkward_folder).raw())
    string_df = cleaned_df.select(
        *(F.col(name).cast("string") for name in cleaned_df.columns)
    )
    assert (
        rows(clean_observations(cleaned_df))
        == rows(clean_observations(string_df))
        == rows(cleaned_df)
    )


def test_cleaning_supports_additional_date_formats(spark):
    source_df = raw(spark, {"date": "03/04/2021"}, {"date": "20210304"})
    assert rows(clean_observations(source_df), "date") == [(None,), (None,)]
    assert (
        rows(clean_observations(source_df, ACCEPTED_DATE_LAYOUTS), "date")
        == [("2021-03-04",)] * 2
    )


def test_calendar_extends_to_end_of_final_year(spark):
    source_df = raw(
        spark, {"date": "2021-01-03"}, {"date": "2024-02-29"}, {"date": "junk"}
    )
    days = listed(build_calendar(clean_observations(source_df)))
    assert (len(days), days[-1][0]) == (1459, "2024-12-31")
    month_fields = (1, "January", "2021-01", 202101)
    assert days[0] == (
        "2021-01-03",
        2021,
        1,
        "Q1",
        *month_fields,
        3,
        "Sunday",
        7,
        53,
        True,
    )


def test_calendar_requires_valid_date(spark):
    with pytest.raises(NoValidDateError):
        build_calendar(clean_observations(raw(spark, {"date": "junk"})))


@pytest.mark.parametrize("within", [None, "group"])
def test_distributed_row_number_matches_window_row_number(spark, within):
    group = F.when(F.col("id") % 10 < 8, "large").otherwise(
        (F.col("id") % 10).cast("string")
    )
    source_df = spark.range(5000, numPartitions=5).withColumns(
        {"x": F.xxhash64("id"), "group": group}
    )
    window = Window.partitionBy(within or F.lit(0)).orderBy("x")
    with settings(spark, MANY_PARTITIONS):
        numbered_df = with_row_number(source_df, ["x"], "n", within)
        assert numbered_df.select(F.spark_partition_id()).distinct().count() == 16
    assert rows(numbered_df) == rows(
        source_df.withColumn("n", F.row_number().over(window))
    )


def test_row_number_handles_empty_input(spark):
    assert rows(with_row_number(spark.range(0), ["id"], "n")) == []


def test_dense_ranks_keep_all_ties(spark):
    scores_df = spark.range(12).select((F.col("id") % 4).alias("score"))
    assert (
        rows(top_dense_ranks(scores_df, "score", 2, "rank"))
        == [(2, 2)] * 3 + [(3, 1)] * 3
    )


@pytest.mark.parametrize(
    ("hot_key", "how"), [(7, "inner"), (None, "left"), (-1, "left")]
)
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, hot_key, how):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.col("id") % 1001
    )
    fact_df = spark.range(60_000, numPartitions=40).select(join_key.alias("key"))
    dimension_df = spark.range(900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with settings(spark, MANY_PARTITIONS):
        joined_df = salted_join(fact_df, dimension_df, ["key"], how)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert rows(joined_df) == rows(fact_df.join(dimension_df, "key", how))
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_fits_broadcast_respects_size_limit(spark, sample_folder):
    warehouse = DataFolder(spark, sample_folder).warehouse()
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert fits_broadcast(warehouse["dim_platform"])
        assert not fits_broadcast(warehouse["dim_product"])


def test_prefilter_preserves_all_matching_rows(spark):
    assert rows(prefilter_by_keys(spark.range(5), spark.range(2))) == [(0,), (1,)]
    with settings(spark, NO_BROADCAST):
        assert rows(prefilter_by_keys(spark.range(5), spark.range(2))) == rows(
            spark.range(5)
        )


def test_fits_broadcast_accounts_for_uncompressed_size(spark, tmp_path):
    path = str(tmp_path / "compressible")
    spark.range(10_000).withColumn("name", F.lit("x" * 500)).write.parquet(path)
    df = spark.read.parquet(path)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert fits_broadcast(df.select("id"))
        assert not fits_broadcast(df)
