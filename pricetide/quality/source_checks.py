"""Data quality checks for source issues that the load and the analyses silently ignore."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.conversions import fold_case
from pricetide.functions.exact import mean, share, total
from pricetide.functions.predicates import all_non_empty, all_not_null
from pricetide.operators.cleaning import (
    ORIGINAL_COLUMN,
    clean_keeping_original,
    convert_values,
)
from pricetide.operators.joins import find_hot_keys, with_salt_bucket_count
from pricetide.schema import (
    AMOUNT_TYPE,
    METRIC_TYPE,
    LABEL_COLUMNS,
    LISTING_COLUMNS,
    MEASURES,
    SOURCE_COLUMNS,
)
from pricetide.workspace import materialize

CONVERTED_COLUMNS = ("date", *MEASURES)
SECONDS_PER_DAY = 24 * 60 * 60


def conversion_losses(raw: DataFrame) -> DataFrame:
    """Count missing, valid and unparseable values per platform and converted column."""

    def build_conversion_counts(column: str) -> Column:
        non_blank_count = F.count_if(F.trim(F.col(ORIGINAL_COLUMN)[column]) != "")
        return F.struct(
            *alias_columns(
                column_name=F.lit(column),
                missing_rows=F.count("*") - non_blank_count,
                valid_rows=F.count(column),
                unreadable_rows=non_blank_count - F.count(column),
            )
        )

    return (
        clean_keeping_original(raw)
        .withColumn("platform", F.when(all_non_empty("platform"), F.col("platform")))
        .groupBy("platform")
        .agg(
            F.array(*map(build_conversion_counts, CONVERTED_COLUMNS)).alias("outcomes")
        )
        .select("platform", F.inline("outcomes"))
    )


def find_duplicate_observations(history: DataFrame) -> DataFrame:
    """Find listings with more than one observation on the same date.

    A `version_count` of 1 means exact duplicates; a higher count means conflicting values.

    Rows are shuffled once, with duplicates combined by partial aggregation. Hot keys are salted by
    a hash of the non-key columns, and only salted or duplicated groups reach the final aggregation.
    """
    key_columns = ["date", *LISTING_COLUMNS]
    dated_df = history.where(all_not_null("date"))
    value_columns = [name for name in SOURCE_COLUMNS if name not in key_columns]
    price_column = "current_price_usd"
    is_duplicate = F.col("row_count") > 1
    return (
        with_salt_bucket_count(
            dated_df,
            key_columns,
            materialize(find_hot_keys(dated_df, key_columns)),
            "slices",
        )
        .groupBy(*key_columns, "slices", F.pmod(F.xxhash64(*value_columns), "slices"))
        .agg(
            F.count("*").alias("row_count"),
            F.size(F.collect_set(F.struct(*value_columns))).alias("versions"),
            *alias_columns(lowest=F.min(price_column), highest=F.max(price_column)),
        )
        .where(is_duplicate | (F.col("slices") > 1))
        .groupBy(*key_columns)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("versions").alias("version_count"),
            F.min("lowest").alias("min_price_usd"),
            F.max("highest").alias("max_price_usd"),
        )
        .where(is_duplicate)
    )


def label_case_collisions(raw: DataFrame) -> DataFrame:
    """Find labels that differ only in case, which load as separate dimension members.

    The main spelling is the most frequent one, with ties going to the first in sort order.
    """

    def count_label_values(columns: list[str]) -> DataFrame:
        return (
            raw.groupBy(*columns)
            .count()
            .unpivot("count", columns, "column_name", "text")
        )

    # Aggregate the low-cardinality columns together before unpivoting them.
    low_cardinality_columns = [
        column for column in LABEL_COLUMNS if column != "model_name"
    ]
    spelling_counts_df = (
        count_label_values(["model_name"])
        .unionByName(count_label_values(low_cardinality_columns))
        .groupBy("column_name", F.trim("text").alias("spelling"))
        .agg(F.sum("count").alias("count"))
        .where(all_non_empty("spelling"))
    )
    return (
        spelling_counts_df.groupBy(
            "column_name", fold_case("spelling").alias("folded_label")
        )
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
                "main_spelling"
            ),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
        .where(F.col("spelling_count") > 1)
    )


def discount_price_mismatch(
    history: DataFrame, tolerance_pp: Decimal | int = 1
) -> DataFrame:
    """Report how often the stated and price-implied discounts differ by more than `tolerance_pp`.

    Both the difference and the tolerance are scaled by the launch price, which avoids division
    and its rounding errors at the threshold.
    """
    launch_price = F.col("launch_price_usd")
    current_price = F.col("current_price_usd")
    scaled_diff = (
        F.col("discount_pct") * launch_price - (launch_price - current_price) * 100
    )
    scaled_tolerance = launch_price * F.lit(Decimal(str(tolerance_pp)))
    is_mismatch = F.abs(scaled_diff) > scaled_tolerance
    return (
        history.where(
            (launch_price > 0) & all_not_null("current_price_usd", "discount_pct")
        )
        .groupBy("product_category", "platform")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(is_mismatch).alias("mismatch_rows"),
            F.count_if(scaled_diff > scaled_tolerance).alias("overstated_rows"),
            share(is_mismatch).rounded(METRIC_TYPE).alias("mismatch_pct"),
        )
    )


def implausible_prices(history: DataFrame, max_launch_multiple: int = 2) -> DataFrame:
    """Count implausible prices per category and report the mean price with and without them.

    A price is implausible if it is not positive or exceeds `max_launch_multiple` times a known
    launch price, e.g. from a misplaced decimal point. All means in the reports include such prices.
    """
    launch_price = F.col("launch_price_usd")
    price = F.col("current_price_usd")
    is_non_positive = price <= 0
    is_inflated = (
        all_not_null("launch_price_usd")
        & (launch_price > 0)
        & (price > launch_price * max_launch_multiple)
    )
    overall_mean = mean(price)
    plausible_mean = mean(price, ~is_non_positive & ~is_inflated)
    return (
        history.where(all_not_null("current_price_usd"))
        .groupBy("product_category")
        .agg(
            F.count("*").alias("priced_rows"),
            F.count_if(is_non_positive).alias("free_rows"),
            F.count_if(is_inflated).alias("inflated_rows"),
            overall_mean.rounded(AMOUNT_TYPE).alias("avg_price_usd"),
            plausible_mean.rounded(AMOUNT_TYPE).alias("plausible_avg_price_usd"),
        )
    )


def audit_deliveries(arrivals: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count redelivered, late-arriving and undated rows per delivery.

    The load does not deduplicate, so redelivered rows are double-counted. A row is late if its
    date is more than `late_after_days` before its UTC delivery date. Rows are compared by SHA-256
    hash to avoid shuffling their raw text.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*SOURCE_COLUMNS)), 256)).alias(
        "digest"
    )
    hashed_df = convert_values(arrivals.select("delivered_at", "date", row_hash))
    row_counts_df = hashed_df.groupBy(*hashed_df.columns).count()
    first_delivered_at = F.min("delivered_at").over(Window.partitionBy("digest"))
    delivery_epoch_day = F.floor(F.unix_seconds("delivered_at") / SECONDS_PER_DAY)
    delay_days = delivery_epoch_day - F.unix_date("date")
    return (
        row_counts_df.withColumn(
            "came_before", first_delivered_at < F.col("delivered_at")
        )
        .groupBy("delivered_at")
        .agg(
            total("count").alias("row_count"),
            total("count", F.col("came_before")).alias("redelivered_rows"),
            total("count", delay_days > late_after_days).alias("late_rows"),
            total("count", ~all_not_null("date")).alias("undated_rows"),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )
