"""Stock availability metrics: low-stock rates, stockout rates and stockout durations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.analytics.star import (
    fact_aggregates,
    aggregate_fact_totals,
    is_sale_event,
    with_product_labels,
)
from pricetide.functions.exact import Mean, share_of, total
from pricetide.functions.periods import month_start
from pricetide.functions.predicates import all_not_null
from pricetide.operators.listings import (
    LISTING_PARTITION_COLUMNS,
    cumulative_listing_window,
    with_listing_hash,
)
from pricetide.operators.ranking import global_window
from pricetide.schema import METRIC_TYPE, LISTING_COLUMNS, LOW_STOCK, OUT_OF_STOCK


def stock_status_mix(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and percentage of fact rows per stock status."""
    aggs = fact_aggregates(warehouse)
    status_counts_df = aggregate_fact_totals(
        warehouse, ["stock_status_name"], snapshot_count=aggs.count()
    )
    row_count = F.col("snapshot_count")
    share = share_of(row_count, F.sum(row_count).over(global_window()))
    return status_counts_df.withColumn("share_pct", share.rounded(METRIC_TYPE))


def supply_pressure_products(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return each product's low-stock and out-of-stock rates during and outside sale events."""

    def status_rate(period_filter: Column, *statuses: str) -> Mean:
        has_status = F.col("stock_status_name").isin(*statuses)
        return share_of(
            total("rows", period_filter & has_status), total("rows", period_filter)
        )

    is_event = is_sale_event()
    is_non_event = ~is_sale_event()
    shortage_statuses = (LOW_STOCK, OUT_OF_STOCK)
    rates = {
        "event_low_stock_pct": status_rate(is_event, LOW_STOCK),
        "non_event_low_stock_pct": status_rate(is_non_event, LOW_STOCK),
        "event_out_of_stock_pct": status_rate(is_event, OUT_OF_STOCK),
        "non_event_out_of_stock_pct": status_rate(is_non_event, OUT_OF_STOCK),
        "pressure_lift_pp": status_rate(is_event, *shortage_statuses)
        - status_rate(is_non_event, *shortage_statuses),
    }
    grain = ["product_key", "sale_event_name", "stock_status_name"]
    product_rates_df = (
        aggregate_fact_totals(warehouse, grain, rows=F.count("*"))
        .groupBy("product_key")
        .agg(
            total("rows", is_event).alias("event_rows"),
            total("rows", is_non_event).alias("non_event_rows"),
            *(rate.rounded(METRIC_TYPE).alias(name) for name, rate in rates.items()),
        )
    )
    return with_product_labels(product_rates_df, warehouse).drop("product_key")


def _observed_days(history_df: DataFrame) -> DataFrame:
    """Return each listing's observed days, partitioned by listing. `is_out` flags all-day stockouts.

    Each month's days are encoded as two bitmasks to reduce the size of both shuffles.
    """
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    available_bit = F.when(F.col("stock_status") == OUT_OF_STOCK, 0).otherwise(day_bit)
    monthly_bitmasks_df = (
        history_df.where(all_not_null("date", *LISTING_COLUMNS, "stock_status"))
        .groupBy(*LISTING_COLUMNS, month_start("date").alias("month_start"))
        .agg(
            F.bit_or(day_bit).alias("observed"),
            F.bit_or(available_bit).alias("available"),
        )
    )
    return (
        monthly_bitmasks_df.repartition(*LISTING_COLUMNS)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .where(F.getbit("observed", "offset") == 1)
        .select(
            *LISTING_COLUMNS,
            F.date_add("month_start", "offset").alias("date"),
            (F.getbit("available", "offset") == 0).alias("is_out"),
        )
    )


def stockout_spells(history_df: DataFrame) -> DataFrame:
    """Return each run of consecutive observed days on which all of a listing's rows are out of stock.

    Unobserved days neither end a run nor count toward it. `restock_date` is the next observed day.
    """
    # Days in the same stockout share the next in-stock date, so it serves as the grouping key.
    restock_date = F.min(F.when(~F.col("is_out"), F.col("date"))).over(
        cumulative_listing_window(F.desc("date"))
    )
    stockouts_df = (
        with_listing_hash(_observed_days(history_df))
        .withColumn("restock_date", restock_date)
        .where("is_out")
        .groupBy(*LISTING_PARTITION_COLUMNS, "restock_date")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("last_out_date"),
            F.count("*").alias("out_days"),
        )
    )
    return stockouts_df.select(
        *LISTING_COLUMNS,
        "start_date",
        "last_out_date",
        "out_days",
        "restock_date",
        F.datediff("restock_date", "start_date").alias("days_to_restock"),
    )
