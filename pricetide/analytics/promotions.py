"""Like-for-like price impact of sale events, computed from the typed source data.

Labels are compared as stored. In the comparisons, only the string label `None` marks a non-event
day; any other non-null label is treated as an event.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.exact import mean, mean_of, mean_parts, percentage
from pricetide.functions.periods import month_start
from pricetide.functions.predicates import all_non_empty, all_not_null
from pricetide.functions.sums import Aggregates
from pricetide.operators.listings import cumulative_listing_window, with_listing_hash
from pricetide.operators.ranking import global_window
from pricetide.operators.spellings import matches_label, canonicalize_labels
from pricetide.schema import (
    AMOUNT_TYPE,
    BLANK_EVENT,
    METRIC_TYPE,
    PRECISE_METRIC_TYPE,
    LISTING_COLUMNS,
    ORDINARY_EVENT,
    OUT_OF_STOCK,
)

CAMPAIGN_KEYS = ("product_category", "sale_event")
STRATUM_KEYS = (*LISTING_COLUMNS, "month_start")


def event_discount_stockout(history_df: DataFrame) -> DataFrame:
    """Return mean discount and out-of-stock rate per category and event, highest discount first."""
    is_out_of_stock = F.col("stock_status") == OUT_OF_STOCK
    aggs = Aggregates(history_df)
    return (
        history_df.groupBy(*CAMPAIGN_KEYS)
        .agg(
            aggs.mean("discount_pct").rounded(METRIC_TYPE).alias("avg_discount_pct"),
            aggs.share(is_out_of_stock)
            .rounded(METRIC_TYPE)
            .alias("out_of_stock_rate_pct"),
        )
        .orderBy(
            "product_category",
            F.desc("avg_discount_pct"),
            F.desc("out_of_stock_rate_pct"),
            "sale_event",
        )
    )


def match_event_baselines(history_df: DataFrame) -> DataFrame:
    """Join each listing's mean event discount to its non-event baseline for the same month.

    Returns one row per listing, month and event. Events without a matching baseline are dropped.
    """
    aggs = Aggregates(history_df)
    is_valid = all_not_null("date", *LISTING_COLUMNS, "sale_event") & aggs.has(
        "discount_pct"
    )
    valid_df = history_df.where(is_valid).withColumn("month_start", month_start("date"))
    is_non_event = F.col("sale_event") == ORDINARY_EVENT
    baselines_df = (
        valid_df.where(is_non_event)
        .groupBy(*STRATUM_KEYS)
        .agg(*alias_columns(**aggs.mean_parts("discount_pct")))
    )
    events_df = (
        valid_df.where(~is_non_event)
        .groupBy(*STRATUM_KEYS, "sale_event")
        .agg(
            aggs.mean("discount_pct")
            .rounded(PRECISE_METRIC_TYPE)
            .alias("event_discount")
        )
    )
    baseline_mean = mean_of("discount_pct").rounded(PRECISE_METRIC_TYPE)
    return events_df.join(baselines_df, list(STRATUM_KEYS)).select(
        *events_df.columns,
        baseline_mean.alias("baseline_discount"),
        (F.col("event_discount") - baseline_mean).alias("lift"),
    )


def controlled_event_lift(history_df: DataFrame) -> DataFrame:
    """Return the controlled discount lift per category and event, highest first.

    Rows from `match_event_baselines` are weighted equally, so a frequently observed listing cannot
    dominate.
    """
    return (
        match_event_baselines(history_df)
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.count("*").alias("matched_comparison_count"),
            F.count_distinct("model_name").alias("matched_model_count"),
            mean("event_discount").rounded(METRIC_TYPE).alias("event_avg_discount_pct"),
            mean("baseline_discount")
            .rounded(METRIC_TYPE)
            .alias("baseline_avg_discount_pct"),
            mean("lift").rounded(METRIC_TYPE).alias("controlled_event_lift_pp"),
        )
        .orderBy(F.desc("controlled_event_lift_pp"), *CAMPAIGN_KEYS)
    )


def event_lift_raw_vs_controlled(history_df: DataFrame) -> DataFrame:
    """Compare each event's raw lift with its controlled lift averaged across categories.

    The difference is the portion of the raw lift explained by product mix and timing.
    """
    controlled_lift_df = (
        controlled_event_lift(history_df)
        .groupBy("sale_event")
        .agg(
            F.count("*").alias("category_count"),
            F.sum("matched_comparison_count").alias("matched_comparison_count"),
            mean("controlled_event_lift_pp")
            .rounded(AMOUNT_TYPE)
            .alias("controlled_lift_pp"),
        )
    )
    event_totals_df = history_df.groupBy("sale_event").agg(
        *alias_columns(**mean_parts("discount_pct"))
    )
    mean_discount = mean_of("discount_pct")
    baseline_mean = mean_discount.pooled(F.col("sale_event") == ORDINARY_EVENT).over(
        global_window()
    )
    raw_lift = (mean_discount - baseline_mean).rounded(AMOUNT_TYPE)
    mix_effect = (F.col("raw_lift_pp") - F.col("controlled_lift_pp")).cast(AMOUNT_TYPE)
    raw_lift_df = event_totals_df.select("sale_event", raw_lift.alias("raw_lift_pp"))
    return controlled_lift_df.join(raw_lift_df, "sale_event").withColumn(
        "mix_effect_pp", mix_effect
    )


def event_price_vs_prior(history_df: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare event prices with the listing's latest non-event price in the prior `lookback_days`.

    An offer is a listing's lowest price per day and event, so duplicates do not affect the result.
    """
    offers_df = (
        history_df.where(
            all_not_null("date", *LISTING_COLUMNS, "sale_event")
            & (F.col("current_price_usd") > 0)
        )
        .groupBy(*LISTING_COLUMNS, "date", "sale_event")
        .agg(F.min("current_price_usd").alias("price"))
    )
    is_non_event = F.col("sale_event") == ORDINARY_EVENT
    # Sort each day's non-event offer last so it is not used as the prior price for same-day events.
    cumulative_window = cumulative_listing_window("date", is_non_event)
    latest_non_event = F.last(
        F.when(is_non_event, F.struct("date", "price")), ignorenulls=True
    ).over(cumulative_window)
    is_within_lookback = F.datediff("date", "latest.date") <= lookback_days
    price = F.col("price")
    prior_price = F.when(is_within_lookback, F.col("latest.price"))
    change_pct = percentage(F.sum(price - prior_price), F.sum(prior_price))
    return (
        with_listing_hash(offers_df)
        .withColumn("latest", latest_non_event)
        .where(~is_non_event)
        .groupBy("platform", "sale_event")
        .agg(
            F.count("*").alias("event_offers"),
            F.count(prior_price).alias("matched_offers"),
            F.count_if(price >= prior_price).alias("not_cheaper_offers"),
            change_pct.rounded(AMOUNT_TYPE).alias("price_change_pct"),
        )
    )


def event_calendar(history_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize sale events per platform and return each run's date range and mean discount.

    The source has event names but no event date ranges. A run ends after more than `max_gap_days`
    without a row for the event. Spelling variants of an event or platform are mapped to the
    canonical label.
    """
    key_cols = ("platform", "sale_event")
    is_event = ~matches_label("sale_event", ORDINARY_EVENT, BLANK_EVENT, "")
    daily_df = (
        canonicalize_labels(history_df.where(is_event), *key_cols)
        .where(all_not_null("date") & all_non_empty("platform"))
        .groupBy(*key_cols, "date")
        .agg(*alias_columns(rows=F.count("*"), **mean_parts("discount_pct")))
    )
    date_window = Window.partitionBy(*key_cols).orderBy("date")
    gap_days = F.datediff("date", F.lag("date").over(date_window)) - 1
    return (
        daily_df.withColumn("starts_run", gap_days > max_gap_days)
        .withColumn("run", F.count_if("starts_run").over(date_window))
        .groupBy(*key_cols, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("observed_days"),
            F.sum("rows").alias("row_count"),
            mean_of("discount_pct")
            .pooled()
            .rounded(METRIC_TYPE)
            .alias("avg_discount_pct"),
        )
        .drop("run")
    )
