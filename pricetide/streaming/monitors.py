"""Streaming jobs that maintain analytical tables and correct past metrics when late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.analytics import markdowns, market
from pricetide.frames import alias_columns, union_all
from pricetide.functions.exact import mean, share
from pricetide.functions.predicates import all_non_empty, all_not_null
from pricetide.operators.cleaning import clean_observations
from pricetide.schema import (
    METRIC_TYPE,
    LISTING_COLUMNS,
    LOW_STOCK,
    OUT_OF_STOCK,
    PRODUCT_COLUMNS,
)
from pricetide.sources.store import Snapshot, TableStore, Transaction
from pricetide.streaming.runner import (
    PRODUCT_KEY,
    publish_batches,
    publish_updates,
    read_product_rows,
)
from pricetide.workspace import materialize_as_table

LATEST_PRICES_TABLE = "latest_prices"
DAILY_EVENT_METRICS_TABLE = "daily_event_figures"
MONTHLY_METRICS_TABLE = "monthly_figures"
PRODUCT_DAYS_TABLE = "product_days"
MILESTONES_TABLE = "markdown_milestones"

PRODUCT_DAY_KEY = [*PRODUCT_KEY, "date"]


def track_latest_prices(
    arrivals: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each listing's latest positive price in the `latest_prices` table.

    Rows are ranked by latest date, then latest delivery, then lowest price, so the result is
    independent of arrival order.
    """
    price = F.col("current_price_usd")
    latest_record = F.max(
        F.struct("date", "delivered_at", (-price).alias("negated_price"))
    )
    latest_prices = (
        clean_observations(arrivals)
        .where(all_not_null("date") & all_non_empty(*LISTING_COLUMNS) & (price > 0))
        .groupBy(*LISTING_COLUMNS)
        .agg(
            latest_record["date"].alias("last_date"),
            latest_record["delivered_at"].alias("delivered_at"),
            (-latest_record["negated_price"]).alias("current_price_usd"),
            F.count("*").alias("observation_count"),
        )
    )
    return publish_updates(
        latest_prices, store, LATEST_PRICES_TABLE, LISTING_COLUMNS, every
    )


def track_event_stockouts(
    history: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain discount and stock metrics per day, platform and event in `daily_event_figures`."""
    key_columns = ("date", "platform", "sale_event")
    status = F.col("stock_status")
    daily_metrics = (
        history.where(all_not_null("date"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            mean("discount_pct").rounded(METRIC_TYPE).alias("avg_discount_pct"),
            share(status == OUT_OF_STOCK)
            .rounded(METRIC_TYPE)
            .alias("out_of_stock_rate_pct"),
            share(status == LOW_STOCK).rounded(METRIC_TYPE).alias("low_stock_rate_pct"),
        )
    )
    return publish_updates(
        daily_metrics, store, DAILY_EVENT_METRICS_TABLE, key_columns, every
    )


def track_monthly_changes(
    history: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly means and month-over-month changes per category in `monthly_figures`.

    A late row also affects the following month's change, so each batch overwrites the whole
    table, which has only one row per category and month.
    """

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.replace(
            MONTHLY_METRICS_TABLE, market.add_month_over_month_changes(batch)
        )

    monthly_means = market.monthly_means(history.where(all_not_null("date")))
    store.declare(
        MONTHLY_METRICS_TABLE, market.add_month_over_month_changes(monthly_means).schema
    )
    return publish_batches(
        monthly_means, store, MONTHLY_METRICS_TABLE, apply_batch, every, "complete"
    )


def _get_milestone_candidate_days(
    changed_days: DataFrame, milestones: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the product days needed to recompute milestones for the products in `changed_days`.

    Usually these are the changed days plus the first-seen and markdown dates in `milestones`.
    A product's full history is needed only if its markdown day dropped back below the threshold.
    """

    def select_milestone_days(date_column: str, is_marked_down: bool) -> DataFrame:
        day_columns = alias_columns(
            date=F.col(date_column), is_marked_down=F.lit(is_marked_down)
        )
        return milestones.select(*PRODUCT_COLUMNS, *day_columns)

    markdown_days = select_milestone_days("markdown_date", True)
    reverted_days = changed_days.where(~F.col("is_marked_down")).join(
        markdown_days, PRODUCT_DAY_KEY, "left_semi"
    )
    invalidated_products = materialize_as_table(
        reverted_days.select(*PRODUCT_COLUMNS), "withdrawn_milestones"
    )
    valid_milestone_days = (
        markdown_days.unionByName(select_milestone_days("first_seen_date", False))
        .join(
            changed_days.select(*PRODUCT_COLUMNS).distinct(),
            list(PRODUCT_COLUMNS),
            "left_semi",
        )
        .join(invalidated_products, list(PRODUCT_COLUMNS), "left_anti")
    )
    all_days = read_product_rows(invalidated_products, snapshot, PRODUCT_DAYS_TABLE)
    return union_all(
        [
            changed_days,
            valid_milestone_days,
            all_days.join(invalidated_products, list(PRODUCT_COLUMNS), "left_semi"),
        ]
    )


def track_markdowns(
    history: DataFrame,
    store: TableStore,
    every: str | None = None,
    threshold: int = markdowns.MARKDOWN_THRESHOLD_PCT,
) -> StreamingQuery:
    """Maintain the date each product first reached the discount threshold in `markdown_milestones`.

    A late row can push that day back below the threshold, moving the milestone to a day from an
    earlier batch. The `product_days` table is also maintained to handle this case.
    """

    def build_milestones(days: DataFrame) -> DataFrame:
        return markdowns.add_milestone_metrics(
            markdowns.compute_markdown_milestones(days), threshold
        )

    def apply_batch(transaction: Transaction, changed_days: DataFrame) -> None:
        has_history = PRODUCT_DAYS_TABLE in transaction
        days = transaction.upsert(PRODUCT_DAYS_TABLE, changed_days, PRODUCT_DAY_KEY)
        if has_history:
            existing_milestones = read_product_rows(
                days, transaction, MILESTONES_TABLE
            ).withColumnRenamed(
                markdowns.markdown_date_column(threshold), "markdown_date"
            )
            days = _get_milestone_candidate_days(days, existing_milestones, transaction)
        transaction.upsert(MILESTONES_TABLE, build_milestones(days), PRODUCT_KEY)

    product_days = markdowns.product_days(
        history.where(all_not_null(*PRODUCT_DAY_KEY)), threshold
    )
    store.declare(MILESTONES_TABLE, build_milestones(product_days).schema)
    return publish_batches(product_days, store, MILESTONES_TABLE, apply_batch, every)
