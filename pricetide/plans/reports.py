"""Jobs that compute a set of reports and publish them atomically, replacing the last run's output.

The reports in a set share a few `pre_aggregate` results, each computed in one scan of the input.
"""

from collections import ChainMap, Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricetide.analytics import (
    availability,
    event_lift,
    lifecycle,
    markdowns,
    market,
    overview,
    promotions,
)
from pricetide.analytics.star import AGE_COLUMN
from pricetide.frames import alias_columns, union_all
from pricetide.functions.exact import share_of, total
from pricetide.functions.periods import month_start
from pricetide.functions.sums import pre_aggregate
from pricetide.schema import (
    AMOUNT_TYPE,
    FACT,
    LABEL_COLUMNS,
    LISTING_COLUMNS,
    OUT_OF_STOCK,
)
from pricetide.session import run_concurrently
from pricetide.sources.store import Snapshot, TableStore
from pricetide.workspace import materialize_as_table, scratch_space

Warehouse = Mapping[str, DataFrame]

PRICE_AND_DISCOUNT = ("current_price_usd", "discount_pct")
ANALYST_COLUMNS = ("date", *LABEL_COLUMNS, *PRICE_AND_DISCOUNT)
CONTROL_TOTAL_TYPE = DecimalType(28, 2)
FINDINGS_TABLE = "findings"

# For each report, the column summed as a control total when comparing two runs.
ANALYST_CONTROL_COLUMNS = {
    "dataset_profile": "total_rows",
    "top_discounted_models": "avg_discount_pct",
    "event_discount_stockout": "out_of_stock_rate_pct",
    "platform_comparison": "amazon_avg_price",
    "monthly_price_change": "price_mom_pct",
    "time_to_discount": "day_to_20pct_discount",
    "controlled_event_lift": "controlled_event_lift_pp",
}


class Grain(NamedTuple):
    """The grouping columns and measures used to pre-aggregate the fact table."""

    by: tuple[str, ...]
    measures: tuple[str, ...]


PRODUCT_GRAIN = Grain(
    ("product_key", AGE_COLUMN, "sale_event_key"),
    (*PRICE_AND_DISCOUNT, "launch_price_usd", "rating"),
)
OFFER_GRAIN = Grain(
    ("date_key", AGE_COLUMN, "platform_key", "sale_event_key", "stock_status_key"),
    PRICE_AND_DISCOUNT,
)


class Report(NamedTuple):
    """A warehouse report's query function, control column and optional pre-aggregation grain."""

    answer: Callable[[Warehouse], DataFrame]
    control_column: str
    grain: Grain | None


WAREHOUSE_REPORTS = {
    "overview_kpis": Report(overview.overview_kpis, "avg_price_usd", PRODUCT_GRAIN),
    "stock_status_mix": Report(
        availability.stock_status_mix, "snapshot_count", OFFER_GRAIN
    ),
    "seasonal_trend": Report(overview.seasonal_trend, "avg_price_usd", OFFER_GRAIN),
    "top_priced_models": Report(
        overview.top_priced_models, "avg_price_usd", PRODUCT_GRAIN
    ),
    "lifecycle_stage_summary": Report(
        lifecycle.lifecycle_stage_summary, "avg_price_usd", OFFER_GRAIN
    ),
    "early_late_erosion": Report(
        lifecycle.early_late_erosion, "discount_change_pp", OFFER_GRAIN
    ),
    "median_months_to_discount": Report(
        markdowns.median_months_in_fact, "median_months", None
    ),
    "lifecycle_price_index": Report(
        lifecycle.lifecycle_price_index, "price_index", PRODUCT_GRAIN
    ),
    "rolling_discount": Report(
        lifecycle.rolling_discount, "rolling_discount_pct", PRODUCT_GRAIN
    ),
    "category_retention_gap": Report(
        lifecycle.category_retention_gap, "gap_to_best", PRODUCT_GRAIN
    ),
    "event_lift_overall": Report(
        event_lift.event_lift_overall, "event_lift_pp", OFFER_GRAIN
    ),
    "event_lift_by_event": Report(
        event_lift.event_lift_by_event, "event_lift_pp", OFFER_GRAIN
    ),
    "event_coverage": Report(
        event_lift.event_coverage, "event_coverage_pct", OFFER_GRAIN
    ),
    "event_lift_by_category": Report(
        event_lift.event_lift_by_category, "event_lift_pp", PRODUCT_GRAIN
    ),
    "event_lift_by_platform": Report(
        event_lift.event_lift_by_platform, "event_lift_pp", OFFER_GRAIN
    ),
}


def _materialize_aggregates(
    spark: SparkSession, *aggregates: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        spark, lambda df: materialize_as_table(df, "sums"), aggregates
    )


def publish_analyst_report(history: DataFrame, store: TableStore) -> Snapshot:
    """Compute the seven analyst reports in three scans and publish each as its own table."""
    low_cardinality_columns = [
        label for label in LABEL_COLUMNS if label != "model_name"
    ]
    by_month = history.withColumn("date", month_start("date"))
    with scratch_space(store.spark):
        daily, listings = _materialize_aggregates(
            store.spark,
            pre_aggregate(
                history, ["date", *low_cardinality_columns], PRICE_AND_DISCOUNT
            ),
            pre_aggregate(
                by_month, ["date", *LISTING_COLUMNS, "sale_event"], ["discount_pct"]
            ),
        )
        return store.publish(
            {
                "dataset_profile": market.dataset_profile(daily, models=listings),
                "top_discounted_models": market.top_discounted_models(listings),
                "event_discount_stockout": promotions.event_discount_stockout(daily),
                "platform_comparison": market.platform_comparison(daily),
                "monthly_price_change": market.monthly_price_change(daily),
                "time_to_discount": markdowns.time_to_discount(history),
                "controlled_event_lift": promotions.controlled_event_lift(listings),
            }
        )


def publish_warehouse_reports(
    warehouse: Warehouse,
    store: TableStore,
    names: Sequence[str] = tuple(WAREHOUSE_REPORTS),
) -> Snapshot:
    """Publish the named `WAREHOUSE_REPORTS`. Running all fifteen takes three fact table scans."""
    fact = warehouse[FACT.name]
    reports = {name: WAREHOUSE_REPORTS[name] for name in names}
    grain_counts = Counter(report.grain for report in reports.values() if report.grain)
    shared_grains = [grain for grain, count in grain_counts.items() if count > 1]
    with scratch_space(store.spark):
        aggregates = _materialize_aggregates(
            store.spark, *(pre_aggregate(fact, *grain) for grain in shared_grains)
        )
        inputs = {
            grain: ChainMap({FACT.name: df}, warehouse)
            for grain, df in zip(shared_grains, aggregates)
        }
        return store.publish(
            {
                name: report.answer(inputs.get(report.grain, warehouse))
                for name, report in reports.items()
            }
        )


def compute_control_totals(
    results: Mapping[str, DataFrame],
    control_columns: Mapping[str, str] = ANALYST_CONTROL_COLUMNS,
) -> DataFrame:
    """Return each result's row count and control column sum, for comparing two runs."""
    values = union_all(
        results[name].select(
            *alias_columns(
                result_name=F.lit(name), value=F.col(column).cast(CONTROL_TOTAL_TYPE)
            )
        )
        for name, column in control_columns.items()
    )

    def build_summary(name: str) -> Column:
        matches_result = F.col("result_name") == name
        control_total = total("value", matches_result).cast(CONTROL_TOTAL_TYPE)
        return F.struct(
            *alias_columns(
                result_name=F.lit(name),
                row_count=F.count_if(matches_result),
                control_total=control_total,
            )
        )

    summaries = F.array(*map(build_summary, control_columns))
    return values.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def _unpivot_metrics(section: str, metrics: DataFrame, *columns: str) -> DataFrame:
    """Unpivot columns of a single-row result into rows of the findings report."""
    values = metrics.select(*(F.col(column).cast(AMOUNT_TYPE) for column in columns))
    unpivoted = values.unpivot([], list(columns), "metric", "metric_value")
    return unpivoted.select(F.lit(section).alias("section"), "*")


def findings(warehouse: Warehouse) -> DataFrame:
    """Compute the key overview, lifecycle and sale event metrics in two fact table scans."""
    group_columns = [AGE_COLUMN, "sale_event_key", "stock_status_key"]
    fact_agg = materialize_as_table(
        pre_aggregate(warehouse[FACT.name], group_columns, PRICE_AND_DISCOUNT), "sums"
    )
    aggregated_warehouse = ChainMap({FACT.name: fact_agg}, warehouse)

    kpis = overview.overview_kpis(warehouse)
    out_of_stock = total("snapshot_count", F.col("stock_status_name") == OUT_OF_STOCK)
    stock = availability.stock_status_mix(aggregated_warehouse).agg(
        share_of(out_of_stock, total("snapshot_count"))
        .rounded(AMOUNT_TYPE)
        .alias("out_of_stock_pct")
    )
    erosion = lifecycle.early_late_erosion(aggregated_warehouse)
    phase_columns = (
        "early_discount_pct",
        "late_discount_pct",
        "early_price_usd",
        "late_price_usd",
    )
    lift = event_lift.event_lift_overall(aggregated_warehouse).drop(
        "event_rows", "non_event_rows"
    )
    return union_all(
        [
            _unpivot_metrics("overview", kpis, *kpis.columns),
            _unpivot_metrics("overview", stock, *stock.columns),
            _unpivot_metrics("lifecycle", erosion, *phase_columns),
            _unpivot_metrics("events", lift, *lift.columns),
            _unpivot_metrics(
                "events",
                event_lift.event_coverage(aggregated_warehouse),
                "event_coverage_pct",
            ),
        ]
    )


def publish_findings(store: TableStore) -> DataFrame:
    """Publish the `findings` of a loaded warehouse to the same store."""
    with scratch_space(store.spark):
        return store.publish({FINDINGS_TABLE: findings(store.snapshot())})[
            FINDINGS_TABLE
        ]
