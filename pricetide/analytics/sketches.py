"""Approximate distinct counts and quantiles, which shuffle small summaries instead of values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.analytics.star import AGE_COLUMN, has_valid_age
from pricetide.frames import alias_columns
from pricetide.functions.periods import age_bucket, month_start
from pricetide.functions.predicates import all_not_null
from pricetide.operators.joins import join_dimension
from pricetide.schema import DIM_PRODUCT, FACT, LISTING_COLUMNS, PRODUCT_COLUMNS

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
PERIOD_KINDS = ("month", "quarter", "year")

PERCENTILES = (10, 50, 90)
# A quantile's rank is off by at most one part in this many.
QUANTILE_ACCURACY = 1000


def _distinct_sketch(*columns: str) -> Column:
    """Aggregate: a HyperLogLog sketch of the combinations of `columns` that have no null."""
    return F.hll_sketch_agg(
        F.when(all_not_null(*columns), F.xxhash64(*columns)), SKETCH_PRECISION
    )


def approx_dataset_profile(history: DataFrame) -> DataFrame:
    """Per platform, exact rows and dates with estimated models, products and product-days."""
    return history.groupBy("platform").agg(
        F.count("*").alias("total_rows"),
        F.min("date").alias("begin_date"),
        F.max("date").alias("end_date"),
        F.hll_sketch_estimate(_distinct_sketch("model_name")).alias("approx_models"),
        F.hll_sketch_estimate(_distinct_sketch(*PRODUCT_COLUMNS)).alias(
            "approx_products"
        ),
        F.hll_sketch_estimate(_distinct_sketch(*PRODUCT_COLUMNS, "date")).alias(
            "approx_product_days"
        ),
    )


def monthly_listing_sketches(history: DataFrame) -> DataFrame:
    """Per category and month, the row count and a mergeable sketch of the listings seen."""
    # Sketches of many groups are built by sorting, which is quicker with the month in front.
    return (
        history.where(all_not_null("date", *LISTING_COLUMNS))
        .groupBy(month_start("date").alias("month_start"), "product_category")
        .agg(
            F.count("*").alias("row_count"),
            _distinct_sketch(*LISTING_COLUMNS).alias("listing_sketch"),
        )
    )


def estimate_active_listings(monthly_sketches: DataFrame) -> DataFrame:
    """Estimated distinct listings per month, quarter and year, from the monthly sketches alone."""
    periods = [
        F.struct(
            *alias_columns(
                period_kind=F.lit(kind), period_start=F.trunc("month_start", kind)
            )
        )
        for kind in PERIOD_KINDS
    ]
    return (
        monthly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("product_category", "period_kind", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("listing_sketch")).alias(
                "approx_listings"
            ),
        )
    )


def approx_lifecycle_quantiles(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Discount quantiles per category and age bucket. Each is a discount that occurs there."""
    rows = join_dimension(
        warehouse[FACT.name].where(has_valid_age() & all_not_null("discount_pct")),
        warehouse[DIM_PRODUCT.name].select("product_key", "product_category"),
        ["product_key"],
    )
    quantiles = F.percentile_approx(
        "discount_pct",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return rows.groupBy(
        "product_category", age_bucket(F.col(AGE_COLUMN)).alias("product_age_bucket")
    ).agg(
        F.count("*").alias("snapshot_count"),
        *(
            quantiles[n].alias(f"p{level}_discount_pct")
            for n, level in enumerate(PERCENTILES)
        ),
    )
