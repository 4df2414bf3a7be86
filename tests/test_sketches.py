"""Tests comparing approximate distinct counts and quantiles with exact results."""

import pytest

from pricetide.analytics import queries
from tests.support import run_sql


@pytest.fixture(params=["large_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_columns):
    records = [tuple(row.values()) for row in table.to_pylist()]
    return {record[:num_key_columns]: record[num_key_columns:] for record in records}


def near(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_profile_estimates_are_within_five_percent(spark, folder):
    sql = """
        SELECT
            platform, count(*), min(date), max(date), count(DISTINCT model_name),
            count(DISTINCT product_category || '|' || model_name),
            count(DISTINCT product_category || '|' || model_name || date)
        FROM price_history GROUP BY ALL
    """
    exact = index_by_key(run_sql(folder, sql), 1)
    expected = {key: (*row[:3], *map(near, row[3:])) for key, row in exact.items()}
    assert (
        index_by_key(queries.approx_dataset_profile(spark, folder).toArrow(), 1)
        == expected
    )


def test_merged_sketches_count_distinct_listings_per_period(spark, folder):
    sql = """
        SELECT
            product_category, kind, date_trunc(kind, date)::DATE,
            count(*), count(DISTINCT [model_name, platform, condition])
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM price_history)
        WHERE COLUMNS('date|category|model|platform|condition') IS NOT NULL
        GROUP BY ALL
    """
    exact = index_by_key(run_sql(folder, sql), 3)
    expected = {
        key: (row_count, near(listing_count))
        for key, (row_count, listing_count) in exact.items()
    }
    assert (
        index_by_key(queries.approx_active_listings(spark, folder).toArrow(), 3)
        == expected
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    sql = """
        SELECT
            product_category,
            len([start FOR start IN [0, 7, 13, 25, 37] IF start <= product_age_month]),
            list(discount_pct)
        FROM fact_price_snapshot JOIN dim_product USING (product_key)
        WHERE product_age_month >= 0 AND discount_pct IS NOT NULL
        GROUP BY ALL
    """
    discounts_by_group = index_by_key(run_sql(folder, sql), 2)
    quantile_rows = queries.approx_lifecycle_quantiles(spark, folder).collect()
    assert len(quantile_rows) == len(discounts_by_group)
    for category, bucket, row_count, *quantiles in quantile_rows:
        (discounts,) = discounts_by_group[category, int(bucket[:2])]
        assert row_count == len(discounts)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert quantile in discounts
            assert (
                sum(discount < quantile for discount in discounts) / row_count
                <= probability + 0.01
            )
            assert (
                sum(discount <= quantile for discount in discounts) / row_count
                >= probability - 0.01
            )
