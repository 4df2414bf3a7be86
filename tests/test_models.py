"""Test the descriptive models against brute-force NumPy reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from pricetide.models import bootstrap, erosion, fixed_effects, planning, segments
from pricetide.schema import LISTING_COLUMNS, PRODUCT_COLUMNS
from pricetide.sources.data_folder import DataFolder
from tests.support import history, listed, rows, run_sql, settings, make_star_schema

SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def data(spark, request):
    return DataFolder(spark, request.getfixturevalue(request.param))


def load_history_as_pandas(data, *required_columns):
    sql = """
        SELECT *, date_trunc('month', date)::DATE AS month,
            discount_pct::DOUBLE AS discount, current_price_usd::DOUBLE AS price
        FROM price_history
    """
    return (
        run_sql(data.root, sql).to_pandas().dropna(subset=["date", *required_columns])
    )


def one_hot_encode(pdf, columns):
    return pd.get_dummies(pdf.groupby(list(columns)).ngroup()).to_numpy(float)


def compute_residuals(design, target):
    return target - design @ np.linalg.lstsq(design, target)[0]


def test_fixed_effects_lift_matches_dummy_variable_regression(spark, data):
    expected = {}
    history_pdf = load_history_as_pandas(
        data, *LISTING_COLUMNS, "sale_event", "discount"
    )
    for category, pdf in history_pdf.groupby("product_category"):
        is_event = (pdf.sale_event != "None").to_numpy(float)
        resid = compute_residuals(
            np.hstack(
                [one_hot_encode(pdf, LISTING_COLUMNS), one_hot_encode(pdf, ["month"])]
            ),
            is_event,
        )
        lift = (
            pytest.approx(resid @ pdf.discount / (resid @ resid))
            if resid @ resid > 1e-8
            else None
        )
        expected[category] = (len(pdf), is_event.sum(), lift)
    with settings(spark, SMALL_BATCHES):
        actual = fixed_effects.event_lift_fixed_effects(data.history()).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_lift_is_null_when_event_is_collinear_with_month(spark):
    records = [{"date": "2021-01-05"}] * 3 + [
        {"date": "2021-02-05", "sale_event": "Sale"}
    ] * 7
    df = history(spark, *records, *(row | {"model_name": "P2"} for row in records[1:6]))
    assert listed(fixed_effects.event_lift_fixed_effects(df)) == [
        ("Phone", 15, 10, None)
    ]


def test_price_index_matches_dummy_variable_regression(data):
    expected = {}
    item_columns = (*PRODUCT_COLUMNS, "condition")
    for category, pdf in (
        load_history_as_pandas(data, *item_columns)
        .query("price > 0")
        .groupby("product_category")
    ):
        design = np.hstack(
            [one_hot_encode(pdf, ["month"]), one_hot_encode(pdf, item_columns)]
        )
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        effects = pseudoinverse @ np.log(pdf.price)
        projection = pseudoinverse @ design
        for position, (month, count) in enumerate(pdf.groupby("month").size().items()):
            contrast = np.eye(len(effects))[position] - np.eye(len(effects))[0]
            price_index = pytest.approx(100 * np.exp(contrast @ effects), rel=1e-8)
            is_estimable = np.allclose(projection @ contrast, contrast)
            expected[category, month] = (count, price_index if is_estimable else None)
    actual = fixed_effects.constant_mix_price_index(data.history()).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_price_index_chains_overlapping_items_and_is_null_for_unlinked_months(spark):
    prices = [
        ("A", 1, 10),
        ("A", 2, 5),
        ("B", 2, 80),
        ("B", 3, 40),
        ("C", 4, 7),
        ("C", 5, 7),
    ]
    df = history(
        spark,
        *(
            {
                "model_name": model,
                "date": f"2021-0{month}-01",
                "current_price_usd": price,
            }
            for model, month, price in prices
        ),
    )
    price_indexes = [
        row[-1] for row in rows(fixed_effects.constant_mix_price_index(df))
    ]
    assert price_indexes == [100, pytest.approx(50), pytest.approx(25), None, None]


def test_markdown_onset_matches_exhaustive_breakpoint_search(data):
    sql = """
        SELECT product_category, product_age_month AS age, discount_pct::DOUBLE AS discount
        FROM fact_price_snapshot JOIN dim_product USING (product_key)
        WHERE age >= 0 AND discount IS NOT NULL
    """
    expected = {}
    for category, pdf in (
        run_sql(data.root, sql).to_pandas().groupby("product_category")
    ):
        fits = []
        for breakpoint_age in sorted(set(pdf.age))[3:-3]:
            offset = pdf.age.to_numpy() - breakpoint_age
            design = np.column_stack(
                [np.ones(len(pdf)), offset.clip(max=0), offset.clip(min=0)]
            )
            coefficients, (sse,), *_ = np.linalg.lstsq(design, pdf.discount)
            fits.append((sse, breakpoint_age, *coefficients))
        best = (
            [pytest.approx(value, rel=1e-8) for value in min(fits)[1:]]
            if fits
            else [None] * 4
        )
        expected[category] = (len(pdf), *best)
    actual = erosion.markdown_phase_onset(data.warehouse()).collect()
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize(
    ("discounts", "expected"),
    [
        ([1, 1, 1, 1, 1, 1, 3, 5, 7, 9], (5, 1, 0, 2)),
        ([f"{0.1 + 0.7 * age:.2f}" for age in range(20)], (3, 2.2, 0.7, 0.7)),
        (["33.33"] * 20, (3, 33.33, 0, 0)),
        ([1, 2, 3, 9, 9, 9], (None,) * 4),
    ],
)
def test_markdown_onset_on_noiseless_piecewise_linear_data(spark, discounts, expected):
    facts = [
        {"product_age_month": age, "discount_pct": pct}
        for age, pct in enumerate(discounts)
    ]
    (actual,) = listed(
        erosion.markdown_phase_onset(
            make_star_schema(spark, facts, dim_product=[("C", "M")])
        )
    )
    assert actual[2:] == pytest.approx(expected, abs=1e-9)


def assert_segment_quality(pdf, num_segments):
    points = pdf[list(segments.PROFILE_AGE_RANGES)].to_numpy()
    labels = pdf.segment.to_numpy() - 1
    assert set(labels) == set(range(num_segments))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_segments)]
    )
    assert np.all(np.diff(centroids.sum(axis=1)) >= -1e-9)
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.99
    if len(points) >= 50:
        quartiles = np.array_split(points[np.argsort(points.sum(axis=1))], 4)
        quartile_sse = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
        )
        assert assigned_sq_distances.sum() <= quartile_sse + 1e-6


def test_segments_converge_and_do_not_depend_on_partitioning(spark, large_folder):
    warehouse = DataFolder(spark, large_folder).warehouse()
    baseline_df = segments.product_erosion_segments(warehouse)
    assert_segment_quality(baseline_df.toPandas(), 4)
    with settings(spark, SMALL_BATCHES):
        assert rows(segments.product_erosion_segments(warehouse)) == rows(baseline_df)


@pytest.mark.parametrize(
    "levels",
    [[], [5, 5, 9], [5] * 60 + [6, 7, 20, 40], list(range(54))],
    ids=["no products", "two profiles", "mostly copies", "evenly spread"],
)
def test_no_segment_is_empty(spark, levels):
    facts = [
        {"product_key": key, "product_age_month": age, "discount_pct": level}
        for (key, level), age in product(enumerate(levels, start=1), (0, 7, 13))
    ]
    products = [("Phone", f"P{i}") for i in range(len(levels))]
    result_pdf = segments.product_erosion_segments(
        make_star_schema(spark, facts, dim_product=products)
    ).toPandas()
    assert len(result_pdf) == len(levels)
    if levels:
        assert_segment_quality(result_pdf, min(4, len(set(levels))))


def make_history_with_lifts(spark, lifts_by_model):
    """Build a price history with one matched baseline/event pair for each lift of each model."""
    return history(
        spark,
        *(
            {"model_name": f"M{model}", "date": f"2021-0{month}-01"} | override
            for model, lifts in enumerate(lifts_by_model)
            for month, lift in enumerate(lifts, start=1)
            for override in (
                {"discount_pct": 0},
                {"discount_pct": lift, "sale_event": "Sale"},
            )
        ),
    )


def test_block_counts_follow_multinomial_distribution():
    sizes = np.array([3, 3, 3, 3, 1])
    draws = np.array(
        [
            bootstrap.sample_block_counts(n, 3, 13, 50_000, [7])
            for n in range(len(sizes))
        ]
    )
    assert set(draws.sum(axis=0)) == {13}
    assert draws.mean(axis=1) == pytest.approx(sizes, abs=0.03)
    assert np.cov(draws) == pytest.approx(
        np.diag(sizes) - np.outer(sizes, sizes) / 13, abs=0.05
    )


@pytest.mark.parametrize(
    ("models", "block_size"),
    [(1, 64), (2, 64), (4, 64), (40, 64), (400, 64), (4, 1), (41, 2)],
)
def test_bootstrap_intervals_match_reference_with_more_resamples(
    spark, models, block_size
):
    rng = np.random.default_rng(models)
    lifts_by_model = [
        rng.geometric(0.1, rng.integers(1, 4)).tolist() for _ in range(models)
    ]
    sums, counts = np.array([(sum(lifts), len(lifts)) for lifts in lifts_by_model]).T
    draws = rng.integers(models, size=(50_000, models))
    means = sums[draws].sum(axis=1) / counts[draws].sum(axis=1)
    bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")

    df = make_history_with_lifts(spark, lifts_by_model)
    (row,) = bootstrap.event_lift_confidence(df, block_size=block_size).collect()
    assert (row.model_count, row.lift_pp) == (
        models,
        pytest.approx(sums.sum() / counts.sum()),
    )
    assert bounds[0] - 1e-9 <= row.lower_pp <= bounds[1] + 1e-9
    assert bounds[2] - 1e-9 <= row.upper_pp <= bounds[3] + 1e-9


def test_bootstrap_intervals_do_not_depend_on_partitioning(spark, awkward_folder):
    df = DataFolder(spark, awkward_folder).history()
    expected = rows(bootstrap.event_lift_confidence(df))
    with settings(spark, SMALL_BATCHES):
        assert rows(bootstrap.event_lift_confidence(df.repartition(5))) == expected


def test_promotion_plan_promotes_eroding_categories_and_allocates_budget_by_lift(spark):
    curves = {1: lambda age: 5 + 2 * max(age - 6, 0), 2: lambda age: 5}
    lifts = {(1, 2): 30, (1, 3): 0, (2, 2): 10, (2, 3): -1}
    facts = [
        {
            "product_key": key,
            "sale_event_key": event,
            "product_age_month": age,
            "discount_pct": curves[key](age) + lifts.get((key, event), 0),
        }
        for key, event, age in product(curves, (1, 2, 3), range(13))
    ]
    warehouse = make_star_schema(
        spark,
        [*facts, {"product_key": 3}],
        dim_product=[("Eroding", "A"), ("Steady", "B"), ("Young", "C")],
        dim_platform=["Amazon"],
        dim_sale_event=["None", "Strong", "Weak"],
    )
    plan_df = planning.promotion_plan(warehouse)
    strategy_columns = (
        "product_category",
        "sale_event_name",
        "strategy",
        "promote_from_age_month",
    )
    assert listed(plan_df, *strategy_columns) == [
        ("Eroding", "Strong", planning.PROMOTE, 6),
        ("Steady", "Strong", planning.HOLD, None),
        ("Eroding", "Weak", planning.PROMOTE, 6),
        ("Steady", "Weak", planning.HOLD, None),
        ("Young", None, planning.UNDECIDED, None),
    ]
    shares = [share for (share,) in listed(plan_df, "budget_share_pct")]
    assert sum(shares[:2]) == pytest.approx(100)
    assert shares[2:] == [0, 0, None]
