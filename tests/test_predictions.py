"""Tests for model accuracy on held-out months and for data leakage from the test set."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.models import forecast, offer_models, queries
from pricetide.models.offer_models import DEFAULT_CUTOFF, OFFER_COLUMNS
from pricetide.sources.data_folder import DataFolder
from tests.support import assert_same_table, history, listed, rows, run_sql

USABLE_ROWS_FILTER = (
    "COLUMNS('date|category|model|platform|condition|event') IS NOT NULL"
)


def split(folder, target_expr):
    """Split usable rows into train (before the cutoff) and test sets, with the target as `y`."""
    sql = f"SELECT *, ({target_expr})::DOUBLE AS y FROM price_history WHERE {USABLE_ROWS_FILTER} AND y IS NOT NULL"
    usable_pdf = run_sql(folder, sql).to_pandas()
    return (
        usable_pdf[usable_pdf.date < DEFAULT_CUTOFF],
        usable_pdf[usable_pdf.date >= DEFAULT_CUTOFF],
    )


def overwrite_from_date(df, start_date, column, value):
    return df.withColumn(
        column, F.when(F.col("date") >= start_date, value).otherwise(F.col(column))
    )


def test_discount_model_outperforms_training_mean_baseline(spark, sample_folder):
    train_pdf, test_pdf = split(sample_folder, "discount_pct")
    source_df = DataFolder(spark, sample_folder).history()
    predictions_df, baseline = offer_models.predict_discounts(source_df)
    scored_pdf = test_pdf.merge(
        predictions_df.toPandas(), on=list(OFFER_COLUMNS), validate="many_to_one"
    )
    assert len(scored_pdf) == len(test_pdf)
    assert np.allclose(
        scored_pdf.groupby(list(OFFER_COLUMNS)).y.transform("mean"),
        scored_pdf.actual_discount_pct,
    )
    model_rmse = math.sqrt(
        ((scored_pdf.y - scored_pdf.predicted_discount_pct) ** 2).mean()
    )
    baseline_rmse = math.sqrt(((scored_pdf.y - train_pdf.y.mean()) ** 2).mean())
    assert model_rmse < 0.5 * baseline_rmse

    metrics = offer_models.evaluate_discount_model(predictions_df, baseline).first()
    assert tuple(metrics) == pytest.approx((model_rmse, baseline_rmse))


def test_stockout_model_outperforms_training_rate_baseline(spark, sample_folder):
    train_pdf, test_pdf = split(sample_folder, "stock_status = 'Out of Stock'")
    predictions_df = queries.stockout_risk(spark, sample_folder)
    scored_pdf = test_pdf.merge(
        predictions_df.toPandas(), on=list(OFFER_COLUMNS), validate="many_to_one"
    )
    assert len(scored_pdf) == len(test_pdf)

    def log_loss(probability):
        return -np.mean(
            scored_pdf.y * np.log(probability)
            + (1 - scored_pdf.y) * np.log(1 - probability)
        )

    probability = scored_pdf.stockout_probability
    positive_count = scored_pdf.y.sum()
    mann_whitney_u = (
        probability.rank()[scored_pdf.y == 1].sum()
        - positive_count * (positive_count + 1) / 2
    )
    auc = mann_whitney_u / positive_count / (len(scored_pdf) - positive_count)
    assert auc > 0.7
    assert log_loss(probability) < log_loss(train_pdf.y.mean())

    metrics = offer_models.evaluate_stockout_model(
        predictions_df, train_pdf.y.mean()
    ).first()
    expected = (auc, 0.5, log_loss(probability), log_loss(train_pdf.y.mean()))
    assert tuple(metrics) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    ("predict", "column", "value"),
    [
        (offer_models.predict_discounts, "discount_pct", 99),
        (offer_models.predict_stockouts, "stock_status", "Out of Stock"),
    ],
)
def test_holdout_targets_do_not_leak_into_predictions(
    spark, awkward_folder, predict, column, value
):
    cutoff = date(2021, 1, 1)
    source_df = DataFolder(spark, awkward_folder).history().dropna(subset=column)
    outcome_columns = ("actual_discount_pct", "actual_variance", "out_of_stock_rows")
    original_result, modified_result = (
        predict(df, cutoff).predictions.drop(*outcome_columns).toArrow()
        for df in (source_df, overwrite_from_date(source_df, cutoff, column, value))
    )
    assert_same_table(original_result, modified_result)


@pytest.mark.parametrize(
    "predict", [offer_models.predict_discounts, offer_models.predict_stockouts]
)
def test_unseen_categories_are_scored_unless_training_set_is_empty(spark, predict):
    unseen_offer = dict.fromkeys(OFFER_COLUMNS, "Unseen") | {"date": "2025-06-01"}
    ((*_, prediction),) = listed(predict(history(spark, {}, unseen_offer)).predictions)
    assert math.isfinite(prediction)
    ((*_, prediction),) = listed(predict(history(spark, unseen_offer)).predictions)
    assert prediction is None


def test_stockout_model_is_robust_to_many_duplicate_rows(spark, sample_folder):
    source_df = DataFolder(spark, sample_folder).history()
    duplicate_index = F.explode(F.sequence(F.lit(1), F.lit(source_df.count() // 2)))
    duplicates_df = (
        history(spark, {"stock_status": "Out of Stock"})
        .withColumn("n", duplicate_index)
        .drop("n")
    )
    result = offer_models.predict_stockouts(source_df.unionByName(duplicates_df))
    metrics = offer_models.evaluate_stockout_model(*result).first()
    assert metrics.model_auc > 0.7
    assert metrics.model_log_loss < metrics.baseline_log_loss


def make_synthetic_offers(spark, feature_name, feature_expr, signal, row_count=60_000):
    """Generate train and test offers whose discount and stockout rate follow `signal` (0 to 1)."""
    row_index = F.explode(F.sequence(F.lit(0), F.lit(row_count - 1)))
    stockout_rand, split_rand = (
        F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(1000)) / 1000 for seed in (1, 2)
    )
    return (
        history(spark, {})
        .withColumn("number", row_index)
        .withColumns(
            {
                feature_name: feature_expr,
                "date": F.date_add(
                    F.lit(DEFAULT_CUTOFF), (split_rand < 0.3).cast("int") - 1
                ),
                "discount_pct": (60 * signal).cast("decimal(10,2)"),
                "stock_status": F.when(
                    stockout_rand < signal, "Out of Stock"
                ).otherwise("In Stock"),
            }
        )
    )


def test_models_learn_high_cardinality_platform_feature(spark):
    platform_id = F.col("number") % 600
    source_df = make_synthetic_offers(
        spark, "platform", platform_id.cast("string"), platform_id / 600
    )
    discount_metrics = offer_models.evaluate_discount_model(
        *offer_models.predict_discounts(source_df)
    ).first()
    assert discount_metrics.model_rmse < 0.2 * discount_metrics.baseline_rmse
    stockout_metrics = offer_models.evaluate_stockout_model(
        *offer_models.predict_stockouts(source_df)
    ).first()
    assert stockout_metrics.model_auc > 0.8
    assert stockout_metrics.model_log_loss < stockout_metrics.baseline_log_loss


def test_models_learn_rare_event_with_strong_signal(spark):
    is_rare = F.col("number") % 1000 == 0
    event = F.when(is_rare, "Flash").otherwise("None")
    signal = F.when(is_rare, 0.95).otherwise(0.001)
    source_df = make_synthetic_offers(spark, "sale_event", event, signal)
    discount_metrics = offer_models.evaluate_discount_model(
        *offer_models.predict_discounts(source_df)
    ).first()
    assert discount_metrics.model_rmse < 0.2 * discount_metrics.baseline_rmse
    stockout_metrics = offer_models.evaluate_stockout_model(
        *offer_models.predict_stockouts(source_df)
    ).first()
    assert stockout_metrics.model_auc > 0.6
    assert stockout_metrics.model_log_loss < stockout_metrics.baseline_log_loss


def test_forecasts_outperform_mean_baseline_without_leakage(spark, large_folder):
    source_df = DataFolder(spark, large_folder).history()
    forecasts_df = forecast.forecast_discounts(source_df)
    forecasts_pdf = forecasts_df.toPandas()
    assert set(forecasts_pdf.groupby("product_category").size()) == {6}
    model_mae = (
        (forecasts_pdf.forecast_discount_pct - forecasts_pdf.actual_discount_pct)
        .abs()
        .mean()
    )
    metrics = forecast.forecast_error(forecasts_df).first()
    assert model_mae == pytest.approx(metrics.model_mae)
    assert model_mae < 0.7 * metrics.baseline_mae

    modified_df = overwrite_from_date(
        source_df, forecasts_pdf.month_start.min(), "discount_pct", 99
    )
    original_result, modified_result = (
        df.drop("actual_discount_pct").toArrow()
        for df in (forecasts_df, forecast.forecast_discounts(modified_df))
    )
    assert_same_table(original_result, modified_result)


def test_forecast_requires_24_training_months_regardless_of_recency(spark):
    monthly_dates = [
        f"{2019 + offset // 12}-{offset % 12 + 1:02}-15" for offset in range(24)
    ]
    source_df = history(
        spark,
        *({"date": day} for day in monthly_dates),
        *(
            {"date": day, "product_category": "Young"}
            for day in [*monthly_dates[1:], "2024-02-01"]
        ),
    )
    forecasts = rows(forecast.forecast_discounts(source_df))
    assert [forecasts[0][1], forecasts[-1][1]] == ["2023-09-01", "2024-02-01"]
    assert [(row[0], *row[2:4]) for row in forecasts] == [
        ("Phone", None, pytest.approx(10))
    ] * 6
