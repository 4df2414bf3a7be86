"""Predict an offer's discount and stock-out risk from categorical features and product age.

Models are trained on rows before a cutoff date and score the remaining rows, so the reported
metrics are out-of-sample.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.periods import month_start, months_elapsed
from pricetide.functions.predicates import all_not_null
from pricetide.models.regression import Term, fit_linear, fit_logistic
from pricetide.schema import (
    LISTING_COLUMNS,
    ORDINARY_EVENT,
    OUT_OF_STOCK,
    PRODUCT_COLUMNS,
)
from pricetide.workspace import materialize, materialize_as_table

DEFAULT_CUTOFF = date(2025, 1, 1)

OFFER_COLUMNS = ("date", *LISTING_COLUMNS, "sale_event")
FACTORS = ("product_category", "platform", "condition", "sale_event")
CELL_COLUMNS = (*FACTORS, "age")

# Linear spline knots, in months of age, for the shared curve and the per-category curves.
COMMON_KNOTS = (0, 1, 3, 6, 12, 18, 24, 36, 48)
CATEGORY_KNOTS = (0, 12, 24)

# Feature scale of the per-cell term. This term absorbs cells with very high row counts, so heavily
# duplicated rows do not bias the shared effects. The scale is small so that the model prefers the
# factor effects, which generalize to unseen cells.
DISCOUNT_CELL_SCALE = 0.1
STOCKOUT_CELL_SCALE = 0.4

# Number of equal-width probability bins used to approximate the ROC curve.
ROC_STEPS = 10_000
# Probabilities are kept this far from 0 and 1, where the log loss is infinite.
PROBABILITY_EPSILON = 1e-9


class ScoredOffers(NamedTuple):
    """Predictions for the holdout offers, with the training mean as a baseline."""

    predictions: DataFrame
    baseline: float | None


def _aggregate_offers(
    history: DataFrame, source_column: str, outcome: Column, cutoff: date
) -> DataFrame:
    """Aggregate outcome totals per offer, adding product age and the `is_later` holdout flag.

    Training does not need daily granularity, so training rows are rolled up by month. This bounds
    each product's window partition by the number of periods, and the source is scanned only once.
    """
    is_holdout = F.col("date") >= F.lit(cutoff)
    period = F.when(is_holdout, F.col("date")).otherwise(month_start("date"))
    first_seen = F.min("date").over(
        Window.partitionBy("model_name", "product_category")
    )
    return materialize_as_table(
        history.where(all_not_null(*OFFER_COLUMNS, source_column))
        .withColumns({"is_later": is_holdout, "date": period})
        .groupBy("is_later", *OFFER_COLUMNS)
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                total=F.sum(outcome),
                squares=F.sum(outcome * outcome),
            )
        )
        .withColumn("age", months_elapsed(first_seen, "date")),
        "offers",
    )


def _age_hinge(knot: int) -> Column:
    return F.greatest(F.col("age") - knot, F.lit(0)) / 12


def _common_terms(cell_scale: float) -> list[Term]:
    main_effects = [Term([factor], F.lit(1.0)) for factor in FACTORS]
    age_spline = [Term([], _age_hinge(knot)) for knot in COMMON_KNOTS]
    return [*main_effects, *age_spline, Term(CELL_COLUMNS, F.lit(cell_scale))]


def _aggregate_training_cells(offers: DataFrame) -> DataFrame:
    row_count = F.sum("row_count")
    aggregates = alias_columns(rows=row_count, outcome=F.sum("total") / row_count)
    return materialize(
        offers.where(~F.col("is_later")).groupBy(*CELL_COLUMNS).agg(*aggregates)
    )


def _mean_outcome(cells: DataFrame) -> float | None:
    return cells.agg(F.sum(F.col("rows") * F.col("outcome")) / F.sum("rows")).first()[0]


def predict_discounts(
    history: DataFrame, cutoff: date = DEFAULT_CUTOFF, prior_rows: float = 3.0
) -> ScoredOffers:
    """Return the predicted and actual discount for each offer on or after `cutoff`.

    A linear model fits an age curve and event effect per category. Predictions then add each
    product's mean training residual, shrunk toward zero by `prior_rows` pseudo-observations.
    """
    event_flag = (F.col("sale_event") != ORDINARY_EVENT).cast("double")
    terms = [
        *_common_terms(DISCOUNT_CELL_SCALE),
        *(Term(["product_category"], _age_hinge(knot)) for knot in CATEGORY_KNOTS),
        Term(["product_category"], event_flag),
        Term(["platform", "sale_event"], event_flag),
    ]
    offers = _aggregate_offers(
        history, "discount_pct", F.col("discount_pct").cast("double"), cutoff
    )
    cells = _aggregate_training_cells(offers)
    offers = fit_linear(cells, CELL_COLUMNS, terms).predict(offers, "expected")
    row_count = F.col("row_count")
    expected = F.col("expected")
    is_holdout = F.col("is_later")
    actual = F.col("total") / row_count
    shrunk_residual = F.sum(row_count * (actual - expected)) / (
        F.sum(row_count) + prior_rows
    )
    product_effects = (
        offers.where(~is_holdout)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(*alias_columns(product_effect=shrunk_residual))
    )
    holdout_offers = offers.where(is_holdout).join(
        product_effects, list(PRODUCT_COLUMNS), "left"
    )
    predictions = holdout_offers.select(
        *OFFER_COLUMNS,
        "row_count",
        actual.alias("actual_discount_pct"),
        F.abs(F.col("squares") / row_count - actual**2).alias("actual_variance"),
        (expected + F.coalesce("product_effect", F.lit(0.0))).alias(
            "predicted_discount_pct"
        ),
    )
    return ScoredOffers(predictions, _mean_outcome(cells))


def evaluate_discount_model(
    predictions: DataFrame, baseline: float | None
) -> DataFrame:
    """Compute the RMSE of the model and the training-mean baseline over the scored rows."""

    def rmse(predicted: Column) -> Column:
        mse = (predicted - F.col("actual_discount_pct")) ** 2 + F.col("actual_variance")
        return F.sqrt(F.sum(F.col("row_count") * mse) / F.sum("row_count"))

    return predictions.agg(
        rmse(F.col("predicted_discount_pct")).alias("model_rmse"),
        rmse(F.lit(baseline)).alias("baseline_rmse"),
    )


def predict_stockouts(
    history: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> ScoredOffers:
    """Predict stock-out probabilities for offers on or after `cutoff` using logistic regression."""
    is_stockout = (F.col("stock_status") == OUT_OF_STOCK).cast("int")
    offers = _aggregate_offers(history, "stock_status", is_stockout, cutoff)
    cells = _aggregate_training_cells(offers)
    model = fit_logistic(cells, CELL_COLUMNS, _common_terms(STOCKOUT_CELL_SCALE))
    predictions = model.predict(
        offers.where("is_later"), "stockout_probability"
    ).select(
        *OFFER_COLUMNS,
        "row_count",
        F.col("total").alias("out_of_stock_rows"),
        "stockout_probability",
    )
    return ScoredOffers(predictions, _mean_outcome(cells))


def evaluate_stockout_model(
    predictions: DataFrame, baseline: float | None
) -> DataFrame:
    """Compute row-weighted ROC AUC and log loss for the model and the training-rate baseline."""
    probability = F.col("stockout_probability")
    positives = F.col("out_of_stock_rows")
    negatives = F.col("row_count") - positives

    def total_log_loss(predicted: Column) -> Column:
        smoothed = PROBABILITY_EPSILON + predicted * (1 - 2 * PROBABILITY_EPSILON)
        return -F.sum(positives * F.log(smoothed) + negatives * F.log(1 - smoothed))

    bins = (
        predictions.where(probability.isNotNull())
        .groupBy(F.floor(probability * ROC_STEPS).alias("step"))
        .agg(
            *alias_columns(
                out=F.sum(positives).cast("double"),
                available=F.sum(negatives).cast("double"),
                model_loss=total_log_loss(probability),
                baseline_loss=total_log_loss(F.lit(baseline)),
            )
        )
    )
    negatives_below = (
        F.sum("available").over(Window.orderBy("step")) - F.col("available") / 2
    )
    row_count = F.sum("out") + F.sum("available")
    return bins.withColumn("wins", F.col("out") * negatives_below).agg(
        F.try_divide(F.sum("wins"), F.sum("out") * F.sum("available")).alias(
            "model_auc"
        ),
        F.lit(0.5).alias("baseline_auc"),
        (F.sum("model_loss") / row_count).alias("model_log_loss"),
        (F.sum("baseline_loss") / row_count).alias("baseline_log_loss"),
    )
