"""Bootstrap confidence intervals for the controlled event lift, clustered by product model."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.analytics.promotions import CAMPAIGN_KEYS, match_event_baselines
from pricetide.frames import alias_columns
from pricetide.operators.joins import join_dimension
from pricetide.operators.ranking import with_row_number
from pricetide.session import pickle_module_by_value
from pricetide.workspace import materialize_as_table

pickle_module_by_value(__name__)

# Lifts have six decimal places. Scaling them to integers makes their sums order-independent.
MILLIONTHS = 1_000_000


def sample_block_counts(
    block_id: int, block_size: int, num_models: int, num_resamples: int, seed: list[int]
) -> np.ndarray:
    """Sample how many of each resample's `num_models` draws fall in a block of consecutive models.

    The block range is bisected down to `block_id`, splitting the draws binomially at each level.
    Each split is seeded by its range, so all blocks reproduce it without coordination and their
    joint counts are exactly multinomial.
    """
    low = 0
    high = -(-num_models // block_size)
    draws = np.full(num_resamples, num_models)
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = (
            (mid - low)
            * block_size
            / (min(high * block_size, num_models) - low * block_size)
        )
        left_draws = np.random.default_rng([*seed, low, high]).binomial(
            draws, left_prob
        )
        low, high, draws = (
            (low, mid, left_draws)
            if block_id < mid
            else (mid, high, draws - left_draws)
        )
    return draws


def _resample_block(
    models: pd.DataFrame, block_size: int, num_resamples: int, seed: int
) -> pd.DataFrame:
    """Compute one block's partial totals for each resample. Resample 0 is the original sample."""
    models, first_row = models.sort_values("position"), models.iloc[0]
    campaign = {name: first_row[name] for name in CAMPAIGN_KEYS}
    block_id = int(first_row["block"])
    seeds = [seed, *(zlib.crc32(label.encode()) for label in campaign.values())]
    draws = sample_block_counts(
        block_id, block_size, int(first_row["models"]), num_resamples, seeds
    )
    rng = np.random.default_rng([*seeds, block_id, block_id + 1])
    weights = rng.multinomial(draws, np.full(len(models), 1 / len(models)))
    weights = np.vstack([np.ones(len(models), int), weights])
    totals = {name: weights @ models[name].to_numpy() for name in ("lift_sum", "cells")}
    return pd.DataFrame(
        {
            **campaign,
            "resample": np.arange(num_resamples + 1),
            "models": len(models),
            **totals,
        }
    )


def event_lift_confidence(
    history: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 0,
    block_size: int = 4096,
) -> DataFrame:
    """Estimate each controlled event lift with a reproducible percentile bootstrap interval.

    Cells within a product model are correlated, so whole models are sampled with replacement.
    Models are processed in blocks of `block_size`, which does not affect the sampling distribution.
    """
    lift_sum = (F.sum("lift") * MILLIONTHS).cast("double")
    model_lifts = materialize_as_table(
        match_event_baselines(history)
        .groupBy(*CAMPAIGN_KEYS, "model_name")
        .agg(lift_sum.alias("lift_sum"), F.count("*").alias("cells"))
        .drop("model_name"),
        "model_lifts",
    )
    numbered_models = with_row_number(model_lifts, model_lifts.columns, "position")
    campaign_ranges = numbered_models.groupBy(*CAMPAIGN_KEYS).agg(
        *alias_columns(first=F.min("position"), models=F.count("*"))
    )
    block_totals = (
        join_dimension(
            numbered_models,
            materialize_as_table(campaign_ranges, "campaigns"),
            CAMPAIGN_KEYS,
        )
        .withColumn("block", F.floor((F.col("position") - F.col("first")) / block_size))
        .groupBy(*CAMPAIGN_KEYS, "block")
        .applyInPandas(
            lambda block: _resample_block(block, block_size, num_resamples, seed),
            "product_category string, sale_event string, resample int, "
            "models long, lift_sum double, cells long",
        )
    )
    mean_lift = F.sum(F.col("lift_sum").cast("decimal(28)")).cast("double") / F.sum(
        "cells"
    )
    resample_lifts = block_totals.groupBy(*CAMPAIGN_KEYS, "resample").agg(
        F.sum("models").alias("models"), (mean_lift / MILLIONTHS).alias("lift")
    )
    is_original = F.col("resample") == 0
    # The collected list is bounded: it holds one value per resample.
    sorted_lifts = F.sort_array(F.collect_list(F.when(~is_original, F.col("lift"))))
    tail_rank = max(1, round(num_resamples * (1 - confidence) / 2))
    return resample_lifts.groupBy(*CAMPAIGN_KEYS).agg(
        F.max("models").alias("model_count"),
        F.max(F.when(is_original, F.col("lift"))).alias("lift_pp"),
        F.element_at(sorted_lifts, tail_rank).alias("lower_pp"),
        F.element_at(sorted_lifts, -tail_rank).alias("upper_pp"),
    )
