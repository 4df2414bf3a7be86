"""Two-way (item and month) fixed-effects regression, fitted per category.

There can be billions of items but only a few hundred months. Demeaning within each item absorbs
the item effects exactly (the Frisch-Waugh-Lovell theorem), leaving normal equations in only the
month dummies and the event flag. These are additive over items, so they are aggregated in one
distributed pass. Only each category's small final system is solved in a single task, and no
iterative solver is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.functions.periods import month_from_index, month_index
from pricetide.functions.predicates import all_not_null
from pricetide.schema import LISTING_COLUMNS, ORDINARY_EVENT, PRODUCT_COLUMNS
from pricetide.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Equation terms are identified by a month index or by these sentinels, which sort before any month.
ROW_COUNT, OUTCOME, FLAG = -3, -2, -1

# The flag is treated as collinear with the item and month effects if its residual variation is
# below this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-10


def _centred_cross_products(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute the contribution of `cells` to a category's normal equations, as sparse entries.

    `cells` must contain every cell of each item it covers. The entry for terms a and b is
    sum(a * b) over all rows, minus sum(a) * sum(b) / rows for each item.
    """
    item_codes = pd.factorize(cells["item"])[0]
    months, month_codes = np.unique(cells["month"], return_inverse=True)
    terms = np.concatenate([[OUTCOME, FLAG], months]).astype("int32")
    outcome_idx = 0
    flag_idx = 1
    month_slice = slice(2, None)

    item_totals = np.zeros((item_codes.max() + 1, len(terms)))
    item_totals[:, outcome_idx] = np.bincount(item_codes, cells["outcome"])
    item_totals[:, flag_idx] = np.bincount(item_codes, cells["flag"])
    item_totals[:, month_slice][item_codes, month_codes] = cells["rows"]
    item_means = item_totals / np.bincount(item_codes, cells["rows"])[:, None]

    # The flag and month dummies are 0/1 indicators, so their sums of squares are their row counts.
    row_counts = item_totals.sum(axis=0)
    cross_products = np.diag(row_counts)
    cross_products[flag_idx, outcome_idx] = cells["flagged_outcome"].sum()
    cross_products[month_slice, outcome_idx] = np.bincount(
        month_codes, cells["outcome"]
    )
    cross_products[month_slice, flag_idx] = cross_products[flag_idx, month_slice] = (
        np.bincount(month_codes, cells["flag"])
    )
    cross_products -= item_means.T @ item_totals

    # Drop the outcome row, since only regressors have a normal equation.
    equations = np.column_stack([row_counts, cross_products])[flag_idx:]
    row_idx, col_idx = np.nonzero(equations)
    return pd.DataFrame(
        {
            "term": terms[flag_idx:][row_idx],
            "other_term": np.insert(terms, 0, ROW_COUNT)[col_idx],
            "value": equations[row_idx, col_idx],
        }
    )


def _compute_normal_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the `_centred_cross_products` for each category in each batch of items."""
    for batch in batches:
        cells = pa.RecordBatch.from_struct_array(batch["cells"].flatten()).to_pandas()
        cells["item"] = batch["cells"].value_parent_indices().to_numpy()
        categories = batch["product_category"].dictionary_encode()
        for code, category_cells in cells.groupby(
            categories.indices.to_numpy()[cells["item"]]
        ):
            entries = _centred_cross_products(category_cells)
            entries.insert(0, "product_category", categories.dictionary[code].as_py())
            yield pa.RecordBatch.from_pandas(entries, preserve_index=False)


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each month with the position of the earliest month connected to it by shared items."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _solve_normal_equations(entries: pd.DataFrame) -> pd.DataFrame:
    """Solve for one category's effects. Month effects control for the flag if it is identified."""
    months = sorted(set(entries["term"]) - {FLAG})
    equations = (
        entries.pivot(index="term", columns="other_term", values="value")
        .reindex(index=[FLAG, *months], columns=[ROW_COUNT, OUTCOME, FLAG, *months])
        .fillna(0.0)
    )
    gram_matrix = equations.loc[months, months].to_numpy()
    targets = equations.loc[months, [OUTCOME, FLAG]].to_numpy()

    # Only differences within a connected component are identified, so fix its earliest month at 0.
    components = _find_connected_components(gram_matrix != 0)
    is_free = components != np.arange(len(months))
    month_coefs = np.zeros_like(targets)
    month_coefs[is_free] = np.linalg.solve(
        gram_matrix[np.ix_(is_free, is_free)], targets[is_free]
    )

    covariation, variation = (
        equations.loc[FLAG, [OUTCOME, FLAG]] - targets[:, 1] @ month_coefs
    )
    is_identified = variation > COLLINEARITY_TOLERANCE * equations.loc[FLAG, ROW_COUNT]
    lift = covariation / variation if is_identified else np.nan
    month_effects = month_coefs[:, 0] - np.nan_to_num(lift) * month_coefs[:, 1]
    return pd.DataFrame(
        {
            "product_category": entries["product_category"].iloc[0],
            "term": equations.index,
            "row_count": equations[ROW_COUNT].to_numpy("int64"),
            "effect": [lift, *np.where(components == 0, month_effects, np.nan)],
        }
    )


def fit_two_way_fixed_effects(
    df: DataFrame, item: Sequence[str], outcome: Column, flag: Column | None = None
) -> DataFrame:
    """Fit outcome = item effect + month effect + lift * flag within each `product_category`.

    `item` lists the item key columns and must include the category. The result has `row_count` and
    `effect` per category and `term`, which is `FLAG` or a month index. Month effects are relative
    to the category's earliest month. Unidentified effects are null.
    """
    flag = F.lit(False) if flag is None else flag
    aggregates = {
        "rows": F.count("*"),
        "flag": F.count_if(flag),
        "outcome": F.sum(outcome),
        "flagged_outcome": F.sum(F.when(flag, outcome).otherwise(0.0)),
    }
    cells = df.groupBy(*item, month_index("date").alias("month")).agg(
        *alias_columns(**aggregates)
    )
    # The collected list is bounded: one cell per month, regardless of the item's row count.
    items = cells.groupBy(*item).agg(
        F.collect_list(F.struct("month", *aggregates)).alias("cells")
    )
    return (
        items.select("product_category", "cells")
        .mapInArrow(
            _compute_normal_equation_terms,
            "product_category string, term int, other_term int, value double",
        )
        .groupBy("product_category", "term", "other_term")
        .agg(F.sum("value").alias("value"))
        .groupBy("product_category")
        .applyInPandas(
            _solve_normal_equations,
            "product_category string, term int, row_count long, effect double",
        )
    )


def event_lift_fixed_effects(history: DataFrame) -> DataFrame:
    """Estimate each category's event lift, controlling for listing and month fixed effects.

    Unlike the controlled lift, this also uses event rows with no non-event day in the same month.
    The lift is null when the event flag is collinear with the fixed effects.
    """
    effects = fit_two_way_fixed_effects(
        history.where(
            all_not_null("date", *LISTING_COLUMNS, "sale_event", "discount_pct")
        ),
        item=LISTING_COLUMNS,
        outcome=F.col("discount_pct").cast("double"),
        flag=F.col("sale_event") != ORDINARY_EVENT,
    )
    is_flag = F.col("term") == FLAG
    return effects.groupBy("product_category").agg(
        F.sum(F.when(~is_flag, F.col("row_count"))).alias("row_count"),
        F.sum(F.when(is_flag, F.col("row_count"))).alias("event_row_count"),
        F.max(F.when(is_flag, F.col("effect"))).alias("adjusted_lift_pp"),
    )


def constant_mix_price_index(history: DataFrame) -> DataFrame:
    """Compute a monthly price index per category, adjusted for changes in product mix.

    This is the time-product-dummy index over models and conditions. It is 100 in the category's
    earliest month, and null for months not connected to that base month through shared items.
    """
    item_keys = (*PRODUCT_COLUMNS, "condition")
    price = F.col("current_price_usd")
    valid_prices = history.where(all_not_null("date", *item_keys) & (price > 0))
    return (
        fit_two_way_fixed_effects(valid_prices, item_keys, outcome=F.log(price))
        .where(F.col("term") != FLAG)
        .select(
            "product_category",
            month_from_index(F.col("term")).alias("month_start"),
            "row_count",
            (100 * F.exp("effect")).alias("price_index"),
        )
    )
