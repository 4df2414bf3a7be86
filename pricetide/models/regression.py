"""Linear and logistic models in which every label has a coefficient, fitted with MLlib.

The input is cells, not rows: a cell has the number of `rows` that agree in every term, and their
mean `outcome`. It weighs as much as its rows, so the fit is the one on the rows. Features are
sparse, and labels stay in DataFrames; only the vector of coefficients is held in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.frames import alias_columns
from pricetide.operators.joins import join_dimension
from pricetide.operators.ranking import with_row_number
from pricetide.workspace import materialize, materialize_as_table

# A ridge penalty on the summed loss. It shrinks rare labels, and fades as the evidence grows.
RIDGE_PENALTY = 1.0
SOLVER_TOLERANCE = 1e-5

FEATURE_KEY = ["term", "labels"]


class Term(NamedTuple):
    """One coefficient for each combination of the `columns`, multiplied by `scale`."""

    columns: Sequence[str]
    scale: Column


def _explode_terms(cells: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Each cell once for every term that applies to it, with the term's `labels` and `value`."""

    def entry(number: int, term: Term) -> Column:
        labels = F.array(*(F.col(own).cast("string") for own in term.columns)).cast(
            "array<string>"
        )
        return F.struct(
            *alias_columns(
                term=F.lit(number), labels=labels, value=term.scale.cast("double")
            )
        )

    entries = F.array(*(entry(number, term) for number, term in enumerate(terms)))
    return cells.select("*", F.inline(entries)).where(F.col("value") != 0)


def _sparse_vector(entries: Column, size: int) -> Column:
    """MLlib's vector from sorted `index` and `value` structs. No cast gives one, but JSON does."""
    fields = alias_columns(
        type=F.lit(0),
        size=F.lit(size),
        indices=entries["index"],
        values=entries["value"],
    )
    text = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(text, StructType().add("vector", VectorUDT()))["vector"]


@dataclass(frozen=True)
class CategoricalModel:
    """A fitted model over the cell columns `by`. It has no `coefficients` if it saw no cells."""

    by: Sequence[str]
    terms: Sequence[Term]
    is_logistic: bool
    intercept: float = 0.0
    coefficients: DataFrame | None = None

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the expected outcome to rows. A label that training never saw adds nothing to it."""
        if self.coefficients is None:
            return rows.withColumn(name, F.lit(None).cast("double"))
        entries = _explode_terms(rows.select(*self.by).distinct(), self.terms)
        linear = self.intercept + F.sum(
            F.col("value") * F.coalesce("coefficient", F.lit(0.0))
        )
        expected = 1 / (1 + F.exp(-linear)) if self.is_logistic else linear
        matched = join_dimension(entries, self.coefficients, FEATURE_KEY, "left")
        per_cell = matched.groupBy(*self.by).agg(expected.alias(name))
        return join_dimension(rows, materialize_as_table(per_cell, "expected"), self.by)


def _fit(
    cells: DataFrame, by: Sequence[str], terms: Sequence[Term], logistic: bool
) -> CategoricalModel:
    (all_rows,) = cells.agg(F.sum("rows")).first()
    if all_rows is None:
        return CategoricalModel(by, terms, logistic)
    entries = _explode_terms(cells, terms)
    numbered = with_row_number(
        entries.select(*FEATURE_KEY).distinct(), FEATURE_KEY, "index"
    )
    features = materialize_as_table(
        numbered.withColumn("index", F.col("index") - 1), "features"
    )
    own_entries = F.sort_array(F.collect_list(F.struct("index", "value")))
    examples = (
        join_dimension(entries, features, FEATURE_KEY)
        .groupBy(*by, "rows", "outcome")
        .agg(_sparse_vector(own_entries, features.count()).alias("features"))
        .sortWithinPartitions(*by)
    )

    rows, outcome = F.col("rows"), F.col("outcome")
    sides = [(outcome, rows)]
    solver = LinearRegression(solver="l-bfgs")
    if logistic:
        sides = [(F.lit(1.0), rows * outcome), (F.lit(0.0), rows * (1 - outcome))]
        solver = LogisticRegression()
    weighted = F.array(
        *(
            F.struct(*alias_columns(label=label, weight=weight))
            for label, weight in sides
        )
    )
    fitted = solver.setParams(
        weightCol="weight",
        regParam=RIDGE_PENALTY / all_rows,
        standardization=False,
        tol=SOLVER_TOLERANCE,
    ).fit(
        materialize(examples)
        .select("features", F.inline(weighted))
        .where(F.col("weight") > 0)
    )

    values = fitted.coefficients.toArray()
    by_index = pa.table({"index": np.arange(len(values)), "coefficient": values})
    coefficients = features.join(cells.sparkSession.createDataFrame(by_index), "index")
    stored = materialize_as_table(coefficients.drop("index"), "coefficients")
    return CategoricalModel(by, terms, logistic, fitted.intercept, stored)


def fit_linear(
    cells: DataFrame, by: Sequence[str], terms: Sequence[Term]
) -> CategoricalModel:
    """A linear model of the outcome."""
    return _fit(cells, by, terms, logistic=False)


def fit_logistic(
    cells: DataFrame, by: Sequence[str], terms: Sequence[Term]
) -> CategoricalModel:
    """A logistic model of the chance of the outcome 1."""
    return _fit(cells, by, terms, logistic=True)
