"""Matching and normalization of labels that differ only in case or surrounding whitespace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.conversions import fold_case
from pricetide.operators.joins import join_dimension
from pricetide.workspace import materialize_as_table

WHITE_SPACE = " \t\r\n\xa0"


def _trim_whitespace(column: Column | str) -> Column:
    return F.btrim(column, F.lit(WHITE_SPACE))


def matches_label(label_col: str, *values: str) -> Column:
    """Check whether a label matches any of `values`, ignoring case and surrounding whitespace."""
    return fold_case(_trim_whitespace(label_col)).isin(*map(str.lower, values))


def canonicalize_labels(df: DataFrame, *label_cols: str) -> DataFrame:
    """Replace each label with its most frequent spelling, breaking ties in lexicographic order."""
    spelling_counts = (
        df.groupBy(*label_cols)
        .count()
        .unpivot("count", list(label_cols), "label", "text")
        .groupBy("label", _trim_whitespace("text").alias("spelling"))
        .agg(F.sum("count").alias("count"))
    )
    variant_window = Window.partitionBy("label", fold_case("spelling")).orderBy(
        F.desc("count"), "spelling"
    )
    canonical_spellings = materialize_as_table(
        spelling_counts.withColumn("main", F.first("spelling").over(variant_window)),
        "mains",
    )
    for label_col in label_cols:
        lookup_df = canonical_spellings.where(F.col("label") == label_col).select(
            F.col("spelling").alias(label_col), "main"
        )
        joined_df = join_dimension(
            df.withColumn(label_col, _trim_whitespace(label_col)),
            lookup_df,
            [label_col],
            "left",
        )
        df = joined_df.drop(label_col).withColumnRenamed("main", label_col)
    return df
