"""Size-limited sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.frames import union_all
from pricetide.llm.columns import text_column
from pricetide.workspace import materialize_as_table


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping documents with conflicting labels."""
    label = F.col(label_column).cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample full texts with their `label`, up to `max_rows` (half per class) and `max_bytes`.

    Sampling is hash-based, so it is independent of partitioning. Sort by `draw` for a deterministic
    order. Rows are deduplicated, and texts larger than a tenth of `max_bytes` are excluded.
    """
    valid_labels = get_valid_labels(labels, label_column)
    sampled_labels = union_all(
        valid_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sample = materialize_as_table(
        documents.select("doc_id", text_column().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(
            {"draw": F.xxhash64("doc_id", "text"), "bytes": F.octet_length("text")}
        )
        .where(F.col("bytes") <= max_bytes // 10)
        .distinct(),
        "labelled_sample",
    )
    sizes = sample.select("draw", "bytes").orderBy("draw").limit(max_rows).toArrow()
    hashes = sizes["draw"].to_numpy()[np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes]
    within_budget = F.col("draw") <= int(hashes[-1]) if len(hashes) else F.lit(False)
    return sample.where(within_budget).select("doc_id", "draw", "text", "label")
