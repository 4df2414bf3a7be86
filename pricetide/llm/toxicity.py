"""Score documents for toxicity and flag them using thresholds calibrated per language."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.llm.columns import map_texts, iter_text_slices, text_column
from pricetide.llm.convnet import ConvNet, NetSettings, train_convnet
from pricetide.llm.sampling import labelled_sample, get_valid_labels
from pricetide.operators.joins import join_dimension
from pricetide.workspace import materialize_as_table

DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 1000


class ToxicityFit(NamedTuple):
    """A trained model and an out-of-fold `unbiased_score` for each `doc_id` in its training sample.

    A model is overconfident on its training data, so thresholds calibrated on in-sample scores
    would be too high. Out-of-fold scores come from models trained on the sample's other folds.
    """

    net: ConvNet
    out_of_fold: DataFrame


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    n_folds: int = 2,
    settings: NetSettings = NetSettings(),
) -> ToxicityFit:
    """Train a classifier for `labels.toxic` on up to `max_rows` documents and `max_bytes` of text.

    Null and conflicting labels are ignored, and texts are deduplicated. If there are no labels,
    every score is 0.5.
    """
    sample = labelled_sample(documents, labels, "toxic", max_rows, max_bytes).toArrow()
    sample = sample.sort_by("draw")
    encoded = sample["text"].combine_chunks().dictionary_encode()
    texts = encoded.dictionary
    text_indices = encoded.indices.to_numpy()
    targets = np.zeros(len(texts), int)
    oof_scores = np.zeros(len(texts))
    np.maximum.at(targets, text_indices, sample["label"].to_numpy())
    for fold in range(n_folds):
        in_fold = np.arange(len(texts)) % n_folds == fold
        model, held_out = train_convnet(
            texts.filter(~in_fold), targets[~in_fold], settings
        ), texts.filter(in_fold)
        oof_scores[in_fold] = np.concatenate(
            [model.scores(held_out[rows]) for rows in iter_text_slices(held_out)]
        )
    scores = pa.table(
        {"doc_id": sample["doc_id"], "unbiased_score": oof_scores[text_indices]}
    )
    return ToxicityFit(
        train_convnet(texts, targets, settings),
        documents.sparkSession.createDataFrame(scores),
    )


def score_toxicity(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed solely from each row's full `text`.

    Null text is scored as empty. Duplicate rows are preserved, and an existing `score` column is
    overwritten. The model is broadcast; its size is determined by its settings (32 MiB by default).
    """
    broadcast_layers = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(ConvNet(*broadcast_layers.value).scores(texts))

    return documents.withColumn(
        "score", map_texts(score_batch, "double", text_column())
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, out_of_fold: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the `threshold` that maximizes F1 over all labelled rows of each `lang`.

    Thresholds lie midway between adjacent scores, and ties go to the highest threshold.
    Null languages and those with fewer than `min_examples` of either class are omitted. Rows in
    the training sample use their `out_of_fold` scores.
    """
    oof_scores = out_of_fold.groupBy("doc_id").agg(
        F.max("unbiased_score").alias("unbiased_score")
    )
    score_bin = F.floor(F.coalesce("unbiased_score", "score") * THRESHOLD_STEPS)
    n_toxic = F.col("toxic")
    histogram = (
        scored.select("doc_id", "lang", "score")
        .join(F.broadcast(oof_scores), "doc_id", "left")
        .select("doc_id", "lang", score_bin.alias("step"))
        .dropna()
        .join(get_valid_labels(labels, "toxic"), "doc_id")
        .groupBy("lang", "step")
        .agg(*alias_columns(toxic=F.sum("label"), rows=F.count("*")))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    total_toxic = F.sum(n_toxic).over(lang_window)
    total_rows = F.sum("rows").over(lang_window)
    next_lower_bin = F.lead("step", default=-1).over(desc_window)
    candidate_columns = alias_columns(
        f1=2
        * F.sum(n_toxic).over(desc_window)
        / (F.sum("rows").over(desc_window) + total_toxic),
        threshold=(F.col("step") + next_lower_bin + 1) / (2 * THRESHOLD_STEPS),
        examples=F.least(total_toxic, total_rows - total_toxic),
    )
    return (
        histogram.select("lang", *candidate_columns)
        .where(F.col("examples") >= min_examples)
        .groupBy("lang")
        .agg(F.max(F.struct("f1", "threshold"))["threshold"].alias("threshold"))
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language `threshold` (or `default`) and set `flagged` where `score` meets it."""
    threshold_lookup = materialize_as_table(thresholds, "toxicity_thresholds")
    return (
        join_dimension(scored.drop("threshold"), threshold_lookup, ["lang"], "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(default)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
