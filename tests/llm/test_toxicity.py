"""Test toxicity classification on held-out texts and threshold calibration.

The toxic terms are made-up words.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df
from pricetide.llm import convnet, toxicity
from pricetide.llm.convnet import NetSettings, train_convnet
from pricetide.llm.sampling import labelled_sample
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    with_extra_columns,
    words,
)
from tests.support import rows

SMALL_NET_SETTINGS = NetSettings(buckets=1 << 17, min_steps=80)


def make_text_with_phrases(rng, *phrases):
    tokens = words(rng, rng.randrange(20, 200))
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens) + 1), phrase)
    return " ".join(tokens)


def generate_labeled_texts(rng, count, endings=("", "s", "ish")):
    labels = np.arange(count) % 4 == 0
    texts = [
        make_text_with_phrases(rng, *[f"Grumbl{rng.choice(endings)}"] * int(is_toxic))
        for is_toxic in labels
    ]
    return texts, labels.astype(int)


@pytest.fixture(scope="module")
def model():
    texts, labels = generate_labeled_texts(random.Random(4), 400)
    return train_convnet(pa.array(texts), labels, SMALL_NET_SETTINGS)


def test_unseen_texts_and_inflections_are_classified(model):
    texts, labels = generate_labeled_texts(
        random.Random(5), 400, endings=("", "ing", "ÉS")
    )
    assert np.mean((model.scores(pa.array(texts)) >= 0.7) == labels) > 0.98


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    rng = random.Random(6)
    labels = np.arange(1200) % 2
    benign_phrases = [["you"], ["snark"], ["snark", "you"], [], []]
    phrases = [
        ["you snark"] if is_toxic else rng.choice(benign_phrases) for is_toxic in labels
    ]
    texts = pa.array(
        [make_text_with_phrases(rng, *doc_phrases) for doc_phrases in phrases]
    )
    net = train_convnet(
        texts[:900], labels[:900], NetSettings(buckets=1 << 17, min_steps=250)
    )
    assert np.mean((net.scores(texts[900:]) >= 0.5) == labels[900:]) > 0.96


def test_score_covers_full_text_and_is_independent_of_batching(model, monkeypatch):
    benign_text = " ".join(["ba de"] * 60_000)
    texts = pa.array([benign_text, f"{benign_text} grumbl", "", "grumbl", "ba"])
    batch_scores = model.scores(texts)
    assert (batch_scores >= 0.7).tolist() == [False, True, False, True, False]
    monkeypatch.setattr(convnet, "_POSITIONS_AT_ONCE", 1001)
    individual_scores = [model.scores(texts[n : n + 1])[0] for n in range(5)]
    assert individual_scores == pytest.approx(batch_scores, abs=1e-5)


def make_labels_df(spark, label_rows):
    return create_literal_df(spark, label_rows, "doc_id long, toxic int")


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts, labels = generate_labeled_texts(random.Random(7), 120)
    corpus = make_edge_case_rows() + list(enumerate(texts))
    train_labels = [
        *enumerate(labels.tolist()),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (900, 0),
        (904, 0),
    ]
    docs_df = with_extra_columns(
        documents(spark, corpus), ["label", "draw", "score", "threshold"]
    )
    docs_df = docs_df.withColumn("lang", F.col("nothing"))
    train_labels = make_labels_df(spark, train_labels)
    net, out_of_fold_df = toxicity.fit_toxicity_model(
        docs_df, train_labels, settings=SMALL_NET_SETTINGS
    )
    scored_df = toxicity.score_toxicity(docs_df, net)
    thresholds = toxicity.calibrate_thresholds(scored_df, train_labels, out_of_fold_df)
    result = toxicity.flag_toxic(scored_df, thresholds).toArrow()
    assert result.num_rows == len(corpus) and extra_columns_preserved(
        result, ["label", "draw"]
    )
    scores = dict(to_row_multiset(result, "text", "score").keys())
    assert 0 <= scores[None] == scores[""] < 0.7
    flags = dict(to_row_multiset(result, "text", "flagged").keys())
    assert [flags[text] for text in texts] == labels.astype(bool).tolist()


def test_empty_input_returns_neutral_model_and_no_rows(spark):
    empty_df = documents(spark, [])
    net, _ = toxicity.fit_toxicity_model(
        empty_df, make_labels_df(spark, []), settings=SMALL_NET_SETTINGS
    )
    assert net.scores(pa.array(["anything", ""])).tolist() == [0.5, 0.5]
    assert not toxicity.score_toxicity(empty_df, net).collect()


def test_calibrates_thresholds_per_language_with_default_fallback(spark):
    examples = [
        ("de", 0.1, 0),
        ("de", 0.3, 1),
        ("en", 0.8, 0),
        ("en", 0.9, 1),
        (None, 0.5, 1),
    ] * 2
    examples += [("fr", 0.1, 0), ("fr", 0.2, 1)]
    score_rows = [(n, lang, score) for n, (lang, score, _) in enumerate(examples)]
    scored_df = create_literal_df(
        spark, score_rows, "doc_id long, lang string, score double"
    )
    labels_df = make_labels_df(spark, enumerate(label for *_, label in examples))
    out_of_fold_df = create_literal_df(
        spark, [(1, 0.2)], "doc_id long, unbiased_score double"
    )
    calibrated_thresholds = toxicity.calibrate_thresholds(
        scored_df, labels_df, out_of_fold_df, min_examples=2
    )
    result = toxicity.flag_toxic(scored_df, calibrated_thresholds).toArrow()
    thresholds = dict(to_row_multiset(result, "lang", "threshold").keys())
    assert thresholds == pytest.approx(
        {"de": 0.15, "en": 0.85, "fr": 0.7, None: 0.7}, abs=0.001
    )
    assert {
        score for score, flag in to_row_multiset(result, "score", "flagged") if flag
    } == {0.3, 0.9}


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, f"{n:010}") for n in range(200)] + [(7, "x" * 1000)]
    )
    labels_df = make_labels_df(spark, [(n, int(n < 10)) for n in range(200)])
    row_limited_sample = rows(
        labelled_sample(docs_df, labels_df, "toxic", 40, 9000), "label"
    )
    assert row_limited_sample == [(0,)] * 20 + [(1,)] * 10
    byte_limited_sample = rows(labelled_sample(docs_df, labels_df, "toxic", 40, 125))
    assert len(byte_limited_sample) == 12
    assert (
        rows(labelled_sample(docs_df.repartition(5), labels_df, "toxic", 40, 125))
        == byte_limited_sample
    )
