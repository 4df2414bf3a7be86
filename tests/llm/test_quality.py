"""Test document statistics against a Python reference and boosted trees on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.frames import create_literal_df
from pricetide.llm import quality
from pricetide.llm.boosting import fit_forest
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)
from tests.support import listed, physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", "!! "),
]
FRAGMENTS = ["a ", "a ", "A ", "é#", "\n", "\n", "\r", "\xa0"]


def brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_statistics_match_brute_force(texts):
    counts = quality.document_counts(pa.array(texts, pa.string()))
    actual = zip(*(counts[name].tolist() for name in quality.REPORTED_COUNTS))
    assert list(actual) == list(map(brute_force, texts))


@pytest.fixture(scope="module")
def bumpy():
    """Return a forest fitted with monotonic constraints, plus held-out features and labels.

    The true log-odds increase with feature 0 except for a dip near zero, decrease with
    feature 1, and peak at the midpoint of feature 2.
    """
    rng = np.random.default_rng(11)
    features = rng.uniform(-1, 1, (4000, 3))
    increasing, decreasing, unconstrained = features.T
    log_odds = (
        6 * increasing
        - 4 * (abs(increasing) < 0.1)
        - 6 * decreasing
        + 3
        - 8 * abs(unconstrained)
    )
    labels = (rng.logistic(size=4000) < log_odds).astype(int)
    return (
        fit_forest(features[:3000], labels[:3000], [1, -1, 0]),
        features[3000:],
        labels[3000:],
    )


def test_trees_predict_held_out_rows(bumpy):
    forest, features, labels = bumpy
    assert np.mean((forest.probability(features) >= 0.5) == labels) > 0.85


@pytest.mark.parametrize(
    ("feature", "signs"), [(0, {0, 1}), (1, {-1, 0}), (2, {-1, 0, 1})]
)
def test_monotonic_constraints_hold_on_non_monotonic_data(bumpy, feature, signs):
    forest, features, _ = bumpy
    grid = np.repeat(features[:100], 101, axis=0)
    grid[:, feature] = np.tile(np.linspace(-1.5, 1.5, 101), 100)
    deltas = np.diff(forest.log_odds(grid).reshape(100, 101))
    assert set(np.sign(deltas.round(12)).flat) == signs


def test_vectorised_scoring_matches_tree_traversal(bumpy):
    forest, features, _ = bumpy

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            goes_left = row[forest.feature[node]] <= forest.threshold[node]
            node = (forest.left if goes_left else forest.right)[node]
        return forest.value[node]

    expected = [
        forest.prior + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features[:30]
    ]
    assert forest.log_odds(features[:30]) == pytest.approx(expected)


def make_labels_df(spark, label_rows):
    return create_literal_df(spark, label_rows, "doc_id long, quality int")


def test_drops_unlabelled_low_quality_documents_and_handles_edge_cases(spark):
    rng = random.Random(12)
    texts = [generate_prose(rng, rng.randrange(60, 300)) for _ in range(300)]
    corpus = [
        (n, rng.choice(TEXT_CORRUPTIONS)(text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (900, 0),
        (2, 1),
    ]
    docs_df = with_extra_columns(
        documents(spark, corpus + make_edge_case_rows()), ["label", "features", "Kept"]
    )
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, label_rows))

    result = quality.assess_quality(docs_df, model).toArrow()
    expected = [
        (doc_id, *brute_force(text or ""))
        for doc_id, text in corpus + make_edge_case_rows()
    ]
    assert to_row_multiset(result, "doc_id", *quality.REPORTED_COUNTS) == Counter(
        expected
    )
    assert extra_columns_preserved(result, ["label", "features"])
    filtered_df = quality.drop_low_quality(docs_df, model)
    expected_ids = [n for n in range(300) if n % 4] + [None, 904, 904, 904, 905]
    assert Counter(listed(filtered_df, "doc_id")) == Counter(zip(expected_ids))
    assert filtered_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        filtered_df
    )


def test_only_base_rules_apply_without_labels(spark):
    def make_numeric_text(word_count):
        return " ".join(map(str, range(word_count)))

    texts = [
        make_numeric_text(49),
        make_numeric_text(50),
        "a " * 25 + make_numeric_text(25),
        "a " * 26 + make_numeric_text(25),
    ]
    model = quality.fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assessed_df = quality.assess_quality(documents(spark, enumerate(texts)), model)
    expected_failures = [True, False, False, True]
    assert listed(assessed_df, "base_failed", "kept") == [
        (failed, not failed) for failed in expected_failures
    ]
    assert not quality.assess_quality(documents(spark, []), model).collect()
