"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df
from pricetide.llm.components import EDGES_SCHEMA, connected_components
from pricetide.llm.jaccard.frequencies import FrequencyExchange
from pricetide.llm.jaccard.index import index_texts
from pricetide.llm.jaccard.join import JaccardJoin
from pricetide.llm.jaccard.settings import JoinSettings
from pricetide.llm.jaccard.signatures import SharedTokens, signatures
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    with_extra_columns,
    words,
)
from tests.support import listed, rows

# Small enough that a small corpus exercises pairs, triples and multi-slice groups.
SMALL_SLICE_SETTINGS = JoinSettings(class_floors=(4, 16), slice_texts=6)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def meets_jaccard_threshold(left, right, min_percent=80):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def find_connected_components(node_count, edges):
    components = [{node} for node in range(node_count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def build_corpus():
    """Build near-duplicate clusters and chains, templated texts, and pairs at the threshold."""
    rng = random.Random(8)
    texts = ["A b", "a\tB", "a b c", "b a", "É", "é", "a a a a a a", "a " * 5]
    for word_count, variant_count, is_chain in [
        (120, 45, False),
        (150, 30, True),
        (60, 12, False),
        (30, 8, True),
    ]:
        base = words(rng, word_count)
        for _ in range(variant_count):
            variant = base[rng.randrange(2) :]
            for _ in range(rng.randrange(4)):
                variant[rng.randrange(0, len(variant), 7)] = rng.choice("uvw")
            texts.append(" ".join(variant))
            base = variant if is_chain else base
    template = words(rng, 80)
    numbers = [*map(str, range(104))]
    texts += [" ".join(template + words(rng, rng.randrange(6, 16))) for _ in range(25)]
    texts += [" ".join(numbers), " ".join(numbers[:84]), " ".join(numbers[21:])]
    return [
        *zip(rng.sample(range(-100, 800), 300), texts + texts[8:9] * 70),
        *make_edge_case_rows(),
    ]


CORPUS = build_corpus()
SHINGLE_SETS = [shingles(text) for _, text in CORPUS]
EXPECTED_EDGES = [
    (a, b)
    for a, b in combinations(range(len(SHINGLE_SETS)), 2)
    if meets_jaccard_threshold(SHINGLE_SETS[a], SHINGLE_SETS[b])
]
EXPECTED_COMPONENTS = find_connected_components(len(CORPUS), EXPECTED_EDGES)
EXTRA_COLUMNS = ["row_key", "digest", "root", "size", "salt", "component_id"]


def smallest_id(group):
    return min({CORPUS[row_index][0] for row_index in group} - {None}, default=None)


@pytest.fixture(scope="module")
def joined(spark):
    return JaccardJoin(
        with_extra_columns(documents(spark, CORPUS), EXTRA_COLUMNS),
        SMALL_SLICE_SETTINGS,
    )


def test_components_match_brute_force(joined):
    expected = [
        (doc_id, len(shingle_set), smallest_id(component), len(component))
        for (doc_id, _), shingle_set, component in zip(
            CORPUS, SHINGLE_SETS, EXPECTED_COMPONENTS
        )
    ]
    assert Counter(listed(joined.components())) == Counter(expected)


def test_each_edge_between_distinct_texts_appears_once(joined):
    text_by_doc_id = dict(CORPUS[: -len(make_edge_case_rows())])
    texts = {
        text_id: text_by_doc_id.get(doc_id)
        for doc_id, text_id, _ in listed(joined.members())
    }
    actual = [
        (frozenset([texts[a], texts[b]]), *sizes)
        for a, b, *sizes in listed(joined.links())
    ]
    expected = {
        (
            pair,
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b]),
            len(SHINGLE_SETS[a] | SHINGLE_SETS[b]),
        )
        for a, b in EXPECTED_EDGES
        if len(pair := frozenset([CORPUS[a][1], CORPUS[b][1]])) == 2
    }
    assert Counter(actual) == Counter(expected)
    assert (80, 100) in {tuple(sizes) for _, *sizes in actual}


def test_keeps_one_representative_per_component(joined):
    result = joined.representatives().toArrow()
    assert to_row_multiset(result, "doc_id") == Counter(
        zip(map(smallest_id, set(map(frozenset, EXPECTED_COMPONENTS))))
    )
    assert to_row_multiset(result, "doc_id", "text").keys() <= set(CORPUS)
    assert result.column_names == joined.documents.columns and extra_columns_preserved(
        result, EXTRA_COLUMNS
    )


def test_large_near_duplicate_cluster_forms_one_component(spark):
    base = " ".join(words(random.Random(9), 100))
    near_duplicates = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(f"{base} "), "id").alias("text")
    )
    components = JaccardJoin(near_duplicates).components().toArrow()
    assert to_row_multiset(components, "component_id", "component_size") == {
        (0, 3000): 3000
    }


@pytest.mark.parametrize(
    "corpus", [CORPUS, [(1, "no repeats")]], ids=["repeats", "none"]
)
def test_direct_and_relayed_exchanges_build_same_index(spark, corpus):
    df = documents(spark, corpus)
    text_bytes = 23 * SMALL_SLICE_SETTINGS.block_bytes
    direct_index, relayed_index = (
        index_texts(df, text_bytes, settings).toArrow().sort_by("text_id")
        for settings in (
            SMALL_SLICE_SETTINGS,
            replace(SMALL_SLICE_SETTINGS, direct_blocks=1),
        )
    )
    assert relayed_index.num_rows and relayed_index.equals(direct_index)


def test_frequency_exchange_row_count_is_bounded_with_millions_of_blocks():
    shingle_hashes = np.random.default_rng(0).integers(
        1 << 64, size=700_000, dtype=np.uint64
    )
    exchange = FrequencyExchange(24_000_000, JoinSettings().direct_blocks)
    assert exchange.count(0, shingle_hashes).num_rows <= 5000


def test_empty_input_returns_no_rows(spark):
    assert not JaccardJoin(documents(spark, [])).components().collect()


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_similar_sets_share_signature_regardless_of_token_frequencies(percent):
    rng = np.random.default_rng(percent)
    settings = JoinSettings(min_percent=percent, class_floors=(4, 16))
    for size in [*range(1, 40), 70, 130]:
        tokens = rng.integers(1 << 64, size=size, dtype=np.uint64).tolist()
        levels = dict(zip(tokens, rng.integers(rng.integers(1, 5), 6, size).tolist()))
        sampling_rates = rng.uniform(0.4, 1.2, 12)
        token_sets = [
            {token for token in tokens if rng.random() < rate}
            for rate in sampling_rates
        ]
        entries = sorted(
            (n, levels[token], token)
            for n, token_set in enumerate(token_sets)
            for token in token_set
        )
        shared_tokens = SharedTokens(
            *map(np.array, zip(*entries), (np.int64, np.uint8, np.uint64))
        )
        overlap_bounds = [{} for _ in token_sets]
        for set_index, key, max_overlap in zip(
            *signatures(shared_tokens, np.array([*map(len, token_sets)]), settings)
        ):
            overlap_bounds[set_index][key] = max_overlap
        for (left, left_bounds), (right, right_bounds) in combinations(
            zip(token_sets, overlap_bounds), 2
        ):
            if meets_jaccard_threshold(left, right, percent):
                assert any(
                    min(left_bounds[key], right_bounds[key]) >= len(left & right)
                    for key in left_bounds.keys() & right_bounds.keys()
                )


def test_connected_components_handles_path_and_star_graphs_with_small_tasks(spark):
    path = random.Random(10).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (500, 500),
    ]
    roots = connected_components(
        create_literal_df(spark, edges * 2, EDGES_SCHEMA), edges_per_task=100
    )
    assert rows(roots) == [
        (n, 0 if n < 100 else 100) for n in range(1, 300) if n != 100
    ]
