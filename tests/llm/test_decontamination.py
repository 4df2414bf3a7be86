"""Tests for benchmark overlap detection against a brute-force n-gram comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import decontamination
from pricetide.llm.bloom import BloomSize
from pricetide.llm.decontamination import (
    OverlapSettings,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    with_extra_columns,
    words,
)
from tests.support import rows


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(corpus, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(item_id)
    for doc_id, text in corpus:
        tokens, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - width + 1):
                if (ngram := tuple(tokens[start : start + width])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(hit_positions), tuple(
            sorted(str(matched_id) for matched_id in matched_ids - {None})
        )


SETTINGS = {
    "one shard": OverlapSettings(),
    "several shards": OverlapSettings(shard_bytes=500),
    "overfull screen": OverlapSettings(shard_bytes=500, screen=BloomSize(max_bytes=64)),
}


@pytest.mark.parametrize("settings", SETTINGS.values(), ids=SETTINGS)
def test_overlap_matches_brute_force_regardless_of_sharding(spark, settings):
    rng = random.Random(2)
    passages = [words(rng, count) for count in (30, 10, 9, 3, 25, 12)]
    items = [(i * 5, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        (100, items[0][1]),
        items[1],
        (5, "école"),
        (None, "lone item"),
        (7, None),
        (8, "?!"),
    ]
    corpus = make_edge_case_rows() + [(1, "a LONE, item"), (2, "lone"), (3, "item")]
    for doc_id in range(10, 200):
        excerpts = [
            passage[rng.randrange(3) : rng.randrange(9, 31)]
            for passage in rng.sample(passages, 2)
        ]
        text = rng.choice([" ", " - ", "\n"]).join(
            [*words(rng, doc_id % 4), *sum(excerpts, [])]
        )
        corpus.append((doc_id, text.replace("a", "A")))

    df = with_extra_columns(
        documents(spark, corpus), ["overlap", "new_fields", "n_hit", "Spans"]
    )
    benchmark = documents(spark, items, "item_id")
    result = find_contamination(df, benchmark, settings).toArrow()
    actual = (
        (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]))
        for row in result.to_pylist()
    )
    assert Counter(actual) == Counter(brute_force_overlaps(corpus, items))
    assert extra_columns_preserved(result, ["overlap", "new_fields"])


def test_only_candidates_are_materialized_and_checked_against_shards(
    spark, monkeypatch
):
    rng = random.Random(4)
    candidate_counts = []
    original_materialize = decontamination.materialize_as_table
    items = [(item_id, " ".join(words(rng, 40))) for item_id in range(6)]
    clean_rows = [(doc_id, " ".join(words(rng, 200))) for doc_id in range(100, 600)]

    def materialize_spy(frame, purpose, *args):
        table = original_materialize(frame, purpose, *args)
        if purpose == "suspects":
            candidate_counts.append(table.count())
        return table

    monkeypatch.setattr(decontamination, "materialize_as_table", materialize_spy)
    benchmark = documents(spark, items, "item_id")
    settings = OverlapSettings(shard_bytes=600)
    assert (
        rows(
            drop_contaminated(documents(spark, items + clean_rows), benchmark, settings)
        )
        == clean_rows
    )
    assert candidate_counts == [len(items)] * 3
    assert not find_contamination(documents(spark, []), benchmark, settings).collect()


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b c", "c b a"]})
    tokens = decontamination.Words.of(
        pa.array(["a b x c b a b"]), decontamination.ALPHANUMERIC
    )
    starts, _, _ = decontamination._find_verified_hits(
        tokens, decontamination._build_index(items, 3)
    )
    assert starts.tolist() == [3]


def test_removes_contaminated_spans_or_documents(spark):
    corpus = documents(
        spark, [(1, "É ü! One, twö; one TWö three. One twö"), (2, "one"), (3, None)]
    )
    benchmark = documents(spark, [(1, "one twö")], "item_id")
    clean_rows = [(2, "one"), (3, None)]
    assert rows(remove_contaminated_spans(corpus, benchmark)) == [
        (1, "É ü!  three. "),
        *clean_rows,
    ]
    assert rows(drop_contaminated(corpus, benchmark)) == clean_rows


def test_handles_empty_corpus_or_benchmark(spark):
    sample_rows = [(1, "some words"), (2, None)]
    result = find_contamination(
        documents(spark, sample_rows), documents(spark, [], "item_id")
    ).toArrow()
    assert to_row_multiset(result, "n_words", "n_hit") == {(2, 0): 1, (0, 0): 1}
    assert not find_contamination(
        documents(spark, []), documents(spark, sample_rows, "item_id")
    ).collect()
