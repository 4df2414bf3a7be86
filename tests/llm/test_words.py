"""Test the vectorised word helpers against a Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df
from pricetide.llm.columns import replace_spans, iter_text_slices
from pricetide.llm.words import ALPHANUMERIC, Words
from tests.support import listed

TEXTS = st.lists(st.text("aB é.\n\0\U0001f642", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_regex_and_hash_consistently_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], ALPHANUMERIC, lower=True)
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    tokens = words.spelled(np.arange(len(words.starts))).to_pylist()
    assert (tokens, words.counts().tolist()) == (
        sum(expected, []),
        [*map(len, expected)],
    )
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_all_texts_and_exceed_target_size_by_at_most_one_text(
    texts, target_bytes
):
    batches = [
        texts[text_slice]
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1]).encode()) <= target_bytes for batch in batches)


def test_replace_spans_uses_code_point_offsets_and_merges_overlaps(spark):
    cases = [
        ("é\U0001f642cdefgh", [(5, 6), (1, 4), (2, 3)], "é_e_gh"),
        ("abcd", [(0, 2), (1, 4)], "_"),
        ("abcd", [(0, 1), (1, 2)], "__cd"),
        ("\ufeffa\ufeff\U0001f642\0", [(1, 2)], "\ufeff_\ufeff\U0001f642\0"),
        ("abcd", [], "abcd"),
        (None, [], None),
    ]
    schema = "text string, spans array<struct<start: long, end: long>>, wanted string"
    replaced_col = replace_spans("text", F.col("spans"), "_")
    results = listed(
        create_literal_df(spark, cases, schema).select(
            replaced_col.alias("got"), "wanted"
        )
    )
    assert [actual for actual, _ in results] == [expected for _, expected in results]
