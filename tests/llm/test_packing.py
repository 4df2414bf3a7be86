"""Test tokenization against the reference tokenizer and packing against naive best-fit."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetide.llm.packing import assemble_sequences, place_pieces, plan_best_fit
from pricetide.llm.queries import TOKENIZER_FILE
from pricetide.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordCachingTokenizer,
    tokenize_and_chunk,
)
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)

FRAGMENTS = [
    *"   \n\n\t\r.,!'7é日\xa0\x85\u2003\u3000\x1c\0",
    "the",
    "'s",
    "Я",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}", False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizers(vocabularies):
    tokenizer_json = (vocabularies / TOKENIZER_FILE).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), WordCachingTokenizer(
        tokenizer_json, splits_at_words=True
    )


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join) | st.text()
    )
)
def test_word_caching_tokenizer_matches_reference(tokenizers, texts):
    reference_tokenizer, caching_tokenizer = tokenizers
    ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]
    ] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packing_plan_matches_naive_best_fit_decreasing(case):
    capacity = case[0]
    lengths = sorted(case[1] * 3, reverse=True)
    loads = []
    for length in lengths:
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)

    planned_loads, ranks = defaultdict(int), []
    for run in plan_best_fit(Counter(lengths), capacity):
        for step, rank in enumerate(range(run.first_rank, run.last_rank + 1)):
            sequence_id = run.first_sequence + step // run.per_sequence
            assert (
                planned_loads[sequence_id]
                == run.first_offset + step % run.per_sequence * run.length
            )
            planned_loads[sequence_id] += run.length
            ranks.append((rank, run.length))
    assert ranks == list(enumerate(lengths, start=1))
    assert sorted(planned_loads.values()) == sorted(loads)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_best_fit({length: 1}, 8)


def expected_pieces(corpus, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, ids[start:end].tobytes()


def test_packed_sequences_round_trip_all_documents(spark, vocabularies):
    rng = random.Random(13)
    tokenizer_path = vocabularies / TOKENIZER_FILE
    extra_columns = ["rank", "run", "row_id"]
    corpus = make_edge_case_rows() + [
        (n, generate_prose(rng, rng.randrange(150))) for n in range(200)
    ]
    corpus += [(500, " a" * 255), (501, " a" * 256), *[(502, "same")] * 100]
    chunks_df = tokenize_and_chunk(
        with_extra_columns(documents(spark, corpus), ["ids"]), tokenizer_path, 2, 256
    )
    packed_df = place_pieces(
        with_extra_columns(chunks_df, [*extra_columns, "offset"]), 256
    )
    expected = list(expected_pieces(corpus, tokenizer_path, 256))
    assert to_row_multiset(
        table := packed_df.toArrow(), "doc_id", "piece", "start", "ids"
    ) == Counter(expected)
    assert extra_columns_preserved(table, extra_columns)

    sequences = assemble_sequences(packed_df).collect()
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            bytes(row.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]),
        )
        for row in sequences
        for chunk in row.pieces
    ]
    assert Counter(unpacked) == Counter(
        (doc_id, chunk_index, ids) for doc_id, chunk_index, _, ids in expected
    )
    sizes = [len(row.ids) // 4 for row in sequences]
    assert max(sizes) == 256 and len(sizes) < sum(sizes) / 256 + 8


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, vocabularies):
    corpus = [(1, "It's  A test.\nOf, words"), (2, " ")]
    tokenizer_path = vocabularies / "word_bpe_49k.json"
    chunks = tokenize_and_chunk(
        documents(spark, corpus), tokenizer_path, 2, 4
    ).toArrow()
    expected = Counter(expected_pieces(corpus, tokenizer_path, 4))
    assert to_row_multiset(chunks, "doc_id", "piece", "start", "ids") == expected


def test_empty_input_returns_no_sequences(spark, vocabularies):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), vocabularies / TOKENIZER_FILE, 2, 8
    )
    assert not assemble_sequences(place_pieces(chunks_df, 8)).collect()
