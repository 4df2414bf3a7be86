"""Test that each corpus pipeline stage removes only the test data it targets."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from pricetide.frames import create_literal_df
from pricetide.llm.secrets import REDACTION_MARKER
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)

EXTRA_COLUMNS = ["kept", "row_key", "overlap", "blob", "findings", "original", "length"]


def write_dataset(spark, data_dir, corpus, labels, benchmark_items):
    docs_df = with_extra_columns(documents(spark, corpus), EXTRA_COLUMNS).withColumn(
        "n_chars", F.length("text")
    )
    tables = {
        "documents": docs_df,
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": documents(spark, benchmark_items, "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    clean_rows = [(n, generate_prose(rng, rng.randrange(60, 200))) for n in range(60)]
    question = generate_prose(rng, 30)
    low_quality_rows = [
        (n, generate_prose(rng, 100).replace(" ", " | ")) for n in range(100, 120)
    ]
    # The credential is made up for the test.
    text_with_secret = generate_prose(rng, 300) + "password: made-up-value"
    overlapping_rows = [
        (200, clean_rows[1][1]),
        (201, clean_rows[2][1] + "end"),
        (202, generate_prose(rng, 80) + question),
    ]
    corpus = [
        *clean_rows,
        *low_quality_rows,
        *overlapping_rows,
        (203, text_with_secret),
        *make_edge_case_rows(),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in clean_rows[:40] + low_quality_rows[:10]
    ]
    docs_df = source_df = write_dataset(
        spark, tmp_path, corpus, labels, [(1, question)]
    )

    outputs = [source_df.toArrow()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs_df.toArrow())
    *doc_tables, chunks = outputs
    id_counts = [Counter(table["doc_id"].to_pylist()) for table in doc_tables]
    assert [before - after for before, after in zip(id_counts, id_counts[1:])] == [
        Counter([*range(100, 120), 900, 901, 902, 903, 906, 907, None]),
        Counter([200, 201, 904, None]),
        Counter([202]),
        Counter(),
    ]
    assert all(
        table.schema == outputs[0].schema
        and extra_columns_preserved(table, EXTRA_COLUMNS)
        for table in doc_tables
    )
    redacted = text_with_secret.replace("made-up-value", REDACTION_MARKER)
    changed_rows = to_row_multiset(doc_tables[-1], "text", "n_chars") - to_row_multiset(
        outputs[0], "text", "n_chars"
    )
    assert changed_rows == {(redacted, len(redacted)): 1}
    assert (
        Counter(row["doc_id"] for row in chunks.to_pylist() if row["piece"] == 0)
        == id_counts[-1]
    )


def test_empty_input_returns_no_chunks(spark, tmp_path):
    write_dataset(spark, tmp_path, [], [], [])
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in chunks_df.columns and not chunks_df.collect()
