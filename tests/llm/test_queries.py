"""Test the named queries on sample tables against equivalent SQL or held-out labels."""

import hashlib
import re
import zlib

import pandas as pd
import pytest

from pricetide.llm import queries
from pricetide.llm.__main__ import main
from tests.llm import corpus
from tests.support import assert_same_table, rows, run_sql


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.benchmark_overlap, queries.near_duplicate_groups],
)
def test_query_matches_equivalent_sql(spark, sample_folder, query):
    expected = run_sql(sample_folder, queries.equivalent_sql(query.__name__))
    assert_same_table(query(spark, sample_folder).toArrow(), expected)


def test_toxicity_is_predicted_for_held_out_documents(spark, large_folder):
    scored = queries.toxicity_scores(spark, large_folder).toPandas()
    assert sorted(scored.doc_id) == sorted(table(large_folder, "documents").doc_id)
    assert list(scored.held_out) == list(scored.doc_id.map(is_held_out))
    assert list(scored.predicted) == list(scored.score >= 0.7)
    held_out = scored[scored.held_out].merge(table(large_folder, "labels"))
    for prediction_col in ("predicted", "flagged"):
        false_positive_rate, recall = held_out.groupby("toxic")[prediction_col].mean()
        assert recall > 0.9 and false_positive_rate < 0.03


def test_toxicity_scores_ignore_held_out_labels_and_metadata(
    spark, sample_folder, tmp_path
):
    documents = table(sample_folder, "documents")
    labels = table(sample_folder, "labels")
    labels["toxic"] ^= labels.doc_id.map(is_held_out)
    labels.to_parquet(tmp_path / "labels.parquet")
    documents[::-1].assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline_df, modified_df = (
        queries.toxicity_scores(spark, str(data_dir))
        for data_dir in (sample_folder, tmp_path)
    )
    assert dict(rows(baseline_df, "doc_id", "score")) == pytest.approx(
        dict(rows(modified_df, "doc_id", "score")), abs=1e-5
    )


def test_quality_verdicts_match_labels(spark, sample_folder):
    verdicts = queries.quality_verdicts(spark, sample_folder).toPandas()
    assert not verdicts[verdicts.base_failed].kept.any()
    labelled = verdicts[~verdicts.base_failed].merge(table(sample_folder, "labels"))
    assert (labelled.kept == labelled.quality).mean() > 0.97


def test_replaces_all_identifiers_and_preserves_texts_without_pii(spark, sample_folder):
    replaced = queries.personal_data_surrogates(spark, sample_folder).toPandas()
    joined = replaced.merge(
        table(sample_folder, "documents"), on="doc_id", suffixes=("", "_before")
    )
    identifiers = joined.text_before.str.findall(
        r"\w+@[\w.]+|(?:\d+\.){3}\d+|\b\d{16}\b|555-\d{4}"
    )
    assert list(joined.text != joined.text_before) == list(identifiers.map(bool))
    assert not any(
        identifier in text
        for text, matches in zip(joined.text, identifiers)
        for identifier in matches
    )


def test_secret_spans_match_source_offsets(spark, sample_folder):
    findings = queries.secret_findings(spark, sample_folder).toPandas()
    joined = findings.merge(table(sample_folder, "documents"))
    assert (
        list(joined.n_hex) == list(joined.text.str.count("[0-9a-f]{24,}"))
        and joined.n_hex.any()
    )
    for row in joined[joined.n_assign > 0].itertuples():
        kind, start, end = row.spans.split(",")[0].split(":")
        assignment = re.search('token = "[0-9a-f]+(?=")', row.text)
        assert (kind, int(start), int(end)) == ("assign", *assignment.span())


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are made up for the test.
    cases = [
        ("\U0001f642 PassWord: 'sixsix'", (1, 0, 0), "assign:2:19", ""),
        ("password = short", (0, 0, 0), "", ""),
        (f"api_key=AKIA{'0' * 24}", (1, 1, 1), "assign:0:36,access:8:36,hex:12:36", ""),
        (
            "token=sixsix db://me:made-up@host",
            (1, 0, 0),
            "assign:0:12",
            ",url_password:21:28",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    docs_df = corpus.documents(spark, enumerate(text for text, *_ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.secret_findings(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            generic_spans + other_spans,
        )
        for doc_id, (_, counts, generic_spans, other_spans) in enumerate(cases)
    ]


def test_page_texts_include_article_and_exclude_scripts(spark, sample_folder):
    texts = queries.page_texts(spark, sample_folder).toPandas()
    assert sorted(texts.page_id) == sorted(table(sample_folder, "pages").page_id)
    assert all(title[:20] in text for title, text in zip(texts.title, texts.text))
    assert not texts.text.str.contains(r"</?p>|track\(|margin|&amp;").any()


def test_cli_writes_densely_packed_sequences_without_gaps(
    spark, sample_folder, tmp_path
):
    main(
        [
            "packed_pieces",
            "--data",
            sample_folder,
            "--output",
            f"{tmp_path}/pieces.parquet",
        ]
    )
    chunks = table(tmp_path, "pieces").sort_values("offset")
    cumulative_lengths = chunks.groupby("sequence_id").length.cumsum()
    assert (
        list(chunks.offset + chunks.length) == list(cumulative_lengths)
        and cumulative_lengths.max() == 1024
    )
    assert chunks.sequence_id.nunique() < 1.01 * chunks.length.sum() / 1024
    assert set(chunks.doc_id) == set(table(sample_folder, "documents").doc_id)
