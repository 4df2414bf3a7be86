"""Filter documents by quality using two heuristic rules and boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.boosting import BoostingSettings, Forest, fit_forest
from pricetide.llm.columns import map_texts, text_column, with_struct_fields
from pricetide.llm.ragged import to_struct_array, interval_mask, run_start_mask
from pricetide.llm.sampling import labelled_sample
from pricetide.llm.words import (
    CONTINUATION,
    NON_SPACE,
    Words,
    build_byte_mask,
    hash_spans,
    window_hashes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

_LINE_BREAK = build_byte_mask(rb"\n")
_COUNTED_BYTES = {
    "n_symbols": build_byte_mask(rb"[#*$%&|<>]"),
    "n_capitals": build_byte_mask(rb"[A-Z]"),
    "n_digits": build_byte_mask(rb"[0-9]"),
    "n_exclamations": build_byte_mask(rb"[!?]"),
    "n_pauses": build_byte_mask(rb"[.,;:]"),
}

# Maps each (numerator, denominator) ratio to its monotonic constraint. With -1, a higher ratio can
# only lower the score.
FEATURES = {
    ("word_chars", "n_words"): 0,
    ("n_short_words", "n_words"): 0,
    ("n_pauses", "n_words"): 0,
    ("n_words", "n_lines"): 0,
    ("n_symbols", "n_words"): -1,
    ("n_exclamations", "n_words"): -1,
    ("n_repeat_words", "n_words"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_capitals", "word_chars"): -1,
    ("n_digits", "word_chars"): -1,
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_ASSESSMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in REPORTED_COUNTS),
        "base_failed boolean, kept boolean, quality_score double",
    ]
)


def _find_duplicate_pairs(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with the same hash and document; n duplicates give n - 1 chained pairs."""
    keys = hashes + doc_indices.view(np.uint64)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicate_positions - 1], order[duplicate_positions]


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    ends = words.places_of(_LINE_BREAK)
    starts = np.concatenate([[0], ends + 1])[:-1]
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    doc_indices = np.searchsorted(words.text_bounds, starts, side="right") - 1
    _, duplicate_lines = _find_duplicate_pairs(
        hash_spans(words.data, starts, ends), doc_indices
    )
    num_docs = len(words.counts())
    return {
        "n_lines": np.bincount(doc_indices, minlength=num_docs),
        "n_dup_lines": np.bincount(doc_indices[duplicate_lines], minlength=num_docs),
    }


def document_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-document counts used by the rules and features, keyed by name."""
    words = Words.of(texts, NON_SPACE)
    doc_indices = words.owners()
    lengths = words.ends - words.starts
    ngram_starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[ngram_starts]
    repeat_starts = ngram_starts[
        np.concatenate(_find_duplicate_pairs(hashes, doc_indices[ngram_starts]))
    ]

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    return {
        "n_words": words.counts(),
        "word_chars": sum_per_document(lengths) - words.count_bytes(CONTINUATION),
        "n_short_words": sum_per_document(lengths <= SHORT_WORD_BYTES),
        "n_repeat_words": sum_per_document(
            interval_mask(
                len(doc_indices), repeat_starts, repeat_starts + REPEAT_WINDOW
            )
        ),
        **{
            name: words.count_bytes(byte_mask)
            for name, byte_mask in _COUNTED_BYTES.items()
        },
        **_line_counts(words),
    }


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in FEATURES
    ]
    return np.column_stack(ratios)


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 1 << 30,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a classifier to predict `labels_df.quality`, where 1 means high quality.

    Samples at most `max_rows` documents and `max_bytes` of text, collecting only their features to
    the driver. Null and conflicting labels are ignored. With no labels, the model rejects nothing.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_features(document_counts(texts)).tolist(), pa.list_(pa.float64())
        )

    features_expr = map_texts(extract_features, "array<double>", F.col("text"))
    sample = (
        labelled_sample(documents_df, labels_df, "quality", max_rows, max_bytes)
        .select("draw", "label", features_expr.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = np.reshape(sample["features"].to_pylist(), (-1, len(FEATURES)))
    return fit_forest(
        features, sample["label"].to_numpy(), list(FEATURES.values()), settings
    )


def _assessment_column(model: Forest, min_score: float) -> Column:
    def assess_batch(texts: pa.Array) -> pa.Array:
        counts = document_counts(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        score = model.probability(_build_features(counts))
        return to_struct_array(
            **{name: counts[name] for name in REPORTED_COUNTS},
            base_failed=base_failed,
            kept=~base_failed & (score >= min_score),
            quality_score=score,
        )

    return map_texts(assess_batch, _ASSESSMENT_SCHEMA, text_column())


def assess_quality(
    documents_df: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add statistics and a quality assessment of each row's full `text`, without a shuffle.

    Words are split on ASCII whitespace. Adds or overwrites these columns:

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: number of characters in the set `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once
    - `base_failed`: true if there are fewer than 50 words, or over half are in repeated trigrams
    - `quality_score`: predicted probability that the text is high quality
    - `kept`: true if the base rules pass and the score is at least `min_score`

    Null text is treated as empty and fails. Other columns may be null. Duplicate rows are preserved.
    """
    return with_struct_fields(documents_df, _assessment_column(model, min_score))


def drop_low_quality(
    documents_df: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that `assess_quality` marks as `kept`, preserving the input schema."""
    return documents_df.where(_assessment_column(model, min_score)["kept"])
