"""Replace the PII in a corpus in a single pass, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricetide.frames import unique_column_name
from pricetide.llm.columns import map_texts, text_column
from pricetide.llm.pii.detect import Detector, Entity
from pricetide.llm.pii.names import COMMON_NAMES, NamePools
from pricetide.llm.pii.surrogates import SurrogateGenerator

_OFFSET_FIELDS = ("start", "end", "original_start", "original_end")
_ENTITY_TYPE = pa.struct(
    [("kind", pa.string()), *((name, pa.int64()) for name in _OFFSET_FIELDS)]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("entities", pa.list_(_ENTITY_TYPE))])
_UNCHANGED = (None, [])


def _replace_entities(
    text: str,
    entities: list[Entity],
    genders: dict[str, str],
    generator: SurrogateGenerator,
) -> tuple[str | None, list]:
    if not entities:
        return _UNCHANGED
    originals = [(kind, text[start:end]) for start, end, kind in entities]
    surrogates = generator.replacements(originals, genders)
    parts, spans, cursor, shift = [], [], 0, 0
    for (start, end, kind), surrogate in zip(entities, surrogates):
        parts += text[cursor:start], surrogate
        spans.append((kind, start + shift, start + shift + len(surrogate), start, end))
        cursor = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def replace_personal_data(
    documents_df: DataFrame, key: bytes, names: NamePools = COMMON_NAMES
) -> DataFrame:
    """Replace PII throughout `text` with surrogates and record their spans in `entities`.

    Supported kinds are `person`, `email`, `phone`, `ipv4`, `ipv6`, `card`, `iban` and `ssn`. Each
    entity has a `kind`, a `start` and exclusive `end` in the new text, and an `original_start` and
    `original_end`. Offsets are in code points. The original values are not returned.

    Surrogates preserve script, case, separators and checksum validity, as well as a name's gender
    as inferred from its pool, suffix or title. Within a document, the mapping is one-to-one and no
    surrogate equals an original value. The mapping is consistent across documents, except where a
    surrogate would collide or a title determines the gender of an unlisted name. Anyone with `key`
    can recover the original values.

    Null and empty texts are unchanged and have no entities. Duplicate rows are preserved. Other
    columns pass through and may be null; an existing `entities` column is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    detector = Detector(names)
    generator = SurrogateGenerator(key, names)

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        identifier_mask, person_mask = (
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in (detector.identifier_hint, detector.person_hint)
        )
        results = [_UNCHANGED] * len(texts)
        for row in np.flatnonzero(identifier_mask | person_mask):
            text = texts[row].as_py()
            entities = detector.entities(text, identifier_mask[row], person_mask[row])
            genders = detector.genders(text) if person_mask[row] else {}
            results[row] = _replace_entities(text, entities, genders, generator)
        return pa.array(results, _RESULT_TYPE)

    result_col = unique_column_name("outcome", documents_df)
    result = F.col(result_col)
    return (
        documents_df.withColumn(
            result_col,
            map_texts(pseudonymise_batch, from_arrow_type(_RESULT_TYPE), text_column()),
        )
        .withColumns(
            {"text": F.coalesce(result["text"], "text"), "entities": result["entities"]}
        )
        .drop(result_col)
    )
