"""Extract text from a DataFrame of web pages in a single pass, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from pricetide.llm.columns import map_texts, text_column, with_struct_fields
from pricetide.llm.markup.render import render
from pricetide.llm.markup.tree import Page

_EXTRACT_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])


def _extract_batch(sources: pa.Array) -> pa.Array:
    pages = map(Page, sources.to_pylist())
    return pa.array([(page.title, render(page)) for page in pages], _EXTRACT_TYPE)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the `title` and all visible `text`, including menus, from each row's `html`.

    Paragraphs are separated by a blank line and other blocks by a line break. List items are
    indented with bullets or numbers, table cells are aligned in columns, and preformatted text
    keeps its whitespace. Scripts, templates, and closed dialogs and details are excluded, as is
    content hidden by an attribute, an inline style or the page's tag, class and id CSS rules.

    Any string is accepted, including malformed HTML. Null or empty HTML produces empty text, and a
    missing title is null. Duplicate rows are preserved. Other columns pass through and may be null;
    existing `title` or `text` columns are overwritten.
    """
    return with_struct_fields(
        pages,
        map_texts(_extract_batch, from_arrow_type(_EXTRACT_TYPE), text_column("html")),
    )
