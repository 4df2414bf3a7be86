"""Tag categories based on the HTML standard and default browser styles."""


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Content is parsed as raw text up to the end tag. Entities are decoded in the escapable elements.
ESCAPABLE_RAW_TEXT_TAGS = _tag_set("textarea title")
RAW_TEXT_TAGS = ESCAPABLE_RAW_TEXT_TAGS | _tag_set(
    "iframe noembed noframes noscript script style xmp"
)
# These elements are implied in every page, even if their tags are omitted.
DOCUMENT_STRUCTURE_TAGS = _tag_set("body head html")
FOREIGN_TAGS = _tag_set("math svg")

NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script "
    "style template title video"
)
PREFORMATTED_TAGS = _tag_set("listing pre textarea xmp")

HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")

# Blocks with margins are separated by a blank line, and other blocks by a line break.
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)
INDENTED_TAGS = _tag_set("blockquote dd")
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | _tag_set("optgroup option textarea")

# Scope boundaries: explicit and implied end tags do not close elements beyond these.
SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), BLOCK_TAGS | SCOPE_TAGS),
    "button": (_tag_set("button"), SCOPE_TAGS),
    "li": (_tag_set("li"), LIST_TAGS | SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _tag_set("dl") | SCOPE_TAGS)),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup"), _tag_set("select")),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
}
