"""Resolve the CSS properties that control an element's text visibility and layout.

A selector such as `nav > ul.menu a` is a chain of *steps* (compound selectors). An element matches
a step if it matches all of the step's simple selectors, and its parent or an ancestor matched the
previous step. A single top-down traversal therefore applies all rules without ancestor lookups.
The cost per element is proportional to the number of steps that reference it or the number that
its ancestors matched, whichever is smaller.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pricetide.llm.markup.tree import Element, Page

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]+)(\s*+!\s*+important)?",
    re.I,
)
_SIMPLE_SELECTOR = re.compile(r"\*|[.#]?[\w-]++")
_COMPOUND_SELECTOR = rf"(?:{_SIMPLE_SELECTOR.pattern})++"
_SELECTOR_STEP = re.compile(rf"(>\s*+)?({_COMPOUND_SELECTOR})")
_SELECTOR = re.compile(
    rf"{_COMPOUND_SELECTOR}(?:(?:\s*+>\s*+|\s++){_COMPOUND_SELECTOR})*+"
)
_STYLING_ATTRIBUTE = re.compile("hidden|style", re.I)

# Sentinel predecessor for the first step of every selector.
_ANYWHERE = 0
_INLINE_SPECIFICITY = (1,)


class _CascadeValue(NamedTuple):
    """A declared property value, ordered by cascade precedence. The greatest value applies."""

    is_important: bool
    specificity: tuple[int, ...]
    place: tuple[int, int]
    keyword: str


_CascadeValues = dict[str, _CascadeValue]

_HIDDEN_BY_ATTRIBUTE = {"display": _CascadeValue(False, (), (0, 0), "none")}


def _resolve_cascade(*declarations: _CascadeValues) -> _CascadeValues:
    resolved: _CascadeValues = {}
    for values in declarations:
        for name, value in values.items():
            resolved[name] = max(value, resolved.get(name, value))
    return resolved


def _parse_declarations(
    text: str, specificity: tuple[int, ...] = (), rule: int = 0
) -> _CascadeValues:
    declarations = (
        {name: _CascadeValue(bool(important), specificity, (rule, position), keyword)}
        for position, (name, keyword, important) in enumerate(
            _DECLARATION.findall(text.lower())
        )
    )
    return _resolve_cascade(*declarations)


def _specificity(selector: str) -> tuple[int, ...]:
    prefixes = [name[0] for name in _SIMPLE_SELECTOR.findall(selector) if name != "*"]
    return 0, prefixes.count("#"), prefixes.count("."), len(prefixes)


def _top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, declarations) pairs, ignoring selectors inside at-rules like `@media`."""
    depth, selectors = 0, ""
    parts = re.split("([{}])", _COMMENT.sub("", sheet))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selectors = text.rpartition(";")[2] if depth == 0 else ""
            depth = depth + 1
        elif depth:
            depth -= 1
            yield selectors, text


class Styles:
    """Resolves styles from `hidden` and `style` attributes and a page's tag, class and id rules.

    Descendant and child combinators are supported; selectors using any other syntax are skipped.
    Styles on the body itself are ignored, since pages only hide it until a script has run.
    """

    def __init__(self, page: Page) -> None:
        # Step ids, keyed by one of the step's simple selectors, then the previous step (negated for
        # the child combinator), then the full set of simple selectors.
        self._steps: dict[str, dict[int, dict[frozenset[str], int]]] = {}
        self._values_of_step: list[_CascadeValues] = [{}]
        relevant_sheets = filter(_DECLARATION.search, page.style_sheets)
        rules = (rule for sheet in relevant_sheets for rule in _top_level_rules(sheet))
        for rule_index, (selectors, declarations) in enumerate(rules):
            if values := _parse_declarations(declarations, rule=rule_index):
                for selector in filter(
                    _SELECTOR.fullmatch, map(str.strip, selectors.split(","))
                ):
                    self._add_rule(selector, values)
        self._from_rules = dict(self._apply_rules(page.body)) if self._steps else {}
        self._from_rules.pop(page.body, None)

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's non-inherited `display`, `visibility` and `white-space`, if set."""
        values = self._from_rules.get(element, {})
        if _STYLING_ATTRIBUTE.search(element.attribute_text):
            attributes = element.attributes()
            hidden = _HIDDEN_BY_ATTRIBUTE if "hidden" in attributes else {}
            inline = _parse_declarations(
                attributes.get("style", ""), _INLINE_SPECIFICITY
            )
            values = _resolve_cascade(hidden, values, inline)
        return {name: value.keyword for name, value in values.items()}

    def _add_rule(self, selector: str, values: _CascadeValues) -> None:
        step = _ANYWHERE
        for is_child, compound in _SELECTOR_STEP.findall(selector):
            names = frozenset(
                n if n[0] in ".#" else n.lower()
                for n in _SIMPLE_SELECTOR.findall(compound)
            )
            by_prev_step = self._steps.setdefault(min(names), {})
            by_names = by_prev_step.setdefault(-step if is_child else step, {})
            if names not in by_names:
                by_names[names] = len(self._values_of_step)
                self._values_of_step.append({})
            step = by_names[names]
        specificity = _specificity(selector)
        rule_values = {
            name: value._replace(specificity=specificity)
            for name, value in values.items()
        }
        self._values_of_step[step] = _resolve_cascade(
            self._values_of_step[step], rule_values
        )

    def _matched(
        self, element: Element, ancestor_steps: set[int], parent_steps: set[int]
    ) -> set[int]:
        attributes = element.attributes()
        classes = (f".{name}" for name in attributes.get("class", "").split())
        names = {"*", element.tag, f"#{attributes.get('id', '')}", *classes}
        return {
            step
            for by_prev_step in filter(None, map(self._steps.get, names))
            for prev_step in (by_prev_step.keys() & ancestor_steps)
            | (by_prev_step.keys() & parent_steps)
            for required_names, step in by_prev_step[prev_step].items()
            if required_names <= names
        }

    def _apply_rules(self, body: Element) -> Iterator[tuple[Element, _CascadeValues]]:
        root = Element("html")
        ancestor_steps = {_ANYWHERE}
        root.children.append(body)
        stack = [(iter([root]), set(), set())]
        while stack:
            children, parent_steps, steps_added_by_parent = stack[-1]
            child = next(children, None)
            if child is None:
                stack.pop()
                ancestor_steps -= steps_added_by_parent
            elif not isinstance(child, str):
                steps = self._matched(child, ancestor_steps, parent_steps)
                if values := _resolve_cascade(
                    *(self._values_of_step[step] for step in steps)
                ):
                    yield child, values
                negated_steps = {-step for step in steps}
                stack.append(
                    (iter(child.children), negated_steps, steps - ancestor_steps)
                )
                ancestor_steps |= steps
