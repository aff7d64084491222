"""The subset of the CSS cascade that determines visibility and line breaks.

Selectors may use tags, classes, ids, attributes, ``:first-child``, ``:last-child``, ``:not`` and all four combinators.
Other selectors, and conditional rules such as ``@media``, are ignored. The tree is traversed once, and each element
passes its matched selector steps to its children and subsequent siblings, so matching never backtracks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Set
from dataclasses import dataclass
from typing import NamedTuple

from voltwarden.llm.html_tree import BLOCK_TAGS, TABLE_PART_TAGS, Element, Page

# Browser default styles: tags that are never rendered, and tags that are displayed as blocks.
NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
BLOCK_DISPLAY_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}

COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|text-align|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
SIMPLE_SELECTOR_PATTERN = re.compile(
    r"""\*|[.#]?[\w-]++|\[[\w-]++(?:=(?:[\w-]++|"[^"]*+"|'[^']*+'))?\]|:(?:first|last)-child"""
)
NEGATION_PATTERN = re.compile(rf":not\(({SIMPLE_SELECTOR_PATTERN.pattern})\)")
SELECTOR_STEP_PATTERN = re.compile(
    rf"\s*+([>+~]?)\s*+((?:{SIMPLE_SELECTOR_PATTERN.pattern}|:not\((?:{SIMPLE_SELECTOR_PATTERN.pattern})\))++)"
)


class _Declaration(NamedTuple):
    """A CSS declaration that sorts by ascending cascade precedence. Specificity is (inline, ids, classes, tags)."""

    important: bool
    specificity: tuple[int, int, int, int]
    position: tuple[int, int]
    name: str
    value: str


@dataclass(eq=False)
class _SelectorStep:
    """A compound selector and the combinator that relates it to the previous step, ``before``."""

    required: frozenset[str]
    excluded: frozenset[str]
    combinator: str
    before: _SelectorStep | None
    declarations: tuple[_Declaration, ...] = ()


def apply_styles(page: Page) -> None:
    """Set the ``style`` of every element, skipping descendants of ``display: none`` elements."""
    document = Element("", children=[Element("html", children=[page.root])])
    _style_children(
        document, _index_selector_steps(page.style_sheets), frozenset(), frozenset()
    )


def _style_children(
    parent: Element,
    step_index: Mapping[str, list[_SelectorStep]],
    parent_matches: Set[_SelectorStep],
    ancestor_matches: Set[_SelectorStep],
) -> None:
    elements = [child for child in parent.children if not isinstance(child, str)]
    matches_by_combinator = {
        "": ancestor_matches,
        ">": parent_matches,
        "+": set(),
        "~": set(),
    }
    blockifies_children = parent.style.get("display", "").endswith(("flex", "grid"))
    for element in elements:
        selectors = _get_simple_selectors(element, elements) if step_index else set()
        matched_steps = {
            step
            for selector in selectors
            for step in step_index.get(selector, ())
            if step.required <= selectors and step.excluded.isdisjoint(selectors)
            if step.before is None
            or step.before in matches_by_combinator[step.combinator]
        }
        element.style = _resolve_cascade(element, matched_steps)
        if blockifies_children and element.style["display"].startswith("inline"):
            element.style["display"] = "block"
        # Always descend into html and body: pages hide them only until their scripts have loaded.
        if element.style["display"] != "none" or element.tag in ("html", "body"):
            _style_children(
                element,
                step_index,
                matched_steps,
                ancestor_matches | matched_steps if matched_steps else ancestor_matches,
            )
        matches_by_combinator["+"] = matched_steps
        matches_by_combinator["~"] |= matched_steps


def _get_simple_selectors(element: Element, siblings: list[Element]) -> set[str]:
    """Return all supported simple selectors that match the element."""
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    selectors.update(
        selector
        for name, value in attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    )
    selectors.update(
        selector
        for selector, index in ((":first-child", 0), (":last-child", -1))
        if siblings[index] is element
    )
    return selectors


def _resolve_cascade(
    element: Element, matched_steps: Iterable[_SelectorStep]
) -> dict[str, str]:
    tag, attributes = element.tag, element.attributes
    if tag in NON_RENDERED_TAGS:
        return {"display": "none"}
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    declarations = [
        declaration for step in matched_steps for declaration in step.declarations
    ]
    if "style" in attributes:
        declarations += _parse_declarations(attributes["style"], (1, 0, 0, 0))
    default_style = {
        "display": (
            "none" if is_hidden else "block" if tag in BLOCK_DISPLAY_TAGS else "inline"
        )
    }
    return default_style | {
        declaration.name: declaration.value for declaration in sorted(declarations)
    }


def _parse_declarations(
    block: str, specificity: tuple[int, int, int, int], rule_index: int = 0
) -> tuple[_Declaration, ...]:
    matches = enumerate(DECLARATION_PATTERN.findall(block.lower()))
    return tuple(
        _Declaration(bool(important), specificity, (rule_index, index), name, value)
        for index, (name, value, important) in matches
    )


def _index_selector_steps(sheets: Iterable[str]) -> dict[str, list[_SelectorStep]]:
    """Index every selector step by its most specific required simple selector."""
    step_index = defaultdict(list)
    for rule_index, (selector, block) in enumerate(
        rule for sheet in sheets for rule in _iter_layout_rules(sheet)
    ):
        if steps := _parse_selector(selector):
            ranks = [
                _specificity_rank(simple_selector)
                for step in steps
                for simple_selector in (*step.required, *step.excluded)
            ]
            steps[-1].declarations = _parse_declarations(
                block, (0, *map(ranks.count, range(3))), rule_index
            )
            for step in steps:
                step_index[min(step.required, key=_specificity_rank)].append(step)
    return step_index


def _specificity_rank(trait: str) -> int:
    """Rank a simple selector: 0 for an id, 1 for a class, attribute or pseudo-class, 2 for a tag, 3 for ``*``."""
    return {"#": 0, ".": 1, "[": 1, ":": 1, "*": 3}.get(trait[0], 2)


def _parse_selector(selector: str) -> list[_SelectorStep]:
    """Parse a selector into steps from left to right. Return an empty list if any part is unsupported."""
    steps, position = [], 0
    while match := SELECTOR_STEP_PATTERN.match(selector, position):
        (combinator, compound), position = match.groups(), match.end()
        required = [
            "*",
            *SIMPLE_SELECTOR_PATTERN.findall(NEGATION_PATTERN.sub("", compound)),
        ]
        excluded = NEGATION_PATTERN.findall(compound)
        steps.append(
            _SelectorStep(
                _normalise_simple_selectors(required),
                _normalise_simple_selectors(excluded),
                combinator,
                steps[-1] if steps else None,
            )
        )
    return steps if position == len(selector) else []


def _normalise_simple_selectors(selectors: Iterable[str]) -> frozenset[str]:
    return frozenset(
        selector.lower() if selector[0].isalpha() else re.sub("[\"']", "", selector)
        for selector in selectors
    )


def _iter_layout_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selector, declaration block) pairs for unconditional rules that set a layout property."""
    depth, selectors, previous_token = 0, "", ""
    for token in re.split(r"([{}])", COMMENT.sub("", sheet)):
        if token == "{":
            depth, selectors = depth + 1, previous_token.rpartition(";")[2]
        elif token == "}":
            if depth == 1 and DECLARATION_PATTERN.search(previous_token.lower()):
                # A comma inside parentheses does not end a selector.
                yield from (
                    (selector.strip(), previous_token)
                    for selector in re.findall(r"(?:[^,(]++|\([^)]*+)++", selectors)
                )
            depth = max(depth - 1, 0)
        previous_token = token
