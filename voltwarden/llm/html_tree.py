"""Parse HTML into a tree as browsers do, inferring omitted tags. Malformed input never raises an error."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
CELL_TAGS = frozenset("td th".split())
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main menu nav ol p pre search section summary table ul xmp""".split()
)
TABLE_PARENT_TAGS = {"tr": ROW_GROUP_TAGS} | dict.fromkeys(
    CELL_TAGS, ROW_GROUP_TAGS | {"tr"}
)
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
INLINE_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS
LIST_ITEM_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, INLINE_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, LIST_ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, LIST_ITEM_SCOPE_TAGS),
    "li": ({"li"}, LIST_ITEM_SCOPE_TAGS),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "table": ({"table"}, SCOPE_TAGS),
}

# Elements nested deeper than this are flattened into siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 128

# Matches a tag, comment or declaration without backtracking. Unterminated markup matches to the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass
class Element:
    """An HTML element whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    depth: int = 0
    style: dict[str, str] = field(default_factory=dict)


@dataclass
class Page:
    """A parsed page: its element tree, first title and style sheets."""

    root: Element = field(default_factory=lambda: Element("body"))
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


class _OpenElementStack:
    """The stack of open elements, from the root to the current insertion point."""

    def __init__(self, root: Element):
        self.path = [root]

    def find(self, tags: Container[str], scope_tags: Container[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                return depth
            if self.path[depth].tag in scope_tags:
                break
        return 0

    def close(self, tags: Container[str], scope_tags: Container[str]) -> bool:
        if depth := self.find(tags, scope_tags):
            del self.path[depth:]
        return bool(depth)

    def push(self, element: Element, empty: bool = False) -> None:
        # Misnested elements are removed from the stack but stay in the tree, so stack size does not bound tree depth.
        while self.path[-1].depth >= MAX_DEPTH:
            self.path.pop()
        element.depth = self.path[-1].depth + 1
        self.path[-1].children.append(element)
        if not empty:
            self.path.append(element)

    def start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        if tag in TABLE_PART_TAGS:
            if not self.find({"table"}):
                return
            del self.path[self.find({"table", *TABLE_PARENT_TAGS.get(tag, ())}) + 1 :]
            if tag in CELL_TAGS and self.path[-1].tag != "tr":
                self.push(Element("tr"))
        if tag in IMPLIED_END_TAGS:
            self.close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self.close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self.path[-1].tag in HEADING_TAGS:
            self.path.pop()
        foreign_tags = {"math", "svg"}
        self.push(
            element,
            empty=tag in VOID_TAGS
            or self_closing
            and (tag in foreign_tags or self.find(foreign_tags) > 0),
        )

    def end(self, tag: str) -> None:
        if tag == "table" or tag in TABLE_PART_TAGS:
            self.close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            if (
                not self.close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.push(Element("p"), empty=True)
        elif tag == "br":
            self.start(Element("br"))
        elif not self.close({tag}, INLINE_SCOPE_TAGS) and (
            depth := self.find({tag}, SCOPE_TAGS)
        ):
            # Closing an inline element from inside a descendant block leaves that block open.
            del self.path[depth]


def decode_references(text: str) -> str:
    """Decode character references. Overlong decimal references are truncated to a value that is still out of range."""
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def parse(html: str) -> Page:
    """Parse a page, skipping ``html``, ``head`` and ``body`` tags since head content is invisible in any position."""
    page, position = Page(), 0
    stack = _OpenElementStack(page.root)
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := MARKUP_PATTERN.search(html, position):
        if position < markup.start():
            stack.path[-1].children.append(
                decode_references(html[position : markup.start()])
            )
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["end"]:
            stack.end(tag)
            continue
        attribute_matches = reversed(ATTRIBUTE_PATTERN.findall(markup["attributes"]))
        element = Element(
            tag,
            {
                name.lower(): decode_references("".join(value))
                for name, *value in attribute_matches
            },
        )
        stack.start(element, markup["attributes"].endswith("/"))
        if tag in RAW_TEXT_TAGS and stack.path[-1] is element:
            content = html[
                position : RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            position += len(content)
            element.children.append(
                decode_references(content) if tag in ("textarea", "title") else content
            )
            if tag == "style" and element.attributes.get("media", "all") in (
                "",
                "all",
                "screen",
            ):
                page.style_sheets.append(content)
            elif tag == "title" and page.title is None and not stack.find({"svg"}):
                page.title = " ".join(element.children[0].split())
    stack.path[-1].children.append(decode_references(html[position:]))
    return page
