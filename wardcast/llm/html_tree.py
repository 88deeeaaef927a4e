"""Parse a page into a tree of its visible content, inferring omitted optional HTML tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
PREFORMATTED_TAGS = _tag_set("listing plaintext pre textarea xmp")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p plaintext pre search section
    summary table xmp"""
    )
)
VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
HIDDEN_TAGS = _tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
SCOPE_TAGS = CELL_TAGS | _tag_set("applet caption marquee object table template")
LAYOUT_TAGS = BLOCK_TAGS | CELL_TAGS | _tag_set("br caption option textarea tr")

# For each start tag: the elements it implicitly closes, and the scope tags that stop the search.
_ITEM_SCOPE_TAGS = SCOPE_TAGS | (BLOCK_TAGS - _tag_set("address div p"))
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), SCOPE_TAGS | BLOCK_TAGS),
    "button": (_tag_set("button"), SCOPE_TAGS),
    "dd": (_tag_set("dd dt"), _ITEM_SCOPE_TAGS),
    "dt": (_tag_set("dd dt"), _ITEM_SCOPE_TAGS),
    "li": (_tag_set("li"), _ITEM_SCOPE_TAGS),
    "option": (_tag_set("option"), _tag_set("select")),
    "rp": (_tag_set("rp rt"), _tag_set("ruby")),
    "rt": (_tag_set("rp rt"), _tag_set("ruby")),
}
# Valid parents of rows and cells; other table parts are direct children of the table.
_ALLOWED_PARENT_TAGS = {"tr": ROW_GROUP_TAGS | {"table"}} | dict.fromkeys(
    CELL_TAGS, ROW_GROUP_TAGS | {"table", "tr"}
)
_TABLE_SCOPE_TAGS = _tag_set("table template")
_PARAGRAPH_SCOPE_TAGS = SCOPE_TAGS | {"button"}
_INLINE_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS
# Limit the open elements searched per end tag so parsing stays linear on deeply nested pages.
_MAX_STACK_SEARCH_DEPTH = 512

# Every alternative succeeds once its prefix matches, consuming the rest of the page if needed.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS - {"plaintext"}
}


class Preformatted(str):
    """Text whose whitespace is preserved when rendered."""


@dataclass(slots=True)
class Element:
    """An element that affects layout. Inline text is attached to its nearest such ancestor."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class _OpenTag(NamedTuple):
    """An open tag, the element that receives its content, and the style that content inherits."""

    tag: str
    target: Element
    visible: bool = True
    preformatted: bool = False
    summary_target: Element | None = None


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


def _parse_style(declarations: str) -> dict[str, str]:
    pairs = (
        declaration.partition(":")
        for declaration in unescape(declarations).lower().split(";")
    )
    return {
        name.strip(): value.replace("!important", "").strip()
        for name, _, value in pairs
    }


class Page:
    """A parsed page with its ``title`` and visible ``body``. Malformed markup never raises."""

    def __init__(self, html: str):
        self.title: str | None = None
        self.body = Element("body")
        self._stack = [_OpenTag("body", self.body)]
        self._open = Counter()
        html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        self._read(html.replace("\0", ""))

    def _read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._text(unescape(html[pos : match.start()]))
            (closing, tag, attributes), pos = match.groups(), match.end()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
                continue
            self._start(tag, _parse_attributes(attributes) if attributes else {})
            if attributes.endswith("/") and (self._open["svg"] or self._open["math"]):
                self._close({tag}, SCOPE_TAGS)
                continue
            pos += tag in PREFORMATTED_TAGS and html.startswith("\n", pos)
            if tag in RAW_TEXT_TAGS:
                end_match = tag in _RAW_TEXT_END_PATTERNS and _RAW_TEXT_END_PATTERNS[
                    tag
                ].search(html, pos)
                content = html[pos : end_match.start() if end_match else None]
                pos += len(content)
                self._text(unescape(content) if tag == "textarea" else content)
                if tag == "title" and self.title is None and not self._open["svg"]:
                    self.title = " ".join(unescape(content).split())
        self._text(unescape(html[pos:]))

    def _text(self, text: str) -> None:
        top = self._stack[-1]
        if text and top.visible:
            top.target.children.append(Preformatted(text) if top.preformatted else text)

    def _find(self, tags: Container[str], scopes: Container[str]) -> int:
        """Return the stack depth of the innermost open tag in ``tags``, or 0 if none is in scope."""
        for depth in range(
            len(self._stack) - 1, max(len(self._stack) - _MAX_STACK_SEARCH_DEPTH, 0), -1
        ):
            if self._stack[depth].tag in tags:
                return depth
            if self._stack[depth].tag in scopes:
                break
        return 0

    def _keep(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1

    def _close(self, tags: Container[str], scopes: Container[str]) -> bool:
        if depth := self._find(tags, scopes):
            self._keep(depth)
        return depth > 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in TABLE_PART_TAGS:
            if not (
                depth := self._find(
                    _ALLOWED_PARENT_TAGS.get(tag, {"table"}), {"template"}
                )
            ):
                return
            self._keep(depth + 1)
            if tag in CELL_TAGS and self._stack[-1].tag != "tr":
                self._push("tr", {})
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and self._open["p"]:
            self._close({"p"}, _PARAGRAPH_SCOPE_TAGS)
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._keep(len(self._stack) - 1)
        self._push(tag, attributes)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element. Hidden content goes into an element detached from the tree."""
        _, target, visible, preformatted, summary_target = self._stack[-1]
        if tag == "summary" and summary_target:
            target = summary_target
        preformatted |= tag in PREFORMATTED_TAGS
        is_collapsed = tag in ("details", "dialog") and "open" not in attributes
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or (is_collapsed and tag == "dialog")
        )
        layout_tag = tag if tag in LAYOUT_TAGS else None
        if "style" in attributes:
            style = _parse_style(attributes["style"])
            if style.get("display") in ("block", "flex", "grid"):
                layout_tag = layout_tag or "div"
            elif style.get("display") == "inline" and tag in BLOCK_TAGS - {"table"}:
                layout_tag = None
            is_hidden |= style.get("display") == "none" or style.get("opacity") == "0"
            if style.get("visibility") in ("visible", "hidden", "collapse"):
                visible = style["visibility"] == "visible"
            if "white-space" in style:
                preformatted = style["white-space"].startswith(("pre", "break-spaces"))

        if is_hidden:
            target = Element(tag)
        elif layout_tag:
            target.children.append(Element(layout_tag, attributes))
            target = target.children[-1]
        if tag not in VOID_TAGS:
            content_target, summary_target = (
                (Element(tag), target) if is_collapsed else (target, None)
            )
            self._stack.append(
                _OpenTag(tag, content_target, visible, preformatted, summary_target)
            )
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._close(HEADING_TAGS, SCOPE_TAGS)
        elif tag == "br" or (
            tag == "p" and not self._close({"p"}, _PARAGRAPH_SCOPE_TAGS)
        ):
            self._stack[-1].target.children.append(Element(tag))
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE_TAGS)
        elif tag == "li":
            self._close({tag}, SCOPE_TAGS | LIST_TAGS)
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCK_TAGS or tag in HIDDEN_TAGS or tag in SCOPE_TAGS:
            if tag != "p":
                self._close({tag}, SCOPE_TAGS)
        elif self._open[tag] and not self._close({tag}, _INLINE_SCOPE_TAGS):
            # Close a misnested inline element but leave the blocks inside it open.
            if depth := self._find({tag}, SCOPE_TAGS):
                self._open[self._stack.pop(depth).tag] -= 1
