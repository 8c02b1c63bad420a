"""Parse HTML into a tree of visible content, inferring omitted optional tags.

Any input produces a tree, in time linear in its length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Standard HTML elements, grouped by how they are parsed and displayed.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
        " figure footer form header hgroup hr legend li listing main nav p pre section summary table"
        " xmp".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = (_RAW_TEXT_TAGS - {"textarea", "xmp"}) | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_IMPLICIT_TAGS = frozenset("html head body colgroup".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_SCOPE_TAGS = ("table", "td", "th", "caption", "template")

# Each rule is (tags to close, scope boundaries). A start tag closes the nearest match in scope.
_PARAGRAPH_END_RULE = (("p",), (*_SCOPE_TAGS, "button"))
_IMPLIED_END_RULES = {
    "a": (("a",), _SCOPE_TAGS),
    "li": (("li",), (*_SCOPE_TAGS, *LIST_TAGS)),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), (*_SCOPE_TAGS, "dl"))),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby",))),
}
# Deeper elements are flattened, as in browsers. Their text is preserved in document order.
MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)"
)
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")


class Element:
    """An HTML element. It has a layout box only if ``displayed``, and text only if ``visible``."""

    __slots__ = ("tag", "attributes", "children", "displayed", "visible")

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        displayed: bool = True,
        visible: bool = True,
    ) -> None:
        self.tag, self.attributes = tag, attributes
        self.displayed, self.visible = displayed, visible
        self.children: list[Element | str] = []


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", {})
        self.title: str | None = None
        self._open = [self.root]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._rules: defaultdict[str, dict[str, str]] = defaultdict(dict)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is open."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._nearest(tags)
        is_in_scope = depth > 0 and depth >= self._nearest(scope_tags)
        if is_in_scope:
            self._close_from(depth)
        return is_in_scope

    def _style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve ``display`` and ``visibility``, applying styles in increasing specificity."""
        style = {}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if self._rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in (tag, *class_selectors, f"#{attributes.get('id', '')}"):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        return style

    def _is_folded(self) -> bool:
        parent = self._open[-1]
        return parent.tag == "details" and "open" not in parent.attributes

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        style = self._style(tag, attributes)
        is_hidden = tag in _HIDDEN_TAGS or (tag != "summary" and self._is_folded())
        displayed = (
            parent.displayed and not is_hidden and style.get("display") != "none"
        )
        visibility = style.get("visibility")
        visible = visibility == "visible" or (
            parent.visible and visibility not in ("hidden", "collapse")
        )
        element = Element(tag, attributes, displayed, visible)
        if len(self._open) > MAX_DEPTH:
            element.children = parent.children
            if displayed and (tag in BLOCK_TAGS or tag in CELL_TAGS or tag == "br"):
                parent.children.append(Element("div", {}))
        elif displayed:
            parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _make_room_in_table(self, tag: str) -> None:
        parent_tags = {"table"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags = _TABLE_STRUCTURE_TAGS - {tag}
        self._close_from(self._nearest(parent_tags) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push("tr", {})

    def start(self, tag: str, attribute_text: str) -> bool:
        """Handle a start tag and return whether the element remains open."""
        if tag in _IMPLICIT_TAGS:
            return False
        if tag in _TABLE_PART_TAGS:
            if self._nearest(["table"]) <= self._nearest(["template"]):
                return False
            self._make_room_in_table(tag)
        if tag in _IMPLIED_END_RULES:
            self._close(*_IMPLIED_END_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close(*_PARAGRAPH_END_RULE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
        self._push(tag, {name.lower(): "".join(values) for name, *values in matches})
        if (
            attribute_text.endswith("/")
            and tag not in _VOID_TAGS
            and self._nearest(["svg", "math"])
        ):
            self._close_from(len(self._open) - 1)
            return False
        return tag not in _VOID_TAGS

    def end(self, tag: str) -> None:
        """Handle an end tag. If unmatched, ``</p>`` and ``</br>`` imply a start tag; others are ignored."""
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._close_from(len(self._open) - 1)
        elif tag == "br" or (tag == "p" and not self._close(*_PARAGRAPH_END_RULE)):
            depth = len(self._open)
            self._push(tag, {})
            self._close_from(depth)
        elif tag == "template":
            self._close([tag], [])
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close([tag], ["table", "template"])
        elif tag in _IMPLIED_END_RULES:
            self._close([tag], _IMPLIED_END_RULES[tag][1])
        elif tag not in BLOCK_TAGS:
            self._close(
                [tag],
                _SCOPE_TAGS if tag in _HIDDEN_TAGS else [*_SCOPE_TAGS, *BLOCK_TAGS],
            )
        elif tag != "p":
            self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS)

    def text(self, text: str) -> None:
        """Handle text as a style sheet, the page title or visible content of the current element."""
        parent = self._open[-1]
        if parent.tag == "style":
            self._read_style_sheet(text)
        elif (
            parent.tag == "title" and self.title is None and not self._nearest(["svg"])
        ):
            self.title = " ".join(text.split())
        elif parent.displayed and parent.visible and not self._is_folded():
            parent.children.append(text)

    def _read_style_sheet(self, css: str) -> None:
        """Record the CSS rules outside at-rules. They apply only to elements parsed afterwards."""
        parts = re.split("([{}])", _CSS_COMMENT_PATTERN.sub("", css))
        depth, selectors = 0, ""
        for segment, brace in zip(parts[::2], parts[1::2]):
            if brace == "{" and depth == 0:
                selectors = segment.rpartition(";")[2]
            elif (
                brace == "}"
                and depth == 1
                and (declarations := _CSS_DECLARATION_PATTERN.findall(segment.lower()))
            ):
                for selector in selectors.split(","):
                    self._rules[selector.strip()].update(declarations)
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Python rejects very long integers, so decimal references are truncated to nine significant
    digits, which is enough to tell that they are out of range.
    """
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def build_tree(html: str) -> tuple[Element, str | None]:
    """Return a page's tree of displayed elements and visible text, along with its title."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end(tag)
        elif tag and builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            content = html[position : end_match.start() if end_match else None]
            builder.text(
                _decode_entities(content) if tag in ("title", "textarea") else content
            )
            position += len(content)
    builder.text(_decode_entities(html[position:]))
    return builder.root, builder.title
