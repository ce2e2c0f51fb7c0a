"""Parse possibly malformed HTML into a tree of block elements and text runs."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Tags grouped by browser rendering behavior. All others are inline and produce no tree node.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_ROOT_TAGS = frozenset(("html", "head", "body"))

# Elements implicitly closed by each start tag, innermost first. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Unterminated markup matches to the end of the page, which avoids excessive backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """A block element, or a text run if `tag` is empty. Link counts exclude descendants."""

    tag: str
    parent: Node | None = field(default=None, repr=False)
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    link_chars: int = 0
    links: int = 0


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (already out of range)."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


class _TreeBuilder:
    def __init__(self):
        self.block = Node("body")
        self.nodes = [self.block]
        self._open: list[tuple[str, Node | None]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._hidden_from: int | None = None
        self._pieces: list[str] = []
        self._link_chars = self._links = 0

    def text(self, text: str) -> None:
        if text and self._hidden_from is None:
            self._pieces.append(_decode_char_refs(text))
            if self._depths["a"]:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def end_run(self) -> None:
        if self._pieces and self._hidden_from is None:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node("", self.block, {}, text, self._link_chars, self._links)
                )
                self._link_chars = self._links = 0
            self._pieces = []

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node = self._open.pop()
            if self._depths[tag].pop() == self._hidden_from:
                self._hidden_from = None
            if node:
                self.end_run()
                self.block = node.parent

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and raw_attrs.endswith("/"):
            if tag in ("br", "hr"):
                self.end_run()
            return
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "a":
            self.end("a")
            if "href" not in attributes:
                return
        if tag in _BLOCK_TAGS and self._hidden_from is None:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.block.tag == implied_end_tag:
                    self.end(implied_end_tag)
        if self._hidden_from is None and _is_hidden(tag, attributes):
            self._hidden_from = len(self._open)
        node = None
        if self._hidden_from is None:
            self._links += tag == "a"
            if tag in _BLOCK_TAGS:
                self.end_run()
                node = self.block = Node(tag, self.block, attributes)
                self.nodes.append(node)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node))

    def end(self, tag: str) -> None:
        """Close an open element. A misnested inline end tag never closes a block."""
        if depths := self._depths[tag]:
            block_depths = self._depths[self.block.tag]
            if tag in _BLOCK_TAGS or not block_depths or depths[-1] > block_depths[-1]:
                self._close_from(depths[-1])

    def finish(self) -> None:
        self._close_from(0)
        self.end_run()


def parse(page: str) -> list[Node]:
    """Return a page's visible nodes in document order, starting with the body. Runs in linear time.

    Text runs end at block boundaries and line breaks. Character references are decoded, and
    whitespace is collapsed and trimmed. The page title is stored in the body's `title` attribute.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        builder.text(page[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if not tag or tag in _ROOT_TAGS:
            continue
        if markup[1]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, markup[3])
        elif not markup[3].endswith("/"):
            position = _RAW_TEXT_END[tag].search(page, position).start()
            if tag == "title":
                title = " ".join(
                    _decode_char_refs(page[markup.end() : position]).split()
                )
                builder.nodes[0].attributes.setdefault("title", title)
    builder.text(page[position:])
    builder.finish()
    return builder.nodes
