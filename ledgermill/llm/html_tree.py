"""A lenient, single-pass HTML parser that builds a tree of block elements and text nodes."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

ROOT, TEXT = "#page", "#text"

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
CONTAINER_TAGS = frozenset([ROOT, "article", "div", "main", "section"])
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NO_ATTRIBUTES: dict[str, str] = {}


@dataclass(slots=True)
class Node:
    """A block element or the text between block boundaries. Tag/attribute names are lowercase."""

    parent: int
    depth: int
    tag: str
    attributes: dict[str, str]
    text: str = ""
    link_chars: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_link: bool
    is_hidden: bool


def parse_page(html: str | None) -> list[Node]:
    """Parse a page into nodes in document order, starting with the root. Accepts any string.

    Scripts, styles, form controls and hidden elements produce no text. Character references are
    decoded and whitespace is collapsed. A single `<br>` becomes a space; two end the text node.
    """
    html = html or ""
    position = 0
    builder = _TreeBuilder()
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, raw_attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), raw_attributes)
            if tag in RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, ROOT, _NO_ATTRIBUTES)]
        self.stack = [_OpenElement(ROOT, 0, False, False)]
        self.open_at = defaultdict(list)
        self.run = []
        self.link_chars = 0
        self.after_break = False

    def add_text(self, source: str) -> None:
        if not (top := self.stack[-1]).is_hidden:
            self.run.append(text := _decode_entities(source))
            self.link_chars += len(text.strip()) if top.is_link else 0
            self.after_break = self.after_break and text.isspace()

    def end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self._add_node(
                    TEXT, _NO_ATTRIBUTES, text, min(self.link_chars, len(text))
                )
            self.run, self.link_chars, self.after_break = [], 0, False

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in FORM_CONTROL_TAGS:
            self.nodes[self.stack[-1].block].controls += 1
        if tag == "hr" or (tag == "br" and self.after_break):
            self.end_run()
        elif tag == "br":
            self.add_text(" ")
            self.after_break = True
        elif tag in BLOCK_TAGS or not (
            tag in VOID_TAGS or tag in RAW_TEXT_TAGS or _is_self_closing(raw_attributes)
        ):
            self._open(
                tag,
                _parse_attributes(raw_attributes) if raw_attributes else _NO_ATTRIBUTES,
            )

    def end(self, tag: str) -> None:
        if not (stack_indices := self.open_at.get(tag)):
            return
        block = self.stack[stack_indices[-1]].block
        if block != self.stack[stack_indices[-1] - 1].block:
            self.end_run()
            self._close(stack_indices[-1])
        elif tag in NON_PROSE_TAGS or block == self.stack[-1].block:
            self._close(stack_indices[-1])

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self.end_run()
            self._close_implied(tag)
        elif tag == "a":
            self.end("a")
        _, block, is_link, is_hidden = self.stack[-1]
        if attributes and tag not in ("html", "body"):
            is_link = is_link or "href" in attributes
            style = attributes.get("style", "")
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_RE.search(style))
            )
        if tag in BLOCK_TAGS:
            block = self._add_node(tag, attributes)
        elif (
            "-" in tag
            and self.nodes[block].tag in CONTAINER_TAGS
            and all(map(str.isspace, self.run))
        ):
            # Treat a custom element outside inline text as a div with its tag name as a class.
            self.end_run()
            classes = f"{tag} {attributes.get('class', '')}"
            block = self._add_node("div", attributes | {"class": classes})
        self.open_at[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(tag, block, is_link, is_hidden or tag in NON_PROSE_TAGS)
        )

    def _close_implied(self, tag: str) -> None:
        enclosing_tag = self.nodes[self.stack[-1].block].tag
        if enclosing_tag == "p" or (
            enclosing_tag in HEADING_TAGS and tag in HEADING_TAGS
        ):
            self.end(enclosing_tag)
        if tag in IMPLIED_END_TAGS:
            close_idx, scope_idx = (
                max(
                    (self.open_at[name][-1] for name in names if self.open_at[name]),
                    default=0,
                )
                for names in IMPLIED_END_TAGS[tag]
            )
            if close_idx > scope_idx:
                self._close(close_idx)

    def _close(self, stack_idx: int) -> None:
        while len(self.stack) > stack_idx:
            self.open_at[self.stack.pop().tag].pop()

    def _add_node(self, *node_fields) -> int:
        parent = self.stack[-1].block
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, *node_fields))
        return len(self.nodes) - 1


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(raw_attributes)
    }


def _is_self_closing(raw_attributes: str) -> bool:
    return raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))


def _decode_entities(source: str) -> str:
    try:
        return unescape(source)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", source))
