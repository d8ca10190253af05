"""Parse HTML into blocks of visible text, each linked to its node in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML elements grouped by their display and parsing behavior in the standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TAGS = "iframe|noscript|script|style|textarea|title"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW_TAGS})(?=[\s>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names that identify ads, which may also appear inline.
_AD_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:ads?|ads(?:by|ense)\w*|advert\w*|sponsored)(?![^\s_-])"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `names` joins class, id, role, etc.; `box` is the nearest block ancestor."""

    tag: str
    names: str = ""
    box: "Element | None" = None
    depth: int = 0
    is_link: bool = False
    is_unseen: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with its link density (`link_share`)."""

    text: str
    link_share: float
    element: Element

    @property
    def is_sentence(self) -> bool:
        return self.text[-1] in ".!?…。"


@dataclass
class Page:
    """A page's text `blocks` and its block-level `elements`, with parents before their children."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("html")])
    title: str = ""


def parse_page(markup: str) -> Page:
    """Parse HTML leniently, like a browser: ignore unmatched end tags and infer missing ones."""
    parser, position = _PageParser(), 0
    for token in _MARKUP.finditer(markup):
        if position < token.start():
            parser.add_text(markup[position : token.start()])
        position = token.end()
        raw_tag, is_end_tag, tag, attribute_text = token.groups()
        if raw_tag and raw_tag.lower() == "title" and not parser.page.title:
            title = token[0].partition(">")[2].rpartition("<")[0]
            parser.page.title = " ".join(_unescape_html(title).split())
        elif is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attribute_text)
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.page


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("�", text))


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._stack = [self.page.elements[0]]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_unseen:
            return
        text = _unescape_html(text)
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._stack[-1].is_link:
            self._linked += len(" ".join(text.split()))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._box().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        style = attributes.get("style", "")
        is_hidden = "hidden" in attributes or bool(_HIDDEN_STYLE_PATTERN.search(style))
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        if (label := attributes.get("aria-label", "")).isalpha():
            names += f" {label}"
        is_hidden |= tag not in _BLOCK_TAGS and bool(_AD_NAME_PATTERN.search(names))
        parent = self._stack[-1]
        block_ancestor = self._box()
        element = Element(
            tag,
            names,
            block_ancestor,
            block_ancestor.depth + 1,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            is_unseen=parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self.page.elements.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(Block(text, self._linked / len(text), self._box()))
        self._parts, self._linked, self._after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _box(self) -> Element:
        innermost = self._stack[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.box
