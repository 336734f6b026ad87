"""Parse HTML into a tree of block-level elements and their text blocks, flagging boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Groups of HTML elements.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in the class, id and role attributes that indicate boilerplate or content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(has|no|with|without|tag|category)[-_]\S+"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element with boilerplate markers (`furniture`) and a content flag, from its tag and attributes."""

    tag: str
    parent: Element | None
    classes: str = ""
    furniture: frozenset[str] = frozenset()
    is_content: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements in pre-order and the text blocks in document order. Accepts malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements, builder.blocks


class _OpenTag(NamedTuple):
    """An open tag, tracking whether its text is skipped (`unread`) or inside a link (`linked`)."""

    tag: str
    element: Element
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._end_block()
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        keywords = self._name_words(tag, attributes)
        boilerplate_markers = frozenset(
            keywords & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        )
        _, element, skip_text, in_link = self._stack[-1]
        skip_text = (
            skip_text
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            is_content = tag in ("article", "main") or bool(keywords & _CONTENT_WORDS)
            element = Element(
                tag,
                element,
                attributes.get("class", ""),
                boilerplate_markers,
                is_content,
            )
            self.elements.append(element)
        elif boilerplate_markers:
            skip_text = True
        self._stack.append(
            _OpenTag(
                tag, element, skip_text, in_link or tag == "a" and "href" in attributes
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if self._stack[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse an unknown "<![" as a comment, as browsers do; some versions of the base class raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        del self._stack[1:]
        self._end_block()

    def _name_words(self, tag: str, attributes: dict[str, str]) -> set[str]:
        # Skip headings, whose attributes repeat their text, and code, where classes are for syntax highlighting.
        if (
            not attributes
            or tag in HEADING_TAGS
            or self._open_tags["pre"]
            or self._open_tags["code"]
        ):
            return set()
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        return {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_NAME_PATTERN.sub("", attribute_text)
            )
        }

    def _break_line(self) -> None:
        """Treat a single <br> as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        while self._stack[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._stack[-1].element.tag)

    def _end_block(self) -> None:
        if self._pieces and not self._stack[-1].unread:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._stack[-1].element, text, min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0
