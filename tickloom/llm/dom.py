"""Parse possibly malformed HTML into a tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# HTML tags grouped by their role in text extraction: prose, containers, breaks and non-content elements.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset("body br hr html".split())
_RAW_TEXT_TAGS = frozenset("script style".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Open elements that a start tag implicitly closes, since their end tags may be omitted.
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags, and keywords in class, id or role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related "
    "replies share sharing sidebar signup social subscribe toolbar topbar widget".split()
)

MAX_DEPTH = 120
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe a state or topic rather than the element itself, such as has-sidebar or tag-cookies.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block-level tags; ``number`` is its index in document order."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block-level element, with inline elements flattened to text. ``names`` holds its class, id and role tokens."""

    tag: str
    names: tuple[str, ...] = ()
    hidden: bool = False
    children: list["Element | Block"] = field(default_factory=list)

    def declared_furniture(self) -> set[str]:
        """Return the boilerplate markers found in this element's tag and ``names``."""
        return {
            *_BOILERPLATE_WORDS.intersection(self.names),
            *_BOILERPLATE_TAGS.intersection([self.tag]),
        }


def parse(html: str) -> Element:
    """Parse a page and return its body. Beyond ``MAX_DEPTH``, elements of the same kind are kept but not nested."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position, (is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            builder.end_block()
            if is_end_tag:
                builder.close(tag)
            else:
                builder.open(Element(tag, *_parse_attributes(attributes)))
        elif tag in _BREAK_TAGS:
            builder.end_block()
        elif (
            not is_end_tag
            and tag not in unclosed_tags
            and _is_non_content(tag, attributes)
        ):
            if end_match := _end_tag_pattern(tag).search(html, position):
                position = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
        elif tag == "a":
            builder.in_link = not is_end_tag and "href" in attributes.lower()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.stack[0]


class _TreeBuilder:
    def __init__(self):
        self.stack = [Element("body")]
        self.in_link = False
        self._open = Counter()
        self._deep_holders: list[dict[str, Element]] = []
        self._runs: list[str] = []
        self._link_chars = self._blocks = 0

    def add_text(self, raw: str) -> None:
        self._runs.append(
            unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw
        )
        if self.in_link:
            self._link_chars += len(self._runs[-1])

    def end_block(self) -> None:
        if not self._runs:
            return
        if text := " ".join("".join(self._runs).split()):
            self.stack[-1].children.append(
                Block(self._blocks, text, min(self._link_chars, len(text)))
            )
            self._blocks += 1
        self._runs, self._link_chars = [], 0

    def open(self, element: Element) -> None:
        while self.stack[-1].tag in _PARAGRAPH_TAGS or self.stack[
            -1
        ].tag in _IMPLIED_END_TAGS.get(element.tag, ()):
            self._pop()
        parent = (
            self.stack[-1] if len(self.stack) <= MAX_DEPTH else self._open_deep(element)
        )
        parent.children.append(element)
        self.stack.append(element)
        self._open[element.tag] += 1

    def close(self, tag: str) -> None:
        self.in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _open_deep(self, element: Element) -> Element:
        """Return the parent for an element beyond ``MAX_DEPTH``, where only one open element per kind can be a parent.

        This keeps the tree shallow enough for recursion. A boilerplate element always keeps its children, so it
        becomes a sibling of any open element of the same kind.
        """
        element.hidden |= self.stack[-1].hidden
        ancestors = (
            self._deep_holders[-1] if self._deep_holders else {"": self.stack[-1]}
        )
        boilerplate_markers = element.declared_furniture()
        kind = min(boilerplate_markers, default=element.tag)
        if boilerplate_markers:
            ancestors = dict(
                takewhile(lambda entry: entry[0] != kind, ancestors.items())
            )
        self._deep_holders.append(
            ancestors if kind in ancestors else ancestors | {kind: element}
        )
        return next(reversed(ancestors.values()))

    def _pop(self) -> str:
        if self._deep_holders:
            self._deep_holders.pop()
        tag = self.stack.pop().tag
        self._open[tag] -= 1
        return tag


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the class, id and role tokens and a hidden flag. Digits are dropped because they vary between pages."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return (
        tuple(word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))),
        hidden,
    )


def _is_non_content(tag: str, attributes: str) -> bool:
    if tag in _RAW_TEXT_TAGS:
        return True
    if tag in _VOID_TAGS or attributes.endswith("/"):
        return False
    names, hidden = _parse_attributes(attributes)
    return tag in _IGNORED_TAGS or hidden or not _ADVERT_WORDS.isdisjoint(names)


@lru_cache(maxsize=256)
def _end_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE)
