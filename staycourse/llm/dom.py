"""A lenient HTML parser that extracts block-level elements and their text blocks."""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# As in browsers, elements beyond this depth are merged into their ancestor. Their text is kept.
MAX_DEPTH = 128

# HTML tags grouped by their role in a page.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address figcaption caption summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = "script style title textarea noscript noframes iframe".split()
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords that mark a class, id or role as boilerplate, and qualifiers that negate them.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({"|".join(_SKIPPED_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Elements with the same DOM path within a site share a ``key``."""

    key: int
    tag: str
    parent: Element | None
    # Whether the element's own tag or attributes mark it as boilerplate, such as a menu or an ad.
    furniture: bool = False
    # Child count per label, in order of appearance. This defines the element's presentation style.
    children: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> list[Element]:
        """Return this element followed by its ancestors up to the root."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    element: Element
    text: str
    linked_chars: int


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class Page:
    """A parsed page, with its ``elements`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, markup: str | None, site: str) -> None:
        self.elements = [Element(fingerprint(site), "body", None)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._pending: list[str] = []
        self._linked_chars, self._in_link = 0, False
        # The open inline boilerplate tag (one entry per nesting level) and its enclosing block.
        self._muted: list[str] = []
        self._muted_in = self.elements[0]
        parts = _MARKUP.split((markup or "").removeprefix("\ufeff"))
        self._text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in (2, 3, 4, 5))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._open.pop()
            if len(self._open) < MAX_DEPTH:
                self._open_element(tag, *_classify_element(tag, attributes))
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            return
        elif (
            tag in self._muted[:1]
            or not self._muted
            and _is_inline_boilerplate(tag, attributes)
        ):
            self._muted_in = self._muted_in if self._muted else self._open[-1]
            self._muted.append(tag)

    def _open_element(self, tag: str, label: str, is_boilerplate: bool) -> None:
        parent = self._open[-1]
        parent.children[label] = position = parent.children.get(label, 0) + 1
        # Paragraph counts vary, so same-label siblings share a key. Containers are keyed by position.
        key = fingerprint(
            label if tag in PARAGRAPH_TAGS else f"{label} {position}", parent.key
        )
        self.elements.append(Element(key, tag, parent, is_boilerplate))
        self._open.append(self.elements[-1])

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted[:1]:
            self._muted.pop()

    def _text(self, text: str) -> None:
        if self._muted:
            if self._muted_in in self._open:
                return
            self._muted.clear()
        if "&" in text:
            text = html.unescape(
                _NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text
            )
        self._pending.append(text)
        if self._in_link:
            self._linked_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(Block(self._open[-1], text, self._linked_chars))
            self._pending, self._linked_chars = [], 0


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    label, is_boilerplate = _classify_element(tag, attributes)
    # On inline elements, "comment" indicates syntax-highlighted code rather than a user comment.
    return is_boilerplate and "comment" not in label


@functools.lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is boilerplate.

    The label combines the tag with the class, id and role names, with digits removed.
    """
    parsed_attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        parsed_attrs.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized_names = [re.findall("[a-z]+", name) for name in names]
    tokenized_names = [
        words for words in tokenized_names if _QUALIFIERS.isdisjoint(words)
    ]
    has_keyword = tag != "main" and any(
        _BOILERPLATE_KEYWORDS.intersection(words) for words in tokenized_names
    )
    is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")
    return (
        " ".join([tag, *map("-".join, tokenized_names)]),
        tag in _BOILERPLATE_TAGS or has_keyword or is_hidden,
    )
