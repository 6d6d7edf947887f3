"""Parse HTML into a flat list of text blocks in a single pass, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role.
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _word_set(
    "p li ul ol dl dt dd blockquote pre figure figcaption caption"
)
BOILERPLATE_TAGS = _word_set("nav aside header footer form menu dialog address")
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | _word_set(
        "html body main article section div center details summary fieldset hgroup hr"
    )
    | _word_set("table thead tbody tfoot tr td th")
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _word_set("script style title textarea noscript noframes iframe")
HIDDEN_TAGS = _word_set("template svg canvas object audio video select button datalist")

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_WORDS = _word_set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer
    contentinfo sidebar side aside complementary widget related recommended share sharing social
    comment comments reply replies discussion cookie cookies consent notice alert popup modal dialog
    newsletter subscribe signup login search copyright legal disclaimer tags"""
)
ARTICLE_WORDS = _word_set("article story post entry")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A modifier class such as "has-sidebar" describes what an element contains, not what it is.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S*")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th", "tr")),
    "tr": ("tr",),
    "li": ("li",),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
    "p": BLOCK_TAGS,
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element containing the page's blocks in the index range [`first`, `last`)."""

    tag: str
    depth: int = 0
    first: int = 0
    last: int = 0
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    in_link: bool = False
    hidden: bool = False
    block_depth: int = 0
    container: Element | None = None


@dataclass(slots=True)
class Block:
    """Text between two block-level tags; `container` is its nearest non-prose block ancestor."""

    text: str
    words: int
    link_density: float
    tag: str
    container: Element
    inline_furniture: bool


class Page:
    """A parsed page with ordered `blocks`, block-level `elements` and a declared `language`."""

    def __init__(self, html: str):
        root = Element("")
        self.blocks: list[Block] = []
        self.elements = [root]
        self.language: str | None = None
        self._open = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[tuple[str, Element]] = []
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            closing, tag, attributes = markup.groups("")
            pos, tag = markup.end(), tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        for element in self._open:
            element.last = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            decoded = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._parts.append((decoded, self._open[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        elif tag == "a":
            self._end(tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in ("html", "meta", "body") and not self.language:
            self.language = _declared_language(tag, attributes)
        if tag not in VOID_TAGS and not (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            self._push(tag, *_parse_attribute_hints(attributes))

    def _push(self, tag: str, keywords: frozenset[str], hidden: bool) -> None:
        parent, depth = self._open[-1], len(self._open)
        block_parent = self._open[parent.block_depth]
        keywords = frozenset() if tag in ("html", "body", "main") else keywords
        boilerplate_hints = keywords & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        if parent.in_article or keywords & ARTICLE_WORDS:
            boilerplate_hints -= {"header"}
        is_boilerplate = bool(boilerplate_hints)
        is_article = not is_boilerplate and (
            tag == "article" or bool(keywords & ARTICLE_WORDS)
        )
        element = Element(
            tag,
            depth,
            first=len(self.blocks),
            is_furniture=is_boilerplate
            or (parent.is_furniture and parent is not block_parent),
            is_article=is_article,
            in_article=parent.in_article or is_article,
            in_link=parent.in_link or tag == "a",
            hidden=parent.hidden or hidden or tag in HIDDEN_TAGS,
            block_depth=depth if tag in BLOCK_TAGS else parent.block_depth,
            container=(
                block_parent.container
                if block_parent.tag in PROSE_TAGS
                else block_parent
            ),
        )
        self._open.append(element)
        self._depths[tag].append(depth)
        if tag in BLOCK_TAGS:
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        depths = self._depths[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in HIDDEN_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.last = len(self.blocks)
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        words = "".join(text for text, _ in parts).split() if parts else ()
        if not words:
            return
        block_parent = self._open[self._open[-1].block_depth]
        n_link_words = sum(
            len(text.split()) for text, element in parts if element.in_link
        )
        if n_link_words:
            # Count separators between links, such as "|", as link text.
            n_link_words += sum(len(word) == 1 and not word.isalnum() for word in words)
        self.blocks.append(
            Block(
                " ".join(words),
                len(words),
                min(1.0, n_link_words / len(words)),
                block_parent.tag,
                (
                    block_parent.container
                    if block_parent.tag in PROSE_TAGS
                    else block_parent
                ),
                all(
                    e.is_furniture and e is not block_parent
                    for text, e in parts
                    if not text.isspace()
                ),
            )
        )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


@lru_cache(maxsize=256)
def _parse_attribute_hints(source: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    attrs = _parse_attributes(source)
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = frozenset(
        map(
            str.lower,
            re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS.sub("", names)),
        )
    )
    return keywords, "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", ""))
    )


def _declared_language(tag: str, source: str) -> str | None:
    """Return the lowercase primary subtag of a `lang` attribute or content-language meta tag."""
    attrs = _parse_attributes(source)
    language_tag = attrs.get("lang") or attrs.get("xml:lang", "")
    if tag == "meta":
        is_content_language = attrs.get("http-equiv", "").lower() == "content-language"
        language_tag = attrs.get("content", "") if is_content_language else ""
    match = re.match(r"\s*([a-z]{2,3})(?![a-z])", language_tag.lower())
    return match[1] if match else None
