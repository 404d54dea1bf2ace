"""Split an HTML page into text blocks, each with a hash of its enclosing element's subtree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Void elements, and elements whose content is not rendered as page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Maps each start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles, and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)

# Page regions, ordered from least to most likely to contain the main content. FURNITURE is boilerplate.
FURNITURE, WRAPPED_ARTICLE, BODY, MAIN, ARTICLE = range(5)


@dataclass
class Element:
    tag: str
    zone: int
    unseen: bool = False
    in_link: bool = False
    # The nearest block-level ancestor.
    container: Element | None = None
    # Accumulated texts and child hashes, and their combined hash, which is set when the element closes.
    parts: list[str] = field(default_factory=list)
    subtree: int = 0


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: int
) -> int:
    role = (attributes.get("role") or "").lower()
    if tag == "main" or role == "main":
        return max(parent_region, MAIN)
    class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    is_article = tag == "article" or role == "article"
    # An article's classes often list its topics, so match only whole class names and ids there.
    tokens = (
        class_and_id.split()
        if is_article
        else re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)
    )
    boilerplate_matches = BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens)) | (
        BOILERPLATE_TAGS & {tag}
    )
    if parent_region == ARTICLE:
        # An article's own header contains its title, so it is not boilerplate.
        boilerplate_matches -= {"header"}
    if (boilerplate_matches or role in BOILERPLATE_ROLES) and tag not in (
        "html",
        "body",
    ):
        return FURNITURE
    if is_article:
        return ARTICLE if parent_region >= BODY else WRAPPED_ARTICLE
    return parent_region


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class BlockParser(HTMLParser):
    """HTML parser that collects (text, element, is_link_only) per block and hashes block elements as they close."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, Element, bool]] = []
        self._container = Element("", BODY)
        self._open = [self._container]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._has_link = self._has_prose = False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._container.parts.append(text)
            self.blocks.append(
                (text, self._container, self._has_link and not self._has_prose)
            )
        self._pending, self._has_link, self._has_prose = [], False, False

    def _end_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._container:
                self._end_block()
                content = "\n".join([element.tag, *element.parts]).encode(
                    errors="replace"
                )
                element.subtree = xxhash.xxh3_64_intdigest(content) - 2**63
                if element.container:
                    self._container = element.container
                    self._container.parts.append(str(element.subtree))
            if element.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS and self._open[-1].unseen == self._container.unseen
        if is_block:
            self._end_block()
            while tag != "br" and (
                self._container.tag == "p"
                or self._container.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end_element(self._container.tag)
        if tag in VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = parent.unseen or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag,
            _classify_region(tag, attributes, parent.zone),
            is_hidden,
            in_link,
            self._container,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._container = element

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_element(tag)
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or element.zone == FURNITURE:
            return
        self._pending.append(data)
        if element.in_link:
            self._has_link = True
        elif re.search(r"\w", data):
            self._has_prose = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse marked sections as bogus comments. HTML has none, and the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_element("")


def extract_content_blocks(html: str) -> tuple[list[str], list[int]]:
    """Return the texts and subtree hashes of candidate main-content blocks, selected by markup.

    If the page marks an article, or failing that a main region, only those blocks are returned. Link-only blocks
    outside an article are dropped as navigation. Each hash covers the tags and text in the block element's subtree
    but excludes attributes, since these vary between pages that share a template.
    """
    parser = BlockParser()
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    blocks = [
        (text, element)
        for text, element, link_only in parser.blocks
        if element.zone == ARTICLE or not link_only
    ]
    best_region = max((element.zone for _, element in blocks), default=BODY)
    content_blocks = [
        (text, element) for text, element in blocks if element.zone == best_region
    ]
    return [text for text, _ in content_blocks], [
        element.subtree for _, element in content_blocks
    ]
