"""Extract text lines from HTML, one per block, each annotated with its structural context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure header hr main ol section summary table tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li td th".split())

# ARIA roles and class/id keywords that sites use to mark the boilerplate around an article.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related search share sidebar social sponsor sponsored subscribe widget""".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_ARTICLE_MARKER = re.compile(
    r"(?<!\S)(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?(?!\S)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python's int() rejects strings with thousands of digits. References that long are not valid characters anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Line(NamedTuple):
    """A block's text, and whether it is prose, link-only, or inside boilerplate, an article or the main content."""

    text: str
    is_prose: bool
    is_links: bool
    in_furniture: bool
    in_article: bool
    in_main: bool


class _ElementContext(NamedTuple):
    tag: str = ""
    block: str = ""
    unseen: bool = False
    link: bool = False
    code: bool = False
    header: bool = False
    furniture: bool = False
    article: bool = False
    main: bool = False


def extract_text_lines(html: str) -> list[Line]:
    """Return the visible blocks in order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.places = [_ElementContext()]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in BLOCK_TAGS:
            parent = self.places[-1]
            if parent.block == "p" or (
                parent.block == tag and tag in CLOSED_BY_SIBLING
            ):
                self.handle_endtag(parent.block)
            self.end_line()
        if tag not in VOID_TAGS:
            self.places.append(_child_context(self.places[-1], tag, dict(attrs)))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self.open_tags[tag]:
            if self.places[-1].tag in BLOCK_TAGS:
                self.end_line()
            closed_tag = self.places.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self.places[-1]
        if not context.unseen:
            self.parts.append(data)
            self.has_plain_text = self.has_plain_text or (
                not context.link and any(map(str.isalnum, data))
            )

    def parse_marked_section(self, position: int, report: bool = True) -> int:
        return self.parse_bogus_comment(position, report)

    def end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            context = self.places[-1]
            is_link_only = not self.has_plain_text and any(map(str.isalnum, text))
            is_title = context.block in HEADING_TAGS and (
                context.article or context.main
            )
            is_boilerplate = context.furniture or (context.header and not is_title)
            self.lines.append(
                Line(
                    text,
                    context.block in PROSE_TAGS,
                    is_link_only,
                    is_boilerplate,
                    context.article,
                    context.main,
                )
            )
        self.parts, self.has_plain_text = [], False


def _child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    """Derive an element's context from its tag, its attributes and the ``parent`` context."""
    is_hidden = tag in HIDDEN_TAGS
    is_boilerplate = tag in BOILERPLATE_TAGS
    is_header = tag == "header"
    is_article = tag == "article"
    is_main = tag == "main" or attributes.get("role") == "main"
    if attributes and not parent.code and tag not in ("html", "body"):
        is_hidden = (
            is_hidden
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        # Ignore heading ids, which are usually generated from the heading text.
        attr_names = (
            ("class", "role", "itemprop")
            if tag in HEADING_TAGS
            else ("class", "role", "itemprop", "id")
        )
        if markers := _DESCRIPTIVE_CLASS.sub(
            "", " ".join(filter(None, map(attributes.get, attr_names))).lower()
        ):
            words = re.findall("[a-z]+", markers)
            is_boilerplate = is_boilerplate or not BOILERPLATE_KEYWORDS.isdisjoint(
                words
            )
            is_header = is_header or "header" in words
            is_article = is_article or bool(_ARTICLE_MARKER.search(markers))
    is_block = tag in BLOCK_TAGS
    return _ElementContext(
        tag,
        tag if is_block else parent.block,
        unseen=parent.unseen or is_hidden or (is_boilerplate and not is_block),
        link=parent.link or (tag == "a" and "href" in attributes),
        code=parent.code or tag in ("code", "pre"),
        header=not is_main and (parent.header or is_header),
        furniture=not is_main and (parent.furniture or (is_boilerplate and is_block)),
        article=parent.article or is_article,
        main=parent.main or is_main,
    )
