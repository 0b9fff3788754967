"""Extract one line of text per HTML block and classify each line based on its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels derived from the markup: unclassified, article prose, article headline, or boilerplate.
UNMARKED, PROSE, HEADLINE, CHROME = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup hr html main ol section summary "
    "table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
NAMEABLE_TAGS = BLOCK_TAGS - HEADINGS - {"body", "html"}
# Elements whose content is not rendered as page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# A class, id or role indicates boilerplate if it contains any of these words and the rest are all NEUTRAL_WORDS.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box buttons container form item left links list main page posts reader right "
    "section site slot top user".split()
)
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """The text of a block and the label derived from its markup."""

    text: str
    mark: int


@dataclass(slots=True, eq=False)
class _Element:
    """An element and its nearest ``block`` tag, ``region`` and boilerplate (``furniture``) ancestor-or-self."""

    tag: str = ""
    block: str = ""
    parent: "_Element | None" = None
    region: "_Element | None" = None
    furniture: "_Element | None" = None
    is_article: bool = False
    is_silent: bool = False
    holds_content: bool = False

    def is_chrome(self) -> bool:
        """Return whether the element is inside boilerplate that does not wrap the main content."""
        return self.furniture is not None and not self.furniture.holds_content

    def mark_as_content(self) -> None:
        """Mark the element and its ancestors as content, overriding any boilerplate tags or attributes."""
        element = self
        while element and not element.holds_content:
            element.holds_content, element = True, element.parent


class _Block(NamedTuple):
    text: str
    element: _Element
    is_row_of_links: bool


def _find_boilerplate_words(tag: str, attributes: dict) -> set[str]:
    """Return the words in an element's tag, class, id or role that identify it as boilerplate."""
    found = {tag} & BOILERPLATE_TAGS
    if attributes and tag in NAMEABLE_TAGS:
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            if (
                words := {word.lower() for word in NAME_WORD.findall(name)}
                - NEUTRAL_WORDS
            ) <= BOILERPLATE_WORDS:
                found |= words
    return found


def _get_region(tag: str, attributes: dict) -> str | None:
    if tag == "article" or attributes.get("role") == "article":
        return "article"
    return "main" if tag == "main" or attributes.get("role") == "main" else None


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")


class _BlockParser(HTMLParser):
    """Parses a page into ``blocks``. Only whole blocks can be boilerplate, never inline text."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self._open, self._n_open = [_Element()], Counter()
        self._pieces = []
        self._n_links = 0
        self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
            while tag != "br" and self._open[-1].block in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._open[-1].block)
        if tag in VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        element = _Element(
            tag,
            tag if tag in BLOCK_TAGS else parent.block,
            parent,
            parent.region,
            parent.furniture,
        )
        element.is_silent = (
            parent.is_silent or tag in IGNORED_TAGS or _is_hidden(attributes)
        )
        region = _get_region(tag, attributes)
        boilerplate_words = _find_boilerplate_words(tag, attributes)
        if region and not (parent.region and parent.region.is_article):
            element.region, element.is_article = element, region == "article"
        if region == "main":
            element.mark_as_content()
        if boilerplate_words and not (
            parent.region and boilerplate_words == {"header"}
        ):
            element.furniture = element
        self._open.append(element)
        self._n_open[tag] += 1
        self._n_links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._pieces.append(data)
            self._has_own_words = (
                self._has_own_words
                or not self._n_open["a"]
                and any(map(str.isalnum, data))
            )

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close_innermost(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(
                    text, self._open[-1], self._n_links > 1 and not self._has_own_words
                )
            )
        self._pieces, self._n_links, self._has_own_words = [], self._n_open["a"], False


def _find_content(blocks: list[_Block]) -> set[_Element]:
    """Mark the main content and its wrappers as non-boilerplate, and return the articles that have a headline.

    Those articles are the main content. If there are none, the longest article is used, provided it is longer than
    the text already outside boilerplate. A form also counts as a wrapper if it contains the headline or all of the
    page's prose.
    """
    article_lengths = Counter()
    headline_articles = set()
    for text, element, _ in blocks:
        if (
            (article := element.region)
            and article.is_article
            and element.furniture is article.furniture
        ):
            article_lengths[article] += len(text)
            if element.block == "h1":
                headline_articles.add(article)
    content_length = sum(
        len(text) for text, element, _ in blocks if not element.is_chrome()
    )
    for article in headline_articles or [
        article for article, n in article_lengths.most_common(1) if n > content_length
    ]:
        article.mark_as_content()
    has_content_prose = any(
        element.block in PROSE_TAGS and not element.is_chrome()
        for _, element, _ in blocks
    )
    for _, element, _ in blocks if not headline_articles else ():
        is_in_form = element.furniture and element.furniture.tag == "form"
        if is_in_form and (
            element.block == "h1" or element.block == "p" and not has_content_prose
        ):
            element.mark_as_content()
    return headline_articles


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's visible text in document order, with character references decoded and whitespace collapsed.

    Block elements and ``<br>`` end a line. Unclosed or misnested markup is parsed on a best-effort basis. A line is
    labelled ``CHROME`` if it is inside boilerplate, is a link-only row outside any article, or falls outside the
    articles with a headline when the page has any.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    headline_articles = _find_content(parser.blocks)

    def classify(element: _Element, is_row_of_links: bool) -> int:
        is_menu = is_row_of_links and not (element.region and element.region.is_article)
        if (
            element.is_chrome()
            or is_menu
            or headline_articles
            and element.region not in headline_articles
        ):
            return CHROME
        if element.block == "h1":
            return HEADLINE
        return PROSE if element.region and element.block in PROSE_TAGS else UNMARKED

    return [
        Line(text, classify(element, is_row_of_links))
        for text, element, is_row_of_links in parser.blocks
    ]
