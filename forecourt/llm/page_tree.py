"""Parse an HTML page into a tree of hashed elements and extract its article text by removing the site template."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from html import unescape
from typing import NamedTuple

import xxhash

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg template".split()
)
_BLOCK_TAGS = _HEADINGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_MAX_LINK_DENSITY = 0.8
# An element with a headline and this much non-link text is treated as an article, even if its name suggests otherwise.
_MIN_ARTICLE_CHARS = 300
# On pages without article markup, the minimum fraction of the text that an element's paragraphs must contain for it
# to be treated as the article body.
_MIN_BODY_FRACTION = 0.2

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Classes such as "has-sidebar" and "tag-social" describe an element's context or topic, not its purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Recurrence levels: how widely a subtree is repeated across the pages of its host.
OWN, RECURRING, SITE_WIDE = 0, 1, 2


class Element:
    """A node in the page tree. Its hash covers its ancestor tag path and the tags and text in its subtree."""

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", role: str | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.role = role
        self.path = xxhash.xxh3_64_intdigest(tag.encode(), parent.path if parent else 0)
        self.parts: list[bytes] = []
        self.hash = None
        self.chars = 0
        self.has_headline = tag == "h1"
        self.nesting = 0
        self.spread = OWN
        self.is_furniture = False
        self.article = None

    @property
    def kind(self) -> tuple[int, str]:
        return self.path, self.attributes


class TextBlock(NamedTuple):
    """A run of text between block tags, with whitespace collapsed."""

    text: str
    element: Element
    is_links: bool


class PageTree:
    """A parsed HTML page. Like a browser, the parser closes unclosed elements and ignores unmatched end tags.

    Attributes:
        elements: all elements in document order, so parents precede their children.
        blocks: all visible text blocks in document order.
    """

    def __init__(self, html: str | None):
        self._current = Element("html", "", None, None)
        self.elements, self.blocks = [self._current], []
        self._open_tags = Counter()
        self._texts = []
        self._in_link = False
        self._link_chars = 0
        parts = _MARKUP_PATTERN.split(html or "")
        self._texts.append(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._texts.append(text)
                # Count separators between menu links, such as pipes and dots, as link text.
                is_separator = self._link_chars and not any(
                    map(str.isalnum, unescape(text))
                )
                self._link_chars += (
                    len(text.strip()) + 1 if self._in_link or is_separator else 0
                )
        while self._current.parent:
            self._close()
        self._end_block()

    def subtree_hashes(self) -> set[int]:
        """Return the hashes of all elements that contain text."""
        return {element.hash for element in self.elements} - {None}

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._texts.append(" ")
        elif tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            self._open(tag, attributes, _classify_role(tag, attributes))
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if role := _classify_role(tag, attributes):
                self._open(tag, attributes, role)
            elif tag == self._current.tag:
                self._current.nesting += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == self._current.tag and self._current.nesting:
            self._current.nesting -= 1
        elif self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._texts.append(" ")

    def _open(self, tag: str, attributes: str, role: str | None) -> None:
        self._end_block()
        self._current = Element(tag, attributes, self._current, role)
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        self._end_block()
        element = self._current
        parent = self._current.parent
        if element.parts:
            digest = xxhash.xxh3_64_digest(b"\0".join(element.parts), element.path)
            element.hash = int.from_bytes(digest, signed=True)
            parent.parts.append(digest)
            parent.chars += element.chars
            parent.has_headline |= element.has_headline
        self._open_tags[element.tag] -= 1
        self._current, self._in_link = parent, False
        return element.tag

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(map(unescape, self._texts)).split()):
                is_link_heavy = self._link_chars > _MAX_LINK_DENSITY * len(text)
                self.blocks.append(TextBlock(text, self._current, is_link_heavy))
                self._current.parts.append(text.encode())
                self._current.chars += 0 if is_link_heavy else len(text)
            self._texts, self._link_chars = [], 0


def _classify_role(tag: str, attributes: str) -> str | None:
    """Classify an element by its tag and attributes.

    Returns ``article`` or ``furniture`` (boilerplate) when the markup is explicit, ``suspect`` for forms and elements
    whose class, id or role only suggests boilerplate, and None otherwise.
    """
    if tag in _BOILERPLATE_TAGS:
        return "suspect" if tag == "form" else "furniture"
    role = "article" if tag in ("article", "main") else None
    if not attributes or tag == "body":
        return role
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return "furniture"
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    if tag not in _HEADINGS and not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
    ):
        return "suspect"
    return "article" if attrs.get("role") in ("article", "main") else role


def extract_article_text(
    page: PageTree, template: Mapping[int, int]
) -> tuple[str, int]:
    """Return the page's article text and the number of template characters removed.

    ``template`` maps the hash of each subtree repeated on the page's host to ``RECURRING`` or ``SITE_WIDE``.
    Frequency counts cannot detect rotating ads, reader comments or the template of a host with few pages, so content
    that the markup identifies as boilerplate or places outside the article is also removed.
    """
    for element in page.elements[1:]:
        parent = element.parent
        element.spread = max(parent.spread, template.get(element.hash, OWN))
        element.is_furniture = parent.is_furniture or _is_boilerplate(
            element, page.elements[0].chars
        )
        element.article = (
            element
            if element.role == "article" and not element.is_furniture
            else parent.article
        )

    blocks = [block for block in page.blocks if _is_content(block)]
    article = _find_main_article(blocks)
    if article:
        blocks = [block for block in blocks if block.element.article is article]
    article_blocks = _remove_template_blocks(blocks) or (blocks if article else [])
    if not article or article.tag != "article":
        article_blocks = _infer_article_blocks(page, article_blocks)
    template_chars = [
        sum(len(block.text) for block in group if block.element.spread)
        for group in (page.blocks, article_blocks)
    ]
    return (
        " ".join(block.text for block in article_blocks),
        template_chars[0] - template_chars[1],
    )


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    # A nested <article> is usually a reader comment or a teaser.
    is_nested = (
        element.tag == "article"
        and element.parent.article
        and element.parent.article.tag == "article"
    )
    if element.role == "suspect" or is_nested:
        return not (
            element.has_headline
            and element.chars > min(_MIN_ARTICLE_CHARS, page_chars / 2)
        )
    return element.role == "furniture"


def _is_content(block: TextBlock) -> bool:
    element = block.element
    if (
        element.article
        and element.tag == "h1"
        and element.parent.tag not in ("article", "aside", "nav")
    ):
        return True
    is_prose = element.article and (element.tag == "p" or element.tag in _HEADINGS)
    return not element.is_furniture and (is_prose or not block.is_links)


def _find_main_article(blocks: list[TextBlock]) -> Element | None:
    """Return the article element with a headline and body, falling back to the one with the most non-template text.

    Returns None if the page has no article elements or only teasers.
    """
    scores = Counter()
    for text, element, _ in blocks:
        scores[element.article] += 1 if element.spread else len(text)
    with_headline = {element.article for _, element, _ in blocks if element.tag == "h1"}
    complete_articles = with_headline.intersection(
        element.article for _, element, _ in blocks if element.tag != "h1"
    )
    article = max(
        filter(None, scores),
        key=lambda candidate: (candidate in complete_articles, scores[candidate]),
        default=None,
    )
    return (
        article
        if article in complete_articles or 4 * scores[article] >= scores[None]
        else None
    )


def _remove_template_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Remove blocks that are repeated across the host's pages.

    Articles get quoted and republished, so blocks that match the article's structure are removed only if site-wide.
    """
    unique_blocks = [
        block
        for block in blocks
        if block.element.spread == OWN and block.element.tag not in _HEADINGS
    ]
    body = (
        max(unique_blocks, key=lambda block: len(block.text)).element
        if unique_blocks
        else None
    )

    def should_keep(element: Element) -> bool:
        if element.spread != RECURRING or body is None:
            return element.spread != SITE_WIDE
        if element.tag in _HEADINGS:
            return element.parent is body.parent or element.article is not None
        return element.kind == body.kind and element.parent.spread == OWN

    return [block for block in blocks if should_keep(block.element)]


def _infer_article_blocks(page: PageTree, blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the blocks under the lowest common ancestor of the headline and body, and under its matching siblings.

    The body is the element with the most text in its direct paragraphs, falling back to an element that contains
    more than half of all text.
    """
    paragraph_lengths = defaultdict(list)
    char_counts = Counter()
    for text, element, _ in blocks:
        if element.tag not in _HEADINGS:
            paragraph_lengths[element.parent if element.tag == "p" else element].append(
                len(text)
            )
            char_counts[element] += len(text)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
    body = max(
        paragraph_lengths,
        key=lambda parent: sum(paragraph_lengths[parent]),
        default=None,
    )
    if (
        len(paragraph_lengths[body]) > 1
        and sum(paragraph_lengths[body]) >= _MIN_BODY_FRACTION * char_counts[None]
    ):
        body_containers = set(_iter_self_and_ancestors(body))
    else:
        body_containers = {
            element
            for element in page.elements
            if 2 * char_counts[element] > char_counts[None]
        }

    headline = next(
        (block.element for block in blocks if block.element.tag in ("h1", "h2")), None
    )
    section = next(
        filter(
            body_containers.__contains__, _iter_self_and_ancestors(headline or body)
        ),
        page.elements[0],
    )
    include_siblings = section.attributes or section.tag == "section" or not headline
    article_elements = {section}
    for element in page.elements:
        is_matching_sibling = (
            element.parent is section.parent and element.kind == section.kind
        )
        if element.parent in article_elements or (
            is_matching_sibling and include_siblings
        ):
            article_elements.add(element)
    return [block for block in blocks if block.element in article_elements]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
