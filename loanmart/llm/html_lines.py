"""Extract lines of text from an HTML page, using its markup to remove boilerplate."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*(?:>|\Z)"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|(script|style|title|textarea)(?=[\s>]){_ATTRIBUTES_PATTERN}(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN}))",
    re.IGNORECASE | re.DOTALL,
)

# In order: tags that group lines, end a line, have no content, contain no body text, mark the
# article, and mark boilerplate.
_CONTAINER_TAGS = frozenset("article div main section td".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_ARTICLE_TAGS = ("article", "main")
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Exact class names, ids and roles commonly used for the element that wraps an article.
_ARTICLE_NAMES = frozenset(
    "article content entry hentry main main-content post story".split()
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the range of lines it spans."""

    tag: str
    first: int
    end: int = 0
    container: "_Element | None" = None
    is_furniture: bool = False
    is_silent: bool = False
    is_named_article: bool = False
    has_headline: bool = False


@dataclass(slots=True)
class Line:
    text: str
    is_links: bool
    container: _Element
    in_article: bool = False


def extract_page_lines(page: str) -> tuple[str, list[Line]]:
    """Return the page title and the candidate main content lines, based on the markup."""
    title, lines, elements = _parse_html(page)
    weights = _compute_line_weights(lines, elements)
    article = _find_article_element(elements, weights)
    line_indices = range(article.first, article.end) if article else range(len(lines))
    candidates = [lines[i] for i in line_indices if weights[i]]
    container_lengths = Counter()
    for line in candidates:
        container_lengths[line.container] += len(line.text)
    # Outside an <article> tag, only trust the lines in the container with the most text.
    is_article_tag = article is not None and article.tag == "article"
    largest_container = (
        max(container_lengths, key=container_lengths.get) if article else None
    )
    for line in candidates:
        line.in_article = not line.is_links and (
            is_article_tag or line.container is largest_container
        )
    return title, [line for line in candidates if is_article_tag or not line.is_links]


def _compute_line_weights(lines: list[Line], elements: list[_Element]) -> list[int]:
    """Return each line's length, or 0 for boilerplate; mislabelled article wrappers are exempt."""
    prefix_sums = [
        0,
        *accumulate(len(line.text) * (not line.is_links) for line in lines),
    ]
    has_article_tag = any(element.tag in _ARTICLE_TAGS for element in elements)
    depth_changes = [0] * (len(lines) + 1)
    for element in filter(attrgetter("is_furniture"), elements):
        text_ratio = (prefix_sums[element.end] - prefix_sums[element.first]) / max(
            prefix_sums[-1], 1
        )
        if element.has_headline:
            is_wrapper = (
                text_ratio > 0.5
                or element.tag in _ARTICLE_TAGS
                or element.is_named_article
            )
        else:
            is_wrapper = (
                text_ratio > 0.8
                and not has_article_tag
                and element.end - element.first > 1
            )
        if (
            not is_wrapper
            or element.tag in _BOILERPLATE_TAGS - {"form"}
            and not has_article_tag
        ):
            depth_changes[element.first] += 1
            depth_changes[element.end] -= 1
    depths = accumulate(depth_changes)
    return [
        0 if depth else len(line.text)
        for line, depth in zip(lines, depths, strict=False)
    ]


def _find_article_element(
    elements: list[_Element], weights: list[int]
) -> _Element | None:
    """Find the <article> or <main> element that holds the main content.

    Falls back to the innermost element that contains the headline and has either an article-like
    class, id or role, or most of the text.
    """
    prefix_sums = [0, *accumulate(weights)]

    def text_length(element: _Element) -> int:
        return prefix_sums[element.end] - prefix_sums[element.first]

    for tag in _ARTICLE_TAGS:
        candidates = [
            element
            for element in elements
            if element.tag == tag and text_length(element)
        ]
        best = max(
            candidates,
            key=lambda element: (element.has_headline, text_length(element)),
            default=None,
        )
        # With several candidates, one without a headline may be just a comment or a teaser.
        length_threshold = prefix_sums[-1] / (4 if len(candidates) == 1 else 2)
        if best and (best.has_headline or text_length(best) > length_threshold):
            return best
    for element in elements:
        is_candidate = (
            element.has_headline
            and text_length(element)
            and 1 < element.end - element.first < len(weights)
        )
        if is_candidate and (
            element.is_named_article or 3 * text_length(element) > 2 * prefix_sums[-1]
        ):
            return element
    return None


def _parse_html(page: str) -> tuple[str, list[Line], list[_Element]]:
    """Return the title, all visible lines, and the block elements (children before parents)."""
    title = ""
    lines = []
    block_elements = []
    text_parts = []
    link_parts = []
    stack = [_Element("", 0)]
    open_tag_counts = Counter()

    def flush_line() -> None:
        if text := " ".join("".join(text_parts).split()):
            link_length = len(" ".join("".join(link_parts).split()))
            is_mostly_links = (
                3 * link_length > 2 * len(text) and not open_tag_counts["h1"]
            )
            lines.append(Line(text, is_mostly_links, _get_container(stack[-1])))
        text_parts.clear()
        link_parts.clear()

    def close_tag(tag: str) -> None:
        while open_tag_counts[tag]:
            element = stack.pop()
            open_tag_counts[element.tag] -= 1
            element.end = len(lines)
            stack[-1].has_headline |= element.has_headline
            if element.tag in _BLOCK_TAGS:
                block_elements.append(element)
            if element.tag == tag:
                break

    parts = [None] * 5 + _MARKUP_RE.split(page)
    for raw_text_tag, content, closing_slash, tag, attributes, text in zip(
        *[iter(parts)] * 6, strict=True
    ):
        if raw_text_tag and raw_text_tag.lower() == "title":
            title = title or content
        elif tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                flush_line()
                if tag != "br":
                    close_tag("p")
            if closing_slash or tag in ("a", "li", "td") and stack[-1].tag == tag:
                close_tag(tag)
            attributes = {
                name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)
            }
            if not closing_slash and tag not in _VOID_TAGS and "/" not in attributes:
                in_article = open_tag_counts["article"] > 0
                stack.append(
                    _build_element(tag, attributes, len(lines), stack[-1], in_article)
                )
                open_tag_counts[tag] += 1
        if text and not stack[-1].is_silent:
            text_parts.append(_unescape_html(text))
            if open_tag_counts["a"]:
                link_parts.append(text_parts[-1])
    flush_line()
    while len(stack) > 1:
        close_tag(stack[-1].tag)
    return title, lines, block_elements


def _build_element(
    tag: str, attributes: dict, first_line: int, parent: _Element, in_article: bool
) -> _Element:
    element = _Element(tag, first_line, has_headline=tag in ("h1", "main"))
    element.container = None if tag in _CONTAINER_TAGS else _get_container(parent)
    element.is_silent = parent.is_silent or tag in _NON_TEXT_TAGS
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(key, "").strip("\"'") for key in ("class", "id", "role")
        )
        boilerplate_markers |= _BOILERPLATE_KEYWORDS & set(
            map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names))
        )
        style = attributes.get("style", "").lower().replace(" ", "")
        element.is_silent |= "hidden" in attributes or "display:none" in style
        element.is_silent |= bool(boilerplate_markers) and tag not in _BLOCK_TAGS
        element.is_named_article = not _ARTICLE_NAMES.isdisjoint(names.lower().split())
    # A header inside an article holds its headline, so it is not boilerplate.
    element.is_furniture = bool(
        boilerplate_markers - {"header"} if in_article else boilerplate_markers
    )
    return element


def _get_container(element: _Element) -> _Element:
    return element.container or element


def _unescape_html(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric ones without parsing them."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
