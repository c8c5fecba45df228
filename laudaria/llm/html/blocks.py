"""Segment HTML into flat text blocks and compute shallow features for each (Kohlschuetter et al., 2010)."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags, grouped by how they affect text segmentation.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset({"script", "style"})
_IGNORED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noframes noscript object select svg template textarea title video".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class/id/role keywords that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo"
    " cookie cookies copyright dialog discussion disqus foot footer gdpr header legal login masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup related replies reply respond search share"
    " sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:]]>|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""",
    re.IGNORECASE,
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_QUOTED_VALUE_RE = re.compile(r""""[^"]*"|'[^']*'""")
# Captures at most 8 digits. Longer numbers are invalid code points and may exceed Python's int conversion limit.
_NUMERIC_CHARREF_RE = re.compile(r"&#0*+(\d{0,8})\d*")


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    furniture: bool = False
    named_content: bool = False
    content: bool = False  # this element or an ancestor is marked as content
    words: int = 0  # non-link words in this element and its descendants
    paragraphs: int = (
        0  # non-link words in the non-boilerplate blocks it directly contains
    )
    has_headline: bool = False
    in_lead: bool = False
    in_story: bool = False

    @property
    def container(self) -> "_Element":
        """The element that groups this element's text with its sibling paragraphs."""
        is_container = self.name in (
            "",
            "article",
            "body",
            "div",
            "main",
            "section",
            "td",
        )
        return self if is_container else self.parent


class _TextBlock(NamedTuple):
    text: str
    words: int
    linked: int
    element: _Element


class BlockFeatures(NamedTuple):
    """Classifier features for a text block. Neighbour features are zero at the page boundaries."""

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    is_headline: float
    in_furniture: float
    # 1 inside an element marked as content, -1 outside, 0 if the page has no such element.
    marked_content: float
    # Whether the block is inside the lead element, which directly contains the most body text.
    in_lead: float
    # Whether the block is inside the nearest element enclosing the lead that is marked as content or contains
    # the headline. Boilerplate blocks are excluded, except for the headline itself.
    in_story: float


def extract_text_blocks(page: str | None) -> list[tuple[str, BlockFeatures]]:
    """Return (text, features) per block in page order, with entities decoded and whitespace collapsed.

    Malformed markup is tolerated. Comments, scripts, styles, form controls and hidden elements are skipped.
    """
    elements = [_Element("", None)]
    blocks = list(_parse_blocks(page or "", elements))
    _propagate_roles_and_counts(elements, blocks)
    has_marked_content = any(
        block.element.content and not block.element.furniture for block in blocks
    )
    shallow_features = [
        (0, 0),
        *((block.words, block.linked / block.words) for block in blocks),
        (0, 0),
    ]
    return [
        (
            block.text,
            BlockFeatures(
                *current_features,
                *previous_features,
                *next_features,
                block.element.name == "h1",
                block.element.furniture,
                (1 if block.element.content else -1) * has_marked_content,
                block.element.in_lead,
                block.element.in_story
                and (block.element.name == "h1" or not block.element.furniture),
            ),
        )
        for block, previous_features, current_features, next_features in zip(
            blocks, shallow_features, shallow_features[1:], shallow_features[2:]
        )
    ]


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is_closing, attributes).

    The tag name is empty for comments, ignored tags and the end of input.
    """
    position, unclosed_tags = 0, set()
    while tag := _MARKUP_RE.search(page, position):
        name = (tag[2] or "").lower()
        attributes = tag[3] or ""
        text = page[position : tag.start()]
        position = tag.end()
        yield text, "" if name in _IGNORED_TAGS else name, bool(tag[1]), attributes
        if (
            name in _IGNORED_TAGS
            and name not in unclosed_tags
            and not tag[1]
            and not attributes.endswith("/")
        ):
            if end_tag := re.compile(rf"</{name}(?![^\s/>])", re.IGNORECASE).search(
                page, position
            ):
                position = end_tag.start()
            elif name in _RAW_TEXT_TAGS:
                return
            else:
                unclosed_tags.add(name)
    yield page[position:], "", False, ""


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class/id/role/itemprop keywords and whether it is hidden."""
    keywords = frozenset(
        word.lower()
        for value in _NAME_ATTRIBUTE_RE.findall(attributes)
        for word in _NAME_WORD_RE.findall(value)
    )
    tokens = _QUOTED_VALUE_RE.sub("", attributes).replace("=", "= ").lower().split()
    has_hidden_attribute = (
        any(token in ("hidden", "hidden=") for token in tokens)
        and "=hidden" not in attributes.lower()
    )
    return keywords, has_hidden_attribute or bool(_HIDDEN_STYLE_RE.search(attributes))


def _parse_blocks(page: str, elements: list[_Element]) -> Iterator[_TextBlock]:
    """Yield the page's text blocks and append its block-level elements to `elements`, parents first."""
    current, open_counts, hidden_root = elements[0], Counter(), None
    text_parts, link_words, in_link = [], 0, False

    def close_element() -> None:
        nonlocal current, hidden_root
        open_counts[current.name] -= 1
        hidden_root = None if hidden_root is current else hidden_root
        current = current.parent

    for text, name, is_closing, attributes in (
        *_tokenize_html(page),
        ("", "html", True, ""),
    ):
        if text and not hidden_root:
            text_parts.append(
                html.unescape(_NUMERIC_CHARREF_RE.sub(_truncate_charref, text))
                if "&" in text
                else text
            )
            link_words += len(text_parts[-1].split()) if in_link else 0
        if name == "br":
            text_parts.append(" ")
        if name in ("", "br"):
            continue
        in_link = (
            not is_closing and "href" in attributes.lower() if name == "a" else in_link
        )
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        forces_new_block = name not in _VOID_TAGS and (
            is_hidden or not keywords.isdisjoint(_AD_KEYWORDS)
        )
        if name in _INLINE_TAGS and not forces_new_block and not open_counts[name]:
            continue

        if words := "".join(text_parts).split():
            yield _TextBlock(
                " ".join(words), len(words), min(link_words, len(words)), current
            )
        text_parts, link_words = [], 0
        if is_closing:
            in_link = in_link and name not in ("li", "nav", "p", "td")
            target_open_count = open_counts[name] - 1
            while 0 <= target_open_count < open_counts[name]:
                close_element()
            continue
        while name not in _INLINE_TAGS and (
            current.name == "p"
            or current.name in _IMPLIED_END_TAGS.get(name, "").split()
        ):
            close_element()
        if name not in _VOID_TAGS:
            keywords = frozenset() if name in ("html", "body") else keywords
            is_content = name in _CONTENT_TAGS or not keywords.isdisjoint(
                _CONTENT_KEYWORDS
            )
            is_boilerplate = name in _BOILERPLATE_TAGS or not keywords.isdisjoint(
                _BOILERPLATE_KEYWORDS
            )
            current = _Element(name, current, is_boilerplate, is_content)
            elements.append(current)
            open_counts[name] += 1
            hidden_root = hidden_root or (current if is_hidden else None)


def _truncate_charref(match: re.Match) -> str:
    return f"&#0{match[1]}" if len(match[0]) > len("&#") else match[0]


def _propagate_roles_and_counts(
    elements: list[_Element], blocks: list[_TextBlock]
) -> None:
    """Aggregate word counts up the element tree and propagate role flags down it."""
    for block in blocks:
        block.element.words += block.words - block.linked
    for element in reversed(elements[1:]):
        element.has_headline |= element.name in ("h1", "main") and element.words > 0
        element.parent.has_headline |= element.has_headline
        element.parent.words += element.words
    for element in elements[1:]:
        # A wrapper around the whole article is not boilerplate, regardless of its class or id.
        wraps_article = element.has_headline and 2 * element.words > elements[0].words
        is_boilerplate = element.furniture and (
            element.name == "header" or not wraps_article
        )
        element.furniture = is_boilerplate or element.parent.furniture
        element.content = element.parent.content or (
            element.named_content and not element.furniture
        )

    for block in blocks:
        block.element.container.paragraphs += (
            0 if block.element.furniture else block.words - block.linked
        )
    lead = max(
        elements,
        key=lambda node: node.paragraphs
        * (1 + 2 * node.has_headline)
        * (1 + 2 * node.content),
    )
    article_root = lead
    while article_root and not (
        article_root.has_headline or article_root.named_content
    ):
        article_root = article_root.parent
    lead.in_lead = (article_root or lead).in_story = True
    for element in elements[1:]:
        element.in_lead |= element.parent.in_lead
        element.in_story |= element.parent.in_story
