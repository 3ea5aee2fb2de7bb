"""A lenient, linear-time HTML tokenizer that emits tag and text tokens."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

# Elements whose content is code or is otherwise not rendered as page text.
_NON_RENDERED_TAGS = "iframe noscript script style template textarea title".split()
# Elements that have no content and no closing tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that continue a block of text. All others end it.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Block elements used for prose and for page layout, respectively.
PROSE_TAGS = frozenset(
    "blockquote br dd dl dt figcaption figure h header li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset("article body div hr main section table td th tr".split())
# Elements implicitly closed by a sibling with the same tag.
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe".split()
)
BOILERPLATE = "furniture"
_ARTICLE_FRACTION_THRESHOLD = 0.25

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({'|'.join(_NON_RENDERED_TAGS)})(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
# Names such as "has-sidebar" describe a wrapper of the article, not the sidebar.
_ATTRIBUTE_KEYWORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([a-z]+)"
)


class Token(NamedTuple):
    """A tag or the text between two tags. ``feature`` is the lookup key for its weight."""

    offset: int
    feature: str
    size: int
    text: str | None = None
    ends_block: bool = False


@dataclass(eq=False, slots=True)
class _Element:
    """A parsed HTML element.

    ``in_margin`` flags boilerplate by tag name only; ``is_furniture`` also considers attributes.
    """

    name: str = ""
    kind: str = "body"
    parent: "_Element | None" = None
    block: str = "body"
    in_link: bool = False
    in_article: bool = False
    in_margin: bool = False
    is_furniture: bool = False
    has_title: bool = False
    words: int = 0


def _normalize_tag_name(name: str) -> str:
    """Map a tag name to a fixed vocabulary to bound the number of features."""
    if name in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return "h"
    return (
        name
        if name in INLINE_TAGS or name in PROSE_TAGS or name in _LAYOUT_TAGS
        else "other"
    )


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in ("html", "body", "main"):
        return False
    markers = {name} & _BOILERPLATE_TAGS
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if attribute in ("class", "id", "role"):
            markers |= _BOILERPLATE_KEYWORDS.intersection(
                _ATTRIBUTE_KEYWORD_PATTERN.findall(value)
            )
        elif attribute == "hidden" or "display:none" in value.replace(" ", ""):
            return True
    # A header inside an article contains its title, so it is not boilerplate.
    return bool(markers - {"header"} if in_article else markers)


class _ElementTree:
    """A page's elements in document order, with missing closing tags inferred."""

    def __init__(self):
        self.current = _Element()
        self._elements = [self.current]
        self._open = Counter()

    def close(self, name: str) -> _Element:
        """Close the innermost matching element. An unmatched tag becomes an empty element."""
        while self._open[name]:
            element, self.current = self.current, self.current.parent
            self._open[element.name] -= 1
            if element.name == name:
                return element
        return self._add(name, "")

    def open(self, name: str, attributes: str) -> _Element:
        if name not in INLINE_TAGS and name != "br" and self.current.block == "p":
            self.close("p")
        if name in _SIBLING_CLOSED_TAGS and name in (
            self.current.name,
            self.current.block,
        ):
            self.close(name)
        element = self._add(name, attributes)
        if name not in _VOID_TAGS and not attributes.endswith("/"):
            self.current = element
            self._open[name] += 1
        return element

    def count(self, n_words: int) -> None:
        element = self.current
        if not (element.in_link or element.in_margin or element.block == "h"):
            element.words += n_words

    def settle(self) -> None:
        """Identify the article element and propagate boilerplate flags to descendants.

        The article is the smallest element containing the title and enough of the page's prose.
        It and its ancestors are never boilerplate, regardless of their tags or attributes.
        """
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.words += element.words
            element.parent.has_title |= element.has_title
        min_words = max(_ARTICLE_FRACTION_THRESHOLD * root.words, 1)
        candidates = [
            elem
            for elem in reversed(elements)
            if elem.has_title and elem.words >= min_words
        ]
        element = min(candidates, key=lambda elem: elem.words, default=None)
        if element and not element.in_article:
            element.kind = "article"
        while element:
            element.is_furniture, element = False, element.parent
        for element in elements:
            element.is_furniture |= element.parent.is_furniture

    def _add(self, name: str, attributes: str) -> _Element:
        parent = self.current
        is_boilerplate = _is_boilerplate(
            name, attributes, parent.in_article or self._open["main"] > 0
        )
        element = _Element(
            name,
            _normalize_tag_name(name),
            parent,
            block=parent.block if name in INLINE_TAGS else _normalize_tag_name(name),
            in_link=parent.in_link or name == "a",
            in_article=parent.in_article or name == "article",
            # Some sites wrap the whole page in a form.
            in_margin=parent.in_margin
            or (is_boilerplate and name in _BOILERPLATE_TAGS and name != "form"),
            is_furniture=is_boilerplate,
            has_title=name in ("h1", "main"),
        )
        self._elements.append(element)
        return element


def _unescape_html(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric ones with U+FFFD.

    These can exceed Python's integer conversion limit and do not represent a character anyway.
    """
    return html.unescape(
        _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _iter_parse_events(
    page: str, tree: _ElementTree
) -> Iterator[tuple[int, _Element, str | bool]]:
    """Yield ``(offset, element, text)`` for text and ``(offset, element, is_opening)`` for tags."""
    end = 0
    for match in chain(_MARKUP_PATTERN.finditer(page), [None]):
        if text := _unescape_html(page[end : match.start() if match else None]):
            tree.count(len(text.split()))
            yield end, tree.current, text
        if match:
            end, (_, closing, name, attributes) = match.end(), match.groups()
            if name and closing:
                yield match.start(), tree.close(name.lower()), False
            elif name:
                yield match.start(), tree.open(name.lower(), attributes), True


def tokenize(page: str) -> Iterator[Token]:
    """Tokenize an HTML page.

    Within a boilerplate subtree, word tokens carry no text and all tags collapse into one token.
    """
    tree = _ElementTree()
    events = list(_iter_parse_events(page, tree))
    tree.settle()
    for offset, element, payload in events:
        ends_block = element.name not in INLINE_TAGS
        if isinstance(payload, str) and element.is_furniture:
            yield Token(offset, f"word {BOILERPLATE}", len(payload.split()))
        elif isinstance(payload, str):
            enclosing_tag = "a" if element.in_link else element.block
            yield Token(offset, f"word {enclosing_tag}", len(payload.split()), payload)
        elif not element.is_furniture:
            yield Token(offset, f"tag {element.kind}", 1, ends_block=ends_block)
        elif payload and not element.parent.is_furniture:
            yield Token(offset, f"tag {BOILERPLATE}", 1, ends_block=ends_block)
