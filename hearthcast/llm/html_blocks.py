"""Split an HTML page into leaf text blocks and extract features from each block's ancestors and text."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import filterfalse, pairwise
from operator import attrgetter
from typing import NamedTuple, Self

# Tags that start a new block, followed by those that are void and those that a sibling implicitly closes.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(["hr"])
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS - {"button", "label"}}

# A heading such as "3 comments" opens an implicit section, closed by the next heading of equal or higher rank.
_HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
_CLOSED_BY |= {
    f"under {tag}": set(_HEADINGS[: rank + 1]) for rank, tag in enumerate(_HEADINGS)
}
_SECTION_TITLE_RE = re.compile(
    r"[\W\d]*+(?:(?P<comments>(?:(?:reader|user|no|one) )?(?:comments?|replies|kommentare|commentaires|comentarios)"
    r"|leave a (?:reply|comment))|(?P<related>(?:related|more|popular|recent) (?:articles|posts|stories|news)"
    r"|you m(?:ay|ight) also like))[\W\d]*",
    re.IGNORECASE,
)

# Inline elements whose text is skipped if they are ads or hidden, without splitting the enclosing block.
_INLINE_TAGS = frozenset("a b em font i ins small span strong sup".split())

# Elements that provide structure within an article rather than act as its container.
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure ol section table tbody tr ul".split()
)

# Keywords in tag names, classes, ids and roles that hint at an element's purpose.
_HINT_WORDS = {
    "article": "article main",
    "content": "content entry post story text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright legal colophon",
    "aside": "aside sidebar side rail widget complementary related recommended popular trending share social tags",
    "byline": "byline meta author",
    "notice": "cookie cookies consent gdpr notice alert banner modal popup dialog overlay disclaimer paywall",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form button label fieldset search login signup subscribe newsletter",
    "comment": "comment comments reply replies respond responses discussion disqus feedback",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
BOILERPLATE_HINTS = frozenset(_HINT_WORDS) - {"article", "content"}

# Matches a hint keyword with an optional location prefix or container suffix, as in "leftsidebar" and "adbox".
_HINT_WORD_RE = re.compile(
    rf"(?:top|bottom|left|right|site|page|main|post|user|reader)??({'|'.join(_HINT_BY_WORD)})"
    r"(?:area|bar|block|box|container|list|section|slot|unit|wrap|wrapper)?"
)
# Matches names that describe a state or topic rather than a purpose, e.g. "has-sidebar", "comments-open", "tag-social".
_STATE_NAME_RE = re.compile(
    r"(?i)(?:has|no|is|with|without|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, an element whose content is never rendered as text, a tag, or a declaration.
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|noscript|template|textarea|select|svg|iframe|video|audio|canvas|object)"
    rf"(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden(?=[\s=]|$)|display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=["']?true"""
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Phrases that are common in short boilerplate and rare in articles.
_BOILERPLATE_PHRASE_RE = re.compile(
    r"©|cookie|privacy|rights reserved|copyright|subscri|newsletter|sign (?:up|in)|log in|advert|sponsor"
    r"|comment|repl(?:y|ies)|says:|wrote:|posted |share |follow us|read more|related"
)
_BOILERPLATE_PHRASE_CHARS = 200

# A block's relation to the previous block: sibling, one level apart, several levels apart, or in another region.
N_RELATIONS = 4

_BLOCKS_PER_FORM = 5
_PROSE_CHARS = 80
_OPENING_BLOCKS = 10


def _extract_hints(tag: str, attributes: str) -> set[str]:
    """Infer hints about an element's purpose from its tag and attributes."""
    if not attributes and "-" not in tag:
        return {_HINT_BY_WORD[tag]} if tag in _HINT_BY_WORD else set()
    names = [
        name.strip("\"'")
        for value in _NAME_ATTRIBUTE_RE.findall(attributes)
        for name in value.split()
    ]
    words = _NAME_WORD_RE.findall(
        " ".join([tag, *filterfalse(_STATE_NAME_RE.fullmatch, names)])
    )
    hints = {
        _HINT_BY_WORD[match[1]]
        for word in words
        if (match := _HINT_WORD_RE.fullmatch(word.lower()))
    }
    return hints | {"notice"} if _HIDDEN_ATTRIBUTE_RE.search(attributes) else hints


def _is_hidden_or_ad(tag: str, attributes: str) -> bool:
    if tag not in _INLINE_TAGS or not attributes or attributes.endswith("/"):
        return False
    return bool(_HIDDEN_ATTRIBUTE_RE.search(attributes)) or "advert" in _extract_hints(
        tag, attributes
    )


@dataclass(eq=False, slots=True)
class Element:
    """An open HTML element with the hints inherited from its ancestors.

    Attributes:
        hints: the combined hints of this element and all its ancestors.
        nearest: the hints of ``region``, the closest element (self or ancestor) with hints of its own.
    """

    tag: str
    attributes: str
    parent: Self | None
    depth: int
    hints: frozenset[str]
    nearest: frozenset[str]
    region: Self | None

    def child(self, tag: str, attributes: str) -> Self:
        # Ignore classes on <body>, which describe the whole page layout, as in "left-sidebar".
        own_hints = _extract_hints(tag, attributes) if tag != "body" else set()
        element = Element(
            tag, attributes, self, self.depth + 1, self.hints, self.nearest, self.region
        )
        if own_hints:
            element.hints, element.nearest, element.region = (
                self.hints | own_hints,
                frozenset(own_hints),
                element,
            )
        return element

    def common_ancestor(self, other: Self) -> Self:
        node = self
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth > other.depth
                else (node, other.parent)
            )
        return node

    def regions(self) -> set[tuple[str, str]]:
        """Return the tag and attributes of every element that contributes a hint to this one."""
        signatures, region = set(), self.region
        while region:
            signatures.add((region.tag, region.attributes))
            region = region.parent.region
        return signatures

    def boilerplate_hints(self, wrappers: set[tuple[str, str]]) -> frozenset[str]:
        """Return the boilerplate hints of ``region``, unless its markup matches one of the article's ``wrappers``."""
        if self.region and (self.region.tag, self.region.attributes) in wrappers:
            return frozenset()
        return self.nearest & BOILERPLATE_HINTS

    def lies_in(self, container: Self | None, levels: int) -> bool:
        ancestor = self
        while levels and ancestor is not container:
            ancestor, levels = ancestor.parent, levels - 1
        return ancestor is container


class Block(NamedTuple):
    """A run of text uninterrupted by block-level elements."""

    text: str
    link_chars: int
    element: Element


def _assign_section(element: Element, text: str) -> Element:
    """Wrap a heading that introduces boilerplate in an implicit section. Return other elements unchanged."""
    if element.tag in _HEADINGS[1:] and (match := _SECTION_TITLE_RE.fullmatch(text)):
        return element.parent.child(
            f"under {element.tag}", f"class={match.lastgroup}"
        ).child(element.tag, "")
    return element


def parse_leaf_blocks(html: str) -> list[Block]:
    """Parse a page into ordered blocks, decoding entities and collapsing whitespace. Tolerates malformed HTML."""
    element = root = Element("body", "", None, 0, frozenset(), frozenset(), None)
    root.parent = root
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    open_tags = Counter()
    skip_stack = []
    parts = _MARKUP_RE.split(html.removeprefix("\ufeff")) + [None, "", "hr", ""]

    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not skip_stack:
            fragments.append(unescape(text))
            link_chars += in_link and len(text)
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        # Treat a custom element as a block if its name has a boilerplate hint, as in <cookie-banner>.
        if tag not in _BLOCK_TAGS and not (
            tag and "-" in tag and _extract_hints(tag, "") & BOILERPLATE_HINTS
        ):
            if skip_stack and tag == skip_stack[0]:
                skip_stack[-1:] = [] if closing else [tag, tag]
            elif not skip_stack and not closing and _is_hidden_or_ad(tag, attributes):
                skip_stack = [tag]
            continue

        if fragments and (block_text := " ".join("".join(fragments).split())):
            element = _assign_section(element, block_text)
            blocks.append(Block(block_text, link_chars, element))
        fragments, link_chars, skip_stack = [], 0, []
        if closing and open_tags[tag]:
            in_link, n_remaining = False, open_tags[tag] - 1
            while open_tags[tag] > n_remaining:
                open_tags[element.tag] -= 1
                element = element.parent
        elif not closing:
            while tag in _CLOSED_BY.get(element.tag, ()):
                open_tags[element.tag] -= 1
                element = element.parent
            if tag not in _VOID_TAGS:
                open_tags[tag] += 1
                element = element.child(tag, attributes)
    return blocks


def _find_article_wrappers(blocks: list[Block]) -> set[tuple[str, str]]:
    """Find regions that wrap the article despite boilerplate hints, as emitted by page builders and some frameworks.

    This covers a form around the whole page and, when every ``h1`` has a boilerplate hint, the first
    container that encloses an ``h1`` and two prose paragraphs shortly after it.
    """
    all_in_form = len(blocks) > _BLOCKS_PER_FORM and all(
        "form" in block.element.hints for block in blocks
    )
    wrappers = (
        blocks[0].element.common_ancestor(blocks[-1].element).regions()
        if all_in_form
        else set()
    )
    h1_windows = [
        blocks[i : i + _OPENING_BLOCKS]
        for i, block in enumerate(blocks)
        if block.element.tag == "h1"
    ]
    if all(title.element.hints & BOILERPLATE_HINTS for title, *_ in h1_windows):
        for title, *next_blocks in h1_windows:
            prose = [
                block.element
                for block in next_blocks
                if len(block.text) - block.link_chars >= _PROSE_CHARS
            ]
            container = (
                title.element.common_ancestor(prose[1]) if len(prose) > 1 else None
            )
            if container and container.region and "header" not in container.hints:
                return wrappers | container.regions()
    return wrappers


def _find_main_container(
    blocks: list[Block], common_ancestors: list[Element], wrappers: set[tuple[str, str]]
) -> Element | None:
    """Find the container with the most non-link text outside boilerplate regions.

    ``common_ancestors`` has one entry per pair of adjacent blocks. Text inside an article element is weighted
    higher, as is the container of the first text after the last ``h1``, since the site name comes earlier.
    """
    scores, lead_container, after_title = Counter(), None, False
    for i, (text, link_chars, element) in enumerate(blocks):
        if not element.boilerplate_hints(wrappers) and "comment" not in element.hints:
            candidates = [
                *common_ancestors[max(i - 1, 0) : i + 1],
                *filter(None, [element.region]),
            ]
            container = max(candidates, key=attrgetter("depth"), default=element)
            while (
                container.tag in _TEXT_STRUCTURE_TAGS
                and container.region is not container
                and container.parent.tag != "body"
            ):
                container = container.parent
            scores[container] += max(len(text) - link_chars, 0) * (
                4 if "article" in element.hints else 1
            )
            if after_title and element.tag != "h1":
                lead_container = container
            after_title = element.tag == "h1"
    return max(
        scores,
        key=lambda container: scores[container]
        * (5 if container is lead_container else 1),
        default=None,
    )


def extract_block_traits(blocks: list[Block]) -> tuple[list[tuple], list[int]]:
    """Return each block's traits (the input to ``features``) and its relation to the previous block."""
    adjacent_pairs = list(pairwise(block.element for block in blocks))
    common_ancestors = [prev.common_ancestor(curr) for prev, curr in adjacent_pairs]
    relations = [0] * bool(blocks)
    for (prev, curr), ancestor in zip(adjacent_pairs, common_ancestors):
        distance = max(prev.depth + curr.depth - 2 * ancestor.depth - 2, 0)
        relations.append(min(distance, 2) if prev.region is curr.region else 3)

    container = _find_main_container(
        blocks, common_ancestors, _find_article_wrappers(blocks)
    )
    # Hints inherited by the main container itself come from a page-level wrapper.
    wrapper_hints, wrappers = (
        (container.hints & BOILERPLATE_HINTS, container.regions())
        if container
        else (frozenset(), set())
    )
    # A main container with an h1 is usually the whole article. Without one, the article may continue in its siblings.
    contains_title = any(
        block.element.tag == "h1" and block.element.lies_in(container, 5)
        for block in blocks
    )
    has_article = any("article" in block.element.hints for block in blocks)
    traits = []
    side = "above"
    for text, link_chars, element in blocks:
        if element.lies_in(container, 5):
            position, side = "body", "below"
        elif container and element.lies_in(container.parent, 2):
            position = "beside" if contains_title else side
        else:
            position = "far"
        hints = element.hints - wrapper_hints | element.boilerplate_hints(wrappers)
        has_boilerplate_phrase = len(text) <= _BOILERPLATE_PHRASE_CHARS and bool(
            _BOILERPLATE_PHRASE_RE.search(text.lower())
        )
        text_traits = (
            min(len(text).bit_length(), 9),
            min(3 * link_chars // len(text), 2),
            text[-1] in ".!?",
            has_boilerplate_phrase,
        )
        traits.append(
            (
                element.tag,
                element.parent.tag,
                hints,
                has_article,
                position,
                *text_traits,
            )
        )
    return traits, relations


def features(traits: tuple) -> list[str]:
    """Convert a block's traits to feature names."""
    (
        tag,
        parent_tag,
        hints,
        has_article,
        position,
        length_bucket,
        link_density_bucket,
        ends_sentence,
        has_boilerplate_phrase,
    ) = traits
    zone = "inside" if "article" in hints else "outside" if has_article else "unmarked"
    context = f"{zone},{'plain' if BOILERPLATE_HINTS.isdisjoint(hints) else 'hinted'}"
    return [
        *(f"under={hint}" for hint in sorted(hints)),
        *(f"under={hint},{zone},{tag}" for hint in hints & {"header"}),
        *(
            f"under={hint},content={'content' in hints},{tag}"
            for hint in hints & {"header"}
        ),
        f"setting={context}",
        f"tag={tag}",
        f"tag={tag},{position}",
        f"parent={parent_tag}",
        f"place={position},{context}",
        f"length={length_bucket},{context}",
        f"links={link_density_bucket}",
        f"sentence={ends_sentence},{zone}",
        f"stock={has_boilerplate_phrase},{position}",
    ]
