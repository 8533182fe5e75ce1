"""Parse a web page into leaf text blocks and extract features from each block's ancestors and text."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Void elements have no content, inline elements do not start a block, and hidden elements never render as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp script small source span strike strong style sub sup svg time tt u var wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Ancestor tags that are tracked for each block.
STRUCTURAL_TAGS = frozenset(
    "address article aside blockquote button details dialog div dl fieldset figure footer form h1 h2 h3 head header "
    "main menu nav ol pre section table ul".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Keywords in tag names, classes, ids and roles that indicate an element's purpose.
CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post prose story text".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert aside banner bottom breadcrumb breadcrumbs button byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer form gdpr "
    "header hidden legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond responses search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed any code point.
OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
INCOMPLETE_MARKUP_PATTERN = re.compile("<[a-zA-Z/!?]")
LEGAL_PHRASES = ("©", "rights reserved", "cookies", "privacy policy")


@dataclass(eq=False)
class Element:
    """A block-level element and its inherited context. ``prose`` is the length of non-link text in its subtree."""

    tag: str
    parent: Element | None
    tags: frozenset[str] = frozenset()
    cue: str = "none"
    content: Element | None = None
    clutter: Element | None = None
    prose: int = 0


@dataclass
class Block:
    """The text between two block-level tags, with whitespace collapsed, and its link density."""

    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> float:
        return len(self.text) * (1 - self.link_share)


class _BlockParser(HTMLParser):
    """A lenient block parser that, like a browser, ignores unmatched end tags and infers missing ones."""

    def __init__(self):
        super().__init__()
        self.element = Element("", None)
        self.n_open = Counter()
        self.blocks = []
        self.pieces = []
        self.linked_chars = 0
        self.link_opened_in, self.unshown = None, []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN_TAGS and self.unshown[:1] in ([], [tag]):
            self.unshown.append(tag)
        if self.unshown:
            return
        if tag in INLINE_TAGS:
            if tag == "a" and "href" in dict(attrs):
                self.link_opened_in = self.element
            elif tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        while self.element.tag == "p" or self.element.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.leave()
        if tag not in VOID_TAGS:
            self.enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unshown:
            if tag == self.unshown[-1]:
                self.unshown.pop()
        elif tag == "a":
            self.link_opened_in = None
        elif self.n_open[tag]:
            self.end_block()
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unshown:
            self.pieces.append(data)
            self.linked_chars += len(data.strip()) if self.link_opened_in else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers treat marked sections as comments, whereas the base class raises on unknown section types.
        return self.parse_bogus_comment(start, report)

    def enter(self, tag: str, attrs: list) -> None:
        parent, tokens = self.element, {tag}
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                tokens.update(map(str.lower, NAME_TOKEN_PATTERN.findall(value or "")))
            elif (
                name == "hidden"
                or name == "style"
                and "display:none" in (value or "").replace(" ", "")
            ):
                tokens.add("hidden")
        tags = parent.tags | {tag} if tag in STRUCTURAL_TAGS else parent.tags
        self.element = element = Element(
            tag, parent, tags, parent.cue, parent.content, parent.clutter
        )
        if tag not in ("html", "body"):
            if not tokens.isdisjoint(BOILERPLATE_KEYWORDS):
                element.cue, element.clutter = "clutter", element
            elif not tokens.isdisjoint(CONTENT_KEYWORDS):
                element.cue, element.content = "content", element
        self.n_open[tag] += 1

    def leave(self) -> str:
        closed, self.element = self.element, self.element.parent
        self.element.prose += closed.prose
        self.n_open[closed.tag] -= 1
        if closed is self.link_opened_in:
            self.link_opened_in = None
        return closed.tag

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            link_length = min(self.linked_chars, len(text))
            self.blocks.append(Block(text, self.element, link_length / len(text)))
            self.element.prose += len(text) - link_length
        self.pieces, self.linked_chars = [], 0


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks of a page in document order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    # Drop an unterminated tag or comment, as browsers do. Reparsing it as text would take quadratic time.
    if not INCOMPLETE_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    while parser.element.parent:
        parser.leave()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> Iterator[list[str]]:
    """Yield the feature list for each block of a page."""
    headline = _find_headline(blocks)
    text_length_by_parent = Counter()
    non_boilerplate = {None, *_find_wrappers(blocks, headline)}
    for block in blocks:
        text_length_by_parent[block.element.parent] += (
            block.prose if block.element.clutter in non_boilerplate else 0
        )
    densest = max(text_length_by_parent, key=text_length_by_parent.get, default=None)
    headline_subtree = _Descendants(_find_headline_section(headline))
    densest_subtree = _Descendants(densest)
    candidates = [
        block.element for block in blocks if block.element.clutter in non_boilerplate
    ]
    has_article = any("article" in element.tags for element in candidates)
    default_zone = (
        "outside" if any(element.content for element in candidates) else "unmarked"
    )

    next_position = "before" if headline else "none"
    for block in blocks:
        element, position = block.element, next_position
        if block is headline:
            position, next_position = "at", "after"
        zone = "content" if element.content else default_zone
        if element.clutter not in non_boilerplate:
            zone = "clutter"
        length_feature = f"words:{bisect((1, 3, 7, 15, 31), block.text.count(' '))}"
        link_feature = f"links:{bisect((0.01, 0.3, 0.6, 0.9), block.link_share)}"
        sentence_feature = f"sentence:{block.text[-1] in '.!?…。'}"
        position_features = [
            f"headline:{position}",
            f"section:{position}:{element in headline_subtree}",
            f"densest:{element in densest_subtree}",
        ]
        yield [
            f"zone:{zone}",
            f"cue:{element.cue}",
            f"tag:{element.tag}",
            f"{zone}:{element.tag}:{element.parent is densest}",
            f"article:{has_article}:{'article' in element.tags}",
            f"legal:{zone}:{any(map(block.text.lower().__contains__, LEGAL_PHRASES))}",
            *(f"in:{tag}" for tag in element.tags),
            *(
                f"{zone}:{feature}"
                for feature in (
                    length_feature,
                    link_feature,
                    sentence_feature,
                    *position_features,
                )
            ),
            *position_features,
            link_feature,
        ]


class _Descendants:
    """A subtree membership test, memoised to keep the total cost linear on deeply nested pages."""

    def __init__(self, root: Element | None):
        self.known = {root: True, None: False}

    def __contains__(self, element: Element | None) -> bool:
        path = []
        while element not in self.known:
            path.append(element)
            element = element.parent
        self.known.update(dict.fromkeys(path, self.known[element]))
        return self.known[element]


def _find_headline(blocks: list[Block]) -> Block | None:
    """Return the likely article headline: the first highest-level heading, preferring those in content elements."""

    def sort_key(block: Block) -> tuple:
        element = block.element
        return (
            element.content is None,
            element.tag,
            element.clutter is not None,
            block.link_share > 0.5,
        )

    headings = (block for block in blocks if block.element.tag in ("h1", "h2"))
    return min(
        (
            block
            for block in headings
            if block.element.content or not block.element.clutter
        ),
        key=sort_key,
        default=None,
    )


def _find_headline_section(headline: Block | None) -> Element | None:
    """Return the headline's nearest ancestor that contains more than the headline and its byline."""
    element = headline.element.parent if headline else None
    while (
        element
        and element.parent
        and (element.prose <= len(headline.text) or element is element.clutter)
    ):
        element = element.parent
    return element


def _find_wrappers(blocks: list[Block], headline: Block | None) -> Iterator[Element]:
    """Yield the headline's ancestors that contain most of the page's non-link text.

    On these wrappers, a class name like "with-sidebar" does not indicate boilerplate.
    """
    page_text_length = sum(block.prose for block in blocks)
    element = headline and (headline.element.content or headline.element.parent)
    while element:
        if element.prose > 0.6 * page_text_length:
            yield element
        element = element.parent
