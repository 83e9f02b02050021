"""Parse a web page into a tree of block elements, with the text between their tags as leaf nodes."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TAGS = frozenset("""
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
""".split())

# Elements whose content is not rendered as visible text.
IGNORED_TAGS = frozenset("""
    audio canvas iframe noscript object script select style svg template textarea title video
""".split())

# Keywords in class, id and role attributes, grouped by the page section they indicate.
CUE_WORDS = {
    "article": "article content entry main post story text body prose".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip".split(),
    "header": "header masthead topbar logo head".split(),
    "footer": "footer foot copyright legal contentinfo colophon imprint".split(),
    "sidebar": "sidebar side aside widget complementary related recommended popular trending rail teaser".split(),
    "notice": "notice cookie cookies consent gdpr alert modal popup overlay dialog disclaimer paywall".split(),
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner".split(),
    "form": "newsletter subscribe signup login search form".split(),
    "sharing": "share sharing social tags".split(),
    "comments": "comment comments commentlist discussion replies reply respond responses feedback".split(),
}

_WORD_TO_CUE = {word: cue for cue, words in CUE_WORDS.items() for word in words}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CELL_TAGS = {"td", "th", "p"}
# Elements with optional end tags that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}


@dataclass
class Node:
    """An HTML element, or a text block if ``text`` is set. Counts include all descendants."""

    tag: str
    parent: int
    depth: int
    cues: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    paragraphs: int = 0
    has_headline: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order (parents first), with the root at index 0. Tolerates malformed input."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<!_["))
    builder.close()
    builder.end_text_block()
    nodes = builder.nodes
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.paragraphs += node.tag == "p"
        parent.has_headline |= node.has_headline
    return nodes


def describe_nodes(nodes: list[Node]) -> list[tuple]:
    """Return a tuple of model features per node. Equivalent nodes give equal tuples; see :func:`feature_names`."""
    page_chars = nodes[0].chars - nodes[0].link_chars + 1
    headline_index = max(
        (i for i, node in enumerate(nodes) if node.tag == "h1"), default=None
    )
    return [
        (
            node.tag,
            nodes[node.parent].tag,
            min(node.chars.bit_length() // 2, 6),
            4 * node.link_chars // (node.chars or 1),
            4 * (node.chars - node.link_chars) // page_chars,
            min(node.paragraphs, 3),
            (
                "none"
                if headline_index is None
                else (
                    "inside"
                    if node.has_headline
                    else "below" if i < headline_index else "above"
                )
            ),
            node.cues,
        )
        for i, node in enumerate(nodes)
    ]


def feature_names(features: tuple) -> list[str]:
    """Convert a feature tuple from :func:`describe_nodes` into the node's active feature names."""
    tag, parent_tag, size, link_density, text_share, paragraphs, headline, cues = (
        features
    )
    if tag == "#text":
        return [
            "text",
            f"text in={parent_tag}",
            f"text size={size}",
            f"text links={link_density}",
        ]
    return [
        "element",
        f"tag={tag}",
        f"in={parent_tag}",
        f"size={size}",
        f"links={link_density}",
        f"share={text_share}",
        f"paragraphs={paragraphs}",
        f"headline={headline}",
        *(f"cue={cue}" for cue in sorted(cues)),
    ]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#page", parent=0, depth=0)]
        self._open, self._open_tags = [0], Counter()
        self._unseen: list[str] = []
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IGNORED_TAGS:
            self._unseen.append(tag)
        elif self._unseen:
            return
        elif tag in BLOCK_TAGS:
            self.end_text_block()
            while self.nodes[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_innermost()
            self.nodes.append(
                Node(
                    tag,
                    self._open[-1],
                    len(self._open),
                    _extract_cues(attrs),
                    has_headline=tag == "h1",
                )
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_text_block()

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen:
                del self._unseen[-1 - self._unseen[::-1].index(tag) :]
        elif tag in BLOCK_TAGS:
            self.end_text_block()
            self._in_link = False
            target_open_count = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > target_open_count:
                self._close_innermost()
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._link_chars += len(data) if self._in_link else 0

    def end_text_block(self) -> None:
        """Flush any text buffered since the last block tag into a leaf node."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                counts = {
                    "chars": len(text),
                    "link_chars": min(self._link_chars, len(text)),
                }
                self.nodes.append(
                    Node("#text", self._open[-1], len(self._open), text=text, **counts)
                )
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> None:
        self._open_tags[self.nodes[self._open.pop()].tag] -= 1


def _extract_cues(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    cues = set()
    for name, value in attributes:
        if name in ("class", "id", "role"):
            cues.update(
                _WORD_TO_CUE.get(word.lower())
                for word in _NAME_WORD_PATTERN.findall(value or "")
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in (value or "").replace(" ", "")
        ):
            cues.add("hidden")
    return frozenset(cues - {None})
