"""Parse an HTML page into text blocks, each attached to a node in the page's layout tree.

A node represents all elements with the same path of tags, classes and ids, such as all paragraphs
of an article. Identical paths across a site's pages map to the same node in the site style tree.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in text extraction.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies search share sharing sidebar social sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe the page, not the element: "has-sidebar", "tag-cookies".
STATE_PREFIXES = ("has-", "no-", "with-", "without-", "tag-", "category-")

_OUTSIDE_ARTICLE_WEIGHT = 0.2
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_PATTERN = re.compile("[a-z]+")
_MAX_PATH_LABELS = 4


@dataclass(eq=False)
class Node:
    """A layout node representing all elements on a page with the same DOM path."""

    key: int = 0
    path: tuple[str, ...] = ()
    parent: "Node | None" = None
    is_furniture: bool = False
    is_prose: bool = False
    in_article: bool = False
    in_main: bool = False
    # Article body text: descends from an <article> through elements with no class or id.
    is_authored: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    children: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    branch_chars: int = 0
    weight: float = 1.0

    def style(self) -> int:
        """Hash the child layout of the nearest template (non-prose) node on this page."""
        template_node = self
        while template_node.is_prose:
            template_node = template_node.parent
        return _hash(" ".join(template_node.children))


class _Element(NamedTuple):
    tag: str
    block_tag: str
    node: Node
    siblings: Counter
    is_unread: bool
    is_link: bool


def extract_text_blocks(html: str) -> list[tuple[Node, str]]:
    """Extract text blocks in document order, decoding HTML entities and collapsing whitespace.

    Each node's ``weight`` (0-1) scores how likely it is to be main content, based on its markup.
    Malformed markup is repaired only as needed for text extraction.
    """
    parser = _PageParser()
    # HTML treats marked sections as comments, but some parser versions reject unknown ones.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    _assign_weights(list(parser.nodes.values()))
    return parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Node()
        self.nodes: dict[tuple, Node] = {(): root}
        self.blocks: list[tuple[Node, str]] = []
        self._open = [_Element("", "", root, Counter(), False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        tokens, hidden = _parse_attributes(dict(attrs)) if attrs else ((), False)
        enclosing = self._open[-1]
        ignored = enclosing.is_unread or hidden or tag in IGNORED_TAGS
        if ignored or not (
            tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS or "-" in tag
        ):
            ignored = ignored or (
                enclosing.block_tag != "pre"
                and not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
            )
            element = _Element(
                tag, *enclosing[1:4], ignored, enclosing.is_link or tag == "a"
            )
        else:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
            enclosing = self._open[-1]
            node = self._node(enclosing, tag, tokens)
            element = _Element(tag, tag, node, Counter(), False, enclosing.is_link)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].node is not self._open[-2].node:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            if element.is_link:
                element.node.link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the buffered text into a text block."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._open[-1].node
            node.chars += len(text)
            self.blocks.append((node, text))
        self._pieces.clear()

    def _node(self, enclosing: _Element, tag: str, tokens: tuple[str, ...]) -> Node:
        parent = enclosing.node
        label = ".".join((tag, *tokens))
        if tag in CONTAINER_TAGS or tag == "td":
            # Disambiguate containers with the same label, such as layout columns, by position.
            enclosing.siblings[label] += 1
            label = f"{label}[{enclosing.siblings[label]}]"
        if parent.children[-1:] != [label]:
            parent.children.append(label)
        if (parent, label) not in self.nodes:
            is_main = tag == "main"
            is_header = "header" in (tag, *tokens)
            self.nodes[parent, label] = Node(
                key=_hash(label, parent.key),
                path=(*parent.path, label)[-_MAX_PATH_LABELS:],
                parent=parent,
                is_furniture=tag in BOILERPLATE_TAGS
                or not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
                or (is_header and not (parent.in_article or parent.in_main)),
                is_prose=tag in TEXT_BLOCK_TAGS and tag != "td" and not tokens,
                in_article=parent.in_article or tag == "article",
                in_main=parent.in_main or is_main,
                is_authored=tag == "article"
                or (parent.is_authored and not tokens and tag != "div")
                or (parent.in_article and tag == "h1"),
                holds_headline=tag == "h1",
                holds_main=is_main or (parent.in_article and tag == "h1"),
            )
        return self.nodes[parent, label]


def _parse_attributes(
    attributes: dict[str, str | None],
) -> tuple[tuple[str, ...], bool]:
    """Return the tokens in an element's class, id and role, and whether the element is hidden."""
    style = attributes.get("style")
    hidden = "hidden" in attributes or bool(
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )
    attr_text = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    if not attr_text:
        return (), hidden
    names = (
        name
        for name in attr_text.lower().split()
        if not name.startswith(STATE_PREFIXES)
    )
    return tuple(sorted(set(_WORD_PATTERN.findall(" ".join(names))))), hidden


def _assign_weights(nodes: list[Node]) -> None:
    """Assign content weights to a page's nodes. Parents must precede their children."""
    root, *descendants = nodes
    for node in reversed(descendants):
        node.branch_chars += node.chars
        node.parent.branch_chars += node.branch_chars
        node.parent.holds_headline |= node.holds_headline
        node.parent.holds_main |= node.holds_main
    for node in descendants:
        # Apparent boilerplate, such as a form or "sidebar-layout" div, may wrap the whole page.
        has_most_text = 2 * node.branch_chars > root.branch_chars + root.chars
        wraps_page = node.holds_main or (
            node.holds_headline and has_most_text and not root.holds_main
        )
        node.is_furniture = node.parent.is_furniture or (
            node.is_furniture and not wraps_page
        )
    content_nodes = [node for node in nodes if not node.is_furniture]
    article_chars = sum(
        node.chars for node in content_nodes if node.in_article or node.in_main
    )
    has_article = root.holds_main or 4 * article_chars > sum(
        node.chars for node in content_nodes
    )
    for node in nodes:
        if node.is_furniture:
            node.weight = 0.0
        elif node.chars and not node.in_article:
            is_outside_article = has_article and not node.in_main
            non_link_ratio = max(0.0, 1 - node.link_chars / node.chars)
            node.weight = non_link_ratio * (
                _OUTSIDE_ARTICLE_WEIGHT if is_outside_article else 1.0
            )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
