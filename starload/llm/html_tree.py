"""Parse HTML into a tree of block elements with text runs as leaves, and extract features for each node."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

RUN, PARAGRAPH, HEADING, LISTING, CONTAINER = range(5)

# Maps each HTML block element to its node kind.
_KIND_BY_TAG = {
    **dict.fromkeys(
        "p li dt dd th pre blockquote caption figcaption address summary legend".split(),
        PARAGRAPH,
    ),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys(
        "ul ol dl table thead tbody tfoot tr figure hgroup details".split(), LISTING
    ),
    **dict.fromkeys("body div section article main center td".split(), CONTAINER),
    **dict.fromkeys(
        "nav menu header footer aside form fieldset dialog".split(), CONTAINER
    ),
}
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(_KIND_BY_TAG)}
# Void elements, elements whose content is not readable text, and start tags that implicitly close open elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio select textarea button".split()
)
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dt", "dd"), ("p", "dt", "dd")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in tag names, classes, ids and roles that suggest boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert aside author banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer form gdpr header legal login masthead menu meta modal nav navbar navigation newsletter notice pager "
    "pagination popular popup promo recommended related replies reply respond responses search share sharing side "
    "sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Strips common prefixes and suffixes from compound names such as "sitefooter" or "adbox".
_COMPOUND_NAME_PATTERN = re.compile(
    r"(?:top|bottom|left|right|site|page|main|sub|user)?(.+?)(?:bar|box|list|area|block|wrap|wrapper|links|slot|unit)?"
)
# Modifier classes such as "has-sidebar" describe an element's state or topic rather than its role.
_MODIFIER_PATTERN = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Phrases typical of notices, ads and comment threads.
_NOTICE_PATTERN = re.compile(
    r"©|cookie|rights reserved|privacy|advertis|sponsor|subscri|newsletter|sign up|comment|reply"
)
_MAX_NOTICE_LENGTH = 300
# Beyond this many characters, additional text has diminishing weight in locating the article.
_SUFFICIENT_PROSE_LENGTH = 1000

# The categorical features returned by ``extract_node_features``, with the cardinality of each.
FEATURE_CARDINALITIES = {
    "kind": 5,
    "tag": len(_KIND_BY_TAG),
    "named_furniture": 2,
    "named_article": 2,
    "in_furniture": 3,
    "size": 13,
    "links": 5,
    "share": 5,
    "zone": 9,
    "nesting": 4,
    "article": 3,
    "headline": 2,
    "notice": 2,
    "runs": 3,
    "build": 3,
}
_AROUND_CORE = 0
_CORE = 1
_IN_CORE = 2
_BEFORE_CORE = 3
_AFTER_CORE = 6
NO_ARTICLE, IN_ARTICLE, OUTSIDE_ARTICLE = range(3)


@dataclass(slots=True)
class Node:
    """A block element, or a ``text`` run with the tag of its parent element. Sizes cover the whole subtree."""

    parent: int
    depth: int
    tag: str
    kind: int
    named_furniture: bool = False
    named_article: bool = False
    text: str = ""
    size: int = 0
    link_size: int = 0
    runs: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse a page into nodes in document order, root first. Tolerates malformed and deeply nested markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_run()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].link_size += node.link_size
        nodes[node.parent].runs += node.runs
    return nodes


def extract_node_features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return the features of each node, in ``FEATURE_CARDINALITIES`` order.

    Most describe the node relative to the core container, the element that directly holds the most body text.
    """
    core_idx = _find_core_container(nodes)
    core_path = _ancestor_distances(nodes, core_idx)
    article_idx = next(
        (
            idx
            for tag in ("article", "main")
            for idx in core_path
            if nodes[idx].tag == tag
        ),
        None,
    )
    h1_indices = [
        idx for idx, node in enumerate(nodes) if node.kind == RUN and node.tag == "h1"
    ]
    headline_path = (
        _ancestor_distances(nodes, min(h1_indices, key=lambda idx: abs(idx - core_idx)))
        if h1_indices
        else {}
    )
    has_notice = [
        bool(
            node.text and _NOTICE_PATTERN.search(node.text[:_MAX_NOTICE_LENGTH].lower())
        )
        for node in nodes
    ]
    for idx in range(len(nodes) - 1, 0, -1):
        has_notice[nodes[idx].parent] |= has_notice[idx]

    total_non_link_size = max(nodes[0].size - nodes[0].link_size, 1)
    core_layout = _classify_core_layout(nodes, core_idx)
    states, features = [], []
    for idx, node in enumerate(nodes):
        parent_state = (
            states[node.parent]
            if idx
            else (0, 0, 0, NO_ARTICLE if article_idx is None else OUTSIDE_ARTICLE)
        )
        boilerplate_level, zone, nesting, in_article = parent_state
        if idx in core_path:
            zone = _CORE if idx == core_idx else _AROUND_CORE
            # An ancestor that also wraps the headline, or a page-wide form, is not boilerplate regardless of its name.
            is_wrapper = idx != core_idx and (
                idx in headline_path or node.tag == "form"
            )
            if not is_wrapper and not node.named_article:
                boilerplate_level = max(
                    boilerplate_level, _boilerplate_level(node, in_article)
                )
            in_article = IN_ARTICLE if idx == article_idx else in_article
        else:
            if (distance := core_path.get(node.parent)) is not None:
                base_zone = _BEFORE_CORE if idx < core_idx else _AFTER_CORE
                zone = base_zone + min(distance, 3) - 1 if distance else _IN_CORE
            boilerplate_level = max(
                boilerplate_level, _boilerplate_level(node, in_article)
            )
            nesting = min(nesting + (node.kind == CONTAINER), 3)
        states.append((boilerplate_level, zone, nesting, in_article))
        features.append(
            (
                node.kind,
                _TAG_IDS[node.tag],
                node.named_furniture,
                node.named_article,
                boilerplate_level,
                min(node.size.bit_length(), 12),
                -(-4 * node.link_size // max(node.size, 1)),
                min(5 * (node.size - node.link_size) // total_non_link_size, 4),
                zone,
                nesting,
                in_article,
                idx in headline_path
                and not (boilerplate_level and in_article == OUTSIDE_ARTICLE),
                has_notice[idx] and node.size <= _MAX_NOTICE_LENGTH,
                min(node.runs, 2),
                core_layout,
            )
        )
    return features


def _classify_core_layout(nodes: list[Node], core_idx: int) -> int:
    """Return where most of the core's text is: direct child blocks (0), wrapped blocks (1) or block groups (2)."""
    sizes = [0, 0, 0]
    for node in nodes:
        if node.parent == core_idx and not node.named_furniture:
            sizes[min(node.runs, 2) if node.kind == CONTAINER else 0] += (
                node.size - node.link_size
            )
    return sizes.index(max(sizes))


def _boilerplate_level(node: Node, in_article: int) -> int:
    """Return 2 if the node's tag marks it as boilerplate, 1 if only a keyword suggests it, and 0 otherwise."""
    has_boilerplate_tag = (
        node.tag in ("nav", "aside", "footer")
        or node.tag == "header"
        and in_article == OUTSIDE_ARTICLE
    )
    return 2 if has_boilerplate_tag else int(node.named_furniture)


def _find_core_container(nodes: list[Node]) -> int:
    """Return the index of the container with the highest content score.

    Keyword matches outweigh text length; otherwise a long comment thread would outscore its article.
    """
    weights = [1.0]
    containers = [0]
    text_sizes = Counter()
    weighted_sizes = Counter()
    for idx, node in enumerate(nodes[1:], 1):
        multiplier = 0.05 if node.named_furniture else 1.5 if node.named_article else 1
        weights.append(min(weights[node.parent] * multiplier, 5))
        containers.append(
            idx
            if _is_article_candidate(node, nodes[node.parent])
            else containers[node.parent]
        )
        if node.kind == RUN and (
            size := node.size - node.link_size + 200 * (node.tag == "h1")
        ):
            text_sizes[containers[idx]] += size * min(
                weights[idx] / (weights[containers[idx]] or 1), 1
            )
            weighted_sizes[containers[idx]] += size * weights[idx]

    def score_container(idx: int) -> float:
        return (
            weighted_sizes[idx]
            / (text_sizes[idx] or 1)
            * math.log1p(text_sizes[idx] / _SUFFICIENT_PROSE_LENGTH)
        )

    return max(text_sizes, key=score_container, default=0)


def _is_article_candidate(node: Node, parent: Node) -> bool:
    """Return whether a node could hold a whole article, as opposed to one section or a single paragraph."""
    is_fragment = (
        node.runs == 1
        or node.tag == "section"
        and parent.tag in ("section", "article", "main")
    )
    return node.kind == CONTAINER and (
        node.named_furniture or node.named_article or not is_fragment
    )


@lru_cache(maxsize=4096)
def _naming(tag: str, labels: str) -> tuple[bool, bool]:
    """Return whether a tag and its classes, ids and roles match boilerplate keywords and article keywords.

    On an ``<article>`` or ``<main>``, a single-word label such as "post" overrides compounds such as "comments-open".
    """
    tokenized = [
        _NAME_TOKEN_PATTERN.findall(label)
        for label in labels.split()
        if not _MODIFIER_PATTERN.match(label)
    ]
    single_word_labels = [tokens for tokens in tokenized if len(tokens) == 1]
    if tag in _ARTICLE_KEYWORDS and any(
        word.lower() in _ARTICLE_KEYWORDS for (word,) in single_word_labels
    ):
        tokenized = single_word_labels
    words = {tag, *(word.lower() for tokens in tokenized for word in tokens)}
    words |= {_COMPOUND_NAME_PATTERN.fullmatch(word)[1] for word in words}
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        words
    ), not _ARTICLE_KEYWORDS.isdisjoint(words)


def _ancestor_distances(nodes: list[Node], idx: int) -> dict[int, int]:
    """Map the index of a node and of each of its ancestors to its distance from that node."""
    distances = {}
    while idx >= 0:
        distances[idx] = len(distances)
        idx = nodes[idx].parent
    return distances


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, 0, "body", CONTAINER)]
        self._stack = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._pieces, self._link_size = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_run()
            return
        labels, is_hidden = "", tag in _SKIPPED_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                labels += f" {value or ''}"
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        is_boilerplate, is_article = _naming(tag, labels)
        is_block = tag in _KIND_BY_TAG and self._stack[-1].tag not in _SKIPPED_TAGS
        while is_block and (
            open_tag := self.nodes[self._stack[-1].node].tag
        ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.handle_endtag(open_tag)
        _, parent, in_hidden, in_link = self._stack[-1]
        if is_block and not in_hidden:
            self.end_run()
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    tag,
                    _KIND_BY_TAG[tag],
                    is_boilerplate,
                    is_article,
                )
            )
            self._push(_OpenElement(tag, len(self.nodes) - 1, is_hidden, in_link))
        elif (
            tag == "a"
            or is_boilerplate
            or is_hidden
            or in_hidden
            or self._open_tags[tag]
        ):
            is_link = tag == "a" and any(name == "href" for name, _ in attrs)
            self._push(
                _OpenElement(
                    tag,
                    parent,
                    in_hidden or is_hidden,
                    in_link or is_link or is_boilerplate,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1].node != self._stack[-2].node:
                self.end_run()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(data)
            self._link_size += len(data) * self._stack[-1].linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._stack[-1].node
                run = Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    self.nodes[parent].tag,
                    RUN,
                    runs=1,
                )
                run.text, run.size, run.link_size = (
                    text,
                    len(text),
                    min(self._link_size, len(text)),
                )
                self.nodes.append(run)
            self._pieces, self._link_size = [], 0

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1
