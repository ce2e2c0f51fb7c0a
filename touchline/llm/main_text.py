"""Extract a web page's article by composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011): prose has many
characters per tag and little link text. The article is the subtree with the highest sum of child
densities, and the minimum density on its path to the body is the threshold for surrounding nodes.
Comments and notices can be equally dense, so they are filtered using structural signals:
boilerplate markup, the headline, and lists of entries with bylines.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.dom import Node, parse
from touchline.llm.frames import sanitize_text, with_computed_columns

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-comments" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# Layout elements, which carry no information about the text they contain.
_CONTAINER_TAGS = frozenset("article center div main section td tr".split())
_HEADING_TAGS = ("h1", "h2", "h3", "h4")
_THREAD_HEADING = re.compile(r"(?i)[\d ]*(reader )?(comments?|replies)[\d ():]*")
# Maximum length in characters of a comment's byline (name and date) or a teaser's title.
_BYLINE_CHARS = 60
# Weight applied to the density sum of threads and wrapper nodes.
_DISCOUNT = 0.05


@dataclass
class SubtreeStats:
    """Aggregate statistics for a node's subtree. `tags` counts descendant blocks and links."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False
    runs: int = 0
    first_run: Node | None = None
    children: list[Node] = field(default_factory=list)
    density: float = 0.0
    density_sum: float = 0.0


StatsByNode = dict[Node, SubtreeStats]


def _compute_subtree_stats(nodes: list[Node]) -> StatsByNode:
    stats = {
        n: SubtreeStats(
            len(n.text), n.link_chars, n.links, n.links, n.tag == "h1", n.tag == "main"
        )
        for n in nodes
    }
    for node in reversed(nodes[1:]):
        node_stats = stats[node]
        parent_stats = stats[node.parent]
        if node.text:
            node_stats.runs, node_stats.first_run = 1, node
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.tags += node_stats.tags + bool(node.tag)
        parent_stats.links += node_stats.links
        parent_stats.has_title |= node_stats.has_title
        parent_stats.has_main |= node_stats.has_main
        parent_stats.runs += node_stats.runs
        parent_stats.first_run = node_stats.first_run or parent_stats.first_run
    return stats


def composite_density(node_stats: SubtreeStats, body_stats: SubtreeStats) -> float:
    """Return characters per tag, penalized for link text and link tags. Zero divisors count as 1."""
    if not node_stats.chars:
        return 0.0
    tags = max(node_stats.tags, 1)
    noise = (
        node_stats.chars
        * node_stats.link_chars
        / max(node_stats.chars - node_stats.link_chars, 1)
    )
    noise += node_stats.chars * max(body_stats.link_chars, 1) / body_stats.chars
    inverse_link_ratio = (
        node_stats.chars
        / max(node_stats.link_chars, 1)
        * tags
        / max(node_stats.links, 1)
    )
    return (
        node_stats.chars
        / tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(max(noise, 1) + math.e))
    )


def _prune_subtrees(
    nodes: list[Node], should_drop: Callable[[Node], bool]
) -> list[Node]:
    """Remove nodes matching `should_drop` and their descendants. The body is always kept."""
    retained = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in retained and not should_drop(node):
            retained[node] = None
    return list(retained)


def _with_descendants(nodes: list[Node], roots: set[Node]) -> set[Node]:
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    stats = _compute_subtree_stats(nodes)
    article_nodes = _with_descendants(
        nodes, {n for n in nodes if n.tag in ("article", "main")}
    )

    def is_boilerplate(node: Node) -> bool:
        if not node.attributes and node.tag not in _BOILERPLATE_TAGS:
            return False
        attribute_text = " ".join(
            node.attributes.get(key, "") for key in ("class", "id", "role")
        )
        tokens = _NAME_PART.findall(_MODIFIER_CLASS.sub("", attribute_text))
        markers = _BOILERPLATE_WORDS.intersection(map(str.lower, tokens))
        markers |= _BOILERPLATE_TAGS & {node.tag}
        node_stats = stats[node]
        # A wrapper such as <div class="sidebar-left"> can match a marker yet contain the article.
        wraps_article = (
            node_stats.has_main
            or node_stats.has_title
            and 2 * node_stats.chars > stats[nodes[0]].chars
        )
        if markers == {"header"}:
            return not (
                node_stats.has_main or node_stats.has_title and node in article_nodes
            )
        return bool(markers) and not wraps_article

    return _prune_subtrees(nodes, is_boilerplate)


def _compute_densities(nodes: list[Node]) -> StatsByNode:
    """Return subtree stats with each node's density, non-empty children and child density sum."""
    stats = _compute_subtree_stats(nodes)
    for node, node_stats in stats.items():
        node_stats.density = composite_density(node_stats, stats[nodes[0]])
        if node.parent and node_stats.chars:
            stats[node.parent].density_sum += node_stats.density
            stats[node.parent].children.append(node)
    return stats


def _style_key(node: Node) -> tuple[str, str | None]:
    return node.tag, node.attributes.get("class")


def _is_thread(node: Node, stats: StatsByNode) -> bool:
    """Return whether a node is a list of comments or teasers, each starting with a byline."""

    def is_entry(child: Node) -> bool:
        first_run = stats[child].first_run
        is_byline = first_run.parent.tag in ("div", "li") or first_run.links > 0
        return (
            stats[child].runs > 1 and is_byline and len(first_run.text) <= _BYLINE_CHARS
        )

    children = stats[node].children
    if len(children) < 2:
        return False
    if children[0].tag in _HEADING_TAGS[1:]:
        if _THREAD_HEADING.fullmatch(stats[node].first_run.text):
            return True
        children = children[1:]
    return len(children) > 1 and all(map(is_entry, children))


def _find_headline(nodes: list[Node], stats: StatsByNode) -> Node | None:
    """Return the longest heading found in the page title.

    Falls back to the `h1` whose parent has the highest density sum.
    """
    title = nodes[0].attributes.get("title", "")

    def score_heading(heading: Node) -> tuple[int, float]:
        text = stats[heading].first_run.text
        matches_title = 3 * len(text) > len(title) and text in title
        return len(text) * matches_title, stats[heading.parent].density_sum

    headings = (n for n in nodes if n.tag in _HEADING_TAGS and stats[n].chars)
    return max(
        (n for n in headings if n.tag == "h1" or score_heading(n)[0]),
        key=score_heading,
        default=None,
    )


def _find_densest_node(
    nodes: list[Node], stats: StatsByNode, headline: Node | None
) -> Node:
    """Return the node with the highest density sum, or its enclosing block if it is a single run.

    The search is limited to the headline's `article`, or else to nodes that do not end before the
    headline. The sum is discounted inside threads and for wrappers, where paragraphs contribute
    little of it.
    """
    headline_path = list(_path_to_body(headline))
    article = [n for n in headline_path if n.tag == "article" and stats[n].runs > 1][:1]
    fallback_scope = (
        {*headline_path[1:], *nodes[nodes.index(headline) + 1 :]}
        if headline
        else set(nodes)
    )
    scope = _with_descendants(nodes, set(article)) or fallback_scope
    thread_nodes = _with_descendants(
        nodes, {n for n in nodes if _is_thread(n, stats)} - set(headline_path)
    )

    def score_node(node: Node) -> float:
        node_stats = stats[node]
        paragraph_density = sum(
            stats[n].density for n in node_stats.children if stats[n].runs == 1
        )
        is_prose = (
            node not in thread_nodes and 2 * paragraph_density > node_stats.density_sum
        )
        return node_stats.density_sum * (1 if is_prose else _DISCOUNT)

    densest = max((node for node in nodes if node in scope), key=score_node)
    while (
        densest.parent
        and stats[densest].runs < 2
        and densest.tag not in _CONTAINER_TAGS
    ):
        densest = densest.parent
    return densest


def _is_continuation(
    candidate: Node, reference: Node, threshold: float, stats: StatsByNode
) -> bool:
    """Return whether `candidate` has the tag and class of `reference` and meets the threshold.

    Classless `div` and `td` elements are indistinguishable by style, so they also need multiple
    text runs and at least a third of the reference's density sum.
    """
    node_stats = stats[candidate]
    is_classless = _style_key(candidate) in (("div", None), ("td", None))
    is_comparable = (
        node_stats.runs > 1
        and 3 * node_stats.density_sum >= stats[reference].density_sum
    )
    return (
        _style_key(candidate) == _style_key(reference)
        and node_stats.density >= threshold
        and (is_comparable or not is_classless)
    )


def _find_content_roots(
    densest: Node, headline: Node | None, stats: StatsByNode
) -> list[Node]:
    """Return the roots of the subtrees that make up the article. These may still include threads.

    Without an enclosing `article` element, the container is the lowest common ancestor of the
    headline and the densest node. Its high-confidence children are always kept. Children between
    them, and later siblings that continue the container, are kept if they meet the threshold.
    """
    densest_path = dict.fromkeys(_path_to_body(densest))
    headline_path = set(_path_to_body(headline))
    if article := next((node for node in densest_path if node.tag == "article"), None):
        include_headline = headline and headline.parent in densest_path
        return stats[article].children + ([headline] if include_headline else [])
    threshold = min(stats[node].density for node in densest_path)
    container = next(
        (node for node in densest_path if node in headline_path),
        densest.parent or densest,
    )
    children = stats[container].children
    is_uniform = len(set(map(_style_key, children))) == 1 and not stats[container].links
    is_enclosed = container.tag == "main" or bool(
        container.parent and (headline or is_uniform)
    )
    if headline and not is_enclosed:
        children = list(dropwhile(lambda child: child not in headline_path, children))
    main_child = max(
        children,
        key=lambda n: (n in densest_path, n not in headline_path, stats[n].density),
        default=None,
    )

    def is_confident_match(child: Node) -> bool:
        if child in densest_path or child in headline_path:
            return True
        if child.tag not in _CONTAINER_TAGS:
            return bool(headline) or is_enclosed or container is densest
        is_prose = not stats[child].links and (
            stats[child].runs > 1 or _style_key(child) == _style_key(main_child)
        )
        return (
            is_enclosed
            and is_prose
            or _is_continuation(child, main_child, threshold, stats)
        )

    match_indices = {
        child: index
        for index, child in enumerate(children)
        if is_confident_match(child)
    }
    candidates = (
        children[min(match_indices.values()) : max(match_indices.values())]
        if match_indices
        else children
    )
    siblings = (
        stats[container.parent].children
        if headline and container.parent
        else [container]
    )
    return [
        *match_indices,
        *(
            child
            for child in candidates
            if stats[child].density >= threshold or not match_indices
        ),
        *(
            n
            for n in siblings[siblings.index(container) + 1 :]
            if _is_continuation(n, container, threshold, stats)
        ),
    ]


def main_text(page: str) -> str:
    """Return the text blocks of a page's article in document order, one per line."""
    nodes = _remove_boilerplate(parse(page))
    stats = _compute_densities(nodes)
    headline = _find_headline(nodes, stats)
    densest = _find_densest_node(nodes, stats, headline)
    protected_nodes = {*_path_to_body(densest), *_path_to_body(headline)}
    roots = set(_find_content_roots(densest, headline, stats))
    threads = {
        node
        for node in roots - protected_nodes
        if node.tag in _CONTAINER_TAGS and _is_thread(node, stats)
    }
    content = _with_descendants(nodes, roots - threads)

    def is_link_list(node: Node) -> bool:
        node_stats = stats[node]
        is_container = node.tag not in ("", "p") and node not in protected_nodes
        return (
            is_container
            and node_stats.links > 1
            and 3 * node_stats.link_chars > 2 * node_stats.chars
        )

    return "\n".join(
        n.text for n in _prune_subtrees(nodes, is_link_list) if n.text and n in content
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` of each row's `html` and its length in code points, `n_chars`.

    No shuffle is required. The text is empty if the page is null, empty or has no article. There
    is no limit on page length or nesting depth, and density ties go to the first node. Duplicate
    rows get the same result, existing columns with these names are overwritten, and empty input
    produces empty output.
    """

    def extract_batch(batch: pa.Array):
        texts = [main_text(page) for page in batch.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string, n_chars long"
    )
