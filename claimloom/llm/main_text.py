"""Extract the main content of a web page using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node is dense if it has
many characters per tag and little link text. The content root is the node with the highest sum of child
densities. The path from that node to the body sets the thresholds for additional content blocks: the search only
descends through nodes with at least the path's minimum density, and a block's density must be closer to that of
the content root's densest child than to that minimum.

Densities are computed on the whole tree. A long notice or comment can be as dense as an article, so density sums
are down-weighted where the markup suggests boilerplate. If such a node still scores highest, the boilerplate hints
on its path are overridden. All other hints apply, which removes ads and comments within the selected subtree.
"""

from collections.abc import Iterable
from math import e, log, sqrt

from pyspark.sql import DataFrame

from claimloom.llm.page_tree import (
    HEADING_TAGS,
    TEXT_TAG,
    BoilerplateHint,
    Node,
    parse_page,
)
from claimloom.llm.tasks import sanitize_text, with_computed_columns

# Weight of a density sum under an uncertain boilerplate hint, or outside the page's <main> element.
FURNITURE_WEIGHT = 0.02
# Weight used instead when the hinted node contains the page's primary heading.
WEAK_HINT_WEIGHT = 0.25

# Prefer nested articles, or the title's block, over the best node if they reach this fraction of its density sum.
CLOSE_SHARE = 0.25

# Minimum length of an additional content block. Shorter ones are treated as captions or notices, however dense.
PART_CHARS = 150

# Minimum link count and link text ratio for a list or container within the article to be treated as a menu.
MENU_LINKS = 3
MENU_LINK_SHARE = 0.7
_MENU_TAGS = frozenset({"div", "ol", "section", "table", "ul"})


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup never raises, at any nesting depth.
    Ties between density sums go to the first node in document order, and therefore the outermost.
    Each input row produces one output row, including duplicates and null ids, so empty input gives empty output.
    Other columns pass through unchanged, unless their name collides with an added column.
    """

    def extract_batch(html_batch):
        return [[main_text(page_html) for page_html in html_batch.to_pylist()]]

    return with_computed_columns(
        pages, extract_batch, "text string", sanitize_text(html)
    )


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    tree = DensityTree(parse_page(html))
    return "\n".join(
        node.text
        for node, is_content in zip(tree.nodes, tree.content())
        if is_content and node.text
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled up where links are rare and down to 0 for link-only nodes."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = (
        node.chars / max(node.chars - node.link_chars, 1) * link_chars
        + body.link_chars / body.chars * node.chars
    )
    return (
        node.chars
        / tags
        * log(
            node.chars / link_chars * tags / max(node.links, 1), log(link_penalty + e)
        )
    )


class DensityTree:
    """A page's ``nodes`` with subtree totals, per-node ``density``, and ``sums`` of child densities."""

    def __init__(self, nodes: list[Node]):
        for node in reversed(nodes[1:]):
            parent = nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT_TAG)
            parent.links += node.links
        self.nodes, self.sums = nodes, [0.0] * len(nodes)
        self.density = [composite_density(node, nodes[0]) for node in nodes]
        self._trust = self._trust_in_hinted()
        for index, node in enumerate(nodes[1:], 1):
            self.sums[node.parent] += self.density[index] * self._trust[index]

    def best_path(self) -> list[int]:
        """Return the path from the node with the highest weighted sum to the body, or [] if no sum is positive."""
        main_ancestors = self._holders(
            index
            for index, node in enumerate(self.nodes)
            if node.tag == "main" and node.chars
        )
        weights = [1.0]
        for index, node in enumerate(self.nodes[1:], 1):
            outside_main = (
                node.parent in main_ancestors
                and index not in main_ancestors
                and self.nodes[node.parent].tag != "main"
            )
            weights.append(
                weights[node.parent]
                * self._trust[index]
                * (FURNITURE_WEIGHT if outside_main else 1)
            )
        best = max(
            range(len(weights)), key=lambda index: weights[index] * self.sums[index]
        )
        return self._path(best) if weights[best] * self.sums[best] > 0 else []

    def content(self) -> list[bool]:
        """Return a mask of main content nodes. Only headings are retained from an article's own header."""
        nodes, path = self.nodes, self.best_path()
        roots = self._roots(path) if path else set()
        exempt = set(path)
        is_content = [0 in roots]
        excluded = [False]
        in_header = [False]
        for index, node in enumerate(nodes[1:], 1):
            is_boilerplate = self._trust[index] < 1 and index not in exempt
            is_article_header = (
                node.header and is_content[node.parent] and node.in_article
            )
            is_headline = in_header[node.parent] and node.tag in HEADING_TAGS
            in_header.append(
                not is_headline
                and (is_article_header or in_header[node.parent] and not is_boilerplate)
            )
            excluded.append(
                not is_headline
                and (
                    is_boilerplate
                    or excluded[node.parent]
                    or _is_menu(node)
                    and index not in exempt
                )
            )
            is_content.append(
                not excluded[index]
                and (is_headline or index in roots or is_content[node.parent])
            )
        return is_content

    def _roots(self, path: list[int]) -> set[int]:
        """Return the roots of the subtrees that make up the main content."""
        nodes, best = self.nodes, path[0]
        # If the markup declares an enclosing article, use all of it so that its short blocks are included.
        if enclosing_articles := [index for index in path if nodes[index].article]:
            return {enclosing_articles[-1]}
        trusted, subtree = set(path), {best}
        for index, node in enumerate(nodes):
            if self._trust[index] == 1 and node.parent in trusted:
                trusted.add(index)
                subtree.update([index] if node.parent in subtree else [])
        articles = {
            index
            for index in subtree
            if nodes[index].article and not nodes[index].in_article
        }
        if self._rivals(articles, best):
            return articles

        titles = sorted(
            index
            for index in trusted
            if nodes[index].tag == "h1" and not nodes[index].link_chars
        )
        if inner_titles := [index for index in titles if index in subtree]:
            title_block = next(
                (
                    index
                    for index in self._path(inner_titles[0])
                    if nodes[index].chars > nodes[inner_titles[0]].chars
                ),
                best,
            )
            best = (
                title_block
                if title_block in subtree and self._rivals({title_block}, best)
                else best
            )
        return {
            best,
            *self._further_parts(best),
            *[index for index in titles if index < best][-1:],
        }

    def _further_parts(self, best: int) -> list[int]:
        nodes, density = self.nodes, self.density
        threshold = min(density[index] for index in self._path(best))
        reachable = [True]
        for index, node in enumerate(nodes[1:], 1):
            reachable.append(reachable[node.parent] and density[index] >= threshold)
        best_in_subtree = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            best_in_subtree[parent] = max(
                best_in_subtree[parent],
                best_in_subtree[index],
                key=lambda i: (self.sums[i], -i),
            )
        max_child_density = max(
            density[index] for index, node in enumerate(nodes) if node.parent == best
        )
        candidates = {
            block
            for block, is_reachable in zip(best_in_subtree, reachable)
            if is_reachable
        } - set(self._path(best))
        block_threshold = sqrt(threshold * max_child_density)
        return [
            block
            for block in candidates
            if density[block] >= block_threshold and nodes[block].chars >= PART_CHARS
        ]

    def _rivals(self, candidates: set[int], best: int) -> bool:
        return (
            sum(self.sums[index] for index in candidates)
            >= CLOSE_SHARE * self.sums[best]
        )

    def _trust_in_hinted(self) -> list[float]:
        """Return each node's density weight based on its own boilerplate hint.

        Hints are ignored on wrappers that contain <main>, or the title and most of the text, such as a page-wide
        form. A hint is uncertain if it is based only on a name and the node contains a heading or an article.
        """
        nodes = self.nodes
        main_ancestors = self._holders(
            index for index, node in enumerate(nodes) if node.tag == "main"
        )
        title_ancestors = self._holders(
            index for index, node in enumerate(nodes) if node.tag == "h1"
        )
        content_ancestors = self._holders(
            index
            for index, node in enumerate(nodes)
            if node.tag in HEADING_TAGS or node.article
        )
        in_boilerplate = [False]
        for node in nodes[1:]:
            in_boilerplate.append(
                in_boilerplate[node.parent]
                or node.hint == BoilerplateHint.DECLARED
                and not node.in_article
            )
        headings = [
            (node.tag, i)
            for i, node in enumerate(nodes)
            if node.tag in HEADING_TAGS and not in_boilerplate[i]
        ]
        primary_heading_ancestors = self._holders(
            index for _, index in sorted(headings)[:1]
        )

        def get_hint_weight(index: int, node: Node) -> float:
            if (
                not node.hint
                or index in main_ancestors
                or not node.header
                and index in title_ancestors
                and 2 * node.chars > nodes[0].chars
            ):
                return 1.0
            if (
                node.hint == BoilerplateHint.DECLARED
                or node.header
                or index not in content_ancestors
            ):
                return 0.0
            return (
                WEAK_HINT_WEIGHT
                if index in primary_heading_ancestors
                else FURNITURE_WEIGHT
            )

        return [get_hint_weight(index, node) for index, node in enumerate(nodes)]

    def _holders(self, indices: Iterable[int]) -> set[int]:
        """Return the given node ``indices`` and all their ancestors."""
        ancestors = set()
        for index in indices:
            while index >= 0 and index not in ancestors:
                ancestors.add(index)
                index = self.nodes[index].parent
        return ancestors

    def _path(self, index: int) -> list[int]:
        return sorted(self._holders([index]), reverse=True)


def _is_menu(node: Node) -> bool:
    return (
        node.tag in _MENU_TAGS
        and node.links >= MENU_LINKS
        and node.link_chars >= MENU_LINK_SHARE * node.chars
    )
