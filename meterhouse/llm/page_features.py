"""Extract largely site- and language-independent numeric features for page tree nodes."""

import re
from collections.abc import Sequence

import numpy as np

from meterhouse.llm.arrays import lengths_to_offsets, parent_indices
from meterhouse.llm.page_tree import ROOT, TEXT, parse_page
from meterhouse.llm.tree_model import Forest

# HTML tags grouped by role. Unlisted tags are treated as generic containers.
TAG_GROUPS = {
    "container": "div",
    "root": ROOT,
    "text": TEXT,
    "article": "article",
    "main": "main",
    "section": "section",
    "paragraph": "p",
    "quotation": "blockquote pre",
    "title": "h1",
    "subtitle": "h2",
    "heading": "h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table tr td th caption",
    "figure": "figure figcaption",
    "header": "header",
    "furniture": "nav aside footer menu dialog",
    "form": "form fieldset button label",
}
# Keywords commonly found in class names, ids and roles, grouped by meaning.
NAME_GROUPS = {
    "content": "article articlebody body content entry main post prose story text",
    "layout": "col column container grid inner layout outer page row wrap wrapper",
    "header": "head header masthead top topbar",
    "title": "headline heading title",
    "navigation": "breadcrumb crumb link menu nav navbar navigation pager pagination skip toolbar",
    "margin": "aside bottom colophon complementary contentinfo copyright foot footer legal rail "
    "side sidebar widget",
    "advert": "ad adsbygoogle advert advertisement advertising banner promo promoted promotion "
    "sponsor sponsored",
    "notice": "alert consent cookie dialog disclaimer gdpr hidden login modal newsletter notice "
    "notification overlay paywall popup search signup subscribe subscription",
    "teaser": "author byline meta more popular recommended related share sharing social tag teaser "
    "trending",
    "comment": "comment discussion disqus feedback reaction replies reply respond response thread",
}
TEXT_GROUPS = ("text", "paragraph", "quotation", "title", "subtitle", "heading")
BOILERPLATE_NAMES = ("navigation", "margin", "advert", "notice", "teaser", "comment")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" don't describe the element's own role.
MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|tag|category)[-_](?!cloud|links|list)\S+"
)
MAX_SIGNATURE_LENGTH = 48
TAG_GROUP_INDEX = {name: index for index, name in enumerate(TAG_GROUPS)}
TAG_TO_GROUP_INDEX = {
    tag: TAG_GROUP_INDEX[name]
    for name, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
NAME_GROUP_BITS = {name: 1 << index for index, name in enumerate(NAME_GROUPS)}
WORD_TO_GROUP_BIT = {
    word + plural: NAME_GROUP_BITS[name]
    for name, words in NAME_GROUPS.items()
    for word in words.split()
    for plural in ("", "s")
}
NUM_METRICS = 35
NUM_FEATURES = 2 * len(TAG_GROUPS) + len(NAME_GROUPS) + 2 * NUM_METRICS


class PageBatch:
    """A batch of parsed pages whose nodes are indexed consecutively in a single ``forest``."""

    def __init__(self, htmls: Sequence[bytes | None]) -> None:
        trees = [
            parse_page((html or b"").decode("utf-8-sig", "replace")) for html in htmls
        ]
        sizes = np.array([len(tree) for tree in trees])
        self.nodes = [node for tree in trees for node in tree]
        self.page = parent_indices(sizes)
        self.roots = lengths_to_offsets(sizes)[:-1]
        node_stats = [
            (n.parent, n.depth, len(n.text), n.link_chars) for n in self.nodes
        ]
        parent, depth, self.chars, self.link_chars = np.array(node_stats).T.copy()
        self.forest = Forest(
            np.where(depth > 0, parent + self.roots[self.page], -1), depth
        )

    def features(self) -> np.ndarray:
        """Return one row per node: its tag group, its parent's, name group flags and metrics."""
        layout = _LayoutHeuristics(self)
        tag_group = layout.kind
        one_hot = np.eye(len(TAG_GROUPS), dtype=np.float32)
        name_flags = layout.bits[:, None] & np.array(list(NAME_GROUP_BITS.values())) > 0
        metrics = np.array(layout.measures(), np.float32).T
        # Metrics mean different things for containers and text nodes, so use separate columns.
        is_container = ~layout.is_a(*TEXT_GROUPS)[:, None]
        by_role = (metrics * is_container, metrics * ~is_container)
        return np.hstack(
            (one_hot[tag_group], one_hot[tag_group[layout.above]], name_flags, *by_role)
        )


class _LayoutHeuristics:
    """Heuristic detection of each page's title, boilerplate and body, used as model features."""

    def __init__(self, pages: PageBatch) -> None:
        self.pages = pages
        self.forest = pages.forest
        self.root = pages.roots[pages.page]
        self.order = np.arange(len(pages.nodes))
        self.above = np.where(self.forest.parent < 0, self.order, self.forest.parent)
        self.kind = np.array(
            [TAG_TO_GROUP_INDEX.get(node.tag, 0) for node in pages.nodes]
        )
        bitmasks = {
            names: _name_bitmask(names)
            for names in {node.names for node in pages.nodes}
        }
        self.bits = np.array([bitmasks[node.names] for node in pages.nodes])

        self.chars = self.forest.gather(pages.chars)
        self.page_share = self.chars / np.maximum(self.chars[self.root], 1)
        self.blocks = self.forest.gather((pages.chars > 0).astype(np.int64))
        self.link_share = self.forest.gather(pages.link_chars) / np.maximum(
            self.chars, 1
        )
        self.in_heading = self.forest.inherit(self.is_a("title", "subtitle", "heading"))
        self.in_masthead = self._mastheads()
        self.is_title, self.is_furniture = self._title_and_furniture()
        self.has_title = self._around(self.is_title)
        self.in_furniture = self.forest.inherit(self.is_furniture)
        self.in_remark = self.forest.inherit(self._remarks())

    def is_a(self, *groups: str) -> np.ndarray:
        return np.isin(self.kind, [TAG_GROUP_INDEX[name] for name in groups])

    def measures(self) -> list[np.ndarray]:
        return [
            *self._of_text(),
            *self._of_body(),
            *self._of_furniture(),
            *self._of_markup(),
        ]

    def _is_named(self, *groups: str) -> np.ndarray:
        return self.bits & sum(NAME_GROUP_BITS[name] for name in groups) > 0

    def _around(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.gather(mask, np.maximum)

    def _share_in(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.gather(self.pages.chars * mask) / np.maximum(self.chars, 1)

    def _first(self, *masks: np.ndarray) -> np.ndarray:
        """Flag the first matching node of each page, trying ``masks`` in priority order."""
        num_nodes = len(self.order)
        rank = np.select(masks, range(len(masks)), len(masks)) * num_nodes + self.order
        min_rank = np.minimum.reduceat(rank, self.pages.roots)[self.pages.page]
        return (rank == min_rank) & (rank < len(masks) * num_nodes)

    def _mastheads(self) -> np.ndarray:
        """Flag nodes in site headers, i.e. small headers outside any content element."""
        is_header = self.is_a("header") | self._is_named("header")
        in_content = self.forest.inherit(
            self.is_a("article", "main") | self._is_named("content")
        )
        return self.forest.inherit(is_header & ~in_content & (self.page_share < 1 / 2))

    def _title_and_furniture(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the title mask and the boilerplate mask.

        An element with a boilerplate name is exempt if it contains the page's only title.
        """
        is_form = self.is_a("form") & (self.page_share < 2 / 3)
        explicit = self.is_a("furniture")
        suspected = self._is_named(*BOILERPLATE_NAMES) | is_form
        eligible = (self.chars > 0) & (self.link_share < 0.8) & ~self.in_masthead
        eligible &= ~self.forest.inherit(explicit)
        strict = eligible & ~self.forest.inherit(suspected)
        is_h1 = self.is_a("title")
        is_h2 = self.is_a("subtitle")
        in_article = self.forest.inherit(self.is_a("article"))
        relaxed = eligible & ~self.forest.inherit(suspected & (self.page_share < 1 / 2))
        is_title = self._first(
            is_h1 & strict & in_article, is_h1 & strict, is_h1 & relaxed, is_h2 & strict
        )
        return is_title, explicit | suspected & ~self._around(is_title)

    def _remarks(self) -> np.ndarray:
        """Detect user comments: similar siblings that mostly start with a short author line."""
        own_chars = self.pages.chars
        num_nodes = len(self.order)
        first_block = self.forest.gather(
            np.where(own_chars > 0, self.order, num_nodes - 1), np.minimum
        )
        has_byline = (own_chars[first_block] <= MAX_SIGNATURE_LENGTH) & (
            2 * own_chars[first_block] < self.chars
        )
        has_byline &= (
            ~self.in_heading[first_block]
            & ~self.is_a("table", "list")
            & ~self.has_title
        )
        group_key = (
            (self.above * len(TAG_GROUP_INDEX) + self.kind) << len(NAME_GROUP_BITS)
        ) + self.bits
        _, group_id, group_sizes = np.unique(
            group_key, return_inverse=True, return_counts=True
        )
        byline_counts = np.bincount(group_id, has_byline)
        return ((byline_counts > 1) & (2 * byline_counts > group_sizes))[
            group_id
        ] & ~self.has_title

    def _of_text(self) -> list[np.ndarray]:
        return [
            np.ones(len(self.order)),
            self.chars == 0,
            np.log1p(self.chars) / 8,
            np.log1p(self.blocks) / 4,
            self.link_share,
            self.link_share > 0.8,
        ]

    def _of_body(self) -> list[np.ndarray]:
        pages = self.pages
        forest = self.forest
        root = self.root
        parent = self.above
        num_nodes = len(self.order)
        has_title = self.has_title

        # Attribute non-link text to the nearest container with more than one text block.
        weight = np.where(self.in_furniture | self.in_remark, 0.02, 1)
        own_prose = (pages.chars - pages.link_chars) * weight
        is_container = (self.blocks > 1) & ~self.is_a(*TEXT_GROUPS, "list")
        container = forest.inherit(np.where(is_container, self.order, root))
        subtree_prose = forest.gather(own_prose)
        score = np.bincount(container, own_prose, num_nodes)
        relative_score = (
            score
            / np.maximum(np.maximum.reduceat(score, pages.roots), 1e-9)[pages.page]
        )

        # The body is the first element after the title with a substantial share of the text.
        titles_seen = np.cumsum(self.is_title)
        untitled = ~has_title[root]
        after_title = (titles_seen > titles_seen[root]) | has_title | untitled
        is_body = self._first(
            (relative_score >= 0.3) & after_title, relative_score >= 0.3
        )

        # The main content is the smallest non-root element containing both title and body.
        has_body = self._around(is_body)
        has_both = (has_title | untitled) & has_body & (forest.parent >= 0)
        is_main_content = has_both & (np.bincount(parent, has_both, num_nodes) == 0)
        in_main_content = forest.inherit(is_main_content)
        return [
            subtree_prose / np.maximum(subtree_prose[root], 1e-9),
            relative_score,
            relative_score[container[parent]],
            forest.gather(relative_score, np.maximum),
            forest.inherit(is_body),
            is_body[container[parent]],
            has_body,
            is_main_content,
            is_main_content[container[parent]]
            & ~self.in_furniture
            & (self.link_share < 0.5),
            in_main_content,
            has_both & ~is_main_content,
            self._around(is_main_content)[root] & ~in_main_content,
            forest.inherit(self.is_title),
            has_title,
            has_title[parent],
            after_title,
        ]

    def _of_furniture(self) -> list[np.ndarray]:
        is_noise = self.in_furniture | self.in_remark | (self.link_share > 0.8)
        # Classify a heading by the text block that follows it.
        blocks = np.flatnonzero(self.pages.chars)
        block, next_block = blocks[:-1], blocks[1:]
        precedes_noise = np.zeros(len(self.order), bool)
        precedes_noise[block] = is_noise[next_block] & (
            self.root[block] == self.root[next_block]
        )
        is_content = (self.pages.chars > 0) & ~is_noise & ~self.in_heading
        last_content = self.forest.gather(
            np.where(is_content, self.order, -1), np.maximum
        )
        is_noise_heading = (
            self.in_heading & self._around(precedes_noise) & ~self.has_title
        )
        is_noise_heading &= ~self.is_a("text")
        return [
            self.is_furniture,
            self.in_furniture,
            self.in_masthead,
            self.in_remark,
            self._share_in(is_noise) * ~self.has_title,
            (last_content < 0) & (self.blocks > 1) & ~self.has_title,
            self.forest.inherit(is_noise_heading),
            self.forest.inherit(
                is_noise_heading & (last_content[self.above] < self.order)
            ),
        ]

    def _of_markup(self) -> list[np.ndarray]:
        is_content_tag = (
            self.is_a("article", "main") & ~self.in_furniture & ~self.in_remark
        )
        is_titled_article = self.is_a("article") & self.has_title
        in_titled_article = self.forest.inherit(is_titled_article)
        has_titled_article = self._around(is_titled_article)
        return [
            self.forest.inherit(is_content_tag),
            self._around(is_content_tag),
            in_titled_article & ~self.in_furniture,
            has_titled_article[self.root] & ~in_titled_article & ~has_titled_article,
            self.forest.inherit(self.is_a("article").astype(np.int64), np.add) > 1,
        ]


def _name_bitmask(names: str) -> int:
    words = NAME_WORD_PATTERN.findall(MODIFIER_PATTERN.sub("", names))
    return sum({WORD_TO_GROUP_BIT.get(word.lower(), 0) for word in words})
