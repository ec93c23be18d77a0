"""Compute features for each DOM node from its subtree, attributes, ancestors and siblings.

Nodes are in document order, so each subtree is a contiguous range and aggregates use prefix sums.
"""

from collections.abc import Sequence

import numpy as np

from tunelens.llm.batches import lengths_to_offsets
from tunelens.llm.extraction.dom import HINT_FAMILIES, MARKS, Node, mark

_BOILERPLATE_MASK = mark(
    "navigation", "footer", "aside", "form", *HINT_FAMILIES.keys() - {"content_hint"}
)


class DomForest:
    """The tree structure of the parsed pages, stored as index arrays."""

    def __init__(self, nodes: Sequence[Node]) -> None:
        self.numbers = np.arange(len(nodes))
        self.ends = np.array([node.end for node in nodes])
        parents = np.array([node.parent for node in nodes])
        self.is_root = parents < 0
        self.parents = np.where(self.is_root, self.numbers, parents)
        self.roots = np.maximum.accumulate(np.where(self.is_root, self.numbers, 0))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes among each node and its ancestors."""
        end_counts = np.bincount(self.ends[flags], minlength=len(flags) + 1)[:-1]
        return np.cumsum(flags - end_counts)

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that start before each node on the same page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its siblings."""
        return np.bincount(self.parents, values * ~self.is_root)[self.parents]

    def neighbours(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of each node's previous and next siblings, or -1 if there is none."""
        has_next = self.ends < self.ends[self.parents]
        previous_values, next_values = np.full((2, len(values)), -1.0)
        next_values[has_next] = values[self.ends[has_next]]
        previous_values[self.ends[has_next]] = values[has_next]
        return previous_values, next_values


def node_features(nodes: Sequence[Node]) -> np.ndarray:
    """Build a feature matrix with one row per node."""
    forest = DomForest(nodes)
    node_chars = np.array([len(node.text) for node in nodes])
    node_link_chars = np.array([node.link_chars for node in nodes])
    is_text = node_chars > 0
    ones = np.ones(len(nodes), bool)
    marks = np.array([node.marks for node in nodes])
    flags = {name: marks >> bit & 1 == 1 for bit, name in enumerate(MARKS)}

    num_chars = forest.below(node_chars)
    num_blocks = forest.below(is_text)
    prose_chars = forest.below(node_chars - node_link_chars)
    num_tags = forest.below(np.array([node.inline_tags for node in nodes]) + ~is_text)
    link_density = 1 - (prose_chars + 1) / (num_chars + 1)
    page_prose_chars = prose_chars[forest.roots] + 1
    subtree_features = [
        num_chars,
        num_blocks,
        num_chars / (num_tags + 1),
        num_chars / np.maximum(num_blocks, 1),
        link_density,
        prose_chars / page_prose_chars,
        forest.below(flags["paragraph"]) / np.maximum(num_blocks, 1),
        forest.below(np.array(["©" in node.text for node in nodes])),
    ]

    num_siblings = forest.among_siblings(ones)
    grandparents = forest.parents[forest.parents]
    context_features = [
        is_text,
        forest.above(ones),
        num_siblings,
        forest.among_siblings(flags["paragraph"]) / np.maximum(num_siblings, 1),
        forest.among_siblings(flags["headline"]),
        num_chars[forest.parents] / np.maximum(num_siblings, 1),
        prose_chars / (prose_chars[forest.parents] + 1),
        *forest.neighbours(num_chars),
        *forest.neighbours(link_density),
        *(
            values[ancestors]
            for values in subtree_features[4:6]
            for ancestors in (forest.parents, grandparents)
        ),
        forest.earlier(node_chars - node_link_chars) / page_prose_chars,
        num_blocks[forest.roots] - forest.earlier(is_text) - num_blocks,
    ]

    landmark_features = []
    for name in ("headline", "article", "main", "content_hint"):
        counts = forest.below(flags[name])
        ancestor_distance = np.where(
            counts[forest.roots] > 0, forest.above(counts == 0), -1
        )
        landmark_features += [counts, ancestor_distance, forest.earlier(flags[name])]

    # Don't inherit marks from wrappers around the headline, such as <div class="has-sidebar">:
    # they are a weak signal for their descendants.
    lacks_headline = forest.below(flags["headline"]) == 0
    inherited_features = [
        forest.above(flag & lacks_headline) for flag in flags.values()
    ]
    is_boilerplate = (marks & _BOILERPLATE_MASK > 0) & lacks_headline
    inherited_features += [
        forest.above(is_boilerplate & (flags["content_first"] == value))
        for value in (0, 1)
    ]
    container_marks = ("article", "main", "content_hint", "header", "frame_hint")
    container_features = [forest.above(flags[name]) for name in container_marks]
    columns = [
        *subtree_features,
        *context_features,
        *landmark_features,
        *flags.values(),
        *inherited_features,
        *container_features,
    ]
    return np.array(columns, np.float32).T
