"""Train a DOM node classifier and use it to extract the main text from HTML pages."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.batches import Fields, map_texts
from tunelens.llm.columns import text_or_empty, with_fields
from tunelens.llm.extraction.boosting import BoostedTrees, fit_trees
from tunelens.llm.extraction.dom import Node, parse_pages
from tunelens.llm.extraction.features import DomForest, node_features
from tunelens.llm.sampling import bounded_sample


def fit_extractor(
    annotated: DataFrame, max_pages: int = 3_000, nodes_per_page: int = 40
) -> BoostedTrees:
    """Fit the extractor on pages' ``html`` and their main ``text``, which has one block per line.

    A node is a positive example if its subtree contains a main text block. At most
    ``nodes_per_page`` random nodes from each of at most ``max_pages`` pages are collected to the
    driver. Nulls are treated as empty strings. With no pages, the model keeps all visible text.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _sample_training_examples(**page, count=nodes_per_page)
                for page in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"seed": batch["seed"], "examples": pa.array(examples)}
            )

    pages = annotated.select(
        *(text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    sample = (
        bounded_sample(pages, max_pages, "html")
        .withColumn("seed", F.crc32(F.col("html").cast("binary")))
        .repartition(annotated.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(featurize_partition, "seed long, examples binary")
    )
    num_columns = node_features(parse_pages([""])).shape[1] + 1
    serialized = b"".join(examples for _, examples in sorted(sample.collect()))
    examples = np.frombuffer(serialized, np.float32).reshape(-1, num_columns)
    return fit_trees(examples[:, :-1], examples[:, -1])


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text of each page's full ``html``, adding or replacing the ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    emitted in document order, one per line. ``<br>`` also ends a block. Null or empty pages, and
    pages with no main text, yield an empty string. Rows are processed independently without a
    shuffle, so duplicate rows and other columns are preserved.
    """

    def extract_batch(html: pa.Array) -> Fields:
        nodes = parse_pages(html.to_pylist())
        page_blocks: list[list[str]] = []
        for node, is_selected in zip(
            nodes, decode(nodes, model.log_odds(node_features(nodes)))
        ):
            if node.parent < 0:
                page_blocks.append([])
            elif is_selected and node.text:
                page_blocks[-1].append(node.text)
        return {
            "text": pa.array(["\n".join(blocks) for blocks in page_blocks], pa.string())
        }

    return with_fields(pages, map_texts(extract_batch, "html", "text string"))


def decode(nodes: Sequence[Node], log_odds: np.ndarray) -> list[bool]:
    """Return the most likely node mask in which an element is selected iff one of its children is.

    A bottom-up pass computes the best score of each subtree given that its root is selected. A
    top-down pass then selects each selected element's children with non-negative scores, always
    including its best-scoring child.
    """
    scores = log_odds.tolist()
    best_child = [-1] * len(nodes)
    best_score = [-np.inf] * len(nodes)
    for index in reversed(range(len(nodes))):
        if not nodes[index].text:
            scores[index] += min(best_score[index], 0)
        if (parent := nodes[index].parent) >= 0:
            scores[parent] += max(scores[index], 0)
            if scores[index] > best_score[parent]:
                best_child[parent], best_score[parent] = index, scores[index]

    selected = [score >= 0 for score in scores]
    for index, node in enumerate(nodes):
        if node.parent >= 0:
            selected[index] = selected[node.parent] and (
                selected[index] or best_child[node.parent] == index
            )
    return selected


def _sample_training_examples(html: str, text: str, seed: int, count: int) -> bytes:
    """Sample up to ``count`` of a page's nodes, serializing each as its features then its label."""
    nodes = parse_pages([html])
    lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
    labels = (
        DomForest(nodes).below(np.array([node.text in lines for node in nodes])) > 0
    )
    examples = np.column_stack([node_features(nodes), labels])
    return np.random.default_rng(seed).permutation(examples)[:count].tobytes()
