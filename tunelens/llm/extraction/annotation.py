"""Generate labeled training pages for the extractor from an unlabeled crawl."""

import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.columns import text_or_empty
from tunelens.llm.extraction.dom import Node, mark, parse_pages
from tunelens.llm.extraction.layouts import generate_page
from tunelens.llm.sampling import bounded_sample
from tunelens.llm.tables import store

_HEADING_MASK = mark("headline", "heading")
_PROSE_MASK = _HEADING_MASK | mark("paragraph", "quote", "content_hint")


def annotate_pages(
    pages: DataFrame, max_pages: int = 200, num_layouts: int = 2_800
) -> DataFrame:
    """Build training pairs of ``html`` and main ``text`` from at most ``max_pages`` crawled pages.

    A page is labeled directly if its only ``<article>`` contains a heading and only prose. To cover
    other site structures, the sampled words are also used to generate about ``num_layouts``
    synthetic pages with random layouts and known main text. Pages without text are skipped.
    """
    non_empty = pages.select(text_or_empty("html").alias("html")).filter(
        F.col("html") != ""
    )
    sample = store(
        bounded_sample(non_empty, max_pages, "html").distinct(), "page-sample"
    )
    layouts_per_page = -(-num_layouts // max(sample.count(), 1))

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            nodes = parse_pages([html])
            if words := " ".join(node.text for node in nodes).replace("©", "").split():
                rng = random.Random(html)
                pairs = [generate_page(words, rng) for _ in range(layouts_per_page)]
                if article_text := _plain_article(nodes):
                    pairs.append((html, article_text))
                yield pa.record_batch(
                    list(map(pa.array, zip(*pairs))), ["html", "text"]
                )

    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return store(
        repartitioned.mapInArrow(annotate_partition, "html string, text string"),
        "annotated-pages",
    )


def _plain_article(nodes: Sequence[Node]) -> str | None:
    article_indices = [
        index for index, node in enumerate(nodes) if node.marks & mark("article")
    ]
    if len(article_indices) != 1:
        return None
    descendants = nodes[article_indices[0] + 1 : nodes[article_indices[0]].end]
    non_prose_flags = (
        node.marks & ~_PROSE_MASK or 2 * node.link_chars > len(node.text)
        for node in descendants
    )
    if not any(non_prose_flags) and any(
        node.marks & _HEADING_MASK for node in descendants
    ):
        return "\n".join(node.text for node in descendants if node.text)
    return None
