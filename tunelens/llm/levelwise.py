"""Level-wise (Apriori-style) frequent itemset mining for baskets too long for FP-growth.

FP-growth enumerates every frequent itemset, and a frequent basket of ``n`` tokens has ``2**n``. A
level-wise search can prune early: a token that excludes no wanted example cannot improve the
confidence of its itemset or of any superset. See Bayardo, Agrawal and Gunopulos,
"Constraint-Based Rule Mining in Large, Dense Databases" (1999).
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.tables import store

Tokens = tuple[str, ...]

_OCCURRENCES_SCHEMA = (
    "tokens array<string>, hits long, misses long, is_long boolean, part_misses long"
)
_ROW_BATCH_SIZE = 20_000


class ItemsetCounts(NamedTuple):
    """An itemset and its support counts in unwanted (``hits``) and wanted (``misses``) examples."""

    tokens: Tokens
    hits: int
    misses: int


def mine_long_baskets(
    baskets: DataFrame, length_threshold: int, min_hits: float
) -> list[ItemsetCounts]:
    """Return the frequent itemsets in long unwanted baskets that may improve on their subsets.

    ``baskets`` has columns ``unwanted`` and ``tokens``, and all rows must use the same token order.
    Counts cover all baskets regardless of length. Duplicate baskets are searched only once.
    """
    is_unwanted = F.col("unwanted")
    distinct_baskets = baskets.groupBy("tokens").agg(
        F.count_if(is_unwanted).alias("hits"), F.count_if(~is_unwanted).alias("misses")
    )
    is_long = (F.col("hits") > 0) & (F.size("tokens") > length_threshold)
    distinct_baskets = store(
        distinct_baskets.withColumn("is_long", is_long), "distinct-baskets"
    )

    itemsets: list[ItemsetCounts] = []
    for size in count(1):
        miss_counts = {(): sys.maxsize} | {
            tokens: misses for tokens, _, misses in itemsets if misses
        }
        level_itemsets = _count_level(distinct_baskets, miss_counts, size, min_hits)
        itemsets += level_itemsets
        if not any(itemset.misses for itemset in level_itemsets):
            return itemsets


def _count_level(
    baskets: DataFrame, miss_counts: Mapping[Tokens, int], size: int, min_hits: float
) -> list[ItemsetCounts]:
    def generate_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            basket | {"tokens": tokens, "part_misses": min_subset_misses}
            for batch in batches
            for basket in batch.to_pylist()
            for tokens, min_subset_misses in _generate_candidates(
                (), basket["tokens"], miss_counts, size
            )
        )
        while chunk := list(islice(rows, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    hits, misses = F.sum("hits"), F.sum("misses")
    meets_constraints = (
        F.bool_or("is_long") & (hits >= min_hits) & (misses < F.min("part_misses"))
    )
    level_itemsets = (
        baskets.mapInArrow(generate_occurrences, _OCCURRENCES_SCHEMA)
        .groupBy("tokens")
        .agg(
            hits.alias("hits"),
            misses.alias("misses"),
            meets_constraints.alias("is_kept"),
        )
        .filter("is_kept")
    )
    return [
        ItemsetCounts(tuple(row.tokens), row.hits, row.misses)
        for row in level_itemsets.collect()
    ]


def _generate_candidates(
    prefix: Tokens,
    remaining: Sequence[str],
    miss_counts: Mapping[Tokens, int],
    size: int,
) -> Iterator[tuple[Tokens, int]]:
    """Yield each extension of ``prefix`` to ``size`` tokens whose subsets are all in ``miss_counts``.

    Each candidate is paired with the minimum miss count of its immediate subsets.
    """
    for i, token in enumerate(remaining):
        candidate = (*prefix, token)
        if len(candidate) < size:
            if candidate in miss_counts:
                yield from _generate_candidates(
                    candidate, remaining[i + 1 :], miss_counts, size
                )
        elif min_subset_misses := min(
            miss_counts.get(subset, 0) for subset in combinations(candidate, size - 1)
        ):
            yield candidate, min_subset_misses
