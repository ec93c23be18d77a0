"""Detecting benchmark contamination in training documents by n-gram overlap, in pure Spark SQL."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import evaluate_once
from tunelens.llm.columns import with_fields
from tunelens.llm.phrase_index import (
    find_phrases,
    build_postings,
    word_count,
    tokenize_words,
)
from tunelens.llm.tables import scratch_tables


def build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct benchmark n-grams as ``words``, with the ``item_ids`` containing each.

    An item shorter than ``ngram_size`` words yields one window, and one with no words yields none.
    """
    items = evaluate_once(
        benchmark.select("item_id", "text"), "all", tokenize_words("text")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - ngram_size + 1, F.lit(1)))
    return (
        items.filter(F.size("all") > 0)
        .select("item_id", "all", F.explode(starts).alias("start"))
        .groupBy(F.slice("all", "start", ngram_size).alias("words"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    overlap_threshold: float = 0.05,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add columns that measure each document's n-gram overlap with the ``benchmark`` items.

    The new columns replace any existing columns of the same name:

    - ``matches``: every match, as ``start`` (word offset), ``words`` and ``item_ids``
    - ``n_words``, and ``n_hit``, the number of words covered by any match
    - ``item_ids``: the distinct ids of the matched items, in ascending order
    - ``contaminated``: whether ``n_hit / n_words`` is positive and at least ``overlap_threshold``

    A positive ``slop`` also matches n-grams whose words are shifted by up to that many positions.
    ``index`` may be a full index of the same documents, reused from an earlier benchmark.

    Each input row yields one output row based on its own text, even if its id is null or a
    duplicate. Null texts have no words. An item with a null id counts toward ``n_hit`` but is
    omitted from ``item_ids``. With an empty benchmark, no document is contaminated.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        ngrams = materialize(build_benchmark_windows(benchmark, ngram_size), "windows")
        if index is None:
            index = materialize(
                build_postings(documents, ngrams.select(F.explode("words"))), "postings"
            )
        matches_df = find_phrases(documents, index, ngrams, slop)

    def get_positions(match: Column) -> Column:
        return F.sequence(match["start"], match["start"] + F.size(match["words"]) - 1)

    # With slop, a match may extend past either end of the text.
    hit_positions = F.array_distinct(F.flatten(F.transform("matches", get_positions)))
    n_hit = F.size(
        F.filter(hit_positions, lambda pos: pos.between(0, F.col("n_words") - 1))
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten("matches.item_ids")))
    metrics_df = with_fields(matches_df, F.struct(word_count("text").alias("n_words")))
    metrics_df = metrics_df.withColumns(
        {"n_hit": n_hit.cast("long"), "item_ids": item_ids}
    )
    ratio = Fraction(overlap_threshold).limit_denominator(10**6)
    meets_threshold = (
        F.col("n_hit") * ratio.denominator >= F.col("n_words") * ratio.numerator
    )
    return metrics_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
