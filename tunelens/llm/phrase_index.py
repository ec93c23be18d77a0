"""A positional inverted index with exact phrase and proximity search, in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, zero_if_null
from tunelens.llm.columns import ascii_lower, scratch_name, text_or_empty, with_fields
from tunelens.llm.tables import broadcast_if_small, store

# A word is a run of digits, letters and non-ASCII characters. Java's regex engine uses a lookup
# table for explicitly listed characters, which is much faster than the equivalent ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into words, lowercasing only A to Z. Null text yields an empty array."""
    return F.regexp_extract_all(ascii_lower(text_or_empty(text)), F.lit(_WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words that :func:`tokenize_words` would return."""
    return F.regexp_count(text_or_empty(text), F.lit(_WORD)).cast("long")


def build_index(documents: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialize the output of :func:`build_postings` for reuse across searches."""
    return store(build_postings(documents, vocabulary), "postings")


def build_postings(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return one posting (``term``, ``document``, ``position``) per word occurrence.

    Terms and documents are keyed by hashes, so ids may be null or duplicated. Searches verify
    candidates against the actual words, so hash collisions do not affect results. If the queries
    are known in advance, ``vocabulary`` (a single column of words) restricts the index to the
    posting lists they need. Each task writes the postings for its own input texts, so posting
    lists are never collected into a single partition.
    """
    postings = documents.select(
        _document_key().alias("document"),
        F.posexplode(tokenize_words("text")).alias("position", "word"),
    ).select(F.xxhash64("word").alias("term"), "document", "position")
    if vocabulary is not None:
        terms = vocabulary.select(
            F.xxhash64(vocabulary.columns[0]).alias("term")
        ).distinct()
        postings = postings.join(broadcast_if_small(terms), "term", "semi")
    return postings


def find_phrases(
    documents: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    max_terms: int = 2,
) -> DataFrame:
    """Add a ``matches`` column with each document's occurrences of ``phrases``, sorted by position.

    ``phrases`` has a non-empty array column ``words``. Each match is a struct of ``start`` (a
    zero-based word offset) and all columns of its phrase. With ``slop=0``, the words must be
    consecutive and in order. Otherwise the phrase is anchored at an occurrence of its rarest word,
    and every other word may be up to ``slop`` positions from its expected position.

    The posting lists of each phrase's ``max_terms`` rarest words are aligned to the phrase start
    and intersected. The few remaining candidates are verified against the document's words.
    Candidates are materialized eagerly, so the result does not re-read ``index`` or ``phrases``.
    """
    # If two phrase keys collide, both phrases are verified at the candidate positions of either.
    keyed_phrases = phrases.select(
        F.xxhash64("words").alias("phrase"), F.struct("*").alias("details")
    )
    candidates = (
        _intersect_postings(index, _rarest_terms(index, phrases, max_terms), slop)
        .join(broadcast_if_small(keyed_phrases), "phrase")
        .groupBy("document")
        .agg(F.collect_list(F.struct("start", "details.*")))
    )
    key_col = scratch_name(documents, "key")
    candidates_col = scratch_name(documents, "found")
    joined = documents.join(
        store(candidates.toDF(key_col, candidates_col), "candidates"),
        _document_key() == F.col(key_col),
        "left",
    )

    def verify_candidates(words: Column) -> Column:
        return F.sort_array(
            F.filter(candidates_col, lambda match: _phrase_matches(match, words, slop))
        )

    matches = F.when(
        F.col(candidates_col).isNotNull(),
        _let(tokenize_words("text"), verify_candidates),
    )
    fields = F.struct(matches.otherwise(F.array()).alias("matches"))
    return with_fields(joined, fields).drop(key_col, candidates_col)


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _rarest_terms(index: DataFrame, phrases: DataFrame, max_terms: int) -> DataFrame:
    """Return each phrase's rarest terms with their ``offset``, ``bit`` flag and ``all_bits`` mask."""
    terms = phrases.select(
        F.xxhash64("words").alias("phrase"),
        F.least(F.size("words"), F.lit(max_terms)).alias("lists"),
        F.posexplode("words").alias("offset", "word"),
    ).select("phrase", "lists", "offset", F.xxhash64("word").alias("term"))
    term_counts = terms.distinct().join(index.groupBy("term").count(), "term", "left")
    rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy(zero_if_null("count"), "offset")
    )
    rarest = term_counts.withColumn("rank", rank).filter(
        F.col("rank") <= F.col("lists")
    )
    bitmask_exprs = [
        "shiftleft(1, rank - 1) AS bit",
        "shiftleft(1, lists) - 1 AS all_bits",
    ]
    return store(
        rarest.selectExpr("phrase", "term", "offset", *bitmask_exprs), "rarest-terms"
    )


def _intersect_postings(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Return each (``document``, ``phrase``, ``start``) where all the phrase's selected terms match."""
    term_slop = F.when(F.col("bit") == 1, 0).otherwise(slop)
    offsets = F.sequence(F.col("offset") - term_slop, F.col("offset") + term_slop)
    term_offsets = terms.withColumn("offset", F.explode(offsets))
    return (
        index.join(broadcast_if_small(term_offsets), "term")
        .groupBy(
            "document", "phrase", (F.col("position") - F.col("offset")).alias("start")
        )
        .agg((F.bit_or("bit") == F.max("all_bits")).alias("in_all"))
        .filter("in_all")
    )


def _phrase_matches(match: Column, words: Column, slop: int) -> Column:
    def is_within_slop(word: Column, offset: Column) -> Column:
        nearby_words = [
            F.get(words, match["start"] + offset + shift)
            for shift in range(-slop, slop + 1)
        ]
        return word.isin(*nearby_words).eqNullSafe(True)

    return ~F.array_contains(F.transform(match["words"], is_within_slop), False)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]
