"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalised text."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import zero_if_null
from tunelens.llm.batches import Fields, flat_values, map_texts, sigmoid
from tunelens.llm.columns import with_fields
from tunelens.llm.folding import normalize_texts
from tunelens.llm.sampling import labelled_texts
from tunelens.llm.tables import store
from tunelens.session import get_shuffle_partitions

# English insults that are rarely benign. A trailing * is a wildcard for any suffix.
INSULTS = (
    "asshole*",
    "bitch",
    "bitches",
    "cretin",
    "cretins",
    "dickhead*",
    "dumbass*",
    "fuck you",
    "idiot",
    "idiots",
    "imbecile*",
    "kill yourself",
    "moron",
    "morons",
    "motherfuck*",
    "piece of shit",
    "scumbag*",
)
# Allowlist of benign phrases containing words that are insults in other contexts.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "trash collection",
)

_MIN_TOXIC_USES = 3


@dataclass(frozen=True)
class Lexicon:
    """Term weights and the parameters for combining matches into a score.

    A term is a word, a phrase, or a prefix followed by ``*``. A text's log odds of being toxic are
    ``bias`` plus the length-normalised weights of all matches. Weights are halved at
    ``half_weight_words`` words and decay further in longer texts. Matches inside one of the
    ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0
    half_weight_words: int = 300

    def dilution(self, word_count: np.ndarray | int) -> np.ndarray | float:
        """Return the length normalisation factor for a text with ``word_count`` words."""
        return self.half_weight_words / (self.half_weight_words + word_count)


BASIC_LEXICON = Lexicon(dict.fromkeys(INSULTS, 8.0))


class _TermMatcher:
    """Aho-Corasick matcher that finds all terms and exceptions in one pass over normalised text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        entries = [*terms, *exceptions]
        for index, (entry, normalized) in enumerate(
            zip(entries, normalize_texts(entries))
        ):
            pattern = _normalize_confusables(
                normalized.rstrip() if entry.endswith("*") else normalized
            )
            is_term = index < len(terms)
            if pattern.strip() and not (is_term and pattern in self.automaton):
                self.automaton.add_word(
                    pattern, (len(pattern), index if is_term else -1)
                )
        self.automaton.make_automaton()

    def count(self, normalized_text: str) -> Counter[int]:
        """Count matches by term index, skipping any that fall inside an exception phrase."""
        matches = (
            self.automaton.iter(_normalize_confusables(normalized_text))
            if len(self.automaton)
            else ()
        )
        counts, exception_end = Counter(), -1
        for _, term_id, end in sorted(
            (end - length, term_id, end) for end, (length, term_id) in matches
        ):
            if term_id < 0:
                exception_end = max(exception_end, normalized_text.find(" ", end))
            elif end > exception_end:
                counts[term_id] += 1
        return counts


def _normalize_confusables(text: str) -> str:
    """Map ``l`` to ``i`` for matching, since the digit 1 can substitute for either letter."""
    return text.replace("l", "i")


def score_toxicity(
    documents_df: DataFrame, lexicon: Lexicon = BASIC_LEXICON
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the sorted ``toxic_terms`` in the full ``text``.

    Null and empty texts match no terms and get the low baseline score given by the bias. Rows are
    scored independently, so duplicate rows and other columns are preserved. Existing columns with
    the output names are overwritten.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_batch(texts: pa.Array) -> Fields:
        matcher = _TermMatcher(terms, lexicon.exceptions)
        raw_scores, matched_terms = [], []
        for text in normalize_texts(texts.to_pylist()):
            counts = matcher.count(text)
            total_weight = sum(
                weights[term_id] * count for term_id, count in counts.items()
            )
            raw_scores.append(
                total_weight * lexicon.dilution(text.count(" ") - 1) if counts else 0.0
            )
            matched_terms.append(sorted(terms[term_id] for term_id in counts))
        return {
            "toxicity": sigmoid(lexicon.bias + np.array(raw_scores)),
            "toxic_terms": pa.array(matched_terms, pa.list_(pa.string())),
        }

    scores = map_texts(
        score_batch, "text", "toxicity double, toxic_terms array<string>"
    )
    return with_fields(documents_df, scores)


def fit_lexicon(
    documents_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = BASIC_LEXICON,
    max_examples: int = 15_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend ``base_lexicon`` using at most ``max_examples`` labelled documents; label 1 is toxic.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Spark counts all words and prefixes in the
    examples and selects the ``max_terms`` most discriminative. A sparse logistic regression on
    their matches then fits the bias and the weights, with the base weights as lower bounds. If
    either class has no examples, ``base_lexicon`` is returned unchanged.
    """
    examples_df = labelled_texts(documents_df, labels_df, max_examples)
    if examples_df.select("label").distinct().count() < 2:
        return base_lexicon
    examples_df = examples_df.repartition(
        get_shuffle_partitions(documents_df.sparkSession)
    )
    terms = list(
        dict.fromkeys(
            [
                *base_lexicon.weights,
                *_select_discriminative_terms(examples_df, max_terms),
            ]
        )
    )

    def count_matches(texts: pa.Array) -> Fields:
        matcher = _TermMatcher(terms, base_lexicon.exceptions)
        normalized = normalize_texts(texts.to_pylist())
        term_counts = [matcher.count(text) for text in normalized]
        return {
            "terms": pa.array(
                [list(counts) for counts in term_counts], pa.list_(pa.int32())
            ),
            "counts": pa.array(
                [list(counts.values()) for counts in term_counts], pa.list_(pa.int32())
            ),
            "words": np.array([text.count(" ") - 1 for text in normalized]),
        }

    matches = map_texts(
        count_matches, "text", "terms array<int>, counts array<int>, words long"
    )
    table = with_fields(examples_df, matches).drop("text").toArrow().sort_by("doc_id")
    row_ids = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    feature_values = (
        flat_values(table["counts"])
        * base_lexicon.dilution(table["words"].to_numpy())[row_ids]
    )
    min_weights = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    weights, bias = _fit_logistic_regression(
        row_ids,
        flat_values(table["terms"]),
        feature_values,
        table["label"].to_numpy(),
        min_weights,
    )
    positive_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return replace(base_lexicon, weights=positive_weights, bias=bias)


def _select_discriminative_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Return words and prefixes found mostly in toxic examples, by descending likelihood ratio.

    With many rare words, some occur in toxic examples by chance and would overfit label noise. To
    correct for multiple testing, a term's likelihood ratio must exceed the number of words tested.

    A prefix qualifies only if several mostly toxic words branch from it. A single word is not
    enough evidence to flag every other word with the same prefix.
    """

    def extract_distinct_words(texts: pa.Array) -> Fields:
        words = [list(set(text.split())) for text in normalize_texts(texts.to_pylist())]
        return {"words": pa.array(words, pa.list_(pa.string()))}

    words = map_texts(extract_distinct_words, "text", "words array<string>")["words"]
    word_counts_df = store(
        examples_df.select("label", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("uses")),
        "word-counts",
    )
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    toxic_rate = (zero_if_null(F.sum(toxic_count)) + 1) / (
        zero_if_null(F.sum(total_count)) + 2
    )
    base_rate, num_tested = word_counts_df.select(
        toxic_rate, F.count_if(total_count >= _MIN_TOXIC_USES)
    ).first()

    prefixes = [
        F.when(
            F.length("word") >= length,
            F.concat(F.left("word", F.lit(length)), F.lit("*")),
        )
        for length in range(3, 9)
    ]

    def log_ratio_term(observed: Column, expected_rate: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / (total_count * expected_rate)
        )

    log_ratio = log_ratio_term(toxic_count, base_rate) + log_ratio_term(
        total_count - toxic_count, 1 - base_rate
    )
    is_mostly_toxic = toxic_count / total_count >= (1 + 2 * base_rate) / 3
    next_letter = F.when(is_mostly_toxic, F.substr("word", F.length("term"), F.lit(1)))
    letter_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.ascii(next_letter) % 64
    )
    top_terms_df = (
        word_counts_df.select("*", F.explode(F.array("word", *prefixes)).alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum(toxic_count).alias("toxic"),
            F.sum(total_count).alias("uses"),
            F.bit_count(F.bit_or(letter_bit)).alias("branches"),
        )
        .filter(
            (toxic_count >= _MIN_TOXIC_USES)
            & is_mostly_toxic
            & (log_ratio > math.log1p(num_tested))
        )
        .filter(~F.col("term").endswith("*") | (F.col("branches") >= 3))
        .orderBy(-log_ratio, "term")
        .limit(max_terms)
    )
    return [row["term"] for row in top_terms_df.collect()]


def _fit_logistic_regression(
    row_ids: np.ndarray,
    terms: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    min_weights: np.ndarray,
    l1_penalty: float = 0.01,
    l2_penalty: float = 0.01,
    num_steps: int = 2_000,
) -> tuple[np.ndarray, float]:
    """Fit an elastic net logistic regression using accelerated projected gradient descent.

    The last coefficient is the bias. It is constrained to be negative, so a text with no matches
    is never classified as toxic.
    """
    row_ids = np.concatenate([row_ids, np.arange(len(labels))])
    terms = np.concatenate([terms, np.full(len(labels), len(min_weights))])
    values = np.concatenate([values, np.ones(len(labels))])
    curvature = (
        np.bincount(terms, values * np.bincount(row_ids, values)[row_ids]) / 4
        + l2_penalty
    )
    is_weight = np.arange(len(min_weights) + 1) < len(min_weights)
    lower_bounds = np.append(min_weights, -np.inf)
    upper_bounds = np.append(np.full(len(min_weights), np.inf), -1)

    coefs = lookahead = np.clip(0, lower_bounds, upper_bounds)
    for step in range(num_steps):
        errors = sigmoid(np.bincount(row_ids, values * lookahead[terms])) - labels
        gradient = np.bincount(terms, values * errors[row_ids]) + is_weight * (
            l1_penalty + l2_penalty * lookahead
        )
        previous_coefs = coefs
        coefs = np.clip(lookahead - gradient / curvature, lower_bounds, upper_bounds)
        lookahead = coefs + step / (step + 3) * (coefs - previous_coefs)
    return coefs[:-1], float(coefs[-1])
