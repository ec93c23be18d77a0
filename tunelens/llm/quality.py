"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Covariance shrinkage follows Friedman, "Regularized Discriminant Analysis" (1989).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.batches import (
    Fields,
    to_list_array,
    code_points,
    flat_values,
    map_characters,
    map_texts,
    dictionary_encode_tokens,
    sigmoid,
)
from tunelens.llm.columns import with_fields
from tunelens.llm.sampling import labelled_texts

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "repeated_word_pairs",
    "stutter",
    "commonest_word",
    "repeated_lines",
)

_LETTER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = ".,;:'\"()-–—‘’“”«»、。，"
# Additive smoothing: a pseudo-count of ordinary words stabilises the ratios of short texts.
_PRIOR_WORDS = 10
_PRIOR_WORD_LENGTH = 5


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = (whitened**2).sum(axis=0)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Gaussians for low- and high-quality documents; empty if either class had no examples."""

    classes: tuple[Gaussian, ...]

    @classmethod
    def of(cls, moments: np.ndarray, pooling: float, shrinkage: float) -> Self:
        """Build a model from per-class sums of ``outer(x, x)``, where ``x = [1, *features]``."""
        counts = moments[:, 0, 0]
        if not counts.all():
            return cls(())
        covariances = [_covariance(class_moments) for class_moments in moments]
        pooled = np.average(covariances, axis=0, weights=counts)
        # The shrinkage target is spherical once features are standardised across both classes.
        target = np.diag(_covariance(moments.sum(axis=0)).diagonal() + 1e-4)
        classes = []
        for count, sums, covariance in zip(counts, moments[:, 0, 1:], covariances):
            blended = (1 - pooling) * covariance + pooling * pooled
            cholesky = np.linalg.cholesky(
                (1 - shrinkage) * blended + shrinkage * target
            )
            classes.append(
                Gaussian(sums / count, cholesky, np.log(count / counts.sum()))
            )
        return cls(tuple(classes))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each document is high quality."""
        if not self.classes:
            return np.ones(len(features))
        low_quality, high_quality = self.classes
        return sigmoid(
            high_quality.log_density(features) - low_quality.log_density(features)
        )


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    pooling: float = 0.7,
    shrinkage: float = 0.04,
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` labelled documents; label 1 is high quality.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Each class covariance is regularised towards
    the pooled covariance by ``pooling`` and towards a diagonal target by ``shrinkage``. Low-quality
    text has much higher variance than prose, so with little pooling any outlier would be classified
    as low quality. Only two small moment matrices are collected to the driver. If either class has
    no examples, the model accepts every text that contains words.
    """
    dim = len(STATISTICS) + 1

    def extract_features(texts: pa.Array) -> Fields:
        features = np.column_stack([np.ones(len(texts)), document_statistics(texts)])
        return {"point": to_list_array(features.ravel(), np.full(len(texts), dim))}

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = flat_values(batch["point"]).reshape(-1, dim)
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    moments_df = (
        labelled_texts(documents_df, labels_df, max_examples)
        .select(
            "label",
            map_texts(extract_features, "text", "point array<double>")["point"].alias(
                "point"
            ),
        )
        .mapInArrow(sum_moments, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    moments = np.zeros((2, dim, dim))
    for flat_index, total in moments_df.collect():
        moments.flat[flat_index] = total
    return QualityModel.of(moments, pooling, shrinkage)


def score_quality(documents_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column with the probability that the full ``text`` is high quality.

    Null, empty and blank texts score 0. Rows are scored independently, so duplicate rows and other
    columns are preserved. An existing ``quality`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> Fields:
        features = document_statistics(texts)
        return {"quality": np.where(features[:, 0] > 0, model.score(features), 0.0)}

    return with_fields(documents_df, map_texts(score_batch, "text", "quality double"))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` features per text, transformed to be closer to Gaussian."""
    counts = _character_counts(texts) | _word_counts(texts)
    word_counts = counts["words"] + _PRIOR_WORDS
    char_counts = counts["characters"] + _PRIOR_WORDS * _PRIOR_WORD_LENGTH

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / denominator))

    return np.column_stack(
        [
            np.log1p(counts["words"]),
            np.log(char_counts / word_counts),
            arcsine_ratio(counts["short_words"] + _PRIOR_WORDS / 3, word_counts),
            *(arcsine_ratio(counts[name], char_counts) for name in STATISTICS[3:7]),
            *(arcsine_ratio(counts[name], word_counts) for name in STATISTICS[7:11]),
            arcsine_ratio(*_repeated_line_lengths(texts)),
        ]
    )


def _covariance(moments: np.ndarray) -> np.ndarray:
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    char_classes = map_characters(
        code_points("".join(texts.to_pylist())), _classify_character, np.uint8
    )
    row_offsets = np.repeat(6 * np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    counts = np.bincount(row_offsets + char_classes, minlength=6 * len(texts)).reshape(
        -1, 6
    )
    return {
        "characters": counts.sum(axis=1) - counts[:, _SPACE],
        "upper_case": counts[:, _UPPER],
        "digits": counts[:, _DIGIT],
        "punctuation": counts[:, _PUNCTUATION],
        "symbols": counts[:, _SYMBOL],
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, word_ids, row_ids = dictionary_encode_tokens(
        pc.utf8_split_whitespace(texts)
    )

    def count_per_text(selected_row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(selected_row_ids, minlength=len(texts))

    vocab_size = max(len(vocabulary), 1)
    row_word_keys, key_indices, frequencies = np.unique(
        row_ids * vocab_size + word_ids, return_inverse=True, return_counts=True
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, row_word_keys // vocab_size, frequencies - 1)
    is_same_text = row_ids[1:] == row_ids[:-1]
    bigrams = np.sort((key_indices[:-1] * vocab_size + word_ids[1:])[is_same_text])
    repeated_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]]
    return {
        "words": count_per_text(row_ids),
        "short_words": count_per_text(
            row_ids[(pc.utf8_length(vocabulary).to_numpy() <= 3)[word_ids]]
        ),
        "repeated_words": count_per_text(row_ids)
        - count_per_text(row_word_keys // vocab_size),
        "repeated_word_pairs": count_per_text(
            row_word_keys[repeated_bigrams // vocab_size] // vocab_size
        ),
        "stutter": count_per_text(row_ids[1:][key_indices[1:] == key_indices[:-1]]),
        "commonest_word": max_repeats,
    }


def _repeated_line_lengths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character count in duplicate lines and its smoothed total in all lines."""
    lines, line_ids, row_ids = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(lines).to_numpy()[line_ids]
    first_indices = np.unique(row_ids * len(lines) + line_ids, return_index=True)[1]
    total = np.bincount(row_ids, lengths, len(texts))
    repeated = total - np.bincount(
        row_ids[first_indices], lengths[first_indices], len(texts)
    )
    return repeated, total + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
