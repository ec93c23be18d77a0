"""Language identification by pooling the per-byte predictions of a recurrent network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.batches import (
    Fields,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tunelens.llm.columns import text_or_empty, with_fields
from tunelens.llm.gru import PADDING, BidirectionalGru, train
from tunelens.llm.sampling import bounded_sample

UNDETERMINED = "und"
# Input window size for both training and inference. Inference uses consecutive windows.
WINDOW_BYTES = 64

_INFERENCE_BATCH_SIZE = 256
_WINDOWS_PER_DOCUMENT = 8
_TRAINING_BATCH_SIZE = 64
_SPLICED_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and the language label of each output class."""

    languages: Sequence[str]
    network: BidirectionalGru


def fit_language_model(
    documents: DataFrame,
    max_documents: int = 4_000,
    units: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_documents`` documents.

    Up to eight windows are sampled from anywhere in each text, so about 2 MB is collected to the
    driver by default. Duplicate documents yield identical windows, which are deduplicated. Rows
    with a null language or no letters are skipped; if none remain, the model always predicts ``und``.
    """
    valid_documents = documents.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    max_start = F.greatest(F.octet_length("text") - WINDOW_BYTES, F.lit(0))
    hashes = (F.hash("text", F.lit(i)) for i in range(_WINDOWS_PER_DOCUMENT))
    starts = (F.pmod(hash_value, max_start + 1) for hash_value in hashes)
    window_cols = [
        F.substring(F.col("text").cast("binary"), start + 1, WINDOW_BYTES)
        for start in starts
    ]
    excerpts = valid_documents.select(
        F.xxhash64("doc_id", "text").alias("key"), "lang", F.array(*window_cols)
    )
    sample = bounded_sample(excerpts, max_documents, "key").collect()
    examples = sorted(
        {(lang, bytes(window)) for _, lang, windows in sample for window in windows}
    )

    rng = np.random.default_rng(seed)
    if not examples:
        return LanguageModel([UNDETERMINED], BidirectionalGru.random(units, 1, rng))
    languages, class_counts = np.unique(
        [lang for lang, _ in examples], return_counts=True
    )
    windows = _split_into_windows([window for _, window in examples])[0]
    network = BidirectionalGru.random(units, len(languages), rng)
    batches = _training_batches(windows, class_counts, rng)
    return LanguageModel(languages.tolist(), train(network, batches, steps))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean probability over all bytes of ``text``.

    ``lang_score`` is that mean, and ``lang_probabilities`` holds the mean for each of the model's
    languages. Ties are broken alphabetically. A text that is null or has no letters is ``und`` with
    score 0. Predictions depend only on each row's text, so duplicate rows and other columns pass
    through. Existing columns with the output names are overwritten.
    """
    class_names = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> Fields:
        windows, text_indices = _split_into_windows(texts.cast(pa.binary()).to_pylist())
        pooled = np.zeros((len(texts), len(model.languages)))
        for batch_slice, probabilities in _predict_byte_probabilities(windows, model):
            non_padding_mask = windows[batch_slice].T != PADDING
            np.add.at(
                pooled,
                text_indices[batch_slice],
                (probabilities * non_padding_mask).sum(axis=1).T,
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        pooled *= has_letter[:, None] / np.maximum(
            pooled.sum(axis=1, keepdims=True), 1e-9
        )
        return {
            "lang_pred": pa.array(
                class_names[np.where(has_letter, pooled.argmax(axis=1), -1)]
            ),
            "lang_score": np.minimum(pooled.max(axis=1), 1),
            "lang_probabilities": to_list_array(
                pooled.ravel(), np.full(len(texts), pooled.shape[1])
            ),
        }

    schema = "lang_pred string, lang_score double, lang_probabilities array<double>"
    return with_fields(documents, map_texts(predict_batch, "text", schema))


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, which segments each text into byte runs with the same predicted language.

    Each span has a zero-based ``start`` and a ``length``, both in UTF-8 bytes, and a ``lang``. The
    spans cover the entire ``text``. A null or empty text has no spans.
    """

    def find_spans(texts: pa.Array) -> Fields:
        windows, _ = _split_into_windows(texts.cast(pa.binary()).to_pylist())
        labels = np.zeros(windows.shape, np.int32)
        for batch_slice, probabilities in _predict_byte_probabilities(windows, model):
            labels[batch_slice] = probabilities.argmax(axis=0).T
        labels = labels[windows != PADDING]
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        boundaries = np.union1d(text_starts, np.flatnonzero(np.diff(labels)) + 1)
        text_indices = text_starts.searchsorted(boundaries[:-1], "right") - 1
        langs = pa.array(model.languages).take(labels[boundaries[:-1]])
        spans = pa.StructArray.from_arrays(
            [boundaries[:-1] - text_starts[text_indices], np.diff(boundaries), langs],
            ["start", "length", "lang"],
        )
        return {
            "lang_spans": to_list_array(
                spans, np.bincount(text_indices, minlength=len(texts))
            )
        }

    schema = "lang_spans array<struct<start: long, length: long, lang: string>>"
    return with_fields(documents, map_texts(find_spans, "text", schema))


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's source text index."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    window_counts = -(-lengths // WINDOW_BYTES)
    padded_lengths = window_counts * WINDOW_BYTES
    padded_bytes = b"".join(map(bytes.ljust, texts, padded_lengths.tolist()))
    symbols = np.frombuffer(padded_bytes, np.uint8).astype(np.int16)
    symbols[
        concat_ranges(
            lengths_to_offsets(padded_lengths)[:-1] + lengths, padded_lengths - lengths
        )
    ] = PADDING
    return symbols.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _predict_byte_probabilities(
    windows: np.ndarray, model: LanguageModel
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        yield batch_slice, model.network.probabilities(windows[batch_slice].T)


def _training_batches(
    windows: np.ndarray, class_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches that sample languages uniformly. ``windows`` must be sorted by language.

    Some windows are spliced from two languages so that the network learns per-position labels.
    """
    class_offsets = lengths_to_offsets(class_counts)
    while True:
        labels = rng.integers(len(class_counts), size=(2, _TRAINING_BATCH_SIZE))
        samples = windows[class_offsets[labels] + rng.integers(class_counts[labels])]
        splice_points = rng.integers(
            int(WINDOW_BYTES / _SPLICED_FRACTION), size=_TRAINING_BATCH_SIZE
        )
        in_first_segment = np.arange(WINDOW_BYTES)[:, None] <= splice_points
        yield np.where(in_first_segment, samples[0].T, samples[1].T), np.where(
            in_first_segment, *labels
        )
