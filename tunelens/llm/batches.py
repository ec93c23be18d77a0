"""Vectorized text processing with NumPy inside Spark tasks, in batches bounded by byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName
from tunelens.llm.columns import text_or_empty

SLICE_BYTES = 2 * 2**20

Fields = Mapping[str, pa.Array | np.ndarray]


def map_texts(
    func: Callable[[pa.Array], Fields],
    text: ColumnOrName,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to text batches and return its fields as a struct. Nulls are read as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, slice_bytes):
            fields = func(texts)
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, schema)(text_or_empty(text))


def rebatch_by_bytes(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Rebatch texts in order so that each batch exceeds ``slice_bytes`` by at most one text."""
    pending, pending_bytes = [], 0
    for texts in filter(len, batches):
        ends = pending_bytes + np.cumsum(
            pc.binary_length(texts).to_numpy() + 8, dtype=np.int64
        )
        boundaries = [0, *np.flatnonzero(np.diff(ends // slice_bytes, prepend=0)) + 1]
        for start, stop in pairwise(boundaries):
            yield pa.concat_arrays([*pending, texts[start:stop]])
            pending = []
        if boundaries[-1] < len(texts):
            pending.append(texts[boundaries[-1] :])
        pending_bytes = ends[-1] % slice_bytes
    if pending:
        yield pa.concat_arrays(pending)


class EncodedTokens(NamedTuple):
    """A batch's tokens in order, each with its ``vocabulary`` id and source row index."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def dictionary_encode_tokens(token_lists: pa.ListArray) -> EncodedTokens:
    """Flatten and dictionary-encode lists of words or lines, dropping empty tokens."""
    tokens = token_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return EncodedTokens(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it once per distinct code point."""
    counts = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codepoints] = [
        func(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup[codepoints]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per row."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flat_values(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
