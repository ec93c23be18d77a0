"""Word n-gram (shingle) sets, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tunelens.llm.batches import (
    rebatch_by_bytes,
    dictionary_encode_tokens,
    lengths_to_offsets,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sparse incidence matrix rows: each text's hashes in ascending order, and its hash count."""

    hashes: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> ShingleSets:
    """Hash the distinct word n-grams of each text after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``n`` words yields a single shingle
    of all its words, and a text with no words yields none.
    """
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    hash_sets = [
        hashes
        for batch in rebatch_by_bytes(chunks)
        for hashes in _shingle_slice(batch, n)
    ]
    sizes = np.fromiter(map(len, hash_sets), np.int64, len(hash_sets))
    return ShingleSets(np.concatenate([np.empty(0, np.uint64), *hash_sets]), sizes)


def _shingle_slice(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = dictionary_encode_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Pad each text with n zeros so that no n-gram crosses into the next text.
    word_counts = np.bincount(words.rows, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts + n)
    padded = np.zeros(offsets[-1] + n, np.uint64)
    padded[np.arange(len(words.ids)) + n * words.rows] = word_hashes[words.ids]
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n):
        ngram_hashes = (
            ngram_hashes + padded[shift : shift + len(ngram_hashes)]
        ) * _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)

    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    return [
        _distinct(ngram_hashes[start : start + count])
        for start, count in zip(offsets, ngram_counts)
    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]
