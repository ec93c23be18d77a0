"""Vectorized byte-level BPE encoding and decoding.

Instead of encoding each text separately, a task collects the distinct words of a shard, indexes
every pair of adjacent tokens by merge rank, and applies each merge to all its positions in one
step. Only the two pairs adjacent to a merged pair are reindexed. No text is shuffled.
"""

import base64
import hashlib
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.batches import Fields, to_list_array, map_texts, lengths_to_offsets
from tunelens.llm.columns import with_fields

# Matches contractions, then letters, digits or symbols after an optional space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 6 * 2**20

_NONE = -1
_PAIR_INDEX_BATCH_SIZE = 2**17
_DECODE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ranks``, which are also the token ids, and the merge table."""

    ranks: Mapping[bytes, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a vocabulary in which any two tokens merge if their concatenation is a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, pair_ranks = np.array([*pairs, (np.iinfo(np.int64).max, _NONE)]).T
        return cls(dict(ranks), pair_keys.copy(), pair_ranks.astype(np.int32), pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by id, with nulls for unused ids and one trailing null."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, replacing any column of that name.

    The ids match tiktoken's without special tokens. Null or empty text yields an empty array. Rows
    are encoded independently, so duplicate rows and other columns pass through unchanged.
    ``shard_bytes`` sets the batch size; it bounds memory use and does not affect the result.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_shard(texts: pa.Array) -> Fields:
        return {"token_ids": encode_texts(texts, Vocabulary(**broadcast_vocab.value))}

    encoded = map_texts(encode_shard, "text", "token_ids array<int>", shard_bytes)
    return documents.withColumn("token_ids", encoded["token_ids"])


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id.
    """
    token_bytes = vocabulary.spellings()

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_lists(id_lists, token_bytes)

    return encoded.withColumn("decoded", decode_batch("token_ids"))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker to reduce memory use.

    Also adds ``ids_sha256``, the checksum of the ids as little-endian 32-bit integers.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))
    token_bytes = vocabulary.spellings()

    def round_trip_shard(texts: pa.Array) -> Fields:
        id_lists = encode_texts(texts, Vocabulary(**broadcast_vocab.value))
        checksums = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
        decoded = decode_lists(id_lists, token_bytes)
        return {
            "token_ids": id_lists,
            "ids_sha256": pa.array(checksums),
            "decoded": decoded,
        }

    schema = "token_ids array<int>, ids_sha256 string, decoded binary"
    return with_fields(
        documents, map_texts(round_trip_shard, "text", schema, shard_bytes)
    )


def round_trip_digests() -> list[Column]:
    """Return columns for a round trip's token count and checksums of its ids and decoded bytes."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.col("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def decode_lists(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, in batches bounded by token count."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // _DECODE_BATCH_SIZE)) + 1
    unknown_id, chunks = len(token_bytes) - 1, []
    for start, stop in pairwise([0, *boundaries, len(id_lists)]):
        ids = id_lists[start:stop].flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        chunks.append(pc.binary_join(to_list_array(tokens, lengths[start:stop]), b""))
    return pc.if_else(id_lists.is_null(), None, pa.concat_arrays(chunks))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids for one shard, encoding each distinct word only once."""
    distinct_words, word_ids, word_counts = _split_words(texts, vocabulary.pattern)
    # The merge step cannot reuse memory in Arrow's pool, so their peaks would otherwise add up.
    pa.default_memory_pool().release_unused()
    encoded = _BpeMerger(distinct_words, vocabulary).run().take(word_ids)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(lengths_to_offsets(word_counts)), encoded.values
    )


def _split_words(
    texts: pa.Array, pattern: str
) -> tuple[np.ndarray, pa.Array, list[int]]:
    """Return the distinct words as bytes, each occurrence's word id, and per-text word counts."""
    pretokenize = regex.compile(pattern).findall
    words_per_text = [
        pa.array(pretokenize(text.as_py()), pa.binary()) for text in texts
    ]
    words = pa.concat_arrays(words_per_text).dictionary_encode()
    return (
        words.dictionary.to_numpy(zero_copy_only=False),
        words.indices,
        list(map(len, words_per_text)),
    )


class _BpeMerger:
    """Applies BPE merges using linked lists of tokens and an inverted index from rank to positions.

    Words are stored in one array, with a separator before and after each. A pair is identified by
    the position of its left token. ``waiting`` holds the rank of the pending merge at each
    position; index entries that do not match it are stale and skipped.
    """

    def __init__(self, words: np.ndarray, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        ranks = vocabulary.ranks
        # A word in the vocabulary maps directly to its token, even if merging would differ.
        word_ranks = np.fromiter(
            (ranks.get(word, _NONE) for word in words), np.int32, len(words)
        )
        needs_split = word_ranks == _NONE
        lengths = np.where(
            needs_split, np.fromiter(map(len, words), np.int64, len(words)), 1
        )
        self.starts = lengths_to_offsets(lengths + 1) + 1
        starts = self.starts[:-1]

        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        word_bytes = np.frombuffer(b"".join(words[needs_split]), np.uint8)
        self.tokens = np.full(self.starts[-1], _NONE, np.int32)
        self.tokens[starts] = word_ranks
        is_byte_token = self.tokens == _NONE
        is_byte_token[self.starts - 1] = False
        self.tokens[is_byte_token] = byte_ranks[word_bytes]

        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.waiting = np.full(len(self.tokens), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.agenda: list[int] = []
        pairs = positions[:-1]
        for start in range(0, len(pairs), _PAIR_INDEX_BATCH_SIZE):
            self._index_pairs(pairs[start : start + _PAIR_INDEX_BATCH_SIZE])

    def run(self) -> pa.ListArray:
        """Apply the merges, lowest rank first, and return each word's tokens."""
        while self.agenda:
            rank = heapq.heappop(self.agenda)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.waiting[positions] == rank])
            if len(positions):
                self._merge(positions, rank)
        remaining = np.flatnonzero(self.tokens != _NONE)
        return to_list_array(
            self.tokens[remaining], np.diff(remaining.searchsorted(self.starts))
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.waiting[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        offsets = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[offsets].tolist(), offsets, [*offsets[1:], None]
        ):
            if rank in self.index:
                self.index[rank].append(positions[start:stop])
            elif rank != _NONE:
                self.index[rank] = [positions[start:stop]]
                heapq.heappush(self.agenda, rank)

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        word_ids = self.starts.searchsorted(positions, "right")
        deferred = positions[:0]
        if (word_ids[1:] == word_ids[:-1]).any():
            positions, deferred = self._left_to_right(positions, word_ids, rank)
        right_positions = self.after[positions]
        successors = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.waiting[right_positions] = _NONE
        self.after[positions], self.before[successors] = successors, positions

        predecessors = self.before[positions]
        is_new = np.concatenate([[True], predecessors[1:] != positions[:-1]])
        self._index_pairs(np.concatenate([positions, predecessors[is_new], deferred]))

    def _left_to_right(
        self, positions: np.ndarray, words: np.ndarray, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions to merge now and those to defer, matching left-to-right merging.

        When pairs overlap, as in "aaa", every other pair is merged. If a merge creates a pair of
        lower rank, that pair takes priority and the word's remaining merges are deferred.
        """
        idx = np.arange(len(positions))
        overlaps = np.concatenate(
            [[False], self.after[positions[:-1]] == positions[1:]]
        )
        is_candidate = (
            idx - np.maximum.accumulate(np.where(overlaps, 0, idx))
        ) % 2 == 0
        candidates = positions[is_candidate]

        merged = np.full(len(candidates), rank)
        left = self.tokens[self.before[candidates]]
        left[1:][self.before[candidates[1:]] == self.after[candidates[:-1]]] = rank
        right = self.tokens[self.after[self.after[candidates]]]
        new_ranks = np.stack(
            [
                self.vocabulary.merged(left, merged),
                self.vocabulary.merged(merged, right),
            ]
        )
        creates_lower_rank = np.zeros(len(positions), bool)
        creates_lower_rank[is_candidate] = (
            (new_ranks != _NONE) & (new_ranks < rank)
        ).any(axis=0)
        prefix_counts = lengths_to_offsets(creates_lower_rank)[:-1]
        is_deferred = prefix_counts > prefix_counts[words.searchsorted(words)]
        return positions[is_candidate & ~is_deferred], positions[is_deferred]
