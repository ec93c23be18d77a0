"""Deterministic, size-bounded sampling of training data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName
from tunelens.llm.batches import (
    Fields,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tunelens.llm.columns import text_or_empty
from tunelens.llm.shingles import shingle_sets
from tunelens.llm.tables import store

_HASH_RANGE = 2**52
_MINHASH_SIZE = 4


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(id)) % num_folds`` equals ``fold``. Null ids belong to no fold."""
    assigned_fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, *keys: ColumnOrName) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``keys``, independently of partitioning.

    A prefilter reduces the input to slightly more than ``max_rows``, so the final limit does not
    collect ``max_rows`` rows from each of a large number of partitions.
    """
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))
    return (
        df.filter(key_hash <= fraction * _HASH_RANGE).orderBy(key_hash).limit(max_rows)
    )


def labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``max_examples`` documents, dropping near-duplicates.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Rows with a label other than 0 or 1, a null
    id or no words are ignored. Rows are deduplicated by id, keeping the maximum text and label.
    """
    valid_labels_df = labels_df.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    sampled_labels_df = bounded_sample(
        valid_labels_df.distinct(), max_examples, "doc_id"
    )
    examples_df = (
        documents_df.select("doc_id", text_or_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
        .withColumn(
            "marks",
            map_texts(_minhash_signatures, "text", "marks array<long>")["marks"],
        )
    )
    return _drop_near_duplicates(store(examples_df, "examples")).select(
        "doc_id", "text", "label"
    )


def _minhash_signatures(texts: pa.Array) -> Fields:
    hashes, sizes = shingle_sets(texts, 5)
    signature_sizes = np.minimum(sizes, _MINHASH_SIZE)
    return {
        "marks": to_list_array(
            hashes[concat_ranges(lengths_to_offsets(sizes)[:-1], signature_sizes)].view(
                np.int64
            ),
            signature_sizes,
        )
    }


def _drop_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Keep the examples that have the lowest ``doc_id`` for a majority of their MinHash values.

    Otherwise, a large cluster of near-duplicates would count as that many independent examples.
    """
    hashes_df = examples_df.select(
        "doc_id", F.size("marks").alias("n"), F.explode("marks").alias("mark")
    )
    first_per_hash_df = hashes_df.groupBy("mark").agg(
        F.min(F.struct("doc_id", "n")).alias("first")
    )
    first_counts_df = first_per_hash_df.groupBy("first.doc_id", "first.n").count()
    canonical_df = first_counts_df.filter(2 * F.col("count") > F.col("n"))
    return examples_df.join(F.broadcast(canonical_df), "doc_id", "semi")
