"""Build the rows of the document-shingle incidence matrix and their probes for prefix filtering.

A set similar to one with ``s`` shingles lacks at most ``s - ceil(threshold * s)`` of them. If all
sets use the same global shingle order, two similar sets must therefore share a shingle within their
prefixes of that length plus one. Ordering by ascending document frequency keeps boilerplate out of
these prefix shingles, or *probes*. Most documents have only unique probes and are pruned early.

To compute document frequencies, the matrix is partitioned into row blocks by document and column
blocks by shingle. Each row block pre-aggregates its counts, so even a shingle found in a third of
all documents shuffles only one entry per row block. Column blocks return one byte per entry.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.batches import to_list_array, flat_values, lengths_to_offsets
from tunelens.llm.columns import text_or_empty
from tunelens.llm.shingles import shingle_sets
from tunelens.session import get_shuffle_partitions

_COUNTS_SCHEMA = "block int, column_block int, keys array<int>, counts array<int>"
_FREQUENCIES_SCHEMA = "block int, column_block int, commonness array<tinyint>"
_INCIDENCE_SCHEMA = (
    "doc_id long, size long, fingerprint binary, probes array<long>, places array<int>"
)
_ROW_OVERHEAD_BYTES = 200


def build_incidence_rows(
    documents: DataFrame, n: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per ``doc_id`` with the ``size`` of its shingle set.

    Documents that pass the prefix filter also get the set itself as ``shingles``, its 128-bit
    ``fingerprint``, the ``probes`` shared with other documents, and the positions (``places``) of
    those probes in ascending frequency order.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    total_bytes = texts.select(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(num_blocks, get_shuffle_partitions(spark))

    def count_shingles(rows: pa.Table) -> pa.Table:
        return _count_block_shingles(rows, n, num_blocks)

    def choose_block_probes(rows: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _choose_probes(rows, frequencies, n, threshold)

    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
    row_blocks = (
        texts.withColumn("block", block_id)
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    column_blocks = row_blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA).groupBy(
        "column_block"
    )
    frequencies = column_blocks.applyInArrow(
        _compute_log_frequencies, _FREQUENCIES_SCHEMA
    ).repartition(num_partitions, "block")
    return row_blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        choose_block_probes, f"{_INCIDENCE_SCHEMA}, shingles binary"
    )


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    if pc.count_distinct(rows["doc_id"]).as_py() == len(rows):
        return rows
    rows = rows.sort_by([("text", "descending")])
    return rows.take(np.unique(rows["doc_id"].to_numpy(), return_index=True)[1])


def _count_block_shingles(rows: pa.Table, n: int, num_blocks: int) -> pa.Table:
    """Count the documents containing each shingle in a row block, in hash order.

    The upper 32 bits of a hash select the column block, and the lower 32 are the key within it.
    A collision on both only overestimates a shingle's frequency and does not affect the join result.
    """
    sets = shingle_sets(_deduplicate_by_id(rows)["text"], n)
    hashes, counts = np.unique(sets.hashes, return_counts=True)
    column_blocks, lengths = np.unique(
        (hashes >> 32) * num_blocks >> 32, return_counts=True
    )
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(lengths)),
            "column_block": column_blocks.astype(np.int32),
            "keys": to_list_array(hashes.astype(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int32), lengths),
        }
    )


def _compute_log_frequencies(entries: pa.Table) -> pa.Table:
    """Return the log-scaled document frequency of each entry's key, where 0 means one document."""
    column_indices = np.unique(flat_values(entries["keys"]), return_inverse=True)[1]
    totals = np.bincount(column_indices, flat_values(entries["counts"]))
    log_frequencies = np.ceil(2 * np.log2(totals)).astype(np.int8)[column_indices]
    frequency_lists = to_list_array(
        log_frequencies, pc.list_value_length(entries["keys"]).to_numpy()
    )
    return entries.select(["block", "column_block"]).append_column(
        "commonness", frequency_lists
    )


def _choose_probes(
    rows: pa.Table, frequencies: pa.Table, n: int, threshold: Fraction
) -> pa.Table:
    rows = _deduplicate_by_id(rows)
    hashes, sizes = shingle_sets(rows["text"], n)
    frequencies_by_hash = flat_values(frequencies.sort_by("column_block")["commonness"])
    log_frequencies = frequencies_by_hash[np.unique(hashes, return_inverse=True)[1]]

    offsets = lengths_to_offsets(sizes)
    singleton_counts = np.diff(lengths_to_offsets(log_frequencies == 0)[offsets])
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(sizes - min_overlaps + 1, sizes)
    fingerprints, probes, positions, sets = ([None] * len(rows) for _ in range(4))
    for row in np.flatnonzero(singleton_counts < prefix_lengths):
        row_slice = slice(offsets[row], offsets[row + 1])
        positions[row] = np.arange(
            singleton_counts[row], prefix_lengths[row], dtype=np.int32
        )
        frequency_order = np.argsort(log_frequencies[row_slice], kind="stable")
        probes[row] = hashes[row_slice][frequency_order[positions[row]]].view(np.int64)
        sets[row] = hashes[row_slice].tobytes()
        fingerprints[row] = xxhash.xxh3_128_digest(sets[row])
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "probes": pa.array(probes, pa.list_(pa.int64())),
            "places": pa.array(positions, pa.list_(pa.int32())),
            "shingles": pa.array(sets, pa.binary()),
        }
    )
