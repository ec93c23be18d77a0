"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tunelens.functions.columns import is_true
from tunelens.llm.batches import flat_values
from tunelens.llm.tables import broadcast_if_small, store
from tunelens.llm.vantage_tree import VantageTree
from tunelens.operators.ranking import top_k
from tunelens.session import get_shuffle_partitions

_TREES_SCHEMA = (
    "dimensions int, shard long, ids array<long>, vectors array<double>,"
    " vantage array<long>, shells array<double>"
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_COGROUP_KEYS = ["dimensions", "shard", "block"]


def build_vector_index(
    embeddings: DataFrame, shard_values: int = 2**19, leaf_rows: int = 32
) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``, and store it as one row per tree.

    Rows are hash-partitioned by id into shards of about ``shard_values`` vector components, so
    duplicate vectors do not cause skew. Rows with a null id are dropped, as are vectors that are
    null, empty or all zero or contain a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Vectors of different dimensions are never
    compared. Other columns are ignored.
    """

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_ids_and_vectors(rows.sort_by("vec_id")), leaf_rows)
        arrays = {
            name: pa.array([array.ravel()]) for name, array in tree._asdict().items()
        }
        return pa.table(
            {"dimensions": rows["dimensions"][:1], "shard": rows["shard"][:1]} | arrays
        )

    shards = _partition_vectors(embeddings, "shard", shard_values).groupBy(
        "dimensions", "shard"
    )
    return store(shards.applyInArrow(build_tree, _TREES_SCHEMA), "vector-index")


def search_vectors(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 4.0,
    block_values: int = 2**17,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, and is filtered and deduplicated as in
    :func:`build_vector_index`. Results exclude the query's own id and have fewer than ``k`` rows if
    too few other vectors are indexed. The score is the cosine similarity of the original vectors
    in double precision; ties are broken by ascending id.

    ``relaxation=1`` gives an exact search. Larger values prune more, and each neighbour is then at
    most ``relaxation`` times as distant as the true neighbour of the same rank. Measure the loss
    with :func:`recall`. Queries run against every tree in blocks of about ``block_values`` vector
    components.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        ids, vectors, vantage, shells = (
            flat_values(shard[name]) for name in VantageTree._fields
        )
        tree = VantageTree(
            ids, vectors.reshape(len(ids), -1), vantage, shells.reshape(-1, 2)
        )
        query_ids, query_vectors = _ids_and_vectors(query_block)
        neighbours, _ = tree.search(query_ids, query_vectors, k, relaxation)
        is_found = neighbours.scores > -np.inf
        repeated_query_ids = np.repeat(query_ids, is_found.sum(axis=1))
        return pa.table(
            [repeated_query_ids, neighbours.ids[is_found], neighbours.scores[is_found]],
            schema=_NEIGHBOURS_SCHEMA,
        )

    query_blocks = store(
        _partition_vectors(queries, "block", block_values), "vector-queries"
    )
    cogrouped = _replicate_to_partitions(index, query_blocks, "block").cogroup(
        _replicate_to_partitions(query_blocks, index, "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    nearest = top_k(candidates, k, [F.desc("score"), "vec_id"], per=["query_id"])
    return nearest.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.select(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _partition_vectors(
    embeddings: DataFrame, partition_col: str, max_values: int
) -> DataFrame:
    """Return one valid vector per id, with ``dimensions`` and a partition id in ``partition_col``."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: is_true(F.abs(value) < float("inf")))
    is_valid = (
        is_finite & F.exists(vector, lambda value: value != 0) & F.isnotnull("vec_id")
    )
    valid_vectors = embeddings.select(F.col("vec_id").cast("long"), vector).filter(
        is_valid
    )
    num_partitions = F.ceil(F.sum(F.size(vector)) / max_values).alias("parts")
    partition_counts = store(
        valid_vectors.groupBy(F.size(vector).alias("dimensions")).agg(num_partitions),
        "vector-counts",
    )
    return (
        valid_vectors.groupBy("vec_id")
        .agg(F.max(vector).alias("embedding"))
        .join(
            broadcast_if_small(partition_counts), F.size(vector) == F.col("dimensions")
        )
        .withColumn(partition_col, F.pmod(F.xxhash64("vec_id"), F.col("parts")))
        .drop("parts")
    )


def _replicate_to_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> GroupedData:
    """Replicate rows to each ``other_df`` partition of equal dimensions, grouped for a cogroup."""
    partitions = broadcast_if_small(
        other_df.select("dimensions", partition_col).distinct()
    )
    replicated = df.join(partitions, "dimensions")
    # Both cogroup sides derive from the same two tables, so re-alias the columns to avoid ambiguity.
    replicated = replicated.toDF(*replicated.columns)
    return replicated.repartition(
        get_shuffle_partitions(df.sparkSession), *_COGROUP_KEYS
    ).groupBy(*_COGROUP_KEYS)


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = flat_values(rows["embedding"]).astype(np.float64).reshape(len(rows), -1)
    return rows["vec_id"].to_numpy(), vectors
