"""Tests for vantage-point tree search against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import INFINITY, NAN, assert_same_rows, read_stored_rows, values
from tunelens.llm import queries
from tunelens.llm.neighbours import build_vector_index, recall, search_vectors
from tunelens.llm.vantage_tree import VantageTree


def brute_force_neighbours(vectors, query_ids, k=5):
    for query_id in query_ids:
        query = vectors[query_id]
        ranked = sorted(
            (
                -math.fsum(np.multiply(query, candidate))
                / math.hypot(*query)
                / math.hypot(*candidate),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id and len(candidate) == len(query)
        )
        for rank, (distance, vec_id) in enumerate(ranked[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -distance,
            }


def test_relaxation_one_is_exact_and_higher_values_prune_more_within_error_bound():
    points = np.random.default_rng(0).normal(size=(2_000, 4))
    tree = VantageTree.build(np.arange(len(points)), points, leaf_rows=8)
    (exact, exact_cost), (relaxed, relaxed_cost) = (
        tree.search(np.arange(30), points[:30], 5, r) for r in (1, 3)
    )
    expected = brute_force_neighbours(dict(enumerate(points.tolist())), range(30))
    assert exact.ids.ravel().tolist() == [row["vec_id"] for row in expected]
    assert relaxed_cost < exact_cost < 0.15 * 30 * len(points)
    assert (np.sqrt(1 - relaxed.scores) <= 3 * np.sqrt(1 - exact.scores)).all()


@pytest.mark.parametrize("rows", range(1, 12))
def test_tree_indexes_all_rows_at_any_size(rows):
    points = np.random.default_rng(rows).normal(size=(rows, 3))
    tree = VantageTree.build(np.arange(rows), points, leaf_rows=2)
    actual, _ = tree.search(np.array([-1]), points[:1], 20, 9)
    assert sorted(actual.ids[actual.scores > -np.inf]) == list(range(rows))


def test_sharded_search_matches_brute_force_on_edge_cases(spark):
    points = np.random.default_rng(1).normal(size=(200, 6)).astype(np.float32).tolist()
    vectors = dict(enumerate(points + [points[0]] * 100)) | {
        400: [1, 0],
        410: [1, 1],
        420: [5],
    }
    invalid_vectors = [
        None,
        [],
        [0] * 6,
        [1] * 5 + [None],
        [1] * 5 + [NAN],
        [1] * 5 + [-INFINITY],
    ]
    rows = [
        *vectors.items(),
        *zip(range(500, 600, 10), invalid_vectors),
        (None, points[0]),
    ]
    rows += [(10, points[10]), (20, [-9] * 6)]
    conflicting_cols = dict.fromkeys(["score", "shard", "dimensions"], F.lit("mine"))
    embeddings = table(spark, "embeddings", rows).withColumns(conflicting_cols)
    index = build_vector_index(embeddings, shard_values=400, leaf_rows=4)
    query_df = embeddings.filter("vec_id % 10 = 0")
    actual = search_vectors(index, query_df, relaxation=1, block_values=60)
    assert_same_rows(
        actual,
        list(
            brute_force_neighbours(
                vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0]
            )
        ),
    )
    assert max(map(len, values(index, "ids"))) < 100


def test_query_recall_is_at_least_90_percent(spark, large_sample_dir):
    vectors = dict(
        values(read_stored_rows(large_sample_dir, "embeddings"), "vec_id", "embedding")
    )
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
    )
    actual = queries.nearest_vectors(spark, large_sample_dir)
    assert values(actual, "query_id", "rank") == values(expected, "query_id", "rank")
    assert recall(actual, spark.createDataFrame(expected)) >= 0.9
