"""Connected components and PageRank as iterative joins, checkpointed to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.joins import lookup_join
from tunelens.session import materialize

# Scores, at 16 bytes each, are broadcast for graphs up to this size and shuffled for larger ones.
MAX_BROADCAST_NODES = 2_000_000
ITERATIONS_PER_CHECKPOINT = 4

_POOL = -1


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map every ``node`` to its ``root``, the smallest node in its connected component.

    ``node_pairs`` is a two-column edge list. Roots get no output row. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so
    even a long chain converges in few iterations, and the edge count never grows.
    """
    endpoint_cols = node_pairs.columns
    edges = node_pairs.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    joined = lookup_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"])
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score``, ``weight_in`` and ``weight_out`` of each ``node``.

    ``edges`` has ``origin``, ``target`` and ``weight`` columns. Scores start uniform and sum to 1.
    Teleportation mass and the scores of dangling nodes are redistributed uniformly.

    A virtual node, ``_POOL``, holds the total score of the dangling nodes and links to all nodes,
    so each iteration needs only one join and one aggregation.
    """
    edges = materialize(edges)
    nodes = materialize(
        _weighted_degrees(edges).withColumn("id", F.monotonically_increasing_id())
    )
    node_count, dangling_count = nodes.agg(
        F.count("*"), F.count_if(F.col("weight_out") == 0)
    ).first()
    transitions = materialize(_build_transition_edges(edges, nodes, max(node_count, 1)))

    uniform_score = F.when(F.col("id") == _POOL, dangling_count).otherwise(1) / max(
        node_count, 1
    )
    scores = (
        transitions.select(F.col("target_id").alias("id"))
        .distinct()
        .withColumn("score", uniform_score)
    )
    incoming_score = F.sum(F.col("score") * F.col("share")).alias("received")
    new_score = (damping * F.col("received") + (1 - damping) * uniform_score).alias(
        "score"
    )
    for iteration in range(1, iterations + 1):
        origin_scores = (
            F.broadcast(scores) if node_count <= MAX_BROADCAST_NODES else scores
        )
        contributions = lookup_join(
            transitions, origin_scores, ["id"], "inner"
        ).groupBy(F.col("target_id").alias("id"))
        scores = contributions.agg(incoming_score).select("id", new_score)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score", "weight_in", "weight_out")


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", F.posexplode(F.array("origin", "target")).alias("inward", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(F.col("weight") * F.col("inward")).alias("weight_in"),
        F.sum(F.col("weight") * (1 - F.col("inward"))).alias("weight_out"),
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return the transition probability, ``share``, from node ``id`` to node ``target_id``."""
    origins = nodes.select(F.col("node").alias("origin"), "id", "weight_out")
    # Contributions to a dangling node also go to the virtual pool node.
    target_ids = F.array_compact(F.array("id", F.when(F.col("weight_out") == 0, _POOL)))
    targets = nodes.select(F.col("node").alias("target"), target_ids.alias("receivers"))
    node_transitions = lookup_join(
        lookup_join(edges, origins, ["origin"]), targets, ["target"]
    ).select("id", "receivers", (F.col("weight") / F.col("weight_out")).alias("share"))
    transitions = node_transitions.union(
        targets.select(F.lit(_POOL), "receivers", F.lit(1 / node_count))
    )
    return transitions.select("id", F.explode("receivers").alias("target_id"), "share")
