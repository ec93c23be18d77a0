"""Jaccard similarity self-join on shingle sets, and near-duplicate removal."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import zero_if_null
from tunelens.llm.columns import scratch_name
from tunelens.llm.jaccard.incidence import build_incidence_rows
from tunelens.llm.jaccard.product import BLOCK_LINKS_SCHEMA, find_block_links
from tunelens.llm.jaccard.tiles import find_candidate_tiles
from tunelens.llm.tables import scratch_tables, store
from tunelens.operators.graph import connected_components
from tunelens.operators.joins import salted_lookup_join
from tunelens.session import get_shuffle_partitions


def jaccard_join(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 6 * 2**20,
    tile_rows: int = 512,
) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have a Jaccard index of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``n_links`` (the number of directly linked documents). All links
    are found without materializing a table of pairs. Shingles are compared by 64-bit hashes.
    ``block_bytes`` and ``tile_rows`` control how much text and how many sets a task holds in
    memory; they do not affect the result.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n``
    words yields one shingle. A null or blank text has no shingles and no links. Rows are
    deduplicated by id, keeping the lexicographically greatest text. Rows with a null id are
    dropped, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    with scratch_tables(documents.sparkSession) as store_scratch:
        incidence = store_scratch(
            build_incidence_rows(documents, n, threshold_ratio, block_bytes),
            "shingle-sets",
        )
        distinct_sets = store_scratch(_deduplicate_sets(incidence), "distinct-sets")
        candidate_tiles = find_candidate_tiles(
            distinct_sets, threshold_ratio, tile_rows, store_scratch
        )
        links = store_scratch(
            _multiply_tiles(candidate_tiles, distinct_sets, incidence, threshold_ratio),
            "links",
        )
        return store(
            _assign_components(incidence, _compute_components(distinct_sets, links)),
            "jaccard-groups",
        )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_join` component.

    All columns are preserved. If several rows share that id, the one with the lexicographically
    greatest text is kept. Rows with a null id belong to no component and are all kept.
    """
    components = jaccard_join(documents, n, threshold)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    temp_col = scratch_name(documents, "place")
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    unique_by_id = (
        documents.filter(F.col("doc_id").isNotNull())
        .withColumn(temp_col, F.row_number().over(id_window))
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    deduplicated = unique_by_id.join(
        duplicate_ids.toDF(temp_col), F.col("doc_id") == F.col(temp_col), "anti"
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _deduplicate_sets(incidence: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, with its minimum id and number of copies."""
    return (
        incidence.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "size", "probes", "places")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )


def _multiply_tiles(
    candidate_tiles: DataFrame,
    distinct_sets: DataFrame,
    incidence: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Replicate each shingle set to its candidate tile pairs and find the links for each pair."""

    def find_links(sets: pa.Table) -> pa.Table:
        return find_block_links(sets, threshold)

    tile_pair = F.col("tile"), F.col("other_tile")
    return (
        candidate_tiles.join(distinct_sets.select("doc_id", "size", "copies"), "doc_id")
        .join(
            incidence.filter(F.col("fingerprint").isNotNull()).select(
                "doc_id", "shingles"
            ),
            "doc_id",
        )
        .withColumns({"low": F.least(*tile_pair), "high": F.greatest(*tile_pair)})
        .repartition(
            get_shuffle_partitions(candidate_tiles.sparkSession), "low", "high"
        )
        .groupBy("low", "high")
        .applyInArrow(find_links, BLOCK_LINKS_SCHEMA)
    )


def _compute_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each ``fingerprint``."""
    roots = connected_components(links.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("partners"))
    return (
        distinct_sets.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "fingerprint",
            F.coalesce("root", "doc_id").alias("component_id"),
            (zero_if_null("partners") + F.col("copies") - 1).alias("n_links"),
        )
    )


def _assign_components(incidence: DataFrame, components: DataFrame) -> DataFrame:
    """Join documents to their components. Pruned documents become singleton components."""
    incidence = incidence.select(
        "doc_id", F.col("size").alias("n_shingles"), "fingerprint"
    )
    singletons = incidence.filter(F.col("fingerprint").isNull())
    candidates = incidence.filter(F.col("fingerprint").isNotNull())
    assigned = salted_lookup_join(
        candidates, components, "fingerprint", spread_by="doc_id"
    )
    return assigned.drop("fingerprint").union(
        singletons.select("doc_id", "n_shingles", "doc_id", F.lit(0))
    )
