"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    random_text,
    expected_corpus_rows,
    table,
)
from tests.support import assert_same_rows, values
from tunelens.llm import queries
from tunelens.llm.jaccard import drop_near_duplicates, jaccard_join
from tunelens.llm.jaccard.incidence import build_incidence_rows
from tunelens.llm.jaccard.tiles import find_candidate_tiles

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(texts, n, threshold):
    words = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in words
    ]
    min_similarity = Fraction(str(threshold))
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    components = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return [
        (i, len(shingle_sets[i]), components[i], len(neighbours[i]))
        for i in range(len(shingle_sets))
    ]


def mutate_text(rng, text):
    words = text.split()
    position = rng.randrange(len(words))
    words[position : position + rng.randint(0, 2)] = [
        random_text(rng, 1)
    ] * rng.randint(0, 1)
    return " ".join(words) or "nothing"


def edge_case_texts():
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "One\vtwo",
        "one two ",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 50, "x " * 7, *["a heap of equal copies"] * 90]
    boilerplate = random_text(rng, 80)
    texts += [
        f"{boilerplate} {random_text(rng, rng.choice([2, 9, 40]))}" for _ in range(40)
    ]
    for num_mutations, num_words in [(90, 120), (20, 60), (8, 25), (5, 8), (3, 3000)]:
        variants = [random_text(rng, num_words)]
        for _ in range(num_mutations):
            variants.append(mutate_text(rng, rng.choice(variants)))
        texts += variants
    chain_words = [f"w{i}" for i in range(160)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 5)]
    texts += [" ".join(f"v{i}" for i in range(num_words)) for num_words in range(8, 15)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "n, threshold, tile_rows", [(3, 0.9, 512), (5, 0.8, 14), (1, 0.3, 40)]
)
def test_join_matches_brute_force_across_tile_sizes(spark, n, threshold, tile_rows):
    texts = edge_case_texts()
    actual = jaccard_join(
        make_documents_df(spark, texts), n, threshold, 20_000, tile_rows
    )
    assert values(actual, *actual.columns) == brute_force_components(
        texts, n, threshold
    )


def test_query_matches_sql_spec(spark, sample_dir):
    actual = queries.jaccard_components(spark, sample_dir)
    assert_same_rows(actual, expected_corpus_rows("jaccard_components", sample_dir))


def test_boilerplate_yields_no_candidates_and_large_cluster_spans_multiple_tiles(spark):
    rng = random.Random(1)
    boilerplate = random_text(rng, 100)
    original = random_text(rng, 200)
    texts = [f"{original} copy{i}" for i in range(200)]
    texts += [f"{boilerplate} {random_text(rng, 50)}" for _ in range(400)]
    incidence_df = build_incidence_rows(
        make_documents_df(spark, texts), 5, Fraction(4, 5), 2**20
    )
    assignments = find_candidate_tiles(
        incidence_df, Fraction(4, 5), tile_rows=50
    ).toPandas()
    assert set(assignments.doc_id) == set(range(200))
    assert len(assignments) == 200 * 4
    assert assignments.groupby(["tile", "other_tile"]).size().max() < 75


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = random_text(random.Random(2), 150_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "same row"),
        (3, "same row"),
        (4, "a"),
        (4, "b"),
    ]
    rows += [(5, "B"), (6, None), (7, None), (None, "no id"), (None, "no id")]
    conflicting_cols = dict.fromkeys(
        ["component_id", "size", "block", "tile"], F.lit("mine")
    )
    input_df = table(spark, "documents", rows).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(None, "no id")] * 2 + [
        (1, long_text),
        (3, "same row"),
        (4, "b"),
        (6, None),
        (7, None),
    ]
    assert values(deduplicated_df, "doc_id", "text", "size") == [
        (*row, "mine") for row in expected
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)
