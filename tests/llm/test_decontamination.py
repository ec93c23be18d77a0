"""Tests for the phrase index and contamination detection against brute-force scans."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    values_sorted_by,
    expected_corpus_rows,
    table,
)
from tests.support import assert_same_rows, values
from tunelens.llm import queries
from tunelens.llm.decontamination import measure_contamination
from tunelens.llm.phrase_index import build_index, find_phrases

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, words in ((doc_id, reference_tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield dict(
            zip(
                RESULT_COLUMNS,
                (
                    doc_id,
                    len(words),
                    len(hit_positions),
                    sorted(matched_ids),
                    is_contaminated,
                ),
            )
        )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(0)

    def random_words(count):
        return " ".join(rng.choices("abc", k=count))

    passage = " ".join(f"p{i}" for i in range(13))
    items = [
        (10, passage),
        (9, f"{passage} p13 p14"),
        (2, "É-x_Y"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "z " * 20), (5, "z " * 20), (None, "nameless item"), (6, "solo")]
    items += [(20 + i, random_words(rng.choice([6, 7, 13, 30]))) for i in range(12)]
    texts = [
        None,
        "",
        "...",
        "É x y",
        "é x y",
        "z " * 12,
        "z " * 40,
        "a nameless item",
        "SOLO",
    ]
    texts += [f"{'w ' * 247}{passage.upper()}", f"{'w ' * 248}{passage}", passage[:-4]]
    texts += [
        f"{passage},p13;p14 {passage}",
        f"{'filler ' * 100_000}{f'{passage} ' * 3000}",
    ]
    texts += [f"{random_words(60)} {rng.choice(items[-12:])[1]}" for _ in range(20)]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, "clean"),
        (8, "SOLO"),
        (8, "other text"),
    ]

    conflicting_cols = dict.fromkeys(
        ["matches", "n_hit", "term", "_key", "_fields"], F.lit("mine")
    )
    input_df = table(spark, "documents", rows).withColumns(conflicting_cols)
    actual = measure_contamination(
        input_df, table(spark, "benchmark", items).withColumns(conflicting_cols)
    )
    expected = [
        row | {"term": "mine"} for row in brute_force_contamination(rows, items)
    ]
    assert_same_rows(actual.select(*RESULT_COLUMNS, "term"), expected)


def test_index_supports_exact_and_proximity_search(spark):
    texts = [
        "so the old zebra sat down",
        "the old and zebra sat down",
        "old the zebra down sat",
        "the old zebra then at last sat down",
        "the old cat sat down",
    ]
    docs = make_documents_df(spark, texts)
    index = build_index(docs)
    phrases = spark.createDataFrame(
        [("q", "the old zebra sat down".split())], ["name", "words"]
    )

    def get_match_offsets(slop):
        matches_per_doc = values_sorted_by(
            find_phrases(docs, index, phrases, slop), "matches"
        )
        return [
            [(match["name"], match["start"]) for match in matches]
            for matches in matches_per_doc
        ]

    assert index.count() == sum(len(text.split()) for text in texts)
    assert get_match_offsets(0) == [[("q", 1)], [], [], [], []]
    assert get_match_offsets(1) == [[("q", 1)], [("q", 1)], [("q", 0)], [], []]


def test_empty_benchmark_flags_no_documents(spark):
    actual = measure_contamination(
        make_documents_df(spark, ["some words"]), table(spark, "benchmark", [])
    )
    assert values(actual, *RESULT_COLUMNS) == [(0, 2, 0, [], False)]


def test_query_matches_sql_spec_without_python_udfs(spark, sample_dir, capsys):
    actual = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(
        actual, expected_corpus_rows("benchmark_contamination", sample_dir)
    )
    actual.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
