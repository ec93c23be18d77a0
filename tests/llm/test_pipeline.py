"""Tests for the corpus pipeline on synthetic documents, and for all queries on empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import random_text, table, write_corpus
from tests.support import values
from tunelens.llm import queries
from tunelens.llm.tables import store

RNG = random.Random(0)
QUESTION = random_text(RNG, 30)


def insulting(words):
    return (
        f"{random_text(RNG, words)} Zorblat {random_text(RNG, words)} zorblat, zorblat."
    )


def junk(words):
    return " ".join(f"{word.upper()}!!" for word in random_text(RNG, words).split())


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, tokenizer_dir):
    doc_specs = [(lambda n: random_text(RNG, n), 1, 0)] * 4 + [
        (junk, 0, 0),
        (insulting, 1, 1),
    ]
    rows = [
        (i, make_text(40 + i), *labels)
        for i, (make_text, *labels) in enumerate(doc_specs * 30)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[row[:2] for row in rows],
        labels=[(i, *labels) for i, _, *labels in rows],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_drops_only_expected_rows(spark, corpus_dir):
    original = random_text(RNG, 150)
    passage = random_text(RNG, 60)
    clean_rows = [
        (2, f"{passage} {random_text(RNG, 90)}"),
        (3, f"{random_text(RNG, 90)} {passage}"),
    ]
    clean_rows += [
        (1, original),
        (4, f"{random_text(RNG, 700)} {QUESTION}"),
        (None, random_text(RNG, 100)),
    ]
    dropped_by_stage = {
        "toxicity": [(10, insulting(40))],
        "quality": [(20, junk(100)), (21, None), (22, "")],
        "near_duplicates": [
            (1, original),
            (30, original),
            (31, f"{original} Kalo mine."),
        ],
        "decontamination": [(40, f"{random_text(RNG, 100)} {QUESTION}")],
    }
    rows = clean_rows + [row for cases in dropped_by_stage.values() for row in cases]
    conflicting_cols = dict.fromkeys(
        ["toxicity", "quality", "contaminated", "column_0"], F.lit("mine")
    )
    docs = input_df = table(spark, "documents", rows).withColumns(conflicting_cols)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = store(stage(spark, docs, corpus_dir), name)
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert docs.dtypes == input_df.dtypes
        actual = values(docs, "text", "doc_id", *conflicting_cols)
        assert actual == values(
            table(spark, "documents", rows).withColumns(conflicting_cols),
            "text",
            "doc_id",
            *conflicting_cols,
        )
    tokenized_rows = tokenize(spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in tokenized_rows} == {1, 2, 3, 4, None}
    assert all(row.n_tokens == len(row.token_ids) > 100 for row in tokenized_rows)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.jaccard_components,
        queries.quality_scores,
        queries.url_verdicts,
        queries.page_main_text,
        queries.bpe_round_trip,
        queries.nearest_vectors,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.chat_windows,
        queries.document_languages,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
