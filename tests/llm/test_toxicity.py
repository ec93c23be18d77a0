"""Text normalization, lexicon matching and lexicon fitting. All abusive texts are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, values_sorted_by, random_text
from tests.support import read_stored_rows, values
from tunelens.llm import queries
from tunelens.llm.folding import normalize_texts
from tunelens.llm.toxicity import BASIC_LEXICON, Lexicon, fit_lexicon, score_toxicity

NORMALIZATION_CASES = {
    "": " ",
    "You,  IDIOT!!": " you idiot ",
    "1d10t m0r0n 5tup!d $cum l0s3r": " idiot moron stupid scum loser ",
    "іdіοt ｉｄｉｏｔ id\u200biot": " idiot idiot idiot ",
    "room 455, $5 or stupid$$$": " room 455 5 or stupid ",
    "\n": " ",
    "Réél réél": " réél réél ",
}


def test_normalization_removes_obfuscation_and_preserves_numbers_and_accents():
    assert normalize_texts(list(NORMALIZATION_CASES)) == list(
        NORMALIZATION_CASES.values()
    )


def test_lexicon_matches_whole_words_and_prefixes_and_skips_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 3, "los*": 2, "shut up": 1}, ["trash can*", "the trash"], -1, 10
    )
    cases = [
        ("trash trash TR4SH", 9),
        ("trashy mistrash", 0),
        ("loser 1osers closer", 4),
        ("shut,\nup", 1),
        ("two trash cans, the trash, and you trash", 3),
        ("", 0),
        (None, 0),
        ("trash " + "word " * 200_000 + "trash", 6),
    ]
    docs_df = make_documents_df(spark, [text for text, _ in cases]).withColumn(
        "toxicity", F.lit("mine")
    )
    scored_df = score_toxicity(docs_df.union(docs_df), lexicon)
    scaled_weights = [
        weight * 10 / (10 + len((text or "").split())) for text, weight in cases
    ]
    expected = [
        1 / (1 + math.exp(1 - weight)) for weight in scaled_weights for _ in range(2)
    ]
    assert values_sorted_by(scored_df, "toxicity") == pytest.approx(expected, rel=1e-9)
    assert values_sorted_by(scored_df, "toxic_terms")[:6:2] == [["trash"], [], ["los*"]]


def test_empty_lexicon_matches_no_terms(spark):
    scored_df = score_toxicity(make_documents_df(spark, ["you idiot"]), Lexicon({}, []))
    assert values_sorted_by(scored_df, "toxic_terms") == [[]]


def test_fit_lexicon_learns_new_insult_without_overfitting_near_duplicates(spark):
    rng = random.Random(0)
    duplicated_text = f"{random_text(rng, 40)} zorblat teapot window zorblat garden {random_text(rng, 40)}"
    toxic_texts = [
        f"{random_text(rng, 30)} zorblat {random_text(rng, 30)} zorblats"
        for _ in range(15)
    ]
    toxic_texts += [f"{duplicated_text} {i}" for i in range(100)]
    docs_df = make_documents_df(
        spark, [*toxic_texts, *(random_text(rng, 80) for _ in range(100)), None, ""]
    )
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < len(toxic_texts)).alias("label")
    )
    test_df = make_documents_df(
        spark, ["z0rbl4t, zorblat", "you idiot, moron", "teapot window garden " * 3]
    )
    scores = values_sorted_by(
        score_toxicity(test_df, fit_lexicon(docs_df, labels_df)), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_fit_lexicon_ignores_rare_word_in_mislabelled_documents(spark):
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, 40)} zorblat {random_text(rng, 40)}" for _ in range(30)
    ]
    toxic_texts += [
        f"{random_text(rng, 40)} teapot {random_text(rng, 40)}" for _ in range(3)
    ]
    docs_df = make_documents_df(
        spark, [*toxic_texts, *(random_text(rng, 80) for _ in range(150))]
    )
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < len(toxic_texts)).alias("label")
    )
    assert set(fit_lexicon(docs_df, labels_df).weights) == {
        *BASIC_LEXICON.weights,
        "zorblat",
    }


def test_fit_lexicon_returns_basic_lexicon_without_toxic_examples(spark):
    docs_df = make_documents_df(spark, ["all is well"])
    assert (
        fit_lexicon(docs_df, docs_df.select("doc_id", F.lit(0).alias("label")))
        == BASIC_LEXICON
    )


def test_held_out_predictions_meet_per_class_recall_thresholds(spark, large_sample_dir):
    true_labels = dict(
        values(read_stored_rows(large_sample_dir, "labels"), "doc_id", "toxic")
    )
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in [(0, 0.99), (1, 0.9)]:
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
