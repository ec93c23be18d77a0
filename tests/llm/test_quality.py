"""Tests for the quality classifier: numerical correctness, accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, values_sorted_by, random_text, table
from tests.support import read_stored_rows, values
from tunelens.llm import queries
from tunelens.llm.quality import (
    QualityModel,
    document_statistics,
    fit_quality_model,
    score_quality,
)


def test_scores_match_reference_regularized_discriminant_analysis():
    rng = np.random.default_rng(0)
    classes = [rng.normal(0, 2, (40, 3)), rng.normal(1, 1, (60, 3))]
    design_matrices = [
        np.column_stack([np.ones(len(points)), points]) for points in classes
    ]
    model = QualityModel.of(
        np.array([x.T @ x for x in design_matrices]), pooling=0.3, shrinkage=0.2
    )

    class_covs = [np.cov(points.T, bias=True) for points in classes]
    shrinkage_target = np.diag(np.vstack(classes).var(axis=0) + 1e-4)
    test_points = rng.normal(0, 2, (20, 3))
    densities = []
    for points, cov in zip(classes, class_covs):
        shrunk_cov = (
            0.8 * (0.7 * cov + 0.3 * (0.4 * class_covs[0] + 0.6 * class_covs[1]))
            + 0.2 * shrinkage_target
        )
        deviations = test_points - points.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            len(points) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.score(test_points) == pytest.approx(densities[1] / sum(densities))


def test_statistics_are_finite_and_independent_of_batching():
    texts = ["", "a a", "a a a", " \n\n", "x\nx\nx", "😀😀 ÄÖ 12 !!", "", "b a"]
    batch_stats = document_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert batch_stats == pytest.approx(
        np.vstack([document_statistics(pa.array([t])) for t in texts])
    )


def test_distinguishes_junk_from_prose_using_full_text(spark):
    rng = random.Random(0)

    def make_junk(num_words):
        return " ".join(
            f"{word.upper()}$$$" for word in random_text(rng, num_words).split()
        )

    rows = [
        (i, random_text(rng, 20 + 9 * i) if i % 3 else make_junk(20 + 9 * i))
        for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(91)] + [
        (None, 1),
        (1, 1),
        (2, None),
        (3, 7),
    ]
    model = fit_quality_model(
        table(spark, "documents", [*rows, rows[0], (90, None), (None, "no id")]),
        spark.createDataFrame(labels, "doc_id long, label int"),
    )
    prose = random_text(rng, 200)
    texts = [
        prose,
        prose,
        make_junk(200),
        f"{prose} {make_junk(100_000)}",
        None,
        "",
        " \n",
    ]
    scored_df = score_quality(
        make_documents_df(spark, texts).withColumn("QUALITY", F.lit("mine")), model
    )
    assert scored_df.columns == ["doc_id", "text", "lang", "quality"]
    assert values_sorted_by(scored_df, "quality") == pytest.approx(
        [1, 1, 0, 0, 0, 0, 0], abs=0.01
    )


def test_single_class_model_accepts_all_documents_with_words(spark):
    docs = make_documents_df(spark, ["fine words", "$$$ !!!", None])
    model = fit_quality_model(docs, docs.select("doc_id", F.lit(1).alias("label")))
    assert values_sorted_by(score_quality(docs, model), "quality") == [1, 1, 0]


def test_held_out_recall_meets_threshold_for_each_class(spark, large_sample_dir):
    true_labels = dict(
        values(read_stored_rows(large_sample_dir, "labels"), "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95
