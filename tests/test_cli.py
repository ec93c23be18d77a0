"""End-to-end CLI tests, from raw polls to published dashboard panels."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, expected_rows, values
from tunelens import catalog
from tunelens.cli import main
from tunelens.plans.dashboard.refresh import Dashboard
from tunelens.plans.scoring import asking
from tunelens.session import DEFAULT_CONFIG
from tunelens.streaming.reports import LiveTopArtists


def dashboard_play_count(spark, tmp_path, *options):
    main(["produce"])
    main(["consume", "--once", *options])
    main(["dashboard", *options])
    return (
        Dashboard(spark, str(tmp_path / "output"))
        .panel("overall_stats")
        .first()
        .total_tracks
    )


@pytest.fixture
def model(monkeypatch):
    """Stub the language model to return a tempo of 77 for every song."""
    response = '{"valence": 1, "energy": 1, "tempo": 77}'
    monkeypatch.setattr(
        asking, "configured_model", lambda: lambda title, artist: response
    )


def test_query_command_saves_result_as_parquet(spark, rough_dir, tmp_path):
    main(
        [
            "query",
            "top_artists",
            "--data",
            rough_dir,
            "--save-to",
            str(tmp_path / "saved"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "saved")),
        expected_rows("top_artists", rough_dir),
    )


def test_every_query_has_a_description():
    assert all(catalog.describe_query(name).endswith(".") for name in catalog.QUERIES)


def test_query_docs_are_up_to_date():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(
        f"| `{name}` | {catalog.describe_query(name)} |" in query_docs
        for name in catalog.QUERIES
    )
