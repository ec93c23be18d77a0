"""Compare each SQL-expressible query with its SQL spec on sample, dirty and empty tables."""

import pytest

from tests.support import assert_same_rows, expected_rows
from tunelens.catalog import QUERIES
from tunelens.sql_specs import has_sql_spec

QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if has_sql_spec(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(QUERIES[name](spark, sample_dir), expected_rows(name, sample_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec_on_dirty_tables_with_hot_keys_split(
    spark, rough_dir, small_slices, name
):
    expected = expected_rows(name, rough_dir)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, rough_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL_SPEC:
        assert_same_rows(result_df, expected_rows(name, empty_dir))
    elif name == "stream_overall_stats":
        assert result_df.collect() == [(0, 0, None, None)]
    else:
        assert result_df.collect() == []
