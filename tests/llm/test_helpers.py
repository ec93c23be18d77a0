"""Tests for rebatching, sampling and materializing intermediate tables."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import values
from tunelens.llm.batches import rebatch_by_bytes
from tunelens.llm.columns import text_or_empty
from tunelens.llm.sampling import bounded_sample
from tunelens.llm.tables import broadcast_if_small, scratch_tables, store
from tunelens.session import get_shared_dir
from tunelens.sources.files import FileSystem


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text("ab", max_size=90), max_size=9), max_size=6))
def test_rebatch_preserves_texts_in_order_and_bounds_batch_size(batches):
    rebatched = [
        batch.to_pylist()
        for batch in rebatch_by_bytes((pa.array(b, "str") for b in batches), 64)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(batch and len("".join(batch[:-1])) < 64 for batch in rebatched)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5_000, numPartitions=n), 50, "id") for n in (1, 7)
    ]
    first, second = (values(sample, "id") for sample in samples)
    assert first == second and len(first) == 50 and first[-1] > 2_500


def test_store_writes_to_shared_dir_and_preserves_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    stored_df = store(spark.range(3), "numbers")
    assert all(
        get_shared_dir(spark).rpartition(":")[2] in path
        for path in stored_df.inputFiles()
    )
    assert spark.conf.get(conf_key) == original_value


def test_failure_cleans_up_scratch_tables_and_keeps_stored_tables(spark):
    with pytest.raises(InterruptedError), scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3), "numbers")
        stored_df = store(scratch_df, "numbers")
        paths = scratch_df.inputFiles()
        raise InterruptedError
    assert paths and not any(map(FileSystem(spark, paths[0]).exists, paths))
    assert values(stored_df, "id") == [0, 1, 2]


def test_table_over_size_limit_is_not_broadcast(spark):
    df = spark.range(100)
    assert broadcast_if_small(df, max_bytes=100) is df


def test_invalid_utf8_bytes_are_replaced(spark):
    # Deliberately malformed UTF-8.
    malformed_text = F.lit(b"a\xffb").cast("string")
    assert spark.range(1).select(text_or_empty(malformed_text)).first()[0] == "a�b"
