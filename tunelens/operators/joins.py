"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.session import get_shuffle_partitions


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    There is no broadcast hint because lookup tables grow with the data; Spark broadcasts one only
    after measuring it. Otherwise adaptive query execution (AQE) splits skewed partitions. That
    requires both sides to come directly from a shuffle, which is not the case in a plain join to a
    freshly aggregated table. Null-safe keys always get their own shuffle, so skew handling applies.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join` that salts hot keys based on row count rather than byte size.

    A key is hot if it has more rows than the average shuffle partition. Its rows are salted into
    buckets of that size by hashing ``spread_by``, and its ``lookup_df`` rows are replicated to each
    bucket. Only the hot keys are broadcast, and there are fewer of them than partitions. ``df`` is
    counted first, so it should be cheap to recompute.
    """
    rows_per_partition = max(df.count() / get_shuffle_partitions(df.sparkSession), 1)
    bucket_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_partition).alias("_pieces")
    )
    num_buckets = F.col("_pieces")
    hot_keys = F.broadcast(bucket_counts.filter(num_buckets > 1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(side, hot_keys, [key]).withColumn("_salt", salt).drop("_pieces")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated_df = add_salt(
        lookup_df, F.explode_outer(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")
