"""Blocked joins that pair members sharing a key, with bounded work per block pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.joins import lookup_join
from tunelens.session import materialize, get_shuffle_partitions

MEMBERS_PER_BLOCK = 256


def blocked_self_join(
    members: DataFrame,
    key: str,
    member_col: str,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return one ``first``, ``second`` row, smaller member first, per key that two members share.

    Cost grows with the output size, so callers should choose keys that only true matches share.
    Hot keys are hashed into blocks and the block pairs are distributed across tasks, so no single
    task holds all of a hot key's members or generates all of its pairs.
    """
    key_counts = members.groupBy(key).count().filter(F.col("count") > 1)
    block_counts = key_counts.select(
        key, F.ceil(F.col("count") / block_members).alias("blocks")
    )
    blocks = (
        lookup_join(members, block_counts, [key], "inner")
        .groupBy(
            key,
            "blocks",
            F.pmod(F.xxhash64(member_col), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list(member_col).alias("members"))
    )
    single_block_pairs = blocks.filter(F.col("blocks") == 1).select(
        "members", "members", F.lit(True)
    )
    first, second = F.col("first"), F.col("second")
    return (
        _build_block_pairs(blocks.filter(F.col("blocks") > 1), key)
        .union(single_block_pairs)
        .select(F.explode("firsts").alias("first"), "seconds", "same_block")
        .select("first", F.explode("seconds").alias("second"), "same_block")
        .filter(~F.col("same_block") | (first < second))
        .select(
            F.least(first, second).alias("first"),
            F.greatest(first, second).alias("second"),
        )
    )


def blocked_join(
    left_df: DataFrame, right_df: DataFrame, block_members: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Join two (key, member) DataFrames on the key, returning ``first`` and ``second`` members.

    A plain join would produce all of a key's rows in one task, and AQE would not split it because
    it sees only the small inputs. Instead, both sides are split into blocks and joined pairwise.
    """

    def build_blocks(side: DataFrame, name: str) -> DataFrame:
        members = side.toDF("key", "member")
        block_counts = members.groupBy("key").agg(
            F.ceil(F.count("*") / block_members).alias("blocks")
        )
        block = F.pmod(F.xxhash64("member"), F.col("blocks")).alias(f"{name}_block")
        by_block = lookup_join(members, block_counts, ["key"]).groupBy("key", block)
        return materialize(by_block.agg(F.collect_list("member").alias(name)))

    left_blocks = build_blocks(left_df, "first")
    right_blocks = build_blocks(right_df, "second")
    join_keys = ["key", "first_block", "second_block"]
    left_replicated = lookup_join(
        left_blocks, right_blocks.drop("second"), ["key"], "inner"
    )
    right_replicated = lookup_join(
        right_blocks, left_blocks.drop("first"), ["key"], "inner"
    )
    repartitioned = left_replicated.repartition(
        get_shuffle_partitions(left_df.sparkSession), *join_keys
    )
    joined = repartitioned.join(right_replicated.hint("merge"), join_keys).withColumn(
        "first", F.explode("first")
    )
    return joined.select("first", F.explode("second").alias("second"))


def _build_block_pairs(blocks: DataFrame, key: str) -> DataFrame:
    """Pair each block of a key with itself and every later block, as ``firsts`` and ``seconds``."""
    left_replicated = blocks.select(
        key,
        F.col("block").alias("row"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("column"),
        F.col("members").alias("firsts"),
    )
    right_replicated = blocks.select(
        key,
        F.explode(F.sequence(F.lit(0), "block")).alias("row"),
        F.col("block").alias("column"),
        F.col("members").alias("seconds"),
    )
    join_keys = [key, "row", "column"]
    # Block pairs are small but explode into many rows, so AQE must not coalesce their partitions.
    repartitioned = left_replicated.repartition(
        get_shuffle_partitions(blocks.sparkSession), *join_keys
    )
    same_block = (F.col("row") == F.col("column")).alias("same_block")
    return repartitioned.join(right_replicated.hint("merge"), join_keys).select(
        "firsts", "seconds", same_block
    )
