"""Test the generic operators against reference implementations and check load balance under skew."""

import random
from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import as_dicts, assert_same_rows, at, make_df, make_play, values
from tunelens.operators import graph
from tunelens.operators.as_of import join_as_of
from tunelens.operators.joins import lookup_join, salted_lookup_join
from tunelens.operators.neighbours import nearest_neighbours
from tunelens.operators.pairs import blocked_self_join, blocked_join
from tunelens.operators.runs import find_runs
from tunelens.operators.sessions import find_session_start_ids, sessionize
from tunelens.operators.sliced_window import SlicedWindow, number_rows
from tunelens.operators.slicing import MIN_SLICE_ROWS_SETTING
from tunelens.schemas import LONG, TEXT, build_schema


@pytest.fixture
def skewed(spark):
    """Return skewed data: two thirds of the rows share a null key, half of them at one timestamp."""
    row_group = F.col("id") % 3
    seconds = F.when(row_group == 0, 500).otherwise(F.nullifzero(F.hash("id") % 999))
    return spark.range(6000).select(
        "id",
        F.when(row_group == 2, (F.col("id") % 101).cast("string")).alias("key"),
        F.timestamp_seconds(seconds).alias("at"),
        F.nullifzero(F.hash("id", F.lit(1)) % 7).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(skewed, small_slices, keys):
    sliced_window = (
        SlicedWindow.over(skewed, keys, ["at", "id"])
        .lag(before="value")
        .lead(after="value")
        .running(
            sums={"total": "before"}, maxima={"peak": F.col("value") * F.col("id")}
        )
    )
    native_window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = (
        skewed.withColumn("before", F.lag("value").over(native_window))
        .withColumn("after", F.lead("value").over(native_window))
        .withColumn("total", F.sum(F.zeroifnull("before")).over(native_window))
        .withColumn("peak", F.max(F.col("value") * F.col("id")).over(native_window))
    )
    assert_same_rows(sliced_window.rows, expected_df)


def test_sliced_window_balances_hot_keys_and_duplicate_timestamps(skewed, small_slices):
    numbered_df = SlicedWindow.over(skewed, ["key"], ["at", "id"]).row_number("n").rows
    rows_per_task = Counter(
        values(numbered_df.withColumn("task", F.spark_partition_id()), "task")
    )
    assert rows_per_task.total() == 6000
    assert max(rows_per_task.values()) < 6000 / 8


def test_inaccurate_slice_boundaries_do_not_change_result(skewed, small_slices):
    unrepresentative_df = skewed.withColumn(
        "at", F.timestamp_seconds(F.col("id") - 3000)
    )
    sliced_window = SlicedWindow.over(
        skewed, ["key"], ["at", "id"], spread_like=unrepresentative_df
    ).row_number("n")
    native_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("at", "id")
    )
    assert_same_rows(sliced_window.rows, skewed.withColumn("n", native_row_number))


def test_number_rows_is_ordered_across_partitions(skewed, small_slices):
    numbered_df = number_rows(skewed, ["at", "id"], "n").withColumn(
        "partition", F.spark_partition_id()
    )
    rows = as_dicts(numbered_df)
    assert [row["n"] for row in rows] == list(range(1, 6001))
    assert len({row["partition"] for row in rows}) >= 8


def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(20_000))
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_lookup_join_distributes_hot_key_without_aqe(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    counts_df = skewed.groupBy("key").count().where(~F.col("key").eqNullSafe("7"))
    joined_df = salted_lookup_join(skewed, counts_df, "key", spread_by="id")
    assert joined_df.columns == [*skewed.columns, "count"]
    assert values(joined_df, "id", "count") == values(
        lookup_join(skewed, counts_df, ["key"]), "id", "count"
    )
    rows_per_task = Counter(
        values(joined_df.select(F.spark_partition_id().alias("task")), "task")
    )
    assert max(rows_per_task.values()) < skewed.where("key IS NULL").count() * 2 / 3


def test_as_of_join_selects_latest_version_at_or_before_row_time(spark, small_slices):
    rng = random.Random(0)
    rows = [(rng.choice("aaabc"), rng.randrange(50), id) for id in range(300)]
    versions = [(rng.choice("aab"), rng.randrange(10, 60), n, -n) for n in range(80)]
    joined_df = join_as_of(
        spark.createDataFrame(rows, "key string, time int, id int"),
        spark.createDataFrame(
            versions, "key string, since int, serial int, detail int"
        ),
        ["key"],
        "time",
        "id",
        ["since", "serial"],
    )

    def get_detail_as_of(key, time):
        candidates = [
            version for version in versions if version[0] == key and version[1] <= time
        ]
        return max(candidates)[3] if candidates else None

    assert values(joined_df, "id", "detail") == [
        (id, get_detail_as_of(*row)) for *row, id in rows
    ]


@pytest.mark.parametrize("least_slice_rows", [4, 1000])
def test_session_operators_match_sequential_reference(
    spark, configure, least_slice_rows
):
    configure(MIN_SLICE_ROWS_SETTING, least_slice_rows)
    rng = random.Random(0)
    times = [rng.randrange(200) * 600 + rng.choice([0, 0, 1]) for _ in range(300)] + [
        6000
    ] * 200
    plays = sorted((rng.choice("aaabc"), time, id) for id, time in enumerate(times))
    expected = []
    for _, artist_plays in groupby(plays, key=itemgetter(0)):
        sessions = []
        for _, time, id in artist_plays:
            if not sessions or time - sessions[-1][-1][0] > 1800:
                sessions.append([])
            sessions[-1].append((time, id))
        expected += [
            (id, at(session[0][0]), session_no, play_no, play_no == len(session))
            for session_no, session in enumerate(sessions, start=1)
            for play_no, (_, id) in enumerate(session, start=1)
        ]

    tracks_df = make_df(
        spark,
        "tracks",
        [make_play(id, time, artist=artist) for artist, time, id in plays],
    )
    sessionized_rows = as_dicts(sessionize(tracks_df, ["artist"]))
    actual = values(
        sessionized_rows, "id", "session_start", "session_no", "play_no", "closes"
    )
    assert actual == sorted(expected)
    session_starts = [row for row in sessionized_rows if row["opens"]]
    assert values(find_session_start_ids(tracks_df, ["artist"], "id"), "id") == values(
        session_starts, "id"
    )


def test_find_runs_merges_runs_across_hot_key_slices(spark, small_slices):
    rng = random.Random(0)
    marks = [
        mark
        for _ in range(60)
        for mark in rng.choice("ab") * rng.choice([1, 1, 2, 5, 150])
    ]
    rows = [(rng.choice([0] * 8 + [1, 2]), id, mark) for id, mark in enumerate(marks)]
    expected = []
    for key, key_rows in groupby(sorted(rows), itemgetter(0)):
        runs = [[id for _, id, _ in run] for _, run in groupby(key_rows, itemgetter(2))]
        expected += [
            (key, run[0], run[-1], next_run[0], len(run))
            for run, next_run in zip(runs, [*runs[1:], [None]])
        ]
    input_df = spark.createDataFrame(rows, "key int, id int, mark string")
    runs_df = find_runs(
        input_df, ["key"], ["id"], lambda left, right: left.mark == right.mark
    )
    boundaries_df = runs_df.select("key", "first.id", "last.id", "next.id", "length")
    assert sorted(boundaries_df.collect()) == expected


def test_blocked_join_distributes_hot_key_across_tasks(spark):
    hot_key_df = spark.range(600).select(F.lit("key"), "id")
    joined_df = blocked_join(hot_key_df, hot_key_df, block_members=50).withColumn(
        "task", F.spark_partition_id()
    )
    pairs = joined_df.toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["first", "second"])) == 600 * 600
    assert pairs.task.value_counts().max() < len(pairs) / 4


def test_blocked_self_join_emits_each_pair_once_per_key(spark):
    groups = {"crowd": range(40), "few": [1, 2, 50], None: [2, 50], "alone": [7]}
    rows = [
        {"key": key, "member": member}
        for key, members in groups.items()
        for member in members
    ]
    pairs_df = blocked_self_join(
        make_df(spark, build_schema(key=TEXT, member=LONG), rows), "key", "member", 4
    )
    expected = [
        pair for members in groups.values() for pair in combinations(members, 2)
    ]
    assert values(pairs_df, "first", "second") == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, n) for n in range(400, 500)), (9000, 9000)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    edges_df = make_df(
        spark, build_schema(a=LONG, b=LONG), ({"a": a, "b": b} for a, b in edges)
    )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert values(graph.connected_components(edges_df), "node", "root") == expected


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank_handles_source_and_dangling_nodes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", broadcast_limit)
    edges = [(0, 1, 3), (1, 2, 1), (2, 1, 2), (2, 3, 6)]
    transition_matrix = np.array(
        [[0, 1, 0, 0], [0, 0, 1, 0], [0, 0.25, 0, 0.75], [0.25] * 4]
    )
    expected = np.full(4, 0.25)
    for _ in range(7):
        expected = 0.85 * expected @ transition_matrix + 0.15 / 4
    schema = build_schema(origin=LONG, target=LONG, weight=LONG)
    ranks_df = graph.page_rank(
        make_df(spark, schema, (dict(zip(schema.names, edge)) for edge in edges)), 7
    )
    scores = [score for _, score in values(ranks_df, "node", "score")]
    assert scores == pytest.approx(expected, rel=1e-12)
    assert values(ranks_df, "node", "weight_in", "weight_out") == [
        (0, 0, 3),
        (1, 5, 1),
        (2, 1, 8),
        (3, 6, 0),
    ]


def make_points_df(spark, points):
    return spark.createDataFrame(
        list(enumerate(points.tolist())), "id bigint, point array<double>"
    )


def test_nearest_neighbours_on_uniform_clustered_and_duplicate_points(
    spark, small_slices
):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            rng.random((4000, 4)),
            0.3 + rng.random((1000, 4)) / 100,
            np.full((2500, 4), 0.5),
        ]
    )
    rows = as_dicts(nearest_neighbours(make_points_df(spark, points), 5))
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points
    ]
    assert set(Counter(row["id"] for row in rows).items()) == {
        (n, 5) for n in range(len(points))
    }
    pairs = {
        (row["id"], row["neighbour"]) for row in rows if row["id"] != row["neighbour"]
    }
    assert len(pairs) == len(rows)
    unique_point_rows = [row for row in rows if row["id"] < 5000]
    assert (
        np.mean(
            [
                row["distance"] <= kth_distances[row["id"]] + 1e-12
                for row in unique_point_rows
            ]
        )
        > 0.95
    )
    assert all(row["distance"] == 0 for row in rows if row["id"] >= 5000)


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark, count):
    neighbours_df = nearest_neighbours(make_points_df(spark, np.eye(4)[:count]), 5)
    expected = [(a, b) for a in range(count) for b in range(count) if a != b]
    assert values(neighbours_df, "id", "neighbour") == expected
