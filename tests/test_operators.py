"""Tests for the generic operators, using brute-force references and skewed data."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sproutline.functions.similarity import SimilarityThreshold
from sproutline.operators import wide_tables
from sproutline.operators.array_sums import FAN_IN, tree_sum
from sproutline.operators.components import connected_components
from sproutline.operators.evaluation import confusion_matrix, generate_permutations
from sproutline.operators.joins import detach_partitioning, look_up, salted_join
from sproutline.operators.latest import latest_per_key
from sproutline.operators.numbering import add_row_numbers
from sproutline.operators.partitions import spread
from sproutline.operators.similarity_join import join_similar_texts
from sproutline.operators.spatial import ShapeIndex
from sproutline.sources.tables import create_small_df
from tests import brute_force
from tests.brute_force import make_ring, make_square
from tests.odd_tables import SMILE
from tests.support import get_final_plan, collect_sorted_rows, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_per_key_returns_one_whole_row_and_ranks_nulls_last(spark):
    rows = [
        (1, 5, 1, "old"),
        (1, 7, 2, "tied"),
        (1, 7, 3, None),
        (1, None, 9, "undated"),
        (None, None, 4, "x"),
    ]
    latest_df = latest_per_key(
        create_small_df(spark, rows, "key int, day int, id int, note string"),
        ["key"],
        ["day", "id"],
    )
    assert collect_sorted_rows(latest_df) == [(None, None, 4, "x"), (1, 7, 3, None)]


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    with settings(spark, NO_COALESCING):
        unsorted_df = spark.range(0, 5_000, 1, 7).selectExpr(
            "id * 7919 % 5000 AS value"
        )
        numbered_df = add_row_numbers(unsorted_df, [F.desc("value")], "number", start=1)
        assert len(numbered_df.inputFiles()) == 8
        assert collect_sorted_rows(numbered_df) == [
            (value, 5_000 - value) for value in range(5_000)
        ]
    assert add_row_numbers(spark.range(0), ["id"], "number").isEmpty()


def test_spread_repartitions_only_when_partitions_are_too_few(spark):
    many_partitions_df = spark.range(
        0, 10, 1, 4 * spark.sparkContext.defaultParallelism
    )
    assert spread(many_partitions_df) is many_partitions_df
    single_partition_df = spark.range(0, 10, 1, 1)
    assert (
        spread(single_partition_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_too_many_column_labels_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(wide_tables, "MOST_COLUMNS", 3)
    assert [row.id for row in wide_tables.collect_column_labels(spark.range(3))] == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="more than 3"):
        wide_tables.collect_column_labels(spark.range(4))


def test_lookup_against_aggregated_table_uses_skew_join(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS load"
    )
    lookup_df = spark.range(2_000).selectExpr("id % 1000 AS key").groupBy("key").count()
    with settings(spark, skew_conf):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        joined_df = look_up(skewed_df, lookup_df, "key")
        assert "skew=true" in get_final_plan(joined_df)
        assert "skew=true" not in get_final_plan(
            joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
        )
        regrouped = joined_df.withColumn("key", detach_partitioning("key")).groupBy(
            "key"
        )
        assert "skew=true" in get_final_plan(
            regrouped.agg(F.max("load"), F.max("count"))
        )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(600).selectExpr("if(id < 400, 0, id) AS key", "id AS a")
    right_df = spark.range(500).selectExpr("if(id < 30, 0, id) AS key", "id AS b")
    with settings(spark, NO_COALESCING):
        joined_df = salted_join(left_df, right_df, "key", rows_per_slice=10)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "key")
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 400 * 30 / 3


@pytest.mark.parametrize("percent", [85, 95, 70])
def test_similarity_join_finds_all_pairs_across_text_lengths(spark, percent):
    rng = random.Random(percent)
    threshold = SimilarityThreshold(percent)
    texts = {"", "a"}
    for length in [*range(3, 45), *range(55, 70), 79, 80, 127, 128, 130]:
        base = "".join(rng.choices(f"abcdefgé{SMILE}", k=length))
        edits = length * (100 - percent) // 100
        texts |= {base, base[edits:], base[: length - edits], "z" * (edits + 1) + base}
        texts |= {
            brute_force.add_typos(base, edits + extra, rng) for extra in (0, 0, 1)
        }
        # Evenly spaced edits are the worst case for chunk-based matching.
        texts.add(
            "".join(
                "z" if i % 5 == 2 and i // 5 < edits else c for i, c in enumerate(base)
            )
        )
    df = create_small_df(
        spark, [("name", text) for text in texts], "field string, text string"
    )
    expected = [
        (a, b)
        for a, b in product(texts, texts)
        if a != b and brute_force.agree(*sorted((a, b)), percent)
    ]
    assert len(expected) > 400
    matches_df = join_similar_texts(df, df, {"name": threshold})
    assert collect_sorted_rows(matches_df, "text", "other.text") == sorted(expected)


def test_very_long_texts_are_compared_without_truncation(spark):
    base = "".join(random.Random(1).choices("abcdefghé \n", k=30_000))
    texts = {
        "base": base,
        "typo at the end": base[:-1] + "z",
        "same start": base[:20_000] + "z" * 10_000,
    }
    df = create_small_df(
        spark,
        [("f", *pair) for pair in texts.items()],
        "field string, name string, text string",
    )
    matches_df = join_similar_texts(
        df, df.filter("name = 'base'"), {"f": SimilarityThreshold(85)}
    )
    assert collect_sorted_rows(matches_df, "name") == [("typo at the end",)]


def test_similarity_is_compared_exactly_at_the_threshold(spark):
    pairs = [
        ("a" * 20, "a" * 17 + "bbb"),
        ("a" * 19, "a" * 16 + "bbb"),
        ("", ""),
        ("abcdefg", "abcdegf"),
    ]
    result_df = create_small_df(spark, pairs, "a string, b string").select(
        SimilarityThreshold(85).agree(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in result_df.collect()] == [True, False, False, False]


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(3)
    nodes = [f"n{number:05d}" for number in range(9_000)]
    rng.shuffle(nodes)
    chain_nodes = nodes[:3_000]
    star_nodes = nodes[3_000:6_000]
    random_nodes = nodes[6_000:]
    edges = [*pairwise(chain_nodes), *[(max(star_nodes), node) for node in star_nodes]]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(1_600)]
    components_df = connected_components(
        create_small_df(spark, edges * 2, "a string, b string").repartition(16)
    )
    roots = brute_force.smallest_reachable(nodes, edges)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_point_in_polygon_matches_exact_arithmetic_for_all_shape_sizes(spark):
    rng = random.Random(5)

    def make_star(x, y, radius, num_vertices):
        angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
        radii = [radius * rng.uniform(0.3, 1) for _ in angles]
        return make_ring(
            *[
                (x + r * math.cos(angle), y + r * math.sin(angle))
                for angle, r in zip(angles, radii)
            ]
        )

    shapes = {
        "world": [[make_square(-180, -90, 360)]],
        "speck": [[make_square(1, 1, 2**-12)]],
        "coast": [[make_star(0, 0, 6, 1_500)[::-1], make_star(0, 0, 1, 40)]],
        "overlapping holes": [
            [make_square(0, 0, 4), make_square(1, 1, 1.5), make_square(2, 2, 1.5)[::-1]]
        ],
        "island in its own lake": [
            [make_square(-4, -4, 4), make_square(-3, -3, 2)],
            [make_square(-2.5, -2.5, 1)],
        ],
        "sliver": [[make_ring((-5, 2), (5, 2), (5, 2.001))]],
        "line": [[make_ring((-1, 3), (2, 3))]],
        "none": None,
        "empty": [],
        "no rings": [[]],
    }
    points = [(x / 2, y / 2) for x, y in product(range(-10, 11), repeat=2)]
    points += [(rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(100)]
    points += [(v["x"], v["y"]) for ring in shapes["coast"][0] for v in ring[::37]]
    points.append((1e300, -1e300))
    shape_schema = (
        "name string, polygons array<array<array<struct<x: double, y: double>>>>"
    )
    index = ShapeIndex(create_small_df(spark, shapes.items(), shape_schema))
    points_df = create_small_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "n int, x double, y double",
    )
    assert collect_sorted_rows(index.covering(points_df)) == sorted(
        (n, name)
        for n, point in enumerate(points)
        for name in shapes
        if brute_force.covers(shapes[name], *point)
    )


def test_duplicate_points_are_probed_once_and_only_in_occupied_grids(spark):
    shapes = [("town", [[make_square(0, 0, 1)]])]
    shapes += [
        (f"far {power}", [[make_square(50, 50, 4.0**-power)]]) for power in range(1, 8)
    ]
    shape_schema = (
        "name string, polygons array<array<array<struct<x: double, y: double>>>>"
    )
    index = ShapeIndex(create_small_df(spark, shapes, shape_schema))
    points_df = spark.range(3_000).selectExpr(
        "id", "greatest(id, 999) / 4000 AS x", "0.5D AS y"
    )
    assert index.probes(points_df).count() == 2_001
    assert collect_sorted_rows(index.covering(points_df)) == [
        (n, "town") for n in range(3_000)
    ]


def test_all_hot_keys_are_salted_regardless_of_count(spark):
    left_df = spark.range(1_200 * 40).selectExpr("id % 1200 AS key", "id")
    joined_df = salted_join(
        left_df, spark.range(1_200).toDF("key"), "key", rows_per_slice=2
    )
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() == 1_200


def test_tree_sum_aggregates_many_partitions(spark):
    df = spark.range(0, 50, 1, 2 * FAN_IN + 5)
    total = tree_sum(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()], float)
    )
    assert total.tolist() == [50, 1225]
    with pytest.raises(ValueError, match="NaN"):
        tree_sum(spark.range(1), lambda batch: np.array([math.nan]))


def test_generated_permutations_are_uniform(spark):
    with settings(spark, NO_COALESCING):
        rows = collect_sorted_rows(
            generate_permutations(spark.range(3).toDF("place"), 3, 3_000, seed=1),
            "shuffle",
            "place",
            "donor",
        )
    assert [position for _, position, _ in rows] == [0, 1, 2] * 3_000
    permutation_counts = Counter(
        tuple(row[2] for row in rows[start : start + 3])
        for start in range(0, len(rows), 3)
    )
    assert all(sorted(permutation) == [0, 1, 2] for permutation in permutation_counts)
    assert len(permutation_counts) == 6 and all(
        420 < count < 580 for count in permutation_counts.values()
    )


def test_metric_with_zero_denominator_is_zero(spark):
    df = create_small_df(
        spark, [(False, False)] * 2, "predicted boolean, actual boolean"
    )
    assert collect_sorted_rows(
        confusion_matrix(df, F.col("predicted"), F.col("actual"))
    ) == [(0, 0, 0, 2, 1.0, 0.0, 0.0)]
