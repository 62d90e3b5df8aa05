"""Test that skew-aware plans match their naive equivalents and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, physical_plan, table, to_sorted_tuples
from weirgate import folders
from weirgate.plans import ordered
from weirgate.plans.graphs import find_roots, group_by_shared_items
from weirgate.plans.joins import lookup_join
from weirgate.plans.ranges import expand_range
from weirgate.plans.shapes import get_group_key_indices, make_batch_placeholder
from weirgate.plans.sizing import BROADCAST_SETTING, SMALL_INPUT_SETTING
from weirgate.plans.workspace import materialize, scratch_scope

EIGHT_FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 50% one hot key, 20% null keys, and the rest keys with a few rows each."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 1000 + [None] * 400 + [f"k{rng.randrange(200)}" for _ in range(600)]
    )
    positions = rng.sample(range(-(10**12), 10**12), len(keys))
    rows = [
        (key, pos, rng.randrange(-9, 10), rng.choice([None] * 99 + [pos]))
        for key, pos in zip(keys, positions)
    ]
    return table(spark, rows, "key string, place bigint, amount int, rare bigint")


def largest_partition_fraction(df):
    sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def test_sliced_measures_match_native_window_functions(skewed, large_plans, configure):
    configure(EIGHT_FIXED_PARTITIONS)
    sliced_df = ordered.with_window_measures(
        skewed,
        ["key"],
        ["place"],
        number=ordered.row_number(),
        so_far=ordered.running_sum(col("amount")),
        total=ordered.group_sum(col("amount")),
        highest=ordered.max_before(col("rare")),
        known=ordered.last_non_null(col("rare")),
        before=ordered.previous_row("place", "rare"),
        after=ordered.next_row("place", "rare"),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.withColumns(
        {
            "number": row_number().over(window),
            "so_far": F.sum("amount").over(window),
            "total": F.sum("amount").over(Window.partitionBy("key")),
            "highest": F.max("rare").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "known": last("rare", ignorenulls=True).over(window),
            "before": lag(struct("place", "rare")).over(window),
            "after": lead(struct("place", "rare")).over(window),
        }
    )
    assert_same_rows(sliced_df, expected_df)
    assert largest_partition_fraction(sliced_df) < 0.3


@pytest.mark.parametrize("count", [0, 1, 500])
def test_global_row_number_avoids_single_partition(spark, count):
    df = spark.range(count).selectExpr("-id AS place")
    numbered_df = ordered.with_window_measures(
        df, [], ["place"], number=ordered.row_number()
    )
    assert_same_rows(numbered_df, [(-i, count - i) for i in range(count)])
    assert "SinglePartition" not in physical_plan(numbered_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_dimension_above_broadcast_threshold_uses_salted_join(
    spark, skewed, configure, how
):
    configure(
        EIGHT_FIXED_PARTITIONS | {SMALL_INPUT_SETTING: "0", BROADCAST_SETTING: "1000"}
    )
    dimension_df = table(
        spark,
        [("hot", "x" * 1000), ("k1", "y"), (None, "z")],
        "key string, label string",
    )
    joined_df = lookup_join(skewed, dimension_df, ["key"], spread_by=["place"], how=how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(dimension_df, "key", how))
    assert largest_partition_fraction(joined_df.filter("key = 'hot'")) < 0.6


def test_dimension_below_broadcast_threshold_uses_broadcast_join(
    spark, skewed, configure
):
    configure(
        EIGHT_FIXED_PARTITIONS | {SMALL_INPUT_SETTING: "0", BROADCAST_SETTING: "1000"}
    )
    joined_df = lookup_join(
        skewed,
        table(spark, [("hot", "x")], "key string, label string"),
        ["key"],
        spread_by=["place"],
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert "hashpartitioning" not in physical_plan(joined_df)


def test_large_range_is_expanded_across_partitions(spark, configure):
    configure(EIGHT_FIXED_PARTITIONS)
    ranges_df = table(
        spark,
        [("long", 5, 300_004), ("one", 7, 7), ("none", 3, 2)],
        "key string, low bigint, high bigint",
    )
    expanded_df = expand_range(ranges_df, "number", col("low"), col("high")).withColumn(
        "task", spark_partition_id()
    )
    summary_df = expanded_df.groupBy("key").agg(
        F.count("*"),
        count_distinct("number"),
        F.min("number"),
        F.max("number"),
        count_distinct("task") > 4,
    )
    assert to_sorted_tuples(summary_df) == [
        ("long", 300_000, 300_000, 5, 300_004, True),
        ("one", 1, 1, 7, 7, False),
    ]


def test_connected_components_with_long_chain_and_hot_item(spark):
    chain = random.Random(2).sample(range(1000, 2000), 100)
    member_items = [
        (member, f"link{i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    member_items += [(member, "common") for member in range(-5, 200)] + [
        (7, None),
        (500, None),
        (501, None),
        (502, "own"),
    ]
    components_df = group_by_shared_items(
        table(spark, member_items, "id int, item string"), "id", ["item"]
    )
    expected = [(member, min(chain), 100) for member in chain] + [
        (member, -5, 205) for member in range(-5, 200)
    ]
    assert_same_rows(
        components_df, expected + [(member, member, 1) for member in (500, 501, 502)]
    )


def test_find_roots_handles_chains_orphans_and_cycles(spark):
    edges = [(i, i - 1 if i else None) for i in range(40)] + [(100, 99), (101, 100)]
    edges += [(200, 200), (210, 211), (211, 212), (212, 210), (213, 212)]
    roots_df = find_roots(table(spark, edges, "node int, parent int"))
    expected_roots = [(i, 0, i, None) for i in range(40)] + [
        (100, 100, 0, 99),
        (101, 100, 1, 99),
    ]
    assert_same_rows(roots_df.filter("ended").drop("ended"), expected_roots)
    assert_same_rows(
        roots_df.filter("NOT ended").select("node"),
        [(200,), (210,), (211,), (212,), (213,)],
    )


@pytest.mark.parametrize(
    ("statement", "keys"),
    [
        ("SELECT count(*), b, a FROM {rows} WHERE c > 0 GROUP BY a, b", [1, 2]),
        ("SELECT upper(a) AS big, max(c) + 1 FROM {rows} GROUP BY big", [0]),
        ("SELECT DISTINCT a, b FROM {rows}", [0, 1]),
        ("SELECT a, count(*) FROM {rows} GROUP BY a, b", None),
        ("SELECT upper(a), count(*) FROM {rows} GROUP BY a", None),
        ("SELECT a, count(*) FROM {rows} GROUP BY a HAVING count(*) < 3", None),
        ("SELECT a, count(*) FROM {rows} GROUP BY ROLLUP(a)", None),
        ("SELECT a, count(*) FROM {rows} GROUP BY a ORDER BY 2 LIMIT 3", None),
        ("SELECT count(*) FROM {rows}", []),
        ("SELECT a, count(DISTINCT b) FROM {rows} GROUP BY a", None),
        ("SELECT a, max(b) FROM {rows} WHERE b != 'Exchange Filter' GROUP BY a", [0]),
        ("SELECT a FROM {rows}", None),
    ],
)
def test_get_group_key_indices(spark, statement, keys):
    df = make_batch_placeholder(table(spark, [], "a string, b string, c int"))
    assert get_group_key_indices(spark.sql(statement, rows=df)) == keys


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert folders.exists(spark, scoped_file)
    assert not folders.exists(spark, scoped_file)
    assert unscoped_df.count() == 3
