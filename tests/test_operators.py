"""Tests comparing distributed operators with brute-force results on skewed inputs spread across many partitions."""

import math
import random
from collections import Counter
from itertools import groupby, permutations

import pytest
from pyspark.sql import functions as F

from postlane.operators.cooccurrence import top_cooccurring_items
from postlane.operators.ordering import (
    sort_with_positions,
    sample_with_replacement,
    row_at_offset,
    sort_rows,
)
from postlane.operators.pick import first_per_id, last_per_key
from postlane.operators.runs import find_content_runs
from postlane.operators.skew import salted_left_join, with_key_totals
from postlane.plans.identity import linked_ids
from tests.samples import to_multiset, make_df, records

pytestmark = pytest.mark.usefixtures("many_tasks")


def nulls_first(row):
    return [(value is not None, value) for value in row]


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"] for row in records(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_deduplication_takes_all_columns_from_selected_row(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", None, "y"),
        (None, 3, "z"),
        (None, 4, "z"),
    ]
    df = make_df(spark, rows, "id string, place int, title string")
    assert to_multiset(last_per_key(df, ["id"], ["place"])) == {
        ("a", 2, None, 3): 1,
        (None, 4, "z", 2): 1,
    }
    assert set(to_multiset(first_per_id(df, "id", ["place"]))) == {
        ("a", None, "y", 3),
        (None, 3, "z", 1),
        (None, 4, "z", 1),
    }


def test_salted_joins_distribute_hot_and_null_keys_across_partitions(spark):
    keys = [7] * 600 + [None] * 600 + [1, 2, 2]
    df = make_df(spark, list(enumerate(keys)), "number int, key int")
    lookup_df = make_df(
        spark, [(7, "hot"), (1, "rare"), (9, "unused")], "key int, name string"
    )
    joined_df = salted_left_join(df, lookup_df, "key", ["number"])
    assert to_multiset(joined_df, "key", "name") == {
        (7, "hot"): 600,
        (None, None): 600,
        (1, "rare"): 1,
        (2, None): 2,
    }
    totals_df = with_key_totals(df, "key", ["number"], F.count("*").alias("rows"))
    assert to_multiset(totals_df, "key", "rows") == {
        (7, 600): 600,
        (None, None): 600,
        (1, 1): 1,
        (2, 2): 2,
    }
    assert max(largest_task_share(joined_df), largest_task_share(totals_df)) < 0.25


@pytest.fixture(scope="module")
def values():
    rng = random.Random(2)
    boundary_keys = [2**63 - 1, 2**63 - 2, -(2**63)]
    return [
        (
            rng.choice([None, 7, 7, *boundary_keys, rng.randrange(500)]),
            rng.choice([None, "a", "B"]),
        )
        for _ in range(900)
    ]


def test_positions_are_contiguous_and_follow_sort_order(spark, values):
    sorted_df = sort_with_positions(
        make_df(spark, values, "key bigint, name string").repartition(5),
        ["key", "name"],
    )
    expected = {
        (*row, position): 1
        for position, row in enumerate(sorted(values, key=nulls_first), start=1)
    }
    assert to_multiset(sorted_df) == expected


def test_sort_distributes_equal_keys_across_partitions(spark):
    single_key_df = spark.range(0, 4_000, numPartitions=16).withColumn("key", F.lit(7))
    assert largest_task_share(sort_rows(single_key_df, ["key"])) <= 0.25


def test_row_at_offset(spark, values):
    df = make_df(spark, values, "key bigint, name string").repartition(5)
    sorted_rows = sorted(values, key=nulls_first)
    null_count = sum(key is None for key, _ in values)
    for offset in (0, null_count - 1, null_count, 450, 640, 899, 900):
        expected = {(offset, *row): 1 for row in sorted_rows[offset : offset + 1]}
        assert to_multiset(row_at_offset(df, ["key", "name"], offset)) == expected
    with pytest.raises(ValueError):
        row_at_offset(df, ["key"], -1)


def test_sampling_is_uniform_and_independent_of_input_order(spark, values):
    def draw_sample(population, num_partitions, seed=100):
        df = make_df(spark, population, "key bigint, name string").repartition(
            num_partitions
        )
        return {
            pick_number: tuple(row)
            for pick_number, *row in to_multiset(
                sample_with_replacement(df, 20_000, seed)
            ).elements()
        }

    sample = draw_sample(values, 5)
    assert sorted(sample) == list(range(1, 20_001))
    assert sample == draw_sample(values[::-1], 2) != draw_sample(values, 5, seed=101)
    sample_counts = Counter(sample.values())
    assert set(sample_counts) == set(values)
    for row, frequency in Counter(values).items():
        expected = 20_000 * frequency / len(values)
        assert abs(sample_counts[row] - expected) <= 5 * math.sqrt(expected)


def test_content_runs_are_merged_across_partitions(spark):
    rng, rows = random.Random(3), []
    small_key_specs = [(key, 3, 0.5) for key in range(4, 90)]
    for key, row_count, change_probability in [
        (1, 3_000, 0.002),
        (2, 1_500, 0.5),
        (3, 800, 0),
        *small_key_specs,
    ]:
        title = None
        for position in range(row_count):
            title = (
                rng.choice([None, "", "a"])
                if rng.random() < change_probability
                else title
            )
            rows.append((key, position // 40, position, title))
    expected = Counter()
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected.update(
            (key, n + 1, run[0][3], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        )
    shuffled_df = make_df(
        spark, rows, "key int, time int, place int, title string"
    ).repartition(4, "place")
    assert (
        to_multiset(
            find_content_runs(
                shuffled_df, lambda df: df, "key", ["time", "place"], ["title"]
            )
        )
        == expected
    )


def test_linked_ids_finds_connected_components_with_long_chains_and_hubs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1_000, 2_000), 150)
    pairs = [
        (index, f"link-{position + offset}")
        for position, index in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(index, "hub") for index in range(3_000, 3_300)] + [
        (3_200, f"spoke-{i}") for i in range(300)
    ]
    pairs += [
        (rng.choice([None, *range(80)]), rng.choice([None, *map(str, range(80))]))
        for _ in range(90)
    ]
    pairs += [
        (None, None),
        (None, "alone"),
        (None, "alone"),
        (900, None),
        (None, "hub"),
        (3_000, None),
        (901, ""),
    ]

    counts, components = Counter(pair for pair in pairs if pair != (None, None)), []
    for pair in counts:
        ids = set(pair) - {None}
        linked = [
            component
            for component in components
            if any(ids & set(other) for other in component)
        ]
        components = [
            component for component in components if component not in linked
        ] + [{pair}.union(*linked)]
    expected = Counter()
    for component in components:
        canonical_pair = min(
            component, key=lambda pair: [(value is None, value) for value in pair]
        )
        expected.update(
            (*pair, *canonical_pair, sum(counts[member] for member in component))
            for pair in component
        )
    assert (
        to_multiset(
            linked_ids(make_df(spark, pairs, "post_index bigint, unique_id string"))
        )
        == expected
    )


def test_cooccurrence_is_exact_for_small_large_and_duplicate_baskets(spark):
    rng = random.Random(5)
    items = [f"tag {i}" for i in range(400)]
    baskets = [rng.sample(items[:60], rng.randrange(8)) for _ in range(300)]
    baskets += [rng.sample(items, size) for size in (32, 33, 64, 65, 200)]
    baskets += [[f"copied {i}" for i in range(70)]] * 2 + [
        [f"lonely {i}" for i in range(300)]
    ]
    overlapping_items = [f"a twin {i}" for i in range(90)]
    baskets += [
        overlapping_items,
        overlapping_items[3:] + items[:9],
        overlapping_items[40:] + items[5:20],
        [overlapping_items[50], overlapping_items[70], items[1]],
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked_pairs = sorted(
        (item, -count, partner)
        for (item, partner), count in pair_counts.items()
        if count >= 2
    )
    expected = {
        (item, partner, rank, -count, item_counts[item]): 1
        for _, item_pairs in groupby(ranked_pairs, lambda row: row[0])
        for rank, (item, count, partner) in enumerate(list(item_pairs)[:5], start=1)
    }
    result_df = top_cooccurring_items(
        make_df(
            spark, [(None,), *((basket,) for basket in baskets)], "items array<string>"
        ),
        5,
    )
    assert (
        to_multiset(result_df, "item", "partner", "rank", "shared", "baskets")
        == expected
    )


def test_cooccurrence_avoids_pair_explosion_for_large_near_duplicate_baskets(spark):
    items = [f"{i:05d}" for i in range(30_000)]
    result_df = top_cooccurring_items(
        make_df(spark, [(items[start:],) for start in range(3)], "items array<string>"),
        2,
    )
    expected = {
        ("00002", 3): 29_997,
        ("00003", 3): 29_997,
        ("00004", 3): 2,
        ("00002", 2): 1,
        ("00003", 2): 1,
    }
    assert to_multiset(result_df, "partner", "shared") == expected
