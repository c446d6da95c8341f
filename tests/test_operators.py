"""Test the general-purpose operators on skewed data."""

import random
import statistics
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, physical_plan
from tiffin.operators import histograms, repeats
from tiffin.operators.calendar import get_extension_range
from tiffin.operators.components import connected_components
from tiffin.operators.frames import repeat_rows, repartition_if_small
from tiffin.operators.joins import lookup
from tiffin.operators.ordering import (
    first_per_key,
    max_before,
    min_after,
    number_rows,
    sum_before,
    with_running_aggregates,
)


@pytest.fixture
def cluster(spark):
    """Return a session that simulates cluster scale: no auto-broadcast, many partitions and tiny skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 40)
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 97 > 0, F.col("id") % 400)
    value = F.when(F.col("id") % 5 > 0, F.hash("id") % 100)
    return cluster.range(20_000, numPartitions=8).select(
        "id", key.alias("key"), value.alias("value")
    )


def test_lookup_between_aggregations_uses_skew_join(skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last_id"))
    totals_df = (
        lookup(skewed, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("last_id") - F.col("id")))
    )
    assert_same_rows(
        totals_df,
        skewed.join(lookup_df, "key", "left")
        .groupBy("key")
        .agg(F.expr("sum(last_id - id)")),
    )
    assert "skew=true" in physical_plan(totals_df)


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="bigint against int"):
        lookup(skewed, skewed.select(F.col("key").cast("int")), "key")


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(100, True), (99, False)])
def test_prefilter_avoids_shuffle_when_batch_fits_broadcast_limit(
    skewed, monkeypatch, most_rows, is_broadcast
):
    monkeypatch.setattr(repeats, "MOST_BROADCAST_ROWS", most_rows)
    batch_df = skewed.filter("id < 100")
    filtered_df = repeats.prefilter_by_keys(skewed, batch_df, ["key"]).dropna(
        subset=["key"]
    )
    assert (
        "Exchange hashpartitioning" not in physical_plan(filtered_df)
    ) == is_broadcast
    assert_same_rows(
        filtered_df, skewed.join(batch_df, "key", "left_semi").select(skewed.columns)
    )


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    first_rows_df = first_per_key(skewed, ["key"], ["id"]).select("key", "id")
    assert_same_rows(first_rows_df, skewed.groupBy("key").agg(F.min("id")))
    assert "row_number(), 1, Partial" in physical_plan(first_rows_df)


def test_rows_are_numbered_without_gaps_across_partitions(skewed):
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.orderBy("key", "id")) + 99
    )
    assert_same_rows(
        number_rows(skewed, ["key", "id"], "number", start=100), expected_df
    )


def test_running_aggregates_match_window_functions_on_skewed_keys(skewed):
    value = F.col("value")
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        sum=sum_before(value),
        max=max_before(value),
        min=min_after(value),
    )
    preceding, following = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("id"), F.desc("id"))
    )
    expected_df = skewed.select(
        "*",
        F.sum(value).over(preceding),
        F.max(value).over(preceding),
        F.min(value).over(following),
    )
    assert_same_rows(actual_df, expected_df)


def test_histogram_medians_are_exact(skewed):
    non_null_df = skewed.dropna()
    medians_df = (
        histograms.histogram(non_null_df, ["key"], "value")
        .groupBy("key")
        .agg(histograms.median("value"))
    )
    groups = non_null_df.groupBy("key").agg(F.collect_list("value")).collect()
    assert_same_rows(
        medians_df, [(key, float(statistics.median(values))) for key, values in groups]
    )


def test_repeat_rows_generates_all_copies_for_large_counts(spark):
    counts_df = spark.createDataFrame(
        [(count,) for count in (-1, 0, 1, 4096, 100_000)], "copies int"
    )
    grouped = repeat_rows(counts_df, F.col("copies"), "step").groupBy("copies")
    totals_df = grouped.agg(F.count("*"), F.count_distinct("step"), F.max("step") + 1)
    assert_same_rows(totals_df, [(count,) * 4 for count in (1, 4096, 100_000)])


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    result_dfs = [
        repartition_if_small(spark.range(1000, numPartitions=n))
        for n in (1, 3 * parallelism)
    ]
    assert [df.rdd.getNumPartitions() for df in result_dfs] == [
        parallelism,
        3 * parallelism,
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    node_ids = random.Random(5).sample(range(-500, 500), 700)
    chain = node_ids[:300]
    star = node_ids[300:690]
    ring = node_ids[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges * 2, "one bigint, other bigint")
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("last_day", "batch_dates", "expected"),
    [
        (None, [], None),
        (
            None,
            [date(2028, 2, 29), date(2028, 3, 1)],
            (date(2028, 2, 29), date(2033, 2, 28)),
        ),
        (date(2031, 1, 1), [date(2031, 1, 1)], None),
        (date(2031, 1, 1), [date(2031, 2, 1)], (date(2031, 1, 2), date(2036, 2, 1))),
        (
            None,
            [date(2040, 1, 1), date(2026, 1, 1)],
            (date(2026, 1, 1), date(2045, 1, 1)),
        ),
    ],
)
def test_calendar_is_extended_only_for_batches_past_its_end_date(
    last_day, batch_dates, expected
):
    assert get_extension_range(last_day, batch_dates) == expected
