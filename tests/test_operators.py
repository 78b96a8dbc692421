"""Test reusable DataFrame operators, including code paths that only run on large inputs."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelens.functions.specs import gigabytes
from pricelens.jobs import discover_jobs
from pricelens.models.descriptions import extract_listing_features
from pricelens.operators import (
    cleaning,
    exchange,
    grouping,
    joins,
    membership,
    quality,
    sequences,
    tallies,
)
from pricelens.operators.components import find_component_roots
from pricelens.schema import OFFER_KEY, RECORD_COLUMNS, CATEGORY_SITE_KEY
from pricelens.sources import tables as input_tables
from pricelens.sources.scratch import materialize
from tests.compare import assert_matches_statement, assert_rows_equal, rows, values
from tests.sessions import changed_settings, capture_file_scans, capture_shuffles


@pytest.fixture(scope="module")
def steps(spark):
    """Return a DataFrame with skewed group sizes and long runs of null values."""
    rng = random.Random(1)
    sparse_values = [i if rng.random() < 0.1 else None for i in range(400)]
    keys = rng.choices(["hot", "warm", "cold"], [30, 5, 1], k=400)
    return spark.createDataFrame(
        pa.table(
            {
                "key": keys,
                "step": rng.sample(range(-500, 500), 400),
                "value": sparse_values,
            }
        )
    )


@pytest.mark.parametrize("stretch_length", [1, 17, 10_000])
def test_chunked_windows_match_single_window_per_group(steps, stretch_length):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("step")
    expected = steps.withColumns(
        {
            "previous": F.lag(value).over(window),
            "known": F.last(value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    window_args = (value, ["key"], ["step"], F.floor(F.col("step") / stretch_length))
    actual = sequences.with_last_non_null(
        sequences.with_lag(steps, "previous", *window_args), "known", *window_args
    )
    assert_rows_equal(actual, rows(expected))


def test_split_by_id_range_covers_each_id_once(spark):
    ids = [-(2**63), -1, 0, 5, 2**63 - 1]
    batches = sequences.split_by_id_range(
        spark.createDataFrame(pa.table({"id": ids})), "id", 7
    )
    assert [row_id for batch in batches for row_id in values(batch, "id")] == ids


def test_quantiles_and_moments_are_exact_for_extreme_prices(spark):
    rng = random.Random(2)
    groups = {
        "single": [5],
        "pair": [200, 100],
        "wide": [
            rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 13))
            for _ in range(501)
        ],
        "huge_and_close": [10**14 - 1 - rng.randrange(4) for _ in range(200)],
    }
    prices = [
        (name, Decimal(cents) / 100)
        for name, group in groups.items()
        for cents in group
    ]
    counts = tallies.count_values(
        spark.createDataFrame(prices, "name string, price decimal(14,2)"), ["name"]
    )
    for row in rows(
        tallies.compute_quantiles(counts, ["name"], "price", tallies.QUARTILES)
    ):
        expected = np.quantile(groups[row["name"]], [0.25, 0.5, 0.75])
        assert [row[name] * 100 for name in tallies.QUARTILES] == list(expected)
    for name, stddev in values(
        tallies.compute_price_moments(counts, ["name"]), "name", "std_price"
    ):
        shifted = np.array(groups[name]) - min(groups[name])
        assert stddev == (
            None
            if name == "single"
            else pytest.approx(shifted.std(ddof=1) / 100, rel=1e-12)
        )


def test_connected_components_handle_long_chains_stars_and_rings(spark):
    nodes = random.Random(3).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ] * 2
    expected = sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
    graph = spark.createDataFrame(pa.table(list(zip(*edges)), names=["one", "other"]))
    assert values(find_component_roots(graph), "node", "root") == expected


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_self_join_spreads_hot_key_across_tasks_without_losing_pairs(
    spark, steps, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 40)
    records = values(steps, "key", "step")
    with changed_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        pairs = joins.self_join_on_keys(
            materialize(steps.select("key", "step")), ["key"]
        )
        actual = values(
            pairs.withColumn("task", F.spark_partition_id()),
            "first_step",
            "second_step",
            "task",
        )
        assert "ReusedExchange" in physical_plan(pairs)
    assert [row[:2] for row in actual] == sorted(
        (a, b) for key_a, a in records for key_b, b in records if key_a == key_b
    )
    assert np.bincount([task for *_, task in actual]).max() < len(actual) / 3


@pytest.mark.parametrize(
    "payload", ["repeat('x', 500)", "array(named_struct('text', repeat('x', 500)))"]
)
def test_small_files_with_large_uncompressed_size_are_not_broadcast(spark, payload):
    def get_join_plan(n_rows):
        table = materialize(
            spark.range(n_rows).selectExpr("id", f"{payload} AS payload")
        )
        assert input_tables.stored_bytes(table) < input_tables.BROADCAST_LIMIT_BYTES
        return physical_plan(
            spark.range(10**8).join(input_tables.broadcast_if_small(table), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        50_000
    ) and "BroadcastHashJoin" not in get_join_plan(200_000)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = materialize(
        membership.build_bloom_filter(spark.range(100_000), ["id"])
    )
    absent_stats = (
        membership.filter_definitely_absent(spark.range(300_000), bloom_filter, ["id"])
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert absent_stats[0] >= 100_000 and absent_stats[1] >= 199_950


def test_aggregate_based_cleaning_matches_window_implementation(spark, awkward_dir):
    listings = input_tables.load_table(spark, awkward_dir, "raw_listings")
    window = Window.partitionBy(*CATEGORY_SITE_KEY)
    modes = {
        f"{size}_mode": F.mode(gigabytes(F.col(size)), True).over(window)
        for size in ("ram", "storage")
    }
    validated = listings.withColumns(modes).withColumn(
        "reason", cleaning.rejection_reason()
    )
    offers = cleaning.clean_valid_listings(validated, "listing_id")
    cheapest = sequences.top_k_per_group(
        offers, OFFER_KEY, ("price", "listing_id"), 1, "place"
    )
    assert_rows_equal(
        cleaning.clean(listings.orderBy(F.desc("listing_id"))), rows(cheapest)
    )


@pytest.mark.parametrize("most_values", [1000, 3])
def test_distinct_value_lookup_matches_per_row_evaluation(
    spark, awkward_dir, monkeypatch, most_values
):
    listings = input_tables.load_table(spark, awkward_dir, "raw_listings")
    cleaned = rows(cleaning.clean(listings))
    features = rows(extract_listing_features(listings, "listing_id"))
    monkeypatch.setattr(joins, "LOOKUP_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "LOOKUP_VALUES", most_values)
    assert_rows_equal(cleaning.clean(listings), cleaned)
    assert_rows_equal(extract_listing_features(listings, "listing_id"), features)


def test_currency_tokens_fall_back_to_join_above_inline_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(exchange, "INLINE_TOKENS", 2)
    assert_matches_statement(
        discover_jobs()["price_to_usd_dated"](spark, awkward_dir),
        "price_to_usd_dated",
        awkward_dir,
    )


def test_far_future_exchange_rate_does_not_inflate_scanned_rows(spark, tables):
    rates = [
        {"token": "EUR", "valid_from": start, "rate": rate}
        for start, rate in ((date.min, 2), (date.max, 3))
    ]
    tables.add("fx_rates", *rates).add("raw_listings", {"price": "EUR 5"})
    with capture_file_scans(spark) as scans:
        assert values(
            discover_jobs()["price_to_usd_dated"](spark, tables.dir), "price_usd"
        ) == [10]
    assert 0 < sum(n_rows for _, n_rows in scans) < 20


@pytest.mark.parametrize("hot_model", ["'hot'", "NULL"])
def test_count_duplicates_bounds_partition_size_and_avoids_shuffling_hot_key(
    spark, monkeypatch, hot_model
):
    record = dict.fromkeys(RECORD_COLUMNS, F.lit("x")) | {
        "model": F.expr(f"if(id % 3 = 0, {hot_model}, string(id DIV 2))")
    }
    listings = materialize(
        spark.range(30_000).withColumns(record).withColumnRenamed("id", "listing_id")
    )
    expected = rows(quality.count_duplicates(listings))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2000)
    duplicate_counts = quality.count_duplicates(listings)
    with capture_shuffles(spark) as shuffles:
        assert_rows_equal(duplicate_counts, expected)
    assert 20_000 <= sum(n_rows for _, n_rows in shuffles) < 21_000
    assert (
        max(
            values(
                duplicate_counts.select(F.spark_partition_id().alias("task"))
                .groupBy("task")
                .count(),
                "count",
            )
        )
        <= 2000
    )
