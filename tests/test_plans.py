"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from pricelens.jobs import discover_jobs
from pricelens.operators import cleaning, repair
from pricelens.operators.joins import join_summary
from pricelens.schema import RECORD_COLUMNS
from pricelens.sources import tables as input_tables
from tests.compare import assert_matches_statement, assert_rows_equal, rows, values
from tests.sessions import changed_settings, capture_file_scans, capture_shuffles

JOBS = discover_jobs()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Treat every table as large by disabling broadcasts and the repartitioning of small scans."""
    monkeypatch.setattr(input_tables, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(input_tables, "SPLIT_BYTES", 0)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with changed_settings(spark, overrides):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_salted_when_summary_is_too_large_to_broadcast(
    spark, as_if_large, hot_key
):
    skewed_df = spark.range(300_000, numPartitions=8).withColumn(
        "key", F.expr(f"if(id % 3 = 0, {hot_key}, id)")
    )
    with changed_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = join_summary(
            skewed_df,
            skewed_df.groupBy("key").agg(F.max("id").alias("last_id")),
            ["key"],
            "left",
        )
        rows_per_task = values(
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    assert sum(rows_per_task) == 300_000 and max(rows_per_task) < 2.5 * 300_000 / 32


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(9000).withColumn(
        "key", F.expr("CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END")
    )
    lookup_df = spark.range(500).selectExpr("nullif(id DIV 2, 7) AS key", "id AS value")
    assert_rows_equal(
        join_summary(skewed_df, lookup_df, ["key"], how),
        rows(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_listings",
        "price_history_upsert",
        "price_outliers",
        "best_value_offers",
        "scrape_resume_runs",
    ],
)
def test_results_are_unchanged_with_broadcasts_and_ansi_mode_disabled(
    spark, awkward_dir, as_if_large, name
):
    with changed_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_statement(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_cleaning_uses_one_shuffle_and_stays_under_jit_method_limit(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(input_tables, "SPLIT_BYTES", 0)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned = cleaning.clean(
            input_tables.load_table(spark, small_dir, "raw_listings")
        )
        plan = plan_of(cleaned)
        generated_code = plan_of(cleaned, "codegen")
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "partial_min" in plan
        and "Python" not in plan
    )
    # The JVM does not JIT-compile methods over 8,000 bytes; exceeding that would triple the time per row.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize(
    "name",
    [
        "product_links",
        "card_spec_parse",
        "labelled_page_fields",
        "unmapped_labels",
        "spec_table_entries",
    ]
    + ["spec_page_fields", "page_offer_changes", "crawl_frontier"],
)
def test_pages_are_parsed_once_before_any_shuffle(
    spark, small_dir, as_if_large, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "Exchange" not in plan.split("ArrowEvalPython")[1].split("FileScan")[0]
    assert re.search(r"PushedFilters: \[.*status,200", plan)


@pytest.mark.parametrize(
    "name",
    [
        "price_changes",
        "top_price_drops",
        "daily_price_fill",
        "doubtful_discounts",
        "chained_price_index",
    ]
    + [
        "assortment_changes",
        "cross_site_best_price",
        "site_head_to_head",
        "price_cube",
        "cheapest_by_spec",
    ],
)
def test_offers_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, small_dir, as_if_large, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "Aggregate" in plan.split("Exchange")[-1]


def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    for name in ("top_price_drops", "cheapest_by_spec"):
        assert re.search(
            r"WindowGroupLimit .* Partial", plan_of(JOBS[name](spark, small_dir))
        )


def test_scans_prune_columns_and_push_down_date_filters(
    spark, small_dir, as_if_large, plan_of
):
    trend_plan = plan_of(JOBS["price_trend"](spark, small_dir))
    assert (
        "ReadSchema: struct<price:decimal(14,2),website:string,category:string,scraping_date:date>"
        in trend_plan
    )
    assert "GreaterThanOrEqual(scraping_date" in plan_of(
        JOBS["cheapest_by_spec"](spark, small_dir)
    )


def test_scraping_scans_html_once_per_page_table(spark, awkward_dir):
    with capture_file_scans(spark) as scans:
        JOBS["scrape_all_sites"](spark, awkward_dir)
    scanned_tables = [
        re.search(r"\w+_pages", scan)[0] for scan, _ in scans if "html:string" in scan
    ]
    assert sorted(scanned_tables) == ["product_pages", "search_pages"]


def test_merge_repaired_shuffles_only_offers_with_matching_keys(spark):
    def make_listings(ids, model_expr, price_expr):
        columns = dict.fromkeys(RECORD_COLUMNS, F.lit("x")) | {
            "model": F.expr(f"string({model_expr})"),
            "price": F.expr(price_expr),
        }
        return ids.withColumns(columns).withColumnRenamed("id", "listing_id")

    offers = make_listings(spark.range(5000), "id", "10")
    repaired = make_listings(spark.range(5000, 5003), "id - 2", "if(id = 5000, 11, 9)")
    with capture_shuffles(spark) as shuffles:
        merged = values(
            repair.merge_repaired(offers, repaired), "listing_id", "outcome"
        )
    assert merged == [(listing_id, None) for listing_id in range(4999)] + [
        (5001, "replaced"),
        (5002, "added"),
    ]
    assert 0 < sum(n_rows for _, n_rows in shuffles) < 50
