"""Check every job with an exact result against its SQL statement or Python reference implementation."""

from datetime import date
from pathlib import Path
from statistics import mean

import pytest

from pricelens import statements
from pricelens.jobs import discover_jobs
from pricelens.plans.cleaning import clean_listing_files
from pricelens.plans.end_to_end import pages_to_price_trend
from pricelens.schema import RECORD_COLUMNS
from tests import by_hand
from tests.compare import assert_matches_statement, assert_rows_equal, run_sql
from tests.tables import InputTables

JOBS = discover_jobs()


@pytest.mark.parametrize("name", sorted(JOBS.keys() & statements.names()))
def test_job_matches_sql_statement(spark, on_all_tables, name):
    on_all_tables(
        lambda data_dir: assert_matches_statement(
            JOBS[name](spark, data_dir), name, data_dir
        )
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() & vars(by_hand).keys()))
def test_job_matches_reference_implementation(spark, on_all_tables, name):
    on_all_tables(
        lambda data_dir: assert_rows_equal(
            JOBS[name](spark, data_dir), getattr(by_hand, name)(data_dir)
        )
    )


def clean_with_sql(folder, records):
    tables = InputTables(folder).add(
        "raw_listings",
        *[{name: record[name] for name in RECORD_COLUMNS} for record in records]
    )
    return run_sql(
        statements.render_statement("clean_listings"), tables.dir
    ).to_pylist()


def test_each_file_is_cleaned_independently(spark, on_all_tables, tmp_path):
    def check(data_dir):
        records = by_hand.read_listing_files(data_dir)
        keyed_by_file = [
            record | {"website": str(record["file_id"]), "category": ""}
            for record in records
        ]
        expected = []
        for offer in clean_with_sql(tmp_path / Path(data_dir).name, keyed_by_file):
            record = records[offer["listing_id"] - 1]
            if record["scraping_date"] is not None:
                original_group_key = {
                    name: record[name] and record[name].lower()
                    for name in ("website", "category")
                }
                expected.append(record | offer | original_group_key)
        assert_rows_equal(clean_listing_files(spark, data_dir), expected)

    on_all_tables(check)


def test_pages_to_price_trend_aggregates_cleaned_listings(
    spark, on_all_tables, tmp_path
):
    def check(data_dir):
        offers = clean_with_sql(
            tmp_path / Path(data_dir).name, by_hand.scrape_all_sites(data_dir)
        )
        expected = []
        for daily_offers in by_hand.group_by(
            offers, "category", "website", "scraping_date"
        ).values():
            prices = [offer["price"] for offer in daily_offers]
            stats = {
                "n": len(daily_offers),
                "mean_price": mean(prices),
                "min_price": min(prices),
                "max_price": max(prices),
            }
            expected.append(
                daily_offers[0]
                | stats
                | {
                    "scraping_date": date.fromisoformat(
                        daily_offers[0]["scraping_date"]
                    )
                }
            )
        assert_rows_equal(pages_to_price_trend(spark, data_dir), expected)

    on_all_tables(check)
