"""Tests for streaming jobs with out-of-order, late and duplicate data, including crash recovery."""

import os
import random
import threading
import time
from contextlib import nullcontext
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricelens import statements
from pricelens.jobs import discover_jobs
from pricelens.operators import sieve
from pricelens.operators.cleaning import clean
from pricelens.plans.archive import PricePeriodTable, PriceArchive
from pricelens.plans.files import append_raw_listings
from pricelens.session import run_concurrently
from pricelens.sources.ledger import KeyedTable, Ledger
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import InputError, load_table
from pricelens.streaming.cleaning import CleanedTable, stream_clean_listings
from pricelens.streaming.listings import stream_listing_files
from pricelens.streaming.prices import (
    stream_price_trend,
    stream_record_low_alerts,
    get_trend_table,
)
from tests import by_hand
from tests.compare import assert_matches_statement, assert_rows_equal, rows, values
from tests.sessions import changed_settings, capture_file_scans, capture_shuffles
from tests.stops import stopping_after_commit, stopping_before_commit
from tests.tables import InputTables, day, read_rows

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = (
    "raw_listings",
    "listing_files",
    "price_history",
    "search_pages",
    "product_pages",
    "fetch_log",
)


@pytest.fixture(scope="module")
def after_restarts(spark, awkward_dir, tmp_path_factory):
    """Return each streaming job's output after three batches of randomly ordered rows, crashing on the first two."""
    folder = tmp_path_factory.mktemp("streams")
    tables = InputTables(folder / "input")
    rows_by_table = {name: read_rows(awkward_dir, name) for name in STREAMED_TABLES}
    for name in ("visited_urls", "attribute_labels"):
        tables.add(name, *read_rows(awkward_dir, name))
    for table_rows in rows_by_table.values():
        random.Random(8).shuffle(table_rows)

    def run_job(name, expect_crash):
        with (
            pytest.raises(StreamingQueryException, match="stopped on purpose")
            if expect_crash
            else nullcontext()
        ):
            return STREAMING_JOBS[name](spark, tables.dir, folder / name)

    for batch_index, crash_context in enumerate(
        (stopping_after_commit, stopping_before_commit, nullcontext)
    ):
        for name, table_rows in rows_by_table.items():
            tables.add(name, *table_rows[batch_index::3])
        with crash_context():
            results = run_concurrently(
                spark,
                *[
                    partial(run_job, name, crash_context is not nullcontext)
                    for name in STREAMING_JOBS
                ],
            )
    return dict(zip(STREAMING_JOBS, results))


@pytest.mark.parametrize(
    "name", sorted(STREAMING_JOBS.keys() - {"stream_first_visits"})
)
def test_arrival_order_and_restarts_leave_the_result_unchanged(
    after_restarts, awkward_dir, name
):
    if name in statements.names():
        assert_matches_statement(after_restarts[name], name, awkward_dir)
    else:
        assert_rows_equal(after_restarts[name], getattr(by_hand, name)(awkward_dir))


def assert_first_visits(visits, data_dir):
    pages = by_hand.get_unvisited_pages(data_dir)
    assert values(visits, "target_id", "url") == sorted(
        by_hand.group_by(pages, "target_id", "url")
    )
    assert (
        by_hand.group_by(rows(visits), *visits.columns).keys()
        <= by_hand.group_by(pages, *visits.columns).keys()
    )


def test_each_unvisited_url_is_emitted_exactly_once(
    spark, after_restarts, awkward_dir, on_all_tables
):
    assert_first_visits(after_restarts["stream_first_visits"], awkward_dir)
    on_all_tables(
        lambda data_dir: assert_first_visits(
            STREAMING_JOBS["stream_first_visits"](spark, data_dir), data_dir
        )
    )


def test_new_mode_reimputes_earlier_listings_and_releases_quarantined_ones(
    spark, tables, out
):
    def process_batch(*listings):
        cleaned = stream_clean_listings(
            spark, tables.add("raw_listings", *listings).dir, out
        )
        quarantined = CleanedTable(Ledger(spark, str(out))).quarantine()
        return values(cleaned, "listing_id", "ram"), values(
            quarantined, "listing_id", "reason"
        )

    assert process_batch({"ram": None, "price": "$1"}, {"brand": "", "ram": None}) == (
        [],
        [(1, "no_size"), (2, "no_brand")],
    )
    assert process_batch({"ram": "8 GB", "model": "Other"}) == (
        [(1, "8 gb"), (3, "8 gb")],
        [(2, "no_brand")],
    )
    assert process_batch({"ram": "4 GB"}) == (
        [(1, "4 gb"), (3, "8 gb")],
        [(2, "no_brand")],
    )


def test_late_offer_retracts_alert(spark, tables, out):
    tables.add("price_history", {"price": 100}, {"scraping_date": day(5), "price": 90})
    assert values(
        stream_record_low_alerts(spark, tables.dir, out), "price", "previous_low"
    ) == [(90, 100)]
    tables.add("price_history", {"scraping_date": day(-400), "price": "99.99"})
    assert stream_record_low_alerts(spark, tables.dir, out).isEmpty()


def test_state_holds_only_record_lows_and_other_days_can_still_raise_alerts(
    spark, tables, out
):
    def process_batch(prices):
        tables.add(
            "price_history",
            *[
                {"scraping_date": day(offset), "price": price}
                for offset, price in prices.items()
            ],
        )
        return values(
            stream_record_low_alerts(spark, tables.dir, out),
            "scraping_date",
            "price",
            "previous_low",
        )

    assert process_batch({offset: 100 + offset for offset in range(30)} | {20: 80}) == [
        (day(20), 80, 100)
    ]
    assert values(spark.read.parquet(str(out / "lows")), "cents") == [8000, 10000]
    assert process_batch({10: 90, 20: 85}) == [(day(10), 90, 100), (day(20), 80, 90)]
    assert process_batch({0: 95, 20: 70}) == [(day(20), 70, 90)]


def test_file_stream_ingests_each_file_once_including_old_files_and_copies(
    spark, tmp_path, out
):
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    for count in (1, 2):
        file = source_dir / f"drop-{count}" / "site_a_laptops.csv"
        file.parent.mkdir()
        file.write_text("Acmo,N/A,,,,,site_a,laptops,,\ncut,")
        os.utime(file, (0, time.time() / count))
        assert (
            values(stream_listing_files(spark, str(source_dir), out), "brand", "model")
            == [("Acmo", None)] * count
        )
    assert values(spark.read.parquet(str(out / "quarantine")), "line") == ["cut,"] * 2
    assert (
        len(list(out.glob("raw/*/of_website=site_a/of_category=laptops/*.parquet")))
        == 2
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, out):
    tables.add("price_history", {"price": 10})
    finished = threading.Event()

    def run_stream():
        try:
            return stream_price_trend(spark, tables.dir, out, every="100 milliseconds")
        finally:
            finished.set()

    def add_input_and_stop():
        while not spark.streams.active and not finished.is_set():
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            tables.add("price_history", {"price": 30})
            query.processAllAvailable()
            trend_before_stop = get_trend_table(Ledger(spark, str(out))).read()
            query.stop()
            return trend_before_stop

    for trend in run_concurrently(spark, run_stream, add_input_and_stop):
        assert values(trend, "n", "mean_price") == [(2, 20)]


def test_stream_rejects_output_folder_of_another_job(spark, tables, tmp_path):
    tables.add("raw_listings", {}).add("price_history", {})
    for other_job in (append_raw_listings, stream_record_low_alerts):
        other_job(spark, tables.dir, tmp_path / other_job.__name__)
        with pytest.raises(InputError, match="folder of its own"):
            stream_price_trend(spark, tables.dir, tmp_path / other_job.__name__)


def test_stream_starts_with_empty_source_folder(spark, tables, out):
    os.mkdir(f"{tables.dir}/price_history.parquet")
    assert stream_price_trend(spark, tables.dir, out).isEmpty()
    assert values(
        stream_price_trend(spark, tables.add("price_history", {}).dir, out), "n"
    ) == [1]


def test_stream_ingests_new_rows_from_overwritten_single_file(
    spark, tables, tmp_path, out
):
    for count in (1, 2):
        tables.add("raw_listings", {"model": f"Zed {count}"})
        pq.write_table(
            pq.read_table(f"{tables.dir}/raw_listings.parquet"),
            tmp_path / "raw_listings.parquet",
        )
        assert (
            values(stream_clean_listings(spark, str(tmp_path), out), "listing_id")
            == [1, 2][:count]
        )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_record_low_alerts", "price_history"),
        ("stream_clean_listings", "raw_listings"),
        ("stream_link_page_match", "product_pages"),
        ("stream_page_extraction", "product_pages"),
        ("stream_first_visits", "product_pages"),
    ],
)
def test_single_row_batch_avoids_full_history_scan(
    spark, sample_dir, tables, out, name, table
):
    for input_table in (table, "search_pages", "visited_urls", "attribute_labels"):
        tables.add(input_table, *read_rows(sample_dir, input_table))
    n_stored = STREAMING_JOBS[name](spark, tables.dir, out).count()
    tables.add(table, {"page_id": 10**9, "listing_id": 10**9})
    with capture_file_scans(spark) as scans:
        STREAMING_JOBS[name](spark, tables.dir, out)
    assert sum(n_rows for _, n_rows in scans) < n_stored / 3


def test_single_offer_merge_avoids_full_scan_of_archive_and_periods(
    spark, sample_dir, tables, out
):
    history = load_table(spark, sample_dir, "price_history")
    archive = PriceArchive(spark, str(out))
    periods = PricePeriodTable(spark, str(out))
    archive.start_from(history)
    periods.merge(history)
    tables.add("raw_listings", {"scraping_date": "2024-12-24"}).add("price_history", {})
    with capture_file_scans(spark) as scans:
        archive.merge(materialize(clean(load_table(spark, tables.dir, "raw_listings"))))
        periods.merge(load_table(spark, tables.dir, "price_history"))
    assert 0 < sum(n_rows for _, n_rows in scans) < history.count() / 10


def test_cleaned_offers_are_not_reshuffled_unless_superseded(spark, tables, out):
    for start in (0, 300, 600):
        tables.add(
            "raw_listings", *[{"model": f"Zed {start + index}"} for index in range(300)]
        )
    stream_clean_listings(spark, tables.dir, out)
    tables.add(
        "raw_listings",
        *[{"model": f"Zed {index}", "price": "$1"} for index in (0, 300, 600)],
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffles(spark) as shuffles:
        retained_ids = values(
            stream_clean_listings(spark, tables.dir, out), "listing_id"
        )
    assert retained_ids == [
        listing_id for listing_id in range(1, 904) if listing_id not in (1, 301, 601)
    ]
    assert 0 < sum(n_rows for _, n_rows in shuffles) < 200


@pytest.mark.parametrize("words", [sieve.WORDS, 1])
def test_keyed_table_with_new_key_flag_handles_deletes_and_reinserts(
    spark, out, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    commit_log, rng, expected = Ledger(spark, str(out)), random.Random(3), {}
    table = KeyedTable(
        commit_log,
        "table",
        "id int, step int",
        key=["id"],
        changes_per_snapshot=3,
        marks_new=True,
    )
    for step in range(5):
        changes = [
            (key, step, rng.random() < 0.3, key not in expected)
            for key in rng.sample(range(60), 25)
        ]
        with commit_log.commit() as commit:
            table.upsert(
                commit,
                spark.createDataFrame(
                    changes, ["id", "step", "is_removed", "is_new"]
                ).coalesce(1),
            )
        deleted_keys = {key for key, _, is_removed, _ in changes if is_removed}
        expected = {
            key: last_step
            for key, last_step in (
                expected | {key: step for key, *_ in changes}
            ).items()
            if key not in deleted_keys
        }
        assert values(table.read(), "id", "step") == sorted(expected.items())
