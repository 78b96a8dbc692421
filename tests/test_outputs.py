"""Tests for batch job outputs, including after reruns and crashes."""

import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens import statements
from pricelens.operators import cleaning as cleaning_rules
from pricelens.operators import csv_chunks
from pricelens.operators.listing_files import records_of_texts
from pricelens.plans import (
    archive,
    cleaning,
    crawl,
    end_to_end,
    files,
    report,
    scraping,
)
from pricelens.schema import OFFER_KEY, RECORD_COLUMNS, RECORD_SCHEMA
from pricelens.sources import scratch, visited_cache
from pricelens.sources.deliveries import read_csv_lines, load_records
from pricelens.sources.editions import publish
from pricelens.sources.ledger import KeyedTable, Ledger
from pricelens.sources.stages import load_offers, read_stored_listings
from pricelens.sources.tables import InputError, empty_table, load_table
from tests import by_hand
from tests.awkward import HEADER
from tests.compare import (
    assert_matches_statement,
    assert_rows_equal,
    get_snapshot_path,
    rows,
    run_sql,
    values,
)
from tests.sessions import changed_settings
from tests.stops import SimulatedCrash, stopping_after_commit, stopping_before_commit
from tests.tables import day, read_rows


def read_csv_files(folder):
    """Return the header and records of each CSV file under a folder, keyed by path."""
    csv_files = {}
    for path in Path(folder).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            csv_files[path] = (reader.fieldnames, list(reader))
    assert csv_files
    return csv_files


def read_quarantine(spark, out, name):
    return spark.read.parquet(str(get_snapshot_path(spark, out / "quarantine" / name)))


def copy_tables(source_dir, tables, *names):
    for name in names:
        tables.add(name, *read_rows(source_dir, name))
    return tables


def test_cleaned_output_is_partitioned_by_category_sorted_and_overwritten_on_rerun(
    spark, small_dir, tables, out
):
    cleaning.clean_listings(spark, small_dir, out)
    for path, (header, records) in read_csv_files(
        get_snapshot_path(spark, out / "cleaned")
    ).items():
        keys = [[record[name] for name in OFFER_KEY] for record in records]
        assert header == ["listing_id", *RECORD_COLUMNS] and keys == sorted(keys)
        assert {f"of_category={record['category']}" for record in records} == {
            path.parent.name
        }
    quarantine = read_quarantine(spark, out, "listings").drop(
        "of_website", "of_category"
    )
    assert_matches_statement(quarantine, "listing_quarantine", small_dir)

    cleaning.clean_listings(spark, tables.add("raw_listings", {}).dir, out)
    assert [
        len(records)
        for _, records in read_csv_files(
            get_snapshot_path(spark, out / "cleaned")
        ).values()
    ] == [1]
    assert not list(
        get_snapshot_path(spark, out / "quarantine" / "listings").rglob("*.parquet")
    )


def test_crashed_rerun_preserves_previous_snapshot_and_unrelated_files(spark, out):
    out.mkdir()
    (out / "notes.txt").write_text("not ours")
    publish(spark.range(2), str(out))
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        publish(spark.range(5), str(out))
    assert values(spark.read.parquet(str(get_snapshot_path(spark, out))), "id") == [
        0,
        1,
    ]
    assert (out / "notes.txt").read_text() == "not ours"


def test_input_error_names_missing_table_or_columns(spark, tables):
    with pytest.raises(InputError, match="raw_listings.parquet was not found"):
        cleaning.clean_listings(spark, tables.dir)
    with pytest.raises(InputError, match="CSV files"):
        cleaning.clean_listing_files(spark, tables.dir)
    empty_table(spark, RECORD_SCHEMA).drop("ram").write.parquet(
        f"{tables.dir}/raw_listings.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns: listing_id, ram"):
        cleaning.clean_listings(spark, tables.dir)


def test_cleans_csv_folder_and_quarantines_all_rejected_records(spark, tmp_path, out):
    # Synthetic input files with deliberately malformed records.
    valid_line = (
        'Élan,"Zed 1, Grey",Kern,8 GB,64 GB,$5,site_a,laptops,2025-01-06,discount'
    )
    input_files = {
        "one/site_a_laptops.csv": f"\N{BYTE ORDER MARK}{HEADER}\r\n{valid_line}\r\n{valid_line}\r\na,b\r\n{valid_line[4:]}\r\n{valid_line[:9]}",
        "two/site_a_laptops.csv": f"{valid_line}\n{valid_line.replace('2025-01-06', '')}\n",
        "two/notes.txt": valid_line,
    }
    for name, text in input_files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(text.encode())
    offers = cleaning.clean_listing_files(spark, str(tmp_path / "drop"), out)
    assert values(offers, "brand", "model", "price") == [("élan", "zed 1", 5)] * 2
    rejected = values(
        read_quarantine(spark, out, "listings"), "file_path", "line_no", "reason"
    )
    assert [(Path(path).parent.name, *rest) for path, *rest in rejected] == [
        ("one", 4, "field_count"),
        ("one", 5, "no_brand"),
        ("one", 6, "open_quote"),
        ("two", 2, "no_date"),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 300])
def test_split_csv_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    # Synthetic files with random delimiters and quotes, so that multiline quoted fields cross split boundaries.
    rng = Random(1)
    tokens = ["a", "é", ",", ',"', '"', '""', "\n", "\r\n", "\r", ",x" * 9]
    texts = [
        "".join(rng.choices(tokens, k=size))
        for size in (0, 1, 2, 3, 5, 8, 30, 30, 30, 3000, 3000)
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"drop +%{index}.csv").write_bytes(
            ("\N{BYTE ORDER MARK}" * (index % 2) + text).encode()
        )
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", chunk_bytes)
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert (
            read_csv_lines(spark, spark.read, str(tmp_path))
            .select("range_start")
            .distinct()
            .count()
            > 5
        )
        split_records = (
            load_records(spark, str(tmp_path)).filter("line != ''").drop("file_id")
        )
    whole_files = [
        (0, f"file:{tmp_path}/drop +%{index}.csv", text)
        for index, text in enumerate(texts)
    ]
    expected = records_of_texts(
        spark.createDataFrame(whole_files, ["file_id", "file_path", "csv_text"])
    )
    assert_rows_equal(split_records, rows(expected.filter("line != ''")))


def test_file_audit_flags_empty_and_truncated_files(spark, tmp_path):
    for name, text in {"a b": "", "b": f"{HEADER}\n", "c": HEADER}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    audit = values(
        files.listing_file_audit(spark, str(tmp_path)),
        "file_path",
        "n_headers",
        "is_cut",
        "is_sound",
    )
    assert [(Path(path).stem, *rest) for path, *rest in audit] == [
        ("a b", 0, False, False),
        ("b", 1, False, True),
        ("c", 1, True, False),
    ]


def test_long_categories_with_common_prefix_get_separate_partitions(spark, tables, out):
    tables.add(
        "raw_listings", *[{"category": "स्मार्टफ़ोन" * 9 + suffix} for suffix in "कख"]
    )
    cleaning.clean_listings(spark, tables.dir, out)
    assert (
        len(
            {
                path.parent
                for path in read_csv_files(get_snapshot_path(spark, out / "cleaned"))
            }
        )
        == 2
    )


def test_restarted_append_writes_each_listing_exactly_once(spark, tables, out):
    tables.add("raw_listings", {}, {}, {}, {"brand": "Other"})
    with stopping_after_commit(), pytest.raises(SimulatedCrash):
        files.append_raw_listings(spark, tables.dir, out)
    assert values(files.append_raw_listings(spark, tables.dir, out), "brand") == [
        "Acmo"
    ] * 3 + ["Other"]


def test_staged_report_counts_offers_with_invalid_dates(spark, tables, out):
    tables.add("raw_listings", {}, {"scraping_date": "2025-02-30", "price": "$50"})
    end_to_end_rows = rows(end_to_end.raw_to_price_report(spark, tables.dir, out))
    assert_rows_equal(report.price_report(spark, str(out)), end_to_end_rows)
    assert end_to_end_rows[0]["n"] == 2 and values(
        report.price_trend(spark, str(out)), "n"
    ) == [1]


def test_replay_merges_repaired_listings_and_keeps_rejects_quarantined(
    spark, tables, out
):
    incomplete_listings = [
        {"brand": None, "price": "$1"},
        {"processor": "N/A"},
        {"brand": None, "ram": "4 GB"},
    ]
    tables.add(
        "raw_listings", {}, *incomplete_listings, {"brand": "Other", "processor": None}
    )
    outcomes = values(
        cleaning.quarantine_replay(spark, tables.dir, out), "listing_id", "outcome"
    )
    assert outcomes == [(2, "replaced"), (3, "beaten"), (4, "added"), (5, "rejected")]
    assert values(load_offers(spark, str(out)), "offer_id", "brand") == [
        (2, "acmo"),
        (4, "acmo"),
    ]
    assert values(read_quarantine(spark, out, "listings"), "listing_id", "reason") == [
        (5, "no_processor")
    ]


def test_scraped_files_preserve_row_order_and_pass_audit(
    spark, awkward_dir, tables, out
):
    scraped = by_hand.scrape_all_sites(awkward_dir)
    scraped.sort(
        key=lambda listing: (
            listing["fetched_at"],
            listing["page_id"],
            listing["card_no"],
        )
    )
    tables.add(
        "raw_listings",
        *[{name: listing[name] for name in RECORD_COLUMNS} for listing in scraped],
    )
    cleaned = end_to_end.scrape_to_cleaned_files(spark, awkward_dir, out)
    assert_rows_equal(
        cleaned,
        run_sql(statements.render_statement("clean_listings"), tables.dir).to_pylist(),
    )

    written = [
        record
        for _, (_, records) in sorted(read_csv_files(out / "data").items())
        for record in records
    ]
    expected = [
        {name: listing[name] or "" for name in RECORD_COLUMNS} for listing in scraped
    ]
    assert by_hand.group_by(written, "website", "category") == by_hand.group_by(
        expected, "website", "category"
    )
    audit = rows(files.listing_file_audit(spark, str(out / "data")))
    assert all(file["is_sound"] for file in audit) and sum(
        file["n_good"] for file in audit
    ) == len(scraped)


def test_unparseable_page_fails_only_its_website(spark, tables, out):
    # Synthetic page with a character reference that exceeds Python's digit limit for int conversion.
    card = (
        "<div class='results'><div class='card'><b class='card-title'>&#"
        + "9" * 5000
        + ";</b></div></div>"
    )
    tables.add("crawl_targets", {}, {}).add(
        "search_pages", {}, {"website": "site_b", "target_id": 2, "html": card}
    )
    with pytest.raises(scraping.ScrapeError, match="Page 2 can't be read") as exc_info:
        scraping.scrape_all_sites(spark, tables.complete().dir, out)
    assert list(exc_info.value.failures) == ["site_b"]


def test_large_field_is_read_without_truncation(spark, tables, out):
    model = 'a "quoted", line\n' * 20_000
    tables.add(
        "listing_files",
        {
            "csv_text": 'Acmo,"'
            + model.replace('"', '""')
            + '"'
            + ",x" * 8
            + "\nshort\n"
        },
    )
    assert values(files.read_listing_files(spark, tables.dir, out), "model") == [model]
    assert values(read_quarantine(spark, out, "records"), "file_id", "line") == [
        (1, "short")
    ]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('",\r\n\\ \t#\0a₹😀\N{BYTE ORDER MARK}', max_size=6),
        min_size=150,
    )
)
def test_raw_table_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    raw_table = files.get_raw_table(spark, str(tmp_path_factory.mktemp("store")))
    records = [
        dict.fromkeys(RECORD_COLUMNS, text) | {"website": "a/b", "category": "é"}
        for text in [*texts, "N/A", "null"]
    ]
    records.append(dict(zip(RECORD_COLUMNS, RECORD_COLUMNS)))
    files.append_records(
        raw_table, spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1)
    )
    assert_rows_equal(
        raw_table.read(),
        [{name: value or None for name, value in record.items()} for record in records],
    )


def test_appends_leave_existing_files_unchanged(spark, awkward_dir, out):
    stored = files.append_raw_listings(spark, awkward_dir, out, deliveries=3)
    listings = [
        {name: listing[name] or None for name in RECORD_COLUMNS}
        for listing in read_rows(awkward_dir, "raw_listings")
    ]
    assert_rows_equal(stored, listings)
    files_before = read_csv_files(out / "raw")
    for header, records in files_before.values():
        assert (
            header == list(RECORD_COLUMNS)
            and len(by_hand.group_by(records, "website", "category")) == 1
        )

    raw_table = files.get_raw_table(spark, str(out))
    files.append_records(raw_table, empty_table(spark, RECORD_SCHEMA))
    assert read_csv_files(out / "raw") == files_before
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        files.append_records(raw_table, stored)
    assert_rows_equal(raw_table.read(), listings)


def test_report_writes_all_tables_with_sorted_rows(spark, small_dir, out):
    report.price_report(spark, small_dir, out)
    row_counts = {"summary": 9, "means": 9, "histogram": 9 * 30, "density": 9 * 200}
    for name, sort_key in (
        dict.fromkeys(row_counts, "website") | {"trend": "scraping_date"}
    ).items():
        csv_files = read_csv_files(get_snapshot_path(spark, out / "report" / name))
        written = [
            [record[sort_key] for record in records]
            for _, records in csv_files.values()
        ]
        assert len(written) == 3 and all(column == sorted(column) for column in written)
        assert sum(map(len, written)) == row_counts.get(name) or name == "trend"
    assert set(
        values(
            report.price_report(spark, small_dir, out, category="tablets"), "category"
        )
    ) == {"tablets"}
    for table_dir in (out / "report").iterdir():
        assert {
            path.parent.name
            for path in read_csv_files(get_snapshot_path(spark, table_dir))
        } == {"of_category=tablets"}


def test_website_failure_is_isolated_and_restart_adds_no_duplicates(
    spark, awkward_dir, tables, out
):
    copy_tables(
        awkward_dir,
        tables,
        "crawl_targets",
        "search_pages",
        "product_pages",
        "fetch_log",
        "visited_urls",
    )
    expected = by_hand.scrape_all_sites(awkward_dir)
    with pytest.raises(scraping.ScrapeError, match="attribute_labels") as exc_info:
        scraping.scrape_all_sites(spark, tables.dir, out)
    assert list(exc_info.value.failures) == ["site_a"]
    pages = load_table(spark, tables.dir, "product_pages").filter("website != 'site_a'")
    known_urls = visited_cache.load_visited(spark, tables.dir).union(
        pages.select("target_id", "url")
    )
    assert visited_cache.read_cache(spark, str(out)).subtract(known_urls).isEmpty()
    stored = read_stored_listings(spark, str(out))
    assert_rows_equal(
        stored, [listing for listing in expected if listing["website"] != "site_a"]
    )

    copy_tables(awkward_dir, tables, "attribute_labels")
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        scraping.scrape_labelled_site(spark, tables.dir, out)
    assert_rows_equal(scraping.scrape_all_sites(spark, tables.dir, out), expected)

    errors = crawl.scrape_error_log(spark, tables.dir).filter("website != 'site_d'")
    assert_rows_equal(crawl.append_new_errors(errors.limit(0), str(out)), rows(errors))
    assert_matches_statement(
        visited_cache.read_cache(spark, str(out)), "visited_cache_update", tables.dir
    )
    written = [
        record
        for _, records in read_csv_files(out / "data").values()
        for record in records
    ]
    assert sorted(tuple(record.values()) for record in written) == sorted(
        tuple(listing[name] or "" for name in RECORD_COLUMNS) for listing in expected
    )
    malformed_cards = values(
        spark.read.parquet(str(out / "quarantine" / "cards" / "site_b")),
        "reason",
        "page_id",
        "card_no",
    )
    assert len(set(malformed_cards)) == len(malformed_cards)
    assert {reason for reason, *_ in malformed_cards} == {
        "no_title",
        "no_bullets",
        "too_few_bullets",
    }


def test_first_run_option_excludes_earlier_runs(spark, awkward_dir):
    expected = [
        listing
        for listing in by_hand.scrape_spec_site(awkward_dir)
        if listing["run_id"] >= 5000
    ]
    assert expected
    assert_rows_equal(
        scraping.scrape_spec_site(spark, awkward_dir, first_run=5000), expected
    )


def test_pipeline_resumes_from_stored_output_and_treats_missing_cache_as_empty(
    spark, small_dir, tables, out
):
    with pytest.raises(InputError, match="scraped listings"):
        end_to_end.pages_to_price_trend(spark, small_dir, out, start_at="clean")
    copy_tables(
        small_dir,
        tables,
        "crawl_targets",
        "search_pages",
        "product_pages",
        "attribute_labels",
    )
    trend = rows(end_to_end.pages_to_price_trend(spark, tables.dir, out))
    assert trend
    for stage in ("clean", "trend"):
        assert_rows_equal(
            end_to_end.pages_to_price_trend(spark, "nowhere", out, start_at=stage),
            trend,
        )


def test_crawl_runs_resume_across_restarts(spark, awkward_dir, tables, out):
    copy_tables(awkward_dir, tables, "visited_urls")
    for run_ids in (range(150), range(150, 30_000)):
        for name in ("product_pages", "fetch_log"):
            tables.add(
                name,
                *[
                    row
                    for row in read_rows(awkward_dir, name)
                    if row["run_id"] in run_ids
                ],
            )
        if run_ids.start:
            with stopping_before_commit(), pytest.raises(SimulatedCrash):
                crawl.scrape_resume_runs(spark, tables.dir, out)
        assert_matches_statement(
            crawl.scrape_resume_runs(spark, tables.dir, out),
            "scrape_resume_runs",
            tables.dir,
        )


def test_successful_run_clears_cache_of_unlogged_target_but_unlogged_run_does_not(
    spark, tables
):
    tables.add(
        "product_pages",
        *[
            {"run_id": run_id, "status": 503 if run_id == 3 else 200}
            for run_id in (1, 2, 3, 4)
        ],
    )
    tables.add("fetch_log", {"run_id": 3, "target_id": 2})
    visits = crawl.scrape_resume_runs(spark, tables.dir)
    assert values(visits, "run_id", "outcome") == [
        (1, "read"),
        (2, "skipped"),
        (4, "read"),
    ]


def test_results_match_full_recompute_after_late_pages_and_failures(spark, tables, out):
    tables.add("visited_urls").add("product_pages", {"run_id": 2}, {"run_id": 3}).add(
        "fetch_log", {"run_id": 2}
    )
    crawl.scrape_resume_runs(spark, tables.dir, out)
    tables.add("product_pages", {"run_id": 2, "url": "late"}, {"run_id": 1})
    assert_matches_statement(
        crawl.scrape_resume_runs(spark, tables.dir, out),
        "scrape_resume_runs",
        tables.dir,
    )
    tables.add("fetch_log", {"run_id": 2, "target_id": 2, "status": 503})
    assert values(
        crawl.scrape_resume_runs(spark, tables.dir, out).filter("run_id = 3"), "outcome"
    ) == ["skipped"]


def test_cache_stores_plain_text_urls_per_target_and_drops_cleared_targets(spark, out):
    assert visited_cache.read_cache(spark, str(out)).isEmpty()
    cache = spark.createDataFrame(
        [(1, "b\\"), (1, "a"), (2, "c\nd"), (2, "")], "target_id bigint, url string"
    )
    for retained_urls, extra_texts in (
        (cache, {"target_id=2": "\n"}),
        (cache.filter("target_id = 1"), {}),
    ):
        visited_cache.write_cache(retained_urls, str(out))
        partitions = get_snapshot_path(spark, out / "cache").glob("lines/target_id=*")
        texts = {
            partition.name: "".join(
                map(Path.read_text, sorted(partition.glob("*.txt")))
            )
            for partition in partitions
        }
        assert texts == extra_texts | {"target_id=1": "a\nb\\\n"}
        assert_rows_equal(
            visited_cache.read_cache(spark, str(out)), rows(retained_urls)
        )
    visited_cache.write_cache(cache, str(out), visited_cache.TABLE)
    assert_rows_equal(visited_cache.read_cache(spark, str(out)), rows(cache))


def test_jobs_share_cache_seeded_from_text_files(spark, tables, tmp_path):
    assert crawl.load_visited_files(spark, str(tmp_path / "absent")).isEmpty()
    (tmp_path / "left").mkdir()
    for name, content in {
        "1.txt": b'old\r\nold\r\r "A",',
        "visited_77.txt": b"kept\n",
        "3.txt": b"",
    }.items():
        (tmp_path / "left" / name).write_bytes(content)
    loaded = crawl.load_visited_files(spark, str(tmp_path / "left"), tables.dir)
    assert values(loaded, *loaded.columns) == [
        (1, "", 1),
        (1, ' "A",', 1),
        (1, "old", 2),
        (77, "kept", 1),
    ]

    def get_cached_urls():
        return values(visited_cache.load_visited(spark, tables.dir), "url")

    tables.add("crawl_targets", {}).add("search_pages", {}).add("attribute_labels").add(
        "product_pages", {"url": "new"}
    )
    scraping.scrape_labelled_site(
        spark, tables.add("fetch_log", {"status": 503}).dir, tables.dir
    )
    assert get_cached_urls() == ["", ' "A",', "kept", "new", "old"]
    crawl.visited_cache_update(
        spark, tables.add("fetch_log", {"run_id": 2}).dir, tables.dir
    )
    assert get_cached_urls() == ["kept"]


def test_archive_merge_is_atomic_and_idempotent(spark, tables, out):
    tables.add(
        "price_history",
        {"price": 120},
        {"price": 110},
        {"scraping_date": day(1), "price": 100},
    )
    tables.add(
        "raw_listings",
        *[
            {"scraping_date": text}
            for text in (*map(str, map(day, range(3))), "2025-02-30")
        ],
    )
    price_archive = archive.PriceArchive(spark, str(out))
    price_archive.start_from(load_table(spark, tables.dir, "price_history"))
    offers = scratch.materialize(
        cleaning_rules.clean(load_table(spark, tables.dir, "raw_listings"))
    )
    with stopping_before_commit(), pytest.raises(SimulatedCrash):
        price_archive.merge(offers)
    assert values(price_archive.read(), "scraping_date", "price") == [
        (day(0), 110),
        (day(1), 100),
    ]

    merged = archive.price_history_upsert(spark, tables.dir, out)
    expected = [
        (day(0), 100, "updated"),
        (day(1), 100, "unchanged"),
        (day(2), 100, "inserted"),
    ]
    assert values(merged, "scraping_date", "price", "merge_action") == expected
    assert (
        values(price_archive.merge(offers), "price", "merge_action")
        == [(100, "unchanged")] * 3
    )
    assert values(price_archive.bad_dates(), "scraping_date") == ["2025-02-30"]


def test_late_rows_split_and_correct_stored_periods(spark, tables, out):
    prices = [(0, 100), (4, 100), (9, 120), (2, 90), (9, 100)]
    tables.add(
        "price_history",
        *[{"scraping_date": day(offset), "price": price} for offset, price in prices],
    )
    offers = load_table(spark, tables.dir, "price_history")
    table = archive.PricePeriodTable(spark, str(out))
    columns = ("valid_from", "last_seen", "valid_to", "price", "n_days")
    table.merge(offers.filter("offer_id <= 3"))
    assert values(table.read(), *columns) == [
        (day(0), day(4), day(9), 100, 2),
        (day(9), day(9), None, 120, 1),
    ]
    table.merge(offers.filter("offer_id >= 3"))
    assert values(table.read(), *columns) == [
        (day(0), day(0), day(2), 100, 1),
        (day(2), day(2), day(4), 90, 1),
        (day(4), day(9), None, 100, 2),
    ]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, out):
    commit_log, expected = Ledger(spark, str(out)), {}
    table = KeyedTable(
        commit_log, "table", "id int, step int", key=["id"], changes_per_snapshot=2
    )
    for step in range(5):
        ids = spark.range(step, step + 3, numPartitions=1)
        changes = ids.selectExpr(
            "id", f"{step} AS step", f"(id + {step}) % 4 = 0 AS is_removed"
        )
        with commit_log.commit() as commit:
            table.upsert(commit, changes)
        expected |= {row["id"]: row for row in rows(changes)}
        assert_rows_equal(
            table.read(), [row for row in expected.values() if not row["is_removed"]]
        )
    assert len(commit_log.partitions("table/snapshots")) == 2


def test_short_lived_scratch_deletes_only_data_created_in_its_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch():
        inner_dir = Path(scratch.create_scratch_folder(spark).removeprefix("file:"))
        assert inner_dir.exists()
    assert not inner_dir.exists() and outer_df.count() == 3


def test_scratch_loop_retains_only_last_iteration(spark):
    loop, folders = scratch.ScratchLoop(), []
    for _ in range(3):
        with loop.next_pass():
            folders.append(
                Path(scratch.create_scratch_folder(spark).removeprefix("file:"))
            )
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_large_input_partition_is_appended_by_multiple_tasks(spark, out):
    columns = [
        (
            f"'one' AS {name}"
            if name in ("website", "category")
            else f"string(id) AS {name}"
        )
        for name in RECORD_COLUMNS
    ]
    records = spark.range(20_000, numPartitions=1).selectExpr(*columns)
    raw_table = files.get_raw_table(spark, str(out))
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with changed_settings(spark, small_partition_conf):
        files.append_records(raw_table, records)
    assert max(len(written) for _, written in read_csv_files(out).values()) < 20_000 / 2
    assert_rows_equal(raw_table.read(), rows(records))
