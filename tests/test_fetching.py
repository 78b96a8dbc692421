"""Test fetching against stubbed HTTP responses. No network connections are opened."""

import pytest

from pricelens.plans.fetching import fetch_targets
from pricelens.plans.scraping import scrape_labelled_site
from pricelens.sources import http
from pricelens.sources.tables import load_table
from pricelens.sources.visited_cache import load_visited
from tests.compare import values

SHOP_URL = "https://shop.example"


def test_request_is_retried_with_delays_until_success(monkeypatch):
    responses = iter([TimeoutError("slow"), (503, "busy"), (200, "here")])
    delays = []
    monkeypatch.setattr(http.time, "sleep", delays.append)

    def fake_get(url, timeout):
        assert timeout == 10
        if isinstance(response := next(responses), Exception):
            raise response
        return response

    attempts = [
        (attempt["status"], attempt["error"], attempt["html"])
        for attempt in http.HttpClient(get=fake_get).attempts(SHOP_URL)
    ]
    assert attempts == [
        (None, "TimeoutError: slow", None),
        (503, "status 503", None),
        (200, None, "here"),
    ]
    assert 4 <= delays[0] <= 8 and delays[1:] == [5, 5]


def test_non_http_urls_are_rejected():
    with pytest.raises(ValueError, match="not an HTTP address"):
        http.http_get("file:///made/up", 1)


def test_targets_are_paginated_until_stop_condition_and_pages_can_be_scraped(
    spark, tables, out
):
    def build_results_page(*urls):
        return "<div class=results>" + "".join(
            f"<a class=item-link href='{url}'>x</a>" for url in urls
        )

    pages = {
        f"{SHOP_URL}/a?x&page=1": build_results_page(
            f"{SHOP_URL}/1",
            f"{SHOP_URL}/1",
            f"{SHOP_URL}/seen",
            "https://elsewhere.example/1",
        ),
        f"{SHOP_URL}/a?x&page=2": build_results_page(f"{SHOP_URL}/1", f"{SHOP_URL}/2"),
        f"{SHOP_URL}/a?x&page=3": "<p>Nothing found</p>",
        f"{SHOP_URL}/b?x&page=1": build_results_page(f"{SHOP_URL}/gone"),
        f"{SHOP_URL}/c?x&page=1": build_results_page(),
        f"{SHOP_URL}/1": "<b class=price>$1</b>",
        f"{SHOP_URL}/2": "<b class=price>$2</b>",
    }
    page_limits = {"a": 9, "b": 9, "c": 1, "down": 9, "never": 0}
    tables.add(
        "crawl_targets",
        *[
            {"url": f"{SHOP_URL}/{name}?x&page=1", "max_pages": n}
            for name, n in page_limits.items()
        ],
    )
    tables.add("visited_urls", {"url": f"{SHOP_URL}/seen"}).add("attribute_labels")
    client = http.HttpClient(
        retry_pause=0,
        request_pause=(0, 0),
        get=lambda url, timeout: (200, pages[url]) if url in pages else (404, ""),
    )
    inputs = (
        load_table(spark, tables.dir, name)
        for name in ("crawl_targets", "visited_urls")
    )
    fetch_log = fetch_targets(*inputs, client, tables.dir)
    assert values(fetch_log, "url") == sorted(
        [*pages, *[f"{SHOP_URL}/gone", f"{SHOP_URL}/down?x&page=1"] * 5]
    )
    assert values(scrape_labelled_site(spark, tables.dir, out), "price") == ["$1", "$2"]
    assert values(load_visited(spark, str(out)), "url") == [
        f"{SHOP_URL}/1",
        f"{SHOP_URL}/2",
        f"{SHOP_URL}/seen",
    ]
