"""Validate approximate and ML results against brute force, error bounds, or held-out accuracy."""

import csv
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest

from pricelens.models.decision_list import predict_out_of_fold
from pricelens.operators import bootstrap, sketches
from pricelens.plans import catalogue, crawl, estimates, fields, report
from pricelens.schema import ATTRIBUTES, MODEL_KEY, PRODUCT_KEY, CATEGORY_SITE_KEY
from pricelens.sources import tables as input_tables
from tests import by_hand
from tests.by_hand import group_by
from tests.compare import assert_rows_equal, get_snapshot_path, rows, values
from tests.sessions import changed_settings, capture_shuffles
from tests.tables import InputTables, day, read_rows


def with_week_start(offers):
    dated = ((offer, offer["scraping_date"]) for offer in offers)
    return [
        offer | {"week_start": date - timedelta(date.weekday())}
        for offer, date in dated
    ]


def metrics(spark, path):
    files = get_snapshot_path(spark, path).glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_approx_quartiles_are_within_rank_error_bound(spark, on_all_tables):
    def check(data_dir):
        groups = group_by(read_rows(data_dir, "price_history"), *CATEGORY_SITE_KEY)
        result = rows(report.approx_price_quartiles(spark, data_dir))
        assert len(result) == len(groups)
        for row in result:
            prices = np.array(
                [
                    float(offer["price"])
                    for offer in groups[row["category"], row["website"]]
                ]
            )
            assert (row["n"], row["min_price"], row["max_price"]) == (
                len(prices),
                prices.min(),
                prices.max(),
            )
            for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
                assert (prices < row[name]).sum() <= (quantile + 0.001) * len(
                    prices
                ) + 1
                assert (prices <= row[name]).sum() >= (quantile - 0.001) * len(
                    prices
                ) - 1

    on_all_tables(check)


def test_approx_quartiles_stay_accurate_beyond_sketch_capacity(spark):
    n = 2_000_000
    offers = spark.range(0, n, 1, 8).selectExpr(
        "'c' AS category", "'w' AS website", f"id * 7919 % {n} AS price"
    )
    (quartiles,) = values(sketches.estimate_quartiles(offers), "p25", "p50", "p75")
    assert quartiles == pytest.approx((n / 4, n / 2, 3 * n / 4), abs=0.001 * n)


def test_approx_distinct_products_are_within_five_percent(spark, on_all_tables):
    def check(data_dir):
        offers = with_week_start(read_rows(data_dir, "price_history"))
        groups = group_by(
            offers + [offer | {"week_start": None} for offer in offers],
            *CATEGORY_SITE_KEY,
            "week_start",
        )
        result = rows(report.approx_distinct_products(spark, data_dir))
        assert len(result) == len(groups)
        for row in result:
            group = groups[row["category"], row["website"], row["week_start"]]
            assert row["n_offers"] == len(group)
            assert row["n_products"] == pytest.approx(
                len(group_by(group, *PRODUCT_KEY)), rel=0.05, abs=2
            )

    on_all_tables(check)


def test_approx_distinct_products_ignore_duplicates_and_row_order(spark, tmp_path):
    offers = [{"model": f"zed {i}"} for i in range(30_000)]
    unique = InputTables(tmp_path / "once").add("price_history", *offers)
    duplicated = (
        InputTables(tmp_path / "again")
        .add("price_history", *offers[::-1])
        .add("price_history", *offers[::3])
    )
    counts = [
        values(report.approx_distinct_products(spark, inputs.dir), "n_products")
        for inputs in (unique, duplicated)
    ]
    assert counts[0] == counts[1] == pytest.approx([30_000, 30_000], rel=0.03)


def assert_frequent_values_within_bounds(spark, data_dir):
    listings = read_rows(data_dir, "raw_listings")
    exact = Counter(
        (name, listing[name])
        for listing in listings
        for name in ATTRIBUTES
        if listing[name] is not None
    )
    result = rows(fields.approx_frequent_values(spark, data_dir))
    estimated = {
        (row["field_name"], row["field_value"]): row["n_rows"] for row in result
    }
    assert {
        value for value, n in exact.items() if n >= 0.002 * len(listings)
    } <= estimated.keys()
    for value, n in estimated.items():
        assert exact[value] >= 0.001 * len(listings) and abs(
            n - exact[value]
        ) <= math.ceil(0.0005 * len(listings))


def test_frequent_values_are_within_error_bounds(spark, on_all_tables):
    on_all_tables(
        lambda data_dir: assert_frequent_values_within_bounds(spark, data_dir)
    )


def test_frequent_values_stay_accurate_when_long_tail_exceeds_sketch_capacity(
    spark, tables
):
    for batch in range(3):
        models = [
            f"common {i % 800}" if i % 4 == 0 else f"rare {batch} {i}"
            for i in range(25_000)
        ]
        tables.add(
            "raw_listings",
            *[{"model": model, "ram": None} for model in models + ["leader"] * 55],
        )
    assert_frequent_values_within_bounds(spark, tables.dir)


def test_approx_crawl_frontier_is_subset_with_high_recall(spark, on_all_tables):
    def check(data_dir):
        expected = group_by(by_hand.crawl_frontier(data_dir), "target_id", "url").keys()
        actual = values(
            crawl.approx_crawl_frontier(spark, data_dir), "target_id", "url"
        )
        assert (
            len(actual)
            == len(expected & set(actual))
            >= len(expected) - math.ceil(0.01 * len(expected))
        )

    on_all_tables(check)


@pytest.mark.parametrize("prices_per_shard", [1000, 3])
def test_bootstrap_bands_match_reference_resampling(
    spark, tables, monkeypatch, prices_per_shard
):
    monkeypatch.setattr(bootstrap, "PRICES_PER_SHARD", prices_per_shard)
    rng = np.random.default_rng(4)
    low_cardinality_prices = [10] * 300 + [20] * 90 + [35] * 40 + [99] * 9
    daily_prices = [
        [7],
        [3] * 7,
        [1, 9],
        [1, 2, 3, 50],
        [*range(100, 160), 100_000],
        low_cardinality_prices,
    ]
    for day_offset, prices in enumerate(daily_prices):
        tables.add(
            "price_history",
            *[{"scraping_date": day(day_offset), "price": price} for price in prices],
        )
    columns = ("scraping_date", "n", "mean_price", "ci_low", "ci_high")
    bands = values(report.bootstrap_trend_bands(spark, tables.dir), *columns)
    for prices, (_, n, mean_price, ci_low, ci_high) in zip(
        daily_prices, bands, strict=True
    ):
        bounds = np.quantile(
            rng.choice(prices, (20_000, len(prices))).mean(axis=1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert (n, mean_price) == (len(prices), pytest.approx(mean(prices)))
        assert bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]
    assert values(report.bootstrap_trend_bands(spark, tables.dir), *columns) == bands


@pytest.fixture(scope="module")
def misspelt_dir(tmp_path_factory):
    """Write synthetic model names of varying lengths, each with a sequence of cumulative random typos."""
    rng, models = random.Random(5), []
    for length in [1, 2, 3, 3, 4, 5, 8, 12, 24, 27, 30, 41, 43, 60, 2000]:
        model = "".join(rng.choices("abcdé😀 1\n", k=length))
        for _ in range(25 if length < 100 else 3):
            pos = rng.randint(0, len(model))
            model = (
                model[:pos]
                + rng.choice(["", "a", "é", "2"])
                + model[pos + rng.randint(0, 1) :]
            )
            models += [model] * rng.randint(1, 3)
    models += ["aaa", "aaaa", "nan"]
    offers = [
        {"model": model, "brand": rng.choice(["acmo"] * 5 + ["qzv"])}
        for model in models
    ]
    return (
        InputTables(tmp_path_factory.mktemp("misspelt"))
        .add("price_history", *offers)
        .dir
    )


def count_models_by_brand(data_dir):
    named_offers = [
        offer
        for offer in read_rows(data_dir, "price_history")
        if offer["model"] not in ("", "nan")
    ]
    brands = group_by(named_offers, "category", "brand").items()
    return [
        (dict(zip(MODEL_KEY, brand)), Counter(offer["model"] for offer in offers))
        for brand, offers in brands
    ]


def test_similar_names_match_all_pairs_meeting_jaccard_threshold(
    spark, on_all_tables, misspelt_dir
):
    def check(data_dir):
        expected = []
        for brand, models in count_models_by_brand(data_dir):
            trigrams = {
                model: {model[i : i + 3] for i in range(len(model) - 2)}
                for model in models
                if len(model) >= 3
            }
            for first, second in combinations(sorted(trigrams), 2):
                similarity = Fraction(
                    len(trigrams[first] & trigrams[second]),
                    len(trigrams[first] | trigrams[second]),
                )
                if similarity >= Fraction(3, 5):
                    pair = {
                        "first_model": first,
                        "second_model": second,
                        "similarity": float(similarity),
                    }
                    expected.append(brand | pair)
        assert_rows_equal(catalogue.similar_model_names(spark, data_dir), expected)

    on_all_tables(check, misspelt_dir)


def is_one_edit_apart(first, second):
    short, long = sorted((first, second), key=len)
    if len(long) - len(short) > 1 or [c for c in short if c in "0123456789"] != [
        c for c in long if c in "0123456789"
    ]:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
    )
    return short[prefix_len + (len(short) == len(long)) :] == long[prefix_len + 1 :]


def test_name_clusters_are_connected_components_of_single_edits(
    spark, on_all_tables, misspelt_dir
):
    def check(data_dir):
        expected = []
        for brand, models in count_models_by_brand(data_dir):
            clusters = {model: {model} for model in models}
            for first, second in combinations(models, 2):
                if is_one_edit_apart(first, second):
                    merged = clusters[first] | clusters[second]
                    clusters |= dict.fromkeys(merged, merged)
            for model, cluster in clusters.items():
                summary = {
                    "canonical_model": max(sorted(cluster), key=models.get),
                    "n_spellings": len(cluster),
                }
                expected.append(
                    brand | summary | {"model": model, "n_offers": models[model]}
                )
        assert_rows_equal(catalogue.model_name_clusters(spark, data_dir), expected)

    on_all_tables(check, misspelt_dir)


def test_price_levels_match_ten_backfitting_iterations(spark, on_all_tables):
    site_week_key = (*CATEGORY_SITE_KEY, "week_start")

    def check(data_dir):
        offers = with_week_start(
            offer
            for offer in read_rows(data_dir, "price_history")
            if offer["price"] > 0
        )
        offers = [
            offer | {"y": math.log(offer["price"]), site_week_key: 0}
            for offer in offers
        ]
        groups = {
            key: group_by(offers, *key).values() for key in (PRODUCT_KEY, site_week_key)
        }
        for fitted_key, other_key in [
            (PRODUCT_KEY, site_week_key),
            (site_week_key, PRODUCT_KEY),
        ] * 10:
            for group in groups[fitted_key]:
                effect = sum(offer["y"] - offer[other_key] for offer in group) / len(
                    group
                )
                for offer in group:
                    offer[fitted_key] = effect
        expected = [
            group[0]
            | {"n": len(group), "price_level": math.exp(group[0][site_week_key])}
            for group in groups[site_week_key]
        ]
        assert_rows_equal(estimates.site_price_levels(spark, data_dir), expected)

    on_all_tables(check)


def test_price_tiers_match_k_means_with_exact_arithmetic(spark, on_all_tables, tables):
    def check(data_dir):
        expected = []
        for offers in group_by(
            read_rows(data_dir, "price_history"), "category"
        ).values():
            counts = Counter(Fraction(offer["price"]) for offer in offers)
            sorted_prices = sorted(counts.elements())
            centroids = [
                sorted_prices[math.ceil(Fraction(len(offers) * sixths, 6)) - 1]
                for sixths in (1, 3, 5)
            ]
            for _ in range(20):
                tier_by_price = {
                    price: min(range(3), key=lambda tier: abs(price - centroids[tier]))
                    for price in counts
                }
                for tier in set(tier_by_price.values()):
                    members = [
                        price for price in counts if tier_by_price[price] == tier
                    ]
                    centroids[tier] = sum(
                        price * counts[price] for price in members
                    ) / sum(map(counts.get, members))
            tiered = [
                offer | {"tier": tier_by_price[Fraction(offer["price"])] + 1}
                for offer in offers
            ]
            for (tier, _), group in group_by(tiered, "tier", "website").items():
                prices = [float(offer["price"]) for offer in group]
                stats = {
                    "n": len(group),
                    "min_price": min(prices),
                    "max_price": max(prices),
                }
                expected.append(
                    group[0] | stats | {"centre": float(centroids[tier - 1])}
                )
        assert_rows_equal(estimates.price_tiers(spark, data_dir), expected)

    equal_initial_centroids = [
        {"category": "flat", "price": price} for price in [10] * 20 + [1, 30, 90]
    ]
    distance_ties = [{"category": "tied", "price": price} for price in (1, 2, 3, 4, 5)]
    slow_convergence = [
        {"category": "slow", "price": round(1.02**step, 2)} for step in range(900)
    ]
    on_all_tables(
        check,
        tables.add(
            "price_history", *equal_initial_centroids, *distance_ties, *slow_convergence
        ).dir,
    )


def test_fair_price_model_outperforms_category_median_on_holdout(
    spark, sample_dir, out
):
    offers = [
        offer for offer in read_rows(sample_dir, "price_history") if offer["price"] > 0
    ]
    as_of = max(offer["scraping_date"] for offer in offers) - timedelta(14)
    training = group_by(
        [offer for offer in offers if offer["scraping_date"] <= as_of], "category"
    )
    medians = {
        category: float(median(offer["price"] for offer in group))
        for (category,), group in training.items()
    }
    scored = rows(estimates.fair_price_model(spark, sample_dir, out))
    holdout_ids = [
        offer["offer_id"] for offer in offers if offer["scraping_date"] > as_of
    ]
    assert sorted(row["offer_id"] for row in scored) == sorted(holdout_ids)
    error = median(
        abs(math.log(row["predicted_price"] / row["price"])) for row in scored
    )
    baseline_error = median(
        abs(math.log(medians[row["category"]] / row["price"])) for row in scored
    )
    assert error <= 0.6 * baseline_error
    (reported,) = metrics(spark, out / "fair_price_errors")
    assert float(reported["model_error"]) == pytest.approx(error, rel=0.02)
    assert float(reported["baseline_error"]) == pytest.approx(baseline_error, rel=0.02)


def test_fair_price_model_requires_training_data_but_handles_unseen_categories(
    spark, tables
):
    tables.add(
        "price_history",
        {"scraping_date": day(20), "category": "new", "brand": "new", "price": 5},
    )
    assert values(estimates.fair_price_model(spark, tables.dir), "predicted_price") == [
        None
    ]
    tables.add("price_history", {"price": 100}, {"price": 0})
    assert values(estimates.fair_price_model(spark, tables.dir), "predicted_price") == [
        pytest.approx(100)
    ]


def test_forecast_error_is_comparable_to_previous_week_baseline(spark, sample_dir, out):
    result = rows(estimates.price_trend_forecast(spark, sample_dir, out))
    first_day = min(row["scraping_date"] for row in result)
    baselines = {}
    for category_site, offers in group_by(
        read_rows(sample_dir, "price_history"), *CATEGORY_SITE_KEY
    ).items():
        recent_dates = sorted(
            {
                offer["scraping_date"]
                for offer in offers
                if offer["scraping_date"] < first_day
            }
        )[-7:]
        baselines[category_site] = float(
            mean(
                offer["price"]
                for offer in offers
                if offer["scraping_date"] in recent_dates
            )
        )
    observed = [row for row in result if row["actual_price"] is not None]
    error = mean(abs(row["forecast_price"] - row["actual_price"]) for row in observed)
    baseline_error = mean(
        abs(baselines[row["category"], row["website"]] - row["actual_price"])
        for row in observed
    )
    assert len(result) == 7 * len(baselines) and error <= 1.5 * baseline_error
    (reported,) = metrics(spark, out / "forecast_errors")
    assert [
        float(reported["forecast_error"]),
        float(reported["baseline_error"]),
    ] == pytest.approx([error, baseline_error])


def test_forecast_excludes_holdout_week_from_training(spark, tables):
    last_week = [
        {"scraping_date": day(7), "price": 900},
        {"scraping_date": day(1), "website": "new"},
    ]
    tables.add("price_history", {"price": 50}, *last_week)
    expected = [
        (day(horizon), 900 if horizon == 7 else None, 50) for horizon in range(1, 8)
    ]
    forecast = estimates.price_trend_forecast(spark, tables.dir)
    assert (
        values(forecast, "scraping_date", "actual_price", "forecast_price") == expected
    )


def test_ram_size_model_outperforms_mode_baseline(spark, sample_dir, out):
    listings = {
        listing["listing_id"]: listing
        for listing in read_rows(sample_dir, "raw_listings")
    }
    result = [
        listings[row["listing_id"]] | row
        for row in rows(catalogue.ram_size_model(spark, sample_dir, out))
    ]
    labelled = [row for row in result if row["ram_gb"] is not None]
    assert len(result) == len(listings)
    assert {row["predicted_gb"] for row in result} <= {
        row["ram_gb"] for row in labelled
    }
    model_accuracy = mean(row["predicted_gb"] == row["ram_gb"] for row in labelled)
    n_mode_correct = sum(
        max(map(len, group_by(group, "ram_gb").values()))
        for group in group_by(labelled, *CATEGORY_SITE_KEY).values()
    )
    assert model_accuracy >= n_mode_correct / len(labelled) + 0.2
    reported = {
        row["method"]: float(row["accuracy"])
        for row in metrics(spark, out / "ram_accuracy")
    }
    assert reported == pytest.approx(
        {"model": model_accuracy, "mode": n_mode_correct / len(labelled)}, abs=0.005
    )


def test_predicted_categories_mostly_match_stored_labels(spark, sample_dir, out):
    result = rows(catalogue.category_classifier(spark, sample_dir, out))
    assert all(
        row["is_suspect"] == (row["predicted_category"] != row["category"])
        for row in result
    )
    categories = group_by(result, "category").items()
    agreement = {
        name: mean(not row["is_suspect"] for row in group)
        for (name,), group in categories
    }
    assert (
        len(result) == len(read_rows(sample_dir, "raw_listings"))
        and min(agreement.values()) >= 0.88
    )
    reported = {
        row["category"]: float(row["agreement"])
        for row in metrics(spark, out / "category_agreement")
    }
    assert reported == pytest.approx(agreement)


def test_category_label_does_not_leak_from_listing_or_its_duplicates(spark, tables):
    correctly_labelled = [
        {"price": f"${2**step}", "storage": f"{step} GB"} for step in range(1, 30)
    ]
    mislabelled = [{"category": "tablets", "model": "Unique 1"}] * 3
    blank = dict.fromkeys((*ATTRIBUTES, "price"))
    tables.add("raw_listings", *correctly_labelled, *mislabelled, blank)
    result = catalogue.category_classifier(spark, tables.dir)
    assert set(values(result, "category", "predicted_category")) == {
        ("laptops", "laptops"),
        ("tablets", "laptops"),
    }


def test_every_listing_gets_a_prediction_with_evenly_spaced_ids(spark, tables):
    featureless = dict.fromkeys(
        ("brand", "model", "processor", "ram", "storage", "price")
    ) | {"listing_id": 30}
    tables.add("raw_listings", {"listing_id": 10}, {"listing_id": 20}, featureless)
    assert (
        values(catalogue.category_classifier(spark, tables.dir), "predicted_category")
        == ["laptops"] * 3
    )


def test_very_long_name_is_clustered_with_its_misspelling(spark, tables):
    name = "abcdefghij" * 10_000
    tables.add(
        "price_history",
        *[{"model": model} for model in (name, name, name[:-1], name[:-3])],
    )
    assert values(catalogue.model_name_clusters(spark, tables.dir), "n_spellings") == [
        1,
        2,
        2,
    ]


def test_single_label_is_only_used_to_predict_other_listings(spark, tables):
    tables.add("raw_listings", {"ram": "1.5 GB"}, {"ram": "1 TB", "model": None})
    assert values(
        catalogue.ram_size_model(spark, tables.dir), "ram_gb", "predicted_gb"
    ) == [(None, 1), (1, None)]


def test_product_matching_resolves_synthetic_listing_variants(spark, tables):
    rng = random.Random(6)
    ground_truth = []
    listings = []
    products = [
        (brand, f"{family} {number}", f"Kern X{rng.randint(100, 999)}", ram, storage)
        for brand, family in [
            ("Acmo", "Zedora"),
            ("Brisq & Olm", "Pavolin"),
            ("Élan", "Tivex"),
        ]
        for number in ("A12", "M12", "A13", "A13 Pro")
        for ram, storage in [(8, 256), (16, 1024)]
    ]
    for product in products * 40:
        brand, model, chip, ram, storage = product
        variants = {
            "brand": [brand] * 8 + [f"{brand.upper()} ", None, "Unbranded"],
            "model": [model] * 6
            + [
                model.replace(" ", "-"),
                f"{brand} {model.upper()}, Blue",
                model[:2] + model[1:],
            ],
            "processor": [chip] * 3
            + [f"2.4 GHz {chip}", f"{chip} Processor (8 Cores)", "Octa Core", None],
            "ram": [f"{ram} GB"] * 4 + [f"{ram} Go", f"{ram} GB DDR5", "N/A"],
            "storage": [f"{storage}GB", "1 TB" if storage == 1024 else f"{storage} gb"],
            "website": ["site_a", "site_b", "site_c"],
        }
        ground_truth.append(product)
        listings.append(
            {name: rng.choice(options) for name, options in variants.items()}
        )
    tables.add("raw_listings", *listings, {"model": "N/A"})
    matched = catalogue.cross_site_product_matching(spark, tables.dir)
    *matches, unidentified = values(matched, "listing_id", "product_id", "match_kind")
    clusters = defaultdict(Counter)
    for product, (_, product_id, _) in zip(ground_truth, matches, strict=True):
        clusters[product_id][product] += 1
    assert all(len(members) == 1 for members in clusters.values())
    assert sum(
        max(members[product] for members in clusters.values()) for product in products
    ) >= 0.95 * len(ground_truth)
    assert unidentified[1:] == (None, "unidentified")


def test_product_matching_precision_and_recall_against_manual_reviews(
    spark, sample_dir
):
    product_ids = dict(
        values(
            catalogue.cross_site_product_matching(spark, sample_dir),
            "listing_id",
            "product_id",
        )
    )
    confusion_matrix = Counter()
    for pair in read_rows(sample_dir, "match_reviews"):
        first = product_ids.get(pair["first_listing_id"])
        second = product_ids.get(pair["second_listing_id"])
        confusion_matrix[pair["is_same"], first is not None and first == second] += 1
    assert confusion_matrix[True, True] > 0.95 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
    assert confusion_matrix[True, True] > 0.6 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )


def test_model_jobs_return_no_rows_for_empty_input(spark, empty_dir):
    jobs = (
        catalogue.ram_size_model,
        catalogue.category_classifier,
        catalogue.cross_site_product_matching,
    )
    for job in (
        *jobs,
        estimates.fair_price_model,
        estimates.price_trend_forecast,
        report.bootstrap_trend_bands,
    ):
        assert job(spark, empty_dir).isEmpty()


def test_feature_sets_with_same_leading_column_share_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(input_tables, "BROADCAST_LIMIT_BYTES", -1)
    features = spark.range(20_000).selectExpr(
        "id", "id % 11 AS model", "id % 5 AS chip", "id % 7 AS storage_gb"
    )
    feature_sets = [
        ("model", "chip", "storage_gb"),
        ("model", "storage_gb"),
        ("model", "chip"),
        ("model",),
    ]
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffles(spark) as shuffles:
        predictions = rows(
            predict_out_of_fold(
                features.selectExpr("*", "2 * model AS label"), "id", feature_sets
            )
        )
    assert len(predictions) == 20_000 and all(
        row["prediction"] == row["label"] for row in predictions
    )
    assert 20_000 <= sum(n_rows for _, n_rows in shuffles) < 2 * 20_000
