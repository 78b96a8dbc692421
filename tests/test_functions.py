"""Test scalar parsing and normalisation functions. All products and malformed inputs are synthetic."""

import re
import sys
import time
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions import cards, dates, exact, prices, specs, text
from pricelens.functions.markup import WHITE_SPACE, Page
from tests import by_hand

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, function, inputs, *types):
    """Evaluate a column function on each input, given as a single argument or a tuple of arguments."""
    arguments = list(
        zip(*[item if isinstance(item, tuple) else (item,) for item in inputs])
    )
    types = types or [pa.string()] * len(arguments)
    table = pa.table(
        {
            f"c{i}": pa.array(column, dtype)
            for i, (column, dtype) in enumerate(zip(arguments, types))
        }
    )
    df = spark.createDataFrame(table).coalesce(1)
    result = function(*map(F.col, df.columns))
    if isinstance(result, dict):
        result = F.struct(*result.values())
    return [row[0] for row in df.select(result).collect()]


def assert_cases(spark, function, cases, *types):
    assert dict(zip(cases, evaluate(spark, function, cases, *types))) == cases


def test_usd_price_uses_first_currency_token(spark):
    cases = {
        "US $199.99": "199.99",
        "EUR 100.00": "104",
        "GBP 50.00": "62",
        "AU $100.00": "63",
        "AUD 100 with Coupon": "63",
        "CHF 100": "74",
        "$12.50 CAD": "9.25",
        "₹1,29,990": "1299.90",
        "EUR 1.299,00": "1.35",
        "Rs. 12,999": "0.13",
        "$2.675": "2.68",
        "$0.00" + "4" + "9" * 40: "0",
        "EUR 0.004" + "807692" + "307692" * 9: "0",
        "EUR 0.004" + "807692" + "307692" * 9 + "4": "0.01",
        "GBP 999,999,999,999.995": "1239999999999.99",
        "$" + "0" * 50 + "7.": "7",
    }
    assert_cases(
        spark, prices.usd_price, {price: Decimal(usd) for price, usd in cases.items()}
    )


def test_unparseable_prices_are_null(spark):
    unparseable = ["Rs.1,299.00", "US $10.00 to US $20.00", "1" + "0" * 12]
    unparseable += ["See price", ".", " ", "", None, "1.#IND", "٣"]
    assert_cases(spark, prices.usd_price, dict.fromkeys(unparseable))
    assert_cases(spark, prices.has_amount, dict.fromkeys(unparseable, False))


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from([*"00159.,, C₹\n", "EUR", "999999"])).map("".join),
        min_size=150,
    )
)
def test_usd_price_matches_reference_on_generated_text(spark, texts):
    assert evaluate(spark, prices.usd_price, texts) == [
        by_hand.convert_to_usd(price) for price in texts
    ]


def test_likely_price_parsing_errors_are_classified(spark):
    cases = {
        "Rs. 12,999": "abbreviation_point",
        "EUR 1.299,00": "decimal_comma",
        "$10 to $20": "several_numbers",
        "$10 - $20": "several_numbers",
        "10–20 USD": "several_numbers",
        "EUR 1.299": "thousands_point",
        "HK $900.00": "not_us_dollars",
        "NZ $100": "not_us_dollars",
        "$100 SGD": "not_us_dollars",
        "CHF 100": "not_canadian_dollars",
        "£5.00": "not_us_dollars",
    }
    assert_cases(
        spark,
        prices.misreading,
        cases | dict.fromkeys(["₹1,29,990", "C $5.00", "US $5.00/ea", "Rs.1.00", None]),
    )


def test_standard_model_strips_details_slogan_and_brand(spark):
    cases = {
        ("Acmo", "Acmo Zed 15, 128GB"): "Zed 15",
        ("QZV", "QZV Pavo (2024) with Touch screen"): "Pavo",
        ("QZV", "qzvBook 3, Grey"): "Book 3",
        ("acmo\xa0", "\xa0ACMO"): "",
        ("Acmo", "Acmo Acmo 1"): "Acmo 1",
        ("Élan", "ÉLAN😀 2"): "😀 2",
        (" ", " Zed, x"): "Zed",
        (None, "X, Y"): "X, Y",
        ("Acmo", None): None,
    }
    assert_cases(spark, specs.standard_model, cases)


def test_standard_processor_strips_clock_speeds_notes_and_filler_words(spark):
    cases = {
        "Kern Core i5 (12th Gen) Processor": "Kern Core i5",
        "2.4 GHz Octa Core": "Octa Core",
        "3.2GHz Quad": "GHz Quad",
        "Acmos M2, 8-core CPU": "8-core",
        "Dashwing 8, Gen 3, a much longer third piece": "Dashwing 8",
        "ab,cd": "cd",
        "13900K": "K",
        "12 Kern": "12 Kern",
        "mobile PROCESSOR": "",
        "up to 4.5 GHz": "",
        '"Processor: Kern\xa0\xa0X1".': "Kern X1",
        "Kern (a\nb)": "Kern (a b)",
        "éAI AIé AI_ ai": "éAI AIé AI_",
        None: None,
    }
    assert_cases(spark, specs.standard_processor, cases)


def test_gigabytes_parses_only_gb_values(spark):
    parseable = {"8 GB": 8, "Up to 16 GB": 16, "16GB": 16, "\xa01.5\xa0GB ": 1.5}
    parseable |= {"+.5e1": 5, "1 GB2": 12, "1e-999999": 0}
    unparseable = ["8 gb", "12 GB DDR5", "1 TB", "GB", "", None]
    unparseable += ["8d", "Infinity", "NaN", "1_000", "1e9", "1000000000 GB"]
    assert_cases(spark, specs.gigabytes, parseable | dict.fromkeys(unparseable))


def test_stated_gigabytes_parses_other_units_and_spellings(spark):
    cases = {
        "1 TB": 1024,
        "8 Go": 8,
        "12 gb DDR5": 12,
        "Up to 2.0TB": 2048,
        "4 GB, 8 GB": None,
    }
    assert_cases(spark, specs.stated_gigabytes, cases | {"512 MB": 0.5, "1.5 TB": 1536})


def test_long_decimals_are_truncated_not_rounded(spark):
    cases = {
        "7.99999999999999999 GB": "7 gb",
        "999999999.99999999 GB": "999999999 gb",
        f"-7{'9' * 30}.9e-30": "-7 gb",
    }
    assert_cases(
        spark,
        lambda size: specs.format_size(specs.gigabytes(size)),
        cases | {f"0.{'0' * 20}8e21": "8 gb"},
    )


def test_only_exact_missing_markers_become_null(spark):
    unchanged = {value: value for value in (" NA ", "none", " ")}
    assert_cases(
        spark, text.null_if_missing, dict.fromkeys(text.MISSING_MARKERS) | unchanged
    )


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = ["2025-02-30", "0000-01-01", None]
    invalid += [
        "2025-1-06",
        "2025-01-06\n",
        " 2025-01-06",
        "2025-01-06T00",
        "06/01/2025",
    ]
    assert_cases(
        spark,
        dates.strict_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_titles_split_into_brand_and_model(spark):
    cases = {
        "Acmo Zed 15 (Blue, 128 GB)": ("Acmo", "Zed 15"),
        "QZV C65 (Pastel Blue)": ("QZV", "C65"),
        "Acmo 15-fq Zed 5 Laptop": ("Acmo 15-fq", "Zed 5"),
        " Été\xa05 x": ("", "Été\xa05"),
        "Acmo 105": (None, None),
        None: (None, None),
    }
    assert_cases(spark, cards.title_fields, cases)


def test_bullets_are_parsed_by_category(spark):
    cases = {
        (
            "smartphones",
            ("8 GB RAM | 128 GB ROM | more", "A Processor", "B Processor"),
        ): ("B", "8 GB", "128 GB"),
        ("smartphones", ("RAM | 64 GB ROM",)): (None, None, "64 GB"),
        ("smartphones", ("32 MB RAM | 32 MB ROM",)): (None, None, None),
        ("laptops", ("Kern i5 ", "16 GB DDR5 RAM", "OS", "512 GB SSD")): (
            "Kern i5",
            "16 GB",
            "512 GB",
        ),
        ("laptops", ("Kern i5", " 16 GB", "OS", "1 TB SSD")): ("Kern i5", None, None),
        ("tablets", ("8 GB RAM | 128 GB ROM", "Processor: Kern")): (
            "Kern",
            "8 GB",
            "128 GB",
        ),
        ("watches", ("ROM RAM", "Octa Core Processor")): (
            "Octa Core Processor",
            "ROM",
            None,
        ),
        ("laptops", ()): (None, None, None),
    }
    assert_cases(spark, cards.bullet_fields, cases, pa.string(), pa.list_(pa.string()))


def test_ratio_order_is_exact_beyond_double_precision(spark):
    big = 10**17
    fractions = [
        (big, big + 1),
        (big + 1, big + 2),
        (1, 3),
        (big, 3 * big),
        (-1, 3),
        (-big, big + 1),
        (0, 5),
        (7, 2),
    ]
    keys = dict(
        zip(
            fractions,
            evaluate(spark, exact.ratio_order, fractions, pa.int64(), pa.int64()),
        )
    )
    assert sorted(fractions, key=keys.get) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
    assert (
        keys[1, 3] == keys[big, 3 * big] and keys[big, big + 1] < keys[big + 1, big + 2]
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div class='x'>a<div>b</div>c</div>d", ["abc"]),
        ("<P CLASS = 'y\nx'>a &amp;lt; &#8377;&nbsp;</p>", ["a &lt; ₹"]),
        ("<b class='xy X x-y' data-class='x' title=\"class='x'\">a</b>", []),
        ("<b title='<i class=x>' class=&#120;>a</b>", ["a"]),
        (
            "<!-- <b class=x>a</b> --><script>'<b class=x>'</script><b class=x>c<style>d</style><!---->e</b>",
            ["ce"],
        ),
        ("<ul><li class=x>a<li class=x>b<ul><li>c</ul></ul>d", ["a", "bc"]),
        ("<div><b class=x>a</i>b</div>c", ["ab"]),
        ("<img class=x>a<i class='x'/>b", ["", ""]),
        ("<a class=x href=/shop/>a</a>", ["a"]),
        ("<b class=x>1 < 2 <i>and", ["1 < 2 and"]),
        ("<b class=x>a<i class='x", ["a"]),
        ("<b class=x>a<!-- <i class=x>b", ["a"]),
    ],
)
def test_elements_are_found_by_class_in_malformed_html(html, expected):
    page = Page(html)
    assert [page.text(element) for element in page.of_class("x")] == expected


def test_url_parameters_are_not_decoded_as_character_references():
    page = Page("<a class=x href='/p?a&amp;b&region=1&copy=2&#38;c&eacute;'>")
    assert page.attribute(page.first("x"), "href") == "/p?a&b&region=1&copy=2&cé"


def test_children_exclude_grandchildren_and_include_void_elements():
    page = Page("<div class=x><p>a<b>b</b><p>c</p><br>d<i></i></div><p>e</p>")
    assert [page.name(child) for child in page.children(page.first("x"))] == [
        "p",
        "p",
        "br",
        "i",
    ]


def test_large_deeply_nested_page_is_fully_parsed():
    page = Page("<div>filler" * 50_000 + "<b class=x>last</b>")
    assert page.text(page.first("x")) == "last"


def test_white_space_matches_unicode_definition():
    all_chars = "".join(map(chr, range(sys.maxunicode)))
    assert set(WHITE_SPACE) == set(re.findall(r"[^\S\x1c-\x1f]", all_chars))


def test_unmatched_end_tags_are_skipped_in_linear_time():
    start_time = time.process_time()
    page = Page("<div class='all'>" * 40_000 + "</i>" * 40_000 + "end")
    assert (
        page.text(page.first("all")) == "end" and time.process_time() - start_time < 2
    )
