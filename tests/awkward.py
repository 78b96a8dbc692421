"""Generate synthetic test tables with many ties, duplicates, gaps and malformed values."""

import random

from pricelens.schema import RECORD_COLUMNS
from tests.tables import day, timestamp_at_minute

WEBSITES = ["site_a", "site_b", "site_c", "site_d"]
CATEGORIES = ["laptops", "smartphones", "tablets"]
HEADER = ",".join(RECORD_COLUMNS)


def populate_tables(tables, seed=7):
    """Populate all input tables with random edge-case data."""
    rng = random.Random(seed)
    targets = _generate_targets(rng)
    tables.add("raw_listings", *raw_listings(rng, 1500)).add(
        "price_history", *generate_offers(rng, 2500)
    )
    tables.add(
        "listing_files", *[{"csv_text": _generate_csv_text(rng)} for _ in range(60)]
    )
    tables.add("crawl_targets", *targets[:-1]).add(
        "search_pages", *_generate_search_pages(rng, targets)
    )
    tables.add(
        "product_pages",
        *_with_ids_and_duplicates(
            rng, "page_id", _generate_product_pages(rng, targets)
        ),
    )
    tables.add(
        "fetch_log",
        *_with_ids_and_duplicates(rng, "fetch_id", _generate_attempts(rng, targets)),
    )
    visits = [
        {"target_id": target["target_id"], "url": _generate_url(rng, target)}
        for target in targets[::2] * 3
    ]
    tables.add(
        "visited_urls",
        *visits,
        *[{"target_id": 99, "url": url} for url in ("", " x ", "a\r\nb", r"a\nb\\")],
    )
    tables.add(
        "attribute_labels",
        *[
            {"label": label, "attribute": attribute, "priority": priority}
            for label, attribute, priority in [
                ("Brand", "brand", 1),
                ("Marke", "brand", 2),
                ("Model", "model", 1),
                ("Modèle", "model", 1),
                ("Processor", "processor", 1),
                ("Memory (RAM)", "ram", 1),
                ("Hard Drive", "storage", 1),
                ("Series", "colour", 0),
            ]
        ],
    )
    tables.add(
        "fx_rates",
        *[
            {
                "token": token,
                "priority": priority + (offset == 9),
                "valid_from": day(offset),
                "rate": rate,
            }
            for token, priority in [
                ("EUR", 1),
                ("C", 2),
                ("AU", 2),
                ("₹", 3),
                (".5", 4),
            ]
            for offset in rng.sample(range(-3, 10), 4)
            for rate in [rng.choice([None, "0.0115", "0.7405", "1.0433"])]
        ],
        {"token": "GBP", "valid_from": day(0), "rate": None},
    )
    return tables


def raw_listings(rng, n_rows):
    """Generate raw listings from a small set of recurring products and prices."""
    sizes = [
        "8 GB",
        "8.0",
        "16GB",
        "Up to 16 GB",
        " 1.5\xa0GB ",
        "-0.5",
        "1e1",
        "1e9",
        "8 gb",
        "1 TB",
        "8d",
        "",
        None,
    ]
    choices = {
        "brand": ["Acmo"] * 6 + ["ACMO", " acmo\xa0", "Élan", " ", "N/A", "none", None],
        "model": ["Zed 1"] * 4
        + [
            "Acmo Zed 1, Grey",
            "acmoZed 1",
            "ÉLAN 2 (2024) with Touch screen",
            "Acmo",
            "nan",
        ]
        + ['Zed "1"\r\nnew ', None],
        "processor": ["Kern X1"] * 4
        + [
            "2.4 GHz Kern X1 CPU",
            '"Kern: X1".',
            "Kern X1 (a\nb) (c)",
            "ab, Kern X1",
            "CPU",
        ]
        + ["13900K", "NULL", None],
        "ram": sizes,
        "storage": ["128 GB"] * 9 + sizes,
        "price": [
            "$100.00",
            "US $100",
            "$99.995",
            "EUR 96.15",
            "EUR 1.299,00",
            "GBP 50.",
            "AU $0.50 C",
            "CHF 100",
        ]
        + [
            "₹1,29,990",
            "Rs. 12,999",
            "$0",
            "$1 to $2",
            "$1.0 to $2.0",
            "1.#IND",
            "Call",
            " ",
            "1" + "0" * 12,
            None,
        ],
        "website": ["site_a"] * 4 + ["SITE_A", "site_b", "shop ü/=%"],
        "category": ["laptops"] * 3 + ["tablets", ""],
        "scraping_date": [str(day(offset)) for offset in (0, 1, 2, 3, 8, 9, 20)]
        + ["2025-02-30", "2025-1-6", "6 JAN"],
        "promotion": ["discount", "no discount", "Discount"],
    }
    listings = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(n_rows)
    ]
    invalid_ram_rows = [
        {"category": "cables", "ram": "1 TB"},
        {"category": "cables", "ram": None, "price": "free"},
    ]
    return [
        *listings,
        *invalid_ram_rows,
        {"category": "__HIVE_DEFAULT_PARTITION__"},
        {"scraping_date": "0001-01-01"},
    ]


def generate_offers(rng, n_rows):
    """Generate historical offers with near-duplicate names, tied prices, zeros, outliers and date gaps."""
    choices = {
        "brand": ["acmo", "acmo", "acmo ", "élan"],
        "model": ["zed 1"] * 3
        + ["zed 2", "zedd 1", "zed 1 pro", "zed 1 pro+", "ab", "", "nan"],
        "processor": ["kern x1"] * 5 + [""],
        "ram": ["8 gb"] * 6 + ["4 gb", "008 gb", "999999999 gb", "-1 gb"],
        "storage": ["128 gb"] * 6 + ["64 gb", "256 gb", "1234567890 gb"],
        "price": [100] * 4
        + [90, 81, "90.01", "99.99", 110, 150, 300, "0.10", 0, -5, 9000],
        "website": ["site_a"] * 2 + WEBSITES,
        "category": ["laptops"] * 3 + ["tablets"],
        "scraping_date": [
            day(offset)
            for offset in (-40, -31, -30, -9, -1, 0, 1, 2, 6, 7, 8, 22, 23, 28, 29)
        ],
        "promotion": ["discount", "no discount", "no discount", "Discount"],
    }
    offers = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(n_rows)
    ]
    websites = ["site_a"] * 3 + ["site_b"]
    constant_price_offers = [
        {"category": "cables", "website": website, "price": "0.10"}
        for website in websites
    ]
    return offers + constant_price_offers


def _generate_csv_text(rng):
    def format_field(value):
        value = value or ""
        needs_quotes = any(char in value for char in ',"\n') or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    records = [
        ",".join(format_field(listing[name]) for name in RECORD_COLUMNS)
        for listing in raw_listings(rng, 12)[:12]
    ]
    noise = [
        "",
        " ",
        HEADER,
        '"brand"' + HEADER[5:],
        "a,b",
        records[0] + ",extra",
        "," * 9,
        'a"b,c\rd' + ",x" * 8,
    ]
    noise += [
        "Acmo,Zed,Kern,8,8,$5,,N/A,2025-01-06,",
        "Acmo,Zed,Kern,8,8,$5,site_a,laptops,,discount",
    ]
    lines = [HEADER] * rng.randint(0, 1) + rng.choices(
        records * 3 + noise, k=rng.choice([0, 1, 8, 30])
    )
    line_ending = rng.choice(["\n", "\r\n"])
    text = "".join(line + line_ending for line in lines)
    return text if rng.random() < 0.6 else text[: rng.randint(0, len(text))]


def _generate_targets(rng):
    return [
        {
            "target_id": target_id,
            "website": WEBSITES[target_id % 4],
            "category": CATEGORIES[target_id % 3],
            "url": "https://s.example"
            + rng.choice(["/?a&page=1&x&page=12", "/?a&page=0", ""]),
            "first_page": rng.choice([0, 1]),
            "max_pages": rng.choice([-1, 0, 2, 3, 4, 5, 5, 5, 5]),
        }
        for target_id in range(1, 34)
    ]


def _generate_fetch(rng, target):
    """Generate a fetch record in one of six runs shared with one other target on the same website."""
    base_run_id = target["target_id"] // 8 * 4 + target["target_id"] % 4
    return {name: target[name] for name in ("target_id", "website", "category")} | {
        "run_id": base_run_id + rng.choice([0, 100, 200, 5000, 5100, 20000]),
        "fetched_at": timestamp_at_minute(
            rng.choice([0, 0, 0.5, 1, 30, 60, 61, 121, 3000])
        ),
        "status": rng.choice([200] * 20 + [None, 302, 429, 503]),
    }


def _generate_url(rng, target):
    return (
        "https://www.site-c.example" if target["website"] == "site_c" else ""
    ) + f"/p?a=1&b={rng.randint(1, 4)}"


def _with_ids_and_duplicates(rng, id_column, rows):
    rows_with_ids = [row | {id_column: row_id} for row_id, row in enumerate(rows)]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 10)


def _generate_attempts(rng, targets):
    return [
        _generate_fetch(rng, target)
        | {
            "kind": rng.choice(["search", "product"]),
            "error": rng.choice([None, "", 'a,"b"\r\nc']),
        }
        for target in rng.choices(targets, k=600)
    ]


def _generate_html_element(rng, tag, css_class, inner_html, extra_attrs=""):
    class_attr = rng.choice(
        [f'"{css_class}"'] * 8
        + [
            f"'wide\t{css_class}'",
            css_class,
            f'"{css_class}-x"',
            f'"{css_class.upper()}"',
        ]
    )
    return f"<{tag} title='a > b' class={class_attr} {extra_attrs}>{inner_html}</{rng.choice([tag, tag.upper()])}>"


def _generate_page_html(rng, body):
    decoy = "<div class='results prices price promo specs'><a class='item-link' href='/ad'>ad</a></div>"
    html = f"<!DOCTYPE html><html><script>x = `{decoy}`</script><!-- {decoy} --><body><br>{body}</body></html>"
    tag_boundaries = [
        pos + 1
        for pos in range(html.index("<body>"), len(html))
        if html[pos : pos + 2] == "><"
    ]
    return rng.choice(
        [html] * 25 + [html[: rng.choice(tag_boundaries)]] * 3 + ["", None]
    )


def _generate_search_pages(rng, targets):
    titles = [
        "Acmo Zed 15 (Blue)",
        " Élan&nbsp;Été 5 <b>Pro</b> x",
        "Acmo 15-fq Zed 5 Laptop",
    ]
    titles += ["Acmo 105", "A\nB C D", ""]
    bullets = [
        "8 GB RAM | 128 GB ROM",
        "RAM|64GB ROM",
        "4&nbsp;GB RAM | ROM RAM | 1 TB ROM",
        "Kern Processor ",
        "16GB",
    ]
    bullets += ["Processor: Kern", " 8 GB", "512 GB SSD", "1 TB SSD", ""]

    def generate_link():
        href = rng.choice(
            [f'href=" /p?a=1&amp;b={rng.randint(1, 4)}\n"'] * 6
            + ["href=''", "href='&nbsp;'", ""]
        )
        return _generate_html_element(
            rng, rng.choice(["a"] * 6 + ["span"]), "item-link", "item", href
        )

    def generate_card():
        features = rng.sample(bullets, rng.randint(0, 6))
        parts = [
            _generate_html_element(rng, "div", "card-title", rng.choice(titles)),
            _generate_html_element(
                rng, "ul", "features", "".join(f"<li>{text}</li>" for text in features)
            ),
            _generate_html_element(
                rng, "div", "price", rng.choice([" &#8377;9,999\n", "₹5,000", ""])
            ),
            _generate_html_element(rng, "div", "old-price", "₹1"),
            "<ul><li>Top pick</li></ul><img src='x'>",
        ]
        return _generate_html_element(
            rng, "div", "card", "".join(rng.sample(parts, rng.choice([4, 5, 5, 5])))
        )

    def generate_results():
        items = [
            f"<div>{generate_link()}{generate_card()}</div>"
            for _ in range(rng.randint(0, 4))
        ]
        return _generate_html_element(rng, "div", "results", "".join(items))

    def generate_page(target):
        website_override = (
            {"website": rng.choice(WEBSITES)} if rng.random() < 0.1 else {}
        )
        body = (
            generate_link() + generate_results() + generate_results() + generate_card()
        )
        return (
            _generate_fetch(rng, target)
            | website_override
            | {"page_no": rng.randint(0, 4), "html": _generate_page_html(rng, body)}
        )

    return [generate_page(target) for target in rng.choices(targets, k=600)]


def _generate_product_pages(rng, targets):
    labels = [
        "Brand",
        "Marke",
        "Model",
        " Mod&egrave;le\xa0",
        "model",
        "Series",
        "Processor",
        "Memory (RAM)",
    ]
    labels += ["Hard Drive", "Internal Storage", ""]
    texts = [
        "Acmo",
        " <b>Zed</b> <!-- x -->1 ",
        "8 GB",
        "16 GB",
        "a &lt; b,\r\n&quot;c&quot;",
        "",
        "N/A",
    ]

    def generate_entry():
        label = rng.choice(labels)
        text = rng.choice(texts)
        malformed_pairs = [
            f"<dd>{text}</dd><dd>x</dd><dt>{label}</dt>",
            "<dt>Brand</dt>",
        ]
        pair = rng.choice([f"<dt>{label}</dt><dd>{text}</dd>"] * 5 + malformed_pairs)
        malformed_cells = [f"<i>{label}</i>", "<i>Brand</i><br><i>x</i>"]
        cells = rng.choice(
            [f"<div>{label}</div> <div><div>{text}</div></div>"] * 5 + malformed_cells
        )
        return _generate_html_element(rng, "dl", "attr", pair) + _generate_html_element(
            rng, "div", "spec-row", cells
        )

    def generate_amount(css_class):
        return rng.choice(
            [
                _generate_html_element(
                    rng, "span", css_class, rng.choice([" $5 ", "$5", "$6", ""])
                )
            ]
            * 3
            + ["none"]
        )

    def generate_body():
        price_items = "".join(
            f"<li>{generate_amount('amount')}</li>" for _ in range(rng.randint(0, 4))
        )
        table = _generate_html_element(
            rng,
            "div",
            "specs",
            "".join(generate_entry() for _ in range(rng.randint(0, 20))),
        )
        buy_box = (
            generate_amount("price")
            + generate_amount("price")
            + generate_amount("promo")
        )
        return (
            buy_box
            + _generate_html_element(rng, "ul", "prices", price_items)
            + table
            + generate_entry()
        )

    return [
        _generate_fetch(rng, target)
        | {
            "url": _generate_url(rng, target),
            "html": _generate_page_html(rng, generate_body()),
        }
        for target in rng.choices(targets, k=1200)
    ]
