"""Naive row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import cache
from html.parser import HTMLParser

from pricelens.functions.text import MISSING_MARKERS
from pricelens.schema import ATTRIBUTES, RECORD_COLUMNS
from tests.tables import read_rows


def group_by(rows, *key):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key)].append(row)
    return groups


class HtmlNode:
    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.content = []

    @property
    def children(self):
        return [item for item in self.content if isinstance(item, HtmlNode)]

    @property
    def text(self):
        return "".join(
            item if isinstance(item, str) else item.text for item in self.content
        )

    def find(self, css_class=None, tag=None):
        matches = []
        for child in self.children:
            if css_class in (
                None,
                *(child.attributes.get("class") or "").split(),
            ) and tag in (None, child.tag):
                matches.append(child)
            matches += child.find(css_class, tag)
        return matches

    def first_text(self, css_class):
        return next((node.text.strip() for node in self.find(css_class)), None)

    def inside_first(self, container_class, css_class=None, tag=None):
        return [
            node
            for container in self.find(container_class)[:1]
            for node in container.find(css_class, tag)
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [HtmlNode()]

    def handle_starttag(self, tag, attrs):
        node = HtmlNode(tag, attrs)
        self.path[-1].content.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        while tag in [node.tag for node in self.path] and self.path.pop().tag != tag:
            pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].content.append(data)


@cache
def tree(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def _parse_successful_pages(data_dir, table_name, *websites):
    pages = {page["page_id"]: page for page in read_rows(data_dir, table_name)}.values()
    successful_pages = (
        page for page in pages if page["status"] == 200 and page["html"] is not None
    )
    return [
        (page | {"scraping_date": str(page["fetched_at"].date())}, tree(page["html"]))
        for page in successful_pages
        if page["website"] in websites
    ]


def _promotion_label(discount_nodes):
    return "discount" if discount_nodes else "no discount"


def _earliest_page(pages):
    return min(
        pages, key=lambda page: (page["fetched_at"], page["page_id"]), default=None
    )


def product_links(data_dir):
    links = []
    for page, root in _parse_successful_pages(
        data_dir, "search_pages", "site_a", "site_c"
    ):
        hrefs = [
            (link.attributes.get("href") or "").strip()
            for link in root.inside_first("results", "item-link", "a")
        ]
        prefix = "https://www.site-c.example" if page["website"] == "site_c" else ""
        for link_no, href in enumerate(filter(None, hrefs), 1):
            links.append(page | {"link_no": link_no, "url": prefix + href})
    return links


def product_cards(data_dir):
    cards = []
    for page, root in _parse_successful_pages(data_dir, "search_pages", "site_b"):
        for card_no, card in enumerate(root.inside_first("results", "card"), 1):
            title = next((node.text for node in card.find("card-title")), None)
            bullets = [
                bullet.text for bullet in card.inside_first("features", tag="li")
            ]
            fields = {
                "card_no": card_no,
                "title": title,
                "bullets": bullets,
                "price": card.first_text("price"),
            }
            fields["promotion"] = _promotion_label(card.find("old-price"))
            cards.append(
                page
                | fields
                | parse_title(title)
                | parse_bullets(page["category"], bullets)
            )
    return cards


card_title_parse = card_spec_parse = product_cards


def parse_title(title):
    match = re.match(r"(?P<brand>.*?)\s+(?P<model>\w+\s*\w*)\s", title or "")
    return {name: match and match[name].strip() for name in ("brand", "model")}


def parse_bullets(category, bullets):
    bullets_by_position = dict(enumerate(bullets, 1))
    processor = next(
        (bullet for bullet in reversed(bullets) if "Processor" in bullet), None
    )

    def extract_match(pattern, position, group=0):
        match = re.match(pattern, bullets_by_position.get(position, ""))
        return match and match[group]

    def extract_segment(keyword, exclude="|"):
        segments = reversed(bullets_by_position.get(1, "").split("|"))
        return next(
            (
                part.replace(keyword, "")
                for part in segments
                if keyword in part and exclude not in part
            ),
            None,
        )

    memory_pattern = r"([0-9]+\s*GB)?\s*RAM\s*\|?\s*([0-9]+\s*GB)?\s*ROM"
    fields = {
        "smartphones": (
            processor and processor.replace("Processor", ""),
            extract_match(memory_pattern, 1, 1),
            extract_match(memory_pattern, 1, 2),
        ),
        "laptops": (
            bullets_by_position.get(1),
            extract_match(r"[0-9]+\s*GB", 2),
            extract_match(r"[0-9]+\s*GB", 4),
        ),
    }.get(
        category,
        (
            processor and processor.replace("Processor:", ""),
            extract_segment("RAM"),
            extract_segment("ROM", "RAM"),
        ),
    )
    return {
        name: value and value.strip()
        for name, value in zip(("processor", "ram", "storage"), fields)
    }


def _parse_labelled_entries(root):
    complete_entries = (
        entry
        for entry in root.find("attr")
        if entry.find(tag="dt") and entry.find(tag="dd")
    )
    return [
        (entry.find(tag="dt")[0].text.strip(), entry.find(tag="dd")[0].text.strip())
        for entry in complete_entries
    ]


def labelled_page_fields(data_dir):
    labels = {
        label["label"]: label for label in read_rows(data_dir, "attribute_labels")
    }
    listings = []
    for page, root in _parse_successful_pages(data_dir, "product_pages", "site_a"):
        fields = {
            "price": root.first_text("price"),
            "promotion": _promotion_label(root.find("promo")),
        }
        mapped_entries = [
            (labels[label], value)
            for label, value in _parse_labelled_entries(root)
            if label in labels
        ]
        for label, value in sorted(
            mapped_entries, key=lambda entry: entry[0]["priority"]
        ):
            fields.setdefault(label["attribute"], value)
        listings.append(page | dict.fromkeys(ATTRIBUTES) | fields)
    return listings


def unmapped_labels(data_dir):
    mapped_labels = {
        label["label"] for label in read_rows(data_dir, "attribute_labels")
    }
    occurrences = [
        page | {"label": label}
        for page, root in _parse_successful_pages(data_dir, "product_pages", "site_a")
        for label in dict(_parse_labelled_entries(root)).keys() - mapped_labels
    ]
    return [
        pages[0]
        | {"n_pages": len(pages), "n_urls": len(group_by(pages, "url"))}
        | {"first_seen_at": min(page["fetched_at"] for page in pages)}
        | {"last_seen_at": max(page["fetched_at"] for page in pages)}
        for pages in group_by(occurrences, "category", "label").values()
    ]


def _parse_spec_table(root):
    table_rows = [row for table in root.find("specs") for row in table.find("spec-row")]
    rows = [row.children for row in root.find("spec-row") if row in table_rows]
    return {
        cells[0].text.strip(): cells[1].text.strip()
        for cells in rows
        if len(cells) == 2
    }


def spec_table_entries(data_dir):
    return [
        page | {"label": label, "spec_value": value}
        for page, root in _parse_successful_pages(data_dir, "product_pages", "site_c")
        for label, value in _parse_spec_table(root).items()
    ]


def spec_page_fields(data_dir):
    listings = []
    for page, root in _parse_successful_pages(data_dir, "product_pages", "site_c"):
        get_spec = _parse_spec_table(root).get
        price_items = [
            item for prices in root.find("prices")[:1] for item in prices.children
        ]
        fields = {
            "brand": get_spec("Brand"),
            "model": " ".join(filter(None, [get_spec("Series"), get_spec("Model")]))
            or get_spec("Series"),
            "processor": get_spec("Processor"),
            "ram": get_spec("Memory (RAM)"),
            "storage": get_spec("Hard Drive") or get_spec("Internal Storage"),
            "price": price_items[0].first_text("amount") if price_items else None,
            "promotion": _promotion_label(
                [item for item in price_items[1:3] if item.find("amount")]
            ),
        }
        listings.append(page | fields)
    return listings


def stream_page_extraction(data_dir):
    return labelled_page_fields(data_dir) + spec_page_fields(data_dir)


def page_offer_changes(data_dir):
    changes = []
    priced_pages = [page for page in stream_page_extraction(data_dir) if page["price"]]
    for pages in group_by(priced_pages, "website", "url").values():
        pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
        changes += [
            page | {f"previous_{name}": value for name, value in previous.items()}
            for previous, page in zip(pages, pages[1:])
            if (previous["price"], previous["promotion"])
            != (page["price"], page["promotion"])
        ]
    return changes


def search_page_walk(data_dir):
    page_ranges = {
        target["target_id"]: range(
            target["first_page"], target["first_page"] + target["max_pages"]
        )
        for target in read_rows(data_dir, "crawl_targets")
    }
    classified_pages = []
    for (_, target_id), pages in group_by(
        read_rows(data_dir, "search_pages"), "run_id", "target_id"
    ).items():
        stop_page_no = None
        for page in sorted(pages, key=lambda page: page["page_no"]):
            if page["page_no"] not in page_ranges.get(target_id, ()):
                outcome = "out_of_range"
            elif stop_page_no is not None and page["page_no"] > stop_page_no:
                outcome = "after_stop"
            elif page["status"] != 200 or page["html"] is None:
                outcome, stop_page_no = "failed", page["page_no"]
            elif page["website"] != "site_c" and not tree(page["html"]).find("results"):
                outcome, stop_page_no = "empty", page["page_no"]
            else:
                outcome = "read"
            classified_pages.append(page | {"outcome": outcome})
    return classified_pages


def _filter_to_read_pages(data_dir, rows):
    read_page_ids = {
        page["page_id"]
        for page in search_page_walk(data_dir)
        if page["outcome"] == "read"
    }
    return [row for row in rows if row["page_id"] in read_page_ids]


def _filter_unvisited(data_dir, rows):
    visited = group_by(read_rows(data_dir, "visited_urls"), "target_id", "url")
    return [row for row in rows if (row["target_id"], row["url"]) not in visited]


def _read_successful_product_pages(data_dir):
    return [
        page for page in read_rows(data_dir, "product_pages") if page["status"] == 200
    ]


def crawl_frontier(data_dir):
    groups = group_by(
        _filter_unvisited(data_dir, product_links(data_dir)), "target_id", "url"
    ).values()
    return [
        links[0]
        | {"n_links": len(links), "first_seen_at": _earliest_page(links)["fetched_at"]}
        for links in groups
    ]


def crawl_coverage(data_dir):
    search_pages = group_by(search_page_walk(data_dir), "target_id")
    product_pages = group_by(_read_successful_product_pages(data_dir), "target_id")
    links = group_by(
        _filter_to_read_pages(data_dir, product_links(data_dir)), "target_id"
    )
    coverage = []
    for target in read_rows(data_dir, "crawl_targets"):
        key = (target["target_id"],)
        n_runs = len(group_by(search_pages[key], "run_id"))
        urls = group_by(links[key], "url").keys()
        counts = {
            "n_runs": n_runs,
            "pages_planned": n_runs * max(target["max_pages"], 0),
            "pages_read": len(
                {
                    (page["run_id"], page["page_no"])
                    for page in search_pages[key]
                    if page["outcome"] == "read"
                }
            ),
            "urls_linked": len(urls),
            "urls_stored": len(urls & group_by(product_pages[key], "url").keys()),
        }
        coverage.append(target | counts)
    return coverage


def _get_followed_pages(data_dir, website, listings):
    links = _filter_unvisited(
        data_dir, _filter_to_read_pages(data_dir, product_links(data_dir))
    )
    links_by_key = group_by(
        [link for link in links if link["website"] == website],
        "run_id",
        "target_id",
        "url",
    )
    pages_by_key = group_by(listings, "run_id", "target_id", "url")
    return [
        _earliest_page(pages) | {"card_no": 0}
        for key, pages in pages_by_key.items()
        if key in links_by_key
    ]


def scrape_labelled_site(data_dir):
    return _get_followed_pages(data_dir, "site_a", labelled_page_fields(data_dir))


def scrape_spec_site(data_dir):
    return _get_followed_pages(data_dir, "site_c", spec_page_fields(data_dir))


def scrape_card_site(data_dir):
    return [
        card
        for card in _filter_to_read_pages(data_dir, product_cards(data_dir))
        if card["title"] is not None
        and len(card["bullets"]) >= (4 if card["category"] == "laptops" else 1)
    ]


def scrape_all_sites(data_dir):
    return (
        scrape_labelled_site(data_dir)
        + scrape_card_site(data_dir)
        + scrape_spec_site(data_dir)
    )


def get_unvisited_pages(data_dir):
    return _filter_unvisited(data_dir, _read_successful_product_pages(data_dir))


def stream_link_page_match(data_dir):
    pages_by_key = group_by(
        _read_successful_product_pages(data_dir), "run_id", "target_id", "url"
    )
    joined_rows = []
    for link in product_links(data_dir):
        pages = pages_by_key[link["run_id"], link["target_id"], link["url"]]
        delays = ((page, page["fetched_at"] - link["fetched_at"]) for page in pages)
        matched_page = (
            _earliest_page(
                [
                    page
                    for page, delay in delays
                    if timedelta(0) <= delay <= timedelta(hours=1)
                ]
            )
            or {}
        )
        joined_rows.append(
            link
            | {
                "product_page_id": matched_page.get("page_id"),
                "answered_at": matched_page.get("fetched_at"),
            }
        )
    return joined_rows


def parse_csv_text(text):
    """Parse CSV character by character into a field list per non-empty record, or None for an unterminated quote."""
    records = []
    fields = [""]
    state = "start"
    pos = 0
    record_start = 0
    while pos <= len(text):
        character = text[pos : pos + 1]
        if state == "quoted":
            if not character:
                records.append(None)
            elif text.startswith('""', pos):
                fields[-1], pos = fields[-1] + '"', pos + 1
            elif character == '"':
                state = "plain"
            else:
                fields[-1] += character
        elif character in ("", "\n") or text.startswith("\r\n", pos):
            if pos > record_start:
                records.append(fields)
            pos += character == "\r"
            fields = [""]
            state = "start"
            record_start = pos + 1
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state == "start":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
        pos += 1
    return records


def _select_valid_records(records):
    return [
        dict(zip(RECORD_COLUMNS, fields))
        for fields in records
        if fields and len(fields) == 10 and tuple(fields) != RECORD_COLUMNS
    ]


def _null_if_missing(value):
    return None if value in MISSING_MARKERS else value


def read_listing_files(data_dir):
    return [
        {"file_id": file["file_id"]}
        | {name: _null_if_missing(value) for name, value in record.items()}
        for file in read_rows(data_dir, "listing_files")
        for record in _select_valid_records(parse_csv_text(file["csv_text"]))
    ]


stream_listing_files = read_listing_files


def _is_date(text):
    try:
        return str(date.fromisoformat(text)) == text
    except ValueError:
        return False


def listing_file_audit(data_dir):
    audits = []
    for file in read_rows(data_dir, "listing_files"):
        records = parse_csv_text(file["csv_text"])
        valid_records, n_headers = _select_valid_records(records), records.count(
            list(RECORD_COLUMNS)
        )
        issues = {
            "n_malformed": len(records) - len(valid_records) - n_headers,
            "n_bad_dates": sum(
                not _is_date(record["scraping_date"]) for record in valid_records
            ),
            "is_cut": file["csv_text"][-1:] not in ("", "\n"),
        }
        is_valid = n_headers == 1 and not any(issues.values())
        audits.append(
            file
            | issues
            | {
                "n_headers": n_headers,
                "n_good": len(valid_records),
                "is_sound": is_valid,
            }
        )
    return audits


def convert_to_usd(price):
    amount = "".join(
        character
        for character in _null_if_missing(price) or ""
        if character in "0123456789."
    )
    if amount.count(".") > 1 or not amount.strip(".") or Decimal(amount) >= 10**12:
        return None
    rates = {
        "EUR": "1.04",
        "GBP": "1.24",
        "AU": "0.63",
        "C": "0.74",
        "₹": "0.01",
        "": "1",
    }
    with localcontext(prec=len(amount) + 30):
        unrounded_usd = Decimal(amount) * Decimal(
            next(rate for token, rate in rates.items() if token in price)
        )
        return unrounded_usd.quantize(Decimal("0.01"), ROUND_HALF_UP)
