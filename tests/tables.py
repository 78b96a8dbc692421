"""Helpers for building small input tables. All products, websites and pages in the tests are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricelens.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}


def day(number):
    """Return the date ``number`` days after Monday, 6 January 2025."""
    return date(2025, 1, 6) + timedelta(days=number)


def timestamp_at_minute(number):
    """Return the timestamp ``number`` minutes after 22:00 UTC on day 0 (already day 1 from UTC+2 eastward)."""
    return datetime(2025, 1, 6, 22, tzinfo=UTC) + timedelta(minutes=number)


_CATEGORY_SITE_DEFAULTS = {"website": "site_a", "category": "laptops"}
_FETCH_DEFAULTS = _CATEGORY_SITE_DEFAULTS | {
    "run_id": 1,
    "target_id": 1,
    "url": "https://shop.example/1",
    "fetched_at": timestamp_at_minute(0),
    "status": 200,
}
_DEFAULTS = {
    "raw_listings": _CATEGORY_SITE_DEFAULTS
    | {
        "brand": "Acmo",
        "model": "Zed 1",
        "processor": "Kern X1",
        "ram": "8 GB",
        "storage": "128 GB",
    }
    | {"price": "$100.00", "scraping_date": "2025-01-06", "promotion": "no discount"},
    "price_history": _CATEGORY_SITE_DEFAULTS
    | {
        "brand": "acmo",
        "model": "zed 1",
        "processor": "kern x1",
        "ram": "8 gb",
        "storage": "128 gb",
    }
    | {"price": 100, "scraping_date": day(0), "promotion": "no discount"},
    "listing_files": {
        "file_path": "drop/site_a_laptops.csv",
        "delivered_at": timestamp_at_minute(0),
    },
    "crawl_targets": _CATEGORY_SITE_DEFAULTS
    | {
        "url": "https://shop.example/find?q=x&page=1",
        "page_param": "&page=",
        "first_page": 1,
        "max_pages": 5,
    },
    "search_pages": _FETCH_DEFAULTS
    | {"page_no": 1, "html": "<div class='results'></div>"},
    "product_pages": _FETCH_DEFAULTS | {"html": "<p>nothing</p>"},
    "fetch_log": _FETCH_DEFAULTS
    | {"page_no": 1, "kind": "search", "attempt": 1, "error": None},
    "visited_urls": {"target_id": 1},
    "attribute_labels": {"priority": 1},
    "fx_rates": {"priority": 1},
}


class InputTables:
    """A directory of Parquet input tables. Each ``add`` call appends one part file."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)
        self._ids = {table_name: count(1) for table_name in TABLE_SCHEMAS}
        self._files = count()
        Path(data_dir).mkdir(parents=True, exist_ok=True)

    def add(self, table_name, *rows):
        """Append rows given as overrides of the table defaults. IDs auto-increment from 1 unless specified."""
        columns = dict(
            column.split() for column in TABLE_SCHEMAS[table_name].split(", ")
        )
        id_column = next(iter(columns))
        records = [
            {id_column: next(self._ids[table_name])} | _DEFAULTS[table_name] | row
            for row in rows
        ]
        for column in (
            column for column, dtype in columns.items() if dtype.startswith("decimal")
        ):
            for row in records:
                row[column] = None if row[column] is None else Decimal(str(row[column]))
        table_dir = Path(self.dir) / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incomplete")
        (table_dir / "_incomplete").rename(
            table_dir / f"part-{next(self._files):05d}.parquet"
        )
        return self

    def complete(self):
        """Create an empty table for each missing input table."""
        for table_name in TABLE_SCHEMAS:
            if not (Path(self.dir) / f"{table_name}.parquet").exists():
                self.add(table_name)
        return self


def read_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
