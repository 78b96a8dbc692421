"""Helpers for building small corpora. All texts, conversation turns and addresses in these tests are synthetic."""

from pathlib import Path
from random import Random

import duckdb

from pricelens.llm.tables import TABLE_SCHEMAS
from tests.compare import assert_rows_equal, rows

# Null, empty and blank texts, unusual Unicode and whitespace, and a text far longer than any batch row limit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 !?",
    "one",
    "İstanbul ÄRGER ΟΔΥΣΣΕΎΣ e\u0301 \u0301x 漢字 😀\u00a0no\u2028break \x00 \x1c it's <|endoftext|>",
    "\n".join(
        f"line {number} of a very long text w{number * 7919 % 10007}"
        for number in range(20_000)
    ),
]


def generate_text(seed, n_words):
    """Generate a list of random words that are unlikely to collide across seeds."""
    rng = Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(n_words)]


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def by_id(result):
    """Collect rows into a dictionary keyed by ``doc_id``, asserting that the IDs are unique."""
    records = rows(result)
    assert len({row["doc_id"] for row in records}) == len(records)
    return {row["doc_id"]: row for row in records}


def assert_matches_sql(result, sql, data_dir):
    """Assert that the DataFrame's columns and rows match the SQL run in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected.to_pylist())


def assert_no_python_udfs(result):
    """Assert that the physical plan runs no Python code on the executors."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
