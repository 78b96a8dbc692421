from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import (
    ROWS,
    DEFAULT_TABLE_WIDTH,
    compare_versions,
    diff_fingerprints,
)
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, generate_text

SCHEMA = "old_text string, new_text string"


def digests(text):
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph, 42), signed=True)
        for paragraph in paragraphs
    }


@pytest.fixture(scope="module")
def compared(spark):
    rng = Random(1)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("a\nb\na", " b\r\n\na"),
    ] * 2
    for seed in range(200):
        paragraphs = generate_text(seed, rng.choice([1, 5, 40, 300]))
        sample_fraction = rng.random()
        pairs.append(
            tuple(
                "\n".join(line for line in paragraphs if rng.random() < sample_fraction)
                for _ in range(2)
            )
        )
    result = compare_versions(
        spark.createDataFrame(pairs, SCHEMA).withColumn("difference", F.lit(0))
    )
    result = result.withColumn(
        "stored", diff_fingerprints(F.col("old_fingerprint"), F.col("new_fingerprint"))
    )
    assert_no_python_udfs(result)
    assert len(records := rows(result)) == len(pairs)
    return records


def test_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = digests(row["old_text"])
        new = digests(row["new_text"])
        difference = row["difference"]
        assert (difference["removed"], difference["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert difference["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert {DEFAULT_TABLE_WIDTH, DEFAULT_TABLE_WIDTH * 4, DEFAULT_TABLE_WIDTH * 16} < {
        row["difference"]["width"] for row in compared
    }


def test_diff_fingerprints_returns_diff_or_null_if_undecodable(compared):
    for row in compared:
        changes = {name: row["difference"][name] for name in ("removed", "added")}
        assert row["stored"] == (
            changes if row["difference"]["width"] == DEFAULT_TABLE_WIDTH else None
        )


def test_fingerprints_have_bounded_size_and_match_iff_paragraphs_match(compared):
    for row in compared:
        paragraphs_match = digests(row["old_text"]) == digests(row["new_text"])
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == paragraphs_match
        assert row["old_fingerprint"].count(";") <= ROWS * DEFAULT_TABLE_WIDTH


def test_empty_input_returns_no_rows(spark):
    assert rows(compare_versions(spark.createDataFrame([], SCHEMA))) == []
