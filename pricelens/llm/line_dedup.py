"""Line-level deduplication across documents, for a whole corpus or incrementally by batch."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.expressions import (
    ascii_lower,
    index_range,
    lines,
    empty_if_null,
    strip_whitespace,
)
from pricelens.llm.line_runs import HASH_COLUMNS, LineHashStore
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import broadcast_if_small


def deduplicate_lines(
    docs: DataFrame,
    hash_store: LineHashStore | None = None,
    min_length: int = 10,
    batches: int = 6,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines``, and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_length``
    code points is kept only in the first document that contains it, including any repeats there. Documents are
    processed in ``batches`` of ascending ``doc_id``; the batch count doesn't affect the result. Line hashes are
    added to ``hash_store``, and documents added by earlier calls take precedence.

    A null text counts as one empty line. Rows sharing an id count as one document, but each gets an output row.
    Rows with a null id neither lose lines nor cause other rows to lose any. Other columns are ignored.
    """
    return _deduplicate_by_line_hash(docs, hash_store, min_length, batches).select(
        "row.doc_id", "text", "n_lines", "n_dropped"
    )


def drop_repeated_lines(
    docs: DataFrame,
    hash_store: LineHashStore | None = None,
    min_length: int = 10,
    batches: int = 6,
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``deduplicate_lines``."""
    deduplicated = _deduplicate_by_line_hash(docs, hash_store, min_length, batches)
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate_by_line_hash(
    docs: DataFrame, hash_store: LineHashStore | None, min_length: int, batches: int
) -> DataFrame:
    """Find duplicates by shuffling only hashes and line numbers, then join back to the texts to remove them."""
    hash_store = hash_store or LineHashStore(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    line_hashes = materialize(_hash_lines(rows, min_length))
    first_occurrences = reduce(
        DataFrame.union,
        [
            hash_store.add(line_hashes.filter(id_filter))
            for id_filter in _build_id_range_filters(line_hashes, batches)
        ],
    )
    duplicates = line_hashes.join(
        first_occurrences, [*HASH_COLUMNS, "doc_id"], "left_anti"
    )
    dropped = materialize(
        duplicates.groupBy("doc_id", "version").agg(
            F.collect_set("number").alias("dropped")
        )
    )

    with_lines = rows.join(
        broadcast_if_small(dropped), ["doc_id", "version"], "left"
    ).withColumn("lines", lines("row.text"))
    retained_lines = F.transform(
        F.array_except(index_range(F.size("lines")), "dropped"),
        lambda i: F.col("lines")[i],
    )
    return with_lines.select(
        "row",
        F.coalesce(F.array_join(retained_lines, "\n"), empty_if_null("row.text")).alias(
            "text"
        ),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    numbered = F.posexplode(
        F.transform(lines("row.text"), lambda line: strip_whitespace(line))
    ).alias("number", "line")
    exploded = rows.filter("doc_id IS NOT NULL").select("doc_id", "version", numbered)
    keyed = exploded.filter(F.length("line") >= min_length).withColumn(
        "key", ascii_lower(F.col("line"))
    )
    hash_halves = [F.xxhash64(F.lit(name), "key").alias(name) for name in HASH_COLUMNS]
    return keyed.select("doc_id", "version", "number", *hash_halves)


def _build_id_range_filters(line_hashes: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters that split the lines into at most ``n_ranges`` ascending id ranges of roughly equal size."""
    quantiles = line_hashes.approxQuantile(
        "doc_id", [i / n_ranges for i in range(n_ranges)], 0.01
    )
    bounds = sorted({int(quantile) for quantile in quantiles[1:]})
    lower_filters = [F.lit(True), *[F.col("doc_id") > bound for bound in bounds]]
    upper_filters = [*[F.col("doc_id") <= bound for bound in bounds], F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]
