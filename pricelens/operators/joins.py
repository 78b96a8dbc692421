"""Joins that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.scratch import materialize
from pricelens.sources.tables import is_broadcastable, get_scan_bytes

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the result.
HOT_KEY_SAMPLE = 0.01

# Approximate number of rows per block when a self-join splits a hot key.
BLOCK_ROWS = 2000

# Minimum input size and maximum cardinality for which a distinct-value lookup is worth its extra pass.
LOOKUP_FROM_BYTES = 16 * 1024 * 1024
LOOKUP_VALUES = 200_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary to ``df``. The summary is materialized first, so that its size is known."""
    return skew_aware_join(df, materialize(summary), keys, how)


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    columns: Sequence[str] | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a stored table with few rows per key, using an inner, left, semi or anti join.

    A small table is broadcast, so ``df`` is not shuffled. Otherwise both sides are shuffled: hot keys are salted
    to spread their rows across tasks, and their lookup rows are replicated for each salt.
    ``columns`` limits the columns added from the table, and ``keys_from`` is a cheaper source for counting keys.
    """
    keys = list(keys)
    lookup = table if columns is None else table.select(*keys, *columns)
    if is_broadcastable(table):
        return df.join(F.broadcast(lookup), keys, how)
    hot_keys = F.broadcast(_find_hot_keys(df if keys_from is None else keys_from, keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    # Rows with a null join key never match and can go to any partition.
    row_hash = F.hash(*df.columns)
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def self_join_on_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join ``df`` on ``keys``. Non-key columns appear twice, as ``first_...`` and ``second_...``.

    A hot key's rows are split into blocks, and each pair of blocks is joined as a separate tile, so no task processes
    the whole key. Both sides reuse one shuffle, and a filter on the result is pushed into the join.
    """
    keys, value_columns = list(keys), [name for name in df.columns if name not in keys]
    sample_counts = df.select(keys).sample(HOT_KEY_SAMPLE, seed=1).groupBy(keys).count()
    block_counts = sample_counts.select(
        *keys, F.ceil(F.col("count") / (HOT_KEY_SAMPLE * BLOCK_ROWS)).alias("_blocks")
    )
    n_blocks = F.coalesce("_blocks", F.lit(1))
    other_block = F.col("_other")
    row_block = F.pmod(F.hash(*value_columns), n_blocks)
    tiled = (
        join_summary(df, block_counts.filter("_blocks > 1"), keys, "left")
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            *keys,
            F.least(row_block, other_block) * n_blocks
            + F.greatest(row_block, other_block),
            row_block - other_block,
            *value_columns,
        )
    )
    first, second = (
        tiled.toDF(
            *keys,
            "_tile",
            f"_{side}_lead",
            *[f"{side}_{name}" for name in value_columns],
        )
        for side in ("first", "second")
    )
    pairs = first.join(second, [*keys, "_tile"]).filter(
        "_first_lead + _second_lead = 0"
    )
    return pairs.drop("_tile", "_first_lead", "_second_lead")


def map_distinct_values(
    df: DataFrame, column: str, rule: Callable[[Column], Column], output_column: str
) -> DataFrame:
    """Add ``rule(column)`` as ``output_column``. Intended for expensive rules, which must map null to null.

    For a large table with few distinct values, the rule is evaluated once per value and the results are broadcast.
    Otherwise it is evaluated on every row.
    """
    return map_columns(df, {output_column: (column, rule)})


def map_columns(
    df: DataFrame, rules: Mapping[str, tuple[str, Callable[[Column], Column]]]
) -> DataFrame:
    """Map several text columns as in ``map_distinct_values``, sharing the passes that find their distinct values.

    ``rules`` maps each output column name to its source column and rule.
    """
    source_columns = {name: column for name, (column, _) in rules.items()}
    low_cardinality = []
    if get_scan_bytes(df) >= LOOKUP_FROM_BYTES:
        distinct_counts = df.agg(
            *map(F.approx_count_distinct, source_columns.values())
        ).first()
        low_cardinality = [
            name
            for name, count in zip(source_columns, distinct_counts)
            if count <= LOOKUP_VALUES
        ]
    lookups = {}
    if low_cardinality:
        unpivoted = df.select(
            *[F.col(source_columns[name]).alias(name) for name in low_cardinality]
        ).unpivot([], low_cardinality, "_name", "_value")
        distinct_values = materialize(unpivoted.distinct())
        if is_broadcastable(distinct_values):
            lookups = {
                name: distinct_values.filter(F.col("_name") == name)
                .select("_value")
                .toDF(source_columns[name])
                for name in low_cardinality
            }
    for name, (column, rule) in rules.items():
        if name in lookups:
            df = df.join(
                F.broadcast(lookups[name].withColumn(name, rule(F.col(column)))),
                column,
                "left",
            )
        else:
            df = df.withColumn(name, rule(F.col(column)))
    return df


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that would fill over a quarter of a shuffle partition, with the number of salts for each.

    There are fewer than four such keys per shuffle partition, regardless of data size.
    """
    sample_counts = materialize(
        df.select(keys).sample(HOT_KEY_SAMPLE, seed=1).groupBy(keys).count()
    )
    n_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(
        (sample_counts.agg(F.sum("count")).first()[0] or 0) / n_buckets, 1
    )
    return sample_counts.select(
        *keys, F.ceil(F.col("count") / rows_per_bucket).alias("_salts")
    ).filter("_salts > 1")
