"""Bin packing of token pieces into as few training sequences as possible, without splitting them further.

Pieces of equal length are interchangeable. The whole corpus is therefore solved as one bin packing problem, on a
length histogram of at most ``capacity`` rows. Each piece is then placed by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.bin_patterns import BinPattern, pack_histogram
from pricelens.sources.scratch import materialize

# Salt each length into this many slices to avoid skew when ranking: one length may hold a third of all pieces.
SLICES_PER_LENGTH = 1024

_ROW_LOCATION_COLUMNS = ["file_name", "row_index"]
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, so that sequences are contiguous and within ``capacity``.

    Small sets of pieces that provably belong together are assigned first, and the rest are packed by best fit.
    Packing uses only ``length``, and raises ``ValueError`` if any is null or outside 1 to ``capacity``. Other columns
    pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are placed
    separately, ties are broken by row hash, and empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    # Token ids use few of their 32 bits but rarely form repeated runs, so compressing them requires entropy coding.
    materialized = materialize(
        keyed.withColumn("key", F.xxhash64("row")), compression="zstd"
    )
    materialized = materialized.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    # Compute placements from lengths alone, then join the payload columns, such as the token ids, to the result.
    placed = _assign_placements(materialized.drop("row"), capacity)
    return materialized.join(placed, _ROW_LOCATION_COLUMNS).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def _assign_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    patterns = pack_histogram(_compute_length_histogram(pieces, capacity), capacity)
    # Safe to broadcast: the placement table grows with the number of distinct lengths, not the number of pieces.
    columns = (
        np.array(list(_iter_placements(patterns)), np.int64)
        .reshape(-1, len(_PLACEMENT_COLUMNS))
        .T
    )
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(list(columns), names=_PLACEMENT_COLUMNS)
        )
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    placed = (
        _rank_within_length(pieces)
        .join(placements, "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("n_pieces")))
    )
    return placed.withColumn("nth", relative_rank).selectExpr(
        *_ROW_LOCATION_COLUMNS,
        "first_sequence + nth div per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    return counts


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length."""
    pieces = pieces.withColumn("slice", F.pmod("key", F.lit(SLICES_PER_LENGTH)))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    slice_offsets = (
        pieces.groupBy("length", "slice")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("key")
    )
    return pieces.join(slice_offsets, ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice - 1
    )


def _iter_placements(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each length in each pattern, with the range of piece ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for length_counts, n_bins in patterns:
        offset = 0
        for length, count in length_counts:
            yield length, next_rank[
                length
            ], n_bins * count, count, first_sequence, offset
            next_rank[length] += n_bins * count
            offset += length * count
        first_sequence += n_bins
