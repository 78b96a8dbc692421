"""Pre-shuffle filtering of rows whose key is definitely absent from another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.scratch import materialize

# Maximum number of 64-bit words in the bitmap (one per row), which keeps it within the broadcast row limit.
WORDS = 2**20


class KeyBitmapFilter:
    """A single-hash Bloom filter over a table's keys. Its size is capped; more keys only add false positives.

    Rows with equal keys always get the same result, and null keys are treated as equal.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        bit_index = F.pmod(F.xxhash64(*key), F.lit(64 * WORDS))
        self._word = F.shiftright(bit_index, 6)
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        self._words = materialize(
            df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bit).alias("_bits")
            )
        )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return every row whose key is in the filter, plus any false positives."""
        return self._where(df, self._is_set())

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``matches``: rows whose key is definitely not in the filter."""
        return self._where(df, ~self._is_set())

    def _is_set(self) -> Column:
        return F.zeroifnull("_bits").bitwiseAND(self._bit) != 0

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        probed = df.withColumn("_word", self._word).join(
            F.broadcast(self._words), "_word", "left"
        )
        return probed.filter(condition).select(*df.columns)
