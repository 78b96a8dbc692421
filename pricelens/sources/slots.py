"""Hash-bucketed Parquet files that support key lookups without a full scan.

Rows are bucketed by key hash, and files are sorted by bucket and written in small pages. A bucket filter then skips
other pages using their statistics. This prunes as finely as partitioning by bucket, without the small files problem.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.formats import FileFormat

BUCKET_COLUMN = "lookup_slot"
NUM_BUCKETS = 65_536

# Maximum number of ranges in a filter. With more buckets than this, ranges are merged across the smallest gaps.
NUM_BUCKET_RANGES = 64

ROWS_PER_PAGE = 256


def write_bucketed(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    rows_per_page: int = ROWS_PER_PAGE,
) -> None:
    """Write ``df`` with a bucket id column, sorted by bucket within each file."""
    parquet_format = FileFormat(
        "parquet", write_options={"parquet.page.row.count.limit": rows_per_page}
    )
    parquet_format.write(
        df.withColumn(BUCKET_COLUMN, _bucket_id(key_cols)),
        path,
        partition_cols,
        order=[BUCKET_COLUMN],
    )


def build_bucket_filter(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Build a bucket predicate matching every stored row whose key is in ``df``. False positives are possible."""
    bucket_ids = sorted(
        bucket_id
        for (bucket_id,) in df.select(_bucket_id(key_cols)).distinct().collect()
    )
    largest_gaps = sorted(
        sorted(pairwise(bucket_ids), key=lambda gap: gap[0] - gap[1])[
            : NUM_BUCKET_RANGES - 1
        ]
    )
    bounds = [
        *bucket_ids[:1],
        *[bound for gap in largest_gaps for bound in gap],
        *bucket_ids[-1:],
    ]
    return reduce(
        or_,
        [
            F.col(BUCKET_COLUMN).between(*span)
            for span in zip(bounds[::2], bounds[1::2])
        ],
        F.lit(False),
    )


def _bucket_id(key_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(NUM_BUCKETS)).cast("int")
