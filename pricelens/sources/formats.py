"""File formats for writing partitioned output and reading it back losslessly."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schema import column_names

MAX_PARTITION_LABEL_LENGTH = 200

# Multiline CSV files are not splittable, so cap their size.
RECORDS_PER_CSV_FILE = 1_000_000

# Spark can't split a single shuffle block, so each output partition's rows are salted across several.
SPLITS_PER_PARTITION = 16


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_cols: Sequence[str] = (),
        order: Sequence[str] = (),
        omit: Sequence[str] = (),
    ) -> None:
        """Write ``df`` partitioned as ``of_<column>=<value>`` for each column in ``partition_cols``.

        The partition columns are also kept in the files, so every file is self-contained. Each file is sorted
        by ``order``, which may include columns dropped through ``omit``. The path must not exist yet.
        """
        partition_labels = {
            f"of_{name}": _encode_partition_label(F.col(name))
            for name in partition_cols
        }
        output_df = df.withColumns(partition_labels)
        if order:
            output_df = output_df.sortWithinPartitions(*partition_labels, *order)
        output_df.drop(*omit).write.format(self.name).options(
            **self.write_options
        ).partitionBy(*partition_labels).save(path)

    def read(
        self, spark: SparkSession, path: str, schema: str, parts: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``path`` with an explicit schema, restricted to the partition folders in ``parts`` if given."""
        reader = (
            spark.read.format(self.name)
            .schema(schema)
            .options(basePath=path, **self.read_options)
        )
        return reader.load([f"{path}/{part}" for part in parts] or path).selectExpr(
            *column_names(schema)
        )


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by ``partition_cols`` into partitions of Spark's advisory size.

    In a partitioned write each task sorts all its rows first, and an input split decompresses to many times its size.
    """
    if not partition_cols:
        return df
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(SPLITS_PER_PARTITION))
    return (
        df.withColumn("_lot", salt)
        .hint("rebalance", *partition_cols, "_lot")
        .drop("_lot")
    )


def _encode_partition_label(value: Column) -> Column:
    """Encode a partition value so it is valid on any file system and never collides with Spark's null partition.

    Labels too long for a folder name are truncated and suffixed with a hash of the full value.
    """
    encoded = F.replace(
        F.replace(F.url_encode(value), F.lit("%"), F.lit("~")),
        F.lit("__"),
        F.lit("_~5F"),
    )
    truncated = F.concat(
        F.left(encoded, F.lit(MAX_PARTITION_LABEL_LENGTH)), F.lit("-"), F.md5(value)
    )
    return F.when(F.length(encoded) <= MAX_PARTITION_LABEL_LENGTH, encoded).otherwise(
        truncated
    )


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

PARQUET = FileFormat("parquet")

# Null is written as an empty field and the empty string as "". The reader distinguishes them only if
# its nullValue is a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": RECORDS_PER_CSV_FILE,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    },
)
