"""An LSM-style store of previously seen line hashes, using sorted runs with tiered compaction.

A run is a bucketed, sorted Parquet table, so Spark can sort-merge join a batch against it without shuffling the
run. When a level holds ``fan_in`` runs, they are compacted into one run at the next level. Both the number of runs
read per batch and the number of times a hash is rewritten therefore grow only logarithmically.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.filesystem import StoragePath
from pricelens.sources.ledger import Ledger
from pricelens.sources.scratch import resolve_output_folder

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]


class SortedRun(NamedTuple):
    """Stored line hashes, each with the ``doc_id`` of its first occurrence."""

    level: int
    rows: DataFrame


class LineHashStore:
    """Stores sorted runs in ``folder`` or a scratch folder. Reopening a folder resumes from its last commit.

    A batch is committed only after its write and any resulting compactions complete. Superseded runs are never read
    again, and the folder's owner is responsible for deleting them. ``buckets`` is the number of tasks that read a
    run, and defaults to the number of shuffle partitions. A folder keeps its original ``buckets`` and ``fan_in``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int | None = None,
        fan_in: int = 4,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._spark = spark
        self._ledger = Ledger(spark, resolve_output_folder(spark, folder))
        self._buckets, self._fan_in = self._layout(
            buckets or spark.conf.get("spark.sql.shuffle.partitions"), fan_in
        )
        self.runs = [
            SortedRun(level, self._open(commit, level))
            for commit, level in self._standing()
        ]

    def add(self, line_hashes: DataFrame) -> DataFrame:
        """Add a batch of ``HASH_COLUMNS`` and ``doc_id`` rows, and return each new hash with its minimum id.

        Hashes previously added by the same document are returned again, so replaying a batch gives the same result.
        """
        new_hashes = (
            line_hashes.groupBy(HASH_COLUMNS)
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self._buckets, *HASH_COLUMNS)
        )
        for run in self.runs:
            seen = run.rows.toDF("seen_high", "seen_low", "owner").hint("merge")
            new_hashes = new_hashes.join(
                seen,
                F.expr("high = seen_high AND low = seen_low AND doc_id != owner"),
                "left_anti",
            )
        with self._ledger.commit() as commit:
            new_run = self._write(new_hashes, commit, 0)
            runs = [*self.runs, new_run]
            while (
                len(runs) >= self._fan_in
                and runs[-self._fan_in].level == runs[-1].level
            ):
                to_compact = runs[-self._fan_in :]
                merged = reduce(
                    DataFrame.union, [run.rows for run in to_compact]
                ).repartition(self._buckets, *HASH_COLUMNS)
                runs[-self._fan_in :] = [
                    self._write(merged.distinct(), commit, to_compact[0].level + 1)
                ]
        self.runs = runs
        return new_run.rows

    def _layout(self, buckets: int | str, fan_in: int) -> list[int]:
        layout_dir = f"{self._ledger.root}/_layout"
        if not StoragePath(self._spark, layout_dir).names():
            StoragePath(
                self._spark, f"{layout_dir}/{buckets}-{fan_in}"
            ).make_empty_file()
        return [
            int(value)
            for value in StoragePath(self._spark, layout_dir).names()[0].split("-")
        ]

    def _standing(self) -> list[tuple[str, int]]:
        """Return the commit and level of each active run, oldest first.

        The run counts per level are the digits of the batch count in base ``fan_in``.
        """
        commits = self._ledger.commits()
        active_runs = []
        level = 0
        remaining = len(commits)
        while remaining:
            if remaining % self._fan_in ** (level + 1):
                active_runs.insert(0, (commits[remaining - 1], level))
                remaining -= self._fan_in**level
            else:
                level += 1
        return active_runs

    def _write(self, rows: DataFrame, commit: str, level: int) -> SortedRun:
        with self._table_name() as name:
            writer = (
                rows.write.format("parquet")
                .bucketBy(self._buckets, *HASH_COLUMNS)
                .sortBy(*HASH_COLUMNS)
            )
            writer.saveAsTable(name, path=self._path(commit, level))
            return SortedRun(level, self._scan(name))

    def _open(self, commit: str, level: int) -> DataFrame:
        location = self._path(commit, level).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (high bigint, low bigint, doc_id bigint) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._scan(name)

    def _scan(self, name: str) -> DataFrame:
        # No-op filter: without it, Spark 4.1 incorrectly assumes that a union of runs preserves their bucketing.
        return self._spark.table(name).filter("doc_id IS NOT NULL")

    def _path(self, commit: str, level: int) -> str:
        return StoragePath(
            self._spark, f"{self._ledger.root}/level={level}/{commit}"
        ).qualified()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps its files.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
