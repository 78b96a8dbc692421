"""Incremental, crash-safe tables backed by a commit log.

Each commit writes ordinary Spark output to new ``commit=<id>`` partitions and then creates one
marker file. Readers load only the partitions that have a marker, so a commit is atomic across all
of its tables. Written data is never modified or deleted. Each table assumes a single
writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.sieve import KeyBitmapFilter
from pricelens.schema import column_names, order_keys_model_first
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.formats import PARQUET, FileFormat, rebalance_for_write
from pricelens.sources.scratch import materialize
from pricelens.sources.slots import (
    ROWS_PER_PAGE,
    BUCKET_COLUMN,
    build_bucket_filter,
    write_bucketed,
)
from pricelens.sources.tables import (
    broadcast_if_small,
    get_date_bounds,
    empty_table,
    is_broadcastable,
    stored_bytes,
)


@dataclass(frozen=True)
class Ledger:
    """The log of completed commits for the tables under ``root``."""

    spark: SparkSession
    root: str

    @contextmanager
    def commit(self, sequence_number: int | None = None) -> Iterator[str]:
        """Open a commit and yield its partition name. It becomes visible to readers only if the block succeeds."""
        partition = f"commit={self.next_number() if sequence_number is None else sequence_number:09d}-{uuid4().hex[:8]}"
        yield partition
        StoragePath(self.spark, f"{self._markers}/{partition}").make_empty_file()

    def commits(self) -> list[str]:
        """Return the partition names of the completed commits, oldest first."""
        return StoragePath(self.spark, self._markers).names()

    def next_number(self) -> int:
        """Return the sequence number following the last completed commit, or 0 for an empty log."""
        committed = self.commits()
        return (
            int(committed[-1].removeprefix("commit=").split("-")[0]) + 1
            if committed
            else 0
        )

    def partitions(self, table: str) -> list[str]:
        """Return the table's committed partitions, oldest first."""
        committed = set(self.commits())
        return [
            name
            for name in StoragePath(self.spark, f"{self.root}/{table}").names()
            if name in committed
        ]

    @property
    def _markers(self) -> str:
        return f"{self.root}/_commits"


@dataclass(frozen=True)
class _BaseTable:
    """Base class for commit-log tables. Rows are bucketed by the ``lookup`` columns, if any, for data skipping."""

    ledger: Ledger
    name: str
    schema: str
    folders: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    lookup: Sequence[str] = ()
    rows_per_page: int = ROWS_PER_PAGE

    def _write(self, df: DataFrame, table: str, commit: str) -> None:
        path = f"{self.ledger.root}/{table}/{commit}"
        if self.lookup:
            write_bucketed(df, path, self.lookup, self.folders, self.rows_per_page)
        else:
            self.file_format.write(
                rebalance_for_write(df, self.folders), path, self.folders
            )

    def _read(
        self,
        table: str,
        commits: Sequence[str],
        schema: str,
        bucket_filter: Column | None = None,
    ) -> DataFrame:
        if not commits:
            return empty_table(self.ledger.spark, schema)
        read = partial(
            self.file_format.read,
            self.ledger.spark,
            f"{self.ledger.root}/{table}",
            parts=commits,
        )
        return (
            read(schema)
            if bucket_filter is None
            else read(f"{schema}, {BUCKET_COLUMN} int")
            .filter(bucket_filter)
            .drop(BUCKET_COLUMN)
        )

    def _slots(self, near: DataFrame | None) -> Column | None:
        return None if near is None else build_bucket_filter(near, self.lookup)


@dataclass(frozen=True)
class AppendTable(_BaseTable):
    """An append-only table."""

    def exists(self) -> bool:
        """Return whether the table has a committed partition."""
        return bool(self.ledger.partitions(self.name))

    def append(self, commit: str, df: DataFrame) -> None:
        """Append rows as part of the given commit."""
        self._write(_conform_to_schema(df, self.schema), self.name, commit)

    def append_new(self, commit: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so that reruns are idempotent."""
        self.append(commit, self.absent(df, key_cols))

    def absent(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        Scans only the input's range of the first key column, and filters to the input's keys before any shuffle.
        """
        if not self.exists():
            return df
        df = materialize(df)
        in_range_df = self.read().filter(
            F.col(key_cols[0]).between(
                *df.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
            )
        )
        existing_df = in_range_df.join(
            broadcast_if_small(df).select(*key_cols), list(key_cols), "left_semi"
        )
        return df.join(existing_df, list(key_cols), "left_anti")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all committed rows or, given ``near``, a small superset of those matching its lookup values."""
        return self._read(
            self.name, self.ledger.partitions(self.name), self.schema, self._slots(near)
        )

    def read_delivery(self, commit: str) -> DataFrame:
        """Read the rows appended by one commit, even while it is still open."""
        return self._read(self.name, [commit], self.schema)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(_BaseTable):
    """A merge-on-read table in which a commit replaces all rows for its keys. Lookup columns must be key columns.

    An upsert writes only its changes, which readers merge with the latest snapshot. Once ``changes_per_snapshot``
    commits are pending and total a quarter of the snapshot's size, the next upsert compacts them into a new snapshot,
    which bounds write amplification to a small multiple of the changes.
    If ``day`` names a date column in the key, rows outside the changed date range are read without a shuffle.
    With ``marks_new``, upserts flag inserted keys in ``is_new``, and rows with no later update or delete
    are also read without a shuffle.
    """

    key: Sequence[str]
    day: str | None = None
    changes_per_snapshot: int = 16
    marks_new: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._current_partitions()[0])

    def replace(self, commit: str, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(
            _conform_to_schema(df, self.schema), f"{self.name}/snapshots", commit
        )

    def upsert(self, commit: str, df: DataFrame) -> None:
        """Insert or replace rows by key. A row whose optional ``is_removed`` is true deletes its key."""
        is_removed = (
            F.col("is_removed").eqNullSafe(True)
            if "is_removed" in df.columns
            else F.lit(False)
        )
        changes = _conform_to_schema(
            df.withColumn("is_removed", is_removed), self._change_schema
        )
        snapshot_commits, change_commits = self._current_partitions()
        if not snapshot_commits:
            self.replace(commit, self._standing(changes))
        elif len(change_commits) >= self.changes_per_snapshot and self._is_worn(
            snapshot_commits, change_commits
        ):
            changes = materialize(changes)
            self.replace(
                commit,
                self._standing(changes).unionByName(
                    self._untouched(self.read(), changes)
                ),
            )
        else:
            self._write(changes, f"{self.name}/changes", commit)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest committed state or, given ``near``, a small superset of rows matching its lookup values."""
        snapshot_commits, change_commits = self._current_partitions()
        base_df, changes = self._layers(
            snapshot_commits, change_commits, self._slots(near)
        )
        if not (change_commits and self.marks_new):
            return self._overlaid(base_df, changes, change_commits)
        needs_merge = " OR ".join(
            ["is_new IS NOT TRUE", *[f"{name} IS NULL" for name in self.key]]
        )
        merge_filter = KeyBitmapFilter(changes.filter(needs_merge), self.key)
        unchanged_df = merge_filter.others(base_df.unionByName(self._standing(changes)))
        return unchanged_df.unionByName(
            self._overlaid(
                merge_filter.matches(base_df),
                merge_filter.matches(changes),
                change_commits,
            )
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read a small superset of the rows matching ``keys_df``. The rest are filtered out before any shuffle."""
        snapshot_commits, change_commits = self._current_partitions()
        if not snapshot_commits:
            return self.read()
        snapshot_and_changes = self._layers(
            snapshot_commits, change_commits, self._slots(keys_df)
        )
        return self._overlaid(
            *map(KeyBitmapFilter(keys_df, self.key).matches, snapshot_and_changes),
            change_commits,
        )

    def _overlaid(
        self, base_df: DataFrame, changes: DataFrame, change_commits: list[str]
    ) -> DataFrame:
        if not change_commits:
            return base_df
        latest_changes = changes
        if len(change_commits) > 1:
            commit_rank = F.dense_rank().over(
                Window.partitionBy(order_keys_model_first(self.key)).orderBy(
                    F.desc("commit")
                )
            )
            latest_changes = changes.withColumn("age", commit_rank).filter("age = 1")
        return self._standing(latest_changes).unionByName(
            self._untouched(base_df, changes)
        )

    def _layers(
        self,
        snapshot_commits: list[str],
        change_commits: list[str],
        bucket_filter: Column | None = None,
    ) -> tuple[DataFrame, ...]:
        return (
            self._read(
                f"{self.name}/snapshots", snapshot_commits, self.schema, bucket_filter
            ),
            self._read(
                f"{self.name}/changes",
                change_commits,
                f"{self._change_schema}, commit string",
                bucket_filter,
            ),
        )

    def _is_worn(self, snapshot_commits: list[str], change_commits: list[str]) -> bool:
        snapshot_bytes, change_bytes = map(
            stored_bytes, self._layers(snapshot_commits, change_commits)
        )
        return 4 * change_bytes >= snapshot_bytes

    @property
    def _change_schema(self) -> str:
        flag_schema = (
            "is_removed boolean, is_new boolean"
            if self.marks_new
            else "is_removed boolean"
        )
        return f"{self.schema}, {flag_schema}"

    def _current_partitions(self) -> tuple[list[str], list[str]]:
        snapshot_commits = self.ledger.partitions(f"{self.name}/snapshots")[-1:]
        change_commits = (
            self.ledger.partitions(f"{self.name}/changes") if snapshot_commits else []
        )
        return snapshot_commits, [
            commit for commit in change_commits if commit > snapshot_commits[0]
        ]

    def _standing(self, changes: DataFrame) -> DataFrame:
        return changes.filter("NOT is_removed").select(*column_names(self.schema))

    def _untouched(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        key_cols = list(self.key)
        changed_keys = changes.select(*self.key)
        if self.day is None or is_broadcastable(changes):
            return base_df.join(changed_keys, key_cols, "left_anti")
        in_date_range = (
            F.col(self.day)
            .between(*get_date_bounds(changes, self.day))
            .eqNullSafe(True)
        )
        return (
            base_df.filter(in_date_range)
            .join(changed_keys, key_cols, "left_anti")
            .unionByName(base_df.filter(~in_date_range))
        )


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types."""
    columns = (column.split(maxsplit=1) for column in schema.split(", "))
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns]
    )
