"""Read input tables as streams and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pricelens.schema import TABLE_SCHEMAS
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.ledger import Ledger
from pricelens.sources.scratch import resolve_output_folder, short_lived_scratch
from pricelens.sources.tables import InputError, empty_table, load_table, table_path

# Maximum files per micro-batch, which limits the work lost to a failure while processing a backlog.
FILES_PER_BATCH = 10_000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and future files of an input table. Its directory may initially be empty."""
    path = table_path(data_dir, name)
    if StoragePath(spark, path).is_file():
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(_load_existing_rows(spark, data_dir, name).schema)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int, output_dir: str
) -> DataFrame:
    """Stream a table like ``read_table_stream``, splitting existing rows into about ``n_batches`` micro-batches.

    A single-file table is range-partitioned by its first column, the row ID, and staged under ``replay/``.
    If the file is replaced, the next run ingests only the rows with new IDs.
    """
    source_df = _load_existing_rows(spark, data_dir, name)
    if not StoragePath(spark, table_path(data_dir, name)).is_file():
        batch_size = (
            ceil(len(source_df.inputFiles()) / n_batches)
            if n_batches > 1
            else FILES_PER_BATCH
        )
        return read_table_stream(
            spark, data_dir, name, min(batch_size or 1, FILES_PER_BATCH)
        )
    replay_dir = f"{output_dir}/replay/{name}"
    id_column = source_df.columns[0]
    n_copies = sum(
        entry.startswith("copy-") for entry in StoragePath(spark, replay_dir).names()
    )
    files_per_batch = max(
        source_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    new_df = (
        source_df.join(
            spark.read.parquet(f"{replay_dir}/copy-*"), id_column, "left_anti"
        )
        if n_copies
        else source_df
    )
    if not n_copies or not new_df.isEmpty():
        with StoragePath(
            spark, f"{replay_dir}/copy-{n_copies}"
        ).drafted() as staging_path:
            new_df.repartitionByRange(
                n_batches * files_per_batch, id_column
            ).write.parquet(staging_path)
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(source_df.schema)
        .parquet(f"{replay_dir}/copy-*")
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate rows by key over the lifetime of the stream.

    Spark's stateful deduplication sends all rows for a key to one task, so duplicates within each Arrow
    batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


class StreamJob:
    """A streaming job whose output directory holds its checkpoint and the commit log for its tables."""

    def __init__(
        self, spark: SparkSession, name: str, output_dir: str | None, every: str | None
    ):
        self.ledger = Ledger(spark, resolve_output_folder(spark, output_dir))
        self._checkpoint = f"{self.ledger.root}/_checkpoint/{name}"
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        if (
            self.ledger.next_number()
            and not StoragePath(spark, self._checkpoint).exists()
        ):
            raise InputError(
                f"{self.ledger.root} holds another job's tables; a stream needs a folder of its own."
            )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[str, DataFrame], None],
        large_state: bool = False,
    ) -> None:
        """Call ``process_batch(commit, batch_df)`` with the new and updated rows of each micro-batch.

        Each batch is a single commit keyed by batch ID. If Spark replays a batch after a restart, the commit
        log determines whether to reapply it. With ``large_state``, state is stored off-heap.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self.ledger.next_number():
                # Force evaluation: stateful operators only save their state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_scratch(), self.ledger.commit(batch_id) as commit:
                process_batch(commit, batch_df)

        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self._checkpoint
        )
        with (
            _use_rocksdb_state_store(self.ledger.spark)
            if large_state
            else nullcontext()
        ):
            query = writer.trigger(**self._trigger).foreachBatch(commit_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _load_existing_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    location = StoragePath(spark, table_path(data_dir, name))
    if location.exists() and all(
        entry.startswith(("_", ".")) for entry in location.names()
    ):
        return empty_table(spark, TABLE_SCHEMAS[name])
    return load_table(spark, data_dir, name)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
