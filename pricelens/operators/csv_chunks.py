"""Split CSV files of any size into records, using multiple tasks per file.

A task that starts in the middle of a file can't know whether it is inside a quoted field. So each chunk of lines is
first summarized for both cases, the quote state is propagated through the file, and only then are the chunks split.
The few records that span chunk boundaries are reassembled afterwards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.csv_text import split_csv_records, has_unclosed_quote
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import broadcast_if_small, decode_file_uri

CHUNK_BYTES = 1024 * 1024

# A chunk is identified by its file, the start of its input split, and its sequence number within the task.
_CHUNK_KEY = ["file_path", "range_start", "chunk_no"]
_BYTE_ORDER_MARK_BYTES = 3


def parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``sources.deliveries.read_csv_lines`` into the same rows as ``records_of_texts``."""
    chunks = materialize(_group_lines_into_chunks(lines))
    quote_states = broadcast_if_small(materialize(_propagate_quote_state(chunks)))
    complete_records = _split_chunk_records(
        chunks.join(quote_states, _CHUNK_KEY)
    ).filter("NOT is_fragment")
    fragments = _split_chunk_records(
        chunks.join(quote_states.filter("starts_inside OR ends_inside"), _CHUNK_KEY)
    ).filter("is_fragment")
    ordered = F.sort_array(F.collect_list(F.struct("range_start", "chunk_no", "line")))
    merged = fragments.groupBy("file_path", "is_cut", "line_no").agg(
        F.array_join(ordered["line"], "").alias("line")
    )
    return (
        complete_records.select(merged.columns)
        .union(merged)
        .withColumn("file_id", F.xxhash64("file_path"))
    )


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines of a split into a ``text`` of about ``CHUNK_BYTES``, without the final newline."""
    chunk_bytes = CHUNK_BYTES

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_chunk_no = 0
        for batch in filter(len, batches):
            is_boundary = (
                np.diff(
                    np.cumsum(pc.binary_length(batch["line"]).to_numpy()) // chunk_bytes
                )
                > 0
            )
            for column in (batch["address"], batch["range_start"]):
                is_boundary |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                    zero_copy_only=False
                )
            starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
            contents = pc.binary_join(
                pa.ListArray.from_arrays([*starts, len(batch)], batch["line"]), b"\n"
            )
            chunk_batch = (
                batch.drop_columns("line")
                .take(starts)
                .append_column("content", contents)
            )
            yield chunk_batch.append_column(
                "chunk_no", pa.array(next_chunk_no + np.arange(len(starts)))
            )
            next_chunk_no += len(starts)

    schema = "address string, file_size bigint, range_start bigint, content binary, chunk_no bigint"
    return lines.mapInArrow(build_chunks, schema).select(
        decode_file_uri(F.col("address")).alias("file_path"),
        "file_size",
        "range_start",
        "chunk_no",
        (F.length("content") + 1).alias("n_bytes"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )


def _propagate_quote_state(chunks: DataFrame) -> DataFrame:
    """Compute whether each chunk starts and ends inside quotes, and how many of the file's records end before it.

    A chunk either resets the quote state to a fixed value, preserves it, or toggles it. Its end state is
    therefore the state at the last reset, inverted once for each toggle since.
    """

    def summarize(records: Column) -> Column:
        is_open = has_unclosed_quote(F.element_at(records, -2)).cast("int")
        return F.struct(
            is_open.alias("is_open"), (F.size(records) - 1 - is_open).alias("n_ended")
        )

    cases = F.array(
        *[
            split_csv_records(F.concat(F.lit(quote), "text", F.lit("\n")))
            for quote in ("", '"')
        ]
    )
    summaries = materialize(
        chunks.select(
            *_CHUNK_KEY,
            "file_size",
            "n_bytes",
            F.transform(cases, summarize).alias("cases"),
        )
    )

    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("range_start", "chunk_no")
    from_outside, from_inside = (F.col("cases")[case]["is_open"] for case in (0, 1))
    n_toggles = F.count_if(from_outside > from_inside).over(running_window)
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")),
        ignorenulls=True,
    ).over(running_window)
    n_ended = F.col("cases")[F.col("starts_inside").cast("int")]["n_ended"]
    # The reader strips any byte order mark, and n_bytes counts a newline for every line, even an unterminated last one.
    lacks_final_newline = (
        F.pmod(
            F.sum("n_bytes").over(file_window) - F.col("file_size"),
            F.lit(_BYTE_ORDER_MARK_BYTES),
        )
        == 1
    )
    return (
        summaries.withColumn("flips", n_toggles)
        .withColumn("ends_inside", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 1)
        .withColumn(
            "starts_inside", F.lag("ends_inside", 1, False).over(running_window)
        )
        .select(
            *_CHUNK_KEY,
            "starts_inside",
            "ends_inside",
            (F.sum(n_ended).over(running_window) - n_ended).alias("n_before"),
            lacks_final_newline.alias("is_cut"),
            F.lead("chunk_no").over(running_window).isNull().alias("is_last"),
        )
    )


def _split_chunk_records(chunks: DataFrame) -> DataFrame:
    """Split chunks with a known quote state into records, prepending a quote to those that start inside quotes."""
    prefix = F.when(F.col("starts_inside"), '"').otherwise("")
    suffix = F.when(F.col("is_cut") & F.col("is_last"), "").otherwise("\n")
    split_chunks = chunks.withColumn(
        "records", split_csv_records(F.concat(prefix, "text", suffix))
    ).drop("text")
    with_last_index = split_chunks.withColumn("last", F.size("records") - 2)
    exploded = with_last_index.select(
        "*", F.posexplode_outer("records").alias("at", "line")
    )
    is_continuation = F.col("starts_inside") & (F.col("at") == 0)
    return exploded.filter("at <= last").select(
        *_CHUNK_KEY,
        "is_cut",
        (F.col("n_before") + F.col("at") + 1).alias("line_no"),
        F.when(is_continuation, F.substr("line", F.lit(2)))
        .otherwise(F.col("line"))
        .alias("line"),
        (
            is_continuation | (F.col("ends_inside") & (F.col("at") == F.col("last")))
        ).alias("is_fragment"),
    )
