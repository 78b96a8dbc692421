"""Helpers for processing text in size-limited batches on Python workers."""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already configured, and return ``docs`` unchanged.

    Several copies of each batch are held off-heap, so Spark's default size uses hundreds of megabytes per task.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    return docs


def release_free_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_batches(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive batches, with nulls as empty strings. A text over ``max_bytes`` gets its own batch."""
    texts = texts.fill_null("")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        batch_size = max(1, min(rows_within_limit, max_rows or rows_within_limit))
        yield texts.slice(start, batch_size)
        start += batch_size


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Split on ASCII whitespace and return the vocabulary and each text's word indices into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = parts.offsets.to_numpy()[1:-1]
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), offsets - np.searchsorted(empty_indices, offsets)
    )
