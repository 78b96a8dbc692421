"""Fetch pages over HTTP from the executors, with retries and rate limiting."""

import random
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.schema import MIN_HTTP_ERROR_STATUS
from pricelens.sources.scratch import materialize

ATTEMPT_SCHEMA = "attempt int, fetched_at timestamp, status int, error string, html string, is_last boolean"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. Respects the executor's proxy environment variables."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP address")
    try:
        response = urlopen(
            Request(url, headers={"User-Agent": "pricelens"}), timeout=timeout
        )
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpClient:
    """A rate-limited HTTP client with retries. Times are in seconds; ``get`` is pluggable, e.g. to use a browser."""

    tries: int = 5
    timeout: float = 10
    retry_pause: float = 5
    request_pause: tuple[float, float] = (4, 8)
    connections_per_website: int = 3
    get: Callable[[str, float], tuple[int, str]] = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and return one row per attempt; only the last attempt includes the HTML.

        The result is materialized eagerly so that downstream recomputation never refetches a page.
        """
        schema = StructType([*requests.schema, *StructType.fromDDL(ATTEMPT_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in (row for batch in batches for row in batch.to_pylist()):
                attempts = [
                    request | attempt for attempt in self.attempts(request["url"])
                ]
                yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

        connection_id = F.pmod(F.xxhash64("url"), F.lit(self.connections_per_website))
        num_partitions = max(
            requests.sparkSession.sparkContext.defaultParallelism,
            self.connections_per_website,
        )
        return materialize(
            requests.repartition(num_partitions, "website", connection_id).mapInArrow(
                fetch_partition, schema
            )
        )

    def attempts(self, url: str) -> Iterator[dict]:
        """Yield one record per attempt, retrying until the status is below 400 or ``tries`` is exhausted."""
        for attempt in range(1, self.tries + 1):
            time.sleep(
                random.uniform(*self.request_pause)
                if attempt == 1
                else self.retry_pause
            )
            try:
                status, html = self.get(url, self.timeout)
                error = f"status {status}" if status >= MIN_HTTP_ERROR_STATUS else None
            except (OSError, HTTPException, LookupError, ValueError) as exc:
                status, html, error = None, None, f"{type(exc).__name__}: {exc}"
            is_last = error is None or attempt == self.tries
            yield {
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
                "status": status,
                "error": error,
                "html": html if is_last else None,
                "is_last": is_last,
            }
            if is_last:
                return
