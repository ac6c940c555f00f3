"""Transports that map a DataFrame of requests to a DataFrame of responses.

A transport takes a DataFrame of distinct requests with a ``url`` column and adds ``fetched_at``, ``status``,
``content`` and ``error_text`` to each row. Failures are reported in ``error_text`` and never raised.
"""

import email.utils
import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from forecourt.operators.bulk import join_without_payload_shuffle
from forecourt.sources.store import TableStore
from forecourt.sources.tables import fetch_failure_reason, is_successful_fetch
from forecourt.workspace import materialize

Transport = Callable[[DataFrame], DataFrame]

_RESPONSE_FIELDS = [
    StructField("fetched_at", TimestampNTZType()),
    StructField("status", IntegerType()),
    StructField("content", BinaryType()),
    StructField("error_text", StringType()),
]
_RESPONSE_ARROW_TYPES = [pa.timestamp("us"), pa.int32(), pa.binary(), pa.string()]
_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}


class HttpResponse(NamedTuple):
    status: int
    content: bytes
    retry_after: float = 0


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> HttpResponse:
    """Send a single GET request. Raises if no response is received."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("only http and https links are followed")
    encoded_url = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    request = urllib.request.Request(encoded_url, headers={"User-Agent": "forecourt"})
    for name, value in headers.items():
        # Credentials must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return HttpResponse(response.status, response.read())
    except urllib.error.HTTPError as error:
        return HttpResponse(
            error.code,
            error.read(),
            parse_retry_after(error.headers.get("Retry-After", "")),
        )


def parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds. Returns 0 if invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    retry_at = email.utils.parsedate_tz(retry_after)
    return max(email.utils.mktime_tz(retry_at) - time.time(), 0) if retry_at else 0


@dataclass(frozen=True)
class HttpTransport:
    """Fetches URLs on the executors, with timeouts, retries and a cluster-wide rate limit.

    Requests are partitioned across ``connections`` tasks, each limited to its share of ``requests_per_second``,
    retries included. The default is enough tasks to sustain that rate with slow responses, capped at one per core.
    Retries honour ``Retry-After``. ``headers`` is called for every request, so credentials can be refreshed and
    never appear in a column.
    """

    requests_per_second: float = 1.0
    connections: int | None = None
    timeout_seconds: float = 30.0
    retries: int = 3
    backoff_seconds: float = 1.0
    headers: Callable[[], Mapping[str, str]] = dict
    send: Callable[[str, Mapping[str, str], float], HttpResponse] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *_RESPONSE_FIELDS])
        num_cores = requests.sparkSession.sparkContext.defaultParallelism
        num_tasks = self.connections or min(
            math.ceil(self.requests_per_second * self.timeout_seconds), num_cores
        )
        return requests.repartition(num_tasks, "url").mapInArrow(
            partial(self._fetch_batches, num_tasks), schema
        )

    def _fetch_batches(
        self, num_tasks: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Stagger the tasks' start times to avoid an initial burst of requests.
        rate_limiter = _rate_limit(
            TaskContext.get().partitionId() / self.requests_per_second,
            num_tasks / self.requests_per_second,
        )
        for batch in batches:
            column_names = [
                *batch.schema.names,
                *(field.name for field in _RESPONSE_FIELDS),
            ]
            for row_index, url in enumerate(batch.column("url").to_pylist()):
                result = self._fetch(url, rate_limiter)
                typed_values = zip(
                    [datetime.now(UTC).replace(tzinfo=None), *result],
                    _RESPONSE_ARROW_TYPES,
                )
                arrays = [
                    pa.array([value], data_type) for value, data_type in typed_values
                ]
                yield pa.record_batch(
                    [*batch.slice(row_index, 1).columns, *arrays], names=column_names
                )

    def _fetch(
        self, url: str, rate_limiter: Iterator[None]
    ) -> tuple[int | None, bytes | None, str | None]:
        retry_delay = 0.0
        for attempt in range(self.retries + 1):
            time.sleep(retry_delay)
            next(rate_limiter)
            retry_delay = self.backoff_seconds * 2**attempt
            try:
                response = self.send(url, self.headers(), self.timeout_seconds)
            except ValueError as error:
                return None, None, str(error)
            except (OSError, http.client.HTTPException) as error:
                result = None, None, f"no answer: {error}"
                continue
            result = (
                response.status,
                response.content,
                f"HTTP status {response.status}" if response.status >= 400 else None,
            )
            if response.status not in _RETRYABLE_STATUS_CODES:
                break
            retry_delay = max(retry_delay, response.retry_after)
        return result


def _rate_limit(initial_delay: float, interval: float) -> Iterator[None]:
    """Wait ``initial_delay`` seconds, then yield at most once every ``interval`` seconds."""
    time.sleep(initial_delay)
    while True:
        next_allowed_at = time.monotonic() + interval
        yield
        time.sleep(max(0.0, next_allowed_at - time.monotonic()))


@dataclass(frozen=True)
class ReplayTransport:
    """Replays responses from a log.

    The log must have one row per URL, with the request columns plus ``fetched_at``, ``status`` and ``content``.
    """

    log: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        log = self.log.select(*requests.columns, "fetched_at", "status", "content")
        matched_df = join_without_payload_shuffle(log, requests.select("url"), "url")
        unmatched_df = requests.join(log, "url", "left_anti")
        responses = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        return responses.select(
            *log.columns, fetch_failure_reason().alias("error_text")
        )


def fetch_missing(
    requests: DataFrame, transport: Transport, store: TableStore, instalments: int = 1
) -> DataFrame:
    """Return one stored response per distinct request, fetching only URLs with no cached successful response.

    Responses are persisted before they are read, because every action on a lazy plan would fetch them again. They
    are committed in ``instalments`` batches, so an interruption loses only the batch in progress. The ``replayed``
    column flags responses that came from a replay log.
    """
    schema = StructType([*requests.schema, *_RESPONSE_FIELDS]).add(
        "replayed", "boolean"
    )
    cached_responses = store.read("responses", schema).filter(is_successful_fetch())
    existing_partitions = set(store.parts("responses"))
    cached_urls = cached_responses.selectExpr("url", "true AS is_stored")
    flagged_requests = materialize(
        requests.join(cached_urls, "url", "left"), "requests"
    )
    pending_requests = flagged_requests.filter("is_stored IS NULL").select(
        *requests.columns
    )
    is_replay = F.lit(isinstance(transport, ReplayTransport))
    for batch_index in range(instalments):
        responses = transport(
            pending_requests.filter(
                F.pmod(F.xxhash64("url"), instalments) == batch_index
            )
        )
        with store.commit() as commit:
            commit.append("responses", responses.withColumn("replayed", is_replay))
    new_responses = store.read(
        "responses", partitions=store.parts("responses").keys() - existing_partitions
    )
    if not existing_partitions:
        return new_responses
    return new_responses.unionByName(
        join_without_payload_shuffle(
            cached_responses, flagged_requests.filter("is_stored").select("url"), "url"
        )
    )
