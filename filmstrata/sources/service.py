"""Parallel ingestion of paginated collections from the service API.

Following next links is sequential. Instead, page offsets are computed from the total in the first
response and fetched in parallel by Spark tasks. Short pages and next links identify any records
those offsets missed, which are fetched in subsequent waves (one round of parallel requests each).
The raw response of every attempt is persisted, so downstream steps never need to call the service again.
"""

from __future__ import annotations

import http.client
import json
import math
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.functions.json_values import ANY_STRING_LENGTH
from filmstrata.operators.frames import conform_to_schema, first_per_key, union_by_name
from filmstrata.operators.paging import MAX_PAGE_SIZE
from filmstrata.session import (
    materialize,
    new_scratch_path,
    scratch_scope,
    register_pickle_by_value,
)
from filmstrata.sources.files import HadoopFileSystem, create_empty_table, read_parquet
from filmstrata.sources.pages import (
    FETCH_SCHEMA,
    parse_next_offset,
    explode_page_records,
    read_pages,
    record_to_json,
    compute_traversal_totals,
)

# HTTP status codes for transient failures: throttling and server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)
AUTH_PATH = "/auth"
TIMEOUT_SECONDS = 5

CAPTURE_SCHEMA = f"{FETCH_SCHEMA}, attempt int, page_limit int"
_LEDGER_SCHEMA = "page_offset bigint, page_limit int, attempts int, record_count int, total bigint, link bigint"

# Limits the number of pages to refetch when an executor is lost.
_PAGES_PER_TASK = 500

# Fetch IDs are derived from page offsets so that ingestion order matches collection order.
_FETCH_IDS_PER_PAGE = 1000

# Stop after this many waves if the service keeps returning next links without records; the run then fails.
_MAX_EMPTY_WAVES = 8


class ServiceError(RuntimeError):
    """Raised when authentication fails or the service returns an incomplete collection."""


class Response(NamedTuple):
    """An HTTP response from the service. ``status`` is None after a timeout or connection error."""

    status: int | None
    body: str | None = None
    next_link: str | None = None


PageFetcher = Callable[[int, int], Response]
"""Fetches the page at (offset, limit). Runs in Spark tasks, so it must be picklable."""

Transport = Callable[[urllib.request.Request], Response]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for transient failures, with exponential backoff."""

    retries: int = 3
    first_wait_seconds: float = 1.0

    def attempts(self, send_request: Callable[[], Response]) -> Iterator[Response]:
        """Yield each attempt's response until one is non-retryable or retries are exhausted."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            response = send_request()
            yield response
            if response.status is not None and response.status not in RETRY_STATUSES:
                return


def send_http(request: urllib.request.Request) -> Response:
    """Send a request with urllib. This is the default transport."""
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return Response(
                response.status,
                response.read().decode(errors="replace"),
                response.headers.get("Link"),
            )
    except urllib.error.HTTPError as error:
        return Response(error.code)
    except (OSError, http.client.HTTPException):
        return Response(None)


@dataclass(frozen=True)
class Service:
    """Client for the movie service at ``base_url``. Executors receive only the token, never the password."""

    base_url: str
    transport: Transport = send_http
    retry: RetryPolicy = RetryPolicy()
    token: str | None = field(default=None, repr=False)

    def sign_in(self, username: str, password: str) -> Service:
        """Authenticate and return a copy of this client with a bearer token."""
        credentials = json.dumps({"username": username, "password": password}).encode()
        request = urllib.request.Request(
            self._url(AUTH_PATH), credentials, {"Content-Type": "application/json"}
        )
        *_, response = self.retry.attempts(partial(self.transport, request))
        if response.status != 200:
            raise ServiceError(
                f"sign-in at {self.base_url} failed with status {response.status}"
            )
        return replace(self, token=json.loads(response.body)["access_token"])

    def fetcher(self, endpoint: str) -> PageFetcher:
        return partial(self._get_page, endpoint)

    def _get_page(self, endpoint: str, offset: int, limit: int) -> Response:
        url = f"{self._url(endpoint)}?{urlencode({'limit': limit, 'offset': offset})}"
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        return self.transport(request)

    def _url(self, path: str) -> str:
        return self.base_url.rstrip("/") + path


@dataclass(frozen=True)
class PagedSource:
    """A paginated collection read through a page fetcher.

    ``connections`` limits concurrent requests. An interrupted job loses at most one wave of pages.
    """

    fetcher: PageFetcher
    endpoint: str
    retry: RetryPolicy = RetryPolicy()
    page_size: int = MAX_PAGE_SIZE
    connections: int | None = None
    pages_per_wave: int = 1_000_000

    def capture(self, spark: SparkSession, run_id: str, output_dir: str) -> DataFrame:
        """Fetch all pages into ``output_dir`` in waves and return one row per attempt.

        The remaining record count is recomputed from the last page after each wave, so a collection
        that grows during the run is fetched in full. Without a total, the wave size doubles while the
        last page has a next link. Gaps left by short pages are fetched in the next wave. Pages that
        ultimately fail are recorded as failures. A rerun keeps the completed waves, retries their
        failed pages, and resumes.
        """
        wave_dirs = [
            p.removesuffix("/_SUCCESS")
            for p in HadoopFileSystem(spark).glob(f"{output_dir}/*/_SUCCESS")
        ]
        with scratch_scope(spark):
            ledger = self._ledger(spark, wave_dirs)
            pending = (
                ledger.where("record_count is null")
                if wave_dirs
                else self._pages(spark, range(1), self.page_size)
            )
            record_counts = []
            while True:
                if page_count := pending.count():
                    wave_dirs.append(f"{output_dir}/{uuid.uuid4().hex}")
                    self._fetch(pending, page_count, run_id).write.parquet(
                        wave_dirs[-1]
                    )
                    ledger = self._ledger(spark, wave_dirs[-1:], ledger)
                pending, record_count = self._next_wave(ledger)
                record_counts.append(record_count)
                if (
                    record_counts.count(record_count) > _MAX_EMPTY_WAVES
                    or pending.isEmpty()
                ):
                    return read_parquet(spark, CAPTURE_SCHEMA, *wave_dirs)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return the full collection parsed with ``schema``, plus ``page_offset`` and ``attempts`` columns.

        Raises `ServiceError` if the record count differs from the total reported by the service.
        """
        pages = read_pages(self.capture(spark, "", new_scratch_path(spark, "capture")))
        *_, failed_pages, received, expected, is_complete = compute_traversal_totals(
            pages
        ).first()
        if not is_complete:
            raise ServiceError(
                f"{self.endpoint}: {received} of {expected} records, {failed_pages} pages given up"
            )
        parsed_record = from_json(
            record_to_json(), schema, {"mode": "FAILFAST", **ANY_STRING_LENGTH}
        )
        records = explode_page_records(pages).withColumn("typed", parsed_record)
        return records.select(
            "typed.*", "page_offset", col("attempt").alias("attempts")
        )

    @staticmethod
    def _ledger(
        spark: SparkSession, wave_dirs: list[str], *previous_ledgers: DataFrame
    ) -> DataFrame:
        """Build one metadata row per page, reusing previous ledgers to avoid reparsing response bodies."""
        if not wave_dirs:
            return create_empty_table(spark, _LEDGER_SCHEMA)
        fetches = read_parquet(spark, CAPTURE_SCHEMA, *wave_dirs)
        attempts = fetches.groupBy("page_offset").agg(
            F.max("attempt").alias("attempts")
        )
        pages = conform_to_schema(
            read_pages(fetches).withColumn("link", parse_next_offset()), _LEDGER_SCHEMA
        ).drop("attempts")
        entries = union_by_name(
            [pages.join(attempts, "page_offset"), *previous_ledgers]
        )
        return materialize(
            first_per_key(entries, ["page_offset"], [desc("attempts")]), "page-ledger"
        )

    @staticmethod
    def _pages(spark: SparkSession, offsets: range, limit: int) -> DataFrame:
        pages = spark.range(offsets.start, offsets.stop, offsets.step).toDF(
            "page_offset"
        )
        return pages.withColumns({"page_limit": lit(limit), "attempts": lit(0)})

    def _next_wave(self, ledger: DataFrame) -> tuple[DataFrame, int]:
        """Return the next pages to fetch, including gaps, and the number of records received so far."""
        offset = col("page_offset")
        count = col("record_count")
        next_by_count = when(
            (count > 0) & (offset + count < col("total")), offset + count
        )
        next_by_link = when(count.isNotNull() & (col("link") > offset), col("link"))
        ledger = ledger.withColumn("next", least(next_by_count, next_by_link))
        last, first_page_size, page_count, record_count = ledger.agg(
            max_by(struct("*"), offset),
            min_by(count, offset),
            F.count("*"),
            F.sum(count),
        ).first()

        gap_size = (offset + col("page_limit") - col("next")).cast("int")
        gaps = ledger.where(
            (offset < last.page_offset) & (col("next") < offset + col("page_limit"))
        )
        gaps = gaps.select(
            col("next").alias("page_offset"),
            gap_size.alias("page_limit"),
            lit(0).alias("attempts"),
        )
        pending = gaps.join(ledger.select("page_offset"), "page_offset", "left_anti")
        if last.next is not None:
            # Infer the service's effective page size from the first page.
            step = first_page_size or self.page_size
            end = (
                last.next + step * page_count
                if last.total is None
                else max(last.total, last.next + 1)
            )
            offsets = range(last.next, end, step)[: self.pages_per_wave]
            pending = pending.unionByName(
                self._pages(ledger.sparkSession, offsets, step)
            )
        return pending, record_count

    def _fetch(self, pending: DataFrame, page_count: int, run_id: str) -> DataFrame:
        register_pickle_by_value(__name__)
        schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))
        fetcher = self.fetcher
        retry = self.retry
        endpoint = self.endpoint

        def fetch_page(
            page_offset: int, page_limit: int, attempts: int
        ) -> Iterator[dict[str, object]]:
            responses = retry.attempts(partial(fetcher, page_offset, page_limit))
            for attempt, response in enumerate(responses, attempts + 1):
                yield {
                    "fetch_id": page_offset * _FETCH_IDS_PER_PAGE + attempt,
                    "run_id": run_id,
                    "endpoint": endpoint,
                    "shard": 0,
                    "page_offset": page_offset,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "http_status": response.status,
                    "next_link": response.next_link,
                    "body": response.body,
                    "attempt": attempt,
                    "page_limit": page_limit,
                }

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(list(fetch_page(**page)), schema)

        num_tasks = max(
            pending.sparkSession.sparkContext.defaultParallelism,
            math.ceil(page_count / _PAGES_PER_TASK),
        )
        repartitioned = pending.repartition(
            min(self.connections or num_tasks, page_count), "page_offset"
        )
        return repartitioned.select("page_offset", "page_limit", "attempts").mapInArrow(
            fetch_pages, CAPTURE_SCHEMA
        )
