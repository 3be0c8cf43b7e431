"""Tests for API ingestion. No server is started: the service, its URL and its credentials are fake."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from collections import Counter
from urllib.parse import parse_qsl, urlsplit

import pytest

from filmstrata.plans.extract import capture_service, extract
from filmstrata.sources.lake import Lake
from filmstrata.sources.pages import read_pages
from filmstrata.sources.service import (
    PagedSource,
    Response,
    RetryPolicy,
    Service,
    ServiceError,
    send_http,
)
from tests.support import collect_sorted

NO_WAIT = RetryPolicy(first_wait_seconds=0)


def make_id_fetcher(total, failures=None, largest_page=1000, announced=None):
    """Return a page fetcher for ids 1 to ``total`` that first replays the ``failures`` listed for each offset."""
    request_counts = Counter()

    def fetch(offset, limit):
        request_counts[offset] += 1
        failure_responses = (failures or {}).get(offset, [])
        if request_counts[offset] <= len(failure_responses):
            return failure_responses[request_counts[offset] - 1]
        data = [
            {"id": index + 1, "name": "A"}
            for index in range(total)[offset : offset + min(limit, largest_page)]
        ]
        return Response(
            200,
            json.dumps(
                {
                    "data": data,
                    "pagination": {"total": (announced or {}).get(offset, total)},
                }
            ),
        )

    return fetch


def read_ids(spark, fetcher):
    return collect_sorted(
        PagedSource(fetcher, "/numbers", NO_WAIT, page_size=10).read(spark, "id int")
    )


def test_transient_failures_are_retried_three_times(spark):
    failures = {0: [Response(429)], 20: [Response(500), Response(None), Response(504)]}
    attempts = {0: 2, 10: 1, 20: 4}
    assert read_ids(spark, make_id_fetcher(25, failures)) == [
        (n + 1, n // 10 * 10, attempts[n // 10 * 10]) for n in range(25)
    ]


@pytest.mark.parametrize(
    "failures",
    [
        {10: [Response(503)] * 4},
        {0: [Response(404)]},
        {20: [Response(200, '{"data": [')]},
        {10: [Response(200, '{"data": [], "pagination": {"total": 25}}')]},
        {0: [Response(200, '{"data": [], "pagination": {"total": 25}}')]},
        {0: [Response(200, '{"data": [{"id": 1}]}', "</numbers?offset=0>")]},
    ],
    ids=[
        "four failures",
        "no retry",
        "cut off",
        "empty page",
        "empty first page",
        "no total and a looping link",
    ],
)
def test_incomplete_collection_raises_service_error(spark, failures):
    with pytest.raises(ServiceError):
        read_ids(spark, make_id_fetcher(25, failures))


@pytest.mark.parametrize(
    ("total", "options"),
    [(0, {}), (10, {}), (25, {"largest_page": 4}), (45, {"announced": {0: 15}})],
    ids=["empty", "one full page", "smaller pages than asked for", "grows meanwhile"],
)
def test_reads_each_record_exactly_once(spark, total, options):
    assert [
        row[0] for row in read_ids(spark, make_id_fetcher(total, **options))
    ] == list(range(1, total + 1))


def test_fetches_records_missing_from_short_page(spark):
    fetcher = make_id_fetcher(35)
    rows = read_ids(
        spark, lambda offset, limit: fetcher(offset, 4 if offset == 10 else limit)
    )
    assert [row[0] for row in rows] == list(range(1, 36))


def test_follows_next_links_when_total_is_missing(spark):
    def fetch_with_links(offset, limit):
        """Serve an empty first page, then the records at offsets 3 to 59 in pages of varying size."""
        end = min(offset + limit - offset % 3 * (limit > 2), 60) if offset else 3
        data = [{"id": index} for index in range(offset or end, end)]
        return Response(
            200,
            json.dumps({"data": data}),
            f'</numbers?offset={end}>; rel="next"' if end < 60 else None,
        )

    assert [row[0] for row in read_ids(spark, fetch_with_links)] == list(range(3, 60))


def test_resumed_capture_fetches_only_missing_pages(spark, tmp_path):
    def capture_delivered_offsets(failures):
        source = PagedSource(
            make_id_fetcher(65, failures),
            "/numbers",
            NO_WAIT,
            page_size=10,
            pages_per_wave=3,
        )
        return collect_sorted(
            read_pages(source.capture(spark, "run", str(tmp_path)))
            .filter("delivered")
            .select("page_offset")
        )

    assert capture_delivered_offsets(
        {10: [Response(404)], 30: [Response(503)] * 4}
    ) == [(0,), (20,)]
    assert capture_delivered_offsets({}) == [(offset,) for offset in range(0, 65, 10)]
    fetches_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert (
        fetches_df.count() == fetches_df.select("fetch_id").distinct().count() == 7 + 5
    )


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    assert len(list(RetryPolicy().attempts(lambda: Response(503)))) == 4
    assert delays == [1, 2, 4]


@pytest.mark.parametrize(
    "ratings",
    [
        make_id_fetcher(0, {0: [Response(503)] * 4}),
        make_id_fetcher(0, announced={0: 5000}),
    ],
    ids=["given up", "fewer than announced"],
)
def test_authenticated_run_is_captured_and_extracted(spark, tmp_path, ratings):
    fetchers = {
        "genres": make_id_fetcher(2500),
        "movies": make_id_fetcher(1),
        "ratings": ratings,
    }

    def transport(request):
        url = urlsplit(request.full_url)
        if request.get_method() == "POST":
            is_valid_login = url.path == "/auth" and json.loads(request.data) == {
                "username": "someone",
                "password": "made-up",
            }
            return (
                Response(200, '{"access_token": "made-up-token"}')
                if is_valid_login
                else Response(401)
            )
        if request.get_header("Authorization") != "Bearer made-up-token":
            return Response(401)
        return fetchers[url.path.rpartition("/")[2]](
            **{name: int(value) for name, value in parse_qsl(url.query)}
        )

    service = Service("http://movies.invalid/", transport, NO_WAIT)
    with pytest.raises(ServiceError, match="401"):
        service.sign_in("someone", "wrong")
    authenticated_service = service.sign_in("someone", "made-up")
    assert "made-up" not in repr(authenticated_service)

    lake = Lake(spark, str(tmp_path))
    manifests = extract(capture_service(authenticated_service, lake), lake)
    assert [
        (
            manifest.dataset,
            manifest.status,
            manifest.records_valid,
            manifest.records_invalid,
        )
        for manifest in manifests
    ] == [
        ("genres", "success", 2500, 0),
        ("movies", "partial", 0, 1),
        ("ratings", "failed", 0, 0),
    ]


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (
            urllib.response.addinfourl(
                io.BytesIO("é".encode()), {"Link": "<x>"}, "", 200
            ),
            Response(200, "é", "<x>"),
        ),
        (urllib.error.HTTPError("", 503, "", {}, None), Response(503)),
        (TimeoutError(), Response(None)),
    ],
)
def test_send_http_maps_outcomes_to_responses(monkeypatch, outcome, expected):
    def urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert send_http(urllib.request.Request("http://movies.invalid")) == expected
