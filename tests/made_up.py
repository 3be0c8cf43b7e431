"""Generators for small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import Fetch, make_page_body

LARGE_ID = 2**62 + 1
MOVIE_IDS = [-3, *range(1, 14), LARGE_ID]
USER_IDS = [-1, *range(1, 14), LARGE_ID + 2]
GENRES = [
    (1, "Noir"),
    (2, "Sailor's Yarn"),
    (3, "Féerie 🏮"),
    (10, "x" * 20),
    (LARGE_ID, "Unused"),
]

# Covers ties, gaps of exactly and just over 30 minutes, a time in New York's DST gap, and extreme years.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 0),
    datetime(2024, 3, 10, 3, 30, 0, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 11, 3, 1, 30, 7, 120000),
    datetime(2025, 2, 1, 1, 59, 58, 500000),
    datetime(1969, 12, 31, 23, 45, 1),
    datetime(1500, 6, 1, 0, 0, 2),
    datetime(9999, 12, 31, 20, 0, 3),
]

RUNS = [
    (
        "001",
        date(2025, 2, 1),
        datetime(2025, 2, 1, 1),
        datetime(2025, 2, 1, 2),
        "success",
    ),
    (
        "007",
        date(2025, 2, 1),
        datetime(2025, 2, 1, 2),
        datetime(2025, 2, 1, 3),
        "partial",
    ),
    (
        "a/b c=%:",
        date(2025, 2, 2),
        datetime(2025, 2, 2, 2),
        datetime(2025, 2, 2, 3),
        "success",
    ),
    ("b-empty", date(2025, 2, 3), datetime(2025, 2, 3, 2), None, "success"),
    ("c-failed", date(2025, 2, 4), datetime(2025, 2, 4, 2), None, "failed"),
    (
        "0100",
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3),
        "partial",
    ),
    ("z-killed", date(2025, 4, 1), datetime(2025, 4, 1, 2), None, "failed"),
]
LOADABLE_RUN = "0100"
DIRTY_RUNS = ["001", "007", "a/b c=%:", "c-failed", "z-killed", "unlogged"]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "ingest_runs": RUNS,
        "api_requests": _make_requests(rng),
        "api_pages": _pages(rng),
        **_make_csv_exports(rng),
        **_make_bronze_tables(rng),
        **_make_warehouse_tables(rng),
    }


def _random_rating(rng: random.Random) -> Decimal:
    return Decimal(rng.choice(["0.0", "0.5", "2.3", "3.0", "4.5", "5.0"]))


def _make_distinct_ratings(
    rng: random.Random, movie_ids: list[int], fraction: float
) -> list[tuple]:
    pairs = [
        (user, movie)
        for user in USER_IDS
        for movie in movie_ids
        if movie == 1 or rng.random() < fraction
    ]
    return [(*pair, _random_rating(rng), rng.choice(TIMES)) for pair in pairs]


def _make_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    movies = [
        (
            movie_id,
            f"Film {movie_id}",
            rng.choice(
                [
                    None,
                    date(1995, 10, 30),
                    date(2011, 12, 30),
                    date(1, 1, 1),
                    date(9999, 12, 31),
                ]
            ),
            rng.choice([None, "", " ", "en", "EN", "en ", "ALL", "ÉS"]),
            rng.choice([None, "", 'Line\nbreak, "quote" and \\', "Ваздро 🎞"]),
            rng.choice([None, 0, -5, 7, 2**53 + 1, 2**63 - 1]),
        )
        for movie_id in MOVIE_IDS
        if movie_id not in (11, 12)
    ]
    bridge_rows = [
        (movie, genre)
        for movie in MOVIE_IDS[1:]
        for genre in (1, 2, 3, 10, 99)
        if rng.random() < 0.45
    ]
    return {
        "dim_genre": GENRES,
        "dim_movie": [
            *movies,
            (20, "Twin", None, None, None, None),
            (21, "Twin", None, None, None, None),
        ],
        "bridge_movie_genre": bridge_rows,
        "fact_rating": _make_distinct_ratings(rng, MOVIE_IDS, 0.65),
    }


def _make_bronze_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_genre_list(*pairs: tuple | None) -> list[dict | None]:
        return [pair and {"id": pair[0], "name": pair[1]} for pair in pairs]

    genre_lists = [
        None,
        [],
        make_genre_list(None),
        make_genre_list((1, "a"), (1, "b"), (None, "c")),
        make_genre_list((10, None), (2, "d")),
    ]
    release_dates = [
        None,
        "",
        "1987",
        "2001-02-30",
        " 1995-10-30",
        "1995-10-30\n",
        "0000-01-01",
        *["1995-10-30", "0001-01-01"] * 3,
    ]
    genres = [
        (run, *rng.choice([*GENRES, (1, None), (4, "y" * 21), (5, "Noir")]))
        for run in DIRTY_RUNS
        for _ in range(6)
    ]
    movies = [
        (
            run,
            rng.choice([*MOVIE_IDS, *range(30, 60)]),
            rng.choice(
                [
                    None,
                    "",
                    " ",
                    "Film 1",
                    " film  1 ",
                    "Film 2",
                    "É",
                    "é",
                    "t" * 201,
                    *map("Film {}".format, range(3, 14)),
                ]
            ),
            rng.choice(release_dates),
            rng.choice([None, "", "en", "l" * 51]),
            rng.choice([None, "", "Ваздро\n🎞"]),
            rng.choice([None, -1, 2**53 + 1]),
            rng.choice(
                [*genre_lists, make_genre_list((77, "unknown"), (77, "unknown"))]
            ),
        )
        for run in DIRTY_RUNS
        for _ in range(30)
    ]
    ratings = [
        (
            run,
            rng.choice([-1, 0, 1, 2]),
            rng.choice([None, *USER_IDS[:5]]),
            rng.choice([None, 404, *MOVIE_IDS]),
            rng.choice(
                [None, Decimal("-0.5"), Decimal("9.9"), *[_random_rating(rng)] * 6]
            ),
            rng.choice([None, *TIMES]),
        )
        for run in DIRTY_RUNS
        for _ in range(70)
    ]
    loadable_movie_ids = MOVIE_IDS[:3] + MOVIE_IDS[4:]
    genres += [
        (LOADABLE_RUN, *genre)
        for genre in [(1, "Sailor's Yarn"), (2, "Noir"), (10, "x" * 20), (11, "New")]
    ]
    movies += movies[:10] + [
        (run[0], 70, "Steady", None, None, "", 0, [])
        for run in RUNS
        if run[0] != "b-empty"
    ]
    movies += [
        (
            LOADABLE_RUN,
            movie_id,
            f"Film {movie_id}",
            rng.choice(release_dates),
            "en",
            None,
            7,
            rng.choice(genre_lists),
        )
        for movie_id in loadable_movie_ids * 2
    ]
    ratings += ratings[:20] + [
        (LOADABLE_RUN, 0, *rating)
        for rating in _make_distinct_ratings(rng, [404, *loadable_movie_ids], 0.4)
    ]
    sequence_numbers = rng.sample(range(-50, 1000), len(movies))
    return {
        "bronze_genres": genres,
        "bronze_movies": [
            (seq, *movie) for seq, movie in zip(sequence_numbers, movies)
        ],
        "bronze_ratings": ratings,
    }


def _make_requests(rng: random.Random) -> list[tuple]:
    param_values = [
        None,
        "",
        "0",
        "1",
        "3",
        "+5",
        " 7 ",
        "007",
        "-1",
        "64",
        "130",
        "5000",
        "1e2",
        "4.0",
        "\t3",
        "3\n",
        "٣",
        "9" * 18,
        "9" * 19,
    ]
    requests = [
        (
            request_id,
            TIMES[0],
            rng.choice(
                ["genres", "movies", "ratings", "movie", "movie_ratings", "Movies"]
            ),
            rng.choice([None, 1, 1, 1, 11, 20, 404, LARGE_ID]),
            rng.choice(param_values),
            rng.choice(param_values),
        )
        for request_id in range(200)
    ]
    return requests + requests[:15]


def _make_csv_exports(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_field(valid_values: list[str], invalid_values: list[str]) -> str:
        return rng.choice(invalid_values if rng.random() < 0.1 else valid_values)

    def sample_integer_field() -> str:
        return sample_field(
            ["1", "2", "+3", "-3", "007", '"4"', "", '""', str(LARGE_ID)],
            [" 1", "1.0", "x", str(2**63), '1"'],
        )

    valid_genre_lists = [
        "",
        "[]",
        "\"[{'id': 1, 'name': 'Noir'}, {'name': \"\"Kid's\"\", 'id': -2}]\"",
        "\"[{'id': 1, 'name': ''}]\"",
    ]
    invalid_genre_lists = [
        "[",
        "[] x",
        "null",
        "[null]",
        "[7]",
        "\"{'id': 1, 'name': 'A'}\"",
        "\"[{'id': '1', 'name': 'A'}]\"",
        "[{'id': 1}]",
    ]
    texts = ["", " padded ", "back\\slash", '"a, ""b""\r\nc\\"', '","', "Ваздро 🎞"]
    movie_lines = [
        ",".join(
            [
                "n/a",
                sample_field(valid_genre_lists, invalid_genre_lists),
                sample_integer_field(),
                *[
                    sample_field(
                        texts,
                        ['"open', 'mid"dle', '"closed"late', "a,b", "bare\nbreak"],
                    )
                    for _ in range(3)
                ],
                sample_field(
                    ["", "1995-10-30", "0001-01-01"],
                    ["1987", "2001-02-30", "0000-01-01"],
                ),
                sample_integer_field(),
                "",
            ]
        )
        for _ in range(150)
    ]
    rating_lines = [
        ",".join(
            [
                sample_integer_field(),
                sample_integer_field(),
                sample_field(
                    ["", "NaN", "4.5", "4.50", "+3", "-0.0", "0", "3.0000001"],
                    ["4.", ".5", "1e0", "nan", "3,5"],
                ),
                sample_integer_field(),
            ]
        )
        for _ in range(300)
    ]
    extra_lines = [None, "", ",,,", "userId,movieId,rating,timestamp"]
    return {
        "movie_csv": list(enumerate(movie_lines + movie_lines[:5] + extra_lines)),
        "rating_csv": list(enumerate(rating_lines + rating_lines[:9] + extra_lines)),
    }


def _make_record(rng: random.Random, collection: str, index: int) -> object:
    genre = {"id": 1, "name": "Noir"}
    valid_record = {
        "genres": {
            "id": index + 1,
            "name": "Noir" if index == 0 else f"Genre é{index}",
        },
        "movies": {
            "id": index % 9 + 1,
            "title": f"Paged 🎞 {index}",
            "release_date": rng.choice(
                [None, "Mon, 30 Oct 1995 00:00:00 GMT", "tue, 3 OCT 1995 23:59:59 gmt"]
            ),
            "revenue": rng.choice([None, 0, "7.0", 2**53 + 1]),
            "genres": rng.choice(
                [[], [genre, genre], [{"id": " 2 ", "name": "b", "x": 1}]]
            ),
        },
        "ratings": {
            "user_id": index + 1,
            "movie_id": rng.choice([True, 2, "3", 4.0, 9, 404]),
            "rating": rng.choice([0, 4.5, "4.50", 5]),
            "timestamp": rng.choice(
                [
                    0,
                    -1.5,
                    "20000000001",
                    "2024-03-10 02:30",
                    "2024-03-10T02:30:00.1234567-05:30",
                    "0001-01-01",
                ]
            ),
        },
    }[collection]
    key = rng.choice(list(valid_record))
    mutated_records = [
        None,
        [1],
        {name: value for name, value in valid_record.items() if name != key},
        *[
            {**valid_record, key: value}
            for value in (None, -1, 7.55, "", "x" * 201, [None, {"id": 0}], {})
        ],
        {**valid_record, "Id": None, "a,b.c": {"nested": 1}, "é": 2},
    ]
    return (
        rng.choice(mutated_records) if index and rng.random() < 0.35 else valid_record
    )


def _pages(rng: random.Random) -> list[Fetch]:
    fetches: list[Fetch] = []
    for run_id, all_pages_succeed in (("007", False), ("a/b c=%:", True)):
        for collection in ("genres", "movies", "ratings"):
            record_indices = iter(range(1000))
            for shard, offset in [
                (shard, offset) for shard in range(3) for offset in range(0, 20, 5)
            ]:
                records = [
                    _make_record(rng, collection, next(record_indices))
                    for _ in range(rng.choice([0, 3, 3]))
                ]
                body = make_page_body(
                    records, rng.choice([9] * 12 + [12, "9", 9.5, 2**63])
                )
                next_offset = rng.choice(
                    [offset + 5] * 8 + [offset + 10, offset, "9" * 19]
                )
                next_link = (
                    None
                    if offset == 15
                    else f'</x?my_offset=1&offset={next_offset}>; rel="next"'
                )
                failures = [
                    (503, body),
                    (None, None),
                    (200, body[:-1]),
                    (200, body + "x"),
                    (200, '{"data": {}}'),
                    (404, ""),
                ]
                attempts = rng.sample(failures, rng.choice([0, 1, 2]))
                if all_pages_succeed or rng.random() < 0.8:
                    attempts += [
                        (200, body),
                        (200, make_page_body([{"id": 666, "name": "Too late"}])),
                    ][: rng.choice([1, 1, 2])]
                for status, text in attempts:
                    fetched_at = datetime(2024, 3, 9, 23, 50) + timedelta(
                        seconds=150 * len(fetches), microseconds=len(fetches) % 2
                    )
                    fetches.append(
                        Fetch(
                            len(fetches),
                            run_id,
                            f"/api/v1/{collection}",
                            shard,
                            offset,
                            fetched_at,
                            status,
                            next_link,
                            text,
                        )
                    )
    fetches.append(
        Fetch(
            -1,
            "007",
            "/api/v1/people",
            fetched_at=datetime(2024, 3, 8),
            body=make_page_body([{"id": 1}, "text"]),
        )
    )
    rng.shuffle(fetches)
    return fetches
