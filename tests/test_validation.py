"""Tests for record validation against explicit cases and a pure Python reference. All records are synthetic."""

import json
import math
import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, when

from filmstrata.model import GENRES, MOVIES, RATINGS
from filmstrata.operators.validation import is_valid, validate
from filmstrata.plans.extract import extract
from filmstrata.sources.exact_json import read_body
from filmstrata.sources.files import write_table
from filmstrata.sources.lake import Lake
from filmstrata.sources.pages import read_records
from filmstrata.sources.tables import read_table
from tests.support import (
    Fetch,
    make_fetch_table,
    get_executed_plan,
    collect_sorted,
    write_tables,
)

NUMBERS = [
    *"0 -0 -0.0 7 -7 7.0 7.50 4.5 4.55 5 5.1 -0.5 9.9 10 -10".split(),
    *"1e2 1E10 45e-1 1.5e0 1e-7 1e-30 1e18 1e19 1e30 1e400".split(),
    *"9007199254740993 9007199254740993.0 9223372036854775807 9223372036854775808 -9223372036854775808".split(),
    *"4.500000000000000000000000 4.500000000000000000000001 123456789012345678901234567890".split(),
    *"20000000000 20000000001 20000000000.5 -20000000000 -20000000001 1.9999999 -0.0000001 1623191468250.9999".split(),
    *"253402300799999 253402300799999.9999 253402300800000 -62135596800000 -62135596800001".split(),
    *"9007199254740993e0 9.007199254740993E+15 45000e-4 0e999 -1e400 1e-400 16231914682509999e-4".split(),
    *[
        f"7.{'0' * 40}1",
        f"4.5{'0' * 40}1",
        f"7.{'0' * 40}",
        "12345678901234567890123456789012345678901",
        "9" * 1001,
    ],
]
TEXTS = [
    *NUMBERS,
    *[
        "",
        " ",
        " 7 ",
        "\t7",
        "7\n",
        "+7",
        "7.",
        ".5",
        "7.00",
        "- 7",
        "٧",
        '"7"',
        "true",
        "NaN",
        "Infinity",
        "null",
    ],
    *[
        "0" * 45 + "7",
        "0" * 45 + "4.5",
        "9" * 45,
        "-" + "9" * 45 + ".5",
        "0." + "0" * 45 + "1",
        "1." + "9" * 45,
    ],
    *["🏮" * 20, "🏮" * 21, "l" * 50, "l" * 51, "t" * 200, "t" * 201],
    *[
        "Mon, 30 Oct 1995 00:00:00 GMT",
        "sun, 3 oCT 1995 23:59:59 gmt",
        "Mon, 01 Jan 0001 00:00:00 GMT",
    ],
    *[
        "Mon, 10 Oct 1582 00:00:00 GMT",
        "Mon, 29 Feb 1900 00:00:00 GMT",
        "Mon, 31 Apr 2001 00:00:00 GMT",
    ],
    *[
        "Mon, 00 Oct 1995 00:00:00 GMT",
        "Mon, 30 Oct 0000 00:00:00 GMT",
        "Mon, 30 Oct 1995 24:00:00 GMT",
    ],
    *[
        "Mon, 30 Oct 1995 00:00:60 GMT",
        "Mod, 30 Oct 1995 00:00:00 GMT",
        "Mon, 30 Oct 1995 00:00:00 GMT\n",
    ],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-02",
        "2024-2-9",
        "2024-03-10Z",
        "2024-03-10T",
        "2024-03-10T02",
        "0000-01-01",
    ],
    *[
        "2024-03-10T02:30",
        "2024-03-10 02:30Z",
        "2024-03-10T02:30+23:59",
        "2024-03-10T02:30:15-00:30",
        "2024-03-10t02:30",
    ],
    *[
        "2024-03-10T02:30:15.1234569999Z",
        "2024-03-10T02:30:15.",
        "2024-03-10T24:00",
        "2024-03-10T02:30:60",
    ],
    *[
        "0001-01-01T00:00+00:01",
        "0001-01-01T00:00-00:01",
        "9999-12-31T23:59:59.9999999",
        "9999-12-31T23:59-00:01",
    ],
]
JSON_VALUES = [
    *NUMBERS,
    *map(json.dumps, TEXTS),
    "null",
    "true",
    "false",
    "[]",
    "[7]",
    "{}",
]


def as_integer(value):
    if isinstance(value, str):
        value = (
            Fraction(value) if re.fullmatch(r" *[+-]?[0-9]+(\.0+)? *", value) else None
        )
    is_int64 = (
        isinstance(value, int | Fraction)
        and value == int(value)
        and -(2**63) <= value < 2**63
    )
    return int(value) if is_int64 else None


def as_number(value):
    if isinstance(value, str):
        return (
            Fraction(value) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value) else None
        )
    return Fraction(value) if type(value) in (int, Fraction) else None


def as_string(value):
    return value if isinstance(value, str) else None


def as_http_date(value):
    try:
        return datetime.strptime(value, "%a, %d %b %Y %H:%M:%S GMT").date()
    except (TypeError, ValueError):
        return None


def as_timestamp(value):
    try:
        if (number := as_number(value)) is not None:
            micros_per_unit = 10**6 if abs(number) <= 2 * 10**10 else 10**3
            return datetime(1970, 1, 1) + timedelta(
                microseconds=math.floor(number * micros_per_unit)
            )
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?",
            value,
            re.ASCII,
        ):
            timestamp = datetime.fromisoformat(value)
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
    except (TypeError, ValueError, OverflowError):
        pass
    return None


def make_length_validator(min_length, max_length):
    def check_length(text):
        return (
            "string_too_short"
            if len(text) < min_length
            else "string_too_long" if len(text) > max_length else None
        )

    return check_length


def rating_error(stars):
    if (stars * 10).denominator != 1 or abs(stars) >= 10:
        return "decimal_digits"
    return (
        "greater_than_equal" if stars < 0 else "less_than_equal" if stars > 5 else None
    )


ID_FIELD_RULE = as_integer, lambda number: "greater_than" if number <= 0 else None
FIELD_RULES = {
    GENRES: {"id": ID_FIELD_RULE, "name": (as_string, make_length_validator(1, 20))},
    MOVIES: {
        "id": ID_FIELD_RULE,
        "title": (as_string, make_length_validator(1, 200)),
        "release_date": (as_http_date, lambda release_date: None),
        "original_language": (as_string, make_length_validator(0, 50)),
        "overview": (as_string, lambda text: None),
        "revenue": (
            as_integer,
            lambda number: "greater_than_equal" if number < 0 else None,
        ),
        "genres": (
            lambda value: value if isinstance(value, list) else None,
            lambda entries: None,
        ),
    },
    RATINGS: {
        "user_id": ID_FIELD_RULE,
        "movie_id": ID_FIELD_RULE,
        "rating": (as_number, rating_error),
        "timestamp": (as_timestamp, lambda timestamp: None),
    },
}
OPTIONAL_FIELDS = {"release_date", "original_language", "overview", "revenue"}
VALID_JSON_FIELDS = {
    GENRES: {"id": "1", "name": '"Noir"'},
    MOVIES: {"id": "1", "title": '"Fog"', "genres": "[]"},
    RATINGS: {"user_id": "1", "movie_id": "2", "rating": "3.5", "timestamp": "4"},
}


def validate_in_python(record, collection, path=""):
    if not isinstance(record, dict):
        return None, [(path.rstrip(".") or "record", "wrong_type")]
    values, errors = {}, []
    for name, (parse, check) in FIELD_RULES[collection].items():
        values[name] = parse(record.get(name))
        if values[name] is not None:
            errors.append((path + name, check(values[name])))
        elif name not in OPTIONAL_FIELDS or record.get(name) is not None:
            errors.append((path + name, "wrong_type" if name in record else "missing"))
    for index, entry in enumerate(values.get("genres") or []):
        values["genres"][index], entry_errors = validate_in_python(
            entry, GENRES, f"genres.{index}."
        )
        errors += entry_errors
    errors = [(field, error) for field, error in errors if error]
    return None if errors else values, errors


def validate_in_spark(spark, collection, json_records):
    """Validate each record on a separate page, so that its own text determines which parser is used."""
    fetches = [
        Fetch(
            index,
            endpoint=collection.endpoint,
            page_offset=index,
            body=f'{{"data": [{text}]}}',
        )
        for index, text in enumerate(json_records)
    ]
    validated_df = validate(
        read_records(
            make_fetch_table(spark, fetches).repartition(3), collection.endpoint
        ),
        collection.record,
    )
    result_df = validated_df.orderBy("fetch_id").select(
        when(is_valid(), col("values")).alias("values"), "errors"
    )
    rows = result_df.toArrow().to_pylist()
    return [
        (
            row["values"],
            [(error["field_path"], error["error"]) for error in row["errors"]],
        )
        for row in rows
    ]


def make_json_object(fields):
    return (
        "{"
        + ",".join(
            f'"{key}": {text}' for key, text in fields.items() if text is not None
        )
        + "}"
    )


@pytest.mark.parametrize(
    "collection", FIELD_RULES, ids=lambda collection: collection.name
)
def test_validation_matches_python_reference_for_all_fields(spark, collection):
    rng = random.Random(3)
    choices = [None, *JSON_VALUES]
    json_records = [
        make_json_object({**VALID_JSON_FIELDS[collection], name: value})
        for name in FIELD_RULES[collection]
        for value in choices
    ]
    json_records += [
        make_json_object(
            {name: rng.choice(choices) for name in FIELD_RULES[collection]}
        )
        for _ in range(200)
    ]
    if collection is MOVIES:
        entries = [
            make_json_object({**VALID_JSON_FIELDS[GENRES], name: value})
            for name in FIELD_RULES[GENRES]
            for value in choices
        ]
        entries += JSON_VALUES
        json_records += [
            make_json_object(
                {
                    **VALID_JSON_FIELDS[MOVIES],
                    "genres": f"[{make_json_object(VALID_JSON_FIELDS[GENRES])}, {entry}]",
                }
            )
            for entry in entries
        ]
    json_records += JSON_VALUES

    actual = dict(
        zip(
            json_records,
            validate_in_spark(spark, collection, json_records),
            strict=True,
        )
    )
    expected = {
        text: validate_in_python(json.loads(text, parse_float=Fraction), collection)
        for text in json_records
    }
    mismatches = [
        f"{text}: {actual[text]} != {expected[text]}"
        for text in json_records
        if actual[text] != expected[text]
    ]
    assert not mismatches, "\n".join(mismatches)


def test_reports_all_invalid_field_paths_including_array_elements(spark):
    record = {
        "id": 0,
        "release_date": "1995-10-30",
        "revenue": -1,
        "genres": [{"id": 1, "name": "A"}, 5, {"id": None}],
    }
    [(_, errors)] = validate_in_spark(spark, MOVIES, [json.dumps(record)])
    assert errors == [
        ("id", "greater_than"),
        ("title", "missing"),
        ("release_date", "wrong_type"),
        ("revenue", "greater_than_equal"),
        ("genres.1", "wrong_type"),
        ("genres.2.id", "wrong_type"),
        ("genres.2.name", "missing"),
    ]


def test_type_coercion_preserves_exact_values(spark):
    movie = {
        "id": " 7.0 ",
        "title": " ",
        "release_date": "tue, 3 oct 1995 23:00:00 gmt",
        "revenue": 2**53 + 1,
    }
    [(values, _)] = validate_in_spark(
        spark, MOVIES, [json.dumps(movie | {"genres": []})]
    )
    assert [values[name] for name in movie] == [7, " ", date(1995, 10, 3), 2**53 + 1]

    [(values, _)] = validate_in_spark(
        spark,
        RATINGS,
        [
            '{"user_id": true, "movie_id": 2.0, "rating": "4.50", "timestamp": 1260759144}'
        ],
    )
    assert list(values.values()) == [
        1,
        2,
        Decimal("4.5"),
        datetime(2009, 12, 14, 2, 52, 24),
    ]


def test_keys_are_case_sensitive_and_last_duplicate_is_kept(spark):
    results = validate_in_spark(
        spark, GENRES, ['{"id": -1, "name": "A", "id": 2}', '{"ID": 1, "name": "A"}']
    )
    assert results == [({"id": 2, "name": "A"}, []), (None, [("id", "missing")])]


def test_typical_body_is_parsed_once_without_shuffle_or_python_udf(spark, tmp_path):
    fetches_df = write_table(
        make_fetch_table(spark, [Fetch(1)]), str(tmp_path / "fetches")
    )
    plan = get_executed_plan(
        validate(read_records(fetches_df, GENRES.endpoint), GENRES.record).filter(
            is_valid()
        )
    )
    plan_above_first_scan = plan.partition("FileScan")[0]
    assert plan_above_first_scan.count("parseJson") == 1
    assert not any(
        operator in plan_above_first_scan
        for operator in ("Python", "Arrow", "Exchange", "Sort")
    )


def test_large_or_deep_json_drops_no_pages_and_quarantine_keeps_raw_text(
    spark, tmp_path
):
    nested_array = "[" * 1100 + "]" * 1100
    long_id = "12345678901234567890123456789012345678901"
    invalid_ids = [
        nested_array,
        "9" * 1001,
        "1e400",
        long_id,
        f"7.{'0' * 40}1",
        f'"{"x" * 21_000_000}"',
    ]
    valid_overrides = [
        {"overview": invalid_ids[-1]},
        {"extra": nested_array},
        {"k" * 60_000: "1"},
        {"revenue": "9007199254740993e0"},
    ]
    records = [
        make_json_object(VALID_JSON_FIELDS[MOVIES] | fields)
        for fields in [*({"id": text} for text in invalid_ids), *valid_overrides]
    ]
    fetches = [
        Fetch(
            n,
            endpoint=MOVIES.endpoint,
            page_offset=n,
            body=f'{{"data": [{make_json_object(VALID_JSON_FIELDS[MOVIES])},\n{text}]}}',
        )
        for n, text in enumerate(records)
    ]
    truncated_fetches = [
        fetch._replace(run_id="cut", body=fetch.body[:-1]) for fetch in fetches[:3]
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    fetches_df = read_table(
        spark,
        write_tables(tmp_path, api_pages=fetches + truncated_fetches),
        "api_pages",
    )
    manifests = sorted(
        extract(fetches_df, lake, verify=False), key=lambda manifest: manifest.run_id
    )
    assert [
        (manifest.status, manifest.records_valid, manifest.records_invalid)
        for manifest in manifests
    ] == [
        ("failed", 0, 0),
        ("partial", len(records) + len(valid_overrides), len(invalid_ids)),
    ]

    runs = [manifests[1].run]
    bronze_stats_df = lake.bronze.read(MOVIES, runs).agg(
        F.max(length("overview")), F.max("revenue")
    )
    assert collect_sorted(bronze_stats_df) == [(21_000_000, 2**53 + 1)]
    quarantined_df = lake.quarantine.read(MOVIES, runs).select(
        "fetch_id", "record", inline("validation_errors")
    )
    assert collect_sorted(quarantined_df) == [
        (
            fetch_id,
            record,
            "id",
            "wrong_type",
            "must be a whole number of 64 bits",
            value,
        )
        for fetch_id, (record, value) in enumerate(zip(records, invalid_ids))
    ]


def test_fallback_parser_matches_stdlib_json():
    rng = random.Random(9)
    body = '{"data": 1, "pagination": {"total": 2}, '
    body += '"data": [{"a": [1, -2.5, {"b": "\\u00e9\\"]"}], "c": null}, [], true]}'
    for _ in range(5000):
        position = rng.randrange(len(body))
        mutated_body = (
            body[:position]
            + rng.choice(["", *'[]{},:" 0\\\n'])
            + body[position + rng.randrange(2) :]
        )
        try:
            data = json.loads(mutated_body).get("data")
        except ValueError:
            data = None
        page = read_body(mutated_body)
        assert (page and list(map(json.loads, page["records"]))) == (
            data if isinstance(data, list) else None
        )
