from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from filmstrata.functions import text, times
from filmstrata.functions.ratings import sum_ratings
from filmstrata.session import create_metadata_df

CASES = [
    (
        text.parse_int64,
        "string",
        {
            "+7": 7,
            "-007": -7,
            " 7": None,
            "7\n": None,
            "7.0": None,
            str(2**63): None,
            "": None,
        },
    ),
    (
        text.parse_double,
        "string",
        {
            "4.50": 4.5,
            "-3": -3.0,
            "4.": None,
            "1e2": None,
            "Infinity": None,
            "4d": None,
        },
    ),
    (
        text.parse_iso_date,
        "string",
        {
            "0001-01-01": date(1, 1, 1),
            "1987": None,
            "2001-02-30": None,
            "0000-01-01": None,
            "2001-02-03T": None,
        },
    ),
    (
        text.fold_title,
        "string",
        {"  The   FOG ": "the fog", "É\t\tX": "É\t\tx", None: None},
    ),
    (text.nan_to_null, "double", {float("nan"): None, 0.0: 0.0, None: None}),
    (
        times.format_http_date,
        "date",
        {
            date(2003, 7, 4): "Fri, 04 Jul 2003 00:00:00 GMT",
            date(1, 1, 1): "Mon, 01 Jan 0001 00:00:00 GMT",
            None: None,
        },
    ),
    (
        times.format_iso_timestamp,
        "timestamp_ntz",
        {
            datetime(2024, 3, 10, 2, 30): "2024-03-10T02:30:00Z",
            datetime(2024, 3, 10, 2, 30, 0, 120000): "2024-03-10T02:30:00.120000Z",
            datetime(1, 1, 1, 0, 0, 0, 1): "0001-01-01T00:00:00.000001Z",
            None: None,
        },
    ),
]


@pytest.mark.parametrize(
    ("function", "input_type", "cases"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function_returns_expected_values(spark, function, input_type, cases):
    input_df = create_metadata_df(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert input_df.select(function(col("value"))).toArrow().column(
        0
    ).to_pylist() == list(cases.values())


def test_sum_ratings_has_precision_for_trillions_of_ratings(spark):
    ratings = create_metadata_df(spark, [], "rating decimal(2,1)")
    assert ratings.agg(sum_ratings(col("rating")).alias("total")).dtypes == [
        ("total", "decimal(20,1)")
    ]
