"""The movie data model: the single definition of the API collections and the warehouse star schema."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.functions import coalesce

from filmstrata.functions.json_values import (
    as_decimal,
    as_http_date,
    as_integer,
    as_string,
    as_timestamp,
)
from filmstrata.functions.text import parse_iso_date
from filmstrata.operators.constraints import Attribute, Table
from filmstrata.operators.validation import (
    Field,
    ListField,
    RecordSchema,
    ValueType,
    at_least,
    at_most,
    fits_decimal,
    greater_than,
    max_length,
    min_length,
)

# Limits shared by the API record schemas and the warehouse columns.
GENRE_NAME_LENGTH = 20
TITLE_LENGTH = 200
LANGUAGE_LENGTH = 50
LOWEST_RATING = 0
HIGHEST_RATING = 5

RATING_TYPE = "decimal(2,1)"
GENRE_LIST_TYPE = "array<struct<id: bigint, name: string>>"


@dataclass(frozen=True)
class Collection:
    """A paginated API collection, with its record schema and the JSON fields stored in the bronze layer."""

    name: str
    record: RecordSchema
    bronze_schema: str
    schema_version: int = 1

    @property
    def endpoint(self) -> str:
        return f"/api/v1/{self.name}"


INTEGER = ValueType("a whole number of 64 bits", as_integer)
DECIMAL = ValueType("a decimal number", as_decimal)
STRING = ValueType("a string", as_string)
HTTP_DATE = ValueType("an HTTP date", as_http_date)
ANY_DATE = ValueType(
    "an HTTP or ISO date",
    lambda raw: coalesce(as_http_date(raw), parse_iso_date(as_string(raw))),
)
TIMESTAMP = ValueType(
    "an epoch number or an ISO time of the years 1 to 9999", as_timestamp
)


def _id_field(name: str) -> Field:
    return Field(name, INTEGER, (greater_than(0),))


GENRE_RECORD = RecordSchema(
    (
        _id_field("id"),
        Field("name", STRING, (min_length(1), max_length(GENRE_NAME_LENGTH))),
    )
)

MOVIE_RECORD = RecordSchema(
    (
        _id_field("id"),
        Field("title", STRING, (min_length(1), max_length(TITLE_LENGTH))),
        Field("release_date", HTTP_DATE, optional=True),
        Field(
            "original_language", STRING, (max_length(LANGUAGE_LENGTH),), optional=True
        ),
        Field("overview", STRING, optional=True),
        Field("revenue", INTEGER, (at_least(0),), optional=True),
        ListField("genres", GENRE_RECORD),
    )
)

RATING_RECORD = RecordSchema(
    (
        _id_field("user_id"),
        _id_field("movie_id"),
        Field(
            "rating",
            DECIMAL,
            (fits_decimal(2, 1), at_least(LOWEST_RATING), at_most(HIGHEST_RATING)),
            stored_as=RATING_TYPE,
        ),
        Field("timestamp", TIMESTAMP),
    )
)

GENRES = Collection("genres", GENRE_RECORD, "id bigint, name string")
MOVIES = Collection(
    "movies",
    MOVIE_RECORD,
    "id bigint, title string, release_date string, original_language string, overview string, "
    f"revenue bigint, genres {GENRE_LIST_TYPE}",
)
RATINGS = Collection(
    "ratings",
    RATING_RECORD,
    f"user_id bigint, movie_id bigint, rating {RATING_TYPE}, timestamp timestamp_ntz",
)
COLLECTIONS = (GENRES, MOVIES, RATINGS)

# Schema version 2 accepts longer genre names, ISO release dates, and userId as an alias for user_id in ratings.
_GENRE_RECORD_V2 = GENRE_RECORD.with_changed(
    "name", rules=(min_length(1), max_length(50))
)
_RECORDS_V2 = {
    GENRES: _GENRE_RECORD_V2,
    MOVIES: MOVIE_RECORD.with_changed("release_date", type=ANY_DATE).with_changed(
        "genres", element=_GENRE_RECORD_V2
    ),
    RATINGS: RATING_RECORD.with_changed("user_id", alias="userId"),
}
COLLECTIONS_V2 = tuple(
    replace(collection, record=record, schema_version=2)
    for collection, record in _RECORDS_V2.items()
)

DIM_GENRE = Table(
    "dim_genre",
    (
        Attribute("id", "bigint"),
        Attribute("name", "string", required=True, max_length=GENRE_NAME_LENGTH),
    ),
    key=("id",),
    unique=(("name",),),
    checked_whole=True,
)

DIM_MOVIE = Table(
    "dim_movie",
    (
        Attribute("id", "bigint"),
        Attribute("title", "string", required=True, max_length=TITLE_LENGTH),
        Attribute("release_date", "date"),
        Attribute("original_language", "string", max_length=LANGUAGE_LENGTH),
        Attribute("overview", "string"),
        Attribute("revenue", "bigint"),
    ),
    key=("id",),
    unique=(("title", "release_date"),),
    checked_whole=True,
)

BRIDGE_MOVIE_GENRE = Table(
    "bridge_movie_genre",
    (
        Attribute("movie_id", "bigint", required=True, parent=DIM_MOVIE),
        Attribute("genre_id", "bigint", required=True, parent=DIM_GENRE),
    ),
    key=("movie_id", "genre_id"),
)

FACT_RATING = Table(
    "fact_rating",
    (
        Attribute("user_id", "bigint", required=True),
        Attribute("movie_id", "bigint", required=True, parent=DIM_MOVIE),
        Attribute(
            "rating",
            RATING_TYPE,
            required=True,
            between=(LOWEST_RATING, HIGHEST_RATING),
        ),
        Attribute("rated_at", "timestamp_ntz", required=True),
    ),
    key=("user_id", "movie_id"),
)

STAR_SCHEMA = (DIM_GENRE, DIM_MOVIE, BRIDGE_MOVIE_GENRE, FACT_RATING)
