"""Tests for CSV parsing and source table preparation. The malformed lines are synthetic."""

import csv
import random
from dataclasses import replace

import pytest

from filmstrata.plans.prepare import (
    BUILT,
    SKIPPED,
    SOURCE_SCHEMAS,
    import_exports,
    is_ready,
    prepare_source,
)
from filmstrata.session import session_settings
from filmstrata.sources.csv_export import (
    CsvColumn,
    CsvLayout,
    MissingColumnError,
    parse_records,
    read_records,
)
from filmstrata.sources.store import TableStore
from tests.support import sort_rows, collect_sorted

THREE_COLUMN_LAYOUT = CsvLayout(
    tuple(CsvColumn(name, name) for name in "abc"), multiline=True
)

MOVIES_CSV_TEXT = """budget,genres,id,original_language,original_title,overview,release_date,revenue,runtime
0,"[{'id': 2, 'name': ""Sailor's Yarn""}]",1,en,Fog,"Two
lines",1995-10-30,9007199254740993,90.0
0,[],not a number,en,Mist,,,,
"""
RATINGS_CSV_TEXT = (
    "userId,movieId,rating,timestamp\r\n1,1,4.0,5\r\n1,1,4.00,5\r\n2,1,NaN,\r\n"
)


def parse_file(spark, path):
    return parse_records(
        read_records(spark, str(path), THREE_COLUMN_LAYOUT), THREE_COLUMN_LAYOUT
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_writer_output_round_trips_across_input_splits(spark, tmp_path, line_end):
    rng = random.Random(11)
    fragments = ["é", "x y", "\\", '"', ",", "\n", "\r\n", "a,b,c\n"]
    records = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5))) or None for _ in "abc"
        )
        for _ in range(400)
    ]
    records.append(("long", "line\n" * 900, "end"))
    rng.shuffle(records)
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(["abc", *records])

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        parsed = collect_sorted(
            parse_file(spark, tmp_path).select("a", "b", "c", "reason")
        )
    assert parsed == sort_rows((*record, None) for record in records)


def test_unbalanced_quote_invalidates_only_its_own_line(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'a,b,c\n1,"cut off\n2,b,c\n3,"b",c\n4,b"b,c\n5,b,c\n6,b,"cut off at the end\n'
    )
    (tmp_path / "two.csv").write_text('a,b,c\nof another file"\n7,b,c\n')
    parsed = parse_file(spark, tmp_path)
    assert collect_sorted(parsed.filter("reason is null").select("a")) == [
        ("2",),
        ("3",),
        ("5",),
        ("7",),
    ]
    assert parsed.filter("reason = 'shape'").count() == 4


def test_unbalanced_quotes_beyond_max_record_bytes_do_not_merge_lines(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'a,b,c\n0,"stray\n' + "1,b,c\n" * 500 + 'stray",c\n2,"two\nlines",c\n'
    )
    layout = replace(THREE_COLUMN_LAYOUT, max_record_bytes=1000)
    parsed = parse_records(read_records(spark, str(tmp_path), layout), layout)
    assert collect_sorted(parsed.groupBy("a").count()) == [
        ("1", 500),
        ("2", 1),
        (None, 2),
    ]


def test_columns_are_resolved_per_file_header_and_missing_column_aborts_publish(
    spark, tmp_path
):
    movies_path = tmp_path / "movies.csv"
    ratings_dir = tmp_path / "ratings"
    store = TableStore(spark, str(tmp_path / "store"))
    movies_path.write_text(MOVIES_CSV_TEXT)
    ratings_dir.mkdir()
    (ratings_dir / "swapped.csv").write_text(
        "\ufeffmovieId,userId,rating,timestamp\n2,1,4.0,5\n"
    )
    (ratings_dir / "wider.csv").write_text(
        'NOTE,"TIMESTAMP",USERID,MOVIEID,RATING\n"a, b",5,1,2,4.0\n1,2,4.0,5\n'
    )
    staged = import_exports(store, str(movies_path), str(ratings_dir))
    assert collect_sorted(staged["staged_ratings"]) == [(1, 2, 4.0, 5)] * 2
    assert collect_sorted(staged["rejected_lines"].select("reason")) == [
        ("id",),
        ("shape",),
    ]

    original_head = store.head()
    (ratings_dir / "narrow.csv").write_text("userId,movieId,timestamp\n1,2,5\n")
    with pytest.raises(MissingColumnError, match="narrow.csv lacks the column rating"):
        import_exports(store, str(movies_path), str(ratings_dir))
    assert store.head() == original_head


def test_prepare_source_overwrites_stale_tables_and_skips_when_ready(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(MOVIES_CSV_TEXT)
    (tmp_path / "ratings.csv").write_bytes(RATINGS_CSV_TEXT.encode())
    source = TableStore(spark, str(tmp_path / "source"))
    source.replace("movies", spark.range(5))

    assert (
        prepare_source(
            spark,
            str(tmp_path / "movies.csv"),
            str(tmp_path / "ratings.csv"),
            source.root,
        )
        == BUILT
    )
    [movie] = source.read("movies", SOURCE_SCHEMAS["movies"]).collect()
    assert (movie.genres, movie.overview, movie.revenue) == (
        [(2, "Sailor's Yarn")],
        "Two\nlines",
        2**53 + 1,
    )
    assert collect_sorted(source.read("genres", SOURCE_SCHEMAS["genres"])) == [
        (2, "Sailor's Yarn")
    ]
    assert collect_sorted(source.read("ratings", SOURCE_SCHEMAS["ratings"])) == [
        (1, 1, 4.0, 5),
        (2, 1, None, None),
    ]
    assert collect_sorted(source.read("rejected_lines", "reason string")) == [("id",)]

    original_head = source.head()
    assert prepare_source(spark, "never read", "never read", source.root) == SKIPPED
    assert source.head() == original_head


def test_source_without_movies_is_not_ready(spark, tmp_path):
    source = TableStore(spark, str(tmp_path))
    assert not is_ready(source)
    source.publish(source.head(), {name: [] for name in SOURCE_SCHEMAS})
    assert not is_ready(source)
