"""Tests for loading the Parquet warehouse and a SQL database, which must enforce the same constraints."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import lit

from filmstrata.model import (
    BRIDGE_MOVIE_GENRE,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_RATING,
    STAR_SCHEMA,
)
from filmstrata.plans import clean_sql
from filmstrata.sources.store import ConcurrentCommitError, TableStore
from tests.support import collect_sorted, run_sql

DAY = date(1995, 10, 30)
NOON = datetime(2024, 3, 9, 12)


def make_movie(movie_id, title="Fog", release_date=None, language="en", revenue=5):
    return movie_id, title, release_date, language, "About fog", revenue


def make_rating(user_id, movie_id, stars="4.0", rated_at=NOON):
    return user_id, movie_id, Decimal(stars), rated_at


INITIAL_TABLES = {
    DIM_GENRE: [(1, "Noir"), (2, "Yarn")],
    DIM_MOVIE: [make_movie(1, release_date=DAY), make_movie(2)],
    BRIDGE_MOVIE_GENRE: [(1, 1), (1, 2), (2, 2)],
    FACT_RATING: [make_rating(1, 1), make_rating(1, 2), make_rating(2, 2)],
}

REJECTED_BATCHES = [
    (DIM_GENRE, [(3, "New"), (3, "New")], "primary_key(id)"),
    (DIM_GENRE, [(None, "New")], "primary_key(id)"),
    (DIM_GENRE, [(3, "New"), (4, "Noir")], "unique(name)"),
    (DIM_GENRE, [(1, None)], "not_null(name)"),
    (DIM_GENRE, [(3, "x" * 21)], "max_length(name)"),
    (DIM_MOVIE, [make_movie(3, release_date=DAY)], "unique(title release_date)"),
    (DIM_MOVIE, [make_movie(3, language=" " * 51)], "max_length(original_language)"),
    (BRIDGE_MOVIE_GENRE, [(2, 1), (2, 9)], "foreign_key(genre_id)"),
    (FACT_RATING, [make_rating(5, 1), make_rating(5, 9)], "foreign_key(movie_id)"),
    (FACT_RATING, [make_rating(1, 1, "5.1")], "range(rating)"),
]

ACCEPTED_BATCHES = {
    DIM_GENRE: [(3, "🏮" * 20), (4, "Noir ")],
    DIM_MOVIE: [
        make_movie(1, language=None, revenue=None),
        make_movie(3, revenue=2**53 + 1),
    ],
    BRIDGE_MOVIE_GENRE: [(1, 1), (3, 3), (3, 3)],
    FACT_RATING: [
        make_rating(1, 1, "0.0", datetime(2001, 1, 1, 0, 0, 0, 1)),
        make_rating(1, 3, "5.0"),
    ],
}


def reference_upsert(table, existing_rows, batch):
    return list(
        {row[: len(table.key)]: row for row in [*existing_rows, *batch]}.values()
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for version in range(1, 20):
        stale_head = store.head()
        assert store.publish(stale_head, {"table": [str(version)]}) == store.head()
    with pytest.raises(ConcurrentCommitError):
        store.publish(stale_head, {"table": []})
    assert (store.head().tables, store.at(3).tables) == (
        {"table": ["19"]},
        {"table": ["3"]},
    )


def test_store_is_readable_after_move(spark, tmp_path):
    TableStore(spark, str(tmp_path / "here")).replace("table", spark.range(2))
    (tmp_path / "here").rename(tmp_path / "there")
    assert collect_sorted(
        TableStore(spark, str(tmp_path / "there")).read("table", "id bigint")
    ) == [(0,), (1,)]


def test_lists_directories_unreferenced_by_retained_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    superseded_dir = store.stage("table", spark.range(1))
    uncommitted_dir = store.stage("table", spark.range(2))
    current_dir = store.stage(
        "table", spark.range(3).withColumn("part", lit(1)), ["part"]
    )
    store.publish(
        store.publish(store.head(), {"table": [superseded_dir]}),
        {"table": [f"{current_dir}/part=1"]},
    )
    assert store.unlisted_folders() == sorted([superseded_dir, uncommitted_dir])
    assert store.unlisted_folders(kept_versions=5) == [uncommitted_dir]


def violates_constraint(table, batch, merged_rows, tables):
    def has_duplicates(values):
        return max(Counter(values).values(), default=0) > 1

    def get_ids(parent_table):
        return {row[0] for row in tables[parent_table]}

    if table is DIM_GENRE:
        names = [name for _, name in merged_rows]
        return (
            has_duplicates(row[0] for row in batch)
            or has_duplicates(names)
            or any(name is None or len(name) > 20 for name in names)
        )
    if table is DIM_MOVIE:
        has_invalid_text = any(
            row[1] is None or len(row[1]) > 200 or len(row[3] or "") > 50
            for row in merged_rows
        )
        return has_invalid_text or has_duplicates(
            row[1:3] for row in merged_rows if row[2]
        )
    if table is BRIDGE_MOVIE_GENRE:
        return not (
            {row[0] for row in batch} <= get_ids(DIM_MOVIE)
            and {row[1] for row in batch} <= get_ids(DIM_GENRE)
        )
    return has_duplicates(row[:2] for row in batch) or any(
        not 0 <= row[2] <= 5 for row in batch
    )


def reference_violations(table, batch, tables):
    def format_key(row):
        return ":".join(map(str, row[: len(table.key)]))

    batch_key_counts = Counter(map(format_key, batch))
    rows = batch + [
        row
        for row in tables[table]
        if table.checked_whole and format_key(row) not in batch_key_counts
    ]
    id_counts_by_value = Counter(
        value
        for value, _ in {(row[1:3], row[0]) for row in rows if None not in row[1:3]}
    )
    for row in rows:
        violations = {"primary_key": batch_key_counts[format_key(row)] > 1}
        if table.checked_whole:
            length_checks = (
                [(row[1], 20)] if table is DIM_GENRE else [(row[1], 200), (row[3], 50)]
            )
            too_long = any(len(text or "") > limit for text, limit in length_checks)
            violations |= {
                "not_null": row[1] is None,
                "max_length": too_long,
                "unique": id_counts_by_value[row[1:3]] > 1,
            }
        violations["range"] = table is FACT_RATING and not 0 <= row[2] <= 5
        violations["foreign_key"] = table is BRIDGE_MOVIE_GENRE and row[1] not in dict(
            tables[DIM_GENRE]
        )
        yield from (
            (constraint, format_key(row))
            for constraint, is_violated in violations.items()
            if is_violated
        )


def reference_report(data_dir, tables, violations=None):
    queries = [
        clean_sql.SILVER_GENRES,
        clean_sql.SILVER_MOVIES,
        clean_sql.SILVER_GENRE_LINKS,
        clean_sql.SILVER_RATINGS,
    ]
    silver_rows = {
        table: run_sql(data_dir, query) for table, query in zip(STAR_SCHEMA, queries)
    }
    report = []
    for (snapshot_date,) in run_sql(
        data_dir, f"WITH {clean_sql.SILVER} SELECT snapshot_date FROM snapshots"
    ):
        aborted = False
        for table in STAR_SCHEMA:
            before, batch = tables[table], [
                row[1:] for row in silver_rows[table] if row[0] == snapshot_date
            ]
            merged_rows = reference_upsert(table, before, batch)
            status = (
                "skipped"
                if aborted
                else (
                    "refused"
                    if violates_constraint(table, batch, merged_rows, tables)
                    else "loaded"
                )
            )
            aborted = status != "loaded"
            if status == "refused" and violations is not None:
                violations.update(
                    (snapshot_date, table.name, *violation)
                    for violation in reference_violations(table, batch, tables)
                )
            after = tables[table] = before if aborted else merged_rows
            inserted_count = len(after) - len(before)
            report.append(
                (
                    snapshot_date,
                    table.name,
                    status,
                    len(batch),
                    inserted_count,
                    len(set(after) - set(before)) - inserted_count,
                    len(after),
                )
            )
    return sorted(report)
