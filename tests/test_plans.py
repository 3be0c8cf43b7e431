"""Tests for physical plans: predicate pushdown, column pruning and no unnecessary shuffles of large tables."""

import re
from types import SimpleNamespace

import pytest

from filmstrata.model import BRIDGE_MOVIE_GENRE, FACT_RATING, GENRES
from filmstrata.plans import archive, gold, history, page_audits, quality, serve
from filmstrata.plans.clean import build_silver_table
from filmstrata.session import new_scratch_path
from filmstrata.sources.runs import read_snapshots
from filmstrata.sources.tables import read_table, read_tables
from tests.support import get_executed_plan, collect_sorted, task_counts


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_executed_plan(df)))


def test_rating_facts_use_predicate_pushdown_and_no_shuffle(spark, small_dir):
    facts = build_silver_table(
        spark, small_dir, FACT_RATING, read_snapshots(spark, small_dir)
    )
    assert "In(run_id" in get_executed_plan(facts) and "LeftSemi" in get_executed_plan(
        facts
    )
    assert count_shuffles(facts) == 0


def test_bridge_table_uses_one_shuffle_and_prunes_text_columns(spark, small_dir):
    bridge_df = build_silver_table(
        spark, small_dir, BRIDGE_MOVIE_GENRE, read_snapshots(spark, small_dir)
    )
    assert count_shuffles(bridge_df) == 1
    assert "overview" not in get_executed_plan(
        bridge_df
    ) and "title" not in get_executed_plan(bridge_df)


def test_rating_mart_avoids_shuffle_when_movies_are_broadcast(spark, small_dir):
    star_tables = read_tables(
        spark, small_dir, "dim_genre", "dim_movie", "bridge_movie_genre", "fact_rating"
    )
    assert count_shuffles(gold.rating_mart(*star_tables)) == 0


def test_large_lookup_is_salted_instead_of_broadcast(spark, small_dir, no_broadcast):
    assert re.search(
        r"SortMergeJoin \[_salt#\d+L, movie_id",
        get_executed_plan(serve.serve_movie_lookups(spark, small_dir)),
    )


def test_change_feed_uses_one_shuffle_and_no_join(spark, small_dir):
    feed = history.rating_changes(
        read_table(spark, small_dir, "bronze_ratings"), read_snapshots(spark, small_dir)
    )
    assert count_shuffles(feed) == 1 and "Join" not in get_executed_plan(feed)


def test_page_audit_shuffles_counts_instead_of_records(spark, small_dir):
    plan = get_executed_plan(page_audits.page_completeness_audit(spark, small_dir))
    shuffled_columns = re.search(
        r"Project \[(.*)", plan.rpartition("WindowGroupLimit")[2]
    )[1]
    assert not re.search(r"(^|, | AS )(data|body|_page)#\d+(,|\])", shuffled_columns)


def test_latest_snapshot_lists_only_latest_run_files(spark, small_dir):
    files = archive.read_latest_snapshot(spark, small_dir).inputFiles()
    assert files and all(
        read_snapshots(spark, small_dir)[-1].run_id in path for path in files
    )


def test_distinct_count_parallelism_respects_memory_budget(spark):
    name_expr = "if(id < 2900, lpad(id % 700, 900, 'x'), null) AS name"
    genres = spark.range(3000).selectExpr("'a' AS run_id", "id", name_expr)
    with task_counts(spark) as tasks:
        profiles = collect_sorted(
            quality.profile_columns({GENRES: genres}, task_bytes=100_000)
        )
    assert max(tasks) >= 27
    assert profiles == [
        ("a", "genres", "id", 3000, 0, 3000, None),
        ("a", "genres", "name", 3000, 100, 700, 900),
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_raises_on_cluster_without_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "x")
