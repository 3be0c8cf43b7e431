"""Tests for the generic operators against brute-force results, on data with hot keys, duplicates and nulls."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    repeat,
    when,
)

from filmstrata.model import STAR_SCHEMA
from filmstrata.operators import paging
from filmstrata.operators.components import connected_components
from filmstrata.operators.constraints import sort_topologically
from filmstrata.operators.frames import conform_to_schema, first_per_key, union_by_name
from filmstrata.operators.joins import (
    Salting,
    estimate_memory_bytes,
    drop_orphans,
    fits_broadcast,
    flag_orphans,
    lookup_join,
)
from filmstrata.operators.links import traverse_links
from filmstrata.operators.merge import upsert
from filmstrata.operators.ordering import add_global_index
from filmstrata.operators.overlap import select_heavy_users, top_k_similar_items
from filmstrata.session import (
    broadcast_threshold,
    estimate_size_bytes,
    materialize,
    session_settings,
    create_metadata_df,
)
from tests.support import sort_rows, get_executed_plan, collect_sorted


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third are duplicates of one row and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 500)
    return spark.range(3000, numPartitions=24).select(
        key.alias("key"), when(row_id % 3 != 0, row_id).alias("value")
    )


def test_conform_to_schema_reorders_drops_and_adds_columns(spark):
    df = union_by_name(
        [
            create_metadata_df(spark, [(1, "x")], "b int, c string"),
            create_metadata_df(spark, [(2,)], "b int"),
        ]
    )
    conformed = conform_to_schema(df, "a date, b bigint")
    assert conformed.dtypes == [("a", "date"), ("b", "bigint")]
    assert collect_sorted(conformed) == [(None, 1), (None, 2)]


def test_first_per_key_keeps_whole_rows_and_limits_before_shuffle(spark):
    df = create_metadata_df(
        spark,
        [(1, 9, "fuller"), (1, 2, None), (None, 5, "x")],
        "key int, seq int, value string",
    )
    deduplicated = first_per_key(df.repartition(3), ["key"], ["seq"])
    assert "Partial" in get_executed_plan(deduplicated)
    assert collect_sorted(deduplicated) == [(1, 2, None), (None, 5, "x")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_join, how):
    lookup = create_metadata_df(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), *[(key, "d") for key in range(8, 300)]],
        "key int, tag string",
    )
    assert collect_sorted(lookup_join(skewed, lookup, ["key"], how)) == collect_sorted(
        skewed.join(lookup, "key", how)
    )


def test_salting_distributes_hot_key_with_duplicate_rows(skewed):
    salting = Salting(skewed, ["key"])
    bucket_sizes = Counter(
        collect_sorted(salting.scatter(skewed).select(*salting.keys))
    )
    assert max(bucket_sizes.values()) < 500
    assert {
        key
        for key, salt_count in Counter(key for _, key in bucket_sizes).items()
        if salt_count > 1
    } == {7, None}


def test_flags_and_drops_orphans(spark, either_join):
    children = create_metadata_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    parents = create_metadata_df(spark, [(1,), (1,), (None,)], "key int")
    assert collect_sorted(flag_orphans(children, parents, ["key"])) == [
        (1, False),
        (1, False),
        (2, True),
        (None, False),
    ]
    assert collect_sorted(drop_orphans(children, parents, ["key"])) == [(1,), (1,)]


def test_global_index_is_contiguous_across_range_partitions(spark, many_partitions):
    df = spark.range(5000).select(
        when(col("id") % 3 != 0, col("id") % 11).alias("key"), (-col("id")).alias("tie")
    )
    indexed = add_global_index(df, [asc_nulls_last("key"), "tie"])
    assert indexed.total == 5000
    assert len(indexed.rows.inputFiles()) == 8
    assert collect_sorted(indexed.rows) == [
        (*row, position) for position, row in enumerate(collect_sorted(df))
    ]


@pytest.mark.parametrize(
    ("limit", "offset", "expected"),
    [
        (20, 40, range(40, 60)),
        (5000, -5, range(2000)),
        (-1, 0, []),
        (20, 2490, range(2490, 2500)),
        (20, 2500, []),
    ],
)
def test_get_page_clamps_limit_and_offset(spark, limit, offset, expected):
    page = paging.get_page(spark.range(2500).repartition(4), ["id"], limit, offset)
    assert [row.id for row in page.collect()] == list(expected)


def test_get_page_uses_top_k_scan(spark):
    assert "TakeOrderedAndProject" in get_executed_plan(
        paging.get_page(spark.range(2500).repartition(4), ["id"], 20, 40)
    )


def test_consecutive_pages_return_each_row_exactly_once(spark, many_partitions):
    requests = create_metadata_df(
        spark,
        [(70, offset) for offset in range(0, 1100, 70)],
        "page_limit int, page_offset bigint",
    )
    pages = paging.serve_pages(requests, add_global_index(spark.range(1000), ["id"]))
    assert collect_sorted(
        pages.select("id", col("page_offset") + col("page_position"))
    ) == [(n, n) for n in range(1000)]


def test_unrequested_blocks_are_filtered_before_page_join(spark, no_broadcast):
    indexed = add_global_index(spark.range(10_000), ["id"])
    filtered = paging.filter_requested_ranges(
        *indexed, create_metadata_df(spark, [(0,), (640,), (640,)], "start bigint")
    )
    assert collect_sorted(filtered.select("id")) == [
        (n,) for n in [*range(64), *range(640, 704)]
    ]

    requests = create_metadata_df(
        spark, [(5, 700)], "page_limit int, page_offset bigint"
    )
    plan = get_executed_plan(paging.serve_pages(requests, indexed))
    assert (
        plan.rindex("Exchange hashpartitioning(_salt")
        < plan.rindex("LeftSemi")
        < plan.rindex("FileScan")
    )


def test_wide_compressible_lookup_is_not_broadcast(spark):
    wide_df = materialize(
        spark.range(500).withColumn("overview", array(repeat(lit("fog "), 25_000))),
        "wide",
    )
    assert (
        estimate_size_bytes(wide_df)
        < broadcast_threshold(spark)
        < 50_000_000
        < estimate_memory_bytes(wide_df)
    )
    assert fits_broadcast(wide_df.select("id")) and not fits_broadcast(wide_df)
    assert "SortMergeJoin [_salt" in get_executed_plan(
        lookup_join(spark.range(10**7), wide_df, ["id"], "left")
    )


def test_aggregated_lookup_is_computed_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    lookup = spark.range(100).mapInArrow(count_rows, "id bigint").groupBy("id").count()
    assert (
        lookup_join(spark.range(50), lookup, ["id"]).count(),
        rows_processed.value,
    ) == (50, 100)


def test_page_documents_include_pagination_metadata(spark):
    documents = paging.build_page_documents(
        add_global_index(spark.range(5), [desc("id")]), col("id"), page_size=3
    )
    assert sorted(
        (tuple(document.pagination), document.data) for document in documents.collect()
    ) == [
        ((3, 0, 3, 5), [4, 3, 2]),
        ((3, 3, 2, 5), [1, 0]),
    ]


def test_upsert_overwrites_with_nulls_and_tracks_previous_values(spark):
    target = create_metadata_df(spark, [(1, 5), (2, None), (3, 7)], "id int, value int")
    batch = create_metadata_df(
        spark, [(1, None), (2, None), (4, None)], "id int, value int"
    )
    assert collect_sorted(upsert(target, batch, ["id"])) == [
        (1, None, 5, 1, "updated"),
        (2, None, None, 1, "unchanged"),
        (3, 7, None, 0, "unchanged"),
        (4, None, None, 1, "inserted"),
    ]


def test_topological_sort_puts_parents_first_for_any_input_order():
    for tables in permutations(STAR_SCHEMA):
        ordered = sort_topologically(tables)
        assert all(
            ordered.index(key.parent) < ordered.index(table)
            for table in STAR_SCHEMA
            for key in table.foreign_keys
        )
    assert sort_topologically(STAR_SCHEMA) == list(STAR_SCHEMA)


@pytest.mark.parametrize("block_bits", [4, 22])
def test_traverse_links_matches_sequential_traversal(spark, block_bits):
    rng = random.Random(5)
    chains = {
        chain: {
            node: (
                rng.choice(
                    [node + 1] * 200
                    + [node + 2, node + 9, node + 40] * 5
                    + [None, node, 0]
                ),
                rng.randrange(4),
            )
            for node in range(-2, 150)
            if rng.random() < 0.99
        }
        for chain in range(30)
    }
    chains[30] = {1: (2, 1)}

    expected = []
    for chain, nodes in chains.items():
        path = [0] if 0 in nodes else []
        while path and nodes[path[-1]][0] in nodes and nodes[path[-1]][0] > path[-1]:
            path.append(nodes[path[-1]][0])
        if path:
            expected.append(
                (
                    chain,
                    path[-1],
                    nodes[path[-1]][0],
                    len(path),
                    sum(nodes[node][1] for node in path),
                )
            )

    rows = [
        (chain, node, *attrs)
        for chain, nodes in chains.items()
        for node, attrs in nodes.items()
    ]
    links_df = create_metadata_df(
        spark, rows, "chain int, node bigint, link bigint, weight int"
    )
    assert (
        collect_sorted(traverse_links(links_df, ["chain"], block_bits=block_bits))
        == expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(800, 850)],
        (5000, 5000),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] * 2

    components: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]

    actual = connected_components(
        create_metadata_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted(actual) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize(
    ("giants", "basket_size"),
    [(0, 256), (1, 16), (3, 16), (8, 16), (9, 16), (40, 16), (70, 16)],
)
def test_top_k_similar_items_matches_brute_force(spark, giants, basket_size):
    rng = random.Random(giants)
    probabilities = {
        user: 0.75 if user < giants else 0.3 if user < giants + 2 else 0.03
        for user in range(giants + 55)
    }
    users_by_item = {
        item: {
            user
            for user, probability in probabilities.items()
            if item == 0 or rng.random() < probability
        }
        for item in range(90)
    }

    expected = []
    for item, users in users_by_item.items():
        scored = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_item,
                len(users & other_users),
            )
            for other_item, other_users in users_by_item.items()
            if other_item != item and len(users & other_users) >= 2
        )
        expected += [
            (item, rank, other_item, overlap, -score)
            for rank, (score, other_item, overlap) in enumerate(scored[:4], 1)
        ]

    interactions = create_metadata_df(
        spark,
        [(item, user) for item, users in users_by_item.items() for user in users],
        "item bigint, user bigint",
    )
    degrees = interactions.groupBy("user").agg(count("*").alias("degree"))
    assert select_heavy_users(degrees, min_degree=45) == list(range(giants))
    similar_items = top_k_similar_items(
        interactions, 4, 2, basket_size, min_heavy_degree=45, block_rows=32
    )
    assert collect_sorted(similar_items) == sort_rows(expected)
