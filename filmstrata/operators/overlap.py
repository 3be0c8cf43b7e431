"""Exact top-k Jaccard similarity between items, based on their sets of users.

Only items that share a user are compared. The cost is quadratic in the number of items per user,
so users are split between two strategies, both of which are exact:

* Heavy users generate no pairs. Each item stores its heavy users in a variable-width bitset,
  so each additional heavy user costs one bit per item.
* All other users have their items split into buckets of bounded size. Co-occurrences are counted
  by bucket, so the work per task does not depend on any single user's activity.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from filmstrata.operators.bit_sets import BLOCK_ROWS, nearest_neighbours_by_bitset
from filmstrata.operators.frames import top_per_key, union_by_name
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize, shuffle_partitions, create_metadata_df

BUCKET_SIZE = 256

# Below this many items per user, generating pairs is cheaper than bitsets, however small the table.
MIN_HEAVY_DEGREE = 1024
# Cost model: adding this many users to every mask costs as much as one more pair per membership.
_USERS_PER_PAIR = 4


def top_k_similar_items(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    bucket_size: int = BUCKET_SIZE,
    min_heavy_degree: int = MIN_HEAVY_DEGREE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` most similar items for each item, among those sharing at least ``min_shared`` users.

    ``memberships`` contains distinct (``item``, ``user``) integer pairs. The result has ``item``,
    ``place``, ``other``, ``shared`` and ``similarity``. Ties are broken by ascending ``other``.
    """
    degrees = memberships.groupBy("user").agg(F.count("*").alias("degree"))
    multi_bucket_users = materialize(
        degrees.filter(col("degree") > bucket_size), "busy-users"
    )
    heavy_users = select_heavy_users(multi_bucket_users, min_heavy_degree)
    bit_positions = create_metadata_df(
        memberships.sparkSession,
        zip(heavy_users, range(len(heavy_users))),
        "user bigint, heavy_no int",
    )
    tagged_memberships = memberships.join(broadcast(bit_positions), "user", "left")
    items = materialize(
        _build_item_bitmasks(tagged_memberships, len(heavy_users)).filter(
            col("size") >= min_shared
        ),
        "items",
    )

    pair_counts = _count_co_occurrences(
        tagged_memberships.filter("heavy_no is null"), multi_bucket_users, bucket_size
    )
    top_k = _rank_candidates(
        _add_pair_stats(
            pair_counts.filter(col("shared") >= min_shared - len(heavy_users)),
            items,
            min_shared,
        ),
        k,
    )
    if len(heavy_users) >= min_shared:
        # An item's current k-th similarity is the lower bound for candidates that share only heavy users with it.
        top_k = materialize(top_k, "best-so-far")
        thresholds = top_k.filter(col("place") == k).select(
            "item", col("similarity").alias("floor")
        )
        query_items = items.join(thresholds, "item", "left").fillna(0.0, ["floor"])
        candidates = union_by_name(
            [
                top_k,
                nearest_neighbours_by_bitset(query_items, k, min_shared, block_rows),
            ]
        )
        top_k = _rank_candidates(
            candidates.groupBy("item", "other", "sizes").agg(
                F.max("shared").alias("shared")
            ),
            k,
        )
    return top_k.select("item", "place", "other", "shared", "similarity")


def select_heavy_users(degrees: DataFrame, min_degree: int) -> list[int]:
    """Return the most active users above ``min_degree``, for whom bitsets are cheaper than pairs.

    Per item, the pair count grows with the user's ``degree`` and the mask width with the number of
    heavy users. Users are selected until the two costs balance, which also keeps their number below
    twice the square root of the membership count.
    """
    candidates = degrees.filter(col("degree") > min_degree)
    histogram = sorted(candidates.groupBy("degree").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    heavy_degrees = [
        degree
        for (degree, _), count in zip(histogram, cumulative_counts)
        if count <= _USERS_PER_PAIR * degree
    ]
    if not heavy_degrees:
        return []
    return sorted(
        user
        for (user,) in candidates.filter(col("degree") >= heavy_degrees[-1])
        .select("user")
        .collect()
    )


def _build_item_bitmasks(memberships: DataFrame, heavy_user_count: int) -> DataFrame:
    """Return each item with its user count (``size``) and a bitmask of its heavy users (``mask``)."""
    if not heavy_user_count:
        return memberships.groupBy("item").agg(
            F.count("*").alias("size"), array().cast("array<bigint>").alias("mask")
        )
    words = memberships.groupBy(
        "item", coalesce(shiftright("heavy_no", 6), lit(0)).alias("word")
    ).agg(
        F.count("*").alias("size"),
        bit_or(expr("shiftleft(1L, heavy_no % 64)")).alias("bits"),
    )
    items = words.groupBy("item").agg(
        F.sum("size").alias("size"),
        map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
    )
    word_indices = sequence(lit(0), lit((heavy_user_count - 1) // 64))
    mask = transform(word_indices, lambda index: coalesce(col("words")[index], lit(0)))
    return items.select("item", "size", mask.alias("mask"))


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    scored = candidates.withColumn(
        "similarity", col("shared") / (col("sizes") - col("shared"))
    )
    return top_per_key(scored, ["item"], [desc("similarity"), "other"], k)


def _bucket_id(item: Column, degree: Column, bucket_size: int) -> Column:
    """Return the zero-based hash bucket of ``item`` for a user with ``degree`` items."""
    return pmod(xxhash64(item), ceil(degree / bucket_size))


def _count_co_occurrences(
    memberships: DataFrame, multi_bucket_users: DataFrame, bucket_size: int
) -> DataFrame:
    """Count shared users for each unordered item pair that co-occurs in ``memberships``."""
    buckets = (
        lookup_join(memberships, multi_bucket_users, ["user"], "left")
        .fillna(1, ["degree"])
        .groupBy(
            "user",
            "degree",
            _bucket_id(col("item"), col("degree"), bucket_size).alias("basket"),
        )
        .agg(collect_list("item").alias("items"))
    )
    subsequent_items = F.slice("items", col("index") + 2, size("items"))
    bucket_items = buckets.select("items", posexplode("items").alias("index", "a"))
    intra_bucket_pairs = bucket_items.select("a", explode(subsequent_items).alias("b"))

    # Give each pair of a user's buckets its own shuffle key to spread highly active users across the cluster.
    other_bucket = explode(
        sequence(lit(0), ceil(col("degree") / bucket_size) - 1)
    ).alias("partner")
    bucket_pair_keys = {
        "low": least("basket", "partner"),
        "high": greatest("basket", "partner"),
    }
    cross_bucket_pairs = (
        buckets.filter(col("degree") > bucket_size)
        .select("*", other_bucket)
        .filter("basket != partner")
        .withColumns(bucket_pair_keys)
        .repartition(
            shuffle_partitions(memberships.sparkSession), "user", *bucket_pair_keys
        )
        .groupBy("user", *bucket_pair_keys)
        .agg(collect_list("items").alias("two"))
        .select("two", explode(col("two")[0]).alias("a"))
        .select("a", explode(col("two")[1]).alias("b"))
    )
    item_pair_keys = least("a", "b").alias("item"), greatest("a", "b").alias("other")
    return (
        intra_bucket_pairs.unionByName(cross_bucket_pairs)
        .groupBy(*item_pair_keys)
        .agg(F.count("*").alias("shared"))
    )


def _count_shared_heavy_users() -> Column:
    bit_counts = zip_with(
        "mask", "other_mask", lambda left, right: bit_count(left.bitwiseAND(right))
    )
    return when(
        size("mask") > 0, aggregate(bit_counts, lit(0), lambda acc, x: acc + x)
    ).otherwise(0)


def _add_pair_stats(pairs: DataFrame, items: DataFrame, min_shared: int) -> DataFrame:
    """Add shared heavy users and the summed ``sizes``, and emit pairs that meet ``min_shared`` in both directions."""
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    directed_pairs = array(struct("item", "other"), reversed_pair)
    return (
        pairs.join(items, "item")
        .join(items.toDF("other", "other_size", "other_mask"), "other")
        .withColumn("shared", col("shared") + _count_shared_heavy_users())
        .filter(col("shared") >= min_shared)
        .select(
            inline(directed_pairs),
            "shared",
            (col("size") + col("other_size")).alias("sizes"),
        )
    )
