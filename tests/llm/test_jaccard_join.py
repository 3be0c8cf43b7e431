import random
from fractions import Fraction

import pytest

from filmstrata.llm import jaccard_join
from filmstrata.llm.jaccard_join import jaccard_components
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links", "kept"]


def brute_force_jaccard_join(rows, width, threshold):
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_lowercase_words(text)
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for index, row in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        root = min(
            visited, key=lambda node: (rows[node][0] is None, rows[node][0], node)
        )
        result.append(
            (
                row[0],
                len(shingle_sets[index]),
                rows[root][0],
                len(neighbors[index]),
                root == index,
            )
        )
    return sort_rows(result)


def make_near_duplicate_documents():
    """Generate chains, a large near-duplicate cluster, duplicates, a template, boilerplate and threshold pairs."""
    rng = random.Random(5)
    boilerplate = generate_text("common", 12)
    texts = [
        f"{boilerplate} {generate_text(seed, rng.choice([0, 1, 3, 40]))}"
        for seed in range(60)
    ]
    for seed, cluster_size, is_chain in (
        (100, 70, False),
        (101, 25, True),
        (102, 6, True),
    ):
        words = generate_text(seed, 90).split()
        for _ in range(cluster_size):
            edited = list(words)
            edited[rng.randrange(len(edited))] = rng.choice(
                ["x", "y", f"w{rng.random()}"]
            )
            texts.append(" ".join(edited[: rng.choice([90, 90, 84])]))
            words = edited if is_chain else words
    texts += [f"{generate_text(103, 50)} page{i}" for i in range(10)] + [
        texts[70].upper(),
        *[texts[61]] * 20,
    ]
    tokens = [f"n{i}" for i in range(30)]
    texts += [" ".join(tokens[:length]) for length in (20, 23)] + [
        " ".join(tokens[::-1][:end]) for end in (19, 23)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(4, "0.85", 16), (1, "0.5", 1024)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, block_rows
):
    rows = make_near_duplicate_documents()
    result = jaccard_components(
        documents(spark, rows), width, float(threshold), block_rows
    )
    assert collect_sorted(result.select(RESULT_COLUMNS)) == brute_force_jaccard_join(
        rows, width, Fraction(threshold)
    )


def test_disabling_link_counts_prunes_block_pairs_and_preserves_components(
    spark, monkeypatch
):
    rng = random.Random(7)
    texts = [text for _, text in make_near_duplicate_documents()]
    for i in range(320):
        # The last 20 documents each modify the previous one, forming a chain that diverges from the cluster.
        words = (texts[-1] if i >= 300 else generate_text("hot", 300)).split()
        for position in rng.sample(range(len(words)), 5 if i >= 300 else 2):
            words[position] = f"w{i}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    block_pair_counts = []
    find_links = jaccard_join._links

    def spy_on_links(nodes, block_pairs, bound):
        block_pair_counts.append(
            block_pairs.select("band", "block", "other_band", "other_block")
            .distinct()
            .count()
        )
        return find_links(nodes, block_pairs, bound)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    result = jaccard_components(documents(spark, rows), block_rows=6, count_links=False)
    assert collect_sorted(result.select(RESULT_COLUMNS)) == [
        (*row[:3], None, row[4])
        for row in brute_force_jaccard_join(rows, 5, Fraction(4, 5))
    ]
    assert sum(block_pair_counts) < (300 / 6) ** 2 / 2


def test_finds_duplicates_across_panels_without_broadcast(spark, no_broadcast):
    ids_df = spark.range(9000, numPartitions=2)
    docs = ids_df.selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', id div 2 || '') AS text"
    )
    result = collect_sorted(
        jaccard_components(docs).select("doc_id", "component_id", "n_links")
    )
    expected_pairs = [
        (n, n, 0) if (n ^ 1) % 3 == 0 else (n, n & ~1, 1) for n in range(9000)
    ]
    assert result == [
        (n, 0, 2999) if n % 3 == 0 else expected_pairs[n] for n in range(9000)
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_column_name_collisions(spark, rows):
    result = jaccard_components(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted(result.select(RESULT_COLUMNS)) == brute_force_jaccard_join(
        rows, 5, Fraction(4, 5)
    )
    assert result.filter("signature = 'extra'").count() == len(rows)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)
