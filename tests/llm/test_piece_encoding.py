import random

import pytest
from pyspark.sql.functions import array, col, concat, struct, transform

from filmstrata.llm.piece_encoding import alternative_ids, decode_ids, encode_texts
from filmstrata.llm.piece_lattice import Vocabulary
from filmstrata.llm.queries import piece_model_file, production_vocabulary
from filmstrata.session import create_metadata_df
from tests.llm.support import (
    documents,
    needs_tokenizers,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

# Synthetic vocabulary with many tied paths, where "c" appears only inside a longer piece.
PIECES = {"▁": -2, "a": -2, "b": -2, "é": -3}
PIECES |= {"▁a": -3, "ab": -3, "ba": -3, "aba": -4.5, "▁▁": -3.25, "bc": -1, "aé": -6}
IDS = {piece.replace("▁", " "): 256 + index for index, piece in enumerate(PIECES)}
SCORES = dict(zip(IDS.values(), PIECES.values())) | dict.fromkeys(range(256), -16)
TOY_VOCABULARY = Vocabulary(
    dict(zip(IDS.values(), PIECES.items())), range(256), 256 + len(PIECES)
)

PATHS_TYPE = "array<struct<score: double, ids: array<int>>>"


def reference_nbest_scores(text, n_best):
    """Compute the n-best path scores by dynamic programming, keeping the top ``n_best`` at each position."""
    scores = [[0]]
    for end in range(1, len(text) + 1):
        edges = [
            (len(piece), SCORES[token_id])
            for piece, token_id in IDS.items()
            if text.endswith(piece, 0, end)
        ]
        if text[end - 1] not in IDS:
            edges.append((1, -16 * len(text[end - 1].encode())))
        scores.append(
            sorted(
                (
                    score + edge_score
                    for length, edge_score in edges
                    for score in scores[-length]
                ),
                reverse=True,
            )[:n_best]
        )
    return scores[-1]


def with_all_paths(encoded):
    alt_paths = transform(
        "alternatives",
        lambda alt: struct(alt["score"], alternative_ids(col("ids"), alt)),
    )
    return encoded.withColumn(
        "paths", concat(array(struct("score", "ids")), alt_paths.cast(PATHS_TYPE))
    )


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_nbest_paths_match_reference_and_decode_to_input(spark, n_best):
    rng = random.Random(n_best)
    texts = [
        "".join(rng.choices("aaabb  éc🏮", k=rng.randrange(1, 30))) for _ in range(300)
    ] + ["ab" * 90 + " a"]
    bytes_by_id = {token_id: piece.encode() for piece, token_id in IDS.items()} | {
        n: bytes([n]) for n in range(256)
    }
    encoded = with_all_paths(
        encode_texts(documents(spark, enumerate(texts)), TOY_VOCABULARY, n_best)
    )
    for doc_id, paths, round_trip in encoded.select(
        "doc_id", "paths", "round_trip"
    ).collect():
        text = " " + texts[doc_id]
        assert [score for score, _ in paths] == pytest.approx(
            reference_nbest_scores(text, n_best)
        )
        assert round_trip and len({tuple(ids) for _, ids in paths}) == len(paths)
        for score, ids in paths:
            assert b"".join(map(bytes_by_id.get, ids)).decode() == text
            assert sum(map(SCORES.get, ids)) == pytest.approx(score)


@needs_tokenizers
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), make_edge_case_documents()[:2], []],
    ids=["odd", "no text", "empty"],
)
def test_round_trips_with_edge_cases_and_column_name_collisions(spark, rows):
    vocabulary = production_vocabulary()
    encoded = encode_texts(with_clashing_columns(documents(spark, rows)), vocabulary)
    decoded = decode_ids(encoded, vocabulary).select(
        "doc_id", "text", "round_trip", col("n_tokens") > 0, "row"
    )
    assert collect_sorted(decoded) == sort_rows(
        (doc_id, text or "", True, bool(text), "extra") for doc_id, text, _ in rows
    )


@needs_tokenizers
def test_token_ids_are_interoperable_with_sentencepiece(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=piece_model_file())
    vocabulary = production_vocabulary()
    texts = ["  Hello,  wide world!\n\tÇa va? 🏮 12.5", generate_text(1, 300)]
    encoded = with_all_paths(
        encode_texts(documents(spark, enumerate(texts)), vocabulary)
    )
    for doc_id, paths in encoded.select("doc_id", "paths").collect():
        assert [model.decode(ids) for _, ids in paths] == [texts[doc_id]] * 4
        assert len(paths[0].ids) <= 1.05 * len(model.encode(texts[doc_id]))
    sentencepiece_df = create_metadata_df(
        spark,
        [(model.encode(text, add_bos=True, add_eos=True),) for text in texts],
        "ids array<int>",
    )
    assert collect_sorted(decode_ids(sentencepiece_df, vocabulary)) == sort_rows(
        (text,) for text in texts
    )


def test_decode_skips_null_ids_and_replaces_invalid_utf8(spark):
    ids_df = create_metadata_df(
        spark, [(None,), ([],), ([IDS[" a"], None, 0xFF],)], "ids array<int>"
    )
    assert collect_sorted(decode_ids(ids_df, TOY_VOCABULARY)) == [
        ("",),
        ("",),
        ("a\ufffd",),
    ]
