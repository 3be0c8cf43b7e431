"""Encode documents into their n-best SentencePiece segmentations, and decode ids back into text.

Each text is split into spans, mostly words, whose boundaries no piece crosses. For each distinct span
in a chunk, the forward pass computes the best path and the score gap to the second best. The n best
paths of a whole text can differ from the best one only in the n - 1 spans with the smallest gaps, so
the backward search runs only on the lattices of those spans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    make_valid_utf8,
    reverse,
    size,
)

from filmstrata.llm.batches import (
    CHUNK_BYTES,
    binary_array,
    list_array,
    map_texts,
    map_values,
    sizes_to_offsets,
)
from filmstrata.llm.piece_lattice import (
    NO_PATH,
    SCORE_UNIT,
    Lattice,
    Vocabulary,
    paths_by_score,
)

_ENCODED_SCHEMA = (
    "ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>, "
    "round_trip boolean"
)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Replace ``text`` with its ``n_best`` segmentations, overwriting input columns that share an output name.

    ``ids`` is the best segmentation, with ``n_tokens`` pieces whose log probabilities sum to ``score``.
    ``alternatives`` lists the others, best first, each as its score and its edits to ``ids``; see
    `alternative_ids`. Ties are broken deterministically. ``round_trip`` is true if decoding ``ids``
    reproduces the text.

    Texts get a leading space and are not normalised, so no character is lost. A null or empty text
    has no ids, score 0 and no alternatives. Long texts are not truncated, rows are encoded
    independently without a shuffle, and empty input gives an empty result.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode_batch = partial(_encode, vocabulary=vocabulary, n_best=n_best)
    encoded_df = map_texts(docs, "text", encode_batch, _ENCODED_SCHEMA, 4 * CHUNK_BYTES)
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Reconstruct the full id list for one of the ``alternatives`` returned by `encode_texts`."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(alternative["edits"]), ids, apply_edit)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, overwriting any input column with that name.

    A null or empty list decodes to an empty string. Null ids and control piece ids are skipped,
    invalid UTF-8 bytes become U+FFFD, and an out-of-vocabulary id raises an error.
    """
    piece_bytes = vocabulary.spellings
    ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    decoded_df = map_values(
        df,
        "ids",
        ids,
        lambda id_lists: [_decode(id_lists, piece_bytes)],
        "text binary",
        CHUNK_BYTES,
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _decode(ids: pa.ListArray, piece_bytes: pa.BinaryArray) -> list[bytes]:
    offsets = ids.offsets.to_numpy()
    pieces = list_array(
        offsets - offsets[0], piece_bytes.take(ids.flatten()).fill_null(b"")
    )
    return [
        text.removeprefix(b" ")
        for text in pc.binary_join(pieces, pa.scalar(b"")).to_pylist()
    ]


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> list:
    original_texts = texts.to_pylist()
    data = np.frombuffer(
        b"".join(b" " + text for text in original_texts if text), np.uint8
    )
    text_offsets = sizes_to_offsets(
        np.array([len(text) + bool(text) for text in original_texts])
    )
    is_boundary = np.append(vocabulary.span_starts(data), True)
    is_boundary[text_offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    text_span_offsets = np.searchsorted(span_offsets, text_offsets)

    spans = binary_array(span_offsets, data)
    encoded_spans = spans.dictionary_encode()
    span_codes = encoded_spans.indices.to_numpy()
    paths, best_scores, second_best_scores = vocabulary.best_paths(
        encoded_spans.dictionary
    )
    paths = paths.take(encoded_spans.indices)
    token_offsets = paths.offsets.to_numpy()
    flat_ids = paths.values.to_numpy()
    ids = list_array(token_offsets[text_span_offsets], paths.values)
    scores = np.diff(sizes_to_offsets(best_scores[span_codes])[text_span_offsets])

    score_gaps = np.where(
        second_best_scores > NO_PATH, best_scores - second_best_scores, -NO_PATH
    )[span_codes]
    get_lattice = lru_cache(4096)(vocabulary.lattice)
    alternatives = []
    for score, (start, end) in zip(scores.tolist(), pairwise(text_span_offsets)):
        candidate_indices = start + np.sort(
            np.argsort(score_gaps[start:end], kind="stable")[: n_best - 1]
        )
        candidate_spans = [
            (
                spans[i].as_py(),
                token_offsets[i] - token_offsets[start],
                flat_ids[token_offsets[i] : token_offsets[i + 1]].tolist(),
            )
            for i in candidate_indices[score_gaps[candidate_indices] < -NO_PATH]
        ]
        alternatives.append(
            _find_alternative_paths(candidate_spans, score, n_best - 1, get_lattice)
        )

    round_trip = [
        decoded == text
        for decoded, text in zip(_decode(ids, vocabulary.spellings), original_texts)
    ]
    return [ids, scores * SCORE_UNIT, alternatives, round_trip]


def _find_alternative_paths(
    candidate_spans: list[tuple[bytes, int, list[int]]],
    best_score: int,
    max_alternatives: int,
    get_lattice: Callable[[bytes], Lattice],
) -> list[tuple]:
    """Return a text's next-best paths, given the (bytes, token offset, best ids) of the spans where they may differ."""
    lattices = [get_lattice(span) for span, _, _ in candidate_spans]
    fixed_spans_score = best_score - sum(lattice.forward[-1] for lattice in lattices)
    alternatives = []
    for score, path in islice(paths_by_score(lattices), max_alternatives + 1):
        if edits := [
            (start, len(best_ids), new_ids)
            for (_, start, best_ids), new_ids in zip(candidate_spans, path)
            if new_ids != best_ids
        ]:
            alternatives.append(((fixed_spans_score + score) * SCORE_UNIT, edits))
    return alternatives[:max_alternatives]
