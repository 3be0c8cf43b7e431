"""SentencePiece segmentation lattice over UTF-8 bytes, with forward Viterbi scoring and backward A* search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from filmstrata.llm.batches import list_array

# Scores are fixed-point natural log probabilities (integer millionths), so sums are exact in any order.
SCORE_UNIT = 1e-6
NO_PATH = -(1 << 60)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10.0
_MAX_BATCHED_SPAN_LENGTH = 64


class Lattice(NamedTuple):
    """Incoming (start, piece id, score) edges and the best forward score for each position in a span."""

    edges: list[list[tuple[int, int, int]]]
    forward: list[int]


class Vocabulary:
    """A SentencePiece vocabulary stored as bytes, with the space marker replaced by a literal space.

    Characters without their own piece can fall back to byte pieces, so every text can be encoded.
    """

    def __init__(
        self, pieces: dict[int, tuple[str, float]], byte_ids: Sequence[int], size: int
    ) -> None:
        """``pieces`` maps each id to (text, log probability). ``byte_ids`` holds the piece id of each byte value."""
        self.ids = {
            text.replace(_SPACE_MARKER, " ").encode(): piece_id
            for piece_id, (text, _) in pieces.items()
        }
        self.byte_ids = np.array(byte_ids, np.int32)
        bytes_by_id = {piece_id: piece for piece, piece_id in self.ids.items()}
        bytes_by_id |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(size)], pa.binary()
        )
        self.lengths = np.array(
            [len(bytes_by_id.get(piece_id, b"")) for piece_id in range(size)]
        )

        fallback = ("", min(score for _, score in pieces.values()) - _FALLBACK_PENALTY)
        self.scores = np.array(
            [
                round(pieces.get(piece_id, fallback)[1] / SCORE_UNIT)
                for piece_id in range(size)
            ]
        )
        self.is_character = np.array(
            [len(pieces.get(piece_id, fallback)[0]) == 1 for piece_id in range(size)]
        )

        # Prefix trie: the transition at index n packs a parent node and a byte, and leads to node n + 1.
        prefixes = sorted(
            {piece[:end] for piece in self.ids for end in range(len(piece) + 1)}
        )
        self.nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.steps = pd.Index(
            [self.nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.node_ids = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.can_join = np.zeros(1 << 16, bool)
        self.can_join[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True

    def span_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries that no piece can cross. Every path passes through all of them."""
        return np.append(
            True, ~self.can_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )[: len(data)]

    def lattice(self, span: bytes) -> Lattice:
        edges: list[list] = [[] for _ in range(len(span) + 1)]
        forward = [0] + [NO_PATH] * len(span)
        covered_until = 0
        for start in range(len(span)):
            matches, end = [], start + 1
            while end <= len(span) and (piece := span[start:end]) in self.nodes:
                if piece in self.ids:
                    matches.append((end, self.ids[piece]))
                    covered_until = (
                        end if self.is_character[self.ids[piece]] else covered_until
                    )
                end += 1
            if covered_until <= start:
                matches.append((start + 1, self.byte_ids.item(span[start])))
            for end, piece_id in matches if forward[start] > NO_PATH else ():
                score = self.scores.item(piece_id)
                edges[end].append((start, piece_id, score))
                forward[end] = max(forward[end], forward[start] + score)
        return Lattice(edges, forward)

    def best_paths(
        self, spans: pa.BinaryArray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each span's best-path piece ids, best score and second-best score (`NO_PATH` if there is none).

        The forward pass is vectorised across all short spans and advances one position at a time. The
        working arrays are indexed by piece end position.
        """
        offsets = np.frombuffer(spans.buffers()[1], np.int32, len(spans) + 1).astype(
            np.int64
        )
        data = np.frombuffer(spans.buffers()[2] or b"", np.uint8, offsets[-1])
        sizes = np.diff(offsets)
        best, second_best = np.full((2, len(data) + 1), NO_PATH)
        last_piece = np.zeros(len(data) + 1, np.int32)
        covered_until = np.zeros(len(spans), np.int64)

        def relax_edges(
            span_ids: np.ndarray, start: int, end: int, piece_ids: np.ndarray
        ) -> None:
            src = offsets[span_ids] + start
            dst = offsets[span_ids] + end
            score = self.scores[piece_ids]
            candidate, runner_up = (
                (best[src] + score, second_best[src] + score)
                if start
                else (score, NO_PATH)
            )
            current_best = best[dst]
            second_best[dst] = np.maximum(
                np.maximum(second_best[dst], runner_up),
                np.minimum(current_best, candidate),
            )
            improved = np.flatnonzero(candidate > current_best)
            best[dst[improved]], last_piece[dst[improved]] = (
                candidate[improved],
                piece_ids[improved],
            )

        active_spans = short_spans = np.flatnonzero(sizes <= _MAX_BATCHED_SPAN_LENGTH)
        for start in range(sizes[short_spans].max(initial=0)):
            span_ids = active_spans = active_spans[sizes[active_spans] > start]
            nodes, end = np.zeros(len(span_ids), np.int64), start
            while len(span_ids):
                nodes, end = (
                    self.steps.get_indexer(nodes << 8 | data[offsets[span_ids] + end])
                    + 1,
                    end + 1,
                )
                terminal = np.flatnonzero(self.node_ids[nodes] >= 0)
                matched_spans, piece_ids = (
                    span_ids[terminal],
                    self.node_ids[nodes[terminal]],
                )
                relax_edges(matched_spans, start, end, piece_ids)
                covered_until[matched_spans[self.is_character[piece_ids]]] = end
                remaining = np.flatnonzero((nodes > 0) & (sizes[span_ids] > end))
                span_ids, nodes = span_ids[remaining], nodes[remaining]
            fallback_spans = active_spans[covered_until[active_spans] <= start]
            relax_edges(
                fallback_spans,
                start,
                start + 1,
                self.byte_ids[data[offsets[fallback_spans] + start]],
            )

        on_path, span_ids, ends = (
            np.zeros(len(data) + 1, bool),
            short_spans,
            offsets[short_spans + 1],
        )
        while len(span_ids):
            on_path[ends] = True
            ends = ends - self.lengths[last_piece[ends]]
            remaining = ends > offsets[span_ids]
            span_ids, ends = span_ids[remaining], ends[remaining]

        for span_id in np.flatnonzero(sizes > _MAX_BATCHED_SPAN_LENGTH):
            (score, (ids,)), *alternatives = islice(
                paths_by_score([self.lattice(spans[span_id].as_py())]), 2
            )
            ends = offsets[span_id] + np.cumsum(self.lengths[ids])
            on_path[ends], last_piece[ends] = True, ids
            best[ends[-1]], second_best[ends[-1]] = score, (
                alternatives[0][0] if alternatives else NO_PATH
            )

        ends = np.flatnonzero(on_path)
        ids = list_array(np.searchsorted(ends, offsets, side="right"), last_piece[ends])
        return ids, best[offsets[1:]], second_best[offsets[1:]]


def paths_by_score(
    lattices: Sequence[Lattice],
) -> Iterator[tuple[int, list[list[int]]]]:
    """Yield every path through a sequence of lattices as (score, piece ids per lattice), best first.

    A* search runs backward from the end. The forward score at each position is an exact heuristic, so
    paths complete in score order. Ties are broken in favour of the deepest partial path.
    """
    prefix_scores = [0]
    for lattice in lattices:
        prefix_scores.append(prefix_scores[-1] + lattice.forward[-1])
    counter = count(1)
    heap = [(-prefix_scores[-1], len(lattices), 0, 0, 0, None)]
    while heap:
        _, index, position, _, score, tail = heapq.heappop(heap)
        if position == 0 and index == 0:
            ids: list[list[int]] = [[] for _ in lattices]
            while tail:
                index, piece_id, tail = tail
                ids[index].append(piece_id)
            yield score, ids
            continue
        if position == 0:
            index, position = index - 1, -1
        edges, forward = lattices[index]
        for start, piece_id, edge_score in edges[position]:
            priority = prefix_scores[index] + forward[start] + edge_score + score
            heapq.heappush(
                heap,
                (
                    -priority,
                    index,
                    start,
                    next(counter),
                    score + edge_score,
                    (index, piece_id, tail),
                ),
            )


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Only the driver needs access to the file.

    Unigram models store log probabilities. BPE models store negated merge ranks instead, which are
    converted to probabilities using Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte pieces, so it cannot encode every text"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        ranks = [min(1 - score, len(piece_ids)) for score in scores]
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    pieces = {
        piece_id: (model.id_to_piece(piece_id), score)
        for piece_id, score in zip(piece_ids, scores)
    }
    return Vocabulary(pieces, byte_ids, len(model))
