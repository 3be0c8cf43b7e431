"""Positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative labels.

The class prior, the fraction of good documents in the corpus, is estimated first (best-bin estimation:
Garg et al., "Mixture Proportion Estimation and PU Learning", 2021). A linear model then minimises the
non-negative unbiased risk (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from filmstrata.llm.batches import CHUNK_BYTES, map_texts, map_values
from filmstrata.llm.corpus import other_columns
from filmstrata.session import materialize

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>=_~^\\",
    "()[]{}\"'`/@+-",
)
_CLASS_MEMBERS = np.array(
    [[chr(code) in members for code in range(256)] for members in _CHARACTER_CLASSES],
    float,
)
_STATISTICS = len(_CHARACTER_CLASSES) + 7
_WORD_BUCKETS = 256
_FEATURES = _STATISTICS + _WORD_BUCKETS

_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_PENALTY = 3.0
_SCORE_BINS = 200


class QualityModel(NamedTuple):
    """A linear model over features centred on their mean among trusted documents (``centre``).

    Text statistics are scaled by ``spread`` and also get squared terms, so that both extremes can be
    penalised. ``prior`` is the estimated fraction of good documents in the corpus.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        statistics, word_features = np.hsplit(features - self.centre, [_STATISTICS])
        deviation = np.arcsinh(statistics / self.spread / 3)
        return np.column_stack(
            (
                np.ones(len(features), np.float32),
                deviation,
                deviation**2,
                2 * word_features,
            )
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))


def text_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``features`` column of packed 16-bit floats. Null text is treated as empty.

    The features are language-independent statistics of the full text and hashed word frequencies.
    """
    return map_texts(
        docs,
        "text",
        lambda texts: [list(map(_compute_features, texts.to_pylist()))],
        "features binary",
    )


def _compute_features(text: bytes) -> bytes:
    words = text.lower().split()
    lines = text.split(b"\n")
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    char_class_freqs = (
        _CLASS_MEMBERS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    statistics = [
        math.log(n_words),
        1 / math.sqrt(n_words),
        math.log(n_bytes / n_words),
        (1 + np.count_nonzero(np.diff(np.sort(hashes)))) / n_words,
        np.count_nonzero(np.diff(hashes) == 0) / n_words,
        1 - len(set(lines)) / len(lines),
        min(len(zlib.compress(text, 1)) / n_bytes, 1.0),
    ]
    word_freqs = np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / n_words
    return (
        np.concatenate((np.sqrt(char_class_freqs), statistics, np.sqrt(word_freqs)))
        .astype(np.float16)
        .tobytes()
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, max_fit_rows: int = 10_000
) -> DataFrame:
    """Train with the documents whose ``doc_id`` is in ``trusted`` as positives, and replace ``text`` with ``score``.

    The score, from 0 to 1, estimates the probability that a document is in the positive class. It depends
    only on the full text, so duplicate rows get the same score; null text is treated as empty. A null
    id is never trusted, and an existing ``score`` column is overwritten. If there are no trusted
    documents, every score is 0.5. Empty input returns an empty result. See `fit_quality_model` for
    ``max_fit_rows``.
    """
    row = struct(*other_columns(docs, "text", "score")).alias("row")
    input_df = docs.select(
        "text", row, "doc_id", xxhash64("doc_id", "text").alias("draw")
    )
    trusted_flags = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    features_df = materialize(
        text_features(input_df).join(trusted_flags.hint("merge"), "doc_id", "left"),
        "features",
    )
    scored = score_features(
        features_df.select("features", "row"),
        fit_quality_model(features_df, max_fit_rows),
    )
    return scored.select("row.*", "score")


def score_features(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the ``features`` column from `text_features` with the model's ``score``."""
    return _map_features(
        features_df, lambda features: [model.scores(features)], "score double"
    )


def fit_quality_model(
    features_df: DataFrame, max_fit_rows: int = 10_000
) -> QualityModel:
    """Fit a model to rows with ``features``, a ``trusted`` flag and a 64-bit sampling hash ``draw``.

    The unlabelled set contains all rows, including trusted ones. Weights are fitted on the ``max_fit_rows``
    trusted rows and ``max_fit_rows`` unlabelled rows with the smallest hashes. The class prior is
    estimated from all rows.
    """

    def collect_sample(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        (max_hash,) = (
            df.select("draw")
            .orderBy("draw")
            .limit(max_fit_rows)
            .agg(F.max("draw"))
            .first()
        )
        sampled = (
            df.filter(col("draw") <= lit(max_hash))
            .select("draw", "features")
            .orderBy("draw")
        )
        table = sampled.limit(max_fit_rows).toArrow()
        return _to_feature_matrix(table["features"]), table["draw"].to_numpy() % 2

    (positives, positive_fold), (unlabelled, unlabelled_fold) = collect_sample(
        features_df.filter("trusted")
    ), collect_sample(features_df)
    zero_weights = np.zeros(1 + _STATISTICS + _FEATURES)
    if not len(positives):
        return QualityModel(
            np.zeros(_FEATURES), np.ones(_STATISTICS), zero_weights, 0.5
        )
    model = QualityModel(
        positives.mean(axis=0),
        positives[:, :_STATISTICS].std(axis=0) + 0.005,
        zero_weights,
        0.5,
    )
    positives, unlabelled = model.inputs(positives), model.inputs(unlabelled)
    rankers = [
        model._replace(
            weights=_fit_logistic_ranker(
                positives[positive_fold != fold], unlabelled[unlabelled_fold != fold]
            )
        )
        for fold in (0, 1)
    ]
    prior = _estimate_class_prior(features_df, rankers)
    return model._replace(
        weights=_minimise_risk(positives, unlabelled, prior), prior=prior
    )


def _estimate_class_prior(features_df: DataFrame, rankers: list[QualityModel]) -> float:
    """Estimate the class prior as the ratio of the unlabelled fraction to the trusted fraction above a score threshold.

    Each of the two folds is scored by the model trained on the other. The threshold minimises the upper
    confidence bound of the ratio.
    """
    scored = _map_features(
        features_df.select("features", "trusted", "draw"),
        lambda features: [ranker.scores(features) for ranker in rankers],
        "even double, odd double",
    )
    score = when(col("draw") % 2 == 0, col("even")).otherwise(col("odd"))
    bins = (
        scored.groupBy(floor(score * _SCORE_BINS))
        .agg(count_if("trusted"), count("*"))
        .collect()
    )
    cumulative_counts = np.cumsum(np.array(sorted(bins, reverse=True))[:, 1:], axis=0)
    trusted_frac, unlabelled_frac = (
        cumulative_counts[cumulative_counts[:, 0] > 0] / cumulative_counts[-1]
    ).T
    confidence_margin = np.sqrt(math.log(4 / 0.1) / (2 * cumulative_counts[-1])).sum()
    best_bin = np.argmin((unlabelled_frac + confidence_margin) / trusted_frac)
    return float(min(unlabelled_frac[best_bin] / trusted_frac[best_bin], 1.0))


def _fit_logistic_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of trusted versus unlabelled rows, which ranks good rows above bad ones."""
    return _optimise_adam(
        lambda weights: _logistic_loss(positives, weights, 1)[1]
        + _logistic_loss(unlabelled, weights, -1)[1],
        positives,
    )


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk, using gradient ascent on the negative-class risk when it falls below zero.

    The negative-class risk is the risk on all rows minus the positives' contribution. The objective is
    divided by the class prior so that regularisation does not outweigh a small positive class.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (all_loss, all_grad), (pos_loss, pos_grad) = _logistic_loss(
            unlabelled, weights, -1
        ), _logistic_loss(positives, weights, -1)
        neg_grad = all_grad - prior * pos_grad
        return (
            prior * _logistic_loss(positives, weights, 1)[1] + neg_grad
            if all_loss >= prior * pos_loss
            else -neg_grad
        )

    return _optimise_adam(lambda weights: compute_gradient(weights) / prior, positives)


def _logistic_loss(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when every row has the given label (1 or -1)."""
    margins = label * (inputs @ weights)
    n_rows = max(len(inputs), 1)
    return (
        np.logaddexp(0, -margins).sum() / n_rows,
        -label * (_sigmoid(-margins) @ inputs) / n_rows,
    )


def _optimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], positives: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L2 penalty that shrinks as the number of positives grows."""
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    l2_penalty = np.append(
        0, np.full(len(weights) - 1, _WEIGHT_PENALTY / max(len(positives), 1) + 1e-3)
    )
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights.astype(np.float32)) + l2_penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(b"".join(features.to_pylist()), np.float16)
        .reshape(-1, _FEATURES)
        .astype(np.float32)
    )


def _map_features(
    df: DataFrame, compute: Callable[[np.ndarray], list], schema: str
) -> DataFrame:
    source = col("features")
    return map_values(
        df,
        "features",
        source,
        lambda features: compute(_to_feature_matrix(features)),
        schema,
        CHUNK_BYTES,
    )
