"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and encoding.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names. Text is never truncated,
null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, struct

from filmstrata.llm.corpus import (
    deduplicate_with,
    other_columns,
    read_corpus,
    stored_result,
)
from filmstrata.llm.exact_dedup import exact_duplicates
from filmstrata.llm.jaccard_join import jaccard_components
from filmstrata.llm.piece_encoding import encode_texts
from filmstrata.llm.quality_rules import SHARED_METRICS, apply_quality_rules
from filmstrata.llm.queries import production_mix, production_vocabulary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _document_struct(docs: DataFrame) -> Column:
    return struct(*other_columns(docs)).alias("document")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Empty documents fail; duplicate rows pass or fail together."""
    evaluated_df = apply_quality_rules(
        docs.select("text", _document_struct(docs)), report=SHARED_METRICS
    )
    return evaluated_df.filter("kept").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last)."""
    return deduplicate_with(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each connected component.

    Documents are linked at 80% Jaccard similarity of their 5-word shingles. Texts without words are always kept.
    """
    return deduplicate_with(docs, partial(jaccard_components, count_links=False))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero, one or two times under its original id.

    Documents without a source are grouped as one source, and documents without words are never sampled.
    """
    sampled_df = production_mix(docs, [_document_struct(docs)]).documents
    return sampled_df.select("document", explode("drawn_for")).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of every row, including duplicates, with its best SentencePiece segmentations."""
    return encode_texts(docs, production_vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


@stored_result
def _apply_stage(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs
