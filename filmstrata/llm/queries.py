"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, sha2

from filmstrata.llm.corpus import (
    is_held_out,
    read_corpus,
    text_or_empty,
    remove_whitespace,
)
from filmstrata.llm.exact_dedup import exact_duplicates
from filmstrata.llm.html_extraction import extract_main_text
from filmstrata.llm.jaccard_join import jaccard_components
from filmstrata.llm.line_dedup import remove_shared_lines
from filmstrata.llm.mixing import Mix, mix_sources, round_robin_weights
from filmstrata.llm.piece_encoding import encode_texts
from filmstrata.llm.piece_lattice import Vocabulary, load_vocabulary
from filmstrata.llm.ppm import train_ppm
from filmstrata.llm.quality_classifier import classify_quality
from filmstrata.llm.quality_rules import (
    REPETITIVE,
    RULES,
    SHARED_METRICS,
    TOO_SHORT,
    apply_quality_rules,
)
from filmstrata.llm.text_models import score_texts, train_word_baseline
from filmstrata.llm.url_filter import UrlRule, classify_urls, learn_templates

URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
PIECE_MODEL = "piece_bpe_32k.model"


def production_mix(docs: DataFrame, passthrough_cols: Sequence[Column | str]) -> Mix:
    """Mix sources to 1.5 times the corpus size, with weights 3, 1, 2 assigned round-robin and at most two epochs."""
    return mix_sources(
        docs,
        round_robin_weights(3, 1, 2),
        volume=1.5,
        max_epochs=2,
        carry=passthrough_cols,
    )


def piece_model_file(model_dir: str | None = None) -> str:
    """Return the path to `PIECE_MODEL` in ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def production_vocabulary(model_dir: str | None = None) -> Vocabulary:
    return load_vocabulary(piece_model_file(model_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, with a digest of its text after removing whitespace."""
    digest = sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    groups = exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `production_mix` samples from each document, with its source's size and target."""
    documents, sources = production_mix(
        read_corpus(spark, data_dir), ["doc_id", "source"]
    )
    sources = broadcast(sources.withColumnRenamed("source", "name"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    joined = documents.join(sources, col("source").eqNullSafe(col("name")))
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(read_corpus(spark, data_dir), report=metric_names)
    metric_cols = {name: col(name) for name in metric_names}
    base_failed = TOO_SHORT.rejects(metric_cols) | REPETITIVE.rejects(metric_cols)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word-frequency models trained on an 80% split."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", is_held_out(5).alias("held_out"), "text"
    )
    train_df = docs.filter("not held_out")
    baseline, n_tokens = train_word_baseline(train_df)
    scored = score_texts(docs, [baseline, train_ppm(train_df)]).withColumn(
        "train_tokens", lit(n_tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good, training on two thirds of the positive labels."""
    trusted = read_corpus(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out(3)
    )
    scored = classify_quality(
        read_corpus(spark, data_dir).select("doc_id", "text"), trusted
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page's URL using `URL_RULES`, falling back to pages with the same URL template.

    Pages with HTML are labelled by content: a page is bad if the quality rules reject its main text.
    The `REPETITIVE` rule is skipped because headlines and teasers repeat the article.
    """
    pages = read_corpus(spark, data_dir, "pages")
    texts = extract_main_text(pages.filter("html is not null").select("url", "html"))
    labelled = apply_quality_rules(
        texts,
        [rule for rule in RULES if rule != REPETITIVE],
        SHARED_METRICS,
        sample_rows=0,
    )
    template_tree = learn_templates(labelled, ~col("kept"))
    return classify_urls(pages.select("page_id", "url"), template_tree, URL_RULES).drop(
        "url"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    return jaccard_components(
        read_corpus(spark, data_dir).select("doc_id", "text"), width=4, threshold=0.85
    )


def texts_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines that appear in five or more sources."""
    return remove_shared_lines(
        read_corpus(spark, data_dir).select("doc_id", "source", "text"), min_sites=5
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, and whether the best one round-trips to its text."""
    return encode_texts(
        read_corpus(spark, data_dir).select("doc_id", "text"), production_vocabulary()
    )
