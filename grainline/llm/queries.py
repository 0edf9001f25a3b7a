"""Queries that apply each corpus operator to the full ``documents`` table. Each takes (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.decontamination import find_overlaps
from grainline.llm.documents import join_documents
from grainline.llm.jaccard_join import similarity_components
from grainline.llm.language_id import fit_language_id, identify_languages
from grainline.llm.line_dedup import dedup_lines
from grainline.llm.lm_scoring import context_tree_scores, unigram_scores
from grainline.llm.quality import fit_log_ratios, score_quality
from grainline.llm.secret_scan import LITERAL_KIND, SECRET_PATTERNS, find_secrets
from grainline.llm.sentence_pieces import (
    SentencePieceModel,
    encode_pieces,
    load_piece_model,
)
from grainline.llm.sharding import assign_shards, record_size
from grainline.llm.toxicity import fit_toxicity, score_toxicity
from grainline.operators.partitioning import checkpointed
from grainline.sources.tables import read_table

NUM_SHARDS = 16
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def load_default_piece_model(
    spark: SparkSession, model_dir: str | None = None
) -> SentencePieceModel:
    """Load the 32,000-piece model from ``model_dir``, which defaults to the local directory in TOKENIZER_DIR."""
    model_dir = model_dir or "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    return load_piece_model(spark, f"{model_dir}/{PIECE_MODEL_FILE}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_id(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context-tree models trained on 80% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    unigram_df, context_tree_df = (
        score_fn(docs, ~held_out)
        .withColumn("document", F.struct("doc_id", "version"))
        .drop("version")
        for score_fn in (unigram_scores, context_tree_scores)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return unigram_df.join(context_tree_df.drop("doc_id"), "document").select(
        "doc_id", held_out.alias("held_out"), *metric_cols
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of documents with at least 85% Jaccard similarity on four-word shingles."""
    return similarity_components(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 16 shards balanced by byte size, with a checksum for each document."""
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"size": record_size(), "text_crc32": checksum}
    )
    sharded = assign_shards(docs, NUM_SHARDS).withColumn("law", F.lit("bytes"))
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", grown_shard
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex matches, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(LITERAL_KIND)).cast("long").alias("n_literal"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the base rules and resemble those labelled with ``quality`` 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = checkpointed(
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id"),
        "trusted",
    )
    scored = score_quality(
        docs,
        fit_log_ratios(join_documents(docs, trusted_ids, "doc_id", "left_semi"), docs),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and spans of each document's words that are covered by 10-grams from benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlaps(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, load_default_piece_model(spark)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
