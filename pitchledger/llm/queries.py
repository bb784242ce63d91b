"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, sha2

from pitchledger.llm.bpe import BytePairTokenizer, encode_texts
from pitchledger.llm.decontamination import find_contamination
from pitchledger.llm.digests import (
    alignment_digests,
    round_trip_digests,
    with_ending_digests,
)
from pitchledger.llm.exact_dedup import mark_exact_copies, normalised_text
from pitchledger.llm.frames import semi_join_by_id
from pitchledger.llm.html_text import extract_text
from pitchledger.llm.importance import fit_log_ratios, resample
from pitchledger.llm.jaccard_join import jaccard_classes
from pitchledger.llm.language_id import identify_languages, learn_dictionaries
from pitchledger.llm.language_model import score_texts, train_language_model
from pitchledger.llm.licenses import scan_licenses
from pitchledger.llm.mixing import plan_mix, cyclic_weights
from pitchledger.llm.prefix_trie import build_prefix_trie
from pitchledger.llm.token_alignment import (
    BytePairAdapter,
    SentencePieceAdapter,
    align_tokens,
    score_links,
)
from pitchledger.llm.toxicity import score_toxicity, train_toxicity
from pitchledger.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_SHARE = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin, holding 25% of documents out of dictionary training."""
    documents_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions_df = identify_languages(
        documents_df, learn_dictionaries(documents_df.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving paragraphs, lists and table columns."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, with cyclic source weights 5, 2, 1 and at most three epochs."""
    plan_df = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, the most restrictive licence kind and the matching sentences."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id", "licenses", "license_kind", "sentence_ids", "notices"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding 25% of the labels out of classifier training."""
    documents_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = (
        labels_df.filter(~_in_fold(2, 4))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    scored_df = score_toxicity(
        documents_df, train_toxicity(documents_df, labels=train_labels_df)
    )
    return scored_df.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted", "worst_word"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matching benchmark items."""
    documents_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents_df, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep and the digest of its normalised text."""
    df = mark_exact_copies(read_corpus_table(spark, data_dir, "documents"))
    return df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(normalised_text(), 256).alias("text_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model trained on 80% of the corpus."""
    documents_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 5)
    )
    model = train_language_model(documents_df.filter("NOT held_out"))
    scored_df = score_texts(documents_df, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and flag a 50% importance sample."""
    documents_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_df = semi_join_by_id(documents_df, labels_df.filter("quality = 1"))
    return resample(
        documents_df, fit_log_ratios(target_df, documents_df), QUALITY_SHARE
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score its links by corpus frequency."""
    adapter_a = BytePairAdapter(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))
    adapter_b = SentencePieceAdapter(
        _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    )
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    scored_df = score_links(
        align_tokens(documents_df, adapter_a, adapter_b, alignment_digests()).drop(
            "text"
        )
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it and the words saved by reusing it."""
    return with_ending_digests(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = BytePairTokenizer(_tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return encode_texts(
        documents_df, tokenizer, round_trip=True, summary=round_trip_digests()
    ).drop("text")


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. A null id is in no fold, so is never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
