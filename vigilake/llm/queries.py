"""Predefined corpus queries. Each takes a SparkSession and the directory of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.decontamination import find_contamination
from vigilake.llm.documents import read_corpus_table, word_token_count
from vigilake.llm.language import fit_language_identifier, identify_languages
from vigilake.llm.language_model import fit_language_model, score_texts
from vigilake.llm.packing import pack_documents
from vigilake.llm.quality import fit_quality_classifier, score_quality
from vigilake.llm.search import quantize, top_k_search
from vigilake.llm.sharding import shard_by_bytes, write_shards
from vigilake.llm.simhash import near_duplicate_groups
from vigilake.llm.token_files import TokenStore
from vigilake.llm.warc import WebArchive
from vigilake.session import materialize, scratch_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each one whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plan that packs documents into sequences, mixing sources and separating near-duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_lengths = docs.select(
        "doc_id", "source", "text", word_token_count("text").alias("n_tokens")
    )
    return pack_documents(
        near_duplicate_groups(docs_with_lengths), cluster_column="component_id"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 likelihood, holding out a seventh of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(2, 7).alias("held_out"), "text")
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.lexicon.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items and a digest of the item ids."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards of similar byte size, keeping identical texts adjacent."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    size_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + 1
    sharded_docs = shard_by_bytes(
        docs, [F.xxhash64("text"), "doc_id"], size_bytes, shards=16
    )
    return write_shards(sharded_docs, scratch_path(spark, "shards")).select(
        "doc_id",
        size_bytes.alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and resolve each revisit record to its payload."""
    archive = WebArchive(spark, scratch_path(spark, "web_archive"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    records = archive.records().withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    records = materialize(records.drop("payload", "url"), "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS response",
        "page_id AS response_page",
        "payload_bytes",
        "payload_digest",
    )
    pages = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to, record_id) response"
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_page"))
    return pages.join(
        materialize(responses.distinct(), "responses"), "response"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files and read back each document's offset and checksum.

    `tokenizer_dir` contains `byte_bpe_50k.json` and defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    store = TokenStore(spark, scratch_path(spark, "token_store"))
    store.write(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(0, 5).alias("held_out"), "text")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    classifier = fit_quality_classifier(
        docs.filter("NOT held_out").join(labels, "doc_id")
    )
    return score_quality(docs, classifier).drop("text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
