"""Queries that run each corpus operator with production settings on a directory's full tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
)

from habitmill.llm import bpe, recipes, warc
from habitmill.llm.block_anchors import remove_repeated_windows
from habitmill.llm.content_archive import ContentArchive
from habitmill.llm.embedding_dedup import find_near_duplicate_vectors
from habitmill.llm.language import fit_languages
from habitmill.llm.mixing import fit_mixture
from habitmill.llm.neighbours import build_graph
from habitmill.llm.recipes import table
from habitmill.llm.simhash import near_duplicate_groups
from habitmill.llm.sparse_suffixes import remove_repeated_passages
from habitmill.llm.toxicity import fit_toxicity
from habitmill.runtime import scratch_path

# WARC records require a capture timestamp, and the pages table has none.
CAPTURED_AT = datetime(2024, 1, 1)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group (Hamming distance up to 4)."""
    docs = table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, recipes.SHINGLE_WORDS, recipes.MAX_HAMMING_DISTANCE
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_languages(docs.filter(~held_out))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words and summarize the result per document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _summarize_removals(remove_repeated_passages(docs, min_words=50))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of those with an id divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return build_graph(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domains, sampling rate and copy count in a corpus-sized mixture."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixture = fit_mixture(
        docs, recipes.train_domain_model(spark, data_dir), recipes.DOMAIN_WEIGHTS
    )
    return mixture.rate(docs).drop("text")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings within each label at a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one of five folds out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    joined_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.encode_and_decode(docs, recipes.load_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and summarize the result per document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _summarize_removals(remove_repeated_windows(docs, recipes.WINDOW_WORDS))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read them back and return each record's metadata."""
    records = warc.build_page_records(
        table(spark, data_dir, "pages"), CAPTURED_AT, revisit_bytes=1000
    )
    archive = ContentArchive.create(records, scratch_path(spark, "archive"))
    return archive.records().select(
        warc.get_header_field("record", warc.PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        octet_length("full_payload").cast("long").alias("payload_bytes"),
        sha1("full_payload").alias("payload_digest"),
        warc.get_header_field("head", "WARC-Type").alias("record_type"),
        warc.get_header_field("referred_head", warc.PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. A null id yields null, so it is neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _summarize_removals(deduplicated_df: DataFrame) -> DataFrame:
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)
