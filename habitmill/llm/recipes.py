"""Settings and models shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from habitmill.llm.domains import DomainModel, fit_domains
from habitmill.llm.vocabulary import Vocabulary

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
WINDOW_WORDS = 20
RANK_FILE = "byte_bpe_50k.tiktoken"

LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.04}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_rank_file(os.path.join(vocab_dir, RANK_FILE))


def train_domain_model(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a domain classifier on rated documents: one class per language, plus low quality.

    The ``source`` column only records where a text was fetched. Every source contains every kind of
    text, so domain membership is estimated from the text instead.
    """
    docs = table(spark, data_dir, "documents")
    quality_labels = (
        table(spark, data_dir, "labels").select("doc_id", "quality").dropna()
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    labels = quality_labels.join(docs.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    return fit_domains(docs, labels)
