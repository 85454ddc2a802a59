"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory with the ``documents`` and ``labels`` tables used to train its models.
Every stage except the last preserves its input columns, regardless of their names.

Edge cases:
    Null and empty texts are not inherently toxic, form a single near-duplicate cluster, and produce
    no tokens. Long texts are not truncated. Null ids sort last, and identical rows are
    deduplicated. Empty tables produce an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from habitmill.llm import bpe, recipes
from habitmill.llm.block_anchors import remove_repeated_windows
from habitmill.llm.mixing import fit_mixture
from habitmill.llm.recipes import table
from habitmill.llm.simhash import drop_near_duplicates
from habitmill.llm.staging import materialize
from habitmill.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic."""
    model = fit_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return (
        model.score(_pack_extra_columns(docs))
        .filter("predicted = 0")
        .transform(_unpack_extra_columns, docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each SimHash cluster."""
    return drop_near_duplicates(
        docs, recipes.SHINGLE_WORDS, recipes.MAX_HAMMING_DISTANCE
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents emptied by the removal."""
    deduped = remove_repeated_windows(_pack_extra_columns(docs), recipes.WINDOW_WORDS)
    deduped = deduped.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("others.n_chars"))
        deduped = deduped.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(deduped, docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target domain weights."""
    model = recipes.train_domain_model(spark, sf_dir)
    return fit_mixture(docs, model, recipes.DOMAIN_WEIGHTS, max_rate=1.0).sample(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    encoded = bpe.encode_and_decode(docs, recipes.load_vocabulary())
    lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    new_columns = {"n_tokens": size("token_ids").cast("long"), "lossless": lossless}
    return encoded.withColumns(new_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("mixing", mix_domains),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, packing the non-text columns into a struct to avoid name collisions."""
    extra_columns = (_quote_identifier(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _unpack_extra_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    column_paths = (
        name if name == "text" else f"others.{_quote_identifier(name)}"
        for name in original_df.columns
    )
    return rows.select(*column_paths)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
