"""Tests that each stage's output feeds the next and clean documents pass through unchanged."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from habitmill.llm.staging import materialize
from tests.llm.corpus import (
    preserves_colliding_columns,
    generate_random_text,
    table,
    add_colliding_columns,
)
from tests.support import index_by_key

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LANGUAGE_ALPHABETS = {"en": "abcdefgh", "de": "ijklmnop"}
# The toxic word is made up for this test.
TOXIC_WORD = "zyxwurzt"


def write_tables(spark, folder, docs, labels):
    docs_df = table(spark, docs, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = add_colliding_columns(
        docs_df, "score", "predicted", "n_words", "rate", "others"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = table(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_handles_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    langs = ["en", "de"] * 100
    texts = {
        n: generate_random_text(rng, 300, LANGUAGE_ALPHABETS[lang])
        for n, lang in enumerate(langs)
    }
    toxic_ids = set(range(30)) | {190}
    texts |= {n: f"{texts[n]} {TOXIC_WORD}" for n in toxic_ids}
    original_text = texts[193]
    repeated_passage = " ".join(texts[51].split()[100:160])
    texts |= {
        191: texts[41],
        192: f"{texts[42].upper()} more",
        193: f"{repeated_passage}\n{original_text}",
    }
    texts |= {
        195: repeated_passage,
        196: None,
        197: "",
        198: " " * 2_000_000 + texts[198],
    }
    rows = [(n, text, langs[n], None) for n, text in texts.items()]
    rows += [rows[60], (None, generate_random_text(rng, 50), None, None)]
    folder = write_tables(
        spark, tmp_path, rows, [(n, 1, int(n < 30)) for n in range(150)]
    )

    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = materialize(stage_fn(spark, docs, folder), name)
        results.append(docs)
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    clean_ids = {row.doc_id for row in results[0].collect()}
    doc_deduped, passage_deduped, mixed, encoded = (
        index_by_key(result, "doc_id") for result in results[1:]
    )

    assert clean_ids == set(texts) - toxic_ids | {None}
    assert set(doc_deduped) == clean_ids - {191, 192, 197}
    assert set(passage_deduped) == set(doc_deduped) - {195}
    assert {n for n in passage_deduped if passage_deduped[n] != doc_deduped[n]} == {193}
    assert (passage_deduped[193].text, passage_deduped[193].n_chars) == (
        original_text,
        len(original_text),
    )

    english_share = sum(row.lang == "en" for row in mixed.values()) / len(mixed)
    assert english_share == pytest.approx(0.48 / (0.48 + 0.18), abs=0.08)
    assert all(
        row == passage_deduped[n] and row.score == row.rate == "mine"
        for n, row in mixed.items()
    )
    assert set(encoded) == set(mixed) and preserves_colliding_columns(encoded.values())
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in encoded.values()
    )


def test_empty_tables_return_empty_result(spark, tmp_path):
    with pytest.warns(UserWarning):
        result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result.count() == 0 and "token_ids" in result.columns
