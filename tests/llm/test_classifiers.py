"""Tests for the language and toxicity classifiers: held-out accuracy and edge cases."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from habitmill.llm import language, queries
from habitmill.llm.recipes import table as stored
from habitmill.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    table,
    add_colliding_columns,
)
from tests.support import index_by_key, get_data_folder

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "han": "睡眠月光安静"}


def test_language_id_accuracy_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    result = queries.language_id(spark, folder).join(
        stored(spark, folder, "documents"), "doc_id"
    )
    rows = result.drop("text").toPandas()
    held_out = rows[rows.held_out]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert rows.score.between(0, 1).all()


def test_profile_is_weighted_sum_of_trigram_vectors():
    def get_rotated_vector(letter, shift):
        return np.roll(language.letter_vectors(np.array([ord(letter)]), 128)[0], shift)

    text = " abab abé ab "
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    expected = sum(
        count.bit_length()
        * get_rotated_vector(a, 2)
        * get_rotated_vector(b, 1)
        * get_rotated_vector(c, 0)
        for (a, b, c), count in counts.items()
    )
    profiles = language.bundle_trigrams(
        pa.array(["other", "ABab,  abÉ 12 ab!"]), np.arange(2), 2, 128
    )
    assert profiles[1].tolist() == expected.tolist()


def test_language_id_handles_edge_case_rows(spark):
    rng = random.Random(1)
    train_rows = [
        (generate_random_text(rng, 400, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    train_rows += [
        (None, "silent"),
        ("123", "digits"),
        ("abc", None),
        (train_rows[0][0], "latin twin"),
    ]
    model = language.fit_languages(table(spark, train_rows, "text string, lang string"))
    assert model.languages == ("greek", "han", "latin", "latin twin")

    long_text = "- " * 1_000_000 + generate_random_text(rng, 30, ALPHABETS["greek"])
    texts = [
        None,
        "",
        "12 + 🌙",
        long_text,
        generate_random_text(rng, 9, ALPHABETS["han"]),
        train_rows[0][0],
    ]
    docs = add_colliding_columns(
        documents(spark, [*enumerate(texts), (None, ""), (None, "")]), "score"
    )
    rows = model.predict(docs).collect()
    rows_with_id = sorted(row for row in rows if row.doc_id is not None)
    assert [row.lang_pred for row in rows_with_id] == [
        "und",
        "und",
        "und",
        "greek",
        "han",
        "latin",
    ]
    assert (rows_with_id[0].score, rows_with_id[-1].score) == (0, pytest.approx(1))
    assert len(rows) == 8 and preserves_colliding_columns(rows)
    assert model.predict(documents(spark, [])).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit_languages(table(spark, [], "text string, lang string"))
    assert model.predict(documents(spark, [(1, "words")])).first()[2:] == ("und", 0)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scored_df.join(stored(spark, folder, "labels"), "doc_id").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() >= 0.85
    assert rows[rows.toxic == 0].predicted.mean() <= 0.01
    assert (rows.predicted == (rows.score >= 0.5)).all()


def test_toxicity_handles_edge_case_rows(spark):
    rng = random.Random(2)
    # The toxic word is made up for this test.
    toxic_word = "zyxwurzt"
    train_rows = [
        (n, f"{generate_random_text(rng, 60)} {toxic_word if n < 30 else ''}")
        for n in range(150)
    ]
    labels = [(n, int(n < 30)) for n in range(152)] + [
        (0, 1),
        (None, 1),
        (40, None),
        (999, 1),
    ]
    model = fit_toxicity(
        add_colliding_columns(
            documents(
                spark, [*train_rows, train_rows[0], (150, None), (151, ""), (None, "x")]
            )
        ),
        table(spark, labels, "doc_id long, toxic int"),
    )
    clean_text = generate_random_text(rng, 50) + " "
    texts = [
        f"{clean_text * 8000}{toxic_word.upper()}",
        clean_text * 8000,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_colliding_columns(
        documents(spark, [*enumerate(texts), (None, toxic_word)]), "score"
    )
    rows = index_by_key(model.score(docs).drop("text"), "doc_id")
    assert {doc_id for doc_id, row in rows.items() if row.predicted} == {0, None}
    assert 0 < rows[2].score == rows[3].score < 0.5
    assert preserves_colliding_columns(rows.values())
    assert [model.score(documents(spark, [(1, "x")] * n)).count() for n in (0, 2)] == [
        0,
        2,
    ]


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_toxicity_warns_on_missing_class(spark, labels, score):
    docs = documents(spark, [(1, "some text")])
    with pytest.warns(UserWarning, match="both needed"):
        model = fit_toxicity(docs, table(spark, labels, "doc_id long, toxic int"))
    assert model.score(docs).first().score == score
