"""Tests that block-anchor and sparse suffix array deduplication match a brute-force window scan."""

import random
from functools import partial

import duckdb
import pytest

from habitmill.llm import parcels, plain_sql, queries
from habitmill.llm.block_anchors import remove_repeated_windows
from habitmill.llm.sparse_suffixes import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    add_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, index_by_key, get_data_folder

parametrize_removal_methods = pytest.mark.parametrize(
    "remove",
    [remove_repeated_windows, remove_repeated_passages],
    ids=["anchors", "suffixes"],
)


def remove_repeats_reference(rows, length):
    def iter_windows(doc_id, words):
        rank = float("inf") if doc_id is None else doc_id
        return (
            ((rank, i), tuple(words[i : i + length]))
            for i in range(len(words) - length + 1)
        )

    first_positions = {}
    for doc_id, text in rows:
        for position, window in iter_windows(doc_id, split_words(text)):
            first_positions[window] = min(
                position, first_positions.get(window, position)
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            position[1]
            for position, window in iter_windows(doc_id, words)
            if first_positions[window] < position
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words, sorted(
            removed_indices
        )


def make_overlapping_corpus(length):
    """Build rows with shared excerpts at every alignment, sized around the window length."""
    rng = random.Random(length)
    passages = [generate_random_text(rng, 4 * length).split() for _ in range(3)]

    def sample_excerpt():
        start = rng.randrange(2 * length)
        size = length + rng.choice([-1, 0, 0, 1, length])
        return rng.choice([" ", "\n", " \t"]).join(
            rng.choice(passages)[start : start + size]
        )

    def make_filler():
        return generate_random_text(rng, rng.randrange(length + 1))

    texts = [
        f"{make_filler()} {sample_excerpt()} {make_filler()} {sample_excerpt()}"
        for _ in range(50)
    ]
    texts += [
        f"{make_filler()} {' '.join(passages[0])} {make_filler()}" for _ in range(25)
    ]
    texts += [
        " ".join(rng.choices("ab", k=200)),
        "la " * 300,
        "fa la " * 100,
        *EDGE_CASE_TEXTS,
    ]
    for offset in range(length):
        shared_window = generate_random_text(rng, length)
        texts += [
            f"{generate_random_text(rng, offset)} {shared_window} {make_filler()}",
            f"{make_filler()} {shared_window}",
        ]
    rng.shuffle(texts)
    edge_case_rows = [
        (7, texts[7]),
        (8, texts[9]),
        (None, texts[1]),
        (None, generate_random_text(rng, 99)),
    ]
    return [*enumerate(texts), *edge_case_rows, (-5, "la la")]


@pytest.mark.parametrize(
    "remove, length, one_step_buckets",
    [
        (remove_repeated_windows, 20, 4096),
        (remove_repeated_windows, 7, 1),
        (remove_repeated_passages, 50, 4096),
        (partial(remove_repeated_passages, opening_words=2, block_suffixes=5), 9, 1),
    ],
    ids=["anchors", "odd window", "suffixes", "salted suffixes"],
)
def test_removal_matches_brute_force(
    spark, monkeypatch, remove, length, one_step_buckets
):
    monkeypatch.setattr(parcels, "MOST_BUCKETS_IN_ONE_STEP", one_step_buckets)
    monkeypatch.setattr(parcels, "TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(parcels, "LOAD_BYTES", 1000)
    session = spark.newSession()
    rows = make_overlapping_corpus(length)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    result = remove(
        add_colliding_columns(documents(session, rows), "n_words"), length
    ).collect()
    actual = (
        (
            *(row.doc_id, row.n_words, row.n_removed, split_words(row.text)),
            [index for span in row.removed_spans for index in range(*span)],
        )
        for row in result
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        remove_repeats_reference(rows, length)
    )
    assert preserves_colliding_columns(result)


@parametrize_removal_methods
def test_preserves_whitespace_and_scans_long_text_without_truncation(spark, remove):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    texts = [
        f"{long_text} a b c",
        " x\n\na b\tc  y\n",
        "z \n a b c \n",
        "a b c",
        "a  b\n",
        None,
    ]
    result = index_by_key(remove(documents(spark, enumerate(texts)), 3), "doc_id")
    assert [result[n].text for n in range(6)] == [
        texts[0],
        " x\n\ny\n",
        "z",
        "",
        "a  b\n",
        None,
    ]


@parametrize_removal_methods
@pytest.mark.parametrize("texts", [[], [None, "", " "]], ids=["no rows", "no words"])
def test_handles_empty_input_and_blank_texts(spark, remove, texts):
    result = remove(documents(spark, enumerate(texts))).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (n, text, 0, 0, []) for n, text in enumerate(texts)
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, plain_sql.SUBSTRING_DEDUP),
        (queries.suffix_array_dedup, plain_sql.SUFFIX_ARRAY_DEDUP),
    ],
    ids=["anchors", "suffixes"],
)
def test_queries_match_reference_sql(spark, query, sql):
    folder = get_data_folder("sf0.001")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(query(spark, folder), expected)
