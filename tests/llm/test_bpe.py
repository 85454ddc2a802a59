"""Tests that tree-reduction BPE matches tiktoken's token IDs regardless of chunk boundaries."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from habitmill.llm import bpe, queries, recipes
from habitmill.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    table,
    add_colliding_columns,
)
from tests.support import get_data_folder

FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "the",
    "a",
    "0",
    "=",
    "é",
]


@pytest.fixture(scope="module")
def vocabulary():
    return recipes.load_vocabulary()


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x7FF)).map(
            "".join
        ),
        min_size=1,
    ),
    leaf_bytes=st.sampled_from([1, 2, 3, 7, 512]),
)
def test_encoding_matches_tiktoken_for_any_leaf_size(
    vocabulary, plain_encode, texts, leaf_bytes
):
    ids = bpe.encode_texts(pa.array(texts), vocabulary, leaf_bytes)
    assert ids.to_pylist() == [plain_encode(text) for text in texts]
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("leaf_bytes", [5, 512])
def test_handles_merges_cascading_far_from_chunk_boundary(
    vocabulary, plain_encode, leaf_bytes
):
    rng = random.Random(1)
    texts = [prefix + char * 3001 for char in "a=-0 \n睡" for prefix in ("", " ")]
    texts += [
        "".join(rng.choices(chars, k=5000))
        for chars in ("ab", "etaoinshr", "01", "-=_.")
    ]
    ids = bpe.encode_texts(pa.array(texts), vocabulary, leaf_bytes)
    assert ids.to_pylist() == [plain_encode(text) for text in texts]


def test_encoding_matches_tiktoken_for_every_vocabulary_token(vocabulary, plain_encode):
    texts = [token.decode(errors="replace") for token in vocabulary.tokens.to_pylist()]
    ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == [plain_encode(text) for text in texts]


def test_very_long_word_round_trips(vocabulary):
    word = " " + "a" * 1_100_000
    ids = bpe.encode_texts(pa.array([word]), vocabulary)
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == [word.encode()]


def test_edge_case_rows_round_trip(spark, vocabulary, plain_encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_random_text(random.Random(2), 1000) * 500,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = add_colliding_columns(documents(spark, rows), "token_ids", "decoded")
    actual = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        rows
    ) and preserves_colliding_columns(actual)
    for row in actual:
        assert row.token_ids == plain_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64, 65], [64, None], [-1], [10**6]]
    df = table(spark, enumerate(token_id_lists), "n int, token_ids array<int>")
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).orderBy("n").collect()]
    assert decoded == [b"", b"", b"ab", None, None, None]


def test_vocabulary_rejects_missing_byte_tokens():
    with pytest.raises(ValueError, match="byte 1"):
        Vocabulary.from_ranks({b"\x00": 0})


def test_round_trip_query_digests_match_tiktoken(spark, plain_encode):
    folder = get_data_folder("sf0.01")

    def build_expected_row(doc_id, text, **_):
        ids = plain_encode(text)
        ids_text = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in (ids_text, text)),
        )

    expected = [
        build_expected_row(**row)
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, folder).collect()
    ) == to_sorted_tuples(expected)
