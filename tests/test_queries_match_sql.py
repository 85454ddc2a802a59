"""Check that every deterministic built-in query matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from habitmill.cli import discover_queries
from tests.support import assert_same_rows, get_data_folder, run_sql

QUERIES = discover_queries()


def plain_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.plain_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql(name)]
READ_ONLY_QUERIES = [
    name for name in QUERIES_WITH_SQL if ".plans." not in QUERIES[name].__module__
]
CASES = [("sample", name) for name in QUERIES_WITH_SQL] + [
    ("awkward", name) for name in READ_ONLY_QUERIES
]


@pytest.fixture(scope="module")
def folders(awkward_folder):
    return {"sample": get_data_folder("sf0.001"), "awkward": awkward_folder}


@pytest.fixture(scope="module")
def answers(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently because planning dominates runtime."""
    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if getattr(item, "originalname", "") == "test_query_equals_its_plain_sql"
    ]

    def run_query(data: str, name: str):
        return QUERIES[name](spark, folders[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", CASES)
def test_query_equals_its_plain_sql(answers, folders, data, name):
    expected = run_sql(plain_sql(name), folders[data])
    assert expected.num_rows > 0
    assert_same_rows(answers[data, name].result(), expected)


def test_only_approximate_and_model_queries_lack_reference_sql():
    for name in QUERIES.keys() - set(QUERIES_WITH_SQL):
        assert name.startswith("approx_") or ".models." in QUERIES[name].__module__
