"""Tests that fitted sampling rates bring each domain's expected token count to its target."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from habitmill.llm import queries, recipes
from habitmill.llm.domains import fit_domains
from habitmill.llm.examples import sample_labelled_examples
from habitmill.llm.mixing import fit_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    table,
    add_colliding_columns,
)
from tests.support import get_data_folder

DOMAIN_ALPHABETS = {"books": "abcdef", "code": "ghijkl", "web": "mnopqr"}


@pytest.fixture(scope="module")
def corpus():
    """Return rows and labels for a mostly web corpus where a tenth of the texts mix two domains."""
    rng = random.Random(1)
    domains = rng.choices(list(DOMAIN_ALPHABETS), [2, 1, 7], k=900)
    texts = [
        generate_random_text(rng, rng.randint(20, 80), DOMAIN_ALPHABETS[domain])
        for domain in domains
    ]
    mixed_texts = [
        f"{generate_random_text(rng, 25, 'abcdef')} {generate_random_text(rng, 25, 'ghijkl')}"
        for _ in range(100)
    ]
    rows = list(enumerate([*texts, *mixed_texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[1])], list(enumerate(domains))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return add_colliding_columns(documents(spark, corpus[0]), "rate", "copies")


@pytest.fixture(scope="module")
def model(spark, docs, corpus):
    labels = [*corpus[1][:300], (None, "books"), (301, None)]
    return fit_domains(docs, table(spark, labels, "doc_id long, domain string"))


def count_tokens_by_domain(rows, weight_col):
    domains = sorted(rows[0].posteriors)
    return np.array(
        [
            sum(r[weight_col] * r.n_tokens * r.posteriors[d] for r in rows)
            for d in domains
        ]
    )


def test_classifies_held_out_domains_and_splits_posteriors_for_mixed_texts(
    model, corpus
):
    posteriors = model.posteriors(pa.array([text for _, text in corpus[0]]))
    predicted_domains = [
        model.domains[index] for index in posteriors[300:900].argmax(axis=1)
    ]
    assert predicted_domains == [domain for _, domain in corpus[1][300:]]
    assert (posteriors[900:1000, :2].mean(axis=0) > 0.2).all()
    np.testing.assert_allclose(posteriors.sum(axis=1), 1)


def test_rates_meet_targets_and_sample_matches_rates(docs, model):
    mixture = fit_mixture(docs, model, {"books": 4, "code": 3, "web": 3, "absent": 5})
    rows = mixture.rate(docs).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    np.testing.assert_allclose(
        count_tokens_by_domain(rows, "rate") / total_tokens, [0.4, 0.3, 0.3], atol=1e-3
    )
    sampled_counts = [
        count_tokens_by_domain(mixture.rate(docs, seed).collect(), "copies")
        for seed in range(8)
    ]
    np.testing.assert_allclose(
        np.mean(sampled_counts, axis=0) / total_tokens, [0.4, 0.3, 0.3], atol=0.015
    )
    np.testing.assert_allclose(
        count_tokens_by_domain(rows, "rate"), list(mixture.expected.values())
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)

    sample = mixture.sample(docs).collect()
    assert Counter(row.doc_id for row in sample) == Counter(
        row.doc_id for row in rows for _ in range(row.copies)
    )
    assert sample[0].__fields__ == docs.columns and sample[0].rate == "mine"
    assert preserves_colliding_columns(sample)


def test_scarcest_domain_limits_budget_without_upsampling(docs, model):
    mixture = fit_mixture(
        docs, model, {"books": 1, "web": 1}, max_rate=1, tolerance=0.02
    )
    total_tokens = sum(mixture.available.values())
    budget = sum(mixture.targets.values())
    assert mixture.targets["books"] == pytest.approx(mixture.available["books"])
    assert mixture.targets["web"] == pytest.approx(mixture.targets["books"])
    assert mixture.targets["code"] / budget == pytest.approx(
        mixture.available["code"] / total_tokens
    )
    assert max(row.copies for row in mixture.rate(docs).collect()) == 1


def test_warns_on_unreachable_targets(docs, model):
    with pytest.warns(UserWarning, match="not reached"):
        mixture = fit_mixture(docs, model, {}, max_rate=2, token_budget=1e9)
    assert mixture.expected == pytest.approx(
        {d: 2 * n for d, n in mixture.available.items()}
    )


def test_counts_all_tokens_in_very_long_text(spark, model):
    docs = documents(spark, [(1, "mnop " * 500_000)])
    assert sum(fit_mixture(docs, model, {}).available.values()) == pytest.approx(
        500_000
    )


def test_handles_empty_tables(spark, docs):
    with pytest.warns(UserWarning, match="two domains"):
        model = fit_domains(docs, table(spark, [], "doc_id long, domain string"))
    mixture = fit_mixture(docs.limit(0), model, {"web": 1})
    assert (
        mixture.expected == {"unknown": 0}
        and mixture.sample(docs.limit(0)).collect() == []
    )


def test_labelled_sample_respects_max_examples(spark):
    texts, labels = (
        spark.range(500).selectExpr("id", x) for x in ("string(id) text", "id % 2")
    )
    examples, counts = sample_labelled_examples(texts, labels, max_examples=100)
    assert examples.count() == sum(counts.values()) == 100


def test_domain_mixture_query_matches_target_weights(spark):
    rows = queries.domain_mixture(spark, get_data_folder("sf0.01")).collect()
    shares = count_tokens_by_domain(rows, "rate") / sum(row.n_tokens for row in rows)
    weights = [weight for _, weight in sorted(recipes.DOMAIN_WEIGHTS.items())]
    np.testing.assert_allclose(shares, weights, atol=1e-3)
