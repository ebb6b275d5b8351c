"""Tests for BM25 search, compared with scoring every document for every query."""

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.expected import get_corpus_sql
from millrace.llm.lexical_search import Bm25, search
from millrace.llm.presence_masks import Shard
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs: list[tuple], items: list[tuple], top_k: int) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    num_docs = len(doc_terms)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    results = []

    def compute_score(terms: list[bytes], term_freqs: Counter) -> int:
        length_factor = 75 + 25 * term_freqs.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + 12 * length_factor)
            )
            for term in terms
        )

    for item_id, text in set(items):
        hits = [
            (doc_id, compute_score(tokenize(text), term_freqs))
            for doc_id, term_freqs in doc_terms
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1) if hit[1]
        ]
    return results


def test_matches_brute_force_on_edge_cases_across_shards_and_blocks(frame, documents):
    texts = [
        generate_text(seed, 1 + seed % 90, vocabulary=10 + seed) for seed in range(400)
    ]
    texts += ["w1 w2 w2, tied"] * 200 + [
        generate_text(0, 100_000, 900),
        None,
        "",
        " ?! ",
        "Été",
        "x_Y9",
    ]
    random.Random(0).shuffle(texts)
    docs = [
        *enumerate(texts),
        (None, "ÉTÉ été"),
        (7, "ÉTÉ été"),
        (7, "ÉTÉ été"),
        (-5, "Été\0w3"),
    ]
    items = [
        (seed, generate_text(seed, 1 + seed, vocabulary=300)) for seed in range(30)
    ]
    items += [
        (30, generate_text(1, 700, 900)),
        (31, "TIED tied"),
        (31, "TIED tied"),
        (31, "y9"),
    ]
    items += [(32, None), (33, ""), (34, "nowhere"), (None, "été"), (35, "Été")]
    result_df = search(
        with_conflicting_columns(documents(*docs), "term", "score", "shard"),
        with_conflicting_columns(
            frame(ITEMS_SCHEMA, *items), "query", "doc_id", "count"
        ),
        top=5,
        shard_bytes=8_000,
        block_terms=300,
    )
    assert_rows_equal(result_df, brute_force(docs, items, 5))


def test_job_matches_sql(spark, small_tables):
    result_df = jobs.benchmark_search(spark, small_tables)
    assert_matches_sql(result_df, small_tables, get_corpus_sql("benchmark_search"))


@pytest.mark.parametrize("query_terms", [1, 12, 64, 65, 200])
def test_shard_returns_top_k_and_prunes_most_documents(query_terms):
    rng = np.random.default_rng(query_terms)
    term_presence = rng.random((200, 3_000)) < 0.9 / np.arange(1, 201)[:, None]
    impacts = term_presence * rng.integers(8, 11, term_presence.shape)
    shard = Shard(*term_presence.nonzero(), impacts[term_presence])
    terms = np.append(0, rng.permutation(np.arange(1, 200))[: query_terms - 1])
    scores = (terms + 1) @ impacts[terms]
    expected = np.argsort(-scores, kind="stable")[:10]
    with mock.patch.object(shard, "scores", wraps=shard.scores) as scores_spy:
        top_docs, top_scores = shard.best(terms, terms + 1, 10)
    assert (top_docs.tolist(), top_scores.tolist()) == (
        expected.tolist(),
        scores[expected].tolist(),
    )
    if 1 < query_terms <= 65:
        assert sum(len(call.args[2]) for call in scores_spy.call_args_list) < 300


def test_length_factors_do_not_overflow_on_large_corpus():
    assert Bm25().length_factors(np.array([10**8], np.int32), 10**11, 10**14) == [
        2_500_075
    ]


def test_handles_empty_inputs_and_rejects_zero_top_k(frame, documents):
    assert search(documents(), frame(ITEMS_SCHEMA, (1, "a"))).count() == 0
    assert search(documents((1, "a")), frame(ITEMS_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        search(documents(), frame(ITEMS_SCHEMA), top=0)
