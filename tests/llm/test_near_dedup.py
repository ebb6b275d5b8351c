"""Tests for near-duplicate grouping and connected components, compared with brute force."""

import math
import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from millrace.execution import CheckpointScope
from millrace.llm import near_dedup
from millrace.llm.components import connected_components
from millrace.llm.minhash import MinHash
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from millrace.llm.shingles import shingle_hashes
from tests.llm.texts import (
    replace_random_words,
    generate_text,
    shingles_of,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force(texts: list[str], threshold_pct: int) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def test_groups_match_brute_force_when_blocks_span_many_chunks(documents):
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    variants = [
        replace_random_words(generate_text(2, 150), seed, seed % 6)
        for seed in range(200)
    ]
    same_footer = [
        f"{generate_text(seed, 40)} {generate_text(3, 60)}" for seed in range(10, 60)
    ]
    long_texts = [
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 0, 200),
    ]
    texts = [*chain, *variants, *same_footer, *long_texts]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(*enumerate(texts)), MinHash(0.85), chunk_values=5_000
    )
    assert_rows_equal(groups_df.drop("text_hash"), brute_force(texts, 85))


def test_avoids_all_pairs_comparison_for_templated_pages(documents):
    template = generate_text(0, 264)
    pages = [f"{template} {generate_text(seed, 36)}" for seed in range(1, 301)]
    texts = pages + [f"{page} again" for page in pages[:40]]
    original_links, row_counts = near_dedup._links, []

    def record_row_count(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    with mock.patch.object(near_dedup, "_links", record_row_count):
        groups_df = find_near_duplicate_groups(
            documents(*enumerate(texts)), MinHash(0.85), chunk_values=5_000
        )
    assert_rows_equal(groups_df.drop("text_hash"), brute_force(texts, 85))
    # After the leader pass, at most the near-duplicate pairs are compared, each in its own block.
    assert sum(row_counts[1:]) <= 3 * 40


def test_applies_exact_threshold_and_handles_edge_case_rows(documents):
    def generate_prefix(seed: int, num_words: int) -> str:
        return " ".join(generate_text(seed, 24).split()[:num_words])

    docs_df = documents(
        (1, generate_prefix(1, 24)),
        (2, generate_prefix(1, 21)),
        (3, generate_prefix(2, 24)),
        (4, generate_prefix(2, 20)),
        (5, None),
        (6, " \n"),
        (7, "Two\tWORDS"),
        (8, "two words"),
        (8, "two words"),
        (8, "É"),
        (9, "é"),
        (None, "two  words"),
        (None, "alone"),
    )
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(docs_df, "kept", "digest", "text_hash"), MinHash(0.85)
    )
    expected = [
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 20, 3, True),
        (4, 16, 4, True),
        (5, 0, 5, True),
        (6, 0, 6, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
        (8, 1, 7, False),
        (8, 1, 8, True),
        (9, 1, 9, True),
        (None, 1, 7, False),
        (None, 1, None, True),
    ]
    assert_rows_equal(groups_df.drop("text_hash"), expected)


def test_preserves_columns_for_empty_input(frame):
    deduped_df = drop_near_duplicates(
        frame("id long, body string, text int"), key="id", text="body"
    )
    assert (deduped_df.columns, deduped_df.count()) == (["id", "body", "text"], 0)


def test_signature_collisions_match_binomial_model():
    minhash, z_scores = MinHash(0.85), []
    for seed in range(1_000):
        texts = generate_text(seed, 100), replace_random_words(
            generate_text(seed, 100), seed, 2
        )
        a, b = map(shingles_of, texts)
        sig_a, sig_b = (
            minhash.signature(shingle_hashes(text.encode(), 5)) for text in texts
        )
        jaccard = len(a & b) / len(a | b)
        num_hashes = minhash.coordinates
        z_scores.append(
            ((sig_a == sig_b).sum() - num_hashes * jaccard)
            / math.sqrt(num_hashes * jaccard * (1 - jaccard))
        )
    assert abs(np.mean(z_scores)) < 0.1 and np.std(z_scores) < 1.1
    binomial_pmf = [math.comb(128, k) * 0.85**k * 0.15 ** (128 - k) for k in range(129)]
    min_collisions = minhash.min_collisions
    assert (
        sum(binomial_pmf[:min_collisions])
        <= 1e-6
        < sum(binomial_pmf[: min_collisions + 1])
    )


@pytest.mark.parametrize("threshold", [0, 1.2])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold).min_collisions


def test_connected_components_on_shuffled_chain_star_and_cycle(spark, frame):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 50),
    ]
    edges_df = frame("a long, b long", *edges, (60, 60), (61, None))
    with CheckpointScope(spark) as checkpoints:
        components = connected_components(edges_df, checkpoints).rows.collect()
    assert dict(components) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
