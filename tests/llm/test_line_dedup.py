"""Tests for line-level deduplication, compared with a brute-force reference."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import line_dedup
from millrace.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, column


def brute_force(texts: list[str], threshold_pct: int) -> list[tuple]:
    seen_word_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for i, line in enumerate(lines):
            if words := set(split_words(line.lower())):
                if any(
                    100 * len(words & seen) >= threshold_pct * len(words | seen)
                    for seen in seen_word_sets
                ):
                    removed.append(i)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, deduped_text, len(lines), removed))
    return results


@pytest.mark.parametrize(
    ("percent", "bits", "longest"), [(80, 12, 1024), (80, 12, 6), (55, 2, 20)]
)
def test_matches_brute_force_near_threshold(documents, percent, bits, longest):
    rng = random.Random(percent)
    lines = [
        generate_text(seed, rng.randint(1, 12), vocabulary=14) for seed in range(400)
    ]
    lines += [
        replace_random_words(generate_text(1, 40), seed, seed % 12)
        for seed in range(150)
    ]
    for seed, length in enumerate([5, 20, 63, 64, 65, 80, 128, 200, 400] * 6):
        line = generate_text(1_000 + seed, length)
        max_replacements = length * (100 - percent) // (100 + percent)
        truncated = " ".join(
            line.split()[: length * percent // 100 + rng.randint(0, 1)]
        )
        lines += [
            line,
            replace_random_words(line, seed, max_replacements + rng.randint(0, 1)),
            truncated,
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    result_df = remove_repeated_lines(
        documents(*enumerate(texts)),
        percent / 100,
        counter_bits=bits,
        longest_list=longest,
    )
    assert_rows_equal(result_df, brute_force(texts, percent))


def test_finds_longest_possible_match_for_each_line_length(documents):
    texts = []
    for size in range(1, 150):
        for extra in (size // 4, size // 4 + 1):
            words = [f"{len(texts)}.{i}" for i in range(size + extra)]
            lines = [" ".join(words[:size]), " ".join(words)]
            texts.append("\n".join(lines if size % 2 else reversed(lines)))
    expected = brute_force(texts, 80)
    assert [removed for *_, removed in expected] == [[1], []] * 149
    assert_rows_equal(remove_repeated_lines(documents(*enumerate(texts))), expected)


def test_posting_lists_stay_bounded_for_templated_lines(documents):
    rng = random.Random(0)
    records = [
        [f"f{field}={rng.randrange(12)}" for field in range(12)] for _ in range(1_500)
    ]
    lines = [" ".join(record) for record in records]
    lines += [
        replace_random_words(line, seed, 1 + seed % 2)
        for seed, line in enumerate(lines[:100])
    ]
    lines += [" ".join(record[:10]) for record in records[100:150]]
    texts = ["\n".join(lines[i::50]) for i in range(50)]
    original_bounded_lists = line_dedup._bounded_lists
    list_lengths = []

    def record_list_lengths(postings_df, *args):
        bounded_df, unsplit_dfs = original_bounded_lists(postings_df, *args)
        for df in (postings_df, bounded_df):
            list_lengths.append(np.array(column(df.groupBy("token").count(), "count")))
        assert not any(blocks_df.count() for blocks_df in unsplit_dfs)
        return bounded_df, unsplit_dfs

    with mock.patch.object(line_dedup, "_bounded_lists", record_list_lengths):
        docs_df = documents(*enumerate(texts))
        result_df = remove_repeated_lines(docs_df, counter_bits=12, longest_list=16)
    assert_rows_equal(result_df, brute_force(texts, 80))
    before, after = list_lengths
    assert after.max() <= 16 and (after**2).sum() < (before**2).sum() / 5


def test_handles_edge_case_rows_and_conflicting_columns(frame):
    long_text = generate_text(0, 50_000)
    docs_df = frame(
        "id long, body string",
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a b c d\n\n \nD\tC  b a\r\nno ID\n"),
        (4, "a b c d e\ntwice"),
        (4, "a b c d e\ntwice"),
        (5, "b c d e"),
        (6, long_text),
        (7, f"{replace_random_words(long_text, 0, 100)}\nend"),
    )
    docs_df = with_conflicting_columns(
        docs_df, "n_lines", "row", "numbers", "text_hash"
    )
    result_df = remove_repeated_lines(docs_df, key="id", text="body", counter_bits=8)
    expected = [
        (None, "no id", 1, []),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "a b c d\n\n \n", 6, [3, 4]),
        (4, "twice", 2, [0]),
        (4, "twice", 2, [0]),
        (5, "", 1, [0]),
        (6, long_text, 1, []),
        (7, "end", 2, [0]),
    ]
    assert_rows_equal(
        result_df.select("id", "body", "n_lines", "removed_lines"), expected
    )
    passthrough_cols = ("row", "numbers", "text_hash")
    assert_rows_equal(
        result_df.select(*passthrough_cols).distinct(), [passthrough_cols]
    )


def test_hash_collisions_cause_no_false_negatives_or_positives(spark, documents):
    words_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    by_hash_df = words_df.groupBy(F.hash("word")).agg(
        F.min("word").alias("a"), F.max("word").alias("b")
    )
    (_, first, second), (_, third, fourth) = by_hash_df.filter("a != b").take(2)
    colliding_pairs = f"{first} {second} {third} {fourth}"
    lines = [
        f"{first} {second} x y z",
        f"{first} {second} x y",
        first,
        second,
        colliding_pairs,
        f"{colliding_pairs} extra",
    ]
    duplicate_id_rows = [(2, "first\nsame"), (2, "second\nsame")]
    result_df = remove_repeated_lines(
        documents((1, "\n".join(lines)), *duplicate_id_rows), counter_bits=4
    )
    assert_rows_equal(
        result_df.select("doc_id", "removed_lines"), [(1, [1, 5]), (2, []), (2, [1])]
    )


def test_handles_empty_input(documents):
    assert remove_repeated_lines(documents(), counter_bits=4).count() == 0
