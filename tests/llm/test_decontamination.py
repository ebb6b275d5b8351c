"""Tests for containment-based benchmark decontamination."""

import pytest

from millrace.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    flag_contaminated,
    count_hits_per_item,
)
from tests.llm.texts import (
    replace_random_words,
    generate_text,
    shingles_of,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def extract_ngrams(text: str, n: int) -> set[tuple[str, ...]]:
    words = split_words(text.lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


# No text is long enough for the larger n-gram size, so the sketches alone must find every match.
@pytest.mark.parametrize("run_words", [13, 100_000])
@pytest.mark.parametrize("block_bytes", [2**20, 3_000])
def test_contamination_matches_brute_force_for_all_item_sizes(
    frame, documents, block_bytes, run_words
):
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([5, 9, 14, 24, 37, 70, 150, 600])
    ]
    texts = [
        generate_text(100, 500),
        f"{generate_text(101, 40_000)} {items[1].upper()}\n{items[3]}",
    ]
    for seed in range(200):
        words = items[seed % len(items)].split()
        excerpt = " ".join(words[: len(words) - seed % 7 * len(words) // 25])
        texts.append(
            f"{generate_text(200 + seed, 300)} {replace_random_words(excerpt, seed, seed % 3)} {generate_text(7_000, 9)}"
        )

    expected = []
    for doc_id, doc_shingles in enumerate(map(shingles_of, texts)):
        containments = [
            len(item & doc_shingles) / len(item) for item in map(shingles_of, items)
        ]
        doc_ngrams = extract_ngrams(texts[doc_id], run_words)
        matched_ids = [
            item_id
            for item_id, containment in enumerate(containments)
            if containment >= 0.8
            or doc_ngrams & extract_ngrams(items[item_id], run_words)
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                matched_ids,
                max(containments) if matched_ids else None,
            )
        )
    benchmark = Benchmark(
        frame(ITEMS_SCHEMA, *enumerate(items)),
        block_bytes=block_bytes,
        run_words=run_words,
    )
    assert 40 < sum(row[1] for row in expected) < 160
    assert_rows_equal(
        flag_contaminated(documents(*enumerate(texts)), benchmark).drop("text"),
        expected,
    )


def test_handles_edge_case_documents_and_items(frame, documents):
    item = generate_text(1, 20)
    null_id_item = generate_text(2, 20)
    items_df = frame(
        ITEMS_SCHEMA,
        (1, item),
        (1, item),
        (2, None),
        (3, " "),
        (4, "so short"),
        (None, null_id_item),
    )
    docs_df = documents(
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "clean"),
        (None, item),
        (4, "So short"),
        (5, "not so short"),
        (6, null_id_item),
    )
    flagged_df = flag_contaminated(
        with_conflicting_columns(docs_df, "item_ids", "text_hash"), Benchmark(items_df)
    )
    expected = [
        (1, False, []),
        (2, False, []),
        (3, True, [1]),
        (3, True, [1]),
        (3, False, []),
        (None, True, [1]),
        (4, True, [4]),
        (5, True, [4]),
        (6, True, []),
    ]
    assert_rows_equal(flagged_df.select("doc_id", "contaminated", "item_ids"), expected)
    assert flagged_df.first().text_hash == "text_hash"
    clean_df = drop_contaminated(docs_df, Benchmark(items_df))
    assert_rows_equal(clean_df, [(1, None), (2, ""), (3, "clean")])


def test_reports_hits_without_extra_scans_for_large_benchmark(
    spark, frame, documents, caplog
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts = [f"{generate_text(seed, 20)} the end" for seed in range(5)] + ["clean"]
    docs_df = documents(*enumerate(texts)).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    items_df = frame(
        ITEMS_SCHEMA,
        (0, "The"),
        *((seed, generate_text(seed, 20)) for seed in range(4, 500)),
    )
    benchmark = Benchmark(items_df, block_bytes=500, sieve_bytes=64)
    assert_rows_equal(count_hits_per_item(docs_df, benchmark), [(0, 5), (4, 1)])
    assert rows_read.value == 2 * len(texts)
    assert_rows_equal(drop_contaminated(docs_df, benchmark), [(5, "clean")])
    assert "5 for item 0, 1 for item 4" in caplog.text


def test_handles_empty_inputs(frame, documents):
    assert (
        flag_contaminated(documents(), Benchmark(frame(ITEMS_SCHEMA, (1, "a")))).count()
        == 0
    )
    assert (
        drop_contaminated(documents((1, "a")), Benchmark(frame(ITEMS_SCHEMA))).count()
        == 1
    )
