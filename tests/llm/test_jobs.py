"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm import jobs
from millrace.llm.expected import get_corpus_sql
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_quality import plain_counts, generate_sentences
from tests.llm.texts import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    read_records,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_tables) -> dict[int, str]:
    rows = read_records(f"{small_tables}/documents.parquet")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


@pytest.fixture(scope="module")
def labelled_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def labels(labelled_tables) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_records(f"{labelled_tables}/labels.parquet")
    }


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.benchmark_leaks, jobs.line_dedup]
)
def test_job_matches_sql(spark, small_tables, job):
    assert_matches_sql(
        job(spark, small_tables), small_tables, get_corpus_sql(job.__name__)
    )


def test_any_13_gram_overlap_flags_contamination(spark, frame, documents, tmp_path):
    words = generate_sentences(900, 100).split()
    ngrams = [words[i : i + length] for length in (13, 12) for i in range(101 - length)]
    texts = [f"before {' '.join(ngram)} after" for ngram in ngrams]
    items_df = frame("item_id long, text string", (1, "\n".join(words)))
    documents(*enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    leaks_df = jobs.benchmark_leaks(spark, str(tmp_path))
    expected_by_length = {13: (True, [1], 9 / 96), 12: (False, [], None)}
    assert_rows_equal(
        leaks_df,
        [
            (doc_id, *expected_by_length[len(ngram)])
            for doc_id, ngram in enumerate(ngrams)
        ],
    )
    assert_matches_sql(leaks_df, str(tmp_path), get_corpus_sql("benchmark_leaks"))


def test_short_items_are_found_inside_longer_documents(
    spark, frame, documents, tmp_path
):
    items = ["a", "b c", "d e f", "g h i j", "k l m n o", " ", None]
    cases = {
        "x x x A x x x": [0],
        "b\nc x x x x x": [1],
        "x d e f": [2],
        "x x x x g h i j": [3],
        "k l m n o g h i j d e f b c a": [0, 1, 2, 3, 4],
        "aa c b d x e f g h i": [],
        "d e": [],
        "": [],
    }
    documents(*enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    items_df = frame("item_id long, text string", *enumerate(items))
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    leaks_df = jobs.benchmark_leaks(spark, str(tmp_path))
    expected = enumerate(cases.values())
    assert_rows_equal(
        leaks_df,
        [(doc_id, bool(ids), ids, 1.0 if ids else None) for doc_id, ids in expected],
    )
    assert_matches_sql(leaks_df, str(tmp_path), get_corpus_sql("benchmark_leaks"))


def test_shards_contain_every_document_with_size_and_checksum(
    spark, small_tables, texts
):
    shards_df = jobs.build_balanced_shards(spark, small_tables, shards=4)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)


def test_classifies_every_url_by_its_matching_rule(spark, small_tables):
    rows = jobs.classify_urls(spark, small_tables).collect()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES
    } | {None: "allow"}
    assert len(rows) == len(read_records(f"{small_tables}/pages.parquet"))
    assert all(row.verdict == verdict_by_rule[row.rule] for row in rows)


def test_sentencepiece_digests_match_reference_tokenizer(
    spark, small_tables, texts, vocabularies
):
    tokenizer = SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
            len(text.encode()),
        )
        for (doc_id, text), ids in zip(
            texts.items(), tokenizer.encode(list(texts.values()))
        )
    ]
    assert_rows_equal(jobs.run_sentencepiece_round_trip(spark, small_tables), expected)


def test_token_files_match_reference_tokenizer(
    spark, small_tables, texts, vocabularies
):
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    expected = []
    start = 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        expected.append((doc_id, start, len(ids), checksum))
        start += len(ids)
    assert_rows_equal(jobs.export_token_files(spark, small_tables), expected)


def test_counts_and_lists_pii_spans(spark, small_tables, texts):
    expected = []
    for doc_id, spans in zip(texts, map(plain_spans, texts.values())):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_rows_equal(jobs.detect_pii_spans(spark, small_tables), expected)


def test_quality_rules_use_single_projection_and_agree_with_labels(
    spark, labelled_tables, labels
):
    result_df = jobs.evaluate_quality_rules(spark, labelled_tables)
    plan = get_query_plan(result_df, "simple")
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert (
        not re.search("Python|Arrow|Generate|Aggregate", plan)
        and plan.count(r"\p{Lu}") == 1
    )
    for document in read_records(f"{labelled_tables}/documents.parquet"):
        counts, row = plain_counts(document["text"]), rows_by_id[document["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    assert sum(
        rows_by_id[doc_id].kept == label for doc_id, label in labels.items()
    ) > 0.93 * len(labels)


def test_classifier_is_accurate_on_holdout_set(spark, labelled_tables, labels):
    rows = jobs.score_documents(spark, labelled_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) > 0.95 * len(is_correct)


def test_each_pipeline_stage_writes_expected_output(spark, frame, tmp_path, output):
    item = generate_sentences(900, 30)
    footer = generate_sentences(901, 12)
    original = generate_sentences(902, 120)
    texts = {
        doc_id: (
            generate_sentences(doc_id).upper()
            if doc_id % 4 == 0
            else generate_sentences(doc_id)
        )
        for doc_id in range(80)
    }
    high_quality_ids = {doc_id for doc_id in texts if doc_id % 4}
    texts |= {
        100: f"{generate_sentences(100)}\n{footer}",
        101: f"{generate_sentences(101)}\n{footer}",
        102: texts[1],
        103: original,
        104: re.sub(r"((?:\S+ ){19}\S+) ", "\\1\n", original),
        105: f"{generate_sentences(105)} {item}",
        None: generate_sentences(106, 30_000),
    }
    rows = [
        (doc_id, text, len(text)) for doc_id, text in [*texts.items(), (2, texts[2])]
    ]
    tables = {
        "documents": with_conflicting_columns(
            frame("doc_id long, text string, n_chars long", *rows), "score", "row"
        ),
        "labels": frame(
            "doc_id long, quality int",
            *((doc_id, int(doc_id in high_quality_ids)) for doc_id in range(80)),
        ),
        "benchmark": frame("item_id long, text string", (1, item)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path), output)

    expected_ids, dropped_by_stage = high_quality_ids | {
        100,
        101,
        102,
        103,
        104,
        105,
        None,
    }, [set(), {102}, {104}, {105}]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage_rows = {row["doc_id"]: row for row in read_records(f"{output}/{name}")}
        expected_ids -= dropped_ids
        assert (
            set(stage_rows) == expected_ids
            and list(stage_rows[1]) == tables["documents"].columns
        )
    assert (stage_rows[101]["text"], stage_rows[101]["n_chars"]) == (
        generate_sentences(101),
        len(generate_sentences(101)),
    )
    assert stage_rows[100]["text"] == texts[100]
    assert_rows_equal(
        result_df.select("doc_id"), [(doc_id,) for doc_id in [*expected_ids, 2]]
    )


def test_pipeline_drops_contaminated_documents_modified_by_line_dedup(
    spark, frame, documents, tmp_path, output
):
    prefix = generate_sentences(900, 85)
    passage = generate_sentences(901, 15)
    first = generate_sentences(902, 10)
    middle = generate_sentences(903, 3)
    last = generate_sentences(904, 10)
    items = [f"{prefix}\n{passage}", f"{first}\n{middle}\n{last}"]
    texts = {
        doc_id: (
            generate_sentences(doc_id).upper()
            if doc_id % 4 == 0
            else generate_sentences(doc_id)
        )
        for doc_id in range(80)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts]
    texts |= {
        doc_id: f"{items[0]} {generate_sentences(doc_id)}" for doc_id in (100, 101)
    }
    texts |= {
        doc_id: f"{generate_sentences(doc_id)} {items[1]} {generate_sentences(doc_id + 100)}"
        for doc_id in (102, 103)
    }
    tables = {
        "documents": documents(*texts.items()),
        "labels": frame("doc_id long, quality int", *labels),
        "benchmark": frame("item_id long, text string", *enumerate(items)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path), output)

    deduped_texts = {
        row["doc_id"]: row["text"] for row in read_records(f"{output}/near_dedup")
    }
    assert (deduped_texts[100], deduped_texts[102]) == (texts[100], texts[102])
    assert deduped_texts[101] == f"{passage} {generate_sentences(101)}"
    assert (
        deduped_texts[103]
        == f"{generate_sentences(103)} {first}\n{last} {generate_sentences(203)}"
    )
    assert_rows_equal(
        result_df.select("doc_id"), [(doc_id,) for doc_id, quality in labels if quality]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, None)]])
def test_pipeline_stages_handle_empty_tables_and_texts(
    spark, documents, small_tables, rows
):
    counts = [
        stage(spark, documents(*rows), small_tables).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[0] in (0, len(rows)) and counts[1:] == [len(rows)] * 4
