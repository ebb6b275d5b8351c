"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A 30-word item has a tiny Jaccard similarity with the 20,000-word page that quotes it, so the
metric used is *containment*: the fraction of the item's shingles that appear in the document.

1. Items are partitioned by size, in powers of two. Each is sketched by its smallest shingle hashes
   (a bottom-k MinHash), where k is derived from the partition's maximum size. Because k exceeds the
   number of shingles a contained item can be missing, there are no false negatives. An item shorter
   than the shingle width becomes one shingle of its own width, in the smallest partition.
2. A long verbatim passage leaks an item even if it is a small fraction of it, so all the item's
   n-grams of that length form a second sketch, for which one collision is enough.
3. The corpus is hashed once. The sketches stay in a table, and only a Bloom filter of them is
   broadcast. Hashes that pass the filter are joined to that table, and collisions are counted.
4. Documents with enough collisions are joined to the item's text and verified on the actual words.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.execution import (
    MeasuredCheckpoint,
    CheckpointScope,
    checkpoint_with_metrics,
    eager_shuffle_cleanup,
)
from millrace.llm.batches import (
    limit_arrow_batch_bytes,
    slice_text_batches,
    get_utf8_texts,
)
from millrace.llm.corpus import (
    to_exact_fraction,
    has_word,
    select_texts_with_hash,
    join_doc_results,
    drop_matched_docs,
)
from millrace.llm.shingles import (
    shingle_hashes,
    shingle_set,
    window_hashes,
    word_hashes,
)
from millrace.llm.sieve import BloomFilter
from millrace.operators.joins import join_null_safe

logger = logging.getLogger(__name__)

# Extra sketch values beyond those a contained item may be missing. This many must collide.
_MIN_COLLISIONS = 3
_HASH_BATCH_SIZE = 2**19
_MAX_LOGGED_ITEMS = 5

_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
_SKETCH_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "width": pa.int32(),
        "needed": pa.int32(),
        "values": pa.list_(pa.int64()),
    }
)
_CONTAMINATION_SCHEMA = pa.schema(
    dict.fromkeys([*_DOC_KEY_COLUMNS, "item_id"], pa.int64())
    | {"containment": "double"}
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, as rows of ``item_id`` and ``text``, and the criteria for matching them.

    A document matches an item if it contains at least ``threshold`` of the item's
    ``shingle_words``-word shingles, anywhere in its text, or any ``run_words`` consecutive words of
    the item. An item shorter than a shingle matches any document that contains all its words
    consecutively, so a common phrase can flag many documents: see ``count_hits_per_item``. Items
    without words are ignored, and duplicate rows count once.

    The table can be any size. The Bloom filter uses at most ``sieve_bytes``, and a document is
    verified against about ``block_bytes`` of items at a time. Neither setting affects the result.
    """

    items: DataFrame
    threshold: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 8 * 2**20
    run_words: int = 13
    sieve_bytes: int = 64 * 2**20


def flag_contaminated(
    docs: DataFrame, benchmark: Benchmark, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and ``containment`` to every row.

    ``containment`` is the maximum over the matched items, or null for a clean row. Existing columns
    with these names are replaced. Null or empty texts are clean, long texts are never truncated,
    and each row is evaluated on its own text, even if its id is null or duplicated. An item with a
    null id is not listed but still contaminates. Empty input gives empty output; with an empty
    benchmark, all rows are clean.
    """
    matches = _find_contamination(
        select_texts_with_hash(docs, key, text), benchmark
    ).rows
    doc_results = matches.groupBy(_DOC_KEY_COLUMNS).agg(
        F.lit(True).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_doc_results(
        docs, checkpoint_with_metrics(doc_results), key, text
    ).withColumns(
        {
            "contaminated": F.isnotnull("contaminated"),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated`` considers clean, unchanged.

    Logs a warning listing the items that match the most documents.
    """
    matches = _find_contamination(select_texts_with_hash(docs, key, text), benchmark)
    if matches.count:
        top_hits = (
            _count_hits(matches.rows)
            .orderBy(F.desc("documents"), "item_id")
            .take(_MAX_LOGGED_ITEMS)
        )
        summary = ", ".join(
            f"{hit.documents} for item {hit.item_id}" for hit in top_hits
        )
        logger.warning(
            "dropping documents that leak the benchmark, most of all %s", summary
        )
    return drop_matched_docs(docs, matches, key, text)


def count_hits_per_item(
    docs: DataFrame, benchmark: Benchmark, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each matched ``item_id`` with its number of matching ``documents``."""
    return _count_hits(
        _find_contamination(select_texts_with_hash(docs, key, text), benchmark).rows
    )


class _BenchmarkConfig(NamedTuple):
    """Benchmark settings without the DataFrame, so they can be serialized to tasks."""

    threshold: Fraction
    width: int
    run: int

    def sketches(self, item_text: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (shingle width, required collisions, hash values) for each sketch of an item."""
        word_count = len(item_text.split())
        hashes = shingle_hashes(item_text, self.width)
        partition_size = 2 ** len(hashes).bit_length() - 1
        bottom_k = hashes[: self._may_lack(partition_size) + _MIN_COLLISIONS]
        yield min(word_count, self.width), len(bottom_k) - self._may_lack(
            len(hashes)
        ), bottom_k
        if word_count >= self.run:
            yield self.run, 1, shingle_hashes(item_text, self.run)

    def leaked(self, text: bytes, items: list[dict]) -> Iterator[dict]:
        """Yield the id and exact containment of each item that the text matches."""
        doc_shingles = cache(partial(shingle_set, text))
        for item in items:
            item_shingles = shingle_set(item["text"], self.width)
            width = len(next(iter(item_shingles)))
            containment = Fraction(
                len(item_shingles & doc_shingles(width)), len(item_shingles)
            )
            if containment >= self.threshold or shingle_set(
                item["text"], self.run
            ) & doc_shingles(self.run):
                yield {"item_id": item["item_id"], "containment": float(containment)}

    def _may_lack(self, shingle_count: int) -> int:
        return math.floor(shingle_count * (1 - self.threshold))


def _count_hits(matches: DataFrame) -> DataFrame:
    return matches.groupBy("item_id").agg(
        F.count_distinct(F.struct(*_DOC_KEY_COLUMNS)).alias("documents")
    )


def _find_contamination(corpus: DataFrame, benchmark: Benchmark) -> MeasuredCheckpoint:
    """Return one row per matching (document, benchmark item) pair."""
    spark = corpus.sparkSession
    config = _BenchmarkConfig(
        to_exact_fraction(benchmark.threshold),
        benchmark.shingle_words,
        benchmark.run_words,
    )
    nonblank_items = benchmark.items.where(has_word(F.col("text")))
    unique_items = nonblank_items.selectExpr(
        "bigint(item_id) AS item_id", "binary(text) AS text"
    ).distinct()
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark), CheckpointScope(
        spark
    ) as checkpoints:
        items = checkpoints.keep(
            unique_items.withColumn("item", F.monotonically_increasing_id())
        )
        sketches = checkpoints.keep(
            _build_sketches(items.rows, config), widths=F.collect_set("width")
        )
        probes = _build_probes(corpus, sketches, benchmark.sieve_bytes)
        hash_matches = probes.join(sketches.for_join(), "value")
        collisions = hash_matches.groupBy(
            *_DOC_KEY_COLUMNS, "item", "width", "needed"
        ).count()
        candidates = collisions.where("count >= needed").select(
            *_DOC_KEY_COLUMNS, "item"
        )
        pairs = checkpoints.keep(candidates.distinct())

        num_blocks = max(math.ceil(items.size / benchmark.block_bytes), 1)
        item_blocks = (
            pairs.rows.join(items.for_join(), "item")
            .groupBy(
                *_DOC_KEY_COLUMNS,
                F.pmod(F.xxhash64("item"), F.lit(num_blocks)).alias("block"),
            )
            .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
        )
        candidate_docs = join_null_safe(
            corpus, pairs.for_join(), _DOC_KEY_COLUMNS, "semi"
        )
        return checkpoint_with_metrics(
            _verify_candidates(
                join_null_safe(candidate_docs, item_blocks, _DOC_KEY_COLUMNS), config
            )
        )


def _build_sketches(items: DataFrame, config: _BenchmarkConfig) -> DataFrame:
    """Build the item sketches, with one row per hash ``value``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = [
                (item, width, min_collisions, values.view(np.int64))
                for item, text in zip(batch["item"].to_pylist(), get_utf8_texts(batch))
                for width, min_collisions, values in config.sketches(text)
            ]
            yield pa.record_batch(list(zip(*rows)), _SKETCH_SCHEMA)

    sketches = items.mapInArrow(sketch_batches, from_arrow_schema(_SKETCH_SCHEMA))
    return sketches.select(
        "item", "width", "needed", F.explode("values").alias("value")
    )


def _build_probes(
    corpus: DataFrame, sketches: MeasuredCheckpoint, max_bloom_bytes: int
) -> DataFrame:
    """Return one row per document and shingle hash ``value`` that passes the Bloom filter.

    Each batch is hashed as one text. Shingles that span two documents can only add candidates.
    """
    widths = sketches.figures["widths"]
    bloom_filter = BloomFilter.of(sketches, "value", max_bloom_bytes)
    bloom_broadcast = corpus.sparkSession.sparkContext.broadcast(bloom_filter.words)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _HASH_BATCH_SIZE):
            hashes_per_doc = list(map(word_hashes, get_utf8_texts(batch)))
            hashed_words = np.concatenate(hashes_per_doc)
            doc_ends = np.cumsum(list(map(len, hashes_per_doc)))
            for width in widths:
                hashes = window_hashes(hashed_words, width)
                starts = BloomFilter(bloom_broadcast.value).passing(hashes)
                hits = [
                    doc_ends.searchsorted(starts, "right"),
                    hashes[starts].view(np.int64),
                ]
                doc_indices, values = np.unique(hits, axis=1)
                yield batch.select(_DOC_KEY_COLUMNS).take(doc_indices).append_column(
                    "value", pa.array(values)
                )

    return corpus.mapInArrow(probe_batches, "doc_id long, text_hash long, value long")


def _verify_candidates(candidates: DataFrame, config: _BenchmarkConfig) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = zip(
                batch.select(_DOC_KEY_COLUMNS).to_pylist(),
                get_utf8_texts(batch),
                batch["items"],
            )
            matches = [
                doc_key | match
                for doc_key, text, items in rows
                for match in config.leaked(text, items.as_py())
            ]
            yield pa.RecordBatch.from_pylist(matches, _CONTAMINATION_SCHEMA)

    return candidates.mapInArrow(
        verify_batches, from_arrow_schema(_CONTAMINATION_SCHEMA)
    )
