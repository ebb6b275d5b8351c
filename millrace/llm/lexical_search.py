"""Ranked lexical search: exact BM25 top-k retrieval for every row of a query table.

1. Scan the corpus once. Each task splits its documents into size-bounded shards and builds an
   inverted index. Only the posting lists of query terms are checkpointed.
2. Sum the posting list lengths to get each term's corpus-wide document frequency.
3. Hash the queries into size-bounded blocks and join them to the posting lists on the term.
4. Compute the top-k documents for each (shard, block) pair (``presence_masks.Shard``), then merge
   the results per query.

A frequent term has a short posting list in every shard rather than a single long one, and duplicate
documents stay in the shards where they were read, so neither causes task skew.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.execution import (
    MeasuredCheckpoint,
    CheckpointScope,
    checkpoint,
    eager_shuffle_cleanup,
)
from millrace.functions.columns import named
from millrace.llm.batches import (
    BATCH_BYTES,
    strings_to_buffers,
    limit_arrow_batch_bytes,
    buffers_to_strings,
    slice_text_batches,
)
from millrace.llm.corpus import text_or_empty, select_texts
from millrace.llm.presence_masks import Shard
from millrace.operators.latest import top_per_key

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE_MASK = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Sentinel term whose posting list holds every document and its id, with document lengths as counts.
_ALL_DOCS_TERM = ""
# Per-document overhead added to the shard size, to limit how many tiny documents a shard holds.
_DOCUMENT_BYTES = 512

_POSTING_LIST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "holders": pa.int64(),
        "occurrences": pa.int64(),
        "docs": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties do not depend on summation order.

    Each occurrence of a term in the query adds ``weight`` times ``impact`` to the score. The
    standard parameters k1 and b are given in tenths and in percent, respectively.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        """Return the inverse document frequency (IDF) in thousandths. It is never negative."""
        return F.floor(1000 * F.log((2.0 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, in percent."""
        scaled_lengths = (
            self.b_percent * num_docs * doc_lengths.astype(object) // total_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impact(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    scoring: Bm25 = Bm25(),
    *,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    shard_bytes: int = 32 * 2**20,
    block_terms: int = 100_000,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each query.

    The output columns are ``item_id``, ``rank``, ``doc_id`` and ``score``. Texts are tokenized in
    full into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Ranks
    start at 1, and ties are broken by ascending id, nulls last.

    Null or empty text has no terms: such a query has no hits, and such a document is excluded from
    both the results and the corpus statistics. Duplicate documents are counted and ranked
    individually. Duplicate queries run once, while different queries that share an id (including
    null) run separately. If either input is empty, so is the result. Other columns are ignored.

    Each task holds the posting lists for about ``shard_bytes`` of text (or one longer text) and
    queries totaling about ``block_terms`` terms. Neither setting affects the result.
    """
    if top < 1:
        raise ValueError(f"at least one document must be asked for, not {top}")
    spark = docs.sparkSession
    distinct_queries = queries.select(
        named(query_key).alias("item_id"), text_or_empty(query_text).alias("text")
    ).distinct()
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark), CheckpointScope(
        spark
    ) as scratch:
        keyed_queries = scratch.keep(
            distinct_queries.withColumn("query", F.monotonically_increasing_id())
        )
        query_terms = scratch.keep(_count_query_terms(keyed_queries.rows))
        all_postings = _build_posting_lists(select_texts(docs, key, text), shard_bytes)
        is_all_docs = F.col("term") == _ALL_DOCS_TERM
        postings = scratch.keep(
            all_postings.join(query_terms.for_join(), "term", "semi"),
            documents=F.sum(F.when(is_all_docs, F.col("holders"))),
            terms=F.sum(F.when(is_all_docs, F.col("occurrences"))),
        )
        blocks = scratch.keep(
            _build_weighted_query_blocks(query_terms, postings, scoring, block_terms)
        )
        hits = _top_k_per_shard(postings, blocks, scoring, top)
        ranked = top_per_key(
            hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], top
        )
        results = ranked.join(keyed_queries.for_join(), "query").withColumnRenamed(
            "place", "rank"
        )
        return checkpoint(results.select("item_id", "rank", "doc_id", "score"))


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Count occurrences per ``query`` and ``term``, adding ``_ALL_DOCS_TERM`` to every query."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = F.array_append(
        F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0), _ALL_DOCS_TERM
    )
    return (
        queries.select("query", F.explode(terms).alias("term"))
        .groupBy("query", "term")
        .count()
    )


def _build_posting_lists(corpus: DataFrame, shard_bytes: int) -> DataFrame:
    """Build one posting list per term and batch, numbering documents consecutively per shard."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << 32
        doc_offset = 0
        used_bytes = 0
        for batch in slice_text_batches(batches, min(shard_bytes, BATCH_BYTES)):
            if used_bytes >= shard_bytes:
                shard_id = shard_id + 1
                doc_offset = 0
                used_bytes = 0
            terms, doc_lengths = _tokenize(batch["text"])
            if len(terms):
                doc_ids = batch["doc_id"].filter(doc_lengths > 0)
                yield from _build_inverted_index(
                    terms, doc_lengths[doc_lengths > 0], doc_ids, shard_id, doc_offset
                )
                doc_offset += len(doc_ids)
                used_bytes += batch["text"].nbytes + _DOCUMENT_BYTES * len(doc_ids)

    return corpus.mapInArrow(index_partition, from_arrow_schema(_POSTING_LIST_SCHEMA))


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all terms and the number of terms in each text."""
    data, offsets = strings_to_buffers(pc.ascii_lower(texts).cast(pa.string()))
    is_term_byte = _TERM_BYTE_MASK[data]
    follows_term = np.append(False, is_term_byte)
    follows_term[offsets] = False
    is_term_start = is_term_byte & ~follows_term[:-1]
    terms = buffers_to_strings(
        data[is_term_byte], np.flatnonzero(np.append(is_term_start[is_term_byte], True))
    )
    return terms, np.diff(np.flatnonzero(is_term_start).searchsorted(offsets))


def _build_inverted_index(
    terms: pa.StringArray,
    doc_lengths: np.ndarray,
    doc_ids: pa.Array,
    shard_id: int,
    doc_offset: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the all-documents and per-term posting lists, numbering from ``doc_offset``."""

    def to_record_batch(
        vocabulary: pa.Array,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ) -> pa.RecordBatch:
        term_stats = np.diff(offsets), np.add.reduceat(counts, offsets[:-1])
        list_columns = (
            pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
            for values in (doc_indices + doc_offset, counts)
        )
        return pa.record_batch(
            [
                np.full(len(vocabulary), shard_id),
                vocabulary,
                *term_stats,
                *list_columns,
                ids,
            ],
            _POSTING_LIST_SCHEMA,
        )

    doc_indices = np.arange(len(doc_lengths))
    num_docs = len(doc_lengths)
    all_ids = pa.ListArray.from_arrays([0, num_docs], doc_ids)
    yield to_record_batch(
        pa.array([_ALL_DOCS_TERM]),
        np.array([0, num_docs]),
        doc_indices,
        doc_lengths,
        all_ids,
    )

    encoded = terms.dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(
        np.int64
    ) * num_docs + doc_indices.repeat(doc_lengths)
    unique_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    offsets = unique_keys.searchsorted(
        np.arange(len(encoded.dictionary) + 1) * num_docs
    )
    null_ids = pa.nulls(len(encoded.dictionary), all_ids.type)
    yield to_record_batch(
        encoded.dictionary, offsets, unique_keys % num_docs, term_freqs, null_ids
    )


def _build_weighted_query_blocks(
    query_terms: MeasuredCheckpoint,
    postings: MeasuredCheckpoint,
    scoring: Bm25,
    block_terms: int,
) -> DataFrame:
    """Return one row per ``block`` and ``term`` found in the corpus, with its per-query weights."""
    doc_freqs = postings.rows.groupBy("term").agg(F.sum("holders").alias("holders"))
    weight = F.col("count") * scoring.weight(
        F.col("holders"), postings.figures["documents"] or 0
    )
    block = F.pmod(
        F.xxhash64("query"), F.lit(max(math.ceil(query_terms.count / block_terms), 1))
    )
    by_term = query_terms.rows.join(doc_freqs, "term").groupBy(
        block.alias("block"), "term"
    )
    return by_term.agg(
        F.collect_list(F.struct("query", weight.alias("weight"))).alias("users")
    )


def _top_k_per_shard(
    postings: MeasuredCheckpoint, blocks: MeasuredCheckpoint, scoring: Bm25, top: int
) -> DataFrame:
    num_docs = postings.figures["documents"]
    total_terms = postings.figures["terms"]

    def search_shard(group: pa.Table) -> pa.Table:
        is_all_docs = pc.equal(group["term"], _ALL_DOCS_TERM)
        doc_rows = group.filter(is_all_docs)
        term_rows = group.filter(pc.invert(is_all_docs))
        if not len(term_rows):
            return _HIT_SCHEMA.empty_table()
        # Renumber documents in id order so that ties are broken by id.
        doc_ids = pc.list_flatten(doc_rows["doc_ids"]).combine_chunks()
        id_order = pc.sort_indices(doc_ids).to_numpy()
        doc_indices = _flatten_column(doc_rows, "docs")[id_order].argsort()[
            _flatten_column(term_rows, "docs")
        ]
        length_norms = scoring.length_factors(
            _flatten_column(doc_rows, "counts")[id_order], num_docs, total_terms
        )
        term_ids = (
            term_rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        shard = Shard(
            term_ids.repeat(term_rows["holders"].to_numpy()),
            doc_indices,
            scoring.impact(
                _flatten_column(term_rows, "counts"), length_norms[doc_indices]
            ),
        )
        queries_by_term = (
            term_rows["users"]
            .take(np.unique(term_ids, return_index=True)[1])
            .combine_chunks()
        )
        query_ids, hits, scores = zip(
            *(
                (query_id, *shard.best(terms, weights, top))
                for query_id, terms, weights in _iter_query_terms(queries_by_term)
            )
        )
        hit_ids = doc_ids.take(id_order[np.concatenate(hits)])
        columns = [
            np.repeat(query_ids, list(map(len, hits))),
            hit_ids,
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=_HIT_SCHEMA)

    joined = postings.rows.drop("occurrences").join(blocks.for_join(), "term")
    return joined.groupBy("shard", "block").applyInArrow(
        search_shard, from_arrow_schema(_HIT_SCHEMA)
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _iter_query_terms(
    queries_by_term: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Regroup the per-term query lists by query, yielding (query id, term ids, weights)."""
    term_ids = pc.list_parent_indices(queries_by_term).to_numpy()
    entries = queries_by_term.flatten()
    query_ids = entries.field("query").to_numpy()
    weights = entries.field("weight").to_numpy()
    order = query_ids.argsort(kind="stable")
    unique_ids, starts = np.unique(query_ids[order], return_index=True)
    for query_id, (start, stop) in zip(unique_ids, pairwise([*starts, len(order)])):
        yield query_id, term_ids[order[start:stop]], weights[order[start:stop]]
