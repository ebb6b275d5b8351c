"""Tests for shard assignment by vector bin packing."""

import random
from collections import defaultdict

import numpy as np
import pytest

from millrace.llm import jobs
from millrace.llm.sharding import pack_shards, place
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

ROWS = "doc_id long, site string, bytes long, tokens long"
COLUMNS = {"group": "site", "size": "bytes", "tokens": "tokens"}


def test_place_picks_highest_dot_product_among_shards_with_capacity():
    capacities = np.array([[0.5, 0.1, 0.5], [0.4, 0.9, 0.5], [0.05, 5.0, 5.0]])
    assert place(np.array([0.1, 0.3, 0.1]), capacities) == 1
    assert capacities[1] == pytest.approx([0.3, 0.6, 0.4])
    assert place(np.array([0.9, 0.9, 0.9]), capacities) == 0


def test_shards_are_balanced_and_independent_of_input_partitioning(frame):
    rng, rows = random.Random(0), []
    for doc_id in range(9_000):
        size = int(rng.lognormvariate(7, 1))
        site = "big" if doc_id % 25 == 0 else str(rng.randrange(9_000))
        rows.append((doc_id, site, size, size // rng.randint(2, 8)))
    packed_pdf = pack_shards(
        frame(ROWS, *rows), 10, **COLUMNS, groups_per_lane=1_500
    ).toPandas()

    loads = packed_pdf.groupby("shard").agg(
        {"bytes": "sum", "tokens": "sum", "doc_id": "count"}
    )
    skew = loads.max() / loads.min()
    assert list(loads.index) == list(range(10))
    assert skew["bytes"] < 1.01 and skew["tokens"] < 1.05 and skew["doc_id"] < 1.1
    assert set(packed_pdf.groupby("site")["shard"].nunique()) == {1}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in packed_pdf.groupby("shard")["slot"]
    )

    repacked_df = pack_shards(
        frame(ROWS, *rows[::-1]).repartition(7), 10, **COLUMNS, groups_per_lane=1_500
    )
    assert_rows_equal(repacked_df, packed_pdf.itertuples(index=False))


def test_single_lane_matches_sequential_reference_implementation(frame):
    rng, num_shards = random.Random(1), 7
    sizes = [int(rng.lognormvariate(12, 1)) for _ in range(600)]
    rows = [
        (i, str(i // 2), size, rng.randrange(10**5)) for i, size in enumerate(sizes)
    ]
    totals = np.array([sum(sizes), sum(row[3] for row in rows), len(rows)])
    demands = defaultdict(lambda: np.zeros(3))
    for _, site, size, tokens in rows:
        demands[site] += [size, tokens, 1]
    demands = {site: demand / (totals / num_shards) for site, demand in demands.items()}
    hashes = dict(frame(ROWS, *rows).selectExpr("site", "xxhash64(site)").collect())

    capacities = [np.ones(3) for _ in range(num_shards)]
    expected = {}
    for site in sorted(demands, key=lambda site: (-max(demands[site]), hashes[site])):
        candidates = [
            shard
            for shard in range(num_shards)
            if capacities[shard][0] >= demands[site][0]
        ]
        least_loaded = max(range(num_shards), key=lambda shard: capacities[shard][0])
        shard = max(
            candidates,
            key=lambda shard: capacities[shard] @ demands[site],
            default=least_loaded,
        )
        capacities[shard] -= demands[site]
        expected[site] = shard
    packed_df = pack_shards(frame(ROWS, *rows), num_shards, **COLUMNS)
    assert dict(packed_df.select("site", "shard").collect()) == expected


def test_sharding_job_colocates_duplicates_under_skew(spark, documents, tmp_path):
    texts = [generate_text(0 if seed % 3 == 0 else seed, 40) for seed in range(600)]
    texts += [None, "", generate_text(1, 100_000)]
    documents(*enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    packed_pdf = (
        jobs.build_balanced_shards(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(packed_pdf["size"]) == [len(text or "") + 16 for text in texts]
    groups = packed_pdf.groupby("text_crc32")
    loads = packed_pdf.groupby("shard")["size"].sum()
    assert set(groups["shard"].nunique()) == {1} and list(loads.index) == list(
        range(40)
    )
    assert list(loads.nlargest(2)) == list(groups["size"].sum().nlargest(2))
    assert loads.nlargest(3).min() - loads.min() < 2 * packed_pdf["size"].median()


def test_handles_nulls_duplicates_oversized_row_and_conflicting_columns(frame):
    df = frame(
        ROWS,
        (1, None, None, None),
        (None, None, 5, 1),
        (2, "a", 5, 1),
        (2, "a", 5, 1),
        (3, "b", 10**12, 0),
    )
    packed_df = pack_shards(
        with_conflicting_columns(df, "shard", "group", "row"), 3, **COLUMNS
    )
    expected = [(3, 0, 0), (2, 1, 0), (2, 1, 1), (None, 2, 0), (1, 2, 1)]
    assert_rows_equal(packed_df.select("doc_id", "shard", "slot"), expected)
    assert_rows_equal(packed_df.select("group", "row").distinct(), [("group", "row")])


def test_accepts_empty_input_and_rejects_zero_shards(frame):
    assert pack_shards(frame(ROWS), 4, **COLUMNS).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        pack_shards(frame(ROWS), 0, **COLUMNS)
