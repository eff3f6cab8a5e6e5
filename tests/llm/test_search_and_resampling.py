"""Exact vector search and importance resampling, against plain-Python versions."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.llm import bit_slices, importance
from tests.llm._rows import documents, lower, texts, with_odd_rows


def _brute_top(vectors, k):
    out = []
    for q, query in vectors:
        if q is not None and query is not None and q % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(query, x)), i) for i, x in vectors if i not in (None, q) and x is not None]
            out += [(q, n, i, -score) for n, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(set(out))


@pytest.mark.parametrize("block,queries", [(1 << 22, 4096), (400, 7)])
def test_search_finds_what_a_full_comparison_finds(spark, monkeypatch, block, queries):
    monkeypatch.setattr(bit_slices, "BLOCK_COMPONENTS", block)
    monkeypatch.setattr(bit_slices, "QUERIES_AT_ONCE", queries)
    rng = random.Random(3)
    rows = [(i, [rng.randint(-900, 900) for _ in range(12)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 360)]  # many equal vectors
    rows += [(360, []), (361, [5]), (362, [0] * 12), (363, [1 << 25] * 12), (364, [-(1 << 25)] * 20), (365, None), (None, [3] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        found = bit_slices.top_k(vectors, vectors.where("vec_id % 5 = 0"), 4)
        assert sorted(map(tuple, found.collect())) == _brute_top(rows, 4)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_search_with_few_or_repeated_rows(spark):
    kind = "vec_id long, vector array<int>"
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (2, [3, 4])], kind)
    found = bit_slices.top_k(rows, rows, 5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 11), (1, 2, 2, 11), (2, 1, 1, 11)]
    assert bit_slices.top_k(rows, rows.where("vec_id = 3")).collect() == []
    assert bit_slices.top_k(rows.where("vec_id = 3"), rows).collect() == []


def test_components_are_rounded_down(spark):
    rows = [([0.5, -0.0001, 1e30],), ([float("nan")],), ([None, 1.0],), ([float("-inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(bit_slices.quantised("v", 1024)).collect()] == [[512, -1, 1 << 25], None, None, None, None, []]


def test_slices_add_up():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 50, (40, 200))
    columns = [[bit_slices._bitmaps(row >> bit & 1 == 1) for row in numbers] for bit in range(6)]
    sums = numbers.sum(axis=0)
    slices = bit_slices.added(columns)
    bits = [np.unpackbits(x.view(np.uint8), bitorder="little")[:200].astype(int) for x in slices]
    assert (sum(b << k for k, b in enumerate(bits)) == sums).all()
    every = bit_slices._bitmaps(np.ones(200, bool))
    for k in (1, 10, 200):
        assert bit_slices.kth_largest(slices, every, k) == sorted(sums)[-k]
    for value in (0, 900, int(sums.max()), 1 << 20):
        assert np.bitwise_count(bit_slices.at_least(slices, every, value)).sum() == (sums >= value).sum()


def _brute_sample(docs, target, percent, n):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return words, [" ".join(words[a : a + k]) for k in range(1, n + 1) for a in range(len(words) - k + 1)]

    def bucket(run):
        return crc32(run.encode()) % 10_000

    s, t = (Counter(bucket(run) for text in side for run in runs(text)[1]) for side in (docs.values(), target))
    all_s, all_t = sum(s.values()), sum(t.values())
    out, drawable = {}, []
    for i, text in docs.items():
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= 20:
            drawable.append((-score, i))
    for rank, (_, i) in enumerate(sorted(drawable)[: len(drawable) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("n", [1, 3])
def test_documents_like_the_target_are_drawn(spark, n):
    rows = [*texts(), "A-b_c 7é\x7fÉ b " * 30]
    target = [*rows[:4], None, "a b"]
    found = importance.resample(documents(spark, list(enumerate(rows))), documents(spark, list(enumerate(target))), 30, n)
    want = _brute_sample(dict(enumerate(rows)), target, 30, n)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == want


def test_sampling_of_odd_tables(spark):
    docs, none = with_odd_rows(spark), documents(spark, [])
    found = importance.resample(docs, docs, 50).collect()
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert len(found) == docs.count() and ranks == list(range(1, len(ranks) + 1)) and ranks
    assert importance.resample(none, docs).collect() == []
    assert importance.resample(docs, none).where(F.col("rank").isNotNull()).count() > 0
