"""Operators that look at the whole table: shards, mixes, near duplicates, archives and the pipeline."""

import hashlib
import os
import zipfile
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from retailscope.llm import archives, components, mixing, near_duplicates, shards
from retailscope.sources import storage
from tests.llm._rows import by_id, documents, lower, texts, with_odd_rows, words

DOCS = dict(enumerate(texts()))


def _smallest_capacity(sizes, n):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, filled = (low + high) // 2, 1, 0
        for size in sizes:
            used, filled = (used, filled + size) if filled + size <= middle else (used + 1, size)
        low, high = (low, middle) if used <= n else (middle + 1, high)
    return low


@pytest.mark.parametrize("sizes,n", [([5, 1, 1, 9, 3, 3, 2, 8], 3), ([4] * 10, 4), ([100, 1, 1], 2), ([7], 3), (list(range(1, 60)), 7)])
def test_largest_shard_is_as_small_as_possible(spark, sizes, n):
    table = spark.createDataFrame(list(enumerate(sizes)), "group long, size long")
    capacity, cuts = shards.shard_ends(table, n).first()
    parts = [b - a for a, b in zip([0, *cuts], cuts)]
    assert capacity == _smallest_capacity(sizes, n)
    assert len(cuts) == n and cuts[-1] == sum(sizes) and min(parts) >= 0 and max(parts) <= capacity


def test_every_row_gets_a_place(spark):
    docs = with_odd_rows(spark)
    rows = shards.assign_shards(docs, 5).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in rows) == sorted((r.doc_id is None, r.doc_id) for r in docs.collect())
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(Counter(crc for crc, _ in {(r.text_crc32, r.shard) for r in rows}).values()) == 1
    assert {r.doc_id: r.size for r in rows if r.doc_id is not None} == {i: len((t or "").encode()) + 8 for i, t in DOCS.items()}
    assert shards.assign_shards(documents(spark, []), 5).count() == 0


def test_targets_are_shared_again_above_the_limit(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 0, "é": 30, None: 2000}
    targets = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, limit, want = dict(zip(sizes, [5, 2, 1, 5, 2, 1])), {s: 2 * n for s, n in sizes.items()}, {}
    while True:
        free = [s for s in sizes if s not in want]
        rest = 1.5 * sum(sizes.values()) - sum(want.values())
        shares = {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        if not (above := [s for s in free if shares[s] > limit[s]]):
            break
        want |= {s: limit[s] for s in above}
    assert targets == pytest.approx(want | shares)


def test_mix_comes_near_its_targets(spark):
    docs = with_odd_rows(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sum(r.size for r in rows) == sum(len(words(r.text)) for r in docs.collect())
    taken, target = Counter(), {}
    for row in rows:
        assert row.taken <= 2 * row.size and (row.first_slot is None) == (row.taken == 0)
        taken[row.target] += row.taken
    assert all(abs(taken[t] - t) < 25 for t in taken)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mix_sources(documents(spark, [(1, None)])).collect()] == [0]


def test_every_source_gives_its_target_however_long_a_slot_is(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SLOTS", 16)
    sources = ["big"] * 300 + [f"small {k}" for k in range(40)]
    docs = spark.createDataFrame([(k, "w " * (20 + k % 7), s) for k, s in enumerate(sources)], "doc_id long, text string, source string")
    taken, target, slots = Counter(), {}, defaultdict(list)
    for row in mixing.mix_sources(docs).collect():
        source = sources[row.doc_id]
        taken[source] += row.taken
        target[source] = row.target
        assert (row.first_slot is None) == (row.taken == 0)
        slots[source].append(row.first_slot)
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    small = {x[0] for s, x in slots.items() if s != "big"}
    assert len(small) > 8 and small <= set(range(16))  # mixed in everywhere


def _smallest_reachable(nodes, linked):
    group = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _smallest_reachable({x for link in links[:-1] for x in link}, links[:-1])
    assert found == want


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_near_fingerprints_are_linked_pair_by_pair_and_through_values(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    base, values = 0x0123456789ABCDEF, set()
    for k in range(0, 64, 7):  # neighbours of one value, chains of them, and others too far away
        values |= {base ^ 1 << k, base ^ 1 << k ^ 3 << (k + 20) % 60, base ^ 0xFF << k % 50}
    values |= {0, 1 << 63, 7}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_duplicates.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = [(r.a, r.b) for r in links.collect()]
    near = [(a, b) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert set(found) <= set(near)
    assert _smallest_reachable(signed, found) == _smallest_reachable(signed, near)


def test_fingerprints_and_groups(spark):
    def simhash(text):
        w = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: simhash(t) for i, t in DOCS.items()}
    group = _smallest_reachable(DOCS, [(a, b) for a in DOCS for b in DOCS if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    found = by_id(near_duplicates.near_duplicate_groups(documents(spark)), "fingerprint", "component_id")
    assert found == {i: (p - (1 << 64) if p >> 63 else p, group[i]) for i, p in prints.items()}
    odd = near_duplicates.near_duplicate_groups(with_odd_rows(spark)).where("doc_id IS NULL")
    assert sorted(r.component_id for r in odd.collect()) == [3, 7]
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_pages_come_back_from_their_packages(spark, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 5_000)
    monkeypatch.setattr(archives, "READ_BYTES", 2_000)
    same, small = "é\r\n\r\n" * 400, "s" * 999
    pages = {1: same, 2: small, 3: same, 4: None, 5: "", 6: small, 7: same, 8: "WARC/1.1\r\n" * 300, None: same}
    rows = [(i, None if i == 5 else f"http://x.test/{i}\r\nX: 1", html, "o") for i, html in pages.items()] + [(8, "u", pages[8], "o")]
    packages = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, owner string"))
    assert packages.count() > 1
    found = archives.read_archives(packages).collect()
    assert len(found) == len(rows)
    for row in found:
        payload = (pages[row.page_id] or "").encode()
        revisit = payload == same.encode() and row.page_id != 7
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_large_packages_have_a_64_bit_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # as if the package were over 4 GB
    path = str(tmp_path / "a.wacz")
    assert archives.write_package(path, iter([(k, "u", b"p" * k, None) for k in range(50)])) == 50
    assert b"PK\x06\x07" in open(path, "rb").read()
    assert [(r["page_id"], r["payload_bytes"]) for r in archives.read_package(path)] == [(k, k) for k in range(50)]


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rows = [(i, t) for i, t in DOCS.items()]
    item = " ".join(words(DOCS[9])[:40])
    documents(spark, rows).withColumn("lang", F.lit("en")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept_table(stage(spark, docs, str(tmp_path)), name)
        kept[name] = Counter(r.doc_id for r in docs.collect())
        assert docs.columns == documents(spark, []).columns
    no_letters = {i for i, t in DOCS.items() if not any(c.isalpha() for c in t or "")}
    assert not no_letters & set(kept["language"])
    assert set(range(60)) <= set(kept["near_duplicates"]) and not {60, 61} & set(kept["near_duplicates"])
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {9}
    assert max(kept["mixing"].values()) == 2
    root = f"{storage.shared_root(spark)}/{storage.OUTPUT_SUBDIR}"
    before = {job: set(os.listdir(f"{root}/{job}")) for job in os.listdir(root)}
    result = corpus_pipeline.run(spark, str(tmp_path))
    left = {job for job in os.listdir(root) if set(os.listdir(f"{root}/{job}")) - before.get(job, set())}
    assert left == {"corpus"}  # the tables of the stages are gone
    assert result.count() == sum(kept["mixing"].values())
    assert Counter(r.doc_id for r in result.collect()) == kept["mixing"]
    assert result.columns == [*docs.columns, "shard", "slot"] and all(r.text == DOCS[r.doc_id] for r in result.collect())


def test_pipeline_stages_decide_on_each_row(spark, tmp_path):
    clean, item = DOCS[1], " ".join(words(DOCS[9])[:40])
    rows = [(1, clean)] * 3 + [(None, DOCS[9]), (None, DOCS[2]), (None, DOCS[2]), (None, "1 2 3"), (4, DOCS[4])]
    docs = documents(spark, rows).withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def after(stage):
        return Counter((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect())

    everything = Counter(rows)
    assert after(corpus_pipeline.identify_language) == everything - Counter([(None, "1 2 3")])
    assert after(corpus_pipeline.drop_near_duplicates) == Counter(set(rows))
    assert after(corpus_pipeline.drop_benchmark_passages) == everything - Counter([(None, DOCS[9])])
    mixed = after(corpus_pipeline.mix_to_weights)
    assert all(n <= 2 * everything[row] for row, n in mixed.items())
    size = {row: len(words(row[1])) for row in everything}
    assert abs(sum(n * size[row] for row, n in mixed.items()) - 1.5 * sum(n * size[row] for row, n in everything.items())) <= max(size.values())
