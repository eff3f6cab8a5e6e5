"""Operators that decide on single texts, against plain-Python versions of their rules."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.llm import decontaminate, language, language_model, line_dedup, passages, repetition
from retailscope.llm.cuckoo import CuckooFilter
from tests.llm._rows import STRIPPED, by_id, documents, lower, texts, with_odd_rows, words

DOCS = dict(enumerate(texts()))


def test_passages_go_where_an_earlier_document_has_them(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART_BYTES", 20_000)  # several parts
    first = {}
    for i, text in DOCS.items():
        w = words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    want = {}
    for i, text in DOCS.items():
        w, gone = words(text), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert by_id(passages.remove_repeated_passages(documents(spark)), "n_words", "n_removed", "kept") == want
    odd = passages.remove_repeated_passages(with_odd_rows(spark)).where("doc_id IS NULL").collect()
    assert sorted(row.kept for row in odd) == ["", ""]  # both texts belong to documents with an id
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_parts_have_equal_bytes_where_long_documents_are_neighbours(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART_BYTES", 50_000)
    rows = [(k, f"{k} " + "short " * 80) for k in range(1000)] + [(1000 + k, f"{k} " + "long " * 4000) for k in range(40)]
    rows += [(5000, f"{k} " + "same " * 400) for k in range(100)] + [(None, f"{k} " + "none " * 400) for k in range(100)]
    docs = documents(spark, rows)
    part, places = passages._part_of(docs)
    sizes = docs.select(part.alias("part"), F.octet_length("text").alias("size")).groupBy("part").agg(F.sum("size")).collect()
    assert max(size for _, size in sizes) < 100_000 and max(k for k, _ in sizes) < len(places)


def test_rows_with_one_id_keep_their_passages_in_different_parts(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART_BYTES", 10_000)
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(i, f"{passage} {i}x{k} " + f"{i}y{k} " * 40) for i in (7, 8, None) for k in range(60)]
    found = passages.remove_repeated_passages(documents(spark, rows)).groupBy("doc_id").agg(F.expr("count_if(n_removed = 0)"), F.expr("count_if(n_removed = 60)"))
    assert {i: counts for i, *counts in found.collect()} == {7: [60, 0], 8: [0, 60], None: [0, 60]}


def _without_shared_lines(docs):
    def key(line):
        return lower(line.strip(STRIPPED))

    held = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_line_index_is_the_same_after_documents_joined_and_left(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 50)
    columns = ("n_lines", "n_dropped", "kept")
    early = documents(spark, [(i, t) for i, t in DOCS.items() if i % 3])
    late = documents(spark, [(i, t) for i, t in DOCS.items() if not i % 3])
    index = line_dedup.new_index(early)
    both = line_dedup.add_documents(index, late)
    want = _without_shared_lines(DOCS)
    assert sum(row[1] for row in want.values()) > 5
    assert by_id(line_dedup.drop_repeated_lines(early.union(late), both), *columns) == want
    back = line_dedup.remove_documents(both, late)
    want = _without_shared_lines({i: t for i, t in DOCS.items() if i % 3})
    assert by_id(line_dedup.drop_repeated_lines(early, back), *columns) == want
    odd, none = with_odd_rows(spark), documents(spark, [])
    assert line_dedup.drop_repeated_lines(odd, line_dedup.new_index(odd)).count() == len(DOCS) + 3
    assert line_dedup.drop_repeated_lines(none, line_dedup.new_index(none)).count() == 0


def test_line_that_only_documents_without_id_share_stays(spark):
    line = "a long line that six documents without an id have in common"
    docs = documents(spark, [(None, f"{line}\n{k}") for k in range(6)] + [(1, "other")])
    assert {row.n_dropped for row in line_dedup.drop_repeated_lines(docs, line_dedup.new_index(docs)).collect()} == {0}


def test_cuckoo_filter_forgets_only_what_was_removed():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2654435761))
    held = CuckooFilter.of(keys)
    assert held.may_have(keys).all()
    held.remove(keys[::2])
    assert held.may_have(keys[1::2]).all()
    assert held.may_have(keys[::2]).mean() < 0.01


def test_benchmark_passages_are_found_and_measured(spark):
    tokens = {i: [w for w in "".join(c if ord(c) > 127 or c.isalnum() else " " for c in lower(t)).split(" ") if w] for i, t in DOCS.items()}
    items = {"b1": " ".join(words(DOCS[2])[5:30]), "b2": "3, 1-2!", "b10": "Word", "b3": None, "b4": "...", "b5": " ".join(words(DOCS[2])[20:40]).upper().replace("É", "É"), "b6": "1 2 3"}
    windows = defaultdict(set)
    for item, text in items.items():
        w = [w for w in "".join(c if ord(c) > 127 or c.isalnum() else " " for c in lower(text)).split(" ") if w]
        for k in range(max(len(w) - 13, 0) + 1 if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    want = {}
    for i, w in tokens.items():
        hit, found = set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    assert sum(row[3] for row in want.values()) >= 3
    columns = ("n_words", "n_hit", "item_ids", "contaminated")
    assert by_id(decontaminate.benchmark_overlap(documents(spark), table), *columns) == want
    assert decontaminate.benchmark_overlap(with_odd_rows(spark), table).count() == len(DOCS) + 3
    assert not any(row[1] for row in by_id(decontaminate.benchmark_overlap(documents(spark), table.limit(0)), *columns).values())


def test_longest_repeats_against_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(100):
        docs = [rng.integers(0, rng.choice([1, 2, 3, 20]), rng.integers(0, 25)).tolist() for _ in range(3)]

        def shared(d, i, j):
            k = 0
            while max(i, j) + k < len(d) and d[i + k] == d[j + k]:
                k += 1
            return k

        want = [max([shared(d, i, j) for j in range(len(d)) if j != i], default=0) for d in docs for i in range(len(d))]
        hashes = np.array([x for d in docs for x in d], np.uint64)
        assert repetition.longest_repeats(hashes, np.repeat(np.arange(3), [len(d) for d in docs])).tolist() == want


def test_quality_counts(spark):
    long = " ".join(words(DOCS[1])[:60])
    docs = DOCS | {100: f"{long}\n{long}", 101: f"a# b$ c%\n\na# b$ c%\n{long}"}
    want = {}
    for i, text in docs.items():
        w, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        times, repeated = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if times[tuple(w[k : k + 3])] > 1:
                repeated |= {k, k + 1, k + 2}
        failed = len(w) < 50 or 2 * len(repeated) > len(w)
        want[i] = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>") if text else 0, len(lines) - len(set(lines)), len(repeated), failed)
    found = repetition.quality_counts(documents(spark, list(docs.items())))
    assert by_id(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    kept = by_id(found, "kept", "longest_repeat")
    assert kept[100] == (False, 60) and kept[101][0] and kept[1][0]
    assert repetition.quality_counts(documents(spark, [])).count() == 0


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(3)
    syllables = {"en": ["the", "ing", "and"], "de": ["sch", "ung", "über"], "fr": ["eau", "què", "oix"]}
    rows = [(k, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(40)), lang) for k in range(60) for lang in [("en", "de", "fr")[k % 3]]]
    odd = [(100, None, "en"), (101, "", None), (102, "12 + 3", "de"), (103, rows[0][1], None), (103, rows[0][1], None), (None, rows[1][1], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs, docs.doc_id < 30)
    found = by_id(language.identify_languages(docs, model), "lang_pred", "score", "ambiguous")
    assert all(found[i][0] == lang and 0.5 < found[i][1] <= 1 and not found[i][2] for i, _, lang in rows)
    assert found[100] == found[101] == found[102] == ("und", 0.0, False)
    assert (found[103][0], found[None][0]) == ("en", "de")
    none = language.train(docs, docs.doc_id < 0)
    assert none is None and {row[0] for row in by_id(language.identify_languages(docs, none), "lang_pred").values()} == {"und"}


def test_repeated_rows_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(language, "ROWS_PER_LANGUAGE", 8)
    monkeypatch.setattr(language.LanguageModel, "fit", lambda rows, labels: labels)
    rows = [(k % 5, f"text {k % 5}", "en") for k in range(100)] + [(None, "text", "de")] * 50 + [(k, f"text {k}", "fr") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert Counter(language.train(docs, F.lit(True))) == {"en": 5, "de": 1, "fr": 8}


@pytest.mark.parametrize("n", [2, 5, 9, 33])
def test_codewords_differ_in_half_of_their_bits(n):
    codes = language.codewords(n)
    assert min((codes[a] != codes[b]).sum() for a in range(n) for b in range(a)) >= codes.shape[1] / 2


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_against_plain_python(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 5_000)
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    tokens = {i: [*words(lower(t)), "</s>"] for i, t in DOCS.items()}

    def windows(t):
        padded = ["<s>"] * (order - 1) + t
        return [tuple(padded[k : k + order]) for k in range(len(t))]

    single = Counter(w for i, t in tokens.items() if i % 4 for w in t)
    seen = {order: Counter(x for i, t in tokens.items() if i % 4 for x in windows(t))}
    counts = {order: seen[order]}
    for n in range(order - 1, 0, -1):
        seen[n], kinds = Counter(), Counter(x[1:] for x in counts[n + 1])
        for x, c in seen[n + 1].items():
            seen[n][x[1:]] += c
        counts[n] = Counter({x: seen[n][x] if x[0] == "<s>" else c for x, c in kinds.items()})
    off = {n: language_model.discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)]) for n in counts}
    begun, ends = Counter(), defaultdict(lambda: [0, 0, 0, 0])
    for n in counts:
        for x, c in counts[n].items():
            begun[x[:-1]] += c
            ends[x[:-1]][min(c, 3)] += 1

    def chance(x):
        if not x:
            return 1 / (len(single) + 1)
        if not begun[x[:-1]]:
            return chance(x[1:])
        c, d = counts[len(x)][x], off[len(x)]
        return (c - d[min(c, 3)] + d @ ends[x[:-1]] * chance(x[1:])) / begun[x[:-1]]

    for before in [("x",) * (order - 1), ("<s>",) * (order - 1)]:
        assert math.isclose(sum(chance((*before, w)) for w in [*single, "never seen"]), 1)
    docs = documents(spark)
    model = language_model.train(docs.where("doc_id % 4 <> 0"), order)
    assert (model.n_tokens, model.n_words) == (sum(single.values()), len(single))
    found = by_id(language_model.score_texts(docs, model), "n_tokens", "n_known", "score")
    for i, t in tokens.items():
        assert found[i][:2] == (len(t), sum(single[w] > 0 for w in t))
        assert math.isclose(found[i][2], sum(math.log10(chance(x)) for x in windows(t)), rel_tol=1e-5)
    untrained = language_model.train(docs.limit(0), order)
    assert set(by_id(language_model.score_texts(docs, untrained), "n_known", "score").values()) == {(0, 0.0)}


def test_frequent_words_are_found_in_every_text(spark):
    docs = documents(spark, [(k, f"word{k} " * 50) for k in range(20)])
    numbers = language_model._word_numbers(docs, 7000)
    assert (len(numbers.words), numbers.n_frequent) == (21, 21)  # and the start of a text


def test_training_leaves_only_the_model(spark, monkeypatch):
    """The windows written on the way are gone afterwards, and so are the files of each shuffle."""
    monkeypatch.setattr(language_model, "RANGE_BYTES", 5_000)
    freed = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, written = spark.conf.get(freed), []
    write = language_model.write_table
    monkeypatch.setattr(language_model, "write_table", lambda df, path: (written.append((path, spark.conf.get(freed))), write(df, path)))
    model = language_model.train(documents(spark))
    assert len(written) == 7 and all(value == "true" and not os.path.exists(path) for path, value in written)
    assert all(map(os.path.exists, model.files.values())) and spark.conf.get(freed) == before
