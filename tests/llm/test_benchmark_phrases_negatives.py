"""Benchmark passages, collocations and hard negatives against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import phrases
from tarmac.llm.decontaminate import contamination, without_benchmark
from tarmac.llm.hard_negatives import exact_products, hard_negatives, labelled_vectors
from tarmac.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def random_text(r, vocabulary, count):
    gaps = [" ", ", ", ".\n", "  ", "!? "]
    return "".join(str(r.choice(vocabulary)) + gaps[r.integers(len(gaps))] for _ in range(count))


def benchmark_rows(r):
    vocabulary = ["Über", "été", "a", "B2", "cat", "Dog", "Éa", "x"]
    items = [(i, random_text(r, vocabulary, int(n))) for i, n in enumerate([12, 30, 10, 9, 5, 3, 1, 1, 0, 14])]
    items += [(0, items[1][1]), (None, "only here are these ten words in a single row x"), (20, None), (21, "..!"), (22, items[2][1])]
    docs = []
    for i in range(120):
        text = random_text(r, vocabulary + ["other", "words", "too"], int(r.integers(0, 40)))
        if i % 3 == 0:
            text = text + items[i % 10][1].upper() + random_text(r, ["end"], i % 7)
        docs.append((i, text))
    docs += [(3, docs[3][1]), (3, "another text"), (None, items[0][1]), (None, None), (500, None), (501, ""), (502, ";;"), (503, items[1][1] * 400), (504, items[-4][1])]
    return docs, items


@pytest.mark.parametrize("size", [10, 3])
def test_contamination_equals_brute_force(spark, size):
    docs, items = benchmark_rows(np.random.default_rng(1))
    windows = {}
    for item, text in items:
        own = words_of(text)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(item)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, doc_id int")
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in contamination(table, tests, size).collect())
    expected = Counter()
    for doc, text in set(docs):
        own, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        expected[doc, len(own), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    assert got == expected
    assert any(r[2] for r in expected)


def test_benchmark_text_goes_and_the_rest_stays(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"Keep, this -- {item.upper()}! and (this).", "a"),
        (2, item, "b"),
        (3, "Clean text;\n one two three.", "c"),
        (3, "Clean text;\n one two three.", "c"),
        (None, None, None),
        (4, f"{item} eleven, {item}", "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = without_benchmark(docs, tests)
    assert left.columns == docs.columns
    assert Counter(tuple(r) for r in left.collect()) == Counter(
        [(1, "Keep, this -- and (this).", "a"), (2, "", "b"), rows[2], rows[3], rows[4], (4, "eleven, ", "d")]
    )
    left = without_benchmark(docs, tests, whole_documents=True)
    assert Counter(tuple(r) for r in left.collect()) == Counter([rows[2], rows[3], rows[4]])
    assert without_benchmark(docs, tests.limit(0)).count() == len(rows)
    assert without_benchmark(docs.limit(0), tests).count() == 0


def brute_collocations(rows, least, covered, best):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(own)
            for k in range(1, 5):
                counts.update((lang, tuple(own[i : i + k])) for i in range(len(own) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, phrase), a in frequent.items():
        for k in range(2, len(phrase)):
            for i in range(len(phrase) - k + 1):
                longer[lang, phrase[i : i + k]] = max(a, longer[lang, phrase[i : i + k]])
    out = []
    for (lang, phrase), a in frequent.items():
        if longer[lang, phrase] and 100 * longer[lang, phrase] >= covered * a:
            continue
        parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        out.append((lang, " ".join(phrase), a, l, r, sizes[lang], score))
    ranked = []
    for lang in sizes:
        own = sorted((x for x in out if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))
        ranked += [(lang, i + 1, *x[1:]) for i, x in enumerate(own[:best])]
    return sorted(ranked)


@pytest.mark.parametrize("slice_bytes,slots", [(300, 23), (8 << 20, 23), (300, 3)])
def test_collocations_equal_brute_force(spark, monkeypatch, slice_bytes, slots):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(phrases, "SLOT_BITS", slots)
    r = np.random.default_rng(2)
    vocabulary = ["New", "york", "city", "ÉTÉ", "Été", "a", "b", "c", "d", "e"]
    rows = []
    for i in range(300):
        text = random_text(r, vocabulary, int(r.integers(0, 30)))
        if i % 4 == 0:
            text += "in the New York City hall\tof fame, now"
        rows.append(([None, "en", "und", "xx"][i % 4], text))
    rows += [("en", None), ("fr", ""), ("fr", "..."), ("en", "w" * 5000 + " in the new"), *[("ff", "same line again and again")] * 40]
    docs = spark.createDataFrame([(*x, "y") for x in rows], "lang string, text string, phrase string")
    got = sorted(tuple(x) for x in collocations(docs, least=5, covered=80, best=25).collect())
    assert got == brute_collocations(rows, 5, 80, 25)
    assert len(got) > 50


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_products_by_residues_are_exact():
    r = np.random.default_rng(3)
    for width, size in ((1, 2**30), (7, 300), (64, 2**26), (700, 1000), (3, 1)):
        a, b = r.integers(-size, size + 1, (5, width)), r.integers(-size, size + 1, (9, width))
        expected = [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a]
        assert exact_products(a, b).tolist() == expected
    with pytest.raises(ValueError, match="64 bits"):
        exact_products(np.full((1, 2), 2**40), np.full((1, 2), 2**40))


def test_hard_negatives_equal_brute_force(spark):
    r = np.random.default_rng(5)
    rows = [(i, r.normal(size=8).round(1).tolist(), int(r.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, rows[100][1], i % 3) for i in range(12)]
    rows += [(2000, None, 1), (2001, [float("nan")] * 8, 1), (2002, [None] * 8, 1), (2003, [], 1), (2004, rows[0][1], None), (None, rows[0][1], 1), (2100, [1.0, 2.0], 1), (2101, [1.0, 2.0], 1), (2102, [1.0, 1.9], 2), (3000, [0.0] * 8, 1)]
    table = spark.createDataFrame([(*x, 0) for x in rows], "vec_id long, embedding array<float>, label int, low int")
    known = labelled_vectors(table)
    got = hard_negatives(known, known.where(F.col("vec_id") % 100 == 0), positives=4, negatives=3, percent=80)
    sound = {}
    for i, v, k in rows:
        if i is not None and k is not None and v and all(x is not None and np.isfinite(x) for x in v):
            sound[i] = (k, np.floor(np.float32(v).astype(float) * 256).astype(int))
    expected = []
    for i, (k, v) in sound.items():
        if i % 100:
            continue
        scores = sorted((-int(v @ w), j, m) for j, (m, w) in sound.items() if j != i and len(v) == len(w))
        for p, positive, _ in [x for x in scores if x[2] == k][:4]:
            near = [x for x in scores if x[2] != k and 80 * -p <= 100 * -x[0] <= 100 * -p][:3]
            expected += [(i, positive, rank + 1, j, -p, -s) for rank, (s, j, _) in enumerate(near)]
    assert sorted(tuple(x) for x in got.collect()) == sorted(expected)
    assert len(expected) > 20
    assert hard_negatives(known.limit(0), known.limit(0)).count() == 0
