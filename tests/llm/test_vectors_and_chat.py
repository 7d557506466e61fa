"""Operators on vectors, links and conversations, against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.chat_format import (
    conversation_digests, escape, format_conversations, instruct_template, read_turns, render, unescape,
)
from tarmac.llm.components import component_ids
from tarmac.llm.embedding_dedup import learned_codes, near_duplicates, table_keys
from tarmac.llm.exact_search import integer_vectors, segment_summaries, top_k_products

SHAPE = "vec_id long, embedding array<float>, label int, first string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], k, "x") for i, v, k in rows], SHAPE)


def odd_rows(count=300, width=16):
    r = np.random.default_rng(4)
    base = r.normal(size=(20, width))
    rows = [(i, (base[i % 20] + r.normal(size=width) * 0.08).tolist(), i % 3) for i in range(count)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(4)]
    rows += [(2000, None, 1), (2001, [0.0] * width, 1), (2002, [float("nan")] * width, 1), (2003, [None] * width, 1), (2050, [], 1), (2005, rows[0][1], None)]
    return rows


def sound(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def test_vector_links_equal_brute_force(spark):
    rows = odd_rows()
    got = {r.vec_id: r for r in near_duplicates(vectors(spark, rows)).collect()}
    assert len(got) == len(rows)
    group = {i: i for i, _, _ in rows}
    links = []
    for i, v, k in rows:
        count = 0
        for j, w, m in rows:
            if i != j and k is not None and k == m and sound(v) and sound(w) and any(v) and any(w):
                a, b = np.float32(v).astype(float), np.float32(w).astype(float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    count += 1
                    links.append((i, j))
        assert got[i].n_links == count
    for _ in rows:
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("common", [0, 1])
@pytest.mark.parametrize("width", [3, 8, 16, 64])
def test_pairs_just_above_the_threshold_meet(spark, width, common):
    """More vectors than one block holds, each with a partner at a cosine of 0.935."""
    r = np.random.default_rng(width)
    one = r.normal(size=(1500, width)) + common
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    way = r.normal(size=one.shape)
    way -= (way * one).sum(axis=1, keepdims=True) * one
    way /= np.linalg.norm(way, axis=1, keepdims=True)
    rows = np.vstack([one, 0.935 * one + np.sqrt(1 - 0.935**2) * way]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(rows)] + [(None, rows[0].tolist(), 0, "x")], SHAPE)
    got = {x.vec_id: x for x in near_duplicates(table).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= wanted).all()
    assert found.sum() >= 0.99 * wanted.sum()
    assert (got[None].n_links, got[None].component_id, got[None].kept) == (0, None, True)


def test_codes_are_balanced_around_a_common_direction():
    r = np.random.default_rng(0)
    rows = r.normal(size=(3000, 24)) + 2
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    codes, key_bits = learned_codes(unit, 0.93, 8, 0.998)
    keys = table_keys(unit, codes, key_bits)
    assert max(np.bincount(k).max() for k in keys.T) < 0.1 * len(unit)


def test_top_products_equal_brute_force(spark):
    rows = odd_rows()
    whole = integer_vectors(vectors(spark, rows))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k_products(whole, whole.where("vec_id % 50 = 0"), 5).collect()}
    table = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v, _ in rows if sound(v)}
    want = {}
    for q in (i for i in table if i % 50 == 0):
        best = sorted((-int(table[i] @ table[q]), i) for i in table if i != q)[:5]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want


def test_summaries_bound_the_product():
    r = np.random.default_rng(0)
    a, b = r.normal(size=(40, 10)), r.normal(size=(50, 10))
    for segments in (1, 3, 10, 20):
        assert (segment_summaries(a, segments) @ segment_summaries(b, segments).T >= a @ b.T - 1e-9).all()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (300, 299)]
    got = {r.node: r.component_id for r in component_ids(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}
    assert got == want
    assert component_ids(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\s>", "[[INST]", "", "a\nb", "\\", "<<s>"])
def test_turns_are_read_back(text):
    turns = [("user", text), ("assistant", text), ("to\\ol\nx", text), ("assistant", "")]
    assert unescape(escape(text)) == text
    out = render(turns)
    assert read_turns(out.text) == turns and out.rewritten_at is None
    assert [unescape(out.text[a:b]) for a, b in out.texts] == [text, text, text, ""]
    assert "".join(out.text[a:b] for a, b in out.spans) == out.text


def test_templates_that_rewrite_history_are_found():
    def shortened(turns):
        """Keeps only the last user turn whole, as some templates do."""
        return "".join(f"<{role}>{text if i == len(turns) - 1 else text[:2]}" for i, (role, text) in enumerate(turns))

    out = render([("user", "hello"), ("assistant", "hi there")], shortened)
    assert out.rewritten_at == len("<user>he")


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, None, None, "x"), (2, 0, "system", "s")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(1))
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(format_conversations(table, instruct_template)).collect()}
    assert got == {1: (3, 2), None: (1, 0), 2: (1, 0)}
