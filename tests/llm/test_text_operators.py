"""Operators on document texts, against brute force over small built rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_passages, pack_sequences
from tarmac.llm import language_id, shingle_join, toxicity
from tarmac.llm.arrays import flat_bytes, unpacked
from tarmac.llm.line_dedup import without_repeated_chunks
from tarmac.llm.packing import fill_plan, packed_pieces, tokenizer_path
from tarmac.llm.piece_codec import decoded, encoded
from tarmac.llm.shingle_join import SLOTS, near_duplicate_sets, rare_first_keys
from tarmac.llm.suffix_array import suffix_array
from tarmac.llm.suffix_dedup import _sent, window_blocks, without_repeated_strings

# Extra columns with names that the operators use inside.
SHAPE = "doc_id long, text string, bucket int, _doc string"
NAMES = ["ant", "bee", "cat", "dog", "eel", "fox", "gnu", "hen", "Übung", "naïve"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], SHAPE)


def prose(random_, words):
    return " ".join(random_.choice(NAMES) + str(random_.randint(0, 40)) for _ in range(words))


def odd_texts(seed=3):
    r = random.Random(seed)
    base = [prose(r, 80) for _ in range(6)]
    near = [re.sub(r"\b\w+$", f"end{i}", base[0]) for i in range(5)]
    shared = base[1][:120]
    long = prose(r, 30_000)
    return [None, "", " ", "a", "a b", *base, *near, base[2], base[2], "x " + shared + " y", shared, "ab" * 400, "ab" * 300, long, long[5:]]


def test_suffix_array_equals_sorting():
    r = np.random.default_rng(0)
    for n in range(80):
        text = np.append(np.repeat(r.integers(1, 4, n), r.integers(1, 4, n)), 0)
        assert suffix_array(text, 4).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("alphabet", [0, 1024])
def test_some_suffixes_are_sorted_by_their_beginnings(monkeypatch, alphabet):
    monkeypatch.setattr("tarmac.llm.suffix_array.INDUCED_ALPHABET", alphabet)
    random = np.random.default_rng(5)
    for size in range(1, 150):
        text = np.append(random.integers(1, 4, size), 0)
        wanted, depth = random.random(len(text)) < 0.3, int(random.integers(1, 20))
        found = [i for i in suffix_array(text, 4, depth, wanted).tolist() if wanted[i]]
        begins = [text[i : i + depth].tolist() for i in found]
        assert sorted(found) == np.flatnonzero(wanted).tolist() and begins == sorted(begins)


@pytest.mark.parametrize("most", [8 << 20, 2000, 0])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr("tarmac.llm.suffix_dedup.CROWD_BYTES", most)
    monkeypatch.setattr("tarmac.llm.suffix_dedup.BUCKET_BYTES", (8 << 20) if most else 50_000)
    texts = odd_texts()
    got = {r.doc_id: r for r in without_repeated_strings(table(spark, texts).repartition(5), 50).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        assert got[i].kept == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[i].removed_bytes == gone.sum()
        assert got[i].removed_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
        assert (got[i].bucket, got[i]._doc) == (7, "x")


def test_a_passage_in_many_documents_is_spread_over_tasks(spark, monkeypatch):
    r = random.Random(4)
    passage = prose(r, 12)
    texts = [prose(r, 8) + passage + prose(r, 8) for _ in range(600)]
    monkeypatch.setattr("tarmac.llm.suffix_dedup.CROWD_BYTES", 10_000)
    assert without_repeated_strings(table(spark, texts), 50).where("removed_bytes >= 50").count() == 599
    data, offsets = flat_bytes(pa.array(texts))
    whole = [[{"at": 0, "size": len(t.encode())}] for t in texts]
    anchors = np.unique(window_blocks(data, offsets, 50)[0] | np.uint64(1)).astype(np.uint32)
    parts = _sent(np.arange(600), data, offsets, whole, 50, 16, anchors)
    sizes = [len(unpacked(pa.chunked_array([[x]]), np.uint64)) for x in parts["told"].to_pylist()]
    assert len(sizes) == 16 and max(sizes) < 0.1 * sum(sizes)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_shingle_groups_equal_brute_force(spark, words, percent):
    texts = odd_texts()[:-2]
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_sets(table(spark, texts), words, percent / 100).collect()}
    sets = []
    for text in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_lines_leave_the_first_copy(spark):
    r = random.Random(5)
    passage = "\n".join(prose(r, 6) for _ in range(12))
    own = ["\n".join(prose(r, 5) for _ in range(8)) for _ in range(4)]
    texts = [None, "", own[0] + "\n" + passage, own[1] + "\n" + passage + "\n" + own[2], own[3], own[3], "one line", "one line"]
    got = {x.doc_id: x for x in without_repeated_chunks(table(spark, texts)).collect()}
    assert [got[i].text for i in (0, 1, 2, 4, 6, 7)] == [texts[i] for i in (0, 1, 2, 4, 6, 7)]
    assert got[5].text == ""
    lines = got[3].text.split("\n")
    assert got[3].removed_lines >= 6 and got[3].removed_lines + len(lines) == 28
    assert not set(own[1].split("\n") + own[2].split("\n")) - set(lines)
    assert got[3].bucket == 7


def test_rows_without_a_doc_id_are_kept(spark):
    text = "\n".join(prose(random.Random(8), 9) for _ in range(12))
    rows = [(None, text), (1, text), (2, text), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)

    def nameless(found, *columns):
        return sorted((tuple(r[c] for c in columns) for r in found if r.doc_id is None), key=str)

    strings = without_repeated_strings(docs).collect()
    assert nameless(strings, "text", "kept", "removed_bytes") == sorted([(text, text.encode(), 0)] * 2 + [(None, b"", 0)], key=str)
    assert {r.doc_id: r.kept for r in strings if r.doc_id} == {1: text.encode(), 2: b""}
    lines = without_repeated_chunks(docs).collect()
    assert nameless(lines, "text", "removed_chunks") == sorted([(text, 0)] * 2 + [(None, 0)], key=str)
    assert {r.doc_id: r.text for r in lines if r.doc_id} == {1: text, 2: ""}
    sets = near_duplicate_sets(docs).collect()
    size = next(r.n_shingles for r in sets if r.doc_id == 1)
    assert nameless(sets, "n_shingles", "component_id") == sorted([(size, None)] * 2 + [(0, None)], key=str)
    assert {r.doc_id: r.component_id for r in sets if r.doc_id} == {1: 1, 2: 1}
    pieces = packed_pieces(docs, tokenizer_path("word_bpe_49k.json")).collect()
    ids = next(r.ids for r in pieces if r.doc_id == 1)
    assert nameless(pieces, "ids") == sorted([(ids,)] * 2 + [([0],)], key=str)


def test_cut_documents_keep_all_whole_characters(spark):
    """A passage repeats from within one character to within another; the
    replacement characters beside it belong to the texts."""
    passage = " ".join(f"w{i}" for i in range(90))
    docs = table(spark, [f"one \ufffd è{passage}é", f"two \ufffd 日è{passage}è \ufffd 😀", None, ""])
    got = [x.text for x in drop_repeated_passages(spark, docs, "").orderBy("doc_id").collect()]
    assert got == [f"one \ufffd è{passage}é", "two \ufffd 日 \ufffd 😀", None, ""]


def test_fill_plan_uses_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 9, 65)
    counts[0] = 0
    placed = np.zeros(65, int)
    for way, times in fill_plan(counts, steps=50):
        assert 0 < sum(way) <= 64
        np.add.at(placed, way, times)
    assert (placed == counts).all()


@pytest.mark.parametrize(
    ("capacity", "pieces", "fewest", "most"),
    [(2048, {1200: 1000, 409: 2000}, 1000, 1000), (100, {51: 600, 27: 600, 26: 600, 23: 1200}, 900, 909)],
)
def test_long_pieces_get_the_short_ones_they_need(capacity, pieces, fewest, most):
    counts = np.bincount(list(pieces), list(pieces.values()), capacity + 1).astype(int)
    plan = fill_plan(counts)
    placed = np.zeros(capacity + 1, int)
    for way, times in plan:
        assert sum(way) <= capacity
        np.add.at(placed, way, times)
    assert (placed == counts).all()
    # Best fit alone needs 1,100 in the second case.
    assert fewest <= sum(times for _, times in plan) <= most


def test_packed_pieces_restore_the_ids(spark):
    from tokenizers import Tokenizer

    texts = [*odd_texts(), "it's <|endoftext|> ΑΣ İx 12ab é q"]
    path = tokenizer_path("word_bpe_49k.json")
    rows = packed_pieces(table(spark, texts).repartition(3), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.start == 64 * r.piece and r.length == len(r.ids) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_the_pipeline_ends_with_token_ids(spark):
    rows = pack_sequences(spark, table(spark, ["ant bee", "cat"]), "").collect()
    assert all(len(r.ids) == r.length and r.ids[-1] == 0 for r in rows) and len(rows) == 2


def test_pieces_agree_with_the_original_library(spark):
    import sentencepiece

    texts = [*odd_texts()[:-2], "a  b", " a", "a ", "tab\tand\nbreak", "▁ mark", "日本 ß"]
    path = tokenizer_path("piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = decoded(encoded(table(spark, texts), path), path).collect()
    for r in rows:
        assert r.ids == original.encode(r.text or "")
        assert r.decoded == original.decode(r.ids) and r.parity
        if r.text and "▁" not in r.text:
            assert r.decoded == r.text


def test_remembered_words_keep_the_tokenizers_ids():
    """Words are made up, and enough of them that what is remembered has to grow."""
    from tarmac.llm.packing import WordTokens

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    r = random.Random(4)
    endings = ["", ".", ",", "é", "É,", "!?", "7"]
    for _ in range(3):
        texts = [" ".join("".join(r.choices("abcdEFG", k=7)) + r.choice(endings) for _ in range(4000)) for _ in range(5)]
        ids, sizes = tokens.encode(pa.array([*texts, None, ""]))
        own = [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, "", ""]]
        assert sizes.tolist() == [len(x) for x in own]
        assert ids.tolist() == [i for x in own for i in x]


def test_remembered_words_take_little_memory():
    """Words are made up; each is new, so that all of them are remembered."""
    import tracemalloc

    from tarmac.llm.packing import WordTokens

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    r, number = random.Random(5), 40_000
    text = pa.array([" ".join("".join(r.choices("abcdefgh", k=10)) for _ in range(number))])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        tokens.encode(text)
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 350 * number


def test_unigram_models_are_rebuilt():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    from tarmac.llm.piece_codec import PieceCodec

    # A tiny model written by hand.
    model = sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -4, 1), ("b", -4, 1), ("ab", -5, 1), ("▁ab", -6, 1), ("ba", -5.5, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    data = model.SerializeToString()
    texts = ["abba", "ab ab", "baab a", ""]
    ids, sizes, _ = PieceCodec(data).encode(pa.array(texts))
    assert np.split(ids, np.cumsum(sizes)[:-1])[1].tolist() == sentencepiece.SentencePieceProcessor(model_proto=data).encode(texts[1])


def test_toxic_words_are_learned(spark):
    r = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, prose(r, 30) + (f" {r.choice(['grobling', 'snarkwort'])}. " if toxic else " ") + prose(r, 5), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxicity int")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("toxicity").alias("toxic"))
    got = {x.doc_id: x.toxicity for x in toxicity.toxicity_scores(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert got[900] < 0.5 and got[901] < 0.5
    none = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.toxicity_scores(docs, none).select("toxicity").distinct().count() == 1


def test_network_gradients_equal_differences():
    w = {k: v.astype(np.float64) for k, v in language_id.new_weights(3, units=2).items()}
    r = np.random.default_rng(0)
    text, label = r.integers(97, 101, (5, 4)), np.array([0, 1, 2, 0])
    _, slopes = language_id.gradients(text, label, w)
    for name, at in (("on_gates", (1, 2)), ("back_new", (0, 1)), ("on_in", (98, 5)), ("out", (3, 1)), ("back_in", (99, 0))):
        losses = []
        for step in (1e-3, -1e-3):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += step
            losses.append(language_id.gradients(text, label, moved)[0])
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=2e-5)


def test_languages_are_told_apart(spark):
    r = random.Random(1)
    words = {"aa": ["thorn", "wisk", "brand"], "bb": ["éloa", "ouvi", "queau"]}
    rows = [(i, " ".join(r.choices(words[k], k=r.randint(4, 60))), k) for i in range(200) for k in [r.choice(["aa", "bb"])]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    languages, weights = language_id.fit(docs.where("doc_id < 100"))
    got = {x.doc_id: x for x in language_id.document_languages(docs, languages, weights).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in rows[100:]) >= 98
    assert (got[900].lang_pred, got[901].lang_pred, got[900].score) == ("und", "und", 0.0)


def test_empty_tables(spark):
    empty, path = table(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (without_repeated_strings(empty), near_duplicate_sets(empty), without_repeated_chunks(empty), packed_pieces(empty, path)):
        assert found.count() == 0
    languages, weights = language_id.fit(empty.withColumn("lang", F.lit("a")))
    assert language_id.document_languages(empty, languages, weights).count() == 0


def test_words_that_mirror_each_other_keep_their_own_hashes(spark):
    """Sums of powers can't tell such words apart; both are made up by doubling."""
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    docs = spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_sets(docs, words=3, threshold=0.9).collect()}
    assert groups == {1: 1, 2: 2, 3: 1}


def test_unlike_documents_with_one_rare_passage_are_not_compared(spark, monkeypatch):
    """Each text is made up of numbers of its own and three that the next one has too."""
    texts = [" ".join(f"{i}-{n}" for n in range(60)) + f" . {i}a {i}b {i}c . {i + 1}a {i + 1}b {i + 1}c" for i in range(40)]
    texts.append(texts[7] + " end")
    compared = []

    def seen(docs, groups, *rest):
        compared.extend(row.node for row in groups.collect())
        return verified(docs, groups, *rest)

    verified = shingle_join._verified
    monkeypatch.setattr(shingle_join, "_verified", seen)
    found = {r.doc_id: r.component_id for r in near_duplicate_sets(table(spark, texts), words=3, threshold=0.9).collect()}
    assert sorted(compared) == [7, 40]
    assert found == {i: i for i in range(40)} | {40: 7}


def test_near_copies_of_one_text_meet_in_crowds_and_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CROWD_ROWS", 5)
    r = random.Random(5)
    texts = [" ".join(base.split()[:-1] + [f"end{i}"]) for base, rows in ((prose(r, 70), 4), (prose(r, 70), 60)) for i in range(rows)]
    found = near_duplicate_sets(table(spark, texts).repartition(3), words=3, threshold=0.9).collect()
    assert {x.doc_id: x.component_id for x in found} == {i: 0 if i < 4 else 4 for i in range(64)}


def test_candidates_grow_with_the_documents_not_with_their_pairs(spark, monkeypatch):
    """Thirty texts are made up from one, each with an end of its own; all pairs of them would be 435."""
    links = []

    def seen(found, *names):
        links.append(found.count())
        return components(found, *names)

    components = shingle_join.component_ids
    monkeypatch.setattr(shingle_join, "component_ids", seen)
    base = prose(random.Random(5), 70).split()[:-1]
    texts = [" ".join([*base, f"end{i}"]) for i in range(30)]
    found = near_duplicate_sets(table(spark, texts), words=3, threshold=0.9).collect()
    assert {x.component_id for x in found} == {0}
    assert links[0] <= 5 * len(texts)


def test_similar_sets_are_the_same_as_by_comparing_all_pairs(spark):
    """Texts are made up: copies of a few in which some words are changed, long and very short ones."""
    r = random.Random(11)
    texts = []
    for size in (1, 2, 3, 4, 5, 6, 8, 12, 20, 60, 150):
        base = [f"w{r.randrange(400)}" for _ in range(size)]
        for _ in range(12):
            own = list(base)
            for _ in range(r.randrange(1 + size // 12 + 1)):
                own[r.randrange(len(own))] = f"w{r.randrange(400)}"
            texts.append(" ".join(own + base[: r.randrange(2)]))
    for words, percent in ((1, 50), (1, 80), (3, 90), (2, 60)):
        sets = []
        for text in texts:
            own = text.split()
            sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))})
        least = list(range(len(sets)))
        for i, one in enumerate(sets):
            for j in range(i):
                if 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and least[i] != least[j]:
                    low, high = sorted((least[i], least[j]))
                    least = [low if x == high else x for x in least]
        found = near_duplicate_sets(table(spark, texts), words=words, threshold=percent / 100).collect()
        assert {x.doc_id: x.component_id for x in found} == dict(enumerate(least))


def test_sets_right_at_the_threshold_share_a_key():
    r = np.random.default_rng(8)
    common = r.integers(0, 200, SLOTS).astype(np.uint8)
    for shared, threshold in ((9, 0.9), (90, 0.9), (4000, 0.8), (801, 0.9), (4, 0.8)):
        for left in range(0, 1 + round(shared / threshold) - shared):
            differ = int(shared / threshold + 1e-9) - shared
            left = min(left, differ)
            grams = r.integers(0, 1 << 63, shared + differ).astype(np.uint64) * np.uint64(2)
            sets = [np.sort(x) for x in (grams[: shared + left], np.concatenate([grams[:shared], grams[shared + left :]]))]
            keys, owner = rare_first_keys(np.concatenate(sets), np.array([len(x) for x in sets]), threshold, common)
            assert set(keys[owner == 0]) & set(keys[owner == 1])
            if left > 20:
                break
