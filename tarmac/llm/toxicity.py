"""Toxicity scores from weak supervision.

Words and word beginnings that are far more common in toxic than in clean
examples become voters. A generative model looks only at how they vote
together: it estimates how often each fires on toxic and on clean text, lowers
the weight of voters that repeat each other, and gives every example a
posterior, the label given being one vote more. A linear classifier over the same patterns learns these posteriors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import small_batches

#: Labelled documents that the model is fitted on, at most about.
FIT_ROWS = 12_000

#: Voters, at most, and toxic examples that each has at least.
VOTERS = 400
LEAST_EXAMPLES = 5

#: Lengths of word beginnings that can vote.
STEMS = range(4, 9)

#: Numbers of different words with one beginning that count as a pattern.
COUNTS = (1, 2, 3, 5)

_WORD = re.compile(r"[^\W\d_]+")
_LETTER = re.compile(r"[^\W\d_]")


class Model(NamedTuple):
    """A pattern is a text and a number: with 0 the text is a whole word, with
    n it begins n different words at least."""

    patterns: list[tuple[str, int]]
    weights: np.ndarray
    bias: float


def terms(text: str) -> set[str]:
    """All patterns of a text that can vote, each as its text, a blank and its number."""
    words = set(_WORD.findall(text.lower()))
    stems = Counter(w[:n] for w in words for n in STEMS if len(w) >= n)
    return {w + " 0" for w in words} | {f"{s} {n}" for s, count in stems.items() for n in COUNTS if count >= n}


def _leading(patterns: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Patterns, best first, without those that imply a better one."""
    kept: set[tuple[str, int]] = set()
    for text, count in patterns:
        wider = ((text[:n], k) for n in STEMS if n <= len(text) for k in COUNTS if k <= max(count, 1))
        if not any(x in kept for x in wider):
            kept.add((text, count))
    return [x for x in patterns if x in kept]


def label_model(votes: np.ndarray, given: np.ndarray, trust: float = 0.98, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each row being positive, and each voter's weight.

    ``votes`` are rows by voters, 0 or 1. ``given`` are the labels, which take
    part as one more voter that is right with probability ``trust``. Rates of
    firing in each class are estimated in turns with the posteriors. A voter's
    weight is one over the sum of its correlations with all voters on positive
    rows, so copies of one voter count as one.
    """
    fired = votes.astype(np.float64)
    rows, voters = fired.shape
    told = np.where(given > 0, 1.0, -1.0) * np.log(trust / (1 - trust))
    weight, posterior = np.ones(voters), np.where(given > 0, trust, 1 - trust)
    for _ in range(rounds):
        total = posterior.sum()
        high = (posterior @ fired + 0.5) / (total + 1)
        low = ((1 - posterior) @ fired + 0.5) / (rows - total + 1)
        rest = fired - high
        cov = (rest * posterior[:, None]).T @ rest
        scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
        alike = cov / scale / scale[:, None]
        weight = 1 / np.where(alike > 0.3, alike, 0).sum(axis=1).clip(1)
        share = (total + 0.5) / (rows + 1)
        odds = np.log(share / (1 - share)) + told + fired @ (weight * np.log(high / low))
        odds += (1 - fired) @ (weight * np.log((1 - high) / (1 - low)))
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(before - posterior).max(initial=0) < 1e-6:
            break
    return posterior, weight


def linear_model(features: np.ndarray, target: np.ndarray, penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets, by Newton's method."""
    x = np.hstack([features.astype(np.float64), np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


class Matcher:
    """Finds which patterns occur in a text, in one pass over it."""

    def __init__(self, patterns: list[tuple[str, int]]):
        self.automaton = ahocorasick.Automaton()
        told: dict[str, list[tuple[int, int]]] = {}
        for i, (text, count) in enumerate(patterns):
            told.setdefault(text, []).append((i, count))
        for text, own in told.items():
            self.automaton.add_word(text, (len(text), own))
        if told:
            self.automaton.make_automaton()
        self.empty = not told
        self.need = [max(count, 1) for _, count in patterns]

    def __call__(self, text: str) -> list[int]:
        text = text.lower()
        words: dict[int, set[str]] = {}
        for end, (length, own) in () if self.empty else self.automaton.iter(text):
            start = end - length + 1
            if start and _LETTER.match(text, start - 1):
                continue
            word = _WORD.match(text, start)[0]
            for i, count in own:
                if count or len(word) == length:
                    seen = words.setdefault(i, set())
                    if len(seen) < max(count, 1):
                        seen.add(word)
        return sorted(i for i, seen in words.items() if len(seen) >= self.need[i])


def fit(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from labelled documents.

    Reads doc_id and text of ``documents``, and doc_id and toxic of ``labels``;
    rows with a null in any of them are ignored. Beyond about ``fit_rows`` labels
    a sample is taken by a hash of doc_id. The driver gets the counts of the
    strongest patterns and the sample's votes. Without toxic or without clean
    examples no pattern votes, and all scores are equal.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("_doc"), (F.col("toxic") > 0).cast("int").alias("toxic")
    ).dropDuplicates(["_doc"])
    rows = max(1, known.count())
    share = F.pmod(F.xxhash64("_doc"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, fit_rows / rows))
    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    sample = texts.join(F.broadcast(known.where(share)), F.col("doc_id") == F.col("_doc"))
    sample = sample.select("text", "toxic").persist()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            count = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                count[toxic].update(terms(text))
            every = list(count[0].keys() | count[1].keys())
            arrays = [pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in count)]
            yield pa.RecordBatch.from_arrays(arrays, ["term", "clean", "toxic"])

    total = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = total.get(0, 0), total.get(1, 0)
    if not clean or not toxic:
        sample.unpersist()
        return Model([], np.zeros(0), float(np.log((toxic + 0.5) / (clean + 0.5))))
    sums = sample.mapInArrow(counted, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    odds = F.log((F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean))
    strong = sums.where((F.col("toxic") >= LEAST_EXAMPLES) & (odds >= 2.5)).withColumn("gain", F.col("toxic") * odds)
    best = [r["term"].split(" ") for r in strong.orderBy(F.desc("gain"), "term").limit(10 * VOTERS).collect()]
    patterns = _leading([(text, int(count)) for text, count in best])[:VOTERS]

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(patterns)
        for batch in batches:
            votes = [match(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32())), batch.column(1)], ["votes", "toxic"])

    found = sample.mapInArrow(voted, "votes array<int>, toxic int").collect()
    sample.unpersist()
    votes = np.zeros((len(found), len(patterns)), np.int8)
    for i, row in enumerate(found):
        votes[i, row["votes"]] = 1
    posterior, _ = label_model(votes, np.array([row["toxic"] for row in found]))
    return Model(patterns, *linear_model(votes, posterior))


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a column toxicity from 0 to 1, which replaces one of
    that name. Null and empty texts get the score of a text without patterns."""
    plain = documents.drop("toxicity")
    shape = plain.withColumn("toxicity", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(model.patterns)
        for batch in small_batches(batches, "text"):
            odds = [model.bias + model.weights[np.array(match(t or ""), np.int64)].sum() for t in batch.column("text").to_pylist()]
            score = 1 / (1 + np.exp(-np.clip(np.array(odds, np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], shape.names)

    return plain.mapInArrow(scored, shape)
