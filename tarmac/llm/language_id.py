"""Language identification by a recurrent network over bytes.

Gated recurrent units read each stretch of text in both directions and give
every byte position a probability for each language. A document's
probabilities are their mean. The network is trained here, by backpropagation
through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, ranges, row_slices, small_batches, spare_name

#: Labelled documents per language that the network learns from, at most.
FIT_ROWS = 400

#: Stretches that are drawn from each of these.
FIT_STRETCHES = 32

#: Bytes that are read as one stretch, and states per direction.
STRETCH = 64
UNITS = 8

#: Bytes of text that are labelled at once.
SLICE_BYTES = 1 << 19

Weights = dict[str, np.ndarray]


def new_weights(languages: int, units: int = UNITS, seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    out = {"out": random.normal(0, 0.1, (2 * units, languages)), "bias": np.zeros(languages)}
    for way in ("on", "back"):
        out[f"{way}_in"] = random.normal(0, 0.3, (256, 3 * units))
        out[f"{way}_gates"] = random.normal(0, units**-0.5, (units, 2 * units))
        out[f"{way}_new"] = random.normal(0, units**-0.5, (units, units))
    return {k: v.astype(np.float32) for k, v in out.items()}


def _read(text: np.ndarray, w: Weights, way: str, keep: list | None = None) -> np.ndarray:
    """States after each byte of ``text`` (positions by stretches)."""
    inputs, gates, new = w[f"{way}_in"], w[f"{way}_gates"], w[f"{way}_new"]
    units = len(new)
    # A logistic gate is half a hyperbolic tangent of half its input, plus a half.
    inputs = np.hstack([inputs[:, : 2 * units] / 2, inputs[:, 2 * units :]])
    gates = gates / 2
    state = np.zeros((text.shape[1], units), np.float32)
    states = np.empty((*text.shape, units), np.float32)
    for t in range(len(text)) if way == "on" else range(len(text) - 1, -1, -1):
        given = inputs[text[t]]
        gate = state @ gates
        gate += given[:, : 2 * units]
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        stay, use = gate[:, :units], gate[:, units:]
        inner = state @ new
        fresh = use * inner
        fresh += given[:, 2 * units :]
        np.tanh(fresh, out=fresh)
        if keep is not None:
            keep.append((t, state, stay, use, inner, fresh))
        state = fresh + stay * (state - fresh)
        states[t] = state
    return states


def position_probabilities(text: np.ndarray, w: Weights) -> np.ndarray:
    """Probability of each language at each position of each stretch."""
    units = len(w["on_new"])
    logits = _read(text, w, "on") @ w["out"][:units]
    logits += _read(text, w, "back") @ w["out"][units:]
    logits += w["bias"]
    logits -= logits.max(axis=2, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=2, keepdims=True)
    return logits


def gradients(text: np.ndarray, label: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean loss over all positions and its gradients, through time."""
    units = len(w["on_new"])
    kept: dict[str, list] = {"on": [], "back": []}
    states = np.concatenate([_read(text, w, way, kept[way]) for way in ("on", "back")], axis=2)
    logits = states @ w["out"] + w["bias"]
    logits -= logits.max(axis=2, keepdims=True)
    error = np.exp(logits)
    error /= error.sum(axis=2, keepdims=True)
    columns = np.arange(text.shape[1])
    loss = -np.log(error[:, columns, label] + 1e-9).mean()
    error[:, columns, label] -= 1
    error /= text.size
    out = {"out": np.tensordot(states, error, ([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))}
    back = error @ w["out"].T
    for way, part in (("on", back[:, :, :units]), ("back", back[:, :, units:])):
        gates, new = w[f"{way}_gates"], w[f"{way}_new"]
        d_in, d_gates, d_new = (np.zeros_like(w[f"{way}_{k}"]) for k in ("in", "gates", "new"))
        carry = np.zeros((text.shape[1], units), np.float32)
        for t, state, stay, use, inner, fresh in reversed(kept[way]):
            carry = carry + part[t]
            d_fresh = carry * (1 - stay) * (1 - fresh * fresh)
            d_inner = d_fresh * use
            d_gate = np.hstack([carry * (state - fresh) * stay * (1 - stay), d_fresh * inner * use * (1 - use)])
            np.add.at(d_in, text[t], np.hstack([d_gate, d_fresh]))
            d_gates += state.T @ d_gate
            d_new += state.T @ d_inner
            carry = carry * stay + d_gate @ gates.T + d_inner @ new.T
        out |= {f"{way}_in": d_in, f"{way}_gates": d_gates, f"{way}_new": d_new}
    return float(loss), out


def train(texts: list[bytes], labels: np.ndarray, languages: int, steps: int = 400, size: int = 128, seed: int = 0) -> Weights:
    """Weights learned from random stretches of ``texts``, with Adam's steps.
    Every language has the same share of the stretches."""
    w = new_weights(languages, seed=seed)
    random = np.random.default_rng(seed)
    by_label = [np.flatnonzero(labels == k) for k in range(languages)]
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        label = random.integers(0, languages, size)
        text = np.full((size, STRETCH), 32, np.uint8)
        for i, k in enumerate(label):
            own = texts[random.choice(by_label[k])]
            at = random.integers(0, max(1, len(own) - STRETCH + 1))
            part = np.frombuffer(own[at : at + STRETCH], np.uint8)
            text[i, : len(part)] = part
        _, slope = gradients(text.T, label, w)
        rate = 0.02 * min(1, step / 20) * (1 - step / (steps + 1)) ** 0.5
        for k, g in slope.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return w


def fit(documents: DataFrame, fit_rows: int = FIT_ROWS, stretches: int = FIT_STRETCHES) -> tuple[list[str], Weights]:
    """Languages in order, and weights learned from ``fit_rows`` documents of
    each at most, chosen by a hash of doc_id.

    Reads doc_id, text and lang; rows with a null in any of them, or an empty
    text, are ignored, and repeated rows count each. The driver gets
    ``stretches`` short stretches of each chosen text, from anywhere in it. With
    no row left there are no languages.
    """
    known = documents.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND lang IS NOT NULL AND text <> ''")
    rows = known.groupBy("lang").agg(F.count("*").alias("_rows")).withColumnRenamed("lang", "_lang")
    # About twice the documents needed are left before those of a language meet in one task.
    likely = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("_rows") < F.lit((2 * fit_rows + 50) << 30)
    data = F.encode("text", "UTF-8")
    starts = F.greatest(F.octet_length("text") - STRETCH + 1, F.lit(1))
    drawn = F.transform(
        F.sequence(F.lit(1), F.lit(stretches)),
        lambda i: F.substring(data, (F.pmod(F.xxhash64(F.col("doc_id"), i), starts) + 1).cast("int"), F.lit(STRETCH)),
    )
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.join(F.broadcast(rows), F.col("lang") == F.col("_lang"))
        .where(likely)
        .select("doc_id", "lang", drawn.alias("drawn"))
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= fit_rows)
    )
    found = sorted((r["lang"], r["doc_id"], [bytes(x) for x in r["drawn"]]) for r in chosen.collect())
    languages = sorted({lang for lang, _, _ in found})
    labels = np.array([languages.index(lang) for lang, _, own in found for _ in own], np.int64)
    return languages, train([x for _, _, own in found for x in own], labels, len(languages)) if languages else {}


def document_languages(documents: DataFrame, languages: list[str], w: Weights) -> DataFrame:
    """``documents`` with lang_pred and score (its mean probability), which
    replace columns of these names.

    Whole texts are read. Texts that are null or have no letters get ``und`` and
    a score of 0, as do all texts when there are no languages.
    """
    plain = documents.drop("lang_pred", "score")
    letters = spare_name(plain, "_letters")
    plain = plain.withColumn(letters, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shape = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            total = np.zeros((batch.num_rows, max(1, len(languages))))
            data, offsets = flat_bytes(batch.column("text"))
            sizes = np.diff(offsets)
            for a, b in row_slices(offsets, SLICE_BYTES) if languages else ():
                count = -(-sizes[a:b] // STRETCH)
                row = np.repeat(np.arange(a, b), count)
                start = ranges(np.zeros(b - a, np.int64), count) * STRETCH
                length = np.minimum(sizes[row] - start, STRETCH)
                # A very long text is more than one portion.
                for i in range(0, len(row), 2 * SLICE_BYTES // STRETCH):
                    part = slice(i, i + 2 * SLICE_BYTES // STRETCH)
                    at = offsets[row[part]] + start[part] + np.arange(STRETCH)[:, None]
                    inside = np.arange(STRETCH)[:, None] < length[part]
                    text = np.where(inside, data[np.minimum(at, len(data) - 1)], 32)
                    found = (position_probabilities(text, w) * inside[:, :, None]).sum(axis=0)
                    np.add.at(total, row[part], found)
            mean = total / np.maximum(sizes, 1)[:, None]
            best, lettered = mean.argmax(axis=1), batch.column(letters).to_pylist()
            sure = [bool(languages) and x for x in lettered]
            names = [languages[k] if x else "und" for k, x in zip(best, sure, strict=True)]
            score = np.where(sure, np.clip(mean.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score)], shape.names)

    return plain.mapInArrow(read, shape).drop(letters)
