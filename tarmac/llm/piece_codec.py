"""Encoding and decoding with SentencePiece models through ``tokenizers``.

The model file is read as the protocol buffer that it is, and its normaliser,
white-space marker, pieces with their scores and byte fallback are rebuilt
for the other library. Both byte-pair and unigram models are known.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, ranges, row_slices
from tarmac.llm.packing import SLICE_BYTES

MARK = "▁"

#: Distinct words whose tokens a worker remembers, at most.
KNOWN_WORDS = 700_000


def model_parts(definition: bytes):
    """The fields of a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(definition)
    return model


def merges(pieces: Sequence[str], scores: Sequence[float]) -> list[tuple[str, str]]:
    """All ways to join two pieces to a third, the highest score first."""
    place = {piece: i for i, piece in enumerate(pieces)}
    found = []
    for piece, score in zip(pieces, scores, strict=True):
        for at in range(1, len(piece)):
            left, right = piece[:at], piece[at:]
            if left in place and right in place:
                found.append((-score, place[piece], place[left], place[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def rebuilt(definition: bytes):
    """A ``tokenizers`` tokenizer with the ids of a SentencePiece model.

    Raises ValueError for word and character models.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = model_parts(definition)
    rules, kind = model.normalizer_spec, model.trainer_spec.model_type
    pieces, scores = [p.piece for p in model.pieces], [p.score for p in model.pieces]
    fallback = bool(model.trainer_spec.byte_fallback)
    unknown = next((i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN), 0)
    if kind == model.trainer_spec.UNIGRAM:
        core = models.Unigram(list(zip(pieces, scores, strict=True)), unknown, fallback)
    elif kind == model.trainer_spec.BPE:
        plain = [i for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
        joined = merges([pieces[i] for i in plain], [scores[i] for i in plain])
        vocabulary = {piece: i for i, piece in enumerate(pieces)}
        core = models.BPE(vocabulary, joined, unk_token=pieces[unknown], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and byte-pair models can be rebuilt")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if rules.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    back = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    if rules.add_dummy_prefix:
        back.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(back)
    return tokenizer


class PieceCodec:
    """Ids of texts, and for each text whether both libraries agree on it.

    If the model changes no characters and no piece goes on after a space, a
    text's words are independent, and each distinct one is encoded once.
    """

    def __init__(self, definition: bytes):
        import sentencepiece

        self.tokenizer = rebuilt(definition)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=definition)
        model = model_parts(definition)
        rules = model.normalizer_spec
        inner = any(MARK in p.piece.lstrip(MARK) for p in model.pieces)
        self.by_word = (
            rules.add_dummy_prefix and rules.escape_whitespaces and not inner
            and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        )
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sound = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def checked(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids of a batch, encoded by several threads where the session allows
        it, and whether the original library gives the same ids and restores the
        same text from them."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        same = [a == b for a, b in zip(ids, self.original.encode(texts, num_threads=1), strict=True)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        old = self.original.decode(ids, num_threads=1) if ids else []
        return ids, [a and b == c for a, b, c in zip(same, back, old, strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, their number per text, and agreement per text."""
        texts = pc.fill_null(texts, "")
        # Runs of spaces belong together, so texts with them are encoded whole.
        whole = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " ")).to_numpy(zero_copy_only=False)
        for found in (pc.ends_with(texts, " "), pc.match_substring(texts, MARK)):
            whole = whole | found.to_numpy(zero_copy_only=False)
        if not self.by_word:
            whole[:] = True
        words = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        # An empty text has no ids, not even that of a space.
        split = pc.if_else(pc.equal(pc.binary_length(texts.filter(pa.array(~whole))), 0), pa.scalar([], words.type), words)
        every = pa.concat_arrays([split.flatten(), texts.filter(pa.array(whole))]).dictionary_encode()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        told = every.dictionary.to_pylist()
        new = [w for w in told if w not in self.known]
        for i in range(0, len(new), 1 << 16):
            part = new[i : i + (1 << 16)]
            ids, sound = self.checked(part)
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
            self.ids = np.append(self.ids, np.array([t for own in ids for t in own], np.int32))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(own) for own in ids]))
            self.sound = np.append(self.sound, sound)
        at = np.array([self.known[w] for w in told], np.int64)[every.indices.to_numpy()]
        # Units in the order of the texts: many words of one, or one whole text.
        count = np.ones(len(texts), np.int64)
        count[~whole] = split.value_lengths().to_numpy()
        place = np.empty(len(texts), np.int64)
        place[~whole] = np.cumsum(count[~whole]) - count[~whole]
        place[whole] = count[~whole].sum() + np.arange(int(whole.sum()))
        at = at[ranges(place, count)]
        length = self.starts[at + 1] - self.starts[at]
        ends, bounds = np.append(0, np.cumsum(length)), np.append(0, np.cumsum(count))
        wrong = np.append(0, np.cumsum(~self.sound[at]))
        return self.ids[ranges(self.starts[at], length)], np.diff(ends[bounds]), np.diff(wrong[bounds]) == 0


_CODECS: dict[bytes, PieceCodec] = {}


def _codec(definition: bytes) -> PieceCodec:
    """The worker's codec for a model, which keeps its words between tasks."""
    if definition not in _CODECS:
        _CODECS.clear()
        _CODECS[definition] = PieceCodec(definition)
    return _CODECS[definition]


def encoded(documents: DataFrame, model_file: str, threads: int = 1) -> DataFrame:
    """``documents`` with ids (array<int>) and parity, which replace columns of
    these names.

    ``parity`` tells whether the original library gives the same ids for the
    text and the same text for the ids. Null and empty texts have no ids. The
    model's file is read once, by the driver. ``threads`` is the number that
    encodes the texts of one task; give tasks as many cores.
    """
    plain = documents.drop("ids", "parity")
    shape = plain.withColumns({"ids": F.array().cast("array<int>"), "parity": F.lit(True)}).schema
    with open(model_file, "rb") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        codec = _codec(definition.value)
        for batch in batches:
            texts = batch.column("text")
            for a, b in row_slices(flat_bytes(texts)[1], SLICE_BYTES):
                ids, sizes, sound = codec.encode(texts.slice(a, b - a))
                rows = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, rows, pa.array(sound)], shape.names)

    return plain.mapInArrow(encode, shape)


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with the text of their ids in a column decoded. Null ids give null."""
    plain = rows.drop("decoded")
    shape = plain.withColumn("decoded", F.lit("").cast("string")).schema
    with open(model_file, "rb") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            texts = codec.tokenizer.decode_batch([x or [] for x in ids], skip_special_tokens=False)
            texts = [None if own is None else text for own, text in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], batch.schema.names + ["decoded"])

    return plain.mapInArrow(decode, shape)
