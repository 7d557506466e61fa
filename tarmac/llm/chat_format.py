"""Chat formatting with any template, and the exact place of every turn.

A template is a function from turns to one string; nothing is known about
its inside. A conversation is rendered turn by turn: the output for the first
k turns is compared with the output for k - 1, and what was added is the
k-th turn's span. A template that changes earlier output is reported with
the first character it rewrote. Rendering the last turn once more with a probe
in place of its text shows where the text itself lies in the span, which
gives the loss mask of the assistant's words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import takewhile
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: A character for private use that no template emits by itself.
PROBE = "\ue000"

_CONTROL = r"(/?INST\]|/?s>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|<s>(.*?)</s>", re.DOTALL)


@lru_cache(maxsize=4096)
def escape(text: str) -> str:
    """Break every control string in ``text`` with one more backslash."""
    return _ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def instruct_template(turns: Sequence[Turn]) -> str:
    """Assistant turns between ``<s>`` and ``</s>``, all others between
    ``[INST]`` and ``[/INST]`` after a line with their role."""
    return "".join(
        f"<s>{escape(text)}</s>" if role == "assistant" else f"[INST]{_role(role)}\n{escape(text)}[/INST]"
        for role, text in turns
    )


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruct_template`` wrote."""
    return [
        ("assistant", unescape(m[3])) if m[3] is not None else (_role_back(m[1]), unescape(m[2]))
        for m in _TURN.finditer(formatted)
    ]


class Rendered(NamedTuple):
    """``spans`` has a (start, end) for each turn and ``texts`` one for its
    text alone; ``rewritten_at`` is the first character of earlier output that
    a later turn changed, or None."""

    text: str
    spans: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewritten_at: int | None


def _shared(a: str, b: str) -> int:
    return len(a) if b.startswith(a) else sum(1 for _ in takewhile(bool, map(eq, a, b)))


def render(turns: Sequence[Turn], template: Template = instruct_template) -> Rendered:
    """Render successive prefixes of ``turns`` and locate each turn.

    Spans hold for the final output when ``rewritten_at`` is None. A turn
    whose text the template drops or alters has an empty text span at the end
    of its span. No turns: the template's output for none.
    """
    before, spans, texts, rewritten = template([]), [], [], None
    for k in range(1, len(turns) + 1):
        now = template(turns[:k])
        kept = _shared(before, now)
        if kept < len(before):
            rewritten = kept if rewritten is None else min(rewritten, kept)
        spans.append((kept, len(now)))
        probed = template([*turns[: k - 1], (turns[k - 1][0], PROBE)])
        at = probed.find(PROBE, min(kept, len(probed)))
        tail = len(probed) - at - len(PROBE)
        whole = at >= 0 and now[:at] == probed[:at] and now[len(now) - tail :] == probed[at + len(PROBE) :]
        texts.append((at, len(now) - tail) if whole and at <= len(now) - tail else (len(now), len(now)))
        before = now
    return Rendered(before, spans, texts, rewritten)


def format_conversations(conversations: DataFrame, template: Template = instruct_template) -> DataFrame:
    """One row per conversation with its formatted text and turn positions.

    Reads conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn (nulls last), role and text, so repeated rows all stay, in
    a fixed order. A null role or text is empty. Conversations with a null
    conv_id form one conversation. Columns: conv_id, formatted, spans,
    loss_spans (character positions of assistant texts), rewritten_at.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("late"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.list_(pa.int64()))
        for batch in batches:
            ids, rows = batch.column(0), []
            for turns in batch.column(1).to_pylist():
                said = [(t["role"], t["text"]) for t in turns]
                out = render(said, template)
                loss = [list(at) for (role, _), at in zip(said, out.texts, strict=True) if role == "assistant"]
                rows.append((out.text, [list(at) for at in out.spans], loss, out.rewritten_at))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = (pa.string(), pair, pair, pa.int64())
            arrays = [ids, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "formatted", "spans", "loss_spans", "rewritten_at"])

    kind = "conv_id long, formatted string, spans array<array<long>>, loss_spans array<array<long>>, rewritten_at long"
    return whole.mapInArrow(rendered, kind)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from formatted text.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the
    loss spans. Expects the output of ``format_conversations`` with its default
    template.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            arrays = [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
