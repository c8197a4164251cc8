"""Formatting conversations as training text, with the part of each turn that a model learns from.

A template is a black box: a function from a list of turns to a text. It is called with one more turn each time, and
what the new text has beyond the last one is that turn's span. A text that does not begin with the last one means that
the template rewrites history, and formatting stops with an error, since spans would then be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, tee
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that mark turns; texts never contain them unescaped.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"]
ESCAPED = re.compile("|".join(map(re.escape, ["\\", *CONTROLS])))
def escape(text: str) -> str:
    """Doubles backslashes and breaks up control strings with one."""
    return ESCAPED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruct(turns: list[Turn]) -> str:
    """Instructions in brackets, answers closed by an end mark, and any other role under its name."""
    texts = {"user": "<s>[INST] {} [/INST]", "assistant": " {} </s>"}
    return "".join(
        texts[role].format(escape(text)) if role in texts else f"[ROLE]{escape(role)}[ROLE] {escape(text)} [/ROLE]"
        for role, text in turns)


TURN = re.compile(r"<s>\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\](?P<role>.*?)\[ROLE\] (?P<other>.*?) \[/ROLE\]|"
                  r" (?P<assistant>.*?) </s>", re.DOTALL)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that `instruct` has made."""
    return [(unescape(m["role"]) if m.lastgroup == "other" else m.lastgroup, unescape(m[m.lastgroup]))
            for m in TURN.finditer(formatted)]


def spans(turns: Iterator[Turn], template: Template, memory: int | None = None) -> Iterator[tuple[str, int, int]]:
    """Each turn's part of the formatted text, and where the turn's own text begins and ends in it.

    `memory` says on how many earlier turns a turn's part can depend, None on all. The place of the text is found by
    formatting two other texts instead: what they have in common is the template's.
    """
    earlier: list[Turn] = []
    for role, text in turns:
        before = template(earlier)
        after, *probes = (template([*earlier, (role, t)]) for t in (text, "a", "b"))
        if not after.startswith(before):
            raise ValueError("the template changes the text of earlier turns")
        head = len(commonprefix(probes))
        tail = len(commonprefix([p[:head:-1] for p in probes]))
        yield after[len(before):], head - len(before), len(after) - len(before) - tail
        earlier.append((role, text))
        if memory is not None:
            del earlier[: len(earlier) - memory]


def formatted_turns(conversations: DataFrame, template: Template = instruct, memory: int | None = None) -> DataFrame:
    """One row per turn, in order: conv_id, formatted, loss_from, loss_to.

    A conversation's training text is what its rows say one after the other; the loss covers the texts of the assistant.
    Turns are ordered by `turn`, then role and text; null roles and texts are empty, and repeated rows are repeated turns.
    `memory` says on how many earlier turns a turn's part can depend, None on all. With a number, conversations stream
    through, so their length has no bound. Rows without a conv_id form one conversation.
    """

    def format_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))))
        found = []
        for conv_id, turns in groupby(rows, key=itemgetter(0)):
            own = ((role or "", text or "") for _, role, text in turns)
            own, roles = tee(own)
            for (role, _), (text, begin, end) in zip(roles, spans(own, template, memory)):
                found.append((conv_id, text, begin, end if role == "assistant" else begin))
                if len(found) == 1000:
                    yield batch_of(found)
                    found = []
        yield batch_of(found)

    kind = conversations.schema["conv_id"].dataType

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.record_batch([pa.array(columns[0], to_arrow_type(kind)), pa.array(columns[1], pa.string()),
                                pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())],
                               ["conv_id", "formatted", "loss_from", "loss_to"])

    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").mapInArrow(
        format_turns, f"conv_id {kind.simpleString()}, formatted string, loss_from int, loss_to int")


def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digests of each conversation, from its formatted turns in order."""
    rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, parts in groupby(rows, key=itemgetter(0)):
        turns, loss, n, learned, size = sha256(), sha256(), 0, 0, 0
        for _, formatted, begin, end in parts:
            for role, text in read_turns(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            text = unescape(formatted[begin:end])
            loss.update(text.encode())
            learned, size = learned + len(text), size + len(formatted)
        yield pa.RecordBatch.from_pylist([dict(
            conv_id=conv_id, n_turns=n, turns_sha256=turns.hexdigest(), loss_chars=learned,
            loss_sha256=loss.hexdigest(), formatted_chars=size)])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and describes each by what can be read back from its training text."""
    # `instruct` formats each turn alone.
    return formatted_turns(conversations, memory=1).mapInArrow(
        read_back, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, n_turns long, "
        "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
