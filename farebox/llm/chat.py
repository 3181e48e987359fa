"""Formatting conversations as training text with a loss mask.

A state machine over roles reads each conversation's turns in order and says
whether each may follow the one before.  A template turns them into text
segments, each flagged for whether the model is trained on it.  Control strings
inside turns are escaped, so the formatted text can be read back exactly.

Turns stream through sorted partitions, one at a time: a conversation of any
length needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """How a turn is written, which roles are trained on, and which may follow which."""
    head: str = "### {role}: "
    tail: str = " </turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    trained: frozenset = frozenset({"assistant"})
    start: frozenset = frozenset({"system", "user"})
    follow: dict = {"system": {"user"}, "user": {"assistant"}, "assistant": {"user", "tool"},
                    "tool": {"assistant"}}

    def escape(self, text: str, *more: str) -> str:
        """A backslash before each backslash and control string."""
        strings = "|".join(map(re.escape, ("\\", *self.controls, *more)))
        return re.sub(strings, lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        strings = "|".join(map(re.escape, ("\\", *self.controls, ":")))
        return re.sub(rf"\\({strings})", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [(self.head.format(role=self.escape(role, ":")), False),
                (self.escape(text), role in self.trained), (self.tail, False)]

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        before, after = self.head.split("{role}")
        role = re.match(rf"{re.escape(before)}((?:[^\\:]|\\.)*){re.escape(after)}", formatted, re.S)
        return self.unescape(role[1]), self.unescape(formatted[role.end():-len(self.tail)])


def format_conversations(turns: DataFrame, template: Template = Template(), conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: conversation, place (from 0), in_order, segments (text, loss).

    Rows are ordered by turn, then role and text, NULLs first; repeated rows are
    turns of their own.  NULL roles and texts count as empty; an unknown role is
    formatted but never ``in_order``, nor is what follows it.  Joined in order
    of place, the segments' texts are the formatted conversation.  Partitions
    hold whole conversations in that order.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    ordered = (turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                            F.col(role).alias("role"), F.col(text).alias("text"))
               .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
               .select(F.col("conversation").alias(conversation), F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, place, allowed = object(), 0, template.start
        for batch in batches:
            out = []
            for key, who, said in zip(_keys(batch[conversation]), batch["role"], batch["text"]):
                if key != current:
                    current, place, allowed = key, 0, template.start
                out.append((key, place, who in allowed, [
                    {"text": s, "loss": loss} for s, loss in template.segments(who, said)]))
                place, allowed = place + 1, template.follow.get(who, ())
            yield pd.DataFrame(out, columns=[conversation, "place", "in_order", "segments"])

    return ordered.mapInPandas(run, f"`{conversation}` {kind}, place long, in_order boolean, "
                                    "segments array<struct<text:string,loss:boolean>>")


def _keys(column: pd.Series) -> list:
    """Keys with None for NULL, which compares equal to itself."""
    return [None if pd.isna(k) else k for k in column.astype(object)]


def read_back(formatted: DataFrame, template: Template = Template(), conversation: str = "conv_id") -> DataFrame:
    """Digests of each conversation as read from its formatted text.

    Takes the output of ``format_conversations`` in its partitions.  Returns
    n_turns, turns_sha256 (role and text of every turn, a line feed after each),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped),
    formatted_chars, and valid: every turn in order and the last one trained on.
    """
    kind = formatted.schema[conversation].dataType.simpleString()
    columns = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    class Digest:
        def __init__(self, key):
            self.key, self.turns, self.loss = key, hashlib.sha256(), hashlib.sha256()
            self.n = self.loss_chars = self.chars = 0
            self.in_order, self.ends_trained = True, False

        def add(self, in_order, segments):
            whole = "".join(s["text"] for s in segments)
            role, text = template.read(whole)
            self.turns.update(f"{role}\n{text}\n".encode())
            trained = [template.unescape(s["text"]) for s in segments if s["loss"]]
            self.loss.update("".join(trained).encode())
            self.loss_chars += sum(map(len, trained))
            self.n, self.chars = self.n + 1, self.chars + len(whole)
            self.in_order, self.ends_trained = self.in_order and bool(in_order), bool(trained)

        def row(self):
            return (self.key, self.n, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                    self.chars, self.in_order and self.ends_trained)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = None
        for batch in batches:
            done = []
            for key, in_order, segments in zip(_keys(batch[conversation]), batch["in_order"], batch["segments"]):
                if digest is None or key != digest.key:
                    done += [digest.row()] if digest else []
                    digest = Digest(key)
                digest.add(in_order, segments)
            yield pd.DataFrame(done, columns=columns)
        if digest:
            yield pd.DataFrame([digest.row()], columns=columns)

    return formatted.mapInPandas(run, f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, valid boolean")
