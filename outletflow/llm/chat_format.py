"""Chats as token ids with a loss mask.

Control strings that mark turns have reserved ids outside the tokenizer's
vocabulary. Roles and texts are encoded by themselves and the reserved ids are
spliced between them, so no token ever spans a boundary, and no text can pass
for a mark. In the readable form, where marks are ordinary characters, control
strings inside a text get one backslash more than they have, which reading
back takes away.

The loss mask covers the texts of one role. It comes from prefix sums over
segment lengths: +1 where a text begins, -1 where it ends, summed up.
"""

from __future__ import annotations

import base64
import re
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's text is split before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Id of the first control string; the others follow. The vocabulary ends below.
FIRST_RESERVED = 50_257

#: Roles with a mark of their own. Any other role is written out between two marks.
ROLE_MARKS = {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
OTHER_ROLE, ROLE_END, TURN_END = "### Role: ", " ### Text: ", " </turn>\n"
CONTROLS = (*ROLE_MARKS.values(), OTHER_ROLE, ROLE_END, TURN_END)

#: White space that is encoded by itself. The split pattern can't take runs of any length.
_LONG_SPACE = re.compile(r"\s{10000}")

_CONTROL = "|".join(re.escape(mark.strip()) for mark in CONTROLS)
_TO_ESCAPE = re.compile(rf"(?<!\\)(?=\\*(?:{_CONTROL}))")
_ESCAPED = re.compile(rf"(?<!\\)\\(?=\\*(?:{_CONTROL}))")


def escape(text: str) -> str:
    """One more backslash before every control string and the backslashes before it."""
    return _TO_ESCAPE.sub(lambda _: "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


class ChatEncoder:
    """Turns to ids and back, with the byte-level vocabulary in ``path``."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if max(ranks.values()) >= FIRST_RESERVED:
            raise ValueError("the vocabulary uses reserved ids")
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.reserved = {mark: FIRST_RESERVED + k for k, mark in enumerate(CONTROLS)}

    def encode(self, text: str) -> list[int]:
        """Ids of the escaped text."""
        text, ids, start = escape(text), [], 0
        for space in _LONG_SPACE.finditer(text):
            ids += self.encoding.encode_ordinary(text[start:space.end()])
            start = space.end()
        return ids + self.encoding.encode_ordinary(text[start:])

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Ids of a turn in parts, and which of them is its text."""
        if role in ROLE_MARKS:
            head = [([self.reserved[ROLE_MARKS[role]]], False)]
        else:
            head = [([self.reserved[OTHER_ROLE]], False), (self.encode(role), False),
                    ([self.reserved[ROLE_END]], False)]
        return [*head, (self.encode(text), True), ([self.reserved[TURN_END]], False)]

    def assemble(self, turns: list[tuple[str, str]], learn: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chat, and a mask of those in texts of the role ``learn``."""
        parts = [(ids, is_text and role == learn) for role, text in turns for ids, is_text in self.segments(role, text)]
        bounds = [0, *accumulate(len(ids) for ids, _ in parts)]
        edges = np.zeros(bounds[-1] + 1, np.int64)
        for (_, learned), begin, end in zip(parts, bounds, bounds[1:]):
            edges[begin] += learned
            edges[end] -= learned
        return np.array([i for ids, _ in parts for i in ids], np.int32), np.cumsum(edges)[:-1].astype(bool)

    def render(self, ids: list[int]) -> str:
        """The readable form: marks as text, other ids decoded between them."""
        marks = {i: mark for mark, i in self.reserved.items()}
        out, run = [], []
        for i in [*ids, None]:
            if i is None or i in marks:
                out.append(self.encoding.decode(run, errors="strict"))
                run = []
                out.append(marks.get(i, ""))
            else:
                run.append(i)
        return "".join(out)

    def read(self, ids: list[int]) -> list[tuple[str, str]]:
        """The turns, from ids alone."""
        roles = {self.reserved[mark]: role for role, mark in ROLE_MARKS.items()}
        turns, role, run = [], "", []
        for i in ids:
            if i in roles:
                role, run = roles[i], []
            elif i == self.reserved[OTHER_ROLE]:
                run = []
            elif i == self.reserved[ROLE_END]:
                role, run = unescape(self.encoding.decode(run, errors="strict")), []
            elif i == self.reserved[TURN_END]:
                turns.append((role, unescape(self.encoding.decode(run, errors="strict"))))
            else:
                run.append(i)
        return turns

    def learned_text(self, ids: list[int], mask: list[bool]) -> str:
        """The texts under the mask, joined without anything between."""
        out, run = [], []
        for i, learned in [*zip(ids, mask), (None, False)]:
            if learned:
                run.append(i)
            elif run:
                out.append(unescape(self.encoding.decode(run, errors="strict")))
                run = []
        return "".join(out)


@cache
def chat_encoder(path: str) -> ChatEncoder:
    """One encoder for each file and worker process."""
    return ChatEncoder(path)


def format_chats(turns: DataFrame, vocabulary: str, learn: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text):
    ``ids`` and ``loss``, a mask of the ids to learn.

    A conversation is one training example, so it becomes one row however long
    it is. Turns are ordered by ``turn``, null first, then role and text; rows
    that repeat are turns of their own. A null role or text is empty, and a
    null conv_id is a conversation."""

    @F.pandas_udf("ids array<int>, loss array<boolean>")
    def assemble(chats: pd.Series) -> pd.DataFrame:
        encoder = chat_encoder(vocabulary)
        done = [encoder.assemble([(t["role"], t["text"]) for t in chat], learn) for chat in chats]
        return pd.DataFrame({"ids": [ids for ids, _ in done], "loss": [mask for _, mask in done]})

    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("chat"))
    return rows.select("conv_id", assemble("chat").alias("x")).select("conv_id", "x.*")


def read_chats(vocabulary: str, ids: Column, loss: Column) -> Column:
    """From formatted chats alone, a struct of ``turns`` (role, text),
    ``learned`` (all text under the mask) and ``formatted``, the readable form."""

    @F.pandas_udf("turns array<struct<role:string,text:string>>, learned string, formatted string")
    def read(ids: pd.Series, loss: pd.Series) -> pd.DataFrame:
        encoder = chat_encoder(vocabulary)
        rows = []
        for chat, mask in zip(ids, loss):
            chat = chat.tolist()
            rows.append(([{"role": r, "text": t} for r, t in encoder.read(chat)],
                         encoder.learned_text(chat, mask.tolist()), encoder.render(chat)))
        return pd.DataFrame(rows, columns=["turns", "learned", "formatted"])

    return read(ids, loss)


def chat_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Formats ``turns`` and reads everything back from the result: for each
    conversation its number of turns, the SHA-256 of all turns (role and text,
    each ended by a line feed) and of the learned text, and the lengths of the
    learned text and of the readable form."""
    chats = format_chats(turns, vocabulary).select("conv_id", read_chats(vocabulary, F.col("ids"), F.col("loss")).alias("x"))
    lines = F.transform("x.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("x.turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("x.learned").cast("long").alias("loss_chars"), F.sha2("x.learned", 256).alias("loss_sha256"),
        F.length("x.formatted").cast("long").alias("formatted_chars"))
