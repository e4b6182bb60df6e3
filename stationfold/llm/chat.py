"""Chat transcripts from event logs, formatted for training with a loss mask.

A log holds what a chat server sent: pieces of streamed text, edits and restarts
of answers. Folding the log gives each message's final text; the messages of a
conversation are then written with a template that marks turns, and the spans of
the assistant's texts are the only ones that count in training.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

MESSAGES = "array<struct<message: long, seq: long, role: string, text: string>>"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, seq, role, text, from events (conv_id, message, seq, kind, role, text).

    ``seq`` orders a conversation's events. A ``delta`` appends its text to its
    message, an ``edit`` replaces the text, and ``regenerate`` drops what the
    message said so far. The role is the last one given. A NULL kind counts as a
    delta, a NULL text as empty. Only the events of one message meet in a task.
    Events that share a ``seq`` apply in the order of their texts.
    """
    resets = F.coalesce(F.col("kind"), F.lit("delta")) != "delta"
    event = F.struct(
        F.col("seq"),
        (~resets).alias("appends"),
        F.when(F.coalesce(F.col("kind"), F.lit("")) == "regenerate", F.lit("")).otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    )
    messages = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("seq"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.max(F.when(resets, F.struct("seq", F.lit(False), event["text"]))).alias("reset"),
        F.sort_array(F.collect_list(event)).alias("events"),
    )
    last = F.filter("events", lambda e: F.col("reset").isNull() | (F.struct(e["seq"], e["appends"], e["text"]) >= F.col("reset")))
    text = F.array_join(F.transform(last, lambda e: e["text"]), "")
    return messages.select("conv_id", "message", "seq", "role", text.alias("text"))


def escape(text: str) -> str:
    """Text in which no control string can occur: a backslash goes into every ``<|``, also into escaped ones."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """A formatted conversation from (role, text) turns, and the spans (in characters) that count in training."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # Backslashes and line breaks of a role are escaped, so the first line break ends it.
        head = f"{START}{escape(role or '').replace(chr(92), chr(92) + 's').replace(chr(10), chr(92) + 'n')}\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation: the inverse of :func:`render`."""
    turns = []
    for part in formatted.split(f"{END}\n")[:-1]:
        role, _, body = part[len(START) :].partition("\n")
        role = role.replace(chr(92) + "n", "\n").replace(chr(92) + "s", chr(92))
        turns.append((unescape(role), unescape(body)))
    return turns


def _rendered(conversations: pd.Series) -> pd.DataFrame:
    out = []
    for turns in conversations:
        text, spans = render([(t["role"], t["text"]) for t in turns])
        out.append((text, [{"start": a, "end": b} for a, b in spans]))
    return pd.DataFrame(out, columns=["formatted", "loss_spans"])


def format_conversations(messages: DataFrame) -> DataFrame:
    """conv_id, formatted, loss_spans for each conversation of ``messages`` (conv_id, message, seq, role, text).

    Turns are in the order of ``message``, NULL first; ties go by seq, role and
    text, and repeated messages are written each time. NULL roles and texts are
    empty. Rows without a conv_id form one conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct("message", "seq", "role", "text"))).cast(MESSAGES)
    whole = messages.groupBy("conv_id").agg(turns.alias("turns"))
    rendered = F.pandas_udf(_rendered, "formatted string, loss_spans array<struct<start: long, end: long>>")
    return whole.select("conv_id", rendered("turns").alias("chat")).select("conv_id", "chat.formatted", "chat.loss_spans")
