"""Chat turns formatted as training text, with the parts a model learns from marked.

Turns of a conversation are sorted, neighbours of one role are merged into one
message, and messages are joined with the template's control strings. Texts
that contain control strings, of this template or of common others, are escaped
so that no text can open or close a turn; :func:`read_turns` undoes it. All of
it is Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.expressions import let


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around messages.

    A message reads ``start role role_end text [between text]... end``. Control
    strings must begin with a character that no control string holds further on,
    so that occurrences never overlap. ``foreign`` lists strings of other chat
    formats that texts must not carry either.
    """

    start: str = "<|im_start|>"
    role_end: str = "<|im_role|>"
    between: str = "<|im_next|>"
    end: str = "<|im_end|>"
    foreign: tuple[str, ...] = ("<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                                "<<SYS>>", "<</SYS>>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def controls(self) -> tuple[str, ...]:
        return (self.start, self.role_end, self.between, self.end, *self.foreign)

    def _pattern(self, marks: str) -> str:
        """Matches the gap after a control string's first character: group 1 that character, 2 the marks, 3 the rest."""
        firsts = "".join(sorted({re.escape(c[0]) for c in self.controls()}))
        rests = "|".join(re.escape(c[1:]) for c in self.controls())
        return rf"([{firsts}])({marks})(?={rests})"

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of every control string, escaped or not."""
        return F.regexp_replace(text, F.lit(self._pattern(r"\\*")), F.lit(r"$1$2\\"))

    def unescape(self, text: Column) -> Column:
        """Take one backslash away again."""
        return F.regexp_replace(text, F.lit(self._pattern(r"\\*") .replace(r"(\\*)", r"\\(\\*)")), F.lit("$1$2"))


def merge_messages(turns: Column) -> Column:
    """Merge neighbours of one role: array of (role, texts) from a sorted array of (turn, role, text)."""
    def of(starts: Column) -> Column:
        return F.transform(starts, lambda at, k: F.struct(
            F.get(turns, at)["role"].alias("role"),
            F.transform(F.slice(turns, at + 1, F.coalesce(F.get(starts, k + 1), F.size(turns)) - at),
                        lambda t: t["text"]).alias("texts")))

    numbered = F.transform(turns, lambda t, i: F.when(
        (i == 0) | (t["role"] != F.get(turns, i - 1)["role"]), i))
    return let(F.array_compact(numbered), of)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text and its ``segments``.

    ``turns`` has conv_id, turn, role and text; other columns are not used.
    Segments are the pieces of the formatted text in order, each with ``loss``:
    true for the texts of the template's loss roles, false for control strings
    and all other texts. Joined, they give ``formatted``.

    Null roles and texts count as empty. Turns sort by turn number (null first),
    ties by role and text; repeated rows stay. Rows without a conv_id form one
    conversation. An empty table gives no rows.
    """
    clean = turns.select(
        "conv_id", F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    messages = sorted_turns.select("conv_id", let(F.col("turns"), merge_messages).alias("messages"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of(message: Column) -> Column:
        learned = message["role"].isin(*template.loss_roles)
        head = F.concat(F.lit(template.start), template.escape(message["role"]), F.lit(template.role_end))
        bodies = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(template.between)), F.lit(False)),
            piece(template.escape(text), learned))))
        return F.concat(bodies, F.array(piece(F.lit(template.end), F.lit(False))))

    return (messages.select("conv_id", F.flatten(F.transform("messages", of)).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, in order, unescaped."""
    def of(message: Column) -> Column:
        parts = F.split(message, re.escape(template.role_end), 2)
        role = template.unescape(F.get(parts, F.lit(0)))
        return let(role, lambda r: F.transform(
            F.split(F.get(parts, F.lit(1)), re.escape(template.between)),
            lambda text: F.struct(r.alias("role"), template.unescape(text).alias("text"))))

    found = F.split(formatted, re.escape(template.start))
    bodies = F.transform(F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0))),
                         lambda m: F.substring_index(m, template.end, 1))
    return F.flatten(F.transform(bodies, of))


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")
