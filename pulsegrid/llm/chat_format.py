"""Chat transcripts: final messages folded from an event log, and formatted for training.

A chat service logs what happens, not what is left in the end: answers arrive in
pieces, questions are edited, answers are made anew. The log is dealt out by
conversation, its events are put in order, and each message becomes what its last
version says. A template then marks the turns. Marks that stand in the texts
themselves are escaped, so a reader can take the turns apart again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn.

    ``reserved`` are further control strings of the tokenizers in use. Like the marks,
    they are escaped in texts by a backslash behind their first character; one
    more where backslashes stand there already. No control string may hold the first
    character of one (or a backslash) behind its own first character.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_role: str = "assistant"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = (self.start, self.end, *self.reserved)
        heads = {c[0] for c in controls} | {"\\"}
        if any(heads & set(c[1:]) or len(c) < 2 for c in controls):
            raise ValueError("a control string holds the first character of a control string")

    def _places(self, before: str, behind: str) -> str:
        """Pattern for the place behind the first character of each control string."""
        controls = (self.start, self.end, *self.reserved)
        return "|".join(before % re.escape(c[0]) + behind % re.escape(c[1:]) for c in controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places("(?<=%s)", r"(?=\\*%s)"), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(r"(?<=%s)\\", r"(?=\\*%s)"), "")


DEFAULT_TEMPLATE = ChatTemplate()


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that are left at the end of each conversation of an event log.

    ``events`` has ``conv_id``, ``message_id``, ``seq`` (the order of events, of any
    type that sorts), ``kind``, ``role`` and ``text``:

    * ``message`` opens a message, ``delta`` adds text to it;
    * ``edit`` and ``regenerate`` begin its text anew, and drop all messages of the
      conversation that stand behind it and were opened before.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``. A null text is
    empty. Events that were logged twice count once, in any order. A message has the
    role that was logged for it last; null if none was. Null ids are ids like any other.
    Other columns are not read.
    """
    anew = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    piece = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    # Dealt out once: both the messages and the conversations below are whole in a task.
    folded = (
        events.select("conv_id", "message_id", "seq", "kind", "role", "text")
        .repartition("conv_id")
        .groupBy("conv_id", "message_id")
        .agg(
            F.min("seq").alias("opened"),
            F.max(anew).alias("begun"),
            F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("named"),
            F.collect_set(piece).alias("pieces"),
        )
    )
    in_order = Window.partitionBy("conv_id").orderBy("opened", "message_id")
    dropped = F.max("begun").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    live = folded.withColumn("dropped", dropped).where("dropped IS NULL OR opened >= dropped")
    left = F.filter("pieces", lambda p: F.col("begun").isNull() | (p["seq"] >= F.col("begun")))
    return live.select(
        "conv_id",
        (F.row_number().over(in_order) - 1).alias("place"),
        F.col("named.role").alias("role"),
        F.array_join(F.sort_array(left)["text"], "").alias("text"),
    )


def format_chats(events: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One training example for each conversation of an event log (see ``final_messages``).

    Returns ``conv_id`` and ``segments``, the pieces of the formatted text in order,
    each with ``learned``: whether a model is trained to write it. Only texts of
    the template's learned role are; the marks around them are not. A conversation
    without messages has no row. An example is one row, so a conversation has to fit in a row.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(template.start), F.url_encode(role), F.lit("\n"))
    segments = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("learned")),
        F.struct(template.escape(F.col("text")).alias("text"), (role == template.learned_role).alias("learned")),
        F.struct(F.lit(template.end + "\n").alias("text"), F.lit(False).alias("learned")),
    )
    turns = final_messages(events).select("conv_id", F.struct("place", segments.alias("segments")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.flatten("turns.segments").alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The text of an example."""
    return F.array_join(segments["text"], "")


def learned_texts(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The texts of an example that a model is trained to write, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"]))


def read_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, as they were before formatting."""
    parts = F.split(text, re.escape(template.end) + "\n", -1)
    shape = f"(?s)^{re.escape(template.start)}([^\n]*)\n(.*)$"
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, shape, 1)).alias("role"),
            template.unescape(F.regexp_extract(p, shape, 2)).alias("text"),
        ),
    )


def chat_digests(examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """What can be read back from formatted examples, as counts and checksums.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line
    feed of each turn), ``loss_chars`` and ``loss_sha256`` (of all learned texts, joined), and
    ``formatted_chars``.
    """
    text = formatted_text(F.col("segments"))
    read = examples.select(
        "conv_id",
        F.char_length(text).cast("long").alias("formatted_chars"),
        read_turns(text, template).alias("turns"),
        F.array_join(learned_texts(F.col("segments"), template), "").alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
