"""Chat turns as training text, with the parts that count for the loss.

A template gives the marks around a turn, the roles that are trained on and the
order of roles, as the transitions of a finite-state machine.  Marks inside texts
are escaped, so a text can't open or close a turn, and can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, trained roles and role order of a chat format."""

    open: str = "### "
    after_role: str = ": "
    close: str = " </turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: state and role to next state; a conversation may end in ``final``
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {("start", "system"): "told", ("start", "user"): "asked", ("told", "user"): "asked", ("asked", "assistant"): "answered", ("answered", "user"): "asked"}
    )
    final: tuple[str, ...] = ("answered",)
    #: what is escaped, each by a backslash and a letter; the backslash comes first
    escapes: tuple[tuple[str, str], ...] = (("\\", "\\b"), ("###", "\\o"), ("</turn>", "\\c"), (": ", "\\r"))

    def escape(self, text: Column) -> Column:
        return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), self.escapes, text)

    def unescape(self, text: Column) -> Column:
        return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(self.escapes), text)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, ``segments`` (array of text and loss, in order), and
    ``valid``: whether the roles keep to the template's order.  Turns are ordered by
    number, then role and text; repeated rows count as turns.  Null text or role is
    empty.  Conversations out of order are formatted too.  A conversation becomes one
    row, so the longest one bounds the memory of a task."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(template.open), template.escape(t.role), F.lit(template.after_role)), no),
                piece(template.escape(t.text), t.role.isin(*template.trained)),
                piece(F.lit(template.close), no),
            ),
        )
    )
    moves = F.create_map(*(F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state}\n{role}", to)))
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(F.try_element_at(moves, F.concat(s, F.lit("\n"), t.role)), F.lit("error")))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"), state.isin(*template.final).alias("valid"))


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Reads formatted chats back: adds ``formatted`` (the whole text), ``turns`` (array
    of role and text) and ``loss_text`` (all that counts for the loss, in order)."""
    join = lambda parts: F.array_join(parts, "")
    formatted = join(F.transform("segments", lambda s: s.text))
    whole = F.filter(F.split("formatted", F.lit(f"\\Q{template.close}\\E")), lambda t: t != "")
    head = F.lit(len(template.open) + 1)
    role = lambda t: F.substring_index(F.substring(t, head, F.length(t)), template.after_role, 1)
    text = lambda t: F.substring(t, head + F.length(role(t)) + len(template.after_role), F.length(t))
    return (
        chats.withColumn("formatted", formatted)
        .withColumn("turns", F.transform(whole, lambda t: F.struct(template.unescape(role(t)).alias("role"), template.unescape(text(t)).alias("text"))))
        .withColumn("loss_text", join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text))))
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and returns what was read as digests:
    of all turns, and of the text that counts for the loss."""
    read = read_chats(format_chats(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
