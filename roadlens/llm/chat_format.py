"""Chat conversations as training text with a loss mask.

A template says, per role, which strings open and close a turn and whether the
turn's text counts for the loss.  A finite-state machine over the roles checks
the order of the turns.  Control strings inside texts are broken up with a
backslash, so no user can open or close a turn, and reading undoes it exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which role may follow which.

    Openings must differ from each other.  Roles without an entry are written
    with their name between ``other``'s strings.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("[ANSWER] ", "</s>", loss=True)})
    other: tuple[str, str, str] = ("[ROLE ", "] ", "[/ROLE]")
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)

    def control_strings(self) -> list[str]:
        found = {text.strip() for turn in self.turns.values() for text in (turn.opening, turn.closing)}
        return sorted(found | {self.other[0].strip(), self.other[2].strip()})


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put a backslash after every backslash and after the first character of every control string."""
    controls = "|".join(re.escape(control) for control in template.control_strings())
    return F.regexp_replace(text, rf"\\|(?={controls})[\s\S]", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` of text with a loss flag, and ``valid``.

    Joined, the segments are the training text.  Every turn gives three: opening,
    escaped text, closing.  ``valid`` tells whether the turns follow the
    template's order; others are formatted all the same.  Turns are ordered by
    number, rows without a number last; equal numbers by role and text.  Null
    roles and texts count as empty, and repeated rows are turns of their own.
    """
    known = F.create_map(*(F.lit(part) for role, turn in template.turns.items() for part in (role, turn.opening)))
    closing = F.create_map(*(F.lit(part) for role, turn in template.turns.items() for part in (role, turn.closing)))
    masked = F.array(*(F.lit(role) for role, turn in template.turns.items() if turn.loss))
    allowed = F.array(*(F.lit(f"{state}>{role}") for state, roles in template.next_roles.items() for role in roles))
    before, after, end = (F.lit(part) for part in template.other)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"), text.alias("text"),
        F.coalesce(known[role], F.concat(before, escape(role, template), after)).alias("opening"),
        escape(text, template).alias("escaped"), F.coalesce(closing[role], end).alias("closing"),
        F.array_contains(masked, role).alias("loss"))
    state = F.aggregate("turns", F.lit(""), lambda now, turn: F.when(
        F.array_contains(allowed, F.concat(now, F.lit(">"), turn["role"])), turn["role"]).otherwise("?"))
    return (
        turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(written)).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", lambda turn: F.array(
            F.struct(turn["opening"].alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["escaped"].alias("text"), turn["loss"].alias("loss")),
            F.struct(turn["closing"].alias("text"), F.lit(False).alias("loss"))))).alias("segments"),
            state.isin(*template.last_roles).alias("valid"))
    )


def read_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns, role and original text, read back from ``segments``."""
    roles = F.create_map(*(F.lit(part) for role, turn in template.turns.items() for part in (turn.opening, role)))
    before, after, _ = template.other

    def turn(at: Column) -> Column:
        opening = F.get("segments", 3 * at)["text"]
        named = F.substring(opening, F.lit(len(before) + 1), F.length(opening) - len(before) - len(after))
        return F.struct(F.coalesce(roles[opening], unescape(named)).alias("role"),
                        unescape(F.get("segments", 3 * at + 1)["text"]).alias("text"))

    return F.transform(F.sequence(F.lit(0), (F.size("segments") / 3).cast("int") - 1), turn)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and digests of what the formatted conversations hold, read back from them.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_sha256`` the original text under the loss mask.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda part: part["loss"]), lambda part: unescape(part["text"])), "")
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": read_turns(template), "learned": learned}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length(F.array_join("segments.text", "")).cast("long").alias("formatted_chars"), "valid")
