"""Formatting conversations with text, images, audio and documents as one training text each.

A turn's content is a list of typed parts. A visitor turns every part into what the
text shows of it: a text part shows its text, any other part a placeholder of its
kind. What a placeholder stands for is recorded next to the text, in the same order,
with the number of tokens that the model will put in its place.

Control strings inside texts and roles get a backslash after their first character, one
more if they have some already. So they never act as marks, and reading them back takes
off exactly what was added. The loss mask lists the stretches of assistant text, in
characters of the formatted text.

Nulls: a null list, part, text or role shows nothing; a part of null or unknown type is
read as text; an attachment of unknown size counts one token; null conversation ids
form one conversation. Turns go by turn number, nulls first, then by role and text. An
empty table gives an empty result; other columns are ignored. A conversation is one
value, so it has to fit Spark's 2 GB.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Marks of this template and of others whose tokenizers read them as control tokens.
CONTROL_STRINGS = (TURN, SAYS, END, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# Each begins with one of these characters and has no other, so that no two can overlap.
_FIRST = "([<\\[])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS) + ")"

PART = "struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


class PartVisitor:
    """What the formatted text shows of a part, and what that stands for.

    There is one method for each type of part; a subclass may count tokens in its own way.
    """

    def __init__(self, patch: int = 28, tokens_per_second: int = 25, tokens_per_page: int = 1024):
        self.patch = patch
        self.tokens_per_second = tokens_per_second
        self.tokens_per_page = tokens_per_page

    def visit(self, part: Column) -> Column:
        """struct(shown, kind, reference, tokens); kind is null for text."""
        found = self.text(part)
        for kind in PLACEHOLDERS:
            found = F.when(part["type"] == kind, getattr(self, kind)(part)).otherwise(found)
        return found

    def text(self, part: Column) -> Column:
        return self._shown(escape(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(None), F.lit(0))

    def image(self, part: Column) -> Column:
        """One token for each square patch of pixels."""
        return self._attached("image", part, F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch))

    def audio(self, part: Column) -> Column:
        return self._attached("audio", part, F.ceil(part["seconds"] * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self._attached("document", part, part["pages"] * self.tokens_per_page)

    def _attached(self, kind: str, part: Column, tokens: Column) -> Column:
        tokens = F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1))
        return self._shown(F.lit(PLACEHOLDERS[kind]), F.lit(kind), part["reference"], tokens)

    @staticmethod
    def _shown(shown: Column, kind: Column, reference: Column, tokens: Column) -> Column:
        return F.struct(
            shown.alias("shown"),
            kind.cast("string").alias("kind"),
            reference.cast("string").alias("reference"),
            tokens.cast("long").alias("tokens"),
        )


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART))


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    content_col: str = "content",
    learned_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation, from turns whose ``content_col`` is an array of ``PART``.

    Returns the id, formatted, loss_spans (start from 0 and length, in characters),
    attachments (kind, reference and tokens, in the order of their placeholders) and
    attachment_tokens.
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce(F.col(role_col), F.lit(""))
    known = F.filter(F.coalesce(F.col(content_col), F.array()), lambda part: part.isNotNull())
    shown = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        role.isin(*learned_roles).alias("learned"),
        F.concat(F.lit(TURN), escape(role), F.lit(SAYS)).alias("opening"),
        F.transform(known, visitor.visit).alias("parts"),
    ).select(
        "id",
        "turn",
        "learned",
        "opening",
        F.array_join(F.col("parts.shown"), "").alias("body"),
        F.transform(
            F.filter("parts", lambda p: p["kind"].isNotNull()),
            lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), p["tokens"].alias("tokens")),
        ).alias("attached"),
    )
    before = Window.partitionBy("id").orderBy("turn", "opening", "body").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("opening") + F.length("body") + len(END)
    placed = shown.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    turn = F.struct(
        "start",
        F.concat("opening", "body", F.lit(END)).alias("shown"),
        F.when(
            F.col("learned") & (F.length("body") > 0),
            F.struct((F.col("start") + F.length("opening")).alias("start"), F.length("body").cast("long").alias("length")),
        ).alias("loss"),
        "attached",
    )
    whole = placed.groupBy("id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        F.col("id").alias(id_col),
        F.array_join(F.col("turns.shown"), "").alias("formatted"),
        F.filter(F.col("turns.loss"), lambda span: span.isNotNull()).alias("loss_spans"),
        F.flatten(F.col("turns.attached")).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: array of struct(role, text), placeholders left in the text."""
    pieces = F.split(formatted, re.escape(END), -1)

    def turn(piece: Column) -> Column:
        opening = F.substring_index(piece, SAYS, 1)
        return F.struct(
            unescape(F.substr(opening, F.lit(len(TURN) + 1))).alias("role"),
            unescape(F.substr(piece, F.length(opening) + len(SAYS) + 1)).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """All text under the loss mask, as it was before formatting."""
    whole = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(whole, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )
