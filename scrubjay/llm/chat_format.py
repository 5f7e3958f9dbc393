"""Chat formatting with a grammar round trip.

A conversation is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn.
The result is parsed again by a deterministic parser that treats the two control
strings as markup wherever they stand, as a tokenizer would.  If the recovered
turns are not the source's, the content that conflicts is escaped: a control
string inside a text gets a backslash after its ``<``, one that has backslashes
already gets one more, and the parser takes one away.  Escaping is reversible,
so the second round trip is always identical.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role name, where a bare one would end the role.
BREAK = "<|line_break|>"
NAMES = r"(\|(?:im_start|im_end|line_break)\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + NAMES, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + NAMES, r"<$1$2")


def _literal(text: str) -> str:
    return r"\Q" + text + r"\E"


def render(turns: Column, escaped: bool) -> Column:
    """The conversation text of an array of ``(role, text)`` turns."""
    def one(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        if escaped:
            role, text = F.regexp_replace(escape(role), "\n", BREAK), escape(text)
        return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))

    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """The turns of a conversation text: an array of ``(role, text, assistant)``.

    Every end mark closes a turn; a turn's body is what follows its start mark up
    to the next control string, its role the first line of the body.
    """
    pieces = F.split(formatted, _literal(END), -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    bodies = F.transform(pieces, lambda p: F.coalesce(F.get(F.split(p, _literal(START), -1), F.lit(1)), F.lit("")))
    return F.transform(bodies, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.regexp_replace(b, r"^[^\n]*\n?", "")).alias("text")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and the ``turns`` read back from it.

    ``turns`` needs columns ``turn``, ``role`` and ``text`` besides the id; others
    are ignored.  Turns stand in the order of ``turn`` (NULL first), equal numbers
    by role and text; repeated rows are repeated turns.  NULL roles and texts
    count as empty, and a NULL id is a conversation of its own.
    """
    source = F.transform(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce(F.col("turn").cast("bigint"), F.lit(-2**63)).alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = turns.groupBy(conversation).agg(source.alias("source"))
    plain = grouped.withColumn("formatted", render(F.col("source"), escaped=False))
    same = parse(F.col("formatted")) == F.col("source")
    final = plain.withColumn("formatted", F.when(same, F.col("formatted")).otherwise(
        render(F.col("source"), escaped=True)))
    return final.select(conversation, "formatted", parse(F.col("formatted")).alias("turns"))


def with_loss_text(formatted: DataFrame) -> DataFrame:
    """Adds ``loss_text``: every assistant text, in order, as the model is trained on it."""
    assistant = F.filter("turns", lambda t: t["role"] == "assistant")
    return formatted.withColumn("loss_text", F.array_join(F.transform(assistant, lambda t: t["text"]), ""))


def turn_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Sizes and digests of what the formatted conversations hold, for comparing runs."""
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return with_loss_text(formatted).select(
        conversation,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
