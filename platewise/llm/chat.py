r"""Formatting of conversations for training, readable back to the exact turns.

Grammar of a formatted conversation, read from left to right without looking back::

    conversation = turn*
    turn         = "<s>" role newline text "</s>"

Texts may themselves hold such marks, or others that chat models give a meaning.  Each
turn is therefore written plainly, read back, and compared with its source.  Where they
differ, or the text holds a mark, a backslash goes into every control string, behind its
bracket (``<\/s>``), and into those that already have some, so that taking one away restores
any text.  The escaped turn is read back and compared as well; one that still differs is an
error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What may follow a bracket in a control string: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROLS = r"(?:/?s>|/?INST\]|</?SYS>>)"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<=[<\[])(?=\\*{CONTROLS})", r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<=[<\[])\\(?=\\*{CONTROLS})", "")


def has_controls(text: Column) -> Column:
    return text.rlike(rf"[<\[]\\*{CONTROLS}")


def reads_back(written: Column, role: Column, text: Column) -> Column:
    """Whether a written turn, parsed again, is this one turn and nothing else."""
    return read_turns(written) == F.array(F.struct(role.alias("role"), text.alias("text")))


def one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def many_lines(role: Column) -> Column:
    parts = F.split(role, r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans, escaped_turns`` from rows of ``conv_id, turn, role, text``.

    ``loss_spans`` are the character ranges (from 0, end excluded) of the assistant's
    texts, the part a model learns to write.  Null roles and texts count as empty, turns
    without a number come first, and equal numbers are ordered by role and text.  Rows
    without a ``conv_id`` form one conversation.  Repeated rows are turns of their own.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    header = F.concat(F.lit(OPEN), escaped(one_line(F.col("role"))), F.lit("\n"))

    def with_body(body: Column) -> Column:
        return F.concat(header, body, F.lit(CLOSE))

    def same(written: Column) -> Column:
        return reads_back(written, F.col("role"), F.col("text"))

    plain = ~has_controls(F.col("text")) & same(with_body(F.col("text")))
    turns = turns.withColumn("plain", plain).withColumn(
        "body", F.when(F.col("plain"), F.col("text")).otherwise(escaped(F.col("text"))))
    turns = turns.withColumn("written", F.when(
        F.col("plain") | same(with_body(F.col("body"))), with_body(F.col("body"))).otherwise(
        F.raise_error(F.lit("a turn does not read back as it was")).cast("string")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = (turns.withColumn("place", F.row_number().over(order))
             .withColumn("end", F.sum(F.length("written")).over(
                 order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        (F.col("end") - F.length("body")).alias("start"), "end"))
    return place.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "written", learned.alias("span")))).alias("turns"),
        F.count_if(~F.col("plain")).alias("escaped_turns"),
    ).select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"), "escaped_turns")


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>``: the turns of a formatted conversation, as they were."""
    written = F.slice(F.split(formatted, CLOSE), 1, F.size(F.split(formatted, CLOSE)) - 1)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(
            many_lines(unescaped(part.substr(F.lit(len(OPEN) + 1), line - len(OPEN) - 1))).alias("role"),
            unescaped(part.substr(line + 1, F.length(part))).alias("text"))

    return F.transform(written, turn)


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """``array<string>``: the texts under the loss mask, as they were."""
    return F.transform(loss_spans, lambda span: unescaped(
        formatted.substr((span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))
