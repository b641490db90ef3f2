"""Chat formatting: one training example per assistant reply.

A turn is written as ``### role``, a new line, the text and ``</turn>``.  Each
assistant turn becomes an example of its own that holds all turns before it as
context; only the reply is trainable.  Turns after the last reply stand in one
more example in which nothing is trainable, so that the output holds every turn.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "### ", "</turn>\n"
#: Control strings inside roles and texts, and how they are written.  Every
#: backslash in the output starts one of these, so that each reads back uniquely.
ESCAPES = (("\\", "\\s"), ("</turn>", "<\\/turn>"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "\\n"))


def escaped(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, written in reversed(escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _alone() -> Column:
    """Tells rows without a conversation id apart."""
    return F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Training examples of ``conversations`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, missing ones first; turns with the same number
    follow each other by role and text.  A missing role or text is empty, each row
    without a conversation id is a conversation of its own, and other columns are
    ignored.

    Columns: conv_id, example (position of its last turn), text, and the
    trainable characters of the text: loss_start, loss_end (exclusive).
    """
    turns = conversations.select(
        "conv_id", _alone(), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id", "alone").orderBy("turn", "role", "text")
    body = escaped(F.col("text"))
    piece = F.concat(F.lit(TURN_START), escaped(F.col("role"), ROLE_ESCAPES), F.lit("\n"), body, F.lit(TURN_END))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select(
        "conv_id",
        (F.col("role") == "assistant").alias("trains"),
        F.length(body).alias("body_chars"),
        F.row_number().over(order).alias("example"),
        F.lead(F.lit(1)).over(order).isNull().alias("last"),
        F.collect_list(piece).over(so_far).alias("pieces"),
    ).where("trains or last")
    text = F.array_join("pieces", "")
    end = F.length("text") - F.lit(len(TURN_END))
    return rows.withColumn("text", text).select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("trains"), end - F.col("body_chars")).otherwise(F.length("text")).alias("loss_start"),
        F.when(F.col("trains"), end).otherwise(F.length("text")).alias("loss_end"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples hold, per conversation, parsed from their texts alone:
    the number and digest of the turns, and the length and digest of all text
    that is trainable."""
    loss = unescaped(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    whole = examples.select("*", _alone()).groupBy("conv_id", "alone").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    written = F.split("text", TURN_END)
    written = F.slice(written, F.lit(1), F.size(written) - 1)

    def turn(piece: Column) -> Column:
        at = F.call_function("instr", piece, F.lit("\n"))
        role = F.substring(piece, F.lit(len(TURN_START) + 1), at - F.lit(len(TURN_START) + 1))
        text = F.substring(piece, at + 1, F.length(piece))
        return F.concat(unescaped(role, ROLE_ESCAPES), F.lit("\n"), unescaped(text), F.lit("\n"))

    trained = F.array_join(F.transform("losses", lambda x: x["loss"]), "")
    return whole.select(
        "conv_id",
        F.size(written).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(written, turn), ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
