r"""Chat conversations as training text, with the spans that count towards the loss.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line break. Each
turn is read back by the same grammar. Where that does not give the turn it came from, because its text holds
control strings or looks escaped, ``<|`` gets a backslash inside (and ``<\|`` a second one); reading removes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def rendered(role: Column, text: Column) -> Column:
    """A turn; the role is percent-encoded where it is not a plain name."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def parsed(formatted: Column) -> Column:
    """The turns of formatted text as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_end\|>")
    whole = F.slice(turns, F.lit(1), F.size(turns) - 1)
    return F.transform(
        whole,
        lambda turn: F.struct(
            F.url_decode(F.regexp_extract(turn, r"\A\n?<\|im_start\|>([^\n<]*)\n", 1)).alias("role"),
            unescaped(F.regexp_replace(turn, r"\A\n?<\|im_start\|>[^\n<]*\n", "")).alias("text"),
        ),
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, text``: ``formatted``, and ``loss_spans``, the
    start and length (in characters) of each assistant text in it.

    Turns are ordered by ``turn``, then role and text; repeated rows stay. Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    again = parsed(rendered(F.col("role"), F.col("text")))
    same = (F.size(again) == 1) & (again[0]["role"] == F.col("role")) & (again[0]["text"] == F.col("text"))
    body = F.when(same & ~F.contains("text", F.lit(START)), F.col("text")).otherwise(escaped(F.col("text")))
    written = source.withColumn("body", body).withColumn("piece", rendered(F.col("role"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = written.withColumn("end", F.sum(F.char_length("piece")).over(order))
    length = F.char_length("body")
    span = F.struct((F.col("end") - len(END) - 1 - length).alias("start"), length.alias("length"))
    pieces = F.array_sort(F.collect_list(F.struct("end", "piece")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(pieces, lambda x: x["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"),
    )


def chat_digest(turns: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss, read back from formatted chats."""
    read = format_chats(turns).withColumn("turns", parsed(F.col("formatted")))
    masked = F.transform(
        "loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read.withColumn("loss", F.array_join(masked, ""))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
