"""Chat training examples: one per assistant turn, with every earlier turn as its context.

A conversation is written as consecutive turns::

    ### role: text</turn>

Both control strings are escaped inside roles and texts with backslashes, so the written form can
always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Double backslashes and break up every control string with one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=##)", r"#\\")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(ROLE_END), F.lit(":\\ "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), escape_role(role), F.lit(ROLE_END), escape(text), F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a written conversation."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda piece: piece != "")

    def parse(piece: Column) -> Column:
        end = F.instr(piece, ROLE_END)
        role = F.substring(piece, F.lit(len(TURN_START) + 1), end - len(TURN_START) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, end + len(ROLE_END), F.length(piece))).alias("text"))

    return F.transform(pieces, parse)


def prefix_target_examples(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Write every ``target_role`` turn as its own example after all preceding turns.

    Returns ``conv_id``, ``example`` (0, 1, ... within the conversation), ``text`` (the written turns
    up to and including the target), ``loss_start`` and ``loss_chars`` (code points of ``text`` to
    train on: the target's text alone) and ``is_last``.  Turns after the last target, or a
    conversation without one, form a last example with ``loss_chars`` 0, so that no turn is lost.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, nulls first; repeated turn
    numbers are ordered by role and text, and repeated rows stay.  Null ``conv_id`` forms one
    conversation.  An empty table gives no examples; other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**31))).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns")
    )
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: format_turn(t.role, t.text)).alias("written"),
        F.transform("turns", lambda t: t.role == target_role).alias("is_target"),
        F.transform("turns", lambda t: F.length(escape(t.text))).alias("chars"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("written")),
        lambda i: F.element_at("is_target", i) | (i == F.size("written")),
    )
    each = written.select("*", F.size(ends).alias("n"), F.posexplode(ends).alias("example", "turn"))
    trained = F.element_at("is_target", F.col("turn"))
    loss_chars = F.when(trained, F.element_at("chars", F.col("turn"))).otherwise(0)
    return each.select(
        "conv_id",
        "example",
        F.array_join(F.slice("written", 1, F.col("turn")), "").alias("text"),
        loss_chars.cast("long").alias("loss_chars"),
        (F.col("example") == F.col("n") - 1).alias("is_last"),
    ).select(
        "conv_id",
        "example",
        "text",
        (F.length("text") - len(TURN_END) - F.col("loss_chars")).cast("long").alias("loss_start"),
        "loss_chars",
        "is_last",
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: per conversation its turns, trained text and written size.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` the trained
    texts in order; ``formatted_chars`` counts the code points of all examples.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    trained = unescape(F.substring(F.col("text"), F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    read = examples.select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        trained.alias("trained"),
        turns.alias("turns"),
    ).select(
        "conv_id",
        "example",
        "chars",
        "trained",
        F.size("turns").alias("n_turns"),
        F.sha2(F.encode(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), "UTF-8"), 256).alias("turns_sha256"),
    )
    merged = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss = merged.withColumn("trained", F.array_join("trained.trained", ""))
    return loss.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
