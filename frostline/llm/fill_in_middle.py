"""Fill-in-the-middle examples: a model sees both ends of a text and learns to write what is between.

A text is a row of units: a run of letters A-Z, or any other single character.  Two cuts between units are
drawn from a digest of ``doc_id``, so every run gives the same examples.  One regular expression, made for
the row from its two counts of units, takes the text apart and puts it together in the new order.  Its
counted groups are possessive: Java matches those in a loop, where others recurse and overflow the stack on
long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How each form orders the parts: as a replacement for the cut text, and as a pattern that undoes it.
FORMS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", f"(?s)\\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", f"(?s)\\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)", "$2$3$1"),
}


def draws(seed: int, count: int) -> list[Column]:
    """``count`` whole numbers below 2 ** 32 for a row, from the digest of the seed and ``doc_id`` (null: empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One example per row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) in ``spm_percent`` of the cut texts,
    or ``plain``: the text as it is, without counts of characters.  Plain are ``plain_percent`` of the texts,
    those that hold one of the three marks, which could not be told from the output's own, and empty ones.  A
    null text counts as empty.  Repeated rows give equal examples, an empty table none; other columns are ignored.
    """
    first, second, keep, order = draws(seed, 4)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_units", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("n_units") == 0) | marked | (keep % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    cuts = [F.pmod(h, F.col("n_units") + 1) for h in (first, second)]
    rows = rows.select("*", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    counted = lambda n: F.concat(F.lit(f"((?:{UNIT}){{"), n, F.lit("}+)"))
    pattern = F.concat(F.lit("(?s)\\A"), counted(F.col("a")), counted(F.col("b") - F.col("a")), F.lit("(.*)"))
    replacement = F.when(F.col("form") == "psm", FORMS["psm"][0]).otherwise(FORMS["spm"][0])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, replacement))
    rows = rows.select("doc_id", "n_units", "form", output.alias("output"))
    after = lambda mark: F.instr("output", mark) + len(mark)
    prefix_end = F.when(F.col("form") == "psm", F.instr("output", SUFFIX)).when(F.col("form") == "spm", F.instr("output", MIDDLE))
    middle = F.when(F.col("form") != "plain", F.length("output") + 1 - after(MIDDLE))
    return rows.select(
        "doc_id",
        "n_units",
        "form",
        (prefix_end - after(PREFIX)).cast("long").alias("prefix_chars"),
        middle.cast("long").alias("middle_chars"),
        "output",
    )


def restored_text(form: Column, output: Column) -> Column:
    """The text that an example was made from."""
    undone = [F.when(form == name, F.regexp_replace(output, F.lit(pattern), F.lit(order))) for name, (_, pattern, order) in FORMS.items()]
    return F.coalesce(*undone, output)
