"""Finding secrets in text: known forms by pattern, unknown ones by how random they look.

Everything runs as column expressions.  A string that no pattern names is judged by three tests on
its characters: how evenly they use the alphabet of the inferred encoding, how often the kind of
character changes (runs), and whether neighbouring characters correlate.  The null hypothesis is an
ordinary identifier or word; a false-discovery threshold, weighted by length, decides which strings
are reported.  Strings under 12 characters are not judged: even random ones say too little.  It is set for each family of candidates
on its own, so that the many long words of a corpus do not raise the bar for long keys with digits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.rows import text_hash
from frostline.sources.tables import shared_work_dir

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+"
#: In the order in which spans with the same start are listed.
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": CANDIDATE}
MIN_ASSIGNED = 12
#: Characters from which on a candidate belongs to the families of long ones.
LONG = 20

#: Encodings in the order in which they are tried, each with the chance that two characters agree in an
#: ordinary string and in a random one, and the chance that a random one goes from letter to digit or back.
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", 0.15, 1 / 16, 0.45),
    ("^[A-Z2-7]+$", 0.075, 1 / 32, 0.30),
    ("^([a-z0-9]+|[A-Z0-9]+)$", 0.07, 1 / 36, 0.40),
    ("", 0.065, 1 / 62, 0.27),
]
#: The chance of such a step between letter and digit in an ordinary string.
TEXT_DIGIT_STEP = 0.05
#: Steps between cases that start no capitalised word, with their chance in an ordinary and in a random string.
CASE_STEP, TEXT_CASE_STEP, RANDOM_CASE_STEP = "[a-z](?=[A-Z])|[A-Z]{2}(?=[a-z])", 0.08, 0.25
#: Standard deviations of lag-one correlation beyond which a string counts as a sequence, not a secret.
MAX_CORRELATION = 3.3


def _matches(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """The matches ``found`` of a pattern in order, each with the length of the text since the match before it."""
    gaps = F.split(text, pattern, -1)
    rows = F.transform(
        F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        lambda x: F.struct(F.lit(kind).alias("kind"), F.length(x.gap).alias("gap"), x.value.alias("value")),
    )
    return F.when(F.size(found) > 0, rows)


def located_matches(docs: DataFrame) -> DataFrame:
    """One row per match with its code-point span, and one row without a kind for each document.

    Candidates carry their ``evidence`` and ``family``.  They are judged where they are found, before any
    shuffle, and their text stays behind.  Documents are told apart by ``doc_id`` and text; repeated rows count once.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array(F.struct(F.lit("").alias("kind"), F.lit(0).alias("gap"), F.lit("").alias("value")))
    # Matches are columns of their own, so that each pattern is searched once and not at every mention.
    searched = docs.select("doc_id", text_hash().alias("text_hash"), text.alias("text"), *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()))
    per_kind = searched.select("doc_id", "text_hash", F.array(none, *(_matches(F.col("text"), F.col(k), p, k) for k, p in PATTERNS.items())).alias("found"))
    value, kind = F.col("value"), F.col("kind")
    matches = (
        # Outer, since else a filter for empty arrays is put before it, which searches every text again.
        per_kind.select("doc_id", "text_hash", F.explode_outer("found").alias("found"))
        .select("doc_id", "text_hash", F.posexplode("found").alias("n", "match"))
        .select("doc_id", "text_hash", "n", "match.*")
        .select(
            "doc_id",
            "text_hash",
            "n",
            "kind",
            "gap",
            F.length("value").alias("length"),
            F.when(kind == "random", randomness(value)).alias("evidence"),
            F.when(kind == "random", family(value)).alias("family"),
            ((kind != "assign") | (F.length(F.regexp_extract(value, ASSIGN, 2)) >= MIN_ASSIGNED)).alias("counts"),
        )
        .repartition("doc_id", "text_hash")
        .distinct()
    )
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    located = matches.select("doc_id", "text_hash", "kind", (end - F.col("length")).alias("start"), end.alias("end"), "evidence", "family", "counts")
    return located.where("counts").drop("counts")


def _ratio(hits: Column, tries: Column, ordinary: Column | float, random: Column | float) -> Column:
    """How much likelier (as a logarithm) so many hits are in a random string than in an ordinary one."""
    ordinary, random = (x if isinstance(x, Column) else F.lit(x) for x in (ordinary, random))
    return hits * F.log(random / ordinary) + (tries - hits) * F.log((1 - random) / (1 - ordinary))


def randomness(value: Column) -> Column:
    """The logarithm of how much likelier ``value`` is as a random string of its encoding than as an ordinary one.

    Adds up how evenly it uses its alphabet (pairs of equal characters, which is the chi-squared statistic
    but for constants) and its runs of digits, upper and lower case.  An ordinary string reaches ``x`` with a
    chance of at most ``exp(-x)``.  0 when nothing speaks for randomness, and for sequences, whose neighbouring
    characters correlate.
    """
    n = F.length(value)

    def of_encoding(column: int) -> Column:
        found = F.lit(ENCODINGS[-1][column])
        for encoding in reversed(ENCODINGS[:-1]):
            found = F.when(value.rlike(encoding[0]), encoding[column]).otherwise(found)
        return found

    chars = F.split(value, "")
    counts = F.transform(F.array_distinct(chars), lambda c: (n - F.length(F.replace(value, c))).cast("double"))
    agreeing = F.aggregate(counts, F.lit(0.0), lambda total, k: total + k * (k - 1) / 2)
    # Pairs overlap, so their number is taken as a Poisson count.
    uniformity = agreeing * F.log(of_encoding(2) / of_encoding(1)) + (of_encoding(1) - of_encoding(2)) * n * (n - 1) / 2

    digit_steps = F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"))
    runs = _ratio(digit_steps, n - 1, TEXT_DIGIT_STEP, of_encoding(3))
    mixed = value.rlike("[a-z]") & value.rlike("[A-Z]")
    runs += F.when(mixed, _ratio(F.regexp_count(value, F.lit(CASE_STEP)), n - 1, TEXT_CASE_STEP, RANDOM_CASE_STEP)).otherwise(0.0)

    # Sums over the whole string stand outside the lambdas, which would else compute them for every character.
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    sum_of = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x)
    total, squares = sum_of(codes), sum_of(F.transform(codes, lambda x: x * x))
    products = sum_of(F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda x, y: x * y))
    mean, ends = total / n, F.element_at(codes, 1) + F.element_at(codes, -1)
    spread = squares - total * mean
    lagged = products - mean * (2 * total - ends) + (n - 1) * mean * mean
    sequence = (F.size(F.array_distinct(chars)) == 1) | (F.abs(lagged) * F.sqrt(n.cast("double")) > MAX_CORRELATION * spread)
    return F.when(sequence, 0.0).otherwise(F.greatest(F.lit(0.0), uniformity + runs))


def family(value: Column) -> Column:
    """0 to 3: whether a candidate is long, and whether it has digits."""
    return F.when(F.length(value) >= LONG, 2).otherwise(0) + F.when(value.rlike("[0-9]"), 1).otherwise(0)


def discovery_thresholds(scored: DataFrame, rate: float) -> dict[int, float]:
    """By family, the evidence from which on candidates count as found, at a false-discovery rate of ``rate``.

    The step-up rule of Benjamini and Hochberg over counts in steps of 0.05 of the evidence, at most
    2,000 rows a family whatever the number of candidates.  Infinite when no candidate qualifies.
    """
    steps = scored.groupBy("family", F.least(F.floor(F.col("evidence") * 20), F.lit(2000)).alias("step")).count().collect()
    thresholds = {}
    for kind in {r["family"] for r in steps}:
        own = sorted((r for r in steps if r["family"] == kind), key=lambda r: -r["step"])
        total, above, thresholds[kind] = sum(r["count"] for r in own), 0, float("inf")
        for row in own:
            above += row["count"]
            evidence = row["step"] / 20
            if math.exp(-evidence) <= rate * above / total:
                thresholds[kind] = evidence
    return thresholds


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """All secrets of each document: ``doc_id``, ``text_hash`` and ``spans``, an array of (start, rank, kind, end).

    Spans count code points, the end exclusive, and are sorted by start, then by the order of
    ``PATTERNS``.  ``assign``, ``access`` and ``hex`` are pattern matches; ``random`` spans pass the
    randomness tests and overlap none of the others.

    A null or empty text has no secrets.  Each distinct pair of ``doc_id`` (null included) and text gives
    one row.  An empty table gives an empty result; other columns are ignored.
    """
    shared_work_dir(docs.sparkSession)
    listed = located_matches(docs).checkpoint()
    candidates = listed.where("kind = 'random'")
    means = {r["family"]: r["mean"] for r in candidates.groupBy("family").agg(F.avg(F.col("end") - F.col("start")).alias("mean")).collect()}
    of_family = lambda values: F.element_at(F.array(*(F.lit(float(values.get(i, 1.0))) for i in range(4))), F.col("family") + 1)
    # A longer string carries more evidence: its p-value is divided by its length over the mean length.
    weighted = F.greatest(F.lit(0.0), F.col("evidence") + F.log((F.col("end") - F.col("start")) / of_family(means)))
    weighted = F.when(F.col("evidence") > 0, weighted).otherwise(0.0)
    thresholds = discovery_thresholds(candidates.select("family", weighted.alias("evidence")), rate)

    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    known = F.col("kind").isin("assign", "access", "hex")
    before = F.max(F.when(known, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    alone = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    found = known | ((F.col("kind") == "random") & (weighted >= of_family(thresholds)) & alone)
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    return (
        listed.select("doc_id", "text_hash", "kind", "start", "end", found.alias("found"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.when(F.col("found"), F.struct("start", rank.alias("rank"), "kind", "end")))).alias("spans"))
    )


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact_secrets(docs: DataFrame, rate: float = 0.01, mark: str = "<secret>") -> DataFrame:
    """The documents with every secret replaced by ``mark``; other columns and texts are unchanged.

    Each text is shuffled once, to meet its spans, and taken apart into characters only after that.
    """
    found = find_secrets(docs, rate).where(F.size("spans") > 0)
    ends = F.transform("spans", lambda s: s.end)
    # A span inside an earlier one is covered by it.
    outer = F.filter("spans", lambda s, i: (i == 0) | (F.array_max(F.slice(ends, 1, F.greatest(i, F.lit(1)))) <= s.start))
    spans = found.select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text_hash"), outer.alias("__spans"))
    same = docs["doc_id"].eqNullSafe(spans["__doc"]) & (text_hash() == spans["__text_hash"])
    pieces = F.transform(
        F.sequence(F.lit(0), F.size("__spans")),
        lambda i: F.slice(
            "__chars",
            F.coalesce(F.get("__spans.end", i - 1), F.lit(0)) + 1,
            F.coalesce(F.get("__spans.start", i), F.size("__chars")) - F.coalesce(F.get("__spans.end", i - 1), F.lit(0)),
        ),
    )
    redacted = F.array_join(F.transform(pieces, lambda p: F.array_join(p, "")), mark)
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(redacted).alias("text")
    return (
        docs.join(spans, same, "left")
        .withColumn("__chars", F.when(F.col("__spans").isNotNull(), F.split("text", "")))
        .select(*(text if c == "text" else docs[c] for c in docs.columns))
    )
