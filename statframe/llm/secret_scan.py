"""Secrets in documents: known forms, and other tokens that a battery of randomness tests picks out.

Known forms are found by pattern.  Any other run of 20 or more letters, digits
and base-64 signs is a candidate, with an encoding inferred from its
characters.  Three tests ask how likely written words would look so random:

* uniformity: a chi-squared statistic over the encoding's alphabet, against
  what the uneven letters of written text give;
* runs: changes between lower case, upper case, digits and signs;
* serial correlation: how seldom vowels and consonants take turns.

Fisher's method combines the three p-values.  The Benjamini-Hochberg procedure
then bounds the share of false discoveries, for each band of lengths (20 to 31,
32 to 63, ...) on its own, since long tokens carry more evidence.

Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.llm.tables import small_side, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}", "random": r"[A-Za-z0-9+/_=-]{20,}"}
ASSIGN_LEAST = 8

# Written text: chance that two letters are equal, that the next character is of another class,
# and that a vowel and a consonant stand side by side.
SAME_LETTER, CLASS_CHANGE, ALTERNATION = 0.075, 0.05, 0.5
FALSE_DISCOVERIES = 0.001
_FINE = 100  # steps of -ln(p) by which candidates are counted


def _matches(kind: str) -> Column:
    """The text before each match, and the match; nothing where the pattern isn't found."""
    pattern = KINDS[kind]
    found = F.transform(
        F.arrays_zip(F.split("text", pattern).alias("before"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"), F.regexp_extract_all("text", F.lit(pattern), F.lit(2 if kind == "assign" else 0)).alias("value")),
        lambda m: F.struct(F.length(m["before"]).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["value"]).alias("value"), F.when(F.lit(kind == "random"), m["match"]).alias("token")),
    )
    return F.when(F.col("text").rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull()))


def _at_least(share: Column, chance: float, pairs: Column) -> Column:
    """-ln of a bound on the chance to see this share or more (Chernoff)."""
    x = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.when(share <= chance, 0.0).otherwise(pairs * (x * F.log(x / chance) + (1 - x) * F.log((1 - x) / (1 - chance))))


def randomness(token: Column) -> Column:
    """-ln of the combined p-value that written words look as random as ``token``."""
    size = F.length(token).cast("double")
    alphabet = (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(token.rlike("^([a-z]+|[A-Z]+|[A-Z][a-z]+)$"), 26)
        .when(token.rlike("^[A-Z2-7=]+$"), 32)
        .when(token.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), 36)
        .otherwise(64)
    )
    characters = F.split(token, "")
    counts = F.transform(F.array_distinct(characters), lambda c: F.length(token) - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n.cast("double") * n)
    chi_squared = alphabet / size * squares - size
    expected = alphabet * (1 + (size - 1) * SAME_LETTER) - size
    spread = alphabet * F.sqrt(F.lit(2 * SAME_LETTER) + 4 * size * 0.0015)
    z = F.greatest((expected - chi_squared) / spread, F.lit(0.0))
    uniformity = z * z / 2

    kinds = F.translate(token, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-", "a" * 26 + "A" * 26 + "0" * 10 + "-" * 5)
    # A capital at the start of a word is no change.
    runs = F.length(F.regexp_replace(F.regexp_replace(kinds, "^Aa", "aa"), r"(.)\1*", "x"))
    changes = _at_least((runs - 1) / (size - 1), CLASS_CHANGE, size - 1)

    sounds = F.translate(F.lower(token), "aeiouybcdfghjklmnpqrstvwxz0123456789+/_=-", "v" * 6 + "c" * 20 + "0" * 15)
    alternations = F.length(F.regexp_replace(sounds, "(?=vc|cv)", "#")) - size
    correlation = _at_least(1 - alternations / (size - 1), 1 - ALTERNATION, size - 1)

    total = uniformity + changes + correlation
    combined = total - F.log(1 + total + total * total / 2)
    # Rules, dates and paths: more uneven than any random token.
    return F.when(chi_squared > (alphabet - 1) + 4 * F.sqrt(2.0 * (alphabet - 1)), 0.0).otherwise(combined)


def _discoveries(tokens: DataFrame) -> DataFrame:
    """Candidates that pass the false-discovery bound of their length band."""
    scored = tokens.withColumns({"band": F.floor(F.log2("size")), "score": F.floor(randomness(F.col("token")) * _FINE)})
    scored = stored(scored.drop("token"), "candidates")
    # One row per band and score: how many candidates score as much or more.
    steps = scored.groupBy("band", "score").count()
    down = Window.partitionBy("band").orderBy(F.desc("score"))
    ranked = steps.select("band", "score", F.sum("count").over(down).alias("rank"), F.sum("count").over(Window.partitionBy("band")).alias("all"))
    passed = ranked.filter(F.col("score") / _FINE >= F.log(F.col("all") / F.col("rank")) - math.log(FALSE_DISCOVERIES))
    return scored.join(small_side(passed.groupBy("band").agg(F.min("score").alias("least"))), "band").filter("score >= least")


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document with its ``spans``: kind, start and end, by start and then kind.

    Positions count characters from 0, ends excluded.  Kinds are ``assign`` (a
    named credential with a value of 8 or more characters), ``access`` (an
    access key id), ``hex`` (32 or more hexadecimal digits) and ``random`` (a
    random token that no other span touches).  Null and empty texts have no
    spans.  Repeated rows are scanned one by one; other columns are left out.
    """
    order = list(KINDS)
    scanned = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.monotonically_increasing_id().alias("row"), *[_matches(k).alias(k) for k in order])
    scanned = stored(scanned, "matches")
    parts = [scanned.filter(F.col(k).isNotNull()).select("row", F.lit(i).alias("kind"), F.posexplode(k).alias("place", "m")).select("row", "kind", "place", "m.*") for i, k in enumerate(order)]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    spans = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    spans = stored(spans.filter((F.col("kind") > 0) | (F.col("value") >= ASSIGN_LEAST)).select("row", "kind", "start", "end", "size", "token"), "spans")

    known = spans.filter("kind < 3").select("row", "kind", "start", "end")
    touched = known.select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    free = spans.filter("kind = 3").join(touched, (spans["row"] == touched["row"]) & (F.col("start") < F.col("to")) & (F.col("end") > F.col("from")), "left_anti")
    every = known.unionByName(_discoveries(free).select("row", "kind", "start", "end"))
    listed = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    names = F.array(*[F.lit(k) for k in order])
    found = F.transform("found", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return scanned.select("doc_id", "row").join(listed, "row", "left").select("doc_id", F.coalesce(found, none).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that spans cover replaced by ``mark``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("reach"))

    def step(done: Column, span: Column) -> Column:
        before = F.substr(text, done["reach"] + 1, span["start"] - done["reach"])
        shown = F.when(span["start"] < done["reach"], done["text"]).otherwise(F.concat(done["text"], before, F.lit(mark)))  # overlapping spans are one stretch
        return F.struct(shown.alias("text"), F.greatest(done["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substr(text, done["reach"] + 1, F.length(text).cast("long"))))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
