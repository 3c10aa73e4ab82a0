"""Benchmark passages inside documents, by a prefix-filtered set join.

An item's windows are its runs of ``length`` consecutive words (a shorter item
is one window).  A window counts as found only if all of its words stand in the
document in a row, so its prefix need hold one word: the rarest one, by the
benchmark's own counts, longer words first among equals.

1. Each document is split into words once.  Where a prefix word stands, its
   surroundings, just wide enough for any window around it, are kept.
2. Surroundings are joined with the windows by that word.  Position and length
   say where in them the window would have to lie.
3. The words there must equal the window's.

Prefix words are looked up in blocks of bounded size, each block in one pass
over the documents.  Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import small_side, stored

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PREFIX_WORDS = 20_000  # looked up in one pass


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; the first and last may be empty."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), SEPARATORS)


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows: ``phrase``, its ``size``, the ``items`` it is from, its rarest ``word`` and that word's place ``at``."""
    items = benchmark.select("item_id", F.filter(words_of(F.col("text")), lambda w: w != "").alias("words")).filter("size(words) > 0")
    counts = items.select(F.explode("words").alias("word")).groupBy("word").count()
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, length))).alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    ranked = windows.select("window", "items", F.posexplode("window").alias("at", "word")).join(counts, "word")
    rarest = F.min(F.struct("count", (-F.length("word")).alias("shorter"), "word", "at")).alias("rarest")
    return ranked.groupBy("window").agg(F.first("items").alias("items"), rarest).select(
        F.array_join("window", " ").alias("phrase"), F.size("window").alias("size"), "items", "rarest.word", "rarest.at"
    )


def _surroundings(word: Column, place: Column, length: int) -> Column:
    """The words around ``place`` (from 0) that a window over it can have; ``first`` (from 1) is where they begin."""
    first = F.greatest(place - length + 2, F.lit(1))
    return F.struct(place.alias("place"), word.alias("word"), first.alias("first"), F.slice("words", first, 2 * length - 1).alias("near"))


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items and contaminated.

    ``n_hit`` counts the words that lie in any found window, and ``items`` lists
    the items of found windows as sorted strings.  Null, empty and wordless
    texts have no words and no hits.  Items that are null or wordless are never
    found; an item id that several rows share counts once, and a null id is
    not listed.  ``doc_id`` must be unique; other columns are left out.
    """
    windows = stored(item_windows(benchmark, length), "item-windows")
    prefixes = [r["word"] for r in windows.select("word").distinct().sort("word").toLocalIterator()]
    split = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    ends = F.when(F.element_at("words", 1) == "", 1).otherwise(0) + F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)

    found, sizes = None, None
    for at in range(0, max(len(prefixes), 1), PREFIX_WORDS):
        block = prefixes[at : at + PREFIX_WORDS]
        around = F.transform("words", lambda w, i: F.when(w.isin(block), _surroundings(w, i, length)))
        seen = stored(split.select("doc_id", (F.size("words") - ends).alias("n_words"), F.filter(around, lambda x: x.isNotNull()).alias("around")), "surroundings")
        sizes = seen.select("doc_id", "n_words") if sizes is None else sizes
        rows = seen.select("doc_id", F.inline("around"))
        # A window that starts before the surroundings would start before the document.
        start = F.col("place") - F.col("at") + 1
        inside = start >= F.col("first")
        passage = F.array_join(F.slice("near", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("size")), " ")
        hits = rows.join(small_side(windows), "word").filter(inside & (passage == F.col("phrase"))).select("doc_id", start.alias("start"), (start + F.col("size")).alias("end"), "items")
        found = hits if found is None else found.unionByName(hits)

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))).alias("words"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        ),
    )["words"]
    per_document = found.groupBy("doc_id").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    none = F.array().cast("array<string>")
    return sizes.join(per_document, "doc_id", "left").select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.coalesce("items", none).alias("items"), (hit > 0).alias("contaminated"))
