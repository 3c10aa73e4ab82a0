"""Groups of spelling variants: words one letter apart, found by pivotal grams.

Pairs of neighbouring letters are ordered by rarity.  If two words are one edit
apart, a letter pair of the one survives in the other, and it suffices to look at
few of them: the two cheapest disjoint pairs of a word (its pivots, one of which
an edit must spare) against the rarest pairs of the other (its gram prefix).

A match must also agree in place, and since there is one edit only, in all
letters on one side of the surviving pair and in half of those on the other.
All of this goes into the join key, so that common letter pairs make no large
groups; what the join then finds is verified by edit distance.

All joins are by sorting.  Spark judges a side by the size of the word table it
comes from, though a word has dozens of keys, and would broadcast them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 4  # shorter words have fewer than the three letter pairs that a gram prefix needs
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and its occurrences ``n``: maximal runs of letters of all texts, with A-Z in lower case."""
    words = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    as_written = documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return as_written.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def gram_prefix(word: str, counts: Mapping[str, int]) -> list[int]:
    """Places of the three rarest letter pairs, and of further ones equal to the third."""
    ranked = sorted((counts[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    return sorted(i for count, pair, i in ranked if (count, pair) <= ranked[2][:2])


def pivots(word: str, places: list[int], counts: Mapping[str, int]) -> tuple[int, int]:
    """The two letter pairs at ``places`` (ascending) that do not overlap and are rarest together.

    For each place, the best partner is the rarest pair that ends before it,
    which is carried along.
    """
    best, partner, behind = (float("inf"), 0, 0), (float("inf"), 0), 0
    for i in places:
        while places[behind] <= i - 2:
            partner = min(partner, (counts[word[places[behind] : places[behind] + 2]], places[behind]))
            behind += 1
        best = min(best, (partner[0] + counts[word[i : i + 2]], partner[1], i))
    return best[1:]


def _equal_parts(length: int, place: int) -> tuple[tuple[int, int], ...]:
    """What one edit may leave as it is in a word whose letter pair at ``place`` survives.

    Each (a, b) stands for the letters before ``a`` and those from ``b`` on.
    The first two cover all edits behind the pair, the last two those before it.
    """
    behind, before = (place + 2 + length) // 2, place // 2
    return (behind, length), (place + 2, behind), (0, before), (before, place)


def indexed_keys(word: str, places: list[int]) -> list[str]:
    """Keys under which a word is found by its gram prefix."""
    return [f"{len(word)} {i} {k} {word[:a]}|{word[b:]}" for i in places for k, (a, b) in enumerate(_equal_parts(len(word), i))]


def searched_keys(word: str, places: tuple[int, int]) -> list[str]:
    """Keys of all words that are as long, or one letter longer or shorter, and may hold one of the pivots."""
    keys = []
    for place in places:
        for longer in (-1, 0, 1):
            length = len(word) + longer
            for k in range(4):
                i = place if k < 2 else place + longer  # letters lost or gained before the pair move it
                if i >= 0:
                    a, b = _equal_parts(length, i)[k]
                    if b >= longer:
                        keys.append(f"{length} {i} {k} {word[:a]}|{word[b - longer:]}")
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one inserted, deleted or replaced letter apart, in both orders.

    ``words`` has distinct ``word`` values of ``LEAST_LETTERS`` letters or more
    and their ``n``.  Returns ``word``, ``near`` and ``near_n``.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    # At most 90 * 90 letter pairs, however many words there are.
    counts = {r["pair"]: r["count"] for r in words.select(pair.alias("pair")).groupBy("pair").count().collect()}

    def keyed(search: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, keys = [], []
                for number, word in enumerate(batch.column("word").to_pylist()):
                    prefix = gram_prefix(word, counts)
                    made = searched_keys(word, pivots(word, prefix, counts)) if search else indexed_keys(word, prefix)
                    row += [number] * len(made)
                    keys += made
                kept = batch.take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(keys, pa.string())], names=["word", "n", "key"])

        return words.select("word", "n").mapInArrow(run, "word string, n long, key string").withColumn("key", F.xxhash64("key"))

    left, right = keyed(False), keyed(True).toDF("other", "other_n", "key")
    found = left.join(right.hint("merge"), "key").filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    both = found.select("word", F.col("other").alias("near"), F.col("other_n").alias("near_n"))
    return both.union(found.select("other", "word", "n")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word reached by following ``form``; there must be no circle.

    Each round doubles the number of steps followed, until nothing changes.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(documents: DataFrame, *, least_letters: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """For each word of a corpus, the form it is probably a variant of.

    A word's ``form`` is its most frequent near word (ties: the smallest in
    code-point order) if that occurs ``dominance`` times (2 or more) as often; ``root``
    follows forms to the last one.  Returns word, form, root, n, n_near and
    form_n.  A word without a form is its own root.

    Only ``text`` is read, so ids may be null or repeated; repeated rows count
    each time, and null texts have no words.  Words are runs of the letters
    A-Z, a-z and U+00C0 to U+00FF, of which there are ``least_letters`` (4 or more).
    """
    if least_letters < LEAST_LETTERS or dominance < 2:
        raise ValueError(f"least_letters must be {LEAST_LETTERS} or more, dominance 2 or more")
    words = stored(word_counts(documents, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = words.join(near.hint("merge"), "word", "left").withColumn("is_variant", -F.col("best.less") >= dominance * F.col("n"))
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_variant"), F.col("best.near")).alias("form"), F.when(F.col("is_variant"), -F.col("best.less")).alias("form_n"))
    judged = stored(judged, "spelling-forms")
    rooted = judged.join(roots(judged.filter("form is not null")).hint("merge"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
