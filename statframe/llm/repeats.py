"""Removal of passages that repeat anywhere in the corpus, by seed and extend.

A window is ``length`` consecutive words.  Of each distinct window only the
earliest occurrence stays (smaller document id, then earlier start); every word
that a later occurrence covers is removed.

1. Seeds are hashes of 8 consecutive words.  Winnowing picks the smallest seed
   of each window as its anchor, so equal windows have equal anchors, and only
   about one seed in seven is kept.
2. Anchors are joined by seed.  Each is extended both ways to its passage: the
   words of all windows that it anchors.  Of equal passages only the first stays.
3. Where different passages share a seed, their first occurrences are compared
   window by window, so repeats that end inside a passage are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import small_side, stored
from statframe.llm.words import chunks, find_words, ngram_hashes, range_hashes

SEED_WORDS = 8


def anchors(hashes: np.ndarray, first: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of all windows inside the documents ``first[d]:first[d + 1]``.

    ``windows`` counts the consecutive windows, from ``start`` on, that share
    the anchor.  Of equal seeds in a window the leftmost is the anchor.
    """
    seeds = ngram_hashes(hashes, SEED_WORDS)
    span = length - SEED_WORDS + 1  # seeds in a window
    place, covered = np.arange(len(seeds)), 1
    while covered < span:  # leftmost smallest seed of ever wider ranges
        step = min(covered, span - covered)
        left, right = place[: len(place) - step], place[step:]
        place, covered = np.where(seeds[left] <= seeds[right], left, right), covered + step

    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.arange(len(place))
    starts = starts[starts + length <= first[document[starts] + 1]] if len(place) else starts
    anchor = place[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    cut = np.flatnonzero(new)
    windows = np.diff(np.append(cut, len(starts)))
    begin, anchor = starts[cut], anchor[cut]
    passage = range_hashes(hashes, begin, begin + windows + length - 1) + (anchor - begin).astype(np.uint64)
    row = document[begin] if len(begin) else begin
    return {"row": row, "start": begin - first[row], "windows": windows, "seed": seeds[anchor].view(np.int64), "passage": passage.view(np.int64)}


def _merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Disjoint ranges, in order, that cover what the given ranges cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return np.stack([starts[new], np.append(reach[:-1][new[1:]], reach[-1])], axis=1)


def without_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """Remove from each text the words of windows that occur earlier in the corpus.

    Returns doc_id, text (the words that stay, joined by single spaces),
    n_words (of the given text) and n_removed.  Words are separated by ASCII
    blanks and compared exactly.  A null text has no words, and texts shorter
    than a window stay whole.  ``doc_id`` must be unique and not null; other
    columns are left out.
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be at least {SEED_WORDS}")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            words = find_words(rows.column("text"))
            found = anchors(words.hashes, words.first, length)
            ids = rows.column("doc_id").take(pa.array(found["row"]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found["start"], pa.int32()), pa.array(found["windows"], pa.int32()), pa.array(found["seed"]), pa.array(found["passage"])],
                names=["doc_id", "start", "windows", "seed", "passage"],
            )

    every = stored(texts.mapInArrow(find_anchors, "doc_id long, start int, windows int, seed long, passage long"), "anchors")
    seeds = every.groupBy("seed").agg(F.count("*").alias("n"), (F.min("passage") != F.max("passage")).alias("mixed")).filter("n > 1")
    # Shared seeds grow with the corpus, so they are merged, not broadcast.  Spark splits a hot seed
    # in a join of two tables, but not if one side is still being aggregated.
    seeds = stored(seeds.select("seed", "mixed"), "shared-seeds")
    shared = stored(every.join(seeds.hint("merge"), "seed").drop("seed"), "shared-anchors")
    place = F.struct("doc_id", "start")
    firsts = stored(shared.groupBy("passage").agg(F.min(place).alias("first"), F.max("windows").alias("windows"), F.max("mixed").alias("mixed"), F.count("*").alias("n")), "passages")
    later = shared.join(firsts.filter("n > 1").select("passage", "first"), "passage").filter(place != F.col("first")).select("doc_id", "start", "windows")

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            words = find_words(rows.column("text"))
            spans = rows.column("passages")
            owner = np.repeat(np.arange(rows.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
            packed = spans.flatten().to_numpy()
            begin, count = packed >> 16, packed & 0xFFFF
            row = np.repeat(owner, count)
            start = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
            at = words.first[row] + start
            hashes = range_hashes(words.hashes, at, at + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), pa.array(start, pa.int32()), pa.array(hashes)], names=["doc_id", "start", "window"])

    spans = firsts.filter("mixed").select("first.*", "windows").groupBy("doc_id").agg(F.collect_list(F.expr("shiftleft(cast(start as long), 16) + windows")).alias("passages"))
    compared = stored(texts.join(small_side(stored(spans, "mixed-passages")), "doc_id").mapInArrow(windows_of, "doc_id long, start int, window long"), "windows")
    earliest = stored(compared.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-windows")
    inner = compared.join(earliest, "window").filter(place != F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for packed in rows.column("ranges"):
                values = packed.values.to_numpy()
                out.append(_merged(values >> 16, (values >> 16) + (values & 0xFFFF) + length - 1).ravel().tolist())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(out, pa.list_(pa.int64()))], names=["doc_id", "removed"])

    ranges = later.unionByName(inner).groupBy("doc_id").agg(F.collect_list(F.expr("shiftleft(cast(start as long), 16) + windows")).alias("ranges"))
    removed = stored(ranges.mapInArrow(merge, "doc_id long, removed array<long>"), "removed-ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            kept, before, gone = [], [], []
            for text, ranges in zip(rows.column("text").cast(pa.large_binary()).to_pylist(), rows.column("removed").to_pylist(), strict=True):
                words = (text or b"").split()
                before.append(len(words))
                for a, b in reversed(list(zip((ranges or [])[::2], (ranges or [])[1::2], strict=True))):
                    del words[a:b]
                gone.append(before[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return texts.join(small_side(removed), "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
