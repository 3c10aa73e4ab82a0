"""Importance resampling: draw the documents whose words look most like a target corpus.

A ``tokenizers`` Split, which needs no training, gives the places of all words
of a text with A-Z in lower case.  Each run of consecutive words, a pair of
places, falls into a bucket by the CRC-32 of its bytes.  Histograms of both
corpora give every bucket a gain, the scaled log ratio of its smoothed shares,
and a document's weight is the mean gain of its runs.  Gumbel noise keyed by
``doc_id`` then turns "the highest scores" into a draw without replacement with
chances in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from statframe.llm.tables import numbered, stored
from statframe.llm.words import chunks

_SIGNS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_BETWEEN_WORDS = re.compile(f"[{_SIGNS}]+".encode())
SLICE_BYTES = 1 << 20
_LONG = 64  # bytes of a range that are worked on together with other ranges
SCALE = 1000  # gains, weights and scores are whole thousandths


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def _kind(buckets: int) -> np.dtype:
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


@cache
def _splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(f"[^{_SIGNS}]+"), "removed", invert=True)


def word_places(text: bytes) -> np.ndarray:
    """First byte and end of each word, one after the other."""
    whole = PreTokenizedString(text.decode())
    _splitter().pre_tokenize(whole)
    return np.fromiter(chain.from_iterable(place for _, place, _ in whole.get_splits("original", "byte")), np.int64)


def slices(text: bytes, longest: int) -> Iterator[tuple[bytes, np.ndarray, int]]:
    """A text in slices of about ``SLICE_BYTES`` cut between words: its bytes, word places, and words seen before.

    The last ``longest - 1`` words of a slice are seen again with the next, so
    that every run of words lies in a slice.
    """
    start = seen = 0
    last_words = b""
    while start < len(text):
        cut = _BETWEEN_WORDS.search(text, start + SLICE_BYTES)
        end = cut.end() if cut else len(text)
        part = last_words + text[start:end]
        places = word_places(part)
        yield part, places, seen
        seen = min(longest - 1, len(places) // 2)
        last_words = part[places[-2 * seen] :] if seen else b""
        start = end


def crc32s(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each range of bytes; all ranges advance together, byte by byte."""
    sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    size = ends - starts
    rows = np.argsort(-size, kind="stable")  # longest first, so that those still open are the first ones
    open_at = np.searchsorted(-size[rows], -np.arange(min(size.max(initial=0), _LONG)), "left")
    first, run = starts[rows], sums.copy()
    for step, count in enumerate(open_at.tolist()):
        run[:count] = _TABLE[(run[:count] ^ data[first[:count] + step]) & 0xFF] ^ (run[:count] >> 8)
    sums[rows] = ~run
    for row in np.flatnonzero(size > _LONG).tolist():
        sums[row] = crc32(data[starts[row] : ends[row]].tobytes())
    return sums


def run_buckets(texts: Sequence[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; the buckets of all runs of 1 to ``longest`` words, text by text; the text of each."""
    parts, starts, ends, owners = [], [], [], []
    words, before = np.zeros(len(texts), np.int64), 0
    for row, text in enumerate(texts):
        text = text.lower()  # of bytes: changes A-Z only
        if longest > 1:
            text = _BETWEEN_WORDS.sub(b" ", text)
        for part, places, seen in slices(text, longest):
            first, end = places[::2] + before, places[1::2] + before
            for n in range(1, longest + 1):
                new = max(seen - n + 1, 0)  # earlier runs lie in the slice before
                starts.append(first[new : max(len(first) - n + 1, 0)])
                ends.append(end[new + n - 1 :])
                owners.append(np.full(len(ends[-1]), row))
            words[row] += len(first) - seen
            before += len(part)
            parts.append(part)
    none = np.zeros(0, np.int64)
    sums = crc32s(np.frombuffer(b"".join(parts), np.uint8), np.concatenate([none, *starts]), np.concatenate([none, *ends]))
    return words, sums % np.uint32(buckets), np.concatenate([none, *owners])


def bucketed(documents: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Per row: doc_id, n_words, and the buckets of its runs as unsigned numbers side by side."""
    kind = _kind(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            texts = [t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()]
            words, found, owners = run_buckets(texts, longest, buckets)
            bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
            found = found.astype(kind)
            runs = pa.array([found[a:b].tobytes() for a, b in pairwise(bounds.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(words), runs], names=["doc_id", "n_words", "buckets"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_words long, buckets binary")


def histogram(rows: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; tasks count their own rows, so ``buckets`` numbers a task are moved."""
    kind = _kind(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("buckets").to_pylist()), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratio of each bucket's share in the target and in the corpus, one occurrence added to each bucket."""
    spaces = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + spaces, int(target.sum()) + spaces
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise keyed by ``doc_id``, in whole thousandths."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((draw + F.lit(0.5)) / F.lit(float(1 << 32)))))


def importance_sample(documents: DataFrame, target: DataFrame, *, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, preferring those like ``target``.

    Returns one row per row of ``documents``: doc_id, n_words, n_features (its
    runs), weight, score and rank (from 1 by falling score, ties to the smaller
    ``doc_id``; null if not drawn).  ``documents`` needs ``doc_id`` and
    ``text``, ``target`` needs ``text``; other columns are not looked at.

    A null or empty text has no words, weight 0 and is drawn only if
    ``least_words`` is 0.  Repeated rows are drawn one by one; rows without an
    id share one noise value and come last among equal scores.  Without
    any target text, all gains favour the corpus' rare words.
    """
    rows = stored(bucketed(documents, longest, buckets), "word-buckets", "zstd")
    gain = gains(histogram(rows, buckets), histogram(bucketed(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets), buckets))
    kind = _kind(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(b, kind) for b in batch.column("buckets").to_pylist()]
            sizes = [len(r) for r in runs]
            weights = [int(gain[r].sum()) // max(len(r), 1) for r in runs]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    weighed = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumns({"score": F.col("weight") + _noise(seed), "_short": F.col("n_words") < least_words, "_row": F.monotonically_increasing_id()})
    placed = numbered(scored, [F.col("_short"), F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("_row")], "_drawn", "scores")
    drawn = placed.filter(~F.col("_short")).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("_drawn") < drawn, F.col("_drawn") + 1)).drop("_short", "_row", "_drawn")


def drawn_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` was drawn."""
    return documents.join(sample.filter("rank is not null").select("doc_id"), "doc_id", "left_semi")
