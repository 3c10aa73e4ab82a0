"""Document quality from random-indexing word vectors and a small neural network.

Every word has its own sparse index vector, drawn from its hash.  Next to it, its
word vector holds the mean of the index vectors that its neighbours have
anywhere in the corpus, those on the left and right told apart.  Words rarer
than one in ``COMMON`` have the index vector only, so at most ``COMMON`` words
have contexts to keep, whatever the size of the corpus.

A document is the mean of its words' vectors, with three figures on repetition
and length.  A two-layer network, written in NumPy, scores it, and a
temperature fitted on rows that the network has not seen calibrates the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import small_side, stored
from statframe.llm.words import Words, chunks, find_words, mix

SIZE, NONZERO = 64, 4
COMMON = 20_000
TRAINING_ROWS = 20_000
BATCH_ROWS = 256


def index_vectors(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The places and signs of each word's few entries, read from the bits of its hash."""
    bits = hashes.view(np.int64)
    return [((bits >> 7 * k) & (SIZE - 1), 1.0 - 2 * ((bits >> (7 * k + 6)) & 1)) for k in range(NONZERO)]


class WordContexts(NamedTuple):
    words: np.ndarray  # sorted hashes of the common words
    means: np.ndarray  # one row of SIZE for each


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted ``known`` ones; -1 if it doesn't."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _same_document(words: Words) -> np.ndarray:
    """For each word but the first, whether the word before it is in the same document."""
    inner = np.ones(len(words.hashes) + 1, bool)
    inner[words.first] = False
    return inner[1:-1]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in chunks(batches):
        words, counts = np.unique(find_words(rows.column("text")).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def common_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that are at least one in ``COMMON`` of all words; there are ``COMMON`` at most."""
    counts = stored(texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return np.sort(counts.filter(F.col("n") * COMMON >= total).select("word").toArrow().column("word").to_numpy().view(np.uint64))


_SUMS = [f"s{i}" for i in range(SIZE + 1)]


def word_contexts(texts: DataFrame) -> WordContexts:
    """Contexts of the common words, from every text."""
    common = common_words(texts)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the neighbours' index vectors over all of a task's texts."""
        total, count = np.zeros(len(common) * SIZE), np.zeros(len(common))
        for rows in chunks(batches):
            words = find_words(rows.column("text"))
            place, inner = _places(common, words.hashes), _same_document(words)
            for word, neighbour, shift in ((place[:-1], words.hashes[1:], 0), (place[1:], words.hashes[:-1], 1)):
                used = inner & (word >= 0)
                for entry, sign in index_vectors(neighbour[used]):
                    total += np.bincount(word[used] * SIZE + (entry + shift) % SIZE, sign, len(total))
            count += np.bincount(place[place >= 0], minlength=len(common))
        used = np.flatnonzero(count)
        table = np.column_stack([total.reshape(-1, SIZE), count])[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in np.ascontiguousarray(table.T)]], names=["word", *_SUMS])

    means = np.zeros((len(common), SIZE), np.float32)
    if len(common):
        parts = texts.select("text").mapInArrow(sums, "word long, " + ", ".join(f"{c} double" for c in _SUMS))
        table = parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in _SUMS]).toArrow()
        values = np.column_stack([table.column(c).to_numpy() for c in _SUMS])
        means[table.column("word").to_numpy()] = values[:, :-1] / values[:, -1:]
    return WordContexts(common, means)


def document_features(texts: pa.Array, contexts: WordContexts) -> np.ndarray:
    """One row of features per text; a text without words has zeros."""
    words = find_words(texts)
    sizes, hashes = np.diff(words.first), words.hashes
    row, known = np.repeat(np.arange(len(sizes)), sizes), _places(contexts.words, hashes)
    own = np.zeros(len(sizes) * SIZE)
    for entry, sign in index_vectors(hashes):
        own += np.bincount(row * SIZE + entry, sign, len(own))

    around = np.zeros((len(sizes), SIZE))
    if (known >= 0).any():
        pairs, times = np.unique((row * len(contexts.words) + known)[known >= 0], return_counts=True)
        document, word = np.divmod(pairs, len(contexts.words))
        first = np.flatnonzero(np.diff(document, prepend=-1))
        around[document[first]] = np.add.reduceat(contexts.means[word] * times[:, None].astype(np.float32), first)

    _, example, times = np.unique(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    repeated = np.bincount(row[example], times.astype(float) ** 2, len(sizes))
    again = _same_document(words) & (hashes[1:] == hashes[:-1]) if len(hashes) else np.zeros(0, bool)
    stutter = np.bincount(row[1:][again], minlength=len(sizes))
    n = np.maximum(sizes, 1)
    return np.column_stack([own.reshape(-1, SIZE) / n[:, None], around / n[:, None], repeated / n**2.0, stutter / n, np.log1p(sizes) / 10])


class Network:
    """Two layers, trained by Adam on part of the rows and calibrated on the others."""

    HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 64, 3e-3, 1e-3

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        self.constant = float(labels.mean()) if len(labels) else 0.5
        self.trained = 0 < self.constant < 1 and len(labels) >= 10
        if not self.trained:
            return
        random = np.random.default_rng(seed)
        held = random.permutation(len(labels)) < len(labels) // 5
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        inputs, targets = (features[~held] - self.mean) / self.spread, labels[~held]
        self.weights = [random.standard_normal((inputs.shape[1], self.HIDDEN)) * np.sqrt(2 / inputs.shape[1]), np.zeros(self.HIDDEN), random.standard_normal(self.HIDDEN) * 0.1, np.zeros(1)]
        self.temperature = 1.0
        self._train(inputs, targets, random)
        logits, answers = self._logits(features[held]), labels[held]
        tried = np.exp(np.linspace(-2, 3, 101))
        losses = [np.mean(np.logaddexp(0, logits / t) - answers * logits / t) for t in tried]
        self.temperature = float(tried[int(np.argmin(losses))])

    def _train(self, inputs: np.ndarray, targets: np.ndarray, random: np.random.Generator) -> None:
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(self.EPOCHS):
            order = random.permutation(len(targets))
            for at in range(0, len(order), self.BATCH):
                x, y = inputs[order[at : at + self.BATCH]], targets[order[at : at + self.BATCH]]
                hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -50, 50))) - y) / len(y)
                back = np.outer(error, self.weights[2]) * (hidden > 0)
                slopes = [x.T @ back + self.DECAY * self.weights[0], back.sum(axis=0), hidden.T @ error + self.DECAY * self.weights[2], error.sum(keepdims=True)]
                step += 1
                for w, m, v, slope in zip(self.weights, first, second, slopes, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    w -= self.RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.mean) / self.spread @ self.weights[0] + self.weights[1], 0)
        return hidden @ self.weights[2] + self.weights[3]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1; without both labels to learn from, their mean."""
        if not self.trained:
            return np.full(len(features), self.constant)
        return 1 / (1 + np.exp(-np.clip(self._logits(features) / self.temperature, -50, 50)))


def _small_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in chunks(batches):
        for at in range(0, rows.num_rows, BATCH_ROWS):
            yield rows.slice(at, BATCH_ROWS)


def quality_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1: how likely the text is of label 1.

    ``labels`` has doc_id and quality (0, 1 or null).  At most
    ``TRAINING_ROWS`` labelled documents for which ``learn_from`` holds, picked
    by a hash of their id, train the network; the word vectors take in every
    text.  Only ``text`` enters a score.  Null and empty texts are scored too,
    as texts of no words.  All columns and repeated rows are kept; a column
    named ``score`` is replaced.
    """
    contexts = word_contexts(documents)
    usable = labels.filter("quality in (0, 1)").filter(F.lit(True) if learn_from is None else learn_from)
    chosen = usable.select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _small_slices(batches):
            features = document_features(rows.column("text"), contexts).astype("<f4")
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array([x.tobytes() for x in features], pa.binary())], names=["doc_id", "quality", "features"])

    joined = documents.select("doc_id", "text").join(small_side(chosen), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    sample = joined.mapInArrow(featured, "doc_id long, quality int, features binary").toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(sample.column("features").to_pylist()), "<f4").astype(float).reshape(sample.num_rows, 2 * SIZE + 3)
    network = Network(features, sample.column("quality").to_numpy().astype(float))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _small_slices(batches):
            scores = network.scores(document_features(rows.column("text"), contexts))
            kept = [c for c in rows.schema.names if c != "score"]
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(scores, pa.float64())], names=[*kept, "score"])

    kept = documents.drop("score")
    return kept.mapInArrow(scored, type(kept.schema)([*kept.schema.fields]).add("score", "double"))
