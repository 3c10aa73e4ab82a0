"""Bulk-synchronous best-fit packing of documents into training sequences.

Documents and gaps are range-sorted by size.  Each round places all pieces of
the next shorter length at once: it sweeps the gaps upwards for successors
(the smallest gaps that are large enough), hands gaps of one size to pieces by
rank, updates the gaps, and repeats.  Opening new sequences only where no gap
is left makes the outcome that of best-fit decreasing.

Pieces of one length are interchangeable, and so are gaps of one size.  A sweep
therefore works on runs of equal sizes, at most one per token of ``capacity``,
and costs the same at every corpus size.  Everything that grows with the corpus
(encoding, sorting, ranking, placing) is spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from statframe.llm.encoding import TextEncoder
from statframe.llm.tables import numbered, small_side, stored
from statframe.llm.words import chunks

PIECES = "doc_id long, piece int, start long, length long, ids binary, nth long"


def _nth_of_length(length: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number each piece among those of its length, going on from the counts in ``seen``, which are updated."""
    order = np.argsort(length, kind="stable")
    ascending = length[order]
    nth = np.empty(len(length), np.int64)
    nth[order] = np.arange(len(length)) - np.searchsorted(ascending, ascending) + seen[ascending]
    seen += np.bincount(length, minlength=len(seen))
    return nth


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut what exceeds ``capacity`` tokens.

    One row per piece: ``piece`` counts from 0, ``start`` is the number of the
    document's ids before it, ``ids`` holds little-endian unsigned 32-bit ids, and
    ``nth`` counts the pieces of its length that its task made before it.  A null
    or empty text gives one piece with the end id only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        seen = np.zeros(capacity + 1, np.int64)
        for rows in chunks(batches):
            ids, offsets = encoder.encode(rows.column("text"), end_id)
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            raw, first = ids.astype("<u4").tobytes(), (offsets[:-1][row] + start) * 4
            cut = [raw[a:b] for a, b in zip(first.tolist(), (first + length * 4).tolist(), strict=True)]
            columns = [rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(cut, pa.binary()), pa.array(_nth_of_length(length, seen))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "nth"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECES)


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Sweep runs of equal lengths into gaps; ``counts`` has the number of pieces per length.

    Returns one row per run placed: the first piece's position among all pieces
    sorted from long to short, the first sequence, the pieces that each
    sequence takes, their offset in it, and their length.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: first sequence, number of sequences
    runs, position, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left, size = counts[length], length
        while left:
            while size <= capacity and not gaps[size]:
                size += 1
            if size <= capacity:
                first, open_now = gaps[size].pop()
            else:  # no gap is large enough: open as many sequences as the rest needs
                size = capacity
                first, open_now = opened, -(-left // (capacity // length))
                opened += open_now
            each = size // length
            full = min(open_now, left // each)
            runs.append((position, first, each, capacity - size, length))
            if full:
                gaps[size - each * length].append((first, full))
            taken, open_now, first = full * each, open_now - full, first + full
            if taken < left and open_now:  # the last sequence of the run takes what is left
                gaps[size - (left - taken) * length].append((first, 1))
                taken, open_now, first = left, open_now - 1, first + 1
            if open_now:
                gaps[size].append((first, open_now))
            position, left = position + taken, left - taken
            size = length
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    In each sequence the pieces lie side by side from offset 0.  All columns
    are kept, and repeated rows are placed one by one.  Equal lengths are
    ranked by ``doc_id`` and ``piece``.
    """
    return _placed(numbered(pieces, [F.desc("length"), F.col("doc_id"), F.col("piece")], "position", "pieces"), capacity)


def pack_in_place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like ``pack``, for stored rows that carry their ``task`` and ``nth``; the rows stay where they lie.

    A piece's rank by length follows from how many pieces of each length every
    task made, so only those counts are moved and not the ids.  The result is
    without ``task`` and ``nth``.
    """
    counts = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)  # of at most ``capacity`` rows
    lengths = counts.groupBy("length").agg(F.sum("count").alias("total")).select("length", F.coalesce(F.sum("total").over(longer), F.lit(0)).alias("longer"))
    firsts = counts.withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0))).join(F.broadcast(lengths), "length")
    firsts = firsts.select("task", "length", (F.col("longer") + F.col("earlier")).alias("first"))
    ranked = pieces.join(small_side(firsts), ["task", "length"]).withColumn("position", F.col("first") + F.col("nth"))
    return _placed(ranked.select(*[c for c in pieces.columns if c not in ("task", "nth")], "position"), capacity)


def _placed(ranked: DataFrame, capacity: int) -> DataFrame:
    """Place rows by their ``position`` among all rows from long to short."""
    runs = best_fit_runs({r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            first, sequence, each, offset, length = runs[np.searchsorted(runs[:, 0], position, "right") - 1].T
            within = position - first
            kept = [c for c in batch.schema.names if c != "position"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sequence + within // each), pa.array(offset + within % each * length)],
                names=[*kept, "sequence_id", "offset"],
            )

    schema = StructType([f for f in ranked.schema if f.name != "position"]).add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(place, schema)


def packed_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048, with_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """Encode and pack a corpus.

    Returns the stored pieces with their ids, and each piece's place:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset.  With
    ``with_ids`` the places hold the ids too, so that they are the training
    sequences by themselves: the ids of a ``sequence_id``, by ``offset``.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, end_id, capacity).withColumn("task", F.spark_partition_id()), "token-pieces", "zstd")
    marked = pieces.withColumn("ids_crc32", F.crc32("ids"))
    places = pack_in_place(marked, capacity) if with_ids else pack(marked.drop("ids", "task", "nth"), capacity)
    return pieces.drop("task", "nth"), places


def sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and the ids of its pieces, end to end.

    ``doc_id`` and ``piece`` together must name a piece.
    """
    joined = pieces.select("doc_id", "piece", "ids").join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))
