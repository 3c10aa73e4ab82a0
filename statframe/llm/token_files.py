"""Token-id files: one long id array with Elias-Fano coded document boundaries.

A file set is a Parquet table of blocks in ascending document order.  Each
block holds the ids of consecutive documents as one little-endian array, and
the documents' end offsets as an Elias-Fano sequence: the low bits of each
offset packed side by side, the high bits in unary, and the bit position of
every 256th offset, from which ``select`` starts.  That takes about
``2 + log2(ids per document)`` bits a document instead of 64.

Parquet carries the blocks because Spark commits its files atomically on any
store: a lost executor leaves neither half-written nor doubled ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm.encoding import TextEncoder
from statframe.llm.words import chunks

SAMPLE = 256

BLOCKS = "part int, block int, tokens_before long, n_tokens long, doc_ids array<long>, id_bytes int, ids binary, low_bits int, low binary, high binary, samples binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class EliasFano(NamedTuple):
    """A non-decreasing sequence of ``n`` numbers in near-minimal space."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes  # bit positions in ``high`` of values 0, 256, 512, ...

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<i8").tobytes())

    def select(self, i: int) -> int:
        """Value number ``i``, read from at most ``SAMPLE`` values' bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        samples = np.frombuffer(self.samples, "<i8")
        begin = int(samples[i // SAMPLE])
        end = int(samples[i // SAMPLE + 1]) if i // SAMPLE + 1 < len(samples) else len(self.high) * 8 - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, end // 8 + 1 - begin // 8, begin // 8), bitorder="little")
        one = begin // 8 * 8 + int(np.flatnonzero(bits[begin % 8 :])[i % SAMPLE]) + begin % 8
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (one - i) << self.low_bits | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (high << self.low_bits) + bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the whole ``text`` of every document and write the blocks to ``path``.

    Documents are in ascending order of ``doc_id`` (nulls first; rows that
    share an id by text), each followed by ``end_id``.  A null or empty text
    has the end id only.  Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, before = TextEncoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for block, rows in enumerate(chunks(batches)):
            ids, offsets = encoder.encode(rows.column("text"), end_id)
            ends = EliasFano.of(offsets[1:])
            ids = ids.astype(ids.dtype.newbyteorder("<"))
            row = [part, block, before, len(ids), rows.column("doc_id").to_pylist(), ids.itemsize, ids.tobytes(), ends.low_bits, ends.low, ends.high, ends.samples]
            before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, _BLOCK_TYPES, strict=True)], names=_BLOCK_NAMES)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = [F.col("doc_id"), F.xxhash64("text"), F.col("text")]
    rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


_BLOCK_NAMES = [x.split()[0] for x in BLOCKS.split(", ")]
_BLOCK_TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[x.split()[1]] for x in BLOCKS.split(", ")]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its place in the whole id array, length and checksum.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["part_start"] + row["tokens_before"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, DOCUMENTS)
