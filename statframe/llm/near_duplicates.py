"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is its set of distinct 5-word shingles.  Two documents are linked if
their sets' Jaccard similarity reaches the threshold; a group is whatever links
connect.

1. Documents with equal sets are taken together at once.
2. A signature has 64 slots of 16 bits: hashed minima of the set.  The first 32
   form 8 chunks of 4.  Enumerating which slot of a chunk may be wrong gives 4
   keys a chunk, each of the 3 other slots.  Signatures that differ in up to 15
   of the 32 slots have, by the pigeonhole principle, a chunk with at most one
   error, so they share a key.  For a similarity of 0.75 the chance to share
   none of the 32 keys is 0.00002.
3. Rows that share a key and differ in at most half of all 64 slots (at 0.75
   exceeded with a chance of 0.00001) are connected into families.
4. Links are confirmed on the families' full shingle sets.

Steps 3 and 4 compare rows inside tasks and return only links that connect
something, never all pairs of a group.  Groups of any size are cut into blocks
that share one leader, so that a family of copies costs work in proportion to
its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.components import connected_components
from statframe.llm.groups import Near, group_links
from statframe.llm.tables import small_side, stored
from statframe.llm.words import chunks, find_words, mix, ngram_hashes

SHINGLE_WORDS = 5
SLOTS, CHUNKS, CHUNK = 64, 8, 4
MAX_DISTANCE = SLOTS // 2
BLOCK_ROWS = 256

_FACTORS = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEPT = [(c, [c * CHUNK + i for i in range(CHUNK) if i != wrong]) for c in range(CHUNKS) for wrong in range(CHUNK)]


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of a document's words; a short document is one shingle."""
    return np.unique(ngram_hashes(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[at : at + 4096] * _FACTORS[:, None]).min(axis=1), out=low)
    return (mix(low) >> np.uint64(48)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: chunk, slot left out, and the chunk's three other slots."""
    wide = signatures.astype(np.int64)
    return np.stack([(n << 48) | (wide[:, s[0]] << 32) | (wide[:, s[1]] << 16) | wide[:, s[2]] for n, (_, s) in enumerate(_KEPT)], axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in chunks(batches):
        words = find_words(rows.column("text"), lower=True)
        sizes, marks, found = [], [], []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            shingles = shingle_set(words.hashes[a:b])
            sizes.append(len(shingles))
            # Two independent sums over the set name it; sums need no order.
            marks.append(np.array([mix(shingles).sum(), (mix(shingles ^ _FACTORS[0]) | np.uint64(1)).sum()], "<u8").tobytes())
            found.append(signature(shingles))
        table = np.array(found, "<u2").reshape(-1, SLOTS)
        keys = index_keys(table)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(marks, pa.binary()),
                pa.array([x.tobytes() for x in table], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel())),
            ],
            names=["doc_id", "n_shingles", "set_id", "signature", "keys"],
        )


def _near_signatures(group: pa.Table) -> Near:
    """Which signatures are within the distance of one of them."""
    table = np.frombuffer(b"".join(group.column("signature").to_pylist()), "<u2").reshape(-1, SLOTS)
    return lambda i, others: (table[others] != table[i]).sum(axis=1) <= MAX_DISTANCE


def _near_sets(percent: int) -> Callable[[pa.Table], Near]:
    def compare(group: pa.Table) -> Near:
        """Which sets have 100 * intersection >= percent * union with one of them."""
        sets = [np.frombuffer(x, "<u8") for x in group.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        distinct, members = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        marked = np.zeros(len(distinct), bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            possible = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            out = np.zeros(len(others), bool)
            if not possible.any():
                return out
            rows = others[possible]
            own = members[starts[i] : ends[i]]
            marked[own] = True
            lengths = sizes[rows]
            first = np.cumsum(lengths) - lengths
            common = np.add.reduceat(marked[members[np.repeat(starts[rows] - first, lengths) + np.arange(lengths.sum())]], first, dtype=np.int64)
            marked[own] = False
            out[possible] = 100 * common >= percent * (lengths + sizes[i] - common)
            return out

        return near

    return compare


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in chunks(batches):
        words = find_words(rows.column("text"), lower=True)
        sets = [shingle_set(words.hashes[a:b]).astype("<u8").tobytes() for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("family"), pa.array(sets, pa.binary())], names=["doc_id", "family", "shingles"])


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept``
    marks that document.  Words are separated by ASCII blanks and compared
    with A-Z in lower case.  A text of fewer than five words is one shingle; a
    null, empty or blank text has none and is linked with nothing.  ``doc_id``
    must be unique and not null; other columns are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_id binary, signature binary, keys array<long>"), "signatures")
    full = signed.filter("n_shingles > 0")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    first = stored(full.join(classes, (full["set_id"] == classes["set_id"]) & (full["doc_id"] == classes["first_id"]), "left_semi").drop("set_id"), "first-copies")

    keyed = first.select("doc_id", F.explode("keys").alias("key"))
    shared = small_side(stored(keyed.groupBy("key").count().filter("count > 1").select("key"), "common-keys"))
    rows = keyed.join(shared, "key").join(first.select("doc_id", "signature"), "doc_id")
    alike = group_links(stored(rows, "shared-keys"), "key", "doc_id", "signature", _near_signatures, BLOCK_ROWS)
    families = connected_components(alike).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    sets = stored(texts.join(small_side(stored(families, "families")), "doc_id").mapInArrow(_shingles, "doc_id long, family long, shingles binary"), "family-sets")
    links = group_links(sets, "family", "doc_id", "shingles", _near_sets(percent), BLOCK_ROWS)
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")

    own = stored(classes.join(groups, "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component")), "classes")
    joined = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(own, "set_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
