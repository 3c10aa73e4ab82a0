"""Functions of one's own over whole columns, per group, for groups of any size.

A function is described by how it takes in a piece of a column and how two
intermediate results combine, so no group is ever brought together in one place.
Tasks work through their own rows, and the intermediate results of a group are
merged in two steps: first in many places, then in one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from statframe.operators.groupkeys import KEY, packed, unpacked

OPEN_GROUPS = 20_000  # whose intermediate results a task holds at a time
SPREAD = 32  # places where the results of one group are first merged


class GroupFunction(Protocol):
    """A whole-column function.  States must be picklable and of bounded size."""

    schema: str  # columns that ``finish`` returns, such as "total double, n long"

    def start(self) -> Any:
        """State of no rows."""

    def add(self, state: Any, *columns: np.ndarray) -> Any:
        """State after some more rows, given as one array per column (nulls as NaN or None)."""

    def merge(self, state: Any, other: Any) -> Any:
        """State of the rows of both; the order of merging is open."""

    def finish(self, state: Any) -> tuple:
        """The values of one group."""


def _sections(keys: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
    """Distinct keys, row numbers sorted by key, and where each key's rows begin in them."""
    coded = keys.dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return coded.dictionary, order, np.searchsorted(codes[order], np.arange(len(coded.dictionary) + 1)).tolist()


def aggregate_groups(df: DataFrame, function: GroupFunction, columns: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Apply ``function`` to ``columns`` of each group: one row per distinct combination of ``groups`` (null is a value).

    Returns the group columns and those that ``function.schema`` names.
    """
    if not groups:
        raise ValueError("name at least one group column")

    def flushed(states: dict[str, Any]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({KEY: pa.array(states.keys(), pa.string()), "state": pa.array(map(pickle.dumps, states.values()), pa.binary())})

    def take_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[str, Any] = {}
        for batch in batches:
            keys, order, bounds = _sections(batch.column(KEY))
            values = [batch.column(f"v{i}").to_numpy(zero_copy_only=False)[order] for i in range(len(columns))]
            for key, a, b in zip(keys.to_pylist(), bounds[:-1], bounds[1:], strict=True):
                states[key] = function.add(states[key] if key in states else function.start(), *[v[a:b] for v in values])
            if len(states) > OPEN_GROUPS:
                yield flushed(states)
                states = {}
        if states:
            yield flushed(states)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Any]]:
        """Each key of rows sorted by key, with its states merged."""
        last, whole = None, None
        for batch in batches:
            for key, state in zip(batch.column(KEY).to_pylist(), batch.column("state").to_pylist(), strict=True):
                if key == last:
                    whole = function.merge(whole, pickle.loads(state))
                else:
                    if last is not None:
                        yield last, whole
                    last, whole = key, pickle.loads(state)
        if last is not None:
            yield last, whole

    def bring_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, state in merged(batches):
            yield flushed({key: state})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for key, state in merged(batches):
            rows.append((key, *function.finish(state)))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    results = T.StructType.fromDDL(function.schema)
    names, kinds = [KEY, *results.names], [pa.string(), *[to_arrow_type(f.dataType) for f in results]]
    keyed = packed(df.select(*groups, *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)]), groups)
    states = f"{KEY} string, state binary"
    partial = keyed.mapInArrow(take_in, states).withColumn("place", F.spark_partition_id() % SPREAD)
    fewer = partial.repartition(KEY, "place").sortWithinPartitions(KEY).select(KEY, "state").mapInArrow(bring_together, states)
    done = fewer.repartition(KEY).sortWithinPartitions(KEY).mapInArrow(finish, T.StructType([T.StructField(KEY, T.StringType()), *results]))
    return unpacked(done, [df.schema[g] for g in groups])


class Quantiles:
    """Values at given ranks, such as quartiles, of numbers in any order.

    The value wanted for a share q of n numbers is the one at rank ceil(q * n).
    Up to ``size`` numbers it is exact.  Beyond that, ``size`` sorted numbers at a
    time are thinned to every second one, which then counts twice, and so on.
    Each halving moves ranks by at most ``n / size``, which adds up to under
    0.7% of n for 10^11 numbers.
    Nulls and NaN don't count; without any number, the quantiles are null.
    """

    def __init__(self, names: Sequence[str], shares: Sequence[float], size: int = 4096) -> None:
        self.shares, self.size = list(shares), size
        self.schema = ", ".join(["num_rows long", *[f"{name} double" for name in names]])

    def start(self) -> dict:
        return {"n": 0, "thinned": 0, "levels": [np.zeros(0)]}

    def add(self, state: dict, values: np.ndarray) -> dict:
        values = values.astype(float)
        values = values[~np.isnan(values)]
        return self._tidied(state["n"] + len(values), state["thinned"], [np.concatenate([state["levels"][0], values]), *state["levels"][1:]])

    def merge(self, state: dict, other: dict) -> dict:
        a, b = state["levels"], other["levels"]
        none = np.zeros(0)
        both = [np.concatenate([a[i] if i < len(a) else none, b[i] if i < len(b) else none]) for i in range(max(len(a), len(b)))]
        return self._tidied(state["n"] + other["n"], state["thinned"] + other["thinned"], both)

    def _tidied(self, n: int, thinned: int, levels: list[np.ndarray]) -> dict:
        level = 0
        while level < len(levels):
            values = levels[level]
            if len(values) > self.size:
                whole = len(values) // self.size * self.size
                if level + 1 == len(levels):
                    levels.append(np.zeros(0))
                blocks = np.sort(values[:whole].reshape(-1, self.size), axis=1)
                first = (thinned + np.arange(len(blocks))) % 2  # the lower and the upper of two in turn
                kept = np.where(first[:, None] == 0, blocks[:, ::2], blocks[:, 1::2])
                levels[level], levels[level + 1] = values[whole:], np.concatenate([levels[level + 1], kept.ravel()])
                thinned += len(blocks)
            level += 1
        return {"n": n, "thinned": thinned, "levels": levels}

    def finish(self, state: dict) -> tuple:
        n = state["n"]
        if not n:
            return (0, *[None] * len(self.shares))
        values = np.concatenate(state["levels"])
        weights = np.repeat(2 ** np.arange(len(state["levels"])), [len(v) for v in state["levels"]])
        order = np.argsort(values, kind="stable")
        ranks = np.cumsum(weights[order])
        wanted = np.maximum(np.ceil(np.array(self.shares) * n), 1)
        return (n, *values[order][np.searchsorted(ranks, wanted)].tolist())


def quartiles(df: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Per group ``num_rows`` (non-null), ``lower_quartile``, ``median`` and ``upper_quartile`` of a numeric column."""
    return aggregate_groups(df, Quantiles(["lower_quartile", "median", "upper_quartile"], [0.25, 0.5, 0.75]), [column], groups)
