"""How well a score separates two classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def area_under_roc(df: DataFrame, score: str, label: str) -> float | None:
    """Share of pairs of a row with label 1 and one with label 0 in which the first scores higher; ties count half.

    The result is exact, and null if either class is absent.  Rows with a null
    score or label are skipped.

    Rows are counted per distinct score, and the counts are range-sorted.  Each
    range works out its own pairs and returns one row; pairs of different ranges
    follow from the ranges' totals, in whole numbers of any size.
    """
    one = F.count_if(F.col(label) == 1).alias("ones")
    zero = F.count_if(F.col(label) == 0).alias("zeros")
    usable = df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    counts = usable.groupBy(F.col(score).cast("double").alias("score")).agg(one, zero)

    def within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest, ones, zeros, halves = None, 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                first, a, b = (c.to_numpy() for c in batch.columns)
                lowest = float(first[0]) if lowest is None else lowest
                below = zeros + np.cumsum(b) - b
                halves += sum((a.astype(object) * (2 * below + b)).tolist())
                ones, zeros = ones + int(a.sum()), zeros + int(b.sum())
        if lowest is not None:
            yield pa.RecordBatch.from_pydict({"lowest": [lowest], "ones": [ones], "zeros": [zeros], "halves": [str(halves)]})

    ranges = counts.repartitionByRange("score").sortWithinPartitions("score").mapInArrow(within_range, "lowest double, ones long, zeros long, halves string")
    ones = zeros = halves = 0
    for row in sorted(ranges.collect()):
        halves += int(row["halves"]) + 2 * row["ones"] * zeros
        ones, zeros = ones + row["ones"], zeros + row["zeros"]
    return halves / (2 * ones * zeros) if ones and zeros else None
