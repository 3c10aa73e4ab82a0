"""Per-row statistics and arithmetic on numeric array columns.

All functions are built from Spark's higher-order array functions
(``aggregate``, ``zip_with``, ``filter``), so they run inside the JVM next to
the scan, with no Python worker.  Null elements are skipped by the statistics; element-wise operations
refuse arrays of unequal length (returning null) instead of padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_null_elements(arr) -> Column:
    return F.filter(_col(arr), lambda x: x.isNotNull())


def array_count(arr) -> Column:
    """Number of non-null elements (0 for an empty array, null for a null one)."""
    return F.size(non_null_elements(arr))


def array_min(arr) -> Column:
    return F.array_min(non_null_elements(arr))


def array_max(arr) -> Column:
    return F.array_max(non_null_elements(arr))


def array_sum(arr) -> Column:
    """Sum of the non-null elements as a double (null when there are none)."""
    vals = non_null_elements(arr)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(vals) > 0, total)


def array_mean(arr) -> Column:
    vals = non_null_elements(arr)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(vals) > 0, total / F.size(vals))


def array_moments(arr) -> Column:
    """struct(n, total, mean, m2) of the non-null elements in one pass.

    ``total`` is the plain sum (so ``total / n`` is the exact mean of integer
    elements); ``mean`` and ``m2`` (the sum of squared deviations) follow
    Welford's running update, which stays accurate when values are large and
    close together.
    """
    start = F.struct(
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2")
    )

    def step(acc, x):
        n1 = acc["n"] + F.lit(1)
        xd = x.cast("double")
        delta = xd - acc["mean"]
        mean1 = acc["mean"] + delta / n1
        return F.struct(
            n1.alias("n"), (acc["total"] + xd).alias("total"), mean1.alias("mean"), (acc["m2"] + delta * (xd - mean1)).alias("m2")
        )

    return F.aggregate(non_null_elements(arr), start, step)


def array_stddev(arr) -> Column:
    """Sample standard deviation (divisor n - 1) of the non-null elements; null below two."""
    m = array_moments(arr)
    return F.when(m["n"] > 1, F.sqrt(m["m2"] / (m["n"] - F.lit(1))))


def _same_length(a, b) -> Column:
    return _col(a).isNotNull() & _col(b).isNotNull() & (F.size(_col(a)) == F.size(_col(b)))


def array_add(a, b, cast: str = "long") -> Column:
    """Term-by-term sum; null when either array is null or lengths differ."""
    return F.when(_same_length(a, b), F.zip_with(_col(a), _col(b), lambda x, y: x.cast(cast) + y.cast(cast)))


def array_sub(a, b, cast: str = "long") -> Column:
    """Term-by-term difference; null when either array is null or lengths differ."""
    return F.when(_same_length(a, b), F.zip_with(_col(a), _col(b), lambda x, y: x.cast(cast) - y.cast(cast)))


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance as a double.

    Null when either array is null, lengths differ or any element is null
    (a null term makes the running sum null); two empty arrays give 0.
    """
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.when(_same_length(a, b), F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def complete_vector(arr, dim: int) -> Column:
    """True when the array is non-null, has ``dim`` elements and none is null."""
    c = _col(arr)
    return c.isNotNull() & (F.size(c) == dim) & (F.size(F.filter(c, lambda x: x.isNull())) == 0)
