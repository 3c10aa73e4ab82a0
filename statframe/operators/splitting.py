"""Train/test splits: seeded by key, unseeded, and exact-size.

The seeded split draws ``u = hash(seed, key)`` per row, so rows sharing a key
share a draw, and the labels do not depend on partitioning or row order.  The
exact split ranks rows by that draw and needs the draw of the K-th smallest
row; it is found by histogram refinement over the draw's integer bits (a few
small aggregations) instead of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.random import BITS, UNIT, keyed_bits
from statframe.operators.joins import BROADCAST_ROWS

_BUCKET_BITS = 16
COPIES_PER_TASK = 1_000_000


def labelled(u: Column, fraction: float) -> Column:
    return F.when(u < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))


def split_seeded(df: DataFrame, keys: Sequence[str], fraction: float = 0.8, seed: int = 0, random_col: str | None = "random") -> DataFrame:
    """Add ``random`` = hash(seed, keys) in [0, 1) and ``train_test`` ('train' below ``fraction``)."""
    u = keyed_bits(seed, *[F.col(k) for k in keys], salt="split").cast("double") * F.lit(UNIT)
    out = df.withColumn("__u", u).withColumn("train_test", labelled(F.col("__u"), fraction))
    if random_col:
        out = out.withColumnRenamed("__u", random_col)
        return out.select(*df.columns, random_col, "train_test")
    return out.drop("__u")


def split_unseeded(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``train_test`` from a fresh ``rand()`` per row; write the result to freeze it."""
    return df.withColumn("train_test", labelled(F.rand(), fraction))


def kth_smallest_bits(df: DataFrame, col: str, k: int, bits: int = BITS) -> tuple[int, int]:
    """Smallest value v of non-negative integer ``col`` with count(col <= v) >= k.

    Returns (v, count(col < v)).  Each round groups the rows whose high bits
    match the prefix found so far by the next 16 bits, and brings at most
    65,536 (bucket, count) rows to the driver; 53-bit values need at most
    four rounds, and a bucket holding a single value ends the search early.
    """
    prefix, below, shift = 0, 0, bits
    c = F.col(col)
    while shift > 0:
        step = min(_BUCKET_BITS, shift)
        shift -= step
        scope = df.where(F.shiftright(c, shift + step) == F.lit(prefix)) if shift + step < 64 else df
        buckets = (
            scope.groupBy(F.shiftright(c, shift).bitwiseAND(F.lit((1 << step) - 1)).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"))
            .orderBy("b")
            .collect()
        )
        for row in buckets:
            if below + row["n"] >= k:
                prefix = (prefix << step) | row["b"]
                if row["lo"] == row["hi"]:
                    return row["lo"], below
                break
            below += row["n"]
        else:
            raise ValueError("k exceeds the number of rows")
    return prefix, below


def _one_draw_per_copy(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """``df`` with draws ``__u`` and ``__t`` that depend on the data only.

    Rows with a key of their own stay in place and draw by that key.  Rows that
    share a key are counted per distinct row; each copy then draws by the row's
    content and its copy number.  Counting collapses a row that repeats very
    often before it moves, and its copies are spread over tasks again.
    """
    columns = df.columns
    shared = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(shared[f"__k{i}"]) for i, k in enumerate(keys)])
    single = df.join(shared, same, "left_anti").withColumn("__copy", F.lit(0).cast("long"))
    counted = df.join(shared, same, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    blocks = counted.withColumn("__from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__n"), F.lit(COPIES_PER_TASK).cast("long"))))
    spread = blocks.repartition(F.xxhash64(*columns), F.col("__from"))
    copies = spread.withColumn("__copy", F.explode(F.sequence("__from", F.least("__n", F.col("__from") + COPIES_PER_TASK - 1)))).select(*columns, "__copy")
    content = [F.col(k) for k in keys]
    every = single.unionByName(copies)
    by_copy = F.when(F.col("__copy") > 0, F.xxhash64(*columns, "__copy"))
    return every.select(
        *columns,
        keyed_bits(seed, *content, by_copy, salt="exact").alias("__u"),
        keyed_bits(seed, *content, by_copy, salt="tie").alias("__t"),
    )


def split_exact(df: DataFrame, keys: Sequence[str], fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """Label exactly ``floor(fraction * N)`` rows 'train', chosen uniformly at random.

    Every row has a draw of its own, copies of a row included, and the rows
    with the smallest draws are 'train'.  The outcome depends on the data and
    the seed only, not on partitioning.  ``df`` is read in several passes, so
    it must be deterministic: a table scan (with filters and projections) or a
    checkpointed frame.
    """
    n = df.count()
    k = int(Decimal(str(fraction)) * n)
    ranked = _one_draw_per_copy(df, keys, seed)
    if k <= 0:
        cond = F.lit(False)
    elif k >= n:
        cond = F.lit(True)
    else:
        u_star, below = kth_smallest_bits(ranked, "__u", k)
        ties = ranked.where(F.col("__u") == F.lit(u_star))
        t_star, _ = kth_smallest_bits(ties, "__t", k - below)
        cond = (F.col("__u") < F.lit(u_star)) | ((F.col("__u") == F.lit(u_star)) & (F.col("__t") <= F.lit(t_star)))
    return ranked.withColumn("train_test", F.when(cond, F.lit("train")).otherwise(F.lit("test"))).select(*df.columns, "train_test")
