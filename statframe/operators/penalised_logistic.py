"""Penalised logistic regression: elastic net, and ridge with a term per level of a large category.

Both run Newton rounds.  A round reads the rows once for weighted sums of the
model's size and solves a small problem on the driver; a step that doesn't lower
the penalised objective is halved.  Features are standardised by mean and
population standard deviation before they are penalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.operators.elastic_net import soft_threshold
from statframe.operators.joins import BROADCAST_ROWS
from statframe.session import ensure_checkpoint_dir

MAX_ROUNDS = 100


def _sum(terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _dot(numbers: Sequence[float], columns: Sequence[Column]) -> Column:
    return _sum([F.lit(float(a)) * b for a, b in zip(numbers, columns, strict=True)])


def _usable(df: DataFrame, label: str, features: Sequence[str], *others: str) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [label, *features]])
    return df.filter(present).select(*others, F.col(label).cast("double").alias("y"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(features)])


def _scales(rows: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number of rows, and mean and deviation of each feature; null unless both labels occur."""
    found = rows.agg(F.count("*"), F.min("y"), F.max("y"), *[f(f"v{i}") for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if not found[0] or found[1] == found[2]:
        return None
    return found[0], np.array(found[3 : 3 + width], float), np.array(found[3 + width :], float)


def _standardised(means: np.ndarray, deviations: np.ndarray) -> list[Column]:
    """The constant 1 and the features; one that never varies is 0."""
    features = [(F.col(f"v{i}") - float(m)) / float(s) if s > 0 else F.lit(0.0) for i, (m, s) in enumerate(zip(means, deviations, strict=True))]
    return [F.lit(1.0), *features]


def _with_fit(rows: DataFrame, score: Column) -> DataFrame:
    """Add ``gap`` (label minus probability), ``curve`` (variance) and ``loss`` (minus log-likelihood)."""
    small = F.exp(-F.abs("score"))
    fitted = rows.withColumn("score", score).withColumn("small", small)
    chance = F.when(F.col("score") >= 0, 1 / (1 + F.col("small"))).otherwise(F.col("small") / (1 + F.col("small")))
    return fitted.withColumns({
        "gap": F.col("y") - chance,
        "curve": F.col("small") / ((1 + F.col("small")) * (1 + F.col("small"))),
        "loss": F.greatest("score", F.lit(0.0)) + F.log1p("small") - F.col("y") * F.col("score"),
    })


def _fit_sums(terms: Sequence[Column]) -> list[Column]:
    """Sums of loss, of gap times each term, and of curve times each pair of terms."""
    k = len(terms)
    slopes = [F.sum(F.col("gap") * x).alias(f"g{i}") for i, x in enumerate(terms)]
    return [F.sum("loss").alias("loss"), *slopes, *[F.sum(F.col("curve") * terms[i] * terms[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]]


def _square(row, k: int) -> np.ndarray:
    out = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            out[i, j] = out[j, i] = row[f"h{i}_{j}"]
    return out


def _optimality_gap(coef: np.ndarray, slope: np.ndarray, l1: float, l2: float) -> float:
    """By how much the conditions of the penalised minimum are missed; ``slope`` is that of the mean log-likelihood."""
    rest = slope[1:] - l2 * coef[1:]
    missed = np.where(coef[1:] != 0, np.abs(rest - l1 * np.sign(coef[1:])), np.maximum(np.abs(rest) - l1, 0.0))
    return float(max(abs(slope[0]), missed.max(initial=0.0)))


def _penalised_step(coef: np.ndarray, slope: np.ndarray, curve: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimise the quadratic model around ``coef`` plus the penalties by coordinate descent."""
    new = coef.copy()
    for _ in range(10_000):
        largest = 0.0
        for j in range(len(coef)):
            if curve[j, j] <= 0:
                continue
            pull = slope[j] - curve[j] @ (new - coef) + curve[j, j] * new[j]
            value = pull / curve[j, j] if j == 0 else soft_threshold(pull, l1) / (curve[j, j] + l2)
            largest, new[j] = max(largest, abs(value - new[j])), value
        if largest <= 1e-14 * max(1.0, np.abs(new).max()):
            break
    return new


def fit_elastic_net_logistic(df: DataFrame, label: str, features: Sequence[str], *, alpha: float = 0.5, lam: float = 0.1, tol: float = 1e-9) -> DataFrame:
    """Elastic-net logistic regression of a 0/1 label.

    Minimises ``-loglik/n + lam * (alpha * sum|w| + (1 - alpha)/2 * sum w^2)``
    with an unpenalised intercept.  One row: ``features_selected`` (in the
    order given), ``coef_nonzero`` and ``intercept`` on the original scale,
    ``num_rows``, and ``converged``: the optimality conditions hold to ``tol``.

    Rows with a null label or feature are skipped; a feature that never varies
    is not selected.  There is no row unless both label values occur.
    """
    schema = "features_selected array<string>, coef_nonzero array<double>, intercept double, num_rows long, converged boolean"
    spark, l1, l2 = df.sparkSession, lam * alpha, lam * (1 - alpha)
    rows = _usable(df, label, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if (scales := _scales(rows, len(features))) is None:
            return spark.createDataFrame([], schema)
        n, means, deviations = scales
        terms = _standardised(means, deviations)
        coef = step = np.zeros(len(terms))
        best, converged = float("inf"), False
        for _ in range(MAX_ROUNDS):
            sums = _with_fit(rows, _dot(coef + step, terms)).agg(*_fit_sums(terms)).first()
            new = coef + step
            cost = sums["loss"] / n + l1 * np.abs(new[1:]).sum() + l2 / 2 * (new[1:] ** 2).sum()
            if cost > best + 1e-12 * abs(best):
                step = step / 2
                continue
            coef, best = new, cost
            slope = np.array([sums[f"g{i}"] for i in range(len(terms))]) / n
            if converged := _optimality_gap(coef, slope, l1, l2) <= tol:
                break
            step = _penalised_step(coef, slope, _square(sums, len(terms)) / n, l1, l2) - coef
    finally:
        rows.unpersist()
    weights = np.divide(coef[1:], deviations, out=np.zeros(len(features)), where=deviations > 0)
    picked = np.flatnonzero(weights)
    row = ([features[i] for i in picked], weights[picked].tolist(), float(coef[0] - weights @ means), n, bool(converged))
    return spark.createDataFrame([row], schema)


def fit_logistic_levels(df: DataFrame, label: str, features: Sequence[str], level: str, *, ridge: float = 1.0, tol: float = 1e-9) -> DataFrame:
    """Ridge logistic regression with a term for every distinct value of ``level``, however many there are.

    Minimises ``-loglik + ridge/2 * sum w^2`` over an unpenalised intercept,
    the standardised ``features`` and one 0/1 indicator per level (null is a level
    of its own).  Returns ``feature``, ``level`` (under its own name), ``coef`` and
    ``num_rows``: a row for 'intercept', for each feature and for each level,
    whose ``feature`` is the name of the level column.  There are no rows unless both label values occur.

    A row has one level only, so the levels' part of the Newton system is
    diagonal.  It is eliminated level by level, in Spark; what is left to solve
    on the driver has the size of ``features``.  The levels' coefficients stay a
    distributed table, broadcast to the rows while they are few.
    """
    spark, k = df.sparkSession, len(features) + 1
    ensure_checkpoint_dir(spark)
    usable = _usable(df, label, features, F.col(level).alias("level"))
    result = f"feature string, `{level}` {df.schema[level].dataType.simpleString()}, coef double, num_rows long"
    if (scales := _scales(usable, k - 1)) is None:
        return spark.createDataFrame([], result)
    n, means, deviations = scales

    # Levels may be long texts, so the rows carry numbers instead.
    levels = usable.groupBy("level").agg(F.count("*").alias("num_rows")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    few = levels.count() <= BROADCAST_ROWS
    rows = usable.join(levels.withColumnRenamed("level", "same"), F.col("level").eqNullSafe(F.col("same"))).select("id", "y", *[f"v{i}" for i in range(k - 1)])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    terms = _standardised(means, deviations)
    penalty = np.diag([0.0] + [ridge] * (k - 1))
    state = levels.select("id", F.lit(0.0).alias("coef"), F.lit(0.0).alias("step"))
    coef = step = np.zeros(k)
    share, best = 1.0, float("inf")
    try:
        for _ in range(MAX_ROUNDS):
            tried, at = coef + share * step, state.select("id", (F.col("coef") + share * F.col("step")).alias("own"))
            fitted = _with_fit(rows.join(F.broadcast(at) if few else at, "id"), _dot(tried, terms) + F.col("own"))
            own = fitted.groupBy("id", "own").agg(*_fit_sums(terms)).checkpoint()

            # h0_j are a level's curves with each term; g0 is its own slope.
            slope, curve = F.col("g0") - ridge * F.col("own"), F.col("h0_0") + ridge
            less = [F.sum(F.col(f"h0_{i}") * slope / curve).alias(f"r{i}") for i in range(k)]
            less += [F.sum(F.col(f"h0_{i}") * F.col(f"h0_{j}") / curve).alias(f"e{i}_{j}") for i in range(k) for j in range(i, k)]
            kept = [F.sum(c).alias(c) for c in own.columns if c not in ("id", "own")]
            sums = own.agg(*kept, *less, F.sum(F.col("own") * F.col("own")).alias("squares")).first()
            cost = sums["loss"] + ridge / 2 * (sums["squares"] + (tried[1:] ** 2).sum())
            if cost > best + 1e-12 * abs(best):
                share /= 2
                continue
            coef, best, share = tried, cost, 1.0
            eliminated = _square({f"h{i}_{j}": sums[f"e{i}_{j}"] for i in range(k) for j in range(i, k)}, k)
            pull = np.array([sums[f"g{i}"] - sums[f"r{i}"] for i in range(k)]) - penalty @ coef
            step = np.linalg.solve(_square(sums, k) + penalty - eliminated, pull)
            own_step = (slope - _dot(step, [F.col(f"h0_{i}") for i in range(k)])) / curve
            state = own.select("id", F.col("own").alias("coef"), own_step.alias("step"))
            largest = max(np.abs(step).max(), state.agg(F.max(F.abs("step"))).first()[0])
            if largest <= tol:
                break
    finally:
        rows.unpersist()
    common = spark.createDataFrame([(name, None, float(c), n) for name, c in zip(["intercept", *features], coef, strict=True)], result)
    per_level = levels.join(state, "id").select(F.lit(level).alias("feature"), F.col("level").alias(level), "coef", "num_rows")
    return common.union(per_level)
