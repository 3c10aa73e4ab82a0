"""Regressions that know which rows belong together, such as the answers of one person.

Both fits reduce each cluster to a row of sums or means, by partial aggregation, so
that neither the number of clusters nor a cluster with many rows matters.  Only
sums over all clusters, of the size of the model, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.distributions import student_t_two_sided
from statframe.operators.linear import WIDE_FEATURES, estimable_features, solve_ols_through_origin

TERMS = "attribute string, coef double, std_err double, t_stats double, p_values double, num_rows long, num_clusters long"
EPSILON = float(np.finfo(float).eps)


def _check_width(features: Sequence[str]) -> None:
    if len(features) > WIDE_FEATURES:
        raise ValueError(f"a fit over clusters takes at most {WIDE_FEATURES} features")


def _term_rows(df: DataFrame, names: Sequence[str], fit: dict, n: int, clusters: int) -> DataFrame:
    columns = [fit[c] or [None] * len(names) for c in ("coef", "std_err", "t_stats", "p_values")]
    return df.sparkSession.createDataFrame([(*row, n, clusters) for row in zip(names, *columns, strict=True)], TERMS)


def _inference(coef: np.ndarray, covariance: np.ndarray | None, freedom: int) -> dict:
    """Model fields; all but the coefficients are null without a covariance matrix."""
    out = {"coef": coef.tolist(), "std_err": None, "t_stats": None, "p_values": None}
    if covariance is not None:
        errors = np.sqrt(np.maximum(np.diag(covariance), 0.0))
        t = [float(c / e) if e > 0 else None for c, e in zip(coef, errors)]
        out.update(std_err=errors.tolist(), t_stats=t, p_values=[None if v is None else student_t_two_sided(v, freedom) for v in t])
    return out


def fit_weighted_clustered(df: DataFrame, label: str, features: Sequence[str], weight: str, cluster: str) -> DataFrame:
    """Weighted least squares with standard errors that allow for dependence within clusters.

    The coefficients minimise ``sum(weight * residual^2)`` with an intercept
    (named '1'; minimum norm if terms are collinear).  Their covariance is the
    sandwich ``B S B``: B is the pseudo-inverse of ``sum(weight * x * x')``,
    and S sums the outer products of each cluster's ``sum(weight * residual * x)``,
    times ``G/(G-1) * (n-1)/(n-rank)`` for n rows in G clusters.  P-values are
    Student-t with G-1 degrees of freedom.  Only the ratios of weights matter.

    Rows with a null among these columns or without a positive finite weight
    are skipped; repeated rows count each time.  Returns a row per term (see
    ``TERMS``), with null statistics if G < 2 or n <= rank, and none without a
    usable row.

    A cluster's score is linear in the coefficients, so it follows from
    the cluster's own weighted sums of products: the rows are read once for
    the means and once for those sums, and not again after solving.
    """
    _check_width(features)
    names = [*features, label]
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names]) & (F.col(weight) > 0) & (F.col(weight) < float("inf"))
    rows = df.filter(usable).select(F.col(cluster).alias("cluster"), F.col(weight).cast("double").alias("w"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(names, 1)])
    centre = rows.agg(F.avg("w"), *[F.avg(f"v{i}") for i in range(1, len(names) + 1)]).first()
    if centre[0] is None:
        return df.sparkSession.createDataFrame([], TERMS)

    # Around the means, and with weights of 1 on average, sums over billions of rows lose no digits.
    shift, k = np.array(centre[1:], float), len(features) + 1
    v = [F.lit(1.0), *[F.col(f"v{i}") - F.lit(float(m)) for i, m in enumerate(shift, 1)]]
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    sums = rows.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("w") / centre[0] * v[i] * v[j]).alias(f"s{i}_{j}") for i, j in pairs])
    sums = sums.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = sums.agg(F.count("*").alias("clusters"), F.sum("n").alias("n"), *[F.sum(f"s{i}_{j}").alias(f"s{i}_{j}") for i, j in pairs]).first()
        product = np.empty((k + 1, k + 1))
        for i, j in pairs:
            product[i, j] = product[j, i] = total[f"s{i}_{j}"]
        xx, xy = product[:k, :k], product[:k, k]
        mean = xx[0, 1:] / xx[0, 0]
        kept = [0, *[j + 1 for j in estimable_features(mean + shift[:-1], xx[1:, 1:] / xx[0, 0] - np.outer(mean, mean))]]
        about_mean = np.zeros(k)
        about_mean[kept] = np.linalg.solve(xx[np.ix_(kept, kept)], xy[kept])

        def score(i: int):
            own = [F.col(f"s{min(i, j)}_{max(i, j)}") * float(about_mean[j]) for j in range(k)]
            return F.col(f"s{i}_{k}") - reduce(lambda a, b: a + b, own)

        scored = sums.select(*[score(i).alias(f"u{i}") for i in range(k)])
        inner = [(i, j) for i, j in pairs if j < k]
        outer = scored.agg(*[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i, j in inner]).first()
    finally:
        sums.unpersist()
    spread = np.empty((k, k))
    for (i, j), value in zip(inner, outer, strict=True):
        spread[i, j] = spread[j, i] = value

    n, clusters, rank = total["n"], total["clusters"], len(kept)
    back = np.eye(k)  # terms as given = back @ terms about the mean
    back[1:, 0] = shift[:-1]
    if rank == k:
        to_given = np.linalg.inv(back).T
        coef, half = to_given @ about_mean, to_given @ np.linalg.inv(xx)
    else:
        values, vectors = np.linalg.eigh(back @ xx @ back.T)
        pinv = (vectors[:, k - rank :] / values[k - rank :]) @ vectors[:, k - rank :].T
        coef, half = pinv @ back @ (xy + shift[-1] * xx[:, 0]), pinv @ back
    if rank == k:
        coef[0] += shift[-1]
    factor = clusters / (clusters - 1) * (n - 1) / (n - rank) if clusters > 1 and n > rank else None
    covariance = None if factor is None else factor * half @ spread @ half.T
    return _term_rows(df, ["1", *features], _inference(coef, covariance, clusters - 1), n, clusters)


def fit_within(df: DataFrame, label: str, features: Sequence[str], cluster: str) -> DataFrame:
    """Least squares with a constant of its own for every cluster.

    The constants are not estimated but removed: each cluster's means are taken
    off its rows, and what is left is one regression without an intercept.  It
    has n - G - rank degrees of freedom for n rows in G clusters.  Terms that
    never vary within a cluster get the minimum-norm coefficient 0.

    Rows with a null label or feature are skipped; repeated rows count each
    time.  Returns a row per feature (see ``TERMS``), with null statistics if no
    degree of freedom is left, and none without a usable row.

    Clusters may be about as many as rows.  So a task that combines rows keeps
    only a sum per column for each cluster, not one per pair of columns; the
    products are summed after the means have been joined to the rows.
    """
    _check_width(features)
    names = [label, *features]
    k = len(names)
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])
    rows = df.filter(usable).select(F.col(cluster).alias("cluster"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(names)])
    means = rows.groupBy(F.col("cluster").alias("own")).agg(F.count("*").alias("size"), *[(F.sum(f"v{i}") / F.count("*")).alias(f"m{i}") for i in range(k)])
    left = [F.col(f"v{i}") - F.col(f"m{i}") for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    products = [F.sum(left[i] * left[j]).alias(f"c{i}_{j}") for i, j in pairs]
    # A mean of equal values may be off by the rounding of their sum, so what is left of them is not quite 0.
    rounding = [F.sum((F.col("size") * EPSILON * F.col(f"v{i}")) ** 2).alias(f"e{i}") for i in range(k)]
    # Joined by sorting: that needs little memory, and Spark can split the rows of a very large cluster.
    centred = rows.join(means.hint("merge"), F.col("cluster").eqNullSafe(F.col("own")))
    by_size = centred.groupBy("size").agg(F.count("*").alias("n"), *products, *rounding)
    sums = [F.sum(c).alias(c) for c in by_size.columns if c != "size"]
    total = by_size.agg(F.sum(F.expr("n div size")).alias("clusters"), *sums).first()
    if not total["clusters"]:
        return df.sparkSession.createDataFrame([], TERMS)
    varies = [not total[f"c{i}_{i}"] <= total[f"e{i}"] for i in range(k)]
    within = np.zeros((k, k))
    for i, j in pairs:
        if varies[i] and varies[j]:
            within[i, j] = within[j, i] = total[f"c{i}_{j}"] / total["n"]
    fit = solve_ols_through_origin(total["n"], np.zeros(k), within, absorbed=total["clusters"])
    return _term_rows(df, features, fit, total["n"], total["clusters"])
