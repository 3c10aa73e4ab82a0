"""Elastic-net linear regression from one pass of moments, overall or per group.

The objective is ``RSS/(2n) + lambda * (alpha * |w|_1 + (1 - alpha)/2 * |w|^2)``
with an unpenalised intercept, each feature standardised by its mean and
population standard deviation before penalising, and ``w`` reported on the
original scale.  After the intercept is profiled out, the objective depends on
the data only through the correlation matrix of the features and their
covariances with the label - the same per-group moments the least-squares
fit aggregates.  So the fit is one aggregation pass, then coordinate descent
on a k-by-k problem per group (in ``mapInPandas``), run to machine precision.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.operators.groupkeys import KEY, packed, unpacked
from statframe.operators.linear import design_moments, moments_of


def soft_threshold(v: float, t: float) -> float:
    return np.sign(v) * max(abs(v) - t, 0.0)


def solve_elastic_net(n: int, mean: np.ndarray, cov: np.ndarray, alpha: float, lam: float,
                      max_sweeps: int = 100_000, tol: float = 1e-15, standardise: bool = True) -> tuple[np.ndarray, float]:
    """(w on the original scale, intercept) from moments of [label, features]."""
    my, mx = mean[0], mean[1:]
    p = len(mx)
    var = np.diag(cov)[1:]
    live = np.where(var > 0)[0]
    w = np.zeros(p)
    if len(live):
        sd = np.sqrt(var[live]) if standardise else np.ones(len(live))
        corr = cov[1:, 1:][np.ix_(live, live)] / np.outer(sd, sd)
        q = cov[1:, 0][live] / sd
        l1, l2 = lam * alpha, lam * (1.0 - alpha)
        ws = np.zeros(len(live))
        for _ in range(max_sweeps):
            biggest = 0.0
            for j in range(len(live)):
                partial = q[j] - corr[j] @ ws + corr[j, j] * ws[j]
                new = soft_threshold(partial, l1) / (corr[j, j] + l2)
                biggest = max(biggest, abs(new - ws[j]))
                ws[j] = new
            if biggest <= tol * max(1.0, np.abs(ws).max()):
                break
        w[live] = ws / sd
    return w, float(my - mx @ w)


def elastic_net_objective(n: int, mean: np.ndarray, cov: np.ndarray, w: np.ndarray, b: float, alpha: float, lam: float) -> float:
    """The penalised objective of (w, b) computed from the moments."""
    my, mx, vy = mean[0], mean[1:], cov[0, 0]
    cxy, cxx = cov[1:, 0], cov[1:, 1:]
    rss_n = vy - 2.0 * w @ cxy + w @ cxx @ w + (my - b - mx @ w) ** 2
    sd = np.sqrt(np.diag(cxx))
    ws = w * sd
    return 0.5 * rss_n + lam * (alpha * np.abs(ws).sum() + 0.5 * (1.0 - alpha) * (ws @ ws))


def fit_elastic_net(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    groups: Sequence[str] = (),
    *,
    alpha: float = 0.5,
    lam: float = 0.1,
    standardise: bool = True,
) -> DataFrame:
    """Per group (or once): ``features_selected``, ``coef_nonzero``, ``intercept``, ``num_rows``.

    Unless ``standardise``, the penalty applies to the coefficients in the features' own units.

    Rows with a null label or feature are skipped; groups without a usable
    row give no row.  Selected features keep the order of ``features``.
    """
    moments = design_moments(df, label, features, groups).where(F.col("n") > 0)
    nvars = len(features) + 1
    names = list(features)
    keys = [KEY] if groups else []

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                n, mean, cov = moments_of(rec, nvars)
                w, b = solve_elastic_net(n, mean, cov, alpha, lam, standardise=standardise)
                picked = [j for j in range(len(names)) if w[j] != 0.0]
                row = {g: rec[g] for g in keys}
                row.update(
                    features_selected=[names[j] for j in picked],
                    coef_nonzero=[float(w[j]) for j in picked],
                    intercept=b,
                    num_rows=n,
                )
                rows.append(row)
            yield pd.DataFrame(rows, columns=[*keys, "features_selected", "coef_nonzero", "intercept", "num_rows"])

    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [
            T.StructField("features_selected", T.ArrayType(T.StringType())),
            T.StructField("coef_nonzero", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("num_rows", T.LongType()),
        ]
    )
    if not groups:
        return moments.mapInPandas(run, schema)
    return unpacked(packed(moments, groups).mapInPandas(run, schema), [moments.schema[g] for g in groups])


def lambda_path(mean: np.ndarray, cov: np.ndarray, alpha: float, last: float, steps: int) -> list[float]:
    """``steps`` penalties in constant ratio, from the least that leaves no feature down to ``last``.

    If ``last`` leaves none either, it is the whole path.
    """
    var = np.diag(cov)[1:]
    live = var > 0
    first = float(np.max(np.abs(cov[1:, 0][live]) / np.sqrt(var[live]), initial=0.0)) / alpha
    if first <= last or steps < 2:
        return [last]
    return [first, *[first * (last / first) ** (i / (steps - 1)) for i in range(1, steps - 1)], last]


def fit_elastic_net_path(df: DataFrame, label: str, features: Sequence[str], *, alpha: float = 0.5, last: float = 0.1, steps: int = 3) -> DataFrame:
    """Fits along a falling penalty: one row per ``step`` (from 1) and feature, with ``lambda``, ``coef`` and ``intercept``.

    All steps are solved from the same moments, so the path costs one pass
    over the rows whatever its length.  ``alpha`` must be above 0: a pure
    ridge penalty never removes every feature.  No usable row gives no rows.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    names = list(features)

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                n, mean, cov = moments_of(rec, len(names) + 1)
                path = lambda_path(mean, cov, alpha, last, steps)
                for step, lam in enumerate(path, 1):
                    # The first of several penalties is where every coefficient just reaches zero.
                    at_edge = step == 1 and len(path) > 1
                    w, b = (np.zeros(len(names)), float(mean[0])) if at_edge else solve_elastic_net(n, mean, cov, alpha, lam)
                    rows += [(step, lam, name, float(c), b) for name, c in zip(names, w, strict=True)]
            yield pd.DataFrame(rows, columns=["step", "lambda", "feature", "coef", "intercept"])

    moments = design_moments(df, label, names).where(F.col("n") > 0)
    return moments.mapInPandas(run, "step int, lambda double, feature string, coef double, intercept double")


def elastic_net_report(model: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row per selected feature plus an 'intercept' row, duplicates removed."""
    terms = model.select(*groups, F.inline(F.arrays_zip(F.col("features_selected").alias("attributes"), F.col("coef_nonzero").alias("coef"))))
    icpt = model.select(*groups, F.lit("intercept").alias("attributes"), F.col("intercept").alias("coef"))
    return terms.union(icpt).distinct()
