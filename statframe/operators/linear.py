"""Ordinary least squares with full inference, over a whole table or per group.

A fit is one aggregation pass.  Per group, Spark computes the row count, the
means and the centred co-moments (``var_pop`` / ``covar_pop``) of the label
and the features.  These merge exactly across partitions (partial
aggregation), so a hot group costs no more than a cold one and nothing but
one small row per group is shuffled.  The moment rows are then solved with
NumPy inside ``mapInPandas``: a k-by-k problem per group, independent of the
number of data rows.

Centred moments keep the fit accurate at billions of rows, where raw sums of
squares cancel.  Full-rank fits are solved on the correlation scale; a
rank-deficient fit gets the minimum-norm coefficients from the
pseudo-inverse of X'X in the original coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.operators.distributions import student_t_two_sided
from statframe.operators.groupkeys import KEY, packed, unpacked

ALIAS_TOL = 1e-12
_ARR = T.ArrayType(T.DoubleType(), True)


def _all_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


# Up to this many features the co-moments are individual ``covar_pop``
# aggregates; beyond it they come from per-partition Gram matrices.
WIDE_FEATURES = 24


def design_moments(df: DataFrame, label: str, features: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Per group: ``rows_total``, ``n`` usable rows, means ``m{i}`` and co-moments ``c{i}_{j}``.

    Variable 0 is the label, variables 1..p the features; ``c{i}_{j}`` is
    the population covariance of variables i and j (i <= j).  A row is
    usable when the label and every feature are non-null; other rows are
    counted in ``rows_total`` only.
    """
    if len(features) > WIDE_FEATURES:
        if df.isStreaming:
            raise ValueError(f"a streamed fit takes at most {WIDE_FEATURES} features: more need a second pass over the rows")
        if not groups:
            return _wide_moments(df, label, features, groups)
        return unpacked(_wide_moments(packed(df, groups), label, features, [KEY]), [df.schema[g] for g in groups])
    names = [label, *features]
    usable = _all_present(names)
    vals = [F.when(usable, F.col(c).cast("double")) for c in names]
    aggs = [F.count(F.lit(1)).alias("rows_total"), F.count_if(usable).alias("n")]
    aggs += [F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)]
    for i in range(len(vals)):
        for j in range(i, len(vals)):
            agg = F.var_pop(vals[i]) if i == j else F.covar_pop(vals[i], vals[j])
            aggs.append(agg.alias(f"c{i}_{j}"))
    return df.groupBy(*groups).agg(*aggs)


def _wide_moments(df: DataFrame, label: str, features: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """The same moment table for many features, in two passes.

    Pass 1 aggregates counts and means per group.  Pass 2 centres each usable
    row at its group's mean and, per partition and group, accumulates the
    Gram matrix of the centred rows with NumPy; centring at the global group
    mean makes the partial matrices add exactly, and ``Summarizer.sum``
    merges them element-wise in the JVM.  State is k-by-k per group and
    partition, independent of the number of rows.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    names = [label, *features]
    nv = len(names)
    keys = list(groups) or ["__grp"]
    base = df if groups else df.withColumn("__grp", F.lit(0))
    usable = _all_present(names)
    firsts = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(usable).alias("n"),
        *[F.avg(F.when(usable, F.col(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(names)],
    )
    means = firsts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.array(*[F.col(f"m{i}") for i in range(nv)]).alias("__mean"))
    rows = base.where(usable).select(*keys, F.array(*[F.col(c).cast("double") for c in names]).alias("__v"))
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(means[f"__k_{k}"]) for k in keys])
    from statframe.operators.joins import BROADCAST_ROWS

    n_groups = firsts.count()
    side = F.broadcast(means) if n_groups <= BROADCAST_ROWS else means
    centred_in = rows.join(side, cond, "inner").select(*keys, "__v", "__mean")
    tri = np.triu_indices(nv)

    def gram(batches):
        acc: dict = {}
        for pdf in batches:
            if not len(pdf):
                continue
            for key, part in pdf.groupby(keys, dropna=False, sort=False):
                x = np.stack(part["__v"].to_numpy()) - np.asarray(part["__mean"].iloc[0])
                g = x.T @ x
                key = key if isinstance(key, tuple) else (key,)
                acc[key] = acc[key] + g if key in acc else g
        out = [dict(zip(keys, k), __g=list(g[tri])) for k, g in acc.items()]
        yield pd.DataFrame(out, columns=[*keys, "__g"])

    schema = T.StructType([rows.schema[k] for k in keys] + [T.StructField("__g", T.ArrayType(T.DoubleType()))])
    partials = centred_in.mapInPandas(gram, schema)
    sums = partials.groupBy(*keys).agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("__g")))).alias("__s"))
    joined = firsts.join(sums, reduce(lambda a, b: a & b, [firsts[k].eqNullSafe(sums[k]) for k in keys]), "left")
    cols = [firsts[k] for k in keys] + [F.col("rows_total"), F.col("n")] + [F.col(f"m{i}") for i in range(nv)]
    pos = {(i, j): idx for idx, (i, j) in enumerate(zip(*tri))}
    for i in range(nv):
        for j in range(i, nv):
            cols.append(F.when(F.col("n") > 0, F.get(F.col("__s"), pos[(i, j)]) / F.col("n")).alias(f"c{i}_{j}"))
    out = joined.select(*cols)
    return out if groups else out.drop("__grp")


def moments_of(row, nvars: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, covariance matrix) of one moment row (dict-like)."""
    n = int(row["n"])
    mean = np.array([float(row[f"m{i}"]) for i in range(nvars)])
    cov = np.empty((nvars, nvars))
    for i in range(nvars):
        for j in range(i, nvars):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"])
    return n, mean, cov


def merged_moments(parts: Sequence[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, covariance matrix) of all rows of several parts, each with one row or more."""
    n = sum(part[0] for part in parts)
    mean = sum(part[0] * part[1] for part in parts) / n
    return n, mean, sum(k * (cov + np.outer(m - mean, m - mean)) for k, m, cov in parts) / n


def estimable_features(mean_x: np.ndarray, cov_x: np.ndarray, tol: float = ALIAS_TOL) -> list[int]:
    """Features not collinear with the intercept and the earlier kept features.

    Feature j is dropped when its variance left after projecting on the
    intercept and the kept features is at most ``tol`` times its second
    moment, the same test a pivoted QR makes in term order.
    """
    kept: list[int] = []
    for j in range(len(mean_x)):
        scale = cov_x[j, j] + mean_x[j] ** 2
        resid = cov_x[j, j]
        if kept:
            ckk = cov_x[np.ix_(kept, kept)]
            cjk = cov_x[j, kept]
            resid = cov_x[j, j] - cjk @ np.linalg.solve(ckk, cjk)
        if scale > 0 and resid > tol * scale:
            kept.append(j)
    return kept


def _finite_or_none(values) -> list:
    return [float(v) if v is not None and math.isfinite(v) else None for v in values]


def solve_ols(n: int, mean: np.ndarray, cov: np.ndarray) -> dict:
    """Least squares with an intercept from moments of [label, features]."""
    if n <= 0:
        # no rows: the minimum-norm least-squares solution is zero
        return {"coef": [0.0] * len(mean), "std_err": None, "t_stats": None, "p_values": None, "r2": None, "rank": 0}
    p = len(mean) - 1
    k = p + 1
    my, mx, vy = mean[0], mean[1:], cov[0, 0]
    cxy, cxx = cov[1:, 0], cov[1:, 1:]
    rank = 1 + len(estimable_features(mx, cxx))
    if rank == k:
        sd = np.sqrt(np.diag(cxx))
        corr = cxx / np.outer(sd, sd)
        corr_inv = np.linalg.inv(corr)
        q = cxy / sd
        b_std = corr_inv @ q
        b = b_std / sd
        b0 = my - mx @ b
        rss = n * max(vy - b_std @ q, 0.0)
        z = mx / sd
        diag = np.concatenate([[(1.0 + z @ corr_inv @ z) / n], np.diag(corr_inv) / (sd * sd * n)])
        coef = np.concatenate([[b0], b])
    else:
        xtx = np.empty((k, k))
        xtx[0, 0] = 1.0
        xtx[0, 1:] = xtx[1:, 0] = mx
        xtx[1:, 1:] = cxx + np.outer(mx, mx)
        xtx *= n
        xty = n * np.concatenate([[my], cxy + mx * my])
        w, v = np.linalg.eigh(xtx)
        vr, wr = v[:, k - rank:], w[k - rank:]
        pinv = (vr / wr) @ vr.T
        coef = pinv @ xty
        rss = residual_sum_of_squares(n, mean, cov, coef)
        diag = np.diag(pinv)
    return _with_inference(n, coef, rank, rss, diag, 1.0 - rss / (n * vy) if vy > 0 else None)


def solve_ols_through_origin(n: int, mean: np.ndarray, cov: np.ndarray, absorbed: int = 0) -> dict:
    """Least squares without an intercept from moments of [label, features].

    ``absorbed`` counts parameters that were removed beforehand, such as the
    means of groups; they take up degrees of freedom.

    ``r2`` is the share of the label's sum of squares about zero that the fit
    explains, since without an intercept there is no mean to compare with.
    """
    if n <= 0:
        return {"coef": [0.0] * (len(mean) - 1), "std_err": None, "t_stats": None, "p_values": None, "r2": None, "rank": 0}
    second = cov + np.outer(mean, mean)
    syy, sxy, sxx = second[0, 0], second[1:, 0], second[1:, 1:]
    size = np.sqrt(np.diag(sxx))
    unit = np.where(size > 0, size, 1.0)
    scaled = sxx / np.outer(unit, unit)
    strengths = np.linalg.eigvalsh(scaled)
    rank = int((strengths > ALIAS_TOL * max(strengths.max(), 0.0)).sum())
    if rank == len(size):
        inverse = np.linalg.inv(scaled) / np.outer(unit, unit)
    else:
        w, v = np.linalg.eigh(sxx)
        vr, wr = v[:, len(size) - rank:], w[len(size) - rank:]
        inverse = (vr / wr) @ vr.T
    coef = inverse @ sxy
    rss = n * max(float(syy - 2.0 * coef @ sxy + coef @ sxx @ coef), 0.0)
    return _with_inference(n - absorbed, coef, rank, rss, np.diag(inverse) / n, 1.0 - rss / (n * syy) if syy > 0 else None)


def _with_inference(n: int, coef: np.ndarray, rank: int, rss: float, diag: np.ndarray, r2: float | None) -> dict:
    """Model fields of a fit; ``diag`` is the diagonal of the (pseudo-)inverse of X'X."""
    dof = n - rank
    out = {"coef": _finite_or_none(coef), "r2": r2, "rank": rank}
    if dof <= 0:
        out.update(std_err=None, t_stats=None, p_values=None)
        return out
    s2 = rss / dof
    with np.errstate(divide="ignore", invalid="ignore"):
        se = np.sqrt(np.maximum(s2 * diag, 0.0))
        t = coef / se
    pv = [student_t_two_sided(float(tv), dof) if math.isfinite(tv) else None for tv in t]
    out.update(std_err=_finite_or_none(se), t_stats=_finite_or_none(t), p_values=_finite_or_none(pv))
    return out


def residual_sum_of_squares(n: int, mean: np.ndarray, cov: np.ndarray, coef: Sequence[float]) -> float:
    """Sum of squared residuals of ``coef`` over rows with the given moments."""
    b0, b = coef[0], np.asarray(coef[1:], dtype=float)
    my, mx, vy = mean[0], mean[1:], cov[0, 0]
    cxy, cxx = cov[1:, 0], cov[1:, 1:]
    return float(n * max(vy - 2.0 * b @ cxy + b @ cxx @ b + (my - b0 - mx @ b) ** 2, 0.0))


def solve_ols_estimable(n: int, mean: np.ndarray, cov: np.ndarray) -> tuple[list[int], dict]:
    """Fit on the intercept and the estimable features only (aliased ones left out)."""
    kept = estimable_features(mean[1:], cov[1:, 1:])
    idx = [0] + [j + 1 for j in kept]
    sub = solve_ols(n, mean[idx], cov[np.ix_(idx, idx)])
    return [0] + [j + 1 for j in kept], sub


MODEL_FIELDS = [
    T.StructField("coef", _ARR),
    T.StructField("std_err", _ARR),
    T.StructField("t_stats", _ARR),
    T.StructField("p_values", _ARR),
    T.StructField("r2", T.DoubleType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rows_total", T.LongType()),
]


def _group_fields(moments: DataFrame, groups: Sequence[str]) -> list[T.StructField]:
    return [moments.schema[g] for g in groups]


def _solve_batches(groups: Sequence[str], nvars: int, estimable_only: bool, intercept: bool):
    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                n, mean, cov = moments_of(rec, nvars) if rec["n"] else (0, np.zeros(nvars), None)
                if estimable_only and n:
                    terms, fit = solve_ols_estimable(n, mean, cov)
                elif not intercept:
                    terms, fit = None, solve_ols_through_origin(n, mean, cov)
                else:
                    terms, fit = list(range(nvars)), solve_ols(n, mean, cov)
                row = {g: rec[g] for g in groups}
                row.update(fit)
                row["num_rows"] = n
                row["rows_total"] = rec["rows_total"]
                if estimable_only:
                    row["terms"] = terms
                rows.append(row)
            cols = [*groups, "coef", "std_err", "t_stats", "p_values", "r2", "num_rows", "rank", "rows_total"]
            if estimable_only:
                cols.append("terms")
            yield pd.DataFrame(rows, columns=cols)

    return run


def fit_ols(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    groups: Sequence[str] = (),
    *,
    estimable_only: bool = False,
    keep_empty: bool | None = None,
    intercept: bool = True,
) -> DataFrame:
    """Fit ``label ~ 1 + features`` per group (or once) in one pass over ``df``.

    Returns one row per group: ``coef``, ``std_err``, ``t_stats``,
    ``p_values`` (arrays in term order, intercept first; the last three null
    when n <= rank), ``r2``, ``num_rows`` (usable rows), ``rank`` and
    ``rows_total`` (all rows of the group, usable or not).  Groups without a
    usable row are dropped unless ``keep_empty``; by default the ungrouped
    fit always returns its row.

    With ``estimable_only`` each fit leaves out features collinear with
    earlier terms, and a ``terms`` array lists the kept term positions.

    Without ``intercept`` the model is ``label ~ features``: the arrays have
    one entry per feature, and ``r2`` is measured about zero.
    """
    moments = design_moments(df, label, features, groups)
    if keep_empty is None:
        keep_empty = not groups
    return models_from_moments(moments, len(features), groups, estimable_only=estimable_only, keep_empty=keep_empty, intercept=intercept)


def models_from_moments(
    moments: DataFrame, n_features: int, groups: Sequence[str] = (), *, estimable_only: bool = False, keep_empty: bool = True, intercept: bool = True
) -> DataFrame:
    """Solve each row of a ``design_moments`` table into a model row (see ``fit_ols``)."""
    if estimable_only and not intercept:
        raise ValueError("estimable_only needs an intercept")
    if not keep_empty:
        moments = moments.where(F.col("n") > 0)
    fields = list(MODEL_FIELDS)
    if estimable_only:
        fields.append(T.StructField("terms", T.ArrayType(T.IntegerType())))
    if not groups:
        return moments.mapInPandas(_solve_batches([], n_features + 1, estimable_only, intercept), T.StructType(fields))
    keyed = T.StructType([T.StructField(KEY, T.StringType()), *fields])
    solved = packed(moments, groups).mapInPandas(_solve_batches([KEY], n_features + 1, estimable_only, intercept), keyed)
    return unpacked(solved, _group_fields(moments, groups))


def linear_score(coef: Sequence[float], features: Sequence[str]) -> Column:
    """``coef[0] + sum(coef[j] * feature_j)`` as a JVM expression (null if a feature is null).

    A model without usable coefficients (null, or a null entry) predicts null.
    """
    if coef is None or any(c is None for c in coef):
        return F.lit(None).cast("double")
    total = F.lit(float(coef[0]))
    for c, name in zip(coef[1:], features):
        total = total + F.lit(float(c)) * F.col(name).cast("double")
    return total


def linear_score_from(coef_col: str, features: Sequence[str]) -> Column:
    """The same score with coefficients read from an array column (grouped models)."""
    total = F.get(F.col(coef_col), 0)
    for j, name in enumerate(features, start=1):
        total = total + F.get(F.col(coef_col), j) * F.col(name).cast("double")
    return total


def term_report(
    model: DataFrame,
    term_names: Sequence[str],
    groups: Sequence[str] = (),
    stats: dict | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per group and term from a model's parallel arrays.

    ``stats`` maps output column names to model array columns (``coef`` is
    the exploded one); the term name is ``term_names`` by position.  Terms
    with null statistics are kept with null values, so a group too small for
    inference still lists all its terms.  ``carry`` columns repeat on every
    row of their group.
    """
    stats = stats or {"coef": "coef", "std_err": "std_err", "t_stats": "t_stats", "p_values": "p_values"}
    names = F.array(*[F.lit(n) for n in term_names])
    arrays = sorted({src for src in stats.values() if src != "coef"})
    exploded = model.select(*groups, F.posexplode("coef").alias("_pos", "_coef"), *arrays, *carry)
    cols = [F.get(names, F.col("_pos")).alias("attribute")]
    for out_name, src in stats.items():
        cols.append((F.col("_coef") if src == "coef" else F.get(F.col(src), F.col("_pos"))).alias(out_name))
    return exploded.select(*groups, *cols, *carry)


def summary_row(model: DataFrame, method: str, dependent: str, features: Sequence[str], grouping: str | None) -> DataFrame:
    """Fit summary: method, label, terms, grouping, groups fitted, rows used and skipped."""
    return model.agg(
        F.lit(method).alias("method"),
        F.lit(dependent).alias("dependent"),
        F.array(*[F.lit(f) for f in features]).alias("features"),
        F.lit(grouping).cast("string").alias("grouping"),
        F.count_if(F.col("num_rows") > 0).cast("long").alias("n_groups"),
        F.coalesce(F.sum("num_rows"), F.lit(0)).cast("long").alias("rows_used"),
        F.coalesce(F.sum(F.col("rows_total") - F.col("num_rows")), F.lit(0)).cast("long").alias("rows_skipped"),
    )
