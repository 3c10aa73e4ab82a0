"""Logistic regression by Newton's method (IRLS), over a whole table or per group.

Each Newton step is one aggregation pass over the persisted usable rows: per
group, the gradient X'(y - p), the Hessian X'WX, the log-likelihood and the
row count, as JVM aggregate expressions over per-row terms projected once.
All groups step together, so a grouped fit costs one pass per step, not one
per group.

The per-group state (coefficients, step count, previous log-likelihood) is
model-sized.  A single model passes its coefficients into the pass as
literals.  Up to ``DRIVER_GROUPS`` groups, the state is a small table
broadcast-joined to the rows by group key, and the k-by-k pseudo-inverse
steps run on the driver over the collected aggregate rows.  Beyond that the
state stays distributed: it is joined by key (broadcast while bounded),
stepped in ``mapInPandas`` and checkpointed each pass, so the lineage never
grows with the number of iterations.

Stopping: a group stops when its log-likelihood changes by less than ``tol``
or after ``max_iter`` steps.  ``converged`` is false at the cap, and also
when the last step is a direction of separation - every row is classified
at least as well along it, so the likelihood has no finite maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.operators.distributions import normal_two_sided
from statframe.operators.groupkeys import KEY, packed, unpacked
from statframe.operators.joins import BROADCAST_ROWS
from statframe.operators.linear import WIDE_FEATURES
from statframe.session import ensure_checkpoint_dir

_ARR = T.ArrayType(T.DoubleType(), True)
_RANK_TOL = 1e-12
_SEP_TOL = 1e-6


def _xs(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f).cast("double") for f in features]


def _dot(coef_terms: Sequence[Column], xs: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c * x for c, x in zip(coef_terms, xs)])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_terms(value, k: int) -> list[str] | None:
    """SQL for elements 0..k-1 of an array column name, or of a list of literals."""
    if value is None:
        return None
    if isinstance(value, str):
        return [f"get({value}, {j})" for j in range(k)]
    return [f"({float(v)!r}D)" for v in value]


def _pass(frame: DataFrame, keys: Sequence[str], label: str, features: Sequence[str], coef,
          step, usable: bool, extra_aggs: Sequence[str] = (), step_norm=None, intercept: bool = True) -> DataFrame:
    """Aggregate one Newton pass per group: gradient, Hessian, log-likelihood, counts.

    ``coef`` and ``step`` are the current coefficients and the last step:
    names of array columns (per-group state joined to the rows) or lists of
    numbers (a single model); ``coef`` None means all zero.  ``step_norm``
    is the step's Euclidean norm, a column name or a number.  The per-row score,
    probability and weight are projected once per row, then summed; the
    expressions are written as SQL text so that building a pass costs a few
    calls into the JVM, not thousands.
    """
    xs = ["1.0D"] * intercept + [f"CAST({_q(f)} AS DOUBLE)" for f in features]
    k = len(xs)
    coef_terms = _sql_terms(coef, k)
    step_terms = _sql_terms(step, k)
    eta = " + ".join(f"{c} * {x}" for c, x in zip(coef_terms, xs)) if coef_terms else "0.0D"
    carried = [c for c in frame.columns if c in ("coef", "steps", "ll_prev", "rows_total")]
    row_exprs = [*[_q(c) for c in keys], *carried, f"{eta} AS __eta", f"CAST({_q(label)} AS DOUBLE) AS __y"]
    row_exprs += [f"{x} AS __x{j}" for j, x in enumerate(xs) if j >= intercept]
    if usable:
        present = " AND ".join(f"{_q(c)} IS NOT NULL" for c in [label, *features])
        row_exprs.append(f"({present}) AS __use")
    if step_terms:
        row_exprs += [f"{t} AS __d{j}" for j, t in enumerate(step_terms)]
        row_exprs.append(f"{step_norm if isinstance(step_norm, str) else repr(float(step_norm)) + 'D'} AS __dn")
    rows = frame.selectExpr(*row_exprs).selectExpr(
        "*",
        "exp(-abs(__eta)) AS __e",
    ).selectExpr(
        "*",
        "CASE WHEN __eta >= 0 THEN 1.0D / (1.0D + __e) ELSE __e / (1.0D + __e) END AS __p",
        "__e / ((1.0D + __e) * (1.0D + __e)) AS __w",
        "__y * __eta - (greatest(__eta, 0.0D) + log1p(__e)) AS __ll",
    )
    if len(features) > WIDE_FEATURES:
        return _wide_pass(rows, keys, k, usable, bool(step_terms), extra_aggs, intercept)
    x = ["1.0D"] * intercept + [f"__x{j}" for j in range(intercept, k)]

    def g(v: str) -> str:
        return f"CASE WHEN __use THEN {v} END" if usable else v

    aggs = [*extra_aggs, f"count({g('1')}) AS n", f"sum({g('__ll')}) AS ll"]
    aggs += [f"sum({g(f'(__y - __p) * {x[j]}')}) AS g{j}" for j in range(k)]
    aggs += [f"sum({g(f'__w * {x[i]} * {x[j]}')}) AS h{i}_{j}" for i in range(k) for j in range(i, k)]
    if step_terms:
        xd = " + ".join(f"__d{j} * {x[j]}" for j in range(k))
        xnorm = "sqrt(" + " + ".join(f"{x[j]} * {x[j]}" for j in range(k)) + ")"
        dnorm = "__dn"
        margin = f"(2.0D * __y - 1.0D) * ({xd})"
        band = f"{_SEP_TOL!r}D * {xnorm} * {dnorm}"
        aggs += [f"count_if({margin} < -({band})) AS viol", f"count_if({margin} > {band}) AS agree"]
    else:
        aggs += ["CAST(1 AS BIGINT) AS viol", "CAST(0 AS BIGINT) AS agree"]
    return rows.groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def _wide_pass(rows: DataFrame, keys: Sequence[str], k: int, usable: bool, with_step: bool,
               extra_aggs: Sequence[str], intercept: bool) -> DataFrame:
    """The same pass output for many features: per-partition NumPy sums merged by ``Summarizer.sum``.

    Each task accumulates, per group, the row counts, log-likelihood,
    gradient, the upper triangle of X'WX and the separation counts into one
    vector; the vectors add element-wise in the JVM.  ``first(...)`` columns
    in ``extra_aggs`` are carried alongside.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    tri = np.triu_indices(k)
    carried = [a.split(" AS ")[1] for a in extra_aggs if a.startswith("first(")]
    xcols = [f"__x{j}" for j in range(intercept, k)]
    dcols = [f"__d{j}" for j in range(k)] if with_step else []
    width = 2 + 1 + k + len(tri[0]) + 2

    def accumulate(batches):
        acc: dict = {}
        firsts: dict = {}
        for pdf in batches:
            if not len(pdf):
                continue
            for key, part in pdf.groupby(list(keys), dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                use = part["__use"].to_numpy(dtype=bool) if usable else np.ones(len(part), dtype=bool)
                sub = part[use]
                x = np.column_stack([np.ones(len(sub))] * intercept + [sub[c].to_numpy(dtype=float) for c in xcols])
                y = sub["__y"].to_numpy(dtype=float)
                p = sub["__p"].to_numpy(dtype=float)
                w = sub["__w"].to_numpy(dtype=float)
                vec = np.zeros(width)
                vec[0] = len(part)
                vec[1] = len(sub)
                vec[2] = sub["__ll"].to_numpy(dtype=float).sum()
                vec[3:3 + k] = x.T @ (y - p)
                vec[3 + k:3 + k + len(tri[0])] = ((x * w[:, None]).T @ x)[tri]
                if with_step and len(sub):
                    d = sub[dcols].to_numpy(dtype=float)
                    margin = (2.0 * y - 1.0) * (x * d).sum(1)
                    band = _SEP_TOL * np.sqrt((x * x).sum(1)) * sub["__dn"].to_numpy(dtype=float)
                    vec[-2] = (margin < -band).sum()
                    vec[-1] = (margin > band).sum()
                elif not with_step:
                    vec[-2] = 1.0
                acc[key] = acc[key] + vec if key in acc else vec
                if key not in firsts:
                    firsts[key] = {c: part[c].iloc[0] for c in carried}
        out = [{**dict(zip(keys, key)), **firsts[key], "__vec": list(vec)} for key, vec in acc.items()]
        yield pd.DataFrame(out, columns=[*keys, *carried, "__vec"])

    schema = T.StructType([rows.schema[c] for c in [*keys, *carried]] + [T.StructField("__vec", T.ArrayType(T.DoubleType()))])
    partial = rows.mapInPandas(accumulate, schema)
    merged = partial.groupBy(*keys).agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("__vec")))).alias("__s"), *[F.first(c).alias(c) for c in carried]
    )
    cols = [F.col(c) for c in keys] + [F.col(c) for c in carried]
    if any(a.startswith("count(1) AS rows_total") for a in extra_aggs):
        cols.append(F.get("__s", 0).cast("long").alias("rows_total"))
    cols += [F.get("__s", 1).cast("long").alias("n"), F.get("__s", 2).alias("ll")]
    cols += [F.get("__s", 3 + j).alias(f"g{j}") for j in range(k)]
    cols += [F.get("__s", 3 + k + idx).alias(f"h{i}_{j}") for idx, (i, j) in enumerate(zip(*tri))]
    cols += [F.get("__s", width - 2).cast("long").alias("viol"), F.get("__s", width - 1).cast("long").alias("agree")]
    return merged.select(*cols)


def _pinv_psd(h: np.ndarray) -> np.ndarray:
    """Pseudo-inverse of a PSD matrix, rank judged on its unit-diagonal scaling."""
    d = np.sqrt(np.clip(np.diag(h), 0.0, None))
    live = d > 0
    if not live.any():
        return np.zeros_like(h)
    scaled = h[np.ix_(live, live)] / np.outer(d[live], d[live])
    ev = np.linalg.eigvalsh(scaled)
    rank = int((ev > _RANK_TOL * ev.max()).sum())
    w, v = np.linalg.eigh(h)
    k = len(w)
    vr, wr = v[:, k - rank:], w[k - rank:]
    return (vr / wr) @ vr.T


def _finite(values) -> list:
    return [float(v) if v is not None and math.isfinite(v) else None for v in values]


STATE_FIELDS = [
    T.StructField("coef", _ARR),
    T.StructField("ll_prev", T.DoubleType()),
    T.StructField("steps", T.IntegerType()),
    T.StructField("last_step", _ARR),
    T.StructField("done", T.BooleanType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("std_err", _ARR),
    T.StructField("z_stats", _ARR),
    T.StructField("p_values", _ARR),
    T.StructField("odds_ratios", _ARR),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("rows_total", T.LongType()),
]


def _newton(groups: Sequence[str], k: int, max_iter: int, tol: float):
    state_cols = [f.name for f in STATE_FIELDS]

    def finish(out, coef, h, ll, converged):
        cov = _pinv_psd(h)
        se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            z = coef / se
            odds = np.exp(coef)
        out.update(
            done=True, converged=bool(converged), std_err=_finite(se), z_stats=_finite(z),
            p_values=_finite([normal_two_sided(v) if math.isfinite(v) else None for v in z]),
            odds_ratios=_finite(odds), log_likelihood=float(ll),
        )

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                out = {g: rec[g] for g in groups}
                n = int(rec["n"])
                steps = int(rec["steps"])
                coef = np.zeros(k) if rec["coef"] is None else np.asarray(rec["coef"], dtype=float)
                ll_prev = rec["ll_prev"]
                ll_prev = None if ll_prev is None or (isinstance(ll_prev, float) and math.isnan(ll_prev)) else float(ll_prev)
                out.update({c: None for c in state_cols if c not in out})
                out.update(coef=[float(v) for v in coef], steps=steps, num_rows=n, rows_total=int(rec["rows_total"]), done=False)
                if n == 0:
                    out.update(done=True, converged=False, coef=None)
                    rows.append(out)
                    continue
                ll = float(rec["ll"])
                g = np.array([rec[f"g{j}"] for j in range(k)], dtype=float)
                h = np.empty((k, k))
                for i in range(k):
                    for j in range(i, k):
                        h[i, j] = h[j, i] = rec[f"h{i}_{j}"]
                separated = rec["viol"] == 0 and rec["agree"] > 0
                if ll_prev is not None and abs(ll - ll_prev) < tol:
                    finish(out, coef, h, ll, not separated)
                elif steps >= max_iter:
                    finish(out, coef, h, ll, False)
                else:
                    step = _pinv_psd(h) @ g
                    out.update(coef=[float(v) for v in coef + step], steps=steps + 1, ll_prev=ll, last_step=[float(v) for v in step])
                rows.append(out)
            yield pd.DataFrame(rows, columns=[*groups, *state_cols])

    return run


# Up to this many groups the per-group step runs on the driver over the
# collected aggregate rows (model-sized state); beyond it the steps run in
# ``mapInPandas`` and the state is checkpointed each iteration.
DRIVER_GROUPS = 10_000


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    groups: Sequence[str] = (),
    *,
    max_iter: int = 20,
    tol: float = 1e-8,
    intercept: bool = True,
) -> DataFrame:
    """Fit ``P(label = 1) = sigmoid(b0 + b . features)`` per group (or once).

    Without ``intercept`` there is no b0, and the arrays have one entry per feature.

    Rows with a null label or feature are skipped and counted.  Returns one
    row per group with ``coef``, ``std_err``, ``z_stats``, ``p_values`` (two
    sided, normal), ``odds_ratios``, ``log_likelihood``, ``num_iterations``,
    ``converged``, ``num_rows`` and ``rows_total``; groups without usable
    rows have null statistics and ``num_rows`` 0.
    """
    if groups and list(groups) != [KEY]:
        keyed = packed(df.select(*groups, *[F.col(c).alias(f"__x{i}") for i, c in enumerate([label, *features])]), groups)
        fit = fit_logistic(keyed, "__x0", [f"__x{i + 1}" for i in range(len(features))], [KEY], max_iter=max_iter, tol=tol, intercept=intercept)
        return unpacked(fit, [df.schema[g] for g in groups])
    spark = df.sparkSession
    k = len(features) + intercept
    names = [label, *features]
    keys = list(groups) or ["__grp"]
    base = df if groups else df.withColumn("__grp", F.lit(0))
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])

    # Pass 1: all coefficients zero; also counts every row of each group.
    first = _pass(base, keys, label, features, None, None, True, ["count(1) AS rows_total"], intercept=intercept).select(
        "*", F.lit(None).cast(_ARR).alias("coef"), F.lit(0).alias("steps"), F.lit(None).cast("double").alias("ll_prev")
    )
    key_fields = [first.schema[c] for c in keys]
    schema = T.StructType(key_fields + STATE_FIELDS)
    step_fn = _newton(keys, k, max_iter, tol)
    carried = ["coef", "steps", "ll_prev", "last_step", "rows_total"]
    side_schema = T.StructType(
        [T.StructField(f"__k_{f.name}", f.dataType, True) for f in key_fields]
        + [next(f for f in STATE_FIELDS if f.name == c) for c in carried]
        + [T.StructField("step_norm", T.DoubleType())]
    )

    def pass_stats(data: DataFrame, side: DataFrame) -> DataFrame:
        cond = reduce(lambda a, b: a & b, [data[c].eqNullSafe(side[f"__k_{c}"]) for c in keys])
        joined = data.join(side, cond, "inner").withColumnRenamed("last_step", "__last")
        firsts = [f"first({c}) AS {c}" for c in carried if c != "last_step"]
        return _pass(joined, keys, label, features, "coef", "__last", False, firsts, step_norm="step_norm", intercept=intercept)

    def literal_stats(data: DataFrame, row: dict) -> pd.DataFrame:
        step = row["last_step"]
        norm = float(np.sqrt(np.dot(step, step)))
        stats = _pass(data, keys, label, features, row["coef"], step, False, step_norm=norm, intercept=intercept).toPandas()
        for c in carried:
            if c != "last_step":
                stats[c] = [row[c]] * len(stats)
        return stats

    data = base.where(usable).select(*keys, *names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        head = first.limit(DRIVER_GROUPS + 1).toPandas()
        if head.empty and not groups:
            # a single model over no rows still reports its (empty) fit
            head = pd.DataFrame([{**{c: None for c in head.columns}, "__grp": 0, "rows_total": 0, "n": 0, "steps": 0}])
        if len(head) <= DRIVER_GROUPS:
            state = pd.concat(list(step_fn(iter([head]))), ignore_index=True)
            for _ in range(max_iter + 1):
                active = state[~state["done"].astype(bool)]
                if active.empty:
                    break
                if not groups:
                    stats = literal_stats(data, active.iloc[0].to_dict())
                else:
                    side_pdf = active[keys + carried].rename(columns={c: f"__k_{c}" for c in keys})
                    side_pdf["step_norm"] = [float(np.sqrt(np.dot(d, d))) for d in side_pdf["last_step"]]
                    side = F.broadcast(spark.createDataFrame(side_pdf, side_schema))
                    stats = pass_stats(data, side).toPandas()
                advanced = pd.concat(list(step_fn(iter([stats]))), ignore_index=True)
                finished = state[state["done"].astype(bool)]
                state = pd.DataFrame(finished.to_dict("records") + advanced.to_dict("records"), columns=state.columns)
            result = spark.createDataFrame(state, schema)
        else:
            ensure_checkpoint_dir(spark)
            result = first.mapInPandas(step_fn, schema).checkpoint(eager=True)
            for _ in range(max_iter + 1):
                active = result.where(~F.col("done"))
                n_active = active.count()
                if n_active == 0:
                    break
                norm = F.sqrt(F.aggregate("last_step", F.lit(0.0), lambda acc, v: acc + v * v))
                side = active.select(*[F.col(c).alias(f"__k_{c}") for c in keys], *carried, norm.alias("step_norm"))
                side = F.broadcast(side) if n_active <= BROADCAST_ROWS else side
                advanced = pass_stats(data, side).mapInPandas(step_fn, schema)
                result = result.where(F.col("done")).unionByName(advanced).checkpoint(eager=True)
    finally:
        data.unpersist()

    out = result.select(
        *keys, "coef", "std_err", "z_stats", "p_values", "odds_ratios", "log_likelihood",
        F.col("steps").alias("num_iterations"), "converged", "num_rows", "rows_total",
    )
    return out if groups else out.drop("__grp")


def logistic_predict(coef: Sequence[float] | None, features: Sequence[str]) -> Column:
    """1 when the linear score is above 0 (fitted probability above 0.5), else 0; null if a feature is null."""
    if coef is None:
        return F.lit(None).cast("int")
    score = _dot([F.lit(float(c)) for c in coef], _xs(features))
    return F.when(score > 0, F.lit(1)).when(score.isNotNull(), F.lit(0)).cast("int")


def correct_flag(pred: Column, label: Column) -> Column:
    """1 when the prediction equals the label, 0 when not, null when either is null."""
    return (pred == label).cast("int")
