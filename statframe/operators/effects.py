"""What a fitted logistic model says about the effect of one 0/1 feature."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def average_effect(df: DataFrame, coef: Sequence[float], features: Sequence[str], switched: str) -> dict | None:
    """Mean fitted risk with ``switched`` set to 1 and to 0 for every row, and the standard error of their difference.

    ``coef`` has the intercept first, then one entry per feature.  Rows with a
    null feature are skipped; ``df`` should hold the rows the model was fitted
    on.  The standard error follows from the model's covariance by the delta method; it is null if terms are
    collinear.  One pass over the rows; null without any.
    """
    place = 1 + list(features).index(switched)
    present = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    own = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]

    def spread_terms(x: Sequence, name: str) -> dict:
        score = reduce(lambda a, b: a + b, [F.lit(float(c)) * v for c, v in zip(coef, x, strict=True)])
        risk = 1 / (1 + F.exp(-score))
        return {f"{name}_risk": risk, f"{name}_curve": risk * (1 - risk)}

    settings = {"fitted": own, "on": [*own[:place], F.lit(1.0), *own[place + 1 :]], "off": [*own[:place], F.lit(0.0), *own[place + 1 :]]}
    rows = df.filter(present)
    for name, x in settings.items():
        rows = rows.withColumns(spread_terms(x, name))
    k = len(own)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    slopes = [F.avg(F.col("on_curve") * on - F.col("off_curve") * off) for on, off in zip(settings["on"], settings["off"], strict=True)]
    found = rows.agg(F.count("*"), F.avg("on_risk"), F.avg("off_risk"), *slopes, *[F.sum(F.col("fitted_curve") * own[i] * own[j]) for i, j in pairs]).first()
    if not found[0]:
        return None
    information = np.empty((k, k))
    for (i, j), value in zip(pairs, found[3 + k :], strict=True):
        information[i, j] = information[j, i] = value
    slope = np.array(found[3 : 3 + k])
    scale = np.sqrt(np.diag(information))
    regular = scale.min() > 0 and np.linalg.matrix_rank(information / np.outer(scale, scale), hermitian=True) == k
    error = float(np.sqrt(slope @ np.linalg.solve(information, slope))) if regular else None
    return {"risk_with": found[1], "risk_without": found[2], "std_error": error, "num_rows": found[0]}
