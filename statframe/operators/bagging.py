"""Bagged regression: one least-squares fit per bootstrap bag, summarised per term."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.linear import fit_ols
from statframe.operators.sampling import bootstrap_bags


def bagged_ols(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    term_names: Sequence[str],
    *,
    bags: int = 500,
    bag_size: int = 750,
    seed: int = 0,
) -> DataFrame:
    """Fit ``label ~ 1 + features`` on each bag; per term the mean and sample sd of the coefficient.

    Candidates are the rows of ``df`` with the label and all features
    present, each repeat its own candidate.  All draws are made in one pass
    and looked up with one join; the fits are one grouped aggregation by bag.
    Returns ``attribute``, ``mean_coef``, ``sd_coef`` and ``num_bags``.
    """
    usable = df.select(label, *features).dropna()
    drawn = bootstrap_bags(usable, bags, bag_size, seed=seed)
    fits = fit_ols(drawn, label, features, ["groupnum"])
    names = F.array(*[F.lit(n) for n in term_names])
    per_term = fits.select(F.posexplode("coef").alias("pos", "c"))
    summary = per_term.groupBy("pos").agg(
        F.avg("c").alias("mean_coef"), F.stddev_samp("c").alias("sd_coef"), F.count(F.lit(1)).cast("int").alias("num_bags")
    )
    return summary.select(F.get(names, F.col("pos")).alias("attribute"), "mean_coef", "sd_coef", "num_bags")
