"""Jobs over ``census_records``: the earnings regression and its companions.

The regression is yearly earnings on an intercept, weekly hours, a bachelor
degree indicator and a marriage indicator.  Rows with a null among these four
are skipped (and counted); repeated rows count once per occurrence, and the
earnings top code is an ordinary value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.bagging import bagged_ols
from statframe.operators.clustered import fit_weighted_clustered, fit_within
from statframe.operators.elastic_net import fit_elastic_net
from statframe.operators.indexing import dense_row_index, round_robin_groups
from statframe.operators.keys import key_violations
from statframe.operators.linear import (
    design_moments,
    fit_ols,
    linear_score,
    merged_moments,
    moments_of,
    residual_sum_of_squares,
    solve_ols,
    summary_row,
    term_report,
)
from statframe.operators.penalised_logistic import fit_logistic_levels
from statframe.operators.sampling import draw_indices
from statframe.operators.splitting import split_seeded
from statframe.sources import SCHEMAS, read_table, save_table, table_file
from statframe.streaming.jobs import stream_linear_model

LABEL = "earns"
FEATURES = ["hours", "bachelor", "married"]
TERMS = ["1", "hours", "bachelor", "married"]
LM_TERMS = ["(Intercept)", "hours", "bachelor", "married"]
MODEL_COLUMNS = ["coef", "std_err", "t_stats", "p_values", "r2", "num_rows"]
BAGS, BAG_SIZE = 500, 750


def census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census_records")


def earnings_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The earnings regression over every census record (one model row)."""
    return fit_ols(census(spark, folder), LABEL, FEATURES)


def earnings_coefficients(spark: SparkSession, folder: str) -> list[float] | None:
    """The fitted coefficients, brought to the driver (four numbers)."""
    return earnings_fit(spark, folder).first()["coef"]


def census_earnings_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the earnings regression with inference; save the model and its summary."""
    fit = earnings_fit(spark, folder).persist()
    model = save_table(fit.select(*MODEL_COLUMNS), "census_earnings_ols")
    save_table(summary_row(fit, "linregr", LABEL, TERMS, None), "census_earnings_ols_summary")
    fit.unpersist()
    return model


def census_earnings_ols_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per term: coefficient, standard error, t statistic and p-value."""
    return term_report(earnings_fit(spark, folder), TERMS)


def census_earnings_ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Method, label, terms, and rows used and skipped by the earnings fit."""
    return summary_row(earnings_fit(spark, folder), "linregr", LABEL, TERMS, None)


def census_earnings_lm_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Named coefficient statistics, leaving out terms collinear with earlier ones."""
    fit = fit_ols(census(spark, folder), LABEL, FEATURES, estimable_only=True)
    names = F.array(*[F.lit(n) for n in LM_TERMS])
    rows = fit.select(F.posexplode("coef").alias("_pos", "coef_est"), "terms", "std_err", "t_stats", "p_values")
    return rows.select(
        F.get(names, F.get(F.col("terms"), F.col("_pos"))).alias("variable"),
        "coef_est",
        F.get(F.col("std_err"), F.col("_pos")).alias("std_error"),
        F.get(F.col("t_stats"), F.col("_pos")).alias("t_stat"),
        F.get(F.col("p_values"), F.col("_pos")).alias("p_value"),
    )


def census_earnings_lm_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and slopes as (position, coefficient) rows."""
    fit = earnings_fit(spark, folder)
    return fit.select(F.posexplode("coef").alias("position", "coefficient")).select(
        F.col("position").cast("int"), "coefficient"
    )


def census_earnings_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its predicted earnings and residual; saved as a table."""
    coef = earnings_coefficients(spark, folder)
    records = census(spark, folder)
    scored = records.withColumn("predict", linear_score(coef, FEATURES)).withColumn(
        "residual", F.col(LABEL).cast("double") - F.col("predict")
    )
    return save_table(scored, "census_earnings_scored")


def census_earnings_ols_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """A separate earnings regression per state (as stored), one row per state and term.

    States too small for inference keep their rows with null statistics.  The
    grouped model table and its summary row are saved.
    """
    fit = fit_ols(census(spark, folder), LABEL, FEATURES, ["state"], keep_empty=True).persist()
    model = save_table(fit.where(F.col("num_rows") > 0).select("state", *MODEL_COLUMNS), "census_earnings_ols_by_state")
    save_table(summary_row(fit, "linregr", LABEL, TERMS, "state"), "census_earnings_ols_by_state_summary")
    fit.unpersist()
    return term_report(model, TERMS, ["state"], carry=["num_rows"])


def census_earnings_ols_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """A separate earnings regression per survey year, one row per year and term.

    The grouped model table and its summary row are saved.
    """
    fit = fit_ols(census(spark, folder), LABEL, FEATURES, ["survey_year"], keep_empty=True).persist()
    model = save_table(fit.where(F.col("num_rows") > 0).select("survey_year", *MODEL_COLUMNS), "census_earnings_ols_by_year")
    save_table(summary_row(fit, "linregr", LABEL, TERMS, "survey_year"), "census_earnings_ols_by_year_summary")
    fit.unpersist()
    return term_report(model, TERMS, ["survey_year"], carry=["num_rows"])


def census_earnings_survey_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """The earnings regression of the population: rows count by survey weight, and a person's answers as dependent."""
    fit = fit_weighted_clustered(census(spark, folder), LABEL, FEATURES, "weight", "person_id")
    return fit.withColumnRenamed("num_clusters", "num_persons")


def census_earnings_within_person(spark: SparkSession, folder: str) -> DataFrame:
    """How earnings move when the same person's hours, degree or marriage change: a constant for every person."""
    return fit_within(census(spark, folder), LABEL, FEATURES, "person_id").withColumnRenamed("num_clusters", "num_persons")


def census_degree_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Which occupations go with a bachelor degree, beyond age and hours; saved."""
    return save_table(fit_logistic_levels(census(spark, folder), "bachelor", ["age", "hours"], "occupation"), "census_degree_by_occupation")


def census_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of census rows, repeats and rows with nulls included."""
    return census(spark, folder).agg(F.count(F.lit(1)).alias("num_rows"))


def census_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten records: a size-limited look that need not read the whole table."""
    return census(spark, folder).limit(10)


def census_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids that are null or carried by more than one row."""
    return key_violations(census(spark, folder), "record_id")


def census_dense_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record numbered 1..N (``rownum``), the index bootstrap draws join on."""
    return dense_row_index(census(spark, folder), "rownum")


def census_round_robin_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Records dealt into 10 near-equal groups by their dense row index."""
    return round_robin_groups(dense_row_index(census(spark, folder), "rownum"), 10)


def census_split_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test label per record from a draw keyed by record id (seed 0, 80% train); saved.

    The labelled table is written straight from the scan partitions, which
    Spark sizes evenly from the input bytes, so no key-based placement and no
    extra shuffle are introduced.
    """
    labelled = split_seeded(census(spark, folder), ["record_id"], 0.8, seed=0)
    return save_table(labelled, "census_split_seeded")


def sample_indices(spark: SparkSession, folder: str) -> DataFrame:
    """N row numbers drawn uniformly from 1..N (N = census rows): one full bootstrap's indices."""
    n = census(spark, folder).count()
    return draw_indices(spark, n, n, seed=0).select("rownum")


def census_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Split by a draw keyed on record id (seed 0, 80/20), fit on train, RMSE on both parts.

    One pass computes the regression moments of each part.  The train
    moments give the fit, and each part's residual sum of squares follows
    exactly from its own moments and the train coefficients, so no second
    pass over the rows is needed.
    """
    rows = split_seeded(census(spark, folder), ["record_id"], 0.8, seed=0, random_col=None)
    parts = {r["train_test"]: r.asDict() for r in design_moments(rows, LABEL, FEATURES, ["train_test"]).collect()}
    nvars = len(FEATURES) + 1
    train = parts.get("train")
    coef = None
    if train and train["n"]:
        n, mean, cov = moments_of(train, nvars)
        coef = solve_ols(n, mean, cov)["coef"]

    def part_stats(name):
        rec = parts.get(name)
        if not rec or not rec["n"]:
            return 0, None
        n, mean, cov = moments_of(rec, nvars)
        return n, (residual_sum_of_squares(n, mean, cov, coef) / n) ** 0.5 if coef else None

    n_train, rmse_train = part_stats("train")
    n_test, rmse_test = part_stats("test")
    schema = "num_train bigint, num_test bigint, rmse_train double, rmse_test double"
    return spark.createDataFrame([(n_train, n_test, rmse_train, rmse_test)], schema)


def census_earnings_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the earnings regression predicts each survey year from the records that had arrived before it began.

    A record can be learned from in all years after both its survey year and
    its arrival (UTC).  One pass computes the moments per survey year and first such year;
    fits and errors of all years follow from them.
    """
    arrived = F.year(F.convert_timezone(None, F.lit("UTC"), F.col("recorded_at")))
    rows = census(spark, folder).withColumn("known_from", F.greatest("survey_year", arrived) + 1)
    parts = [(r["survey_year"], r["known_from"], moments_of(r, len(FEATURES) + 1)) for r in design_moments(rows, LABEL, FEATURES, ["survey_year", "known_from"]).filter("n > 0").collect()]
    out = []
    for year in sorted({p[0] for p in parts}):
        if not (known := [m for _, known_from, m in parts if known_from <= year]):
            continue
        train, test = merged_moments(known), merged_moments([m for own, _, m in parts if own == year])
        coef = solve_ols(*train)["coef"]
        error = float(test[1][0] - coef[0] - np.dot(coef[1:], test[1][1:]))
        rmse, baseline = ((residual_sum_of_squares(*test, c) / test[0]) ** 0.5 for c in (coef, [train[1][0], *[0.0] * len(FEATURES)]))
        out.append((year, train[0], test[0], float(rmse), error, float(baseline)))
    return spark.createDataFrame(out, "survey_year int, num_train long, num_test long, rmse double, mean_error double, baseline_rmse double")


def census_bagged_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the earnings regression on 500 bootstrap bags of 750 usable records; summarise per term.

    All 375,000 draws are made in one pass and joined once to the numbered
    usable records; the 500 fits are one grouped aggregation.  Per term the
    mean and sample standard deviation of the coefficient over bags follow.
    """
    return bagged_ols(census(spark, folder), LABEL, FEATURES, TERMS, bags=BAGS, bag_size=BAG_SIZE, seed=0)


def census_earnings_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net (alpha 0.5, lambda 0.1, standardised features) of earnings; model saved."""
    model = fit_elastic_net(census(spark, folder), LABEL, FEATURES, alpha=0.5, lam=0.1)
    return save_table(model.select("features_selected", "coef_nonzero", "intercept"), "census_earnings_elastic_net")


def census_earnings_ols_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """The earnings regression kept current over census records read as a stream."""
    source = table_file(folder, "census_records")
    return stream_linear_model(spark, source, SCHEMAS["census_records"], LABEL, FEATURES, "census_earnings_ols_stream")


# Expected-result SQL (DuckDB dialect).  The coefficients solve the centred normal
# equations by Cramer's rule, valid while the three features are not collinear.
CENSUS_RECORD_COUNT_SQL = "SELECT count(*) AS num_rows FROM census_records"

CENSUS_KEY_VIOLATIONS_SQL = """
WITH per_row AS (SELECT *, count(*) AS copies FROM census_records GROUP BY ALL)
SELECT record_id, sum(copies)::BIGINT AS num_rows, count(*)::BIGINT AS num_distinct
FROM per_row
GROUP BY record_id
HAVING record_id IS NULL OR sum(copies) > 1
"""

CENSUS_EARNINGS_LM_COEFFICIENTS_SQL = """
WITH r AS (
  SELECT earns::DOUBLE AS y, hours::DOUBLE AS a, bachelor::DOUBLE AS b, married::DOUBLE AS c
  FROM census_records
  WHERE earns IS NOT NULL AND hours IS NOT NULL AND bachelor IS NOT NULL AND married IS NOT NULL
), m AS (
  SELECT avg(y) AS my, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
         var_pop(a) AS saa, covar_pop(a, b) AS sab, covar_pop(a, c) AS sac,
         var_pop(b) AS sbb, covar_pop(b, c) AS sbc, var_pop(c) AS scc,
         covar_pop(a, y) AS say, covar_pop(b, y) AS sby, covar_pop(c, y) AS scy
  FROM r
), d AS (
  SELECT *,
         saa * (sbb * scc - sbc * sbc) - sab * (sab * scc - sbc * sac) + sac * (sab * sbc - sbb * sac) AS det,
         say * (sbb * scc - sbc * sbc) - sab * (sby * scc - sbc * scy) + sac * (sby * sbc - sbb * scy) AS da,
         saa * (sby * scc - scy * sbc) - say * (sab * scc - sbc * sac) + sac * (sab * scy - sby * sac) AS db,
         saa * (sbb * scy - sby * sbc) - sab * (sab * scy - sby * sac) + say * (sab * sbc - sbb * sac) AS dc
  FROM m
), b AS (SELECT my, ma, mb, mc, da / det AS ba, db / det AS bb, dc / det AS bc FROM d)
SELECT 0 AS position, my - ba * ma - bb * mb - bc * mc AS coefficient FROM b
UNION ALL SELECT 1, ba FROM b
UNION ALL SELECT 2, bb FROM b
UNION ALL SELECT 3, bc FROM b
"""

CENSUS_EARNINGS_OLS_SUMMARY_SQL = """
SELECT 'linregr' AS method, 'earns' AS dependent, ['1', 'hours', 'bachelor', 'married'] AS features,
       CAST(NULL AS VARCHAR) AS grouping, CAST(1 AS BIGINT) AS n_groups,
       count(*) FILTER (WHERE earns IS NOT NULL AND hours IS NOT NULL AND bachelor IS NOT NULL AND married IS NOT NULL) AS rows_used,
       count(*) FILTER (WHERE earns IS NULL OR hours IS NULL OR bachelor IS NULL OR married IS NULL) AS rows_skipped
FROM census_records
"""


def census_earnings_ols_by_state_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state earnings regressions kept current over census records read as a stream."""
    source = table_file(folder, "census_records")
    return stream_linear_model(
        spark, source, SCHEMAS["census_records"], LABEL, FEATURES, "census_earnings_ols_by_state_stream", groups=["state"]
    )

# The regression with a constant for every person, from the columns less each person's own means.
CENSUS_EARNINGS_WITHIN_PERSON_SQL = """
WITH used AS (
    SELECT person_id, earns::DOUBLE AS y, hours::DOUBLE AS a, bachelor::DOUBLE AS b, married::DOUBLE AS c
    FROM census_records
    WHERE earns IS NOT NULL AND hours IS NOT NULL AND bachelor IS NOT NULL AND married IS NOT NULL
), centred AS (
    SELECT person_id,
           y - avg(y) OVER person AS y, a - avg(a) OVER person AS a, b - avg(b) OVER person AS b, c - avg(c) OVER person AS c
    FROM used
    WINDOW person AS (PARTITION BY person_id)
), m AS (
    SELECT count(*) AS n, count(DISTINCT person_id) AS g, sum(y * y) AS yy,
           sum(a * a) AS aa, sum(b * b) AS bb, sum(c * c) AS cc, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * c) AS bc,
           sum(a * y) AS ay, sum(b * y) AS hy, sum(c * y) AS cy
    FROM centred
), inverse AS (
    SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det
    FROM m
), i AS (
    SELECT *, (bb * cc - bc * bc) / det AS i11, (aa * cc - ac * ac) / det AS i22, (aa * bb - ab * ab) / det AS i33,
           (ac * bc - ab * cc) / det AS i12, (ab * bc - ac * bb) / det AS i13, (ab * ac - aa * bc) / det AS i23
    FROM inverse
), fit AS (
    SELECT *, i11 * ay + i12 * hy + i13 * cy AS b1, i12 * ay + i22 * hy + i23 * cy AS b2, i13 * ay + i23 * hy + i33 * cy AS b3
    FROM i
), scaled AS (
    SELECT *, (yy - b1 * ay - b2 * hy - b3 * cy) / (n - g - 3) AS s2
    FROM fit
)
SELECT 'hours' AS attribute, b1 AS coef, sqrt(s2 * i11) AS std_err, n AS num_rows, g AS num_persons FROM scaled
UNION ALL SELECT 'bachelor', b2, sqrt(s2 * i22), n, g FROM scaled
UNION ALL SELECT 'married', b3, sqrt(s2 * i33), n, g FROM scaled
"""

CENSUS_EARNINGS_BACKTEST_SQL = """
WITH used AS (
    SELECT survey_year AS y, recorded_at AS at, earns::DOUBLE AS e, hours::DOUBLE AS a, bachelor::DOUBLE AS b, married::DOUBLE AS c
    FROM census_records
    WHERE earns IS NOT NULL AND hours IS NOT NULL AND bachelor IS NOT NULL AND married IS NOT NULL
), train AS (
    SELECT t.y, count(*) AS n, avg(e) AS me, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
           var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc, covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(a, e) AS ae, covar_pop(b, e) AS be, covar_pop(c, e) AS ce
    FROM (SELECT DISTINCT y FROM used) t JOIN used u ON u.y < t.y AND u.at < make_timestamp(t.y, 1, 1, 0, 0, 0)
    GROUP BY t.y
), det AS (
    SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS d
    FROM train
), slopes AS (
    SELECT *,
           ((bb * cc - bc * bc) * ae + (ac * bc - ab * cc) * be + (ab * bc - ac * bb) * ce) / d AS sa,
           ((ac * bc - ab * cc) * ae + (aa * cc - ac * ac) * be + (ab * ac - aa * bc) * ce) / d AS sb,
           ((ab * bc - ac * bb) * ae + (ab * ac - aa * bc) * be + (aa * bb - ab * ab) * ce) / d AS sc
    FROM det
), errors AS (
    SELECT s.y, s.n, u.e - (me + sa * (u.a - ma) + sb * (u.b - mb) + sc * (u.c - mc)) AS r, u.e - me AS r0
    FROM slopes s JOIN used u ON u.y = s.y
)
SELECT y AS survey_year, n AS num_train, count(*) AS num_test, sqrt(avg(r * r)) AS rmse, avg(r) AS mean_error, sqrt(avg(r0 * r0)) AS baseline_rmse
FROM errors
GROUP BY y, n
"""
