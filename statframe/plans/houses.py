"""Jobs over ``house_listings``: the price regression, its per-bedroom
variant, scoring, elastic net, coordinate text, whole-column totals,
bootstrap resamples and a key-ordered copy of the listings.

The price regression is asking price on an intercept, the yearly tax, the
number of bathrooms and the living area.  Rows with a null among these four
are skipped; repeats count once per occurrence; lot and bedroom play no part
in the fit (bedroom only groups it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.formatting import with_coord_text
from statframe.operators.bagging import bagged_ols
from statframe.operators.elastic_net import elastic_net_report, fit_elastic_net, fit_elastic_net_path
from statframe.operators.group_functions import quartiles
from statframe.operators.joins import attach_by_key
from statframe.operators.linear import fit_ols, linear_score_from, summary_row, term_report
from statframe.operators.sampling import bootstrap_bags, pack_bags, resample_in_place
from statframe.sources import read_table, save_table, write_sorted

LABEL = "price"
FEATURES = ["tax", "bath", "size"]
TERMS = ["intercept", "tax", "bath", "size"]
LM_TERMS = ["(Intercept)", "tax", "bath", "size"]
MODEL_COLUMNS = ["coef", "std_err", "t_stats", "p_values", "r2", "num_rows"]
REPORT_STATS = {"coefficient": "coef", "standard_error": "std_err", "t_stat": "t_stats", "p_value": "p_values"}
GROUP_REPORT_STATS = {"coefficient": "coef", "standard_error": "std_err", "t_stat": "t_stats", "pvalue": "p_values"}
LISTING_COLUMNS = ["listing_id", "zip", "bedroom", "bath", "size", "lot", "tax", "price", "listed_at"]
BAGS, BAG_SIZE = 500, 750
BAG_COLUMNS = ["listing_id", "tax", "bath", "size", "price"]


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_listings")


def price_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fit_ols(listings(spark, folder), LABEL, FEATURES)


def price_fit_by_bedroom(spark: SparkSession, folder: str, keep_empty: bool = False) -> DataFrame:
    return fit_ols(listings(spark, folder), LABEL, FEATURES, ["bedroom"], keep_empty=keep_empty)


def house_price_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the price regression with inference; save the model and its summary."""
    fit = price_fit(spark, folder).persist()
    model = save_table(fit.select(*MODEL_COLUMNS), "house_price_ols")
    save_table(summary_row(fit, "linregr", LABEL, TERMS, None), "house_price_ols_summary")
    fit.unpersist()
    return model


def house_price_ols_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per term of the price regression: coefficient, standard error, t and p."""
    return term_report(price_fit(spark, folder), TERMS, stats=REPORT_STATS)


def house_price_ols_no_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """The price regression without a base price: what each unit of tax, bath and size adds from zero; saved."""
    fit = fit_ols(listings(spark, folder), LABEL, FEATURES, intercept=False).persist()
    model = save_table(fit.filter("num_rows > 0").select(*MODEL_COLUMNS), "house_price_ols_no_intercept")
    save_table(summary_row(fit, "linregr", LABEL, FEATURES, None), "house_price_ols_no_intercept_summary")
    fit.unpersist()
    return term_report(model, FEATURES, stats=GROUP_REPORT_STATS, carry=["num_rows"])


def house_price_ols_by_bedroom(spark: SparkSession, folder: str) -> DataFrame:
    """One price regression per bedroom count (null bedroom is its own group).

    A group with a single usable listing keeps its minimum-norm coefficients
    and null statistics.  The grouped model and summary tables are saved.
    """
    fit = price_fit_by_bedroom(spark, folder, keep_empty=True).persist()
    model = save_table(fit.where(F.col("num_rows") > 0).select("bedroom", *MODEL_COLUMNS), "house_price_ols_by_bedroom")
    save_table(summary_row(fit, "linregr", LABEL, TERMS, "bedroom"), "house_price_ols_by_bedroom_summary")
    fit.unpersist()
    return model


def house_price_ols_by_zip_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per postal area and term, for areas with enough listings for p-values.

    The models of all areas are saved.
    """
    fit = fit_ols(listings(spark, folder), LABEL, FEATURES, ["zip"])
    model = save_table(fit.select("zip", *MODEL_COLUMNS), "house_price_ols_by_zip")
    return term_report(model.where(F.col("p_values").isNotNull()), TERMS, ["zip"], stats=GROUP_REPORT_STATS)


def house_price_ols_by_bedroom_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bedroom group and term; groups too small for inference keep null statistics."""
    return term_report(price_fit_by_bedroom(spark, folder), TERMS, ["bedroom"], stats=GROUP_REPORT_STATS)


def house_price_ols_by_bedroom_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Method, label, terms, grouping, groups fitted, and rows used and skipped by the grouped fit."""
    return summary_row(price_fit_by_bedroom(spark, folder, keep_empty=True), "linregr", LABEL, TERMS, "bedroom")


def house_price_by_bedroom_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with the prediction and residual of its own bedroom group's model."""
    models = price_fit_by_bedroom(spark, folder).select("bedroom", F.col("coef").alias("__coef")).persist()
    rows = listings(spark, folder)
    scored = attach_by_key(rows, models, ["bedroom"], how="left", small_rows=models.count())
    predict = linear_score_from("__coef", FEATURES)
    out = scored.withColumn("predict", predict).withColumn("residual", F.col(LABEL).cast("double") - F.col("predict"))
    return out.select(*rows.columns, "predict", "residual")


def house_price_lm_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Named coefficient statistics of the price regression, leaving out terms collinear with earlier ones."""
    fit = fit_ols(listings(spark, folder), LABEL, FEATURES, estimable_only=True)
    names = F.array(*[F.lit(n) for n in LM_TERMS])
    rows = fit.select(F.posexplode("coef").alias("_pos", "coef_est"), "terms", "std_err", "t_stats", "p_values")
    return rows.select(
        F.get(names, F.get(F.col("terms"), F.col("_pos"))).alias("variable"),
        "coef_est",
        F.get(F.col("std_err"), F.col("_pos")).alias("std_error"),
        F.get(F.col("t_stats"), F.col("_pos")).alias("t_stat"),
        F.get(F.col("p_values"), F.col("_pos")).alias("p_value"),
    )


def house_price_lm_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and slopes of the price regression as (position, coefficient) rows."""
    return price_fit(spark, folder).select(F.posexplode("coef").alias("position", "coefficient")).select(
        F.col("position").cast("int"), "coefficient"
    )


def house_coord_text_r(spark: SparkSession, folder: str) -> DataFrame:
    """'(tax, size)' per listing, whole numbers without a decimal point, NA for missing."""
    rows = listings(spark, folder).select("listing_id", "tax", "size")
    return with_coord_text(rows, "tax", "size", "r", "coord_r")


def house_coord_text_py(spark: SparkSession, folder: str) -> DataFrame:
    """'(tax, size)' per listing printed as decimals ('590.0'), None for missing."""
    rows = listings(spark, folder).select("listing_id", "tax", "size")
    return with_coord_text(rows, "tax", "size", "py", "coord_py")


def _tax_bedroom_total() -> F.Column:
    tax = F.coalesce(F.sum("tax"), F.lit(0)).cast("double")
    beds = F.coalesce(F.sum("bedroom"), F.lit(0)).cast("double")
    return (tax + beds).alias("total")


def house_tax_bedroom_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all tax values plus sum of all bedroom counts, as one double.

    A whole-column function that decomposes into sums runs as Spark's own
    partial aggregation: nothing is packed into a single row.
    """
    return listings(spark, folder).agg(_tax_bedroom_total())


def house_tax_bedroom_total_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The same total per postal area."""
    return listings(spark, folder).groupBy("zip").agg(_tax_bedroom_total())


def house_price_quartiles_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """What living space costs per postal area: quartiles of price per square foot, over listings that state both."""
    per_foot = F.when(F.col("size") > 0, F.col("price") / F.col("size"))
    return quartiles(listings(spark, folder).select("zip", per_foot.alias("per_foot")), "per_foot", ["zip"])


def house_bootstrap_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One bootstrap resample of all listings (N draws with replacement), saved."""
    sample = resample_in_place(listings(spark, folder), seed=0)
    return save_table(sample.select("rownum", *LISTING_COLUMNS), "house_bootstrap_sample")


def house_bags_long(spark: SparkSession, folder: str) -> DataFrame:
    """500 bootstrap bags of 750 listings, one row per draw with its bag number."""
    bags = bootstrap_bags(listings(spark, folder), BAGS, BAG_SIZE, seed=0)
    return bags.select("groupnum", "rownum", *LISTING_COLUMNS)


def house_bootstrap_bags(spark: SparkSession, folder: str) -> DataFrame:
    """500 bags of 750 listings drawn in one pass, each stored as one row of aligned arrays.

    The table is placed by ``groupnum``: each file holds whole bags of one
    hash range.  Packing already groups by bag, so the placement costs no
    second shuffle.
    """
    bags = bootstrap_bags(listings(spark, folder), BAGS, BAG_SIZE, seed=0)
    packed = pack_bags(bags, BAG_COLUMNS)
    return save_table(packed, "house_bootstrap_bags", distribute_by=["groupnum"])


def house_listings_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """All listings written in ascending listing id order (nulls last) with their position."""
    return write_sorted(listings(spark, folder), "house_listings_sorted", [F.asc_nulls_last("listing_id")])


def price_elastic_net(spark: SparkSession, folder: str, groups=()) -> DataFrame:
    return fit_elastic_net(listings(spark, folder), LABEL, FEATURES, groups, alpha=0.5, lam=0.1)


def house_price_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net (alpha 0.5, lambda 0.1, standardised features) of price; model saved."""
    model = price_elastic_net(spark, folder).select("features_selected", "coef_nonzero", "intercept")
    return save_table(model, "house_price_elastic_net")


def house_price_elastic_net_unscaled(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net of price with tax, bathrooms and living area in their own units; model saved."""
    model = fit_elastic_net(listings(spark, folder), LABEL, FEATURES, alpha=0.5, lam=0.1, standardise=False)
    return save_table(model.select("features_selected", "coef_nonzero", "intercept"), "house_price_elastic_net_unscaled")


def house_price_elastic_net_report(spark: SparkSession, folder: str) -> DataFrame:
    """The elastic-net model as one row per selected feature plus an intercept row."""
    return elastic_net_report(price_elastic_net(spark, folder))


def house_price_elastic_net_path(spark: SparkSession, folder: str) -> DataFrame:
    """How the elastic-net coefficients of price grow as the penalty falls to 0.1, in three steps."""
    return fit_elastic_net_path(listings(spark, folder), LABEL, FEATURES, alpha=0.5, last=0.1, steps=3)


def house_price_elastic_net_by_bedroom(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net per bedroom count, each group standardised by its own moments."""
    model = price_elastic_net(spark, folder, ["bedroom"])
    return model.select("bedroom", "features_selected", "coef_nonzero", "intercept")


# Expected-result SQL (DuckDB dialect).  The coefficients solve the centred normal
# equations by Cramer's rule, valid while the three features are not collinear.
HOUSE_TAX_BEDROOM_TOTAL_SQL = """
SELECT (coalesce(sum(tax), 0) + coalesce(sum(bedroom), 0))::DOUBLE AS total FROM house_listings
"""

HOUSE_TAX_BEDROOM_TOTAL_BY_ZIP_SQL = """
SELECT zip, (coalesce(sum(tax), 0) + coalesce(sum(bedroom), 0))::DOUBLE AS total FROM house_listings GROUP BY zip
"""

HOUSE_COORD_TEXT_PY_SQL = """
SELECT listing_id, tax, size,
       '(' || coalesce(tax::VARCHAR || '.0', 'None') || ', ' || coalesce(size::VARCHAR || '.0', 'None') || ')' AS coord_py
FROM house_listings
"""

HOUSE_COORD_TEXT_R_SQL = """
WITH p AS (
  SELECT listing_id, tax, size,
         CASE WHEN tax < 0 THEN '-' ELSE '' END AS sx, abs(tax)::VARCHAR AS dx,
         CASE WHEN size < 0 THEN '-' ELSE '' END AS sy, abs(size)::VARCHAR AS dy
  FROM house_listings
), f AS (
  SELECT *,
         rtrim(dx, '0') AS mx, rtrim(dy, '0') AS my
  FROM p
), t AS (
  SELECT *,
         sx || left(mx, 1) || CASE WHEN length(mx) > 1 THEN '.' || substr(mx, 2) ELSE '' END
            || 'e+' || lpad((length(dx) - 1)::VARCHAR, 2, '0') AS ex,
         sy || left(my, 1) || CASE WHEN length(my) > 1 THEN '.' || substr(my, 2) ELSE '' END
            || 'e+' || lpad((length(dy) - 1)::VARCHAR, 2, '0') AS ey
  FROM f
)
SELECT listing_id, tax, size,
       '(' || CASE WHEN tax IS NULL THEN 'NA' WHEN tax = 0 THEN '0'
                   WHEN length(ex) < length(sx || dx) THEN ex ELSE sx || dx END
       || ', ' || CASE WHEN size IS NULL THEN 'NA' WHEN size = 0 THEN '0'
                   WHEN length(ey) < length(sy || dy) THEN ey ELSE sy || dy END || ')' AS coord_r
FROM t
"""

HOUSE_PRICE_LM_COEFFICIENTS_SQL = """
WITH r AS (
  SELECT price::DOUBLE AS y, tax::DOUBLE AS a, bath::DOUBLE AS b, size::DOUBLE AS c
  FROM house_listings
  WHERE price IS NOT NULL AND tax IS NOT NULL AND bath IS NOT NULL AND size IS NOT NULL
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


def house_price_bagged_ols(spark: SparkSession, folder: str) -> DataFrame:
    """The price regression fitted on 500 bootstrap bags of 750 usable listings, summarised per term."""
    return bagged_ols(listings(spark, folder), LABEL, FEATURES, TERMS, bags=BAGS, bag_size=BAG_SIZE, seed=0)

HOUSE_LISTINGS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY listing_id ASC NULLS LAST) AS position,
       listing_id, zip, bedroom, bath, size, lot, tax, price, timezone('UTC', listed_at) AS listed_at
FROM house_listings
"""

HOUSE_PRICE_OLS_BY_BEDROOM_SUMMARY_SQL = """
SELECT 'linregr' AS method, 'price' AS dependent, ['intercept', 'tax', 'bath', 'size'] AS features,
       'bedroom' AS grouping,
       (SELECT count(*) FROM (SELECT DISTINCT bedroom FROM house_listings
         WHERE price IS NOT NULL AND tax IS NOT NULL AND bath IS NOT NULL AND size IS NOT NULL)) AS n_groups,
       count(*) FILTER (WHERE price IS NOT NULL AND tax IS NOT NULL AND bath IS NOT NULL AND size IS NOT NULL) AS rows_used,
       count(*) FILTER (WHERE price IS NULL OR tax IS NULL OR bath IS NULL OR size IS NULL) AS rows_skipped
FROM house_listings
"""

# Exact for postal areas of any size.
HOUSE_PRICE_QUARTILES_BY_ZIP_SQL = """
SELECT zip, count(v) AS num_rows,
       quantile_disc(v, 0.25) AS lower_quartile, quantile_disc(v, 0.5) AS median, quantile_disc(v, 0.75) AS upper_quartile
FROM (SELECT zip, CASE WHEN size > 0 THEN price::DOUBLE / size END AS v FROM house_listings)
GROUP BY zip
"""
