"""Jobs over ``heart_patients``: the second-heart-attack logistic model, its
predictions and accuracy, train/test splits and the id and random tables a
split starts from.

The model is P(second_attack = 1) on an intercept, treatment and trait
anxiety.  Rows with a null label or feature are skipped and counted; anxiety
entry errors are ordinary values; repeats count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.functions.random import keyed_uniform
from statframe.operators.effects import average_effect
from statframe.operators.keys import key_violations
from statframe.operators.joins import attach_by_key
from statframe.operators.linear import linear_score, linear_score_from, summary_row, term_report
from statframe.operators.logistic import correct_flag, fit_logistic, logistic_predict
from statframe.operators.penalised_logistic import fit_elastic_net_logistic
from statframe.operators.ranking import area_under_roc
from statframe.operators.splitting import split_exact, split_seeded, split_unseeded
from statframe.sources import append_by_position, read_table, save_table

LABEL = "second_attack"
FEATURES = ["treatment", "trait_anxiety"]
TERMS = ["intercept", "treatment", "trait_anxiety"]
MODEL_COLUMNS = [
    "coef", "std_err", "z_stats", "p_values", "odds_ratios", "log_likelihood", "num_iterations", "converged", "num_rows",
]
REPORT_STATS = {
    "coefficient": "coef", "standard_error": "std_err", "z_stat": "z_stats", "pvalue": "p_values", "odds_ratio": "odds_ratios",
}


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heart_patients")


def attack_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fit_logistic(patients(spark, folder), LABEL, FEATURES)


def heart_attack_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model with full inference; save it and its summary row."""
    fit = attack_fit(spark, folder)
    model = save_table(fit.select(*MODEL_COLUMNS), "heart_attack_logistic")
    save_table(summary_row(fit, "logregr", LABEL, TERMS, None), "heart_attack_logistic_summary")
    return model


def heart_attack_logistic_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per term: coefficient, standard error, z statistic, p-value and odds ratio."""
    return term_report(attack_fit(spark, folder), TERMS, stats=REPORT_STATS)


def heart_attack_logistic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Method, label, terms, and rows used and skipped by the logistic fit."""
    return summary_row(attack_fit(spark, folder), "logregr", LABEL, TERMS, None)


def heart_attack_logistic_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """One model per clinic; all clinics iterate together, one pass per Newton step."""
    fit = fit_logistic(patients(spark, folder), LABEL, FEATURES, ["clinic"])
    return save_table(fit.where(F.col("num_rows") > 0).select("clinic", *MODEL_COLUMNS), "heart_attack_logistic_by_clinic")


def heart_attack_logistic_by_clinic_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clinic and term of the per-clinic models, with the clinic's convergence flag."""
    fit = fit_logistic(patients(spark, folder), LABEL, FEATURES, ["clinic"]).where(F.col("num_rows") > 0)
    return term_report(fit, TERMS, ["clinic"], stats=REPORT_STATS, carry=["converged", "num_rows"])


def _scored(rows: DataFrame, coef) -> DataFrame:
    pred = logistic_predict(coef, FEATURES)
    return rows.withColumn("logr_predict", pred).withColumn("correct", correct_flag(F.col("logr_predict"), F.col(LABEL)))


def heart_attack_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient's 0/1 prediction beside the label, with a correctness flag; saved."""
    coef = attack_fit(spark, folder).first()["coef"]
    scored = _scored(patients(spark, folder), coef)
    return save_table(scored.select("patient_id", "logr_predict", LABEL, "correct"), "heart_attack_predictions")


def heart_attack_predictions_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient's prediction by the model of the patient's own clinic; saved.

    Without a converged model for the clinic there is no prediction.
    """
    rows = patients(spark, folder)
    fit = fit_logistic(rows, LABEL, FEATURES, ["clinic"]).where(F.col("num_rows") > 0).select("clinic", "coef", "converged")
    scored = attach_by_key(rows, fit, ["clinic"])
    above = linear_score_from("coef", FEATURES) > 0
    predicted = F.when(F.col("converged") & above.isNotNull(), above.cast("int"))
    scored = scored.withColumn("logr_predict", predicted).withColumn("correct", correct_flag(F.col("logr_predict"), F.col(LABEL)))
    return save_table(scored.select("patient_id", "clinic", "logr_predict", LABEL, "correct", "converged"), "heart_attack_predictions_by_clinic")


def heart_attack_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Training accuracy: the mean of the correctness flag over scored rows."""
    coef = attack_fit(spark, folder).first()["coef"]
    scored = _scored(patients(spark, folder), coef)
    return scored.agg(F.avg("correct").alias("accuracy"), F.count("correct").alias("num_scored"))


def heart_attack_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split by patient id; fit on train; accuracy on both parts."""
    split = split_seeded(patients(spark, folder), ["patient_id"], 0.8, seed=0, random_col=None)
    coef = fit_logistic(split.where(F.col("train_test") == "train"), LABEL, FEATURES).first()["coef"]
    scored = _scored(split, coef)
    parts = scored.groupBy("train_test").agg(F.count("correct").alias("n"), F.avg("correct").alias("acc"))
    return parts.agg(
        F.coalesce(F.sum(F.when(F.col("train_test") == "train", F.col("n"))), F.lit(0)).cast("long").alias("num_train"),
        F.coalesce(F.sum(F.when(F.col("train_test") == "test", F.col("n"))), F.lit(0)).cast("long").alias("num_test"),
        F.max(F.when(F.col("train_test") == "train", F.col("acc"))).alias("train_accuracy"),
        F.max(F.when(F.col("train_test") == "test", F.col("acc"))).alias("test_accuracy"),
    )


def heart_attack_arm_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """A baseline for each treatment arm instead of a common constant, beside anxiety; model and summary are saved."""
    terms = ["untreated", "treated", "trait_anxiety"]
    arms = patients(spark, folder).withColumns({"treated": F.col("treatment"), "untreated": 1 - F.col("treatment")})
    fit = fit_logistic(arms, LABEL, terms, intercept=False).persist()
    model = save_table(fit.filter("num_rows > 0").select(*MODEL_COLUMNS), "heart_attack_arm_baselines")
    save_table(summary_row(fit, "logregr", LABEL, terms, None), "heart_attack_arm_baselines_summary")
    fit.unpersist()
    return term_report(model, terms, stats=REPORT_STATS, carry=["converged"])


def heart_attack_treatment_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Average fitted risk of a second attack with and without the treatment, and the standard error of the difference."""
    fit = attack_fit(spark, folder).first()
    used = patients(spark, folder).filter(F.col(LABEL).isNotNull())
    effect = average_effect(used, fit["coef"], FEATURES, "treatment") if fit["coef"] else None
    rows = [(effect["risk_with"], effect["risk_without"], effect["risk_with"] - effect["risk_without"], effect["std_error"], fit["converged"], effect["num_rows"])] if effect else []
    return spark.createDataFrame(rows, "risk_treated double, risk_untreated double, risk_difference double, std_error double, converged boolean, num_rows long")


def heart_attack_classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Right and wrong predictions per class, and the exact area under the ROC curve, over the rows the model was fitted on."""
    coef = attack_fit(spark, folder).first()["coef"]
    scored = patients(spark, folder).select(F.col(LABEL).alias("label"), linear_score(coef, FEATURES).alias("score")).filter("label is not null and score is not null")
    counts = [F.count_if((F.col("score") > 0).eqNullSafe(predicted) & (F.col("label") == label)).alias(name) for name, predicted, label in (
        ("true_positives", True, 1), ("false_positives", True, 0), ("false_negatives", False, 1), ("true_negatives", False, 0))]
    return scored.agg(*counts).withColumn("auc", F.lit(area_under_roc(scored, "score", "label")).cast("double"))


def heart_attack_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Which of treatment and anxiety remain in the model once weak effects are penalised; saved."""
    fit = fit_elastic_net_logistic(patients(spark, folder), LABEL, FEATURES, alpha=0.5, lam=0.1)
    return save_table(fit.select("features_selected", "coef_nonzero", "intercept"), "heart_attack_elastic_net")


def patient_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Patient ids that are null or carried by more than one row."""
    return key_violations(patients(spark, folder), "patient_id")


def patient_split_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test label per row from a draw keyed by patient id (seed 0, 80%); saved."""
    return save_table(split_seeded(patients(spark, folder), ["patient_id"], 0.8, seed=0), "patient_split_seeded")


def patient_split_unseeded(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test label per row from a fresh draw; written once so every later read agrees."""
    return save_table(split_unseeded(patients(spark, folder), 0.8), "patient_split_unseeded")


def patient_split_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly floor(0.8 N) rows labelled train, a seeded uniformly random subset."""
    return split_exact(patients(spark, folder), ["patient_id"], 0.8, seed=0)


def patient_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids 1..N (N = patient rows), appended by position into a fresh id table."""
    n = patients(spark, folder).count()
    ids = spark.range(1, n + 1).toDF("id")
    return append_by_position(spark, ids, "patient_ids", T.StructType([T.StructField("id", T.LongType())]))


def random_vector(spark: SparkSession, folder: str) -> DataFrame:
    """N repeatable uniforms keyed by a dense row id 1..N (N = patient rows, seed 0); saved."""
    n = patients(spark, folder).count()
    vec = spark.range(1, n + 1).toDF("row_id").withColumn("random", keyed_uniform(0, F.col("row_id"), salt="vector"))
    return save_table(vec, "random_vector")


# Expected-result SQL (DuckDB dialect) for the key check.
PATIENT_KEY_VIOLATIONS_SQL = """
WITH per_row AS (SELECT *, count(*) AS copies FROM heart_patients GROUP BY ALL)
SELECT patient_id, sum(copies)::BIGINT AS num_rows, count(*)::BIGINT AS num_distinct
FROM per_row
GROUP BY patient_id
HAVING patient_id IS NULL OR sum(copies) > 1
"""

HEART_ATTACK_LOGISTIC_SUMMARY_SQL = """
SELECT 'logregr' AS method, 'second_attack' AS dependent, ['intercept', 'treatment', 'trait_anxiety'] AS features,
       CAST(NULL AS VARCHAR) AS grouping, CAST(1 AS BIGINT) AS n_groups,
       count(*) FILTER (WHERE second_attack IS NOT NULL AND treatment IS NOT NULL AND trait_anxiety IS NOT NULL) AS rows_used,
       count(*) FILTER (WHERE second_attack IS NULL OR treatment IS NULL OR trait_anxiety IS NULL) AS rows_skipped
FROM heart_patients
"""

PATIENT_ROW_IDS_SQL = """
SELECT generate_series AS id FROM generate_series(1, (SELECT count(*) FROM heart_patients))
"""
