"""Regressions over clusters and the ROC area against direct calculations on made-up rows."""

import re

import duckdb
import numpy as np
import pytest

from statframe.operators.clustered import fit_weighted_clustered, fit_within
from statframe.operators.distributions import student_t_two_sided
from statframe.operators.ranking import area_under_roc
from statframe.plans import census, patients

ROWS = "person long, y double, a double, b double, w double"


def made_up_rows(collinear=False):
    """Persons with one to nine rows, repeated rows, nulls and weights that do not count."""
    draw = np.random.default_rng(3)
    rows = []
    for person in range(40):
        level = draw.normal(0, 5)
        for _ in range(1 + person % 9):
            a = float(draw.integers(0, 60))
            b = 3 * a + 7 if collinear else float(draw.integers(0, 2))
            rows.append((person, 1e5 + 30 * a - 11 * b + level * 40 + draw.normal(0, 90), a, b, float(draw.uniform(0.2, 4))))
    rows += rows[:25]
    return rows, [(1, None, 1.0, 1.0, 1.0), (2, 5.0, None, 1.0, 1.0), (99, None, None, None, None)], [(3, 1.0, 1.0, 1.0, 0.0), (3, 1.0, 1.0, 1.0, -2.0), (3, 1.0, 1.0, 1.0, None), (98, 1.0, 1.0, 1.0, float("nan"))]


def by_name(fit):
    return {r["attribute"]: r for r in fit.collect()}


@pytest.mark.parametrize("collinear", [False, True])
def test_weighted_fit_equals_direct_sandwich(spark, collinear):
    rows, incomplete, unweighted = made_up_rows(collinear)
    got = by_name(fit_weighted_clustered(spark.createDataFrame(rows + incomplete + unweighted, ROWS).repartition(5), "y", ["a", "b"], "w", "person"))
    person, y, a, b, w = np.array(rows, float).T
    x = np.column_stack([np.ones(len(y)), a, b])
    rank = np.linalg.matrix_rank(x)
    bread = np.linalg.pinv((x * w[:, None]).T @ x, rcond=1e-11)
    coef = bread @ (x.T @ (w * y))
    scores = np.array([(x * (w * (y - x @ coef))[:, None])[person == p].sum(0) for p in np.unique(person)])
    groups, n = len(scores), len(y)
    errors = np.sqrt(np.diag(groups / (groups - 1) * (n - 1) / (n - rank) * bread @ (scores.T @ scores) @ bread))
    for i, name in enumerate(["1", "a", "b"]):
        row = got[name]
        assert (row["num_rows"], row["num_clusters"]) == (n, groups)
        np.testing.assert_allclose([row["coef"], row["std_err"], row["t_stats"]], [coef[i], errors[i], coef[i] / errors[i]], rtol=1e-6)
        assert row["p_values"] == pytest.approx(student_t_two_sided(coef[i] / errors[i], groups - 1), rel=1e-4)


def test_only_ratios_of_weights_matter(spark):
    rows, _, _ = made_up_rows()
    usual = by_name(fit_weighted_clustered(spark.createDataFrame(rows, ROWS), "y", ["a", "b"], "w", "person"))
    scaled = by_name(fit_weighted_clustered(spark.createDataFrame([(*r[:4], r[4] * 1e9) for r in rows], ROWS), "y", ["a", "b"], "w", "person"))
    for name, row in usual.items():
        np.testing.assert_allclose(scaled[name][1:5], row[1:5], rtol=1e-8)


def test_few_clusters_or_rows_have_no_inference(spark):
    one_person = by_name(fit_weighted_clustered(spark.createDataFrame([(1, float(i * i), float(i), 1.0, 1.0) for i in range(9)], ROWS), "y", ["a"], "w", "person"))
    assert one_person["a"]["coef"] == pytest.approx(8.0) and one_person["a"]["std_err"] is None and one_person["a"]["p_values"] is None
    empty = spark.createDataFrame([], ROWS)
    assert fit_weighted_clustered(empty, "y", ["a"], "w", "person").count() == 0
    assert fit_within(empty, "y", ["a"], "person").count() == 0


def test_within_fit_equals_one_indicator_per_cluster(spark):
    rows, incomplete, _ = made_up_rows()
    got = by_name(fit_within(spark.createDataFrame(rows + incomplete, ROWS).repartition(5), "y", ["a", "b"], "person"))
    person, y, a, b, _ = np.array(rows, float).T
    persons = np.unique(person)
    x = np.column_stack([a, b, person[:, None] == persons])
    inverse = np.linalg.inv(x.T @ x)
    coef = inverse @ x.T @ y
    freedom = len(y) - len(persons) - 2
    errors = np.sqrt(np.diag(inverse) * ((y - x @ coef) ** 2).sum() / freedom)
    for i, name in enumerate(["a", "b"]):
        np.testing.assert_allclose([got[name]["coef"], got[name]["std_err"]], [coef[i], errors[i]], rtol=1e-6)
        assert got[name]["p_values"] == pytest.approx(student_t_two_sided(coef[i] / errors[i], freedom), rel=1e-4, abs=1e-12)
        assert (got[name]["num_rows"], got[name]["num_clusters"]) == (len(y), len(persons))


def test_within_fit_of_terms_that_never_vary(spark):
    rows = [(p, float(10 * p + i), float(i), float(p), 1.0) for p in range(5) for i in range(4)]
    got = by_name(fit_within(spark.createDataFrame(rows, ROWS), "y", ["a", "b"], "person"))
    assert got["a"]["coef"] == pytest.approx(1.0) and got["b"]["coef"] == 0.0
    single = by_name(fit_within(spark.createDataFrame([(p, 1.0 * p, 2.0 * p, 1.0, 1.0) for p in range(5)], ROWS), "y", ["a"], "person"))
    assert (single["a"]["coef"], single["a"]["std_err"], single["a"]["num_rows"]) == (0.0, None, 5)


def test_within_fit_ignores_rounding_of_means_and_keeps_rows_without_cluster(spark):
    # Three times 0.1 (or 0.7) add up to a little more or less than three times the value.
    rows = [(p, 2.0 * i + 5 * level, float(i), level, 1.0) for p, level in [(None, 0.1), (1, 0.7), (2, 1e9 + 0.1)] for i in range(3)]
    got = by_name(fit_within(spark.createDataFrame(rows, ROWS), "y", ["a", "b"], "person"))
    assert got["a"]["coef"] == pytest.approx(2.0, abs=1e-6) and got["b"]["coef"] == 0.0
    assert (got["a"]["num_rows"], got["a"]["num_clusters"]) == (9, 3)


def test_within_fit_keeps_one_sum_per_column_for_a_cluster(spark, monkeypatch):
    rows, _, _ = made_up_rows()
    df, plans = spark.createDataFrame(rows, ROWS), []
    first = type(df).first

    def noted(self):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return first(self)

    monkeypatch.setattr(type(df), "first", noted)
    fit_within(df, "y", ["a", "b"], "person")
    by_cluster = [line for plan in plans for line in plan.splitlines() if re.search(r"Aggregate\(keys=\[(person|cluster)#", line)]
    assert by_cluster and all(line.split("functions=")[1].count("(") <= 4 for line in by_cluster)  # three sums and a count


def test_within_person_query_equals_sql(spark, data_dir):
    table = data_dir / "sf0.01" / "census_records.parquet"
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW census_records AS SELECT * FROM '{table}'")
    wanted = {r[0]: r[1:] for r in connection.sql(census.CENSUS_EARNINGS_WITHIN_PERSON_SQL).fetchall()}
    got = {r["attribute"]: (r["coef"], r["std_err"], r["num_rows"], r["num_persons"]) for r in census.census_earnings_within_person(spark, str(data_dir / "sf0.01")).collect()}
    assert got.keys() == wanted.keys()
    for name, values in wanted.items():
        np.testing.assert_allclose(got[name], values, rtol=1e-7)


@pytest.mark.parametrize("levels", [3, 40, 10**6])
def test_roc_area_equals_counting_all_pairs(spark, levels):
    draw = np.random.default_rng(levels)
    score, label = draw.integers(-levels, levels, 700) / 7, draw.integers(0, 2, 700)
    rows = [(float(s), int(y)) for s, y in zip(score, label, strict=True)]
    got = area_under_roc(spark.createDataFrame(rows + [(None, 1), (1.0, None)], "score double, label int").repartition(6), "score", "label")
    ones, zeros = score[label == 1][:, None], score[label == 0]
    assert got == ((ones > zeros).sum() + (ones == zeros).sum() / 2) / (len(ones) * len(zeros))


def test_roc_area_needs_both_classes(spark):
    assert area_under_roc(spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int"), "score", "label") is None
    assert area_under_roc(spark.createDataFrame([], "score double, label int"), "score", "label") is None


def test_classifier_quality_counts_all_usable_patients(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = patients.heart_attack_classifier_quality(spark, folder).first()
    coef = patients.attack_fit(spark, folder).first()["coef"]
    rows = np.array(patients.patients(spark, folder).select("second_attack", "treatment", "trait_anxiety").dropna().collect(), float)
    score, label = coef[0] + rows[:, 1] * coef[1] + rows[:, 2] * coef[2], rows[:, 0]
    ones, zeros = score[label == 1][:, None], score[label == 0]
    assert tuple(got)[:4] == (((score > 0) & (label == 1)).sum(), ((score > 0) & (label == 0)).sum(), ((score <= 0) & (label == 1)).sum(), ((score <= 0) & (label == 0)).sum())
    assert got["auc"] == pytest.approx(((ones > zeros + 1e-12).sum() + (abs(ones - zeros) <= 1e-12).sum() / 2) / (len(ones) * len(zeros)), abs=1e-12)
