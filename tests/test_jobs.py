"""Whole jobs on the provided tables, checked against their stated acceptance rules."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.linear import fit_ols
from statframe.operators.logistic import fit_logistic
from statframe.plans import assays, census, embeddings, houses, patients

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


def test_dense_index_and_round_robin(spark, folder):
    n = census.census(spark, folder).count()
    rows = census.census_round_robin_groups(spark, folder).select("rownum", "groupnum").collect()
    assert sorted(r.rownum for r in rows) == list(range(1, n + 1))
    sizes = Counter(r.groupnum for r in rows)
    assert all(sizes[g] == sum(1 for r in range(1, n + 1) if r % 10 == g) for g in range(10))


def test_sample_indices_cover_one_to_n(spark, folder):
    n = census.census(spark, folder).count()
    vals = [r.rownum for r in census.sample_indices(spark, folder).collect()]
    assert len(vals) == n and min(vals) >= 1 and max(vals) <= n
    bins = Counter(min(99, (v - 1) * 100 // n) for v in vals)
    expected = n / 100
    chi2 = sum((bins.get(b, 0) - expected) ** 2 / expected for b in range(100))
    assert chi2 < 148.23


def test_bootstrap_sample_rows_match_their_number(spark, folder):
    rows = houses.house_bootstrap_sample(spark, folder).collect()
    assert len(rows) == houses.listings(spark, folder).count()
    seen = {}
    for r in rows:
        seen.setdefault(r.rownum, tuple(r)[1:])
        assert seen[r.rownum] == tuple(r)[1:]


def test_sorted_listings(spark, folder):
    out = houses.house_listings_sorted(spark, folder).collect()
    assert [r.position for r in sorted(out, key=lambda r: r.position)] == list(range(1, len(out) + 1))
    ids = [r.listing_id for r in sorted(out, key=lambda r: r.position)]
    present = [i for i in ids if i is not None]
    assert present == sorted(present) and ids[: len(present)] == present


def test_exact_split_counts(spark, folder):
    rows = patients.patient_split_exact(spark, folder).collect()
    assert Counter(r.train_test for r in rows)["train"] == math.floor(0.8 * len(rows))


def test_holdout_rmse_is_least_squares_on_train(spark, folder):
    r = census.census_holdout_rmse(spark, folder).first()
    m = r.num_train + r.num_test
    assert abs(r.num_train / m - 0.8) <= 4 * math.sqrt(0.16 / m) + 0.01
    rows = census.census(spark, folder)
    from statframe.operators.splitting import split_seeded
    train = split_seeded(rows, ["record_id"], 0.8, seed=0).where("train_test = 'train'").select("earns", *census.FEATURES).dropna()
    other = fit_ols(rows, "earns", census.FEATURES).first().coef
    pred = other[0] + sum(other[j + 1] * F.col(c) for j, c in enumerate(census.FEATURES))
    rmse_other = math.sqrt(train.agg(F.avg((F.col("earns") - pred) ** 2)).first()[0])
    assert r.rmse_train <= rmse_other * (1 + 1e-12)


def test_bagged_ols_acceptance(spark, folder):
    full = census.earnings_fit(spark, folder).first()
    bags = {r.attribute: r for r in census.census_bagged_ols(spark, folder).collect()}
    for j, name in enumerate(census.TERMS):
        b = bags[name]
        assert b.num_bags == 500
        assert abs(b.mean_coef - full.coef[j]) <= 5 * b.sd_coef / math.sqrt(500)
        scale = full.std_err[j] * math.sqrt(full.num_rows / 750)
        assert 0.5 * scale <= b.sd_coef <= 2 * scale


def test_kmeans_acceptance(spark, folder):
    r = assays.assay_kmeanspp(spark, folder).first()
    vecs = [np.array(x.features) for x in assays.assays(spark, folder).collect()
            if x.features is not None and len(x.features) == 13 and all(v is not None for v in x.features)]
    cents = [np.array(c) for c in r.centroids]
    obj = sum(min(((v - c) ** 2).sum() for c in cents) for v in vecs)
    assert r.objective == pytest.approx(obj, rel=1e-6)
    assert r.num_iterations == 20 or r.frac_reassigned < 0.001


def test_streamed_fit_equals_batch_fit(spark, folder):
    batch = census.census_earnings_ols(spark, folder).first()
    stream = census.census_earnings_ols_streaming(spark, folder).first()
    assert stream.num_rows == batch.num_rows and np.allclose(stream.coef, batch.coef, rtol=1e-9)


def test_logistic_predictions_and_accuracy(spark, folder):
    preds = patients.heart_attack_predictions(spark, folder)
    assert preds.count() == patients.patients(spark, folder).count()
    acc = patients.heart_attack_accuracy(spark, folder).first()
    manual = preds.agg(F.avg("correct"), F.count("correct")).first()
    assert acc.accuracy == pytest.approx(manual[0]) and acc.num_scored == manual[1]
    summary = patients.heart_attack_logistic_summary(spark, folder).first()
    assert summary.rows_used + summary.rows_skipped == patients.patients(spark, folder).count()


def test_per_state_fits_match_brute_force(spark, folder):
    import pandas as pd

    got = census.census_earnings_ols_by_state(spark, folder).toPandas()
    raw = pd.read_parquet(f"{folder}/census_records.parquet")
    use = raw.dropna(subset=["earns", "hours", "bachelor", "married"])
    assert got["state"].nunique(dropna=False) == use["state"].nunique(dropna=False)
    for state, part in use.groupby("state", dropna=False):
        x = np.column_stack([np.ones(len(part)), part[["hours", "bachelor", "married"]].to_numpy(float)])
        want = np.linalg.pinv(x) @ part["earns"].to_numpy(float)
        rows = got[got["state"].isna()] if pd.isna(state) else got[got["state"] == state]
        mine = rows.set_index("attribute").loc[census.TERMS, "coef"].to_numpy()
        assert np.allclose(mine, want, rtol=1e-6, atol=1e-6 * max(1.0, abs(want).max())), state
        assert (rows["num_rows"] == len(part)).all()


def test_grouped_elastic_net_equals_separate_fits(spark, folder):
    from statframe.operators.elastic_net import fit_elastic_net

    grouped = {r.bedroom: r for r in houses.house_price_elastic_net_by_bedroom(spark, folder).collect()}
    rows = houses.listings(spark, folder)
    for bedroom in [b for b in grouped if b is not None][:3]:
        alone = fit_elastic_net(rows.where(F.col("bedroom") == bedroom), "price", houses.FEATURES).first()
        assert alone.features_selected == grouped[bedroom].features_selected
        assert np.allclose(alone.coef_nonzero, grouped[bedroom].coef_nonzero, rtol=1e-9)
        assert alone.intercept == pytest.approx(grouped[bedroom].intercept, rel=1e-9)


def test_per_year_and_per_zip_fits_match_separate_fits(spark, folder):
    rows = census.census(spark, folder)
    report = census.census_earnings_ols_by_year(spark, folder).collect()
    assert {r.survey_year for r in report} == {r[0] for r in rows.select("survey_year").distinct().collect()}
    year = report[0].survey_year
    alone = fit_ols(rows.where(F.col("survey_year") == year), "earns", ["hours", "bachelor", "married"]).first()
    got = {r.attribute: r for r in report if r.survey_year == year}
    assert np.allclose([got[a].coef for a in ("1", "hours", "bachelor", "married")], alone.coef, rtol=1e-8)
    assert got["1"].num_rows == alone.num_rows
    areas = houses.house_price_ols_by_zip_report(spark, folder).collect()
    assert all(n == 4 for n in Counter(r.zip for r in areas).values())
    assert areas and all(r.standard_error is not None for r in areas)


def test_predictions_by_clinic_follow_the_clinics_own_model(spark, folder):
    rows = patients.heart_attack_predictions_by_clinic(spark, folder)
    assert rows.count() == patients.patients(spark, folder).count()
    clinic = rows.where("converged").groupBy("clinic").count().orderBy(F.desc("count")).first()["clinic"]
    own = patients.patients(spark, folder).where(F.col("clinic") == clinic)
    alone = patients._scored(own, fit_logistic(own, "second_attack", ["treatment", "trait_anxiety"]).first().coef)
    columns = ["patient_id", "logr_predict", "second_attack", "correct"]
    assert Counter(map(tuple, rows.where(F.col("clinic") == clinic).select(columns).collect())) == Counter(map(tuple, alone.select(columns).collect()))


def test_direction_clusters_match_their_centroids(spark, folder):
    found = embeddings.embedding_direction_clusters(spark, folder).orderBy("cluster").collect()
    used = [np.array(r[0], float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("embedding").collect() if r[0] is not None and len(r[0]) == 64 and None not in r[0]]
    units = np.stack([v / np.linalg.norm(v) for v in used if np.isfinite(v).all() and v.any()])
    cosine = units @ np.array([r.centroid for r in found]).T
    assert [r.cluster for r in found] == list(range(10))
    assert np.bincount(cosine.argmax(1), minlength=10).tolist() == [r.num_vectors for r in found]
    assert np.isclose(sum(r.num_vectors * (r.mean_distance or 0) for r in found), (1 - cosine.max(1)).sum())
