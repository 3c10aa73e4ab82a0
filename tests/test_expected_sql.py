"""Jobs compared with their expected-result SQL, run by DuckDB over the same Parquet files."""

import datetime
import math

import duckdb
import pytest

from statframe.plans import assays, census, houses, patients, readings, sentences

CASES = [
    (readings.reading_array_stats, readings.READING_ARRAY_STATS_SQL),
    (readings.reading_array_add_sub, readings.READING_ARRAY_ADD_SUB_SQL),
    (readings.reading_squared_distance, readings.READING_SQUARED_DISTANCE_SQL),
    (assays.assay_vector_mean, assays.ASSAY_VECTOR_MEAN_SQL),
    (sentences.sentence_tokens, sentences.SENTENCE_TOKENS_SQL),
    (sentences.sentence_key_violations, sentences.SENTENCE_KEY_VIOLATIONS_SQL),
    (patients.patient_key_violations, patients.PATIENT_KEY_VIOLATIONS_SQL),
    (census.census_record_count, census.CENSUS_RECORD_COUNT_SQL),
    (census.census_key_violations, census.CENSUS_KEY_VIOLATIONS_SQL),
    (census.census_earnings_lm_coefficients, census.CENSUS_EARNINGS_LM_COEFFICIENTS_SQL),
    (houses.house_tax_bedroom_total, houses.HOUSE_TAX_BEDROOM_TOTAL_SQL),
    (houses.house_tax_bedroom_total_by_zip, houses.HOUSE_TAX_BEDROOM_TOTAL_BY_ZIP_SQL),
    (houses.house_price_quartiles_by_zip, houses.HOUSE_PRICE_QUARTILES_BY_ZIP_SQL),
    (houses.house_coord_text_py, houses.HOUSE_COORD_TEXT_PY_SQL),
    (houses.house_coord_text_r, houses.HOUSE_COORD_TEXT_R_SQL),
    (houses.house_price_lm_coefficients, houses.HOUSE_PRICE_LM_COEFFICIENTS_SQL),
    (houses.house_listings_sorted, houses.HOUSE_LISTINGS_SORTED_SQL),
    (houses.house_price_ols_by_bedroom_summary, houses.HOUSE_PRICE_OLS_BY_BEDROOM_SUMMARY_SQL),
    (census.census_earnings_backtest, census.CENSUS_EARNINGS_BACKTEST_SQL),
    (census.census_earnings_ols_summary, census.CENSUS_EARNINGS_OLS_SUMMARY_SQL),
    (patients.heart_attack_logistic_summary, patients.HEART_ATTACK_LOGISTIC_SUMMARY_SQL),
    (patients.patient_row_ids, patients.PATIENT_ROW_IDS_SQL),
]
TABLES = ["census_records", "house_listings", "heart_patients", "assay_vectors", "reading_pairs", "sentences"]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, folder_name, job, sql):
    folder = data_dir / folder_name
    if not folder.exists():
        pytest.skip(f"{folder} not present")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, str(folder))
    assert len(got.columns) == len(expected[0]) if expected else True
    assert _rows(got.collect()) == _rows(expected)
