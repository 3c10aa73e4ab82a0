from statframe.__main__ import find_job, list_jobs, main


def test_list_and_run(spark, data_dir, capsys):
    names = [n for n, _ in list_jobs()]
    assert "house_price_ols_report" in names and "census_earnings_ols" in names
    assert find_job("house_price_ols_report").__name__ == "house_price_ols_report"
    main(["house_price_ols_report", str(data_dir / "sf0.001"), "--show", "4"])
    out = capsys.readouterr().out
    assert "intercept" in out and "standard_error" in out
