import pytest

from aqframe.plans import summaries as jobs
from aqframe.plans.oracles import sql_text

SUMMARY_JOBS = {
    "station_year_summary": jobs.run_station_year_summary,
    "annual_mean_pm25": jobs.run_annual_mean_pm25,
    "monthly_climatology": jobs.run_monthly_climatology,
    "exceedance_by_year": jobs.run_exceedance_by_year,
    "city_annual_summary": jobs.run_city_annual_summary,
    "site_type_annual_means": jobs.run_site_type_annual_means,
    "seasonal_exceedance_by_city": jobs.run_seasonal_exceedance_by_city,
    "health_band_counts": jobs.run_health_band_counts,
    "city_daily_composite": jobs.run_city_daily_composite,
    "worst_stations_by_city": jobs.run_worst_stations_by_city,
    "rolling_exceedance_by_city": jobs.run_rolling_exceedance_by_city,
}


def test_percentiles_within_rank_error(spark, sf001):
    from tests.helpers import duck

    df = jobs.run_pm25_percentiles_approx(spark, sf001)
    got = {(r.city_code, r.year): r for r in df.collect()}
    con = duck(sf001)
    kept = con.execute(
        sql_text("city_daily_composite").split("), g AS")[0]
        + ") SELECT city_code, CAST(year(date) AS INTEGER) y, list(pm25_mean ORDER BY pm25_mean) FROM kept GROUP BY 1, 2"
    ).fetchall()
    assert len(kept) == len(got)
    import math

    for city, year, values in kept:
        row = got[(city, year)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.98, row.p98)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, year, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
