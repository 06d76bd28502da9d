"""The daily table of each city and what is computed on it."""

import csv
import os

import pytest

from aqframe.operators.drivers import driver_columns
from aqframe.plans import city_data
from aqframe.plans.oracles import sql_text
from aqframe.schema import MEASURES, SAMPLE_DRIVERS
from tests.helpers import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_city_days_match_sql(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    check_against_sql(city_data.run_city_dashboard_data(spark, tables_dir, out_dir=str(tmp_path)), tables_dir, sql_text("city_dashboard_data"))


def test_one_sorted_csv_file_per_city_reads_back(spark, sf0001, tmp_path):
    days = city_data.run_city_dashboard_data(spark, sf0001, out_dir=str(tmp_path))
    expected = {}
    for row in days.orderBy("date").collect():
        expected.setdefault(row.city_code, []).append([str(row.date), *[row[c] for c in [*MEASURES, "sensor_count"]]])
    root = tmp_path / "city_dashboard_data" / "csv"
    for city, rows in expected.items():
        (name,) = [n for n in os.listdir(root / f"city_code={city}") if n.endswith(".csv")]
        with open(root / f"city_code={city}" / name, encoding="utf-8") as lines:
            header, *found = csv.reader(lines)
        assert header == ["date", *MEASURES, "sensor_count"]
        assert [[date, *map(float, values)] for date, *values in found] == rows
    assert sum(n.startswith("city_code=") for n in os.listdir(root)) == len(expected) > 1


def test_drivers_by_name_or_label():
    assert driver_columns() == SAMPLE_DRIVERS
    assert driver_columns(["Wind speed", "co_mean", "CO"]) == ["wind_speed", "co_mean"]
    for wrong in (["Ozone"], ["pm25_mean"], []):
        with pytest.raises(ValueError, match="choose from"):
            driver_columns(wrong)
