import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from aqframe.sources import exports

TOKENS = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "#N/A", "-nan", "None", "n/a", "<NA>"}
MEASURES = ["pm25_mean", "pm10_mean", "no2_mean", "so2_mean", "co_mean", "o3_mean", "temp_avg", "wind_speed", "pressure", "precipitation"]


def _valid_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def brute_force(lines):
    files = {}
    for name, no, line in lines:
        files.setdefault(name, {})[no] = line.rstrip("\r") if line.endswith("\r") else line
    out = []
    for name, by_no in files.items():
        header = [h.strip() for h in by_no[1].split(",")]
        recs = []
        rejected = False
        for no in sorted(k for k in by_no if k > 1):
            row = next(csv.reader([by_no[no]]), [])
            cells = {h: (row[i] if i < len(row) else None) for i, h in enumerate(header)}
            d = cells.get("date")
            if d is not None and d not in TOKENS and _valid_date(d) is None:
                rejected = True
            recs.append(cells)
        if rejected:
            continue
        for cells in recs:
            if any(v is None or v in TOKENS for v in cells.values()):
                continue
            date = _valid_date(cells["date"])
            out.append((cells["station_code"], date, *[float(cells[m]) for m in MEASURES], int(float(cells["sensor_count"])), date.year, date.month))
    out.sort(key=lambda r: (r[0], r[1]))
    indexed, last, k = [], None, 0
    for r in out:
        k = k + 1 if r[0] == last else 0
        last = r[0]
        indexed.append((*r, k))
    return sorted(indexed, key=repr)


def test_large_file_split_over_tasks_keeps_its_header(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    # Made-up export large enough to be split into several read tasks.
    body = "".join(f"2020-01-{1 + i % 28:02d},{i}.5,S9\n" for i in range(3000))
    (folder / "big.csv").write_text("date , pm25_mean,station_code\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = exports.lines_of_files(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 1
        records = exports.export_records(lines)
        assert records.count() == 3000
        assert records.filter(F.element_at("cells", "pm25_mean").isNull()).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_loader_matches_brute_force(spark, request, folder, tmp_path):
    from aqframe.plans.series import run_load_observation_files
    from aqframe.sources.tables import read_table

    tables_dir = request.getfixturevalue(folder)
    lines = [tuple(r) for r in read_table(spark, tables_dir, "obs_files").collect()]
    got = sorted((tuple(r) for r in run_load_observation_files(spark, tables_dir, out_dir=str(tmp_path)).collect()), key=repr)
    assert got == brute_force(lines)


def test_messy_csv_file(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up export with a padded header, a missing-value token, an unused column and a blank date.
    (folder / "a.csv").write_text(
        " date , pm25_mean ,sensor_count,unused,station_code\n"
        "2020-01-03,7.5,2,1,S1\n2020-01-01,5.0,0,1,S1\n2020-01-02,NA,1,1,S1\n2020-01-04,9.0,1,,S1\n,4.0,1,1,S1\n"
    )
    lines = exports.lines_of_files(spark, str(folder))
    records = exports.export_records(lines)
    rejected = exports.rejected_files(records)
    assert rejected.count() == 0
    complete = [r.cells["date"] for r in records.collect() if all(v not in TOKENS and v is not None for v in r.cells.values())]
    assert sorted(complete) == ["2020-01-01", "2020-01-03"]
    bad = folder / "b.csv"
    bad.write_text("date,pm25_mean,station_code\nnot-a-date,1.0,S2\n2019-01-01,2.0,S2\n")
    assert [r.file_name.endswith("b.csv") for r in exports.rejected_files(exports.export_records(exports.lines_of_files(spark, str(folder)))).collect()] == [True]
    os.remove(bad)


def test_repeated_rows_are_numbered_across_chunks(spark, monkeypatch):
    import datetime as dt

    monkeypatch.setattr(exports, "CHUNK_ROWS", 3)
    base = ("S1", None, *[1.0] * 10, 2, 2020, 1)
    rows = [("S1", dt.date(2020, 1, 2), *base[2:])] * 10 + [("S1", dt.date(2020, 1, 1), *base[2:])] * 2
    rows += [("S2", dt.date(2020, 1, 1), *base[2:])]
    cols = [c for c in exports.OUTPUT_COLUMNS if c != "row_index"]
    schema = "station_code string, date date, " + ", ".join(f"{m} double" for m in MEASURES) + ", sensor_count int, year int, month int"
    df = spark.createDataFrame(rows, schema).select(*cols)
    got = sorted((r.station_code, r.date, r.row_index) for r in exports.index_by_date(df).collect())
    assert [g[2] for g in got if g[0] == "S1"] == list(range(12))
    assert [g[1] for g in got if g[0] == "S1"][:2] == [dt.date(2020, 1, 1)] * 2
    assert [g[2] for g in got if g[0] == "S2"] == [0]
