import csv
import datetime as dt
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from aqframe.plans.series import run_load_all_variables
from aqframe.sources.exports import MISSING_TOKENS
from aqframe.sources.variables import column_labels


def plain_profile(lines):
    """Profile by Python's csv module: variable to type, files, missing share, distinct values, and sorted numbers."""
    files = defaultdict(dict)
    for name, number, line in lines:
        files[name].setdefault(number, []).append(next(csv.reader([line.removesuffix("\r")]), [""]))
    values, named, total = defaultdict(list), defaultdict(int), 0
    for own in files.values():
        header = [h.strip() for h in own[1][0]]
        records = [r for n, rows in own.items() if n != 1 for r in rows if len(r) == len(header)]
        dates = [r[header.index("date")] for r in records if "date" in header]
        if any(d not in MISSING_TOKENS and as_date(d) is None for d in dates):
            continue
        total += len(records)
        for place, variable in enumerate(header):
            named[variable] += 1
            values[variable] += [r[place] for r in records if r[place] not in MISSING_TOKENS]
    for variable, files_naming in named.items():
        own = values[variable]
        kinds = {"bigint": as_whole, "double": as_number, "date": as_date, "string": str}
        kind = next(k for k, read in kinds.items() if all(read(v) is not None for v in own)) if own else "double"
        read = [kinds[kind](v) for v in own]
        yield variable, (kind, files_naming, 100 * (total - len(own)) / total, len(set(read)), sorted(read) if kind in ("bigint", "double") else None)


def as_date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def as_whole(text):
    return int(text) if re.fullmatch(r"[+-]?\d+", text) and abs(int(text)) < 2**63 else None


def as_number(text):
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def check(spark, folder, out):
    found = {r.variable: r for r in run_load_all_variables(spark, folder, out_dir=str(out)).collect()}
    lines = [(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/obs_files.parquet").select("file_name", "line_no", "line").collect()]
    expected = dict(plain_profile(lines))
    assert found.keys() == expected.keys()
    for variable, (kind, files, missing, distinct, numbers) in expected.items():
        row = found[variable]
        assert (row.data_type, row.files) == (kind, files), variable
        assert math.isclose(row.missing_pct, missing) and abs(row.n_distinct - distinct) <= 0.1 * distinct
        if not numbers:
            assert row.min_value is row.max_value is row.median is None
            continue
        assert (row.min_value, row.max_value) == (numbers[0], numbers[-1])
        middle, slack = math.ceil(len(numbers) / 2), 0.01 * len(numbers)
        assert any(abs(rank + 1 - middle) <= slack for rank, v in enumerate(numbers) if v == row.median), variable
    return spark.read.parquet(f"{out}/load_all_variables/observations")


def test_stored_exports(spark, sf001, tmp_path):
    table = check(spark, sf001, tmp_path)
    types = dict(table.dtypes)
    assert types["date"] == "date" and types["pm25_mean"] == "double" and types["station_code"] == "string"


def test_made_up_exports_with_unknown_variables(spark, tmp_path):
    files = {
        "a": ["date, x ,note,big", '2024-01-01,1,"a, ""b""",99999999999999999999', "2024-01-02,+2,NA,1", "2024-01-02,01,,3,extra", "2024-01-03,7"],
        "b": ["x,date,day,X,", "3.5e1,2024-02-01,2024-02-30,q,-0", "NaN,,2024-02-03,r,0.0"],
        "c": ["date,x", "soon,text"],
        "d": ["date,empty,when\r", "2024-03-01,null,2024-01-01\r"],
        "e": ["only,header"],
        "f": ["date,x", "soon,5,6", "2024-04-01,-8"],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    frame.orderBy(F.rand(1)).repartition(4).write.parquet(f"{tmp_path}/in/obs_files.parquet")
    table = check(spark, f"{tmp_path}/in", tmp_path)
    assert dict(table.dtypes) == {
        "unnamed": "double", "X": "string", "big": "double", "date": "date", "day": "string", "empty": "double",
        "header": "double", "note": "string", "only": "double", "when": "date", "x (2)": "double",
    }
    assert sorted(r["x (2)"] or 0 for r in table.collect()) == [-8, 0, 0, 1, 2, 35]
    assert {r.note for r in table.collect()} == {None, 'a, "b"'}
    aside = spark.read.parquet(f"{tmp_path}/load_all_variables/records_set_aside").collect()
    assert sorted((r.file_name, r.line_no, r.surplus) for r in aside) == [("a", 4, 1), ("a", 5, -2), ("f", 2, 1)]
    assert [r.file_name for r in spark.read.parquet(f"{tmp_path}/load_all_variables/rejected_files").collect()] == ["c"]


def test_labels_differ_in_more_than_case():
    assert column_labels(["b", "B", "", "a"]) == {"b": "b (2)", "B": "B", "": "unnamed", "a": "a"}
