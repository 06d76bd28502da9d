"""Raw CSV exports of station observations, one file per station-year.

Exports arrive either as files or as a table of their text lines
(``file_name``, ``line_no``, ``line``; line 1 is the header).  Each file
names its columns in its own order, so records are matched to their own
file's header.  Header names are trimmed; values are not.  A fixed set of
tokens means missing in every column.  A file holding a non-missing date
that is not a valid ``YYYY-MM-DD`` calendar date is rejected whole; in the
accepted files a record with any missing field, in any column, is dropped.
Repeated lines are kept.

Plan: headers and records are cut into cells by the same double-quote rules,
however many columns a file has, and joined on ``file_name``.  A
file is one station-year, so each file is a bounded group.  Rejected files
are found in one grouped pass and removed with an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqframe.schema import MEASURES

# Exact cell values that mean "missing" in the exports.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "#N/A", "-nan", "None", "n/a", "<NA>"]

# A comma and the cell after it: quoted, with quotes doubled inside, or plain.
_CELL = r''',(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,]*|$)|[^,]*)'''
_QUOTED = r'''^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'''

OUTPUT_COLUMNS = ["station_code", "date", *MEASURES, "sensor_count", "year", "month", "row_index"]

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_missing(v: Column) -> Column:
    return v.isNull() | v.isin(MISSING_TOKENS)


def _text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def csv_cells(line: Column) -> Column:
    """The cells of one CSV line, as many as it has."""

    def value(cell: Column) -> Column:
        text = F.substr(cell, F.lit(2))
        inner = F.replace(F.regexp_extract(text, _QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(text.startswith('"'), F.concat(inner, F.regexp_extract(text, _QUOTED, 2))).otherwise(text)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(0)), value)


def column_names(line: Column) -> Column:
    """Trimmed header names; a repeated name gets its position added, so that no two are equal."""
    names = F.transform(csv_cells(line), _trim)
    return F.transform(names, lambda n, i: F.when(F.array_position(names, n) == i + 1, n).otherwise(F.concat(n, F.lit("#"), i.cast("string"))))


def numbered_lines(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Lines with a ``line_no`` (null for lines read from files), and the condition that one is a header."""
    if "is_header" in lines.columns:
        return lines.withColumn("line_no", F.lit(None).cast("int")), F.col("is_header")
    return lines, F.col("line_no") == 1


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's column names."""
    lines, header = numbered_lines(lines)
    return lines.filter(header).select("file_name", column_names(_text(F.col("line"))).alias("names"))


def export_records(lines: DataFrame) -> DataFrame:
    """One row per record line: its file, line number, header-name → cell map and number of surplus cells.

    ``lines`` has ``file_name`` and ``line`` and either ``line_no`` (1 is the
    header) or an ``is_header`` flag (lines read from files carry no line
    number, which parsing does not need).  ``surplus`` is negative for a record with fewer cells than its header.
    """
    headers = file_headers(lines)
    lines, header = numbered_lines(lines)
    parsed = lines.filter(~header).select("file_name", "line_no", csv_cells(_text(F.col("line"))).alias("fields"))
    joined = parsed.join(headers, "file_name")
    cells = F.transform("names", lambda _, i: F.get("fields", i))
    surplus = (F.size("fields") - F.size("names")).alias("surplus")
    return joined.select("file_name", "line_no", F.map_from_arrays(F.col("names"), cells).alias("cells"), surplus)


def _cell(name: str) -> Column:
    v = F.element_at(F.col("cells"), F.lit(name))
    return F.when(~is_missing(v), v)


def malformed_date() -> Column:
    """A present date that is not a valid YYYY-MM-DD calendar date."""
    d = F.element_at(F.col("cells"), F.lit("date"))
    valid = d.rlike(DATE_PATTERN) & F.try_to_date(d, "yyyy-MM-dd").isNotNull()
    return ~is_missing(d) & ~F.coalesce(valid, F.lit(False))


def rejected_files(records: DataFrame) -> DataFrame:
    """Files holding at least one malformed date."""
    flagged = records.groupBy("file_name").agg(F.count_if(malformed_date()).alias("malformed_dates"))
    return flagged.filter(F.col("malformed_dates") > 0)


def clean_records(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Typed, complete records of accepted files, indexed from 0 per station in date order."""
    accepted = records.join(rejected.select("file_name"), "file_name", "left_anti")
    complete = ~F.exists(F.map_values(F.col("cells")), is_missing)
    rows = accepted.filter(complete)
    sc = _cell("sensor_count")
    typed = rows.select(
        _cell("station_code").alias("station_code"),
        F.try_to_date(_cell("date"), "yyyy-MM-dd").alias("date"),
        *[_cell(m).try_cast("double").alias(m) for m in MEASURES],
        F.coalesce(sc.try_cast("int"), sc.try_cast("double").try_cast("int")).alias("sensor_count"),
    )
    typed = typed.dropna(subset=[*MEASURES, "sensor_count"])  # text where a number belongs
    typed = typed.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    return index_by_date(typed)


# Rows regenerated per task when a group of identical rows is split up.
CHUNK_ROWS = 1_000_000


def index_by_date(rows: DataFrame) -> DataFrame:
    """Number each station's rows from 0 in date order.

    Rows of a station and date are identical, so they are counted rather
    than ordered one by one: a partial aggregate gives each distinct row and
    its count, a window over a station's distinct dates (at most one row per
    day) gives where its run starts, and the rows are regenerated with their
    numbers.  A run longer than ``CHUNK_ROWS`` is regenerated in chunks spread
    over tasks, so repeated lines never gather in one task.
    """
    cols = [c for c in OUTPUT_COLUMNS if c != "row_index"]
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("station_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    chunk = F.lit(CHUNK_ROWS)
    chunks = offsets.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("long"))).alias("_chunk"))
    spread = chunks.repartition("station_code", "date", "_chunk")
    lo = F.col("_start") + F.col("_chunk") * chunk
    hi = F.least(F.col("_start") + F.col("_n"), lo + chunk) - 1
    numbered = spread.select(*cols, F.explode(F.sequence(lo, hi)).alias("row_index"))
    return numbered.withColumn("row_index", F.col("row_index").cast("bigint")).select(*OUTPUT_COLUMNS)


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of CSV files under ``path`` as (file_name, is_header, line).

    Files are read with the splittable text reader, so a large file is
    spread over many tasks.  A file's header is the first line of the split
    that starts at byte 0: ``monotonically_increasing_id`` keeps a split's
    line order, and the header's position per file comes from a partial
    aggregate, so no file is gathered into one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("_first_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    first = raw.filter("_first_split").groupBy("file_name").agg(F.min("_pos").alias("_header_pos"))
    flagged = raw.join(first, "file_name", "left")
    return flagged.select("file_name", (F.col("_pos") == F.col("_header_pos")).alias("is_header"), "line")


def read_observations(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV export files under ``path``: the cleaned, indexed table and the rejected files.

    A missing path is an error.
    """
    from aqframe.plans.outputs import path_exists

    if not path_exists(spark, path):
        raise FileNotFoundError(f"no observation exports at {path}")
    records = export_records(lines_of_files(spark, path))
    rejected = rejected_files(records)
    return clean_records(records, rejected), rejected
