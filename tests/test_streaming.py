import os
import shutil

import pyarrow.parquet as pq
import pytest
from aqframe.streaming import jobs
from tests.helpers import spark_rows

STREAM_JOBS = {
    "stream_daily_loads": jobs.run_stream_daily_loads,
    "stream_exceedance_monitor": jobs.run_stream_exceedance_monitor,
    "stream_band_alerts": jobs.run_stream_band_alerts,
    "stream_weather_conditions": jobs.run_stream_weather_conditions,
}


def _land_in_pieces(src_dir, table, landing, pieces, seed):
    """Split a table into shuffled delivery files named <table>-NN.parquet."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    import numpy as np

    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(order)
    size = -(-t.num_rows // pieces)
    files = []
    for i in range(pieces):
        path = os.path.join(landing, f"staged-{i:02d}")
        pq.write_table(t.slice(i * size, size), path)
        files.append(path)
    return files


@pytest.mark.parametrize("name,table", [
    ("stream_daily_loads", "daily_obs"),
    ("stream_exceedance_monitor", "daily_obs"),
    ("stream_band_alerts", "daily_obs"),
    ("stream_weather_conditions", "weather_replies"),
])
def test_stream_survives_restart(spark, sf0001, tmp_path, name, table):
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = _land_in_pieces(sf0001, table, str(staged), 5, seed=3)
    fn = STREAM_JOBS[name]
    out = str(tmp_path / "out")
    for i, f in enumerate(files[:2]):
        shutil.copy(f, landing / f"{table}-{i:02d}.parquet")
    fn(spark, sf0001, out_dir=out, source_dir=str(landing), max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, landing / f"{table}-{i:02d}.parquet")
    resumed = fn(spark, sf0001, out_dir=out, source_dir=str(landing), max_files_per_trigger=1)
    whole = fn(spark, sf0001, out_dir=str(tmp_path / "whole"))
    cols, a = spark_rows(resumed)
    _, b = spark_rows(whole.select(*cols))
    assert sorted(a, key=repr) == sorted(b, key=repr)
