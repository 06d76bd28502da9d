import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from aqframe.plans import ensemble
from aqframe.plans.series import run_interpolate_gaps


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ensemble") / "model")
    ensemble.fit_ensemble(spark, sf0001, folder)
    return folder


def test_later_runs_load_the_model_that_the_first_one_stored(spark, sf0001, stored, tmp_path, monkeypatch):
    def fitted(spark, tables_dir, model_dir):  # stands for a fit, which takes long
        model = PipelineModel.load(stored)
        model.save(model_dir)
        return model

    monkeypatch.setattr(ensemble, "fit_ensemble", fitted)
    first = sorted(ensemble.run_ensemble_outlook(spark, sf0001, out_dir=str(tmp_path)).collect())
    monkeypatch.setattr(ensemble, "fit_ensemble", None)
    assert sorted(ensemble.run_ensemble_outlook(spark, sf0001, out_dir=str(tmp_path)).collect()) == first
    with pytest.raises(FileNotFoundError, match="no stored ensemble"):
        ensemble.run_ensemble_outlook(spark, sf0001, model_dir=str(tmp_path / "missing"))
