import datetime as dt

import pytest

from lapse.models.stages import CumulativeIncidence, PointInTimeFeatures

D = dt.date


def test_point_in_time_stage_names_and_strategies(spark):
    aux = spark.createDataFrame(
        [("k", D(2016, 1, 1), 2.0), ("k", D(2016, 1, 2), 4.0), ("k", D(2016, 1, 5), 9.0)],
        "key string, date date, x double",
    )
    main = spark.createDataFrame([("k", D(2016, 1, 5))], "key string, obs date")
    stage = PointInTimeFeatures(aux, ["sum", "ewm"], ["x"], "key", "obs", "date")
    with pytest.raises(RuntimeError):
        stage.get_feature_names_out()
    r = stage.transform(main).first()
    assert stage.get_feature_names_out() == ["key", "obs", "x_sum", "x_3d"]
    assert r.x_sum == 6.0
    med = PointInTimeFeatures(aux, ["median", "n_unique"], ["x"], "key", "obs", "date").transform(main).first()
    assert med.x_median == 3.0 and med.x_n_unique == 2


def test_incidence_estimator(spark):
    recs = spark.createDataFrame(
        [(1, 1.0, 1), (1, 2.0, 0), (1, 3.0, 1), (0, 4.0, 1)], "is_auto_renew bigint, duration double, event int"
    )
    est = CumulativeIncidence(keys=["session_id"], times=[2.0, 10.0])
    with pytest.raises(RuntimeError):
        est.time_grid
    model = est.fit(recs)
    assert sorted(tuple(r) for r in model.time_grid.collect()) == [(0, 4.0), (1, 1.0), (1, 3.0)]
    rows = spark.createDataFrame([("s", 1), ("t", 0)], "session_id string, is_auto_renew bigint")
    got = {(r.session_id, r.time): r.incidence for r in model.transform(rows).collect()}
    assert got[("s", 2.0)] == pytest.approx(1 / 3)
    assert got[("s", 10.0)] == pytest.approx(1.0)
    assert got[("t", 2.0)] == 0.0 and got[("t", 10.0)] == pytest.approx(1.0)
