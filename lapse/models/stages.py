"""Spark ML pipeline stages around the point-in-time and survival operators.

``PointInTimeFeatures`` is a Transformer: it adds aggregates of an auxiliary
table's rows strictly before each row's date.  It learns nothing, so fitting a
pipeline that contains it cannot leak labels.  ``CumulativeIncidence`` is an
Estimator whose model holds a stratified Aalen-Johansen table and predicts the
incidence of each row's stratum at given times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame

from lapse.operators.temporal import explode_lists, point_in_time
from lapse.plans.survival import PREDICTION_TIMES, aalen_johansen, predict_incidence, time_grid


class PointInTimeFeatures(Transformer):
    """Add ``{col}_{op}`` features of ``aux`` rows with the same key and an earlier date.

    Takes any mix of the operations of :func:`lapse.operators.temporal.point_in_time`.
    ``ewm`` uses ``half_life`` (days for dates, seconds for timestamps) and is
    named ``{col}_{suffix}``.  Features that are lists are exploded into one row per element.
    """

    def __init__(
        self,
        aux: DataFrame,
        operations: Sequence[str],
        columns: Sequence[str],
        main_key: str,
        main_date: str,
        aux_date: str,
        aux_key: str | None = None,
        half_life: float = 3.0,
        suffix: str = "3d",
    ):
        super().__init__()
        self.aux = aux
        self.operations = list(operations)
        self.columns = list(columns)
        self.main_key = main_key
        self.aux_key = aux_key or main_key
        self.main_date = main_date
        self.aux_date = aux_date
        self.half_life = half_life
        self.suffix = suffix
        self._outputs: list[str] | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = point_in_time(
            dataset,
            self.aux,
            key=self.main_key,
            main_date=self.main_date,
            aux_date=self.aux_date,
            columns=self.columns,
            operations=self.operations,
            half_lives=[self.half_life],
            ewm_suffixes=[self.suffix],
            aux_key=self.aux_key,
        )
        out = explode_lists(out, keep=dataset.columns)
        self._outputs = out.columns
        return out

    def get_feature_names_out(self) -> list[str]:
        """Output column names of the last transform; raises before the first one."""
        if self._outputs is None:
            raise RuntimeError("PointInTimeFeatures has not transformed a table yet")
        return list(self._outputs)


class CumulativeIncidenceModel(Model):
    """Fitted incidence table; predicts each row's stratum incidence at given times."""

    def __init__(self, table: DataFrame, stratum: str, times: Sequence[float], keys: Sequence[str]):
        super().__init__()
        self.table = table
        self.stratum = stratum
        self.times = list(times)
        self.keys = list(keys)

    @property
    def time_grid(self) -> DataFrame:
        """Distinct event times per stratum of the fitted table."""
        return time_grid(self.table, [self.stratum])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict_incidence(self.table, dataset, self.times, self.stratum, self.keys)


class CumulativeIncidence(Estimator):
    """Estimator of churn incidence per stratum from (event, duration) records."""

    def __init__(
        self,
        stratum: str = "is_auto_renew",
        times: Sequence[float] = PREDICTION_TIMES,
        keys: Sequence[str] = ("session_id", "observation_date"),
    ):
        super().__init__()
        self.stratum = stratum
        self.times = list(times)
        self.keys = list(keys)
        self._model: CumulativeIncidenceModel | None = None

    def _fit(self, dataset: DataFrame) -> CumulativeIncidenceModel:
        self._model = CumulativeIncidenceModel(aalen_johansen(dataset, [self.stratum]), self.stratum, self.times, self.keys)
        return self._model

    @property
    def time_grid(self) -> DataFrame:
        """Time grid of the last fitted model; raises when the estimator was never fitted."""
        if self._model is None:
            raise RuntimeError("CumulativeIncidence is not fitted")
        return self._model.time_grid
