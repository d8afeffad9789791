"""Observation dates inside sessions, and churn labels for them.

Three sampling strategies turn each session into observation rows:

* ``grid``: every first of a month strictly inside the session;
* ``uniform``: repeatable pseudo-random days, more for longer sessions;
* ``first``: the session's start day, carrying the full length.

Each session row expands on its own (``explode`` of a bounded sequence), so
there is no range join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.hashing import hash60
from lapse.settings import DEFAULT_SETTINGS, StudySettings

STRATEGIES = ("uniform", "first", "grid")


def grid_observations(
    sessions: DataFrame,
    start_column: str = "session_start_date",
    end_column: str = "session_end_date",
) -> DataFrame:
    """Session rows repeated for each month start strictly inside (start, end).

    Adds ``observation_date``.  A session containing no first of a month
    yields no row.
    """
    start, end = F.col(start_column), F.col(end_column)
    first = F.add_months(F.trunc(start, "MM"), 1)
    last = F.trunc(F.date_sub(end, 1), "MM")
    months = F.when(
        start.isNotNull() & end.isNotNull() & (first <= last),
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    )
    return sessions.select("*", F.explode(months).alias("observation_date"))


def uniform_observations(
    sessions: DataFrame,
    start_column: str = "session_start_date",
    end_column: str = "session_end_date",
    id_column: str = "session_id",
    max_repetition: int = 3,
    repetition_period: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Up to ``max_repetition`` repeatable random days per positive-length session.

    ``n_draw = min(duration // repetition_period, max_repetition)``; draw
    ``i`` (from 0) exists when ``i <= n_draw`` and ``i < max_repetition``.
    ``sampled_duration`` is the MD5-based hash of ``seed:id:i`` modulo the
    duration, and ``observation_date`` is start plus that many days.  Adds
    ``draw``, ``duration``, ``n_draw``, ``sampled_duration``, ``observation_date``.
    """
    duration = F.datediff(F.col(end_column), F.col(start_column)).cast("bigint")
    s = sessions.withColumn("duration", duration).where(F.col("duration") > 0)
    s = s.withColumn(
        "n_draw",
        F.least(F.floor(F.col("duration") / F.lit(repetition_period)), F.lit(max_repetition)).cast("bigint"),
    )
    top = F.least(F.col("n_draw"), F.lit(max_repetition - 1))
    s = s.withColumn("draw", F.explode(F.sequence(F.lit(0).cast("bigint"), top.cast("bigint"))))
    sampled = F.pmod(hash60(seed, id_column, "draw"), F.col("duration"))
    return s.withColumn("sampled_duration", sampled).withColumn(
        "observation_date", F.date_add(F.col(start_column), F.col("sampled_duration").cast("int"))
    )


def first_observations(
    sessions: DataFrame,
    start_column: str = "session_start_date",
    end_column: str = "session_end_date",
) -> DataFrame:
    """One row per session observed on its start day; ``sampled_duration`` = duration."""
    duration = F.datediff(F.col(end_column), F.col(start_column)).cast("bigint")
    return sessions.withColumns(
        {
            "duration": duration,
            "observation_date": F.col(start_column),
            "sampled_duration": duration,
        }
    )


def sample_observations(sessions: DataFrame, strategy: str = "uniform", **kwargs) -> DataFrame:
    """Dispatch on ``strategy`` (one of ``uniform``, ``first``, ``grid``)."""
    if strategy == "uniform":
        return uniform_observations(sessions, **kwargs)
    if strategy == "first":
        return first_observations(sessions, **kwargs)
    if strategy == "grid":
        return grid_observations(sessions, **kwargs)
    raise ValueError(f"strategy must be one of {', '.join(STRATEGIES)}; got {strategy!r}")


def label_observations(obs: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Horizon labels for observation rows of sessions.

    ``churn_session`` keeps the session's churn; ``churn`` becomes true only
    when the session churned and ends strictly before observation + horizon;
    ``age_days_at_obs`` is days since the session start.
    """
    horizon_end = F.date_add("observation_date", settings.horizon_days)
    return obs.withColumns(
        {
            "churn_session": F.col("churn"),
            "churn": F.col("churn") & (F.col("session_end_date") < horizon_end),
            "age_days_at_obs": F.datediff("observation_date", "session_start_date").cast("bigint"),
        }
    )
