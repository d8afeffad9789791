"""Subscription churn and survival analytics on Spark.

The package turns raw payment transactions and daily usage logs into
subscription sessions, attributes usage to sessions, samples labelled
observation dates and computes point-in-time features that never look into
the future.  On top of those tables it offers time-ordered backtests,
permutation importance, cumulative incidence curves and data profiles.

Every operator is a function from DataFrame to DataFrame; column names and
study dates are parameters (see :mod:`lapse.settings`).
"""

from lapse.settings import StudySettings, DEFAULT_SETTINGS

__all__ = ["StudySettings", "DEFAULT_SETTINGS"]
