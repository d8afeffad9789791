"""Study settings shared by sessionization, labelling and features."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Payment columns of the raw transactions table, in the order used to break
# ties between payments made on the same day.
PAYMENT_COLUMNS = (
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
)

# Usage counters of the daily logs that feed the temporal features.
LOG_COUNT_COLUMNS = ("num_100", "num_985", "num_75", "num_50", "num_25", "num_unq")

# Plausible seconds of listening in one day (inclusive bounds).
MAX_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class StudySettings:
    """Dates and thresholds that define sessions and labels.

    expiry_floor: payments whose membership expires on or before this day are
        dropped (the study only looks at memberships alive after it).
    end_of_study: the last observed day; the last payment of a user is
        compared with it and session ends are clipped to it.
    churn_threshold_days: a lapse longer than this many days ends a session.
    horizon_days: an observation is labelled positive when its churned
        session ends strictly before observation date + horizon.
    """

    expiry_floor: dt.date = dt.date(2015, 1, 1)
    end_of_study: dt.date = dt.date(2017, 3, 1)
    churn_threshold_days: int = 30
    horizon_days: int = 30
    payment_columns: tuple[str, ...] = field(default=PAYMENT_COLUMNS)


DEFAULT_SETTINGS = StudySettings()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Jobs that write intermediate or output tables put them here so that every
    executor sees them and a lost executor can be replaced.  The location is
    taken from ``spark.checkpoint.dir`` (or ``lapse.output.dir`` when set).
    """
    root = spark.conf.get("lapse.output.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or lapse.output.dir) to a folder shared by the cluster"
        )
    return "/".join([root.rstrip("/"), "lapse", *parts])


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """Output folder of one job reading one source folder (runs on other inputs never collide)."""
    return shared_dir(spark, name, hashlib.sha1(source.encode()).hexdigest()[:12])
