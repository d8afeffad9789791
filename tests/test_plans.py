"""Plan checks: no window ever runs over raw log rows, so a hot user's logs are never gathered in one task."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lapse.operators.attribution import attribute_logs
from lapse.operators.sessions import clean_transactions, sessionize
from lapse.operators.temporal import running_point_in_time
from tests.fixtures import logs, transactions

MARKER = "zz_log_row_marker"


def _windows_over(df, column):
    """Names of Window nodes of the optimized plan whose input still carries ``column``."""
    found = []

    def walk(node):
        if node.nodeName() == "Window":
            child = node.children().apply(0)
            names = [child.output().apply(i).name() for i in range(child.output().size())]
            if column in names:
                found.append(node.nodeName())
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(df._jdf.queryExecution().optimizedPlan())
    return found


def test_attribution_has_no_window_over_logs(spark):
    s = sessionize(clean_transactions(transactions(spark)).kept)
    raw = logs(spark).withColumn("date", F.to_date(F.col("date").cast("string"), "yyyyMMdd"))
    tagged = raw.withColumn(MARKER, F.monotonically_increasing_id())
    out = attribute_logs(tagged, s)
    assert MARKER in out.columns
    assert _windows_over(out, MARKER) == []


def test_point_in_time_windows_see_only_daily_aggregates(spark):
    aux = spark.createDataFrame(
        [("k", dt.date(2016, 1, d), float(d), d) for d in range(1, 20)], f"key string, date date, x double, {MARKER} int"
    )
    main = spark.createDataFrame([("k", dt.date(2016, 1, 10))], "key string, obs date")
    out = running_point_in_time(main, aux, "key", "obs", "date", ["x"], ["sum", "ewm"], [3.0])
    assert _windows_over(out, MARKER) == []
    # The test would notice a window over the raw rows:
    leaky = aux.withColumn("_r", F.row_number().over(Window.partitionBy("key").orderBy("date")))
    assert _windows_over(leaky, MARKER) != []
