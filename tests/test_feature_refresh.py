"""Refreshing a stored feature table month by month."""

import os
import tempfile

from lapse.plans.features import refresh_features, temporal_feature_table


def test_a_refresh_only_writes_the_newest_and_missing_months(spark, data_dir):
    folder, table = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="lapse-features-") + "/table"
    newest = refresh_features(spark, folder, table).collect()
    whole = temporal_feature_table(spark, folder)
    stored = spark.read.parquet(table).select(*whole.columns)
    assert stored.count() == whole.count() and len({r.observation_date for r in newest}) == 1
    files = lambda: {p: set(os.listdir(f"{table}/{p}")) for p in os.listdir(table) if "=" in p}
    before = files()
    assert sorted(map(str, refresh_features(spark, folder, table).collect())) == sorted(map(str, newest))
    after = files()
    changed = {p for p in before if before[p] != after[p]}
    assert changed == {f"observation_date={newest[0].observation_date}"}
    # A table that lacks some months gets them.
    short = f"{table}-short"
    spark.read.parquet(table).where("observation_date < '2016-06-01'").write.partitionBy("observation_date").parquet(short)
    refresh_features(spark, folder, short)
    assert spark.read.parquet(short).count() == whole.count()
