"""Profiles of a table: per-column statistics and pairwise associations.

Every column is unpivoted into (column, typed sort key, text) rows with one
``explode``; value counts are then grouped aggregates, so a column with
millions of distinct values is spread over the cluster.  The most frequent
value is found with two aggregates (the top count, then the smallest value
holding it) rather than a ranking window over a column's distinct values.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.plans.sessions import load_sessions
from lapse.settings import DEFAULT_SETTINGS, StudySettings


def _typed_value(field: T.StructField) -> tuple[Column, Column, Column]:
    """(numeric sort key, string sort key, text) of a column's value."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double"), F.lit(None).cast("string"), F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, T.BooleanType):
        return c.cast("int").cast("double"), F.lit(None).cast("string"), F.when(c, "true").when(~c, "false")
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("double"), c.cast("long").cast("string").alias("_s"), c.cast("string")
    if isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.cast("double"), F.lit(None).cast("string"), c.cast("string")
    return F.lit(None).cast("double"), c.cast("string"), c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls, distinct values, range, mean, std, mode."""
    fields = df.schema.fields
    entries = []
    for i, f in enumerate(fields):
        num, txt_key, text = _typed_value(f)
        integral = isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        # Integers sort exactly by their long value; the text key breaks ties of large values.
        key_num = F.col(f"`{f.name}`").cast("long").cast("double") if integral else num
        key_txt = F.lpad(F.col(f"`{f.name}`").cast("long").cast("string"), 21, " ") if integral else txt_key
        entries.append(
            F.struct(
                F.lit(i).alias("i"),
                key_num.alias("kn"),
                (F.col(f"`{f.name}`").cast("long") if integral else F.lit(None).cast("long")).alias("kl"),
                key_txt.alias("ks"),
                text.alias("text"),
                (F.col(f"`{f.name}`").cast("double") if integral else F.lit(None).cast("double")).alias("x"),
            )
        )
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    counts = long.where(F.col("text").isNotNull()).groupBy("i", "kl", "kn", "ks", "text").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("_sx")
    )
    order_key = F.struct("kl", "kn", "ks", "text")
    per_col = counts.groupBy("i").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(order_key).getField("text").alias("min_value"),
        F.max(order_key).getField("text").alias("max_value"),
        F.max("n").alias("_top"),
    )
    mode = (
        counts.join(per_col.select("i", "_top"), "i")
        .where(F.col("n") == F.col("_top"))
        .groupBy("i")
        .agg(F.min(order_key).getField("text").alias("most_frequent"), F.max("n").alias("most_frequent_count"))
    )
    moments = long.groupBy("i").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
    )
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString().lower(),
          isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)))
         for i, f in enumerate(fields)],
        "i int, column_name string, spark_type string, _numeric boolean",
    )
    out = meta.join(moments, "i", "left").join(per_col, "i", "left").join(mode, "i", "left")
    return out.select(
        "column_name",
        "spark_type",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
        F.when(F.col("_numeric"), F.col("mean")).alias("mean"),
        F.when(F.col("_numeric"), F.col("std")).alias("std"),
        "most_frequent",
        F.col("most_frequent_count").cast("bigint").alias("most_frequent_count"),
        "i",
    ).orderBy("i").drop("i")


def table_profile(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-column profile of the sessions table."""
    return profile(load_sessions(spark, folder, settings))


def cramers_v(df: DataFrame, columns: list[str], bins: int = 10, max_categories: int = 20) -> DataFrame:
    """Cramér's V for every pair of columns after binning numbers and capping categories.

    Numbers and dates fall into ``bins`` approximate quantile bins; text and
    booleans keep their ``max_categories`` most frequent values, the rest
    become one "other" level (nulls are a level of their own).  Cells of
    every pair are counted with one grouped aggregate.
    """
    spark = df.sparkSession
    levels = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(types[c], (T.NumericType, T.DateType))]
    as_num = {c: (F.datediff(F.col(c), F.lit("1970-01-01").cast("date")) if isinstance(types[c], T.DateType) else F.col(c)).cast("double") for c in numeric}
    edges = {}
    if numeric:
        qs = [i / bins for i in range(1, bins)]
        row = df.select(*[F.percentile_approx(as_num[c], qs, 1000).alias(c) for c in numeric]).first()
        edges = {c: sorted(set(row[c] or [])) for c in numeric}
    tops = {}
    for c in columns:
        if c in numeric:
            continue
        top = df.groupBy(F.col(c).cast("string").alias("v")).count().where(F.col("v").isNotNull())
        tops[c] = [r["v"] for r in top.orderBy(F.desc("count"), "v").limit(max_categories).collect()]
    for c in columns:
        if c in numeric:
            e = edges[c]
            b = F.lit(0)
            for edge in e:
                b = b + (as_num[c] > F.lit(edge)).cast("int")
            levels[c] = F.when(as_num[c].isNull(), F.lit("null")).otherwise(b.cast("string"))
        else:
            v = F.col(c).cast("string")
            levels[c] = F.when(v.isNull(), F.lit("null")).when(v.isin(tops[c]), v).otherwise(F.lit("other"))
    pairs = list(combinations(range(len(columns)), 2))
    leveled = df.select(*[levels[c].alias(f"_l{i}") for i, c in enumerate(columns)])
    pair_structs = [
        F.struct(
            F.lit(columns[a]).alias("a"), F.lit(columns[b]).alias("b"), F.col(f"_l{a}").alias("la"), F.col(f"_l{b}").alias("lb")
        )
        for a, b in pairs
    ]
    cells = (
        leveled.select(F.explode(F.array(*pair_structs)).alias("p"))
        .select("p.*")
        .groupBy("a", "b", "la", "lb")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ra = cells.groupBy("a", "b", "la").agg(F.sum("n").alias("na"))
    rb = cells.groupBy("a", "b", "lb").agg(F.sum("n").alias("nb"))
    tot = cells.groupBy("a", "b").agg(F.sum("n").alias("total"), F.count_distinct("la").alias("ka"), F.count_distinct("lb").alias("kb"))
    full = cells.join(ra, ["a", "b", "la"]).join(rb, ["a", "b", "lb"]).join(tot, ["a", "b"])
    expected = F.col("na") * F.col("nb") / F.col("total")
    # Cells never observed have n = 0 and contribute their expected count to chi-square.
    chi = full.groupBy("a", "b", "total", "ka", "kb").agg(
        F.sum((F.col("n") - expected) ** 2 / expected - expected).alias("_obs_part")
    )
    chi2 = F.col("_obs_part") + F.col("total")
    k = F.least("ka", "kb") - 1
    return chi.select(
        F.col("a").alias("column_1"),
        F.col("b").alias("column_2"),
        F.when(k > 0, F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("total") * k))).otherwise(F.lit(0.0)).alias("cramers_v"),
    )


def column_associations(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cramér's V between all columns of the sessions table."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    return cramers_v(sessions, sessions.columns)
