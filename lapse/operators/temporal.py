"""Point-in-time aggregates: features of a main row from auxiliary rows strictly before it.

For every main row (a key and a date), aggregate the auxiliary rows with the
same key and an earlier date.  History is unbounded and strictly earlier, so
rows dated on or after the observation never change its features.  With no
history every feature is null, counts included.  Each main row gets exactly
one output row, even when several main rows share a key and date.

Two strategies:

``running`` (sum, sum_values, mean, count, len, null_count, min, max, first, last, ewm):
    The auxiliary rows are first reduced to one row per (key, day) with a
    grouped aggregate (partial aggregation before the shuffle, so a key with
    a huge number of rows is combined on the map side).  Main rows and these
    day rows are unioned and one running window per key carries the totals
    forward; main rows sort before day rows of the same date, which makes
    history strictly earlier.  Work is linear in the input; there is no
    observation x history join.

``join`` (any aggregate, e.g. median or n_unique):
    Distinct (key, date) points are joined to pre-aggregated auxiliary rows
    with ``aux_date < main_date`` and grouped; the result is joined back to the
    main rows.  Cost grows with observations x history per key.

:func:`point_in_time` takes any mix of operations and gives each to the cheaper
strategy that can compute it.

Time-decayed mean (``ewm``) with half-life ``h`` is the last value of the
exponentially weighted recurrence over the history's dates holding a value,
``y_i = a_i x_i + (1 - a_i) y_(i-1)``, ``a_i = 1 - 2^(-(t_i - t_(i-1))/h)``,
where ``x(t)`` is the smallest value on date ``t``.  Unrolled,
``y_j = x_j - sum_(m<=j) (x_m - x_(m-1)) 2^(-(t_j - t_(m-1))/h)``.  A running
sum needs a common anchor for the powers of two, and a fixed anchor overflows
a double after 1,024 half-lives.  Time is therefore cut into blocks of
``128 h``: each term is anchored on the start of its own block, a row sums its
own block's terms and the previous block's total, and older terms (weight
below ``2^-128``) are dropped, far under double rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNNING_OPERATIONS = ("sum", "sum_values", "mean", "count", "len", "null_count", "min", "max", "first", "last", "ewm")

# Blocks of this many half-lives bound the exponents of the decayed mean.
_BLOCK_HALF_LIVES = 128


def time_number(c: Column, kind: str) -> Column:
    """Numeric time: days since 1970-01-01 for dates, seconds for timestamps."""
    if kind == "date":
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double")
    return F.unix_micros(c.cast("timestamp")).cast("double") / F.lit(1_000_000.0)


def _kind(df: DataFrame, column: str) -> str:
    t = df.schema[column].dataType.typeName()
    return "date" if t == "date" else "timestamp"


def _ewm_name(col: str, half_life: float, suffix: str | None) -> str:
    if suffix is not None:
        return f"{col}_{suffix}"
    h = int(half_life) if float(half_life).is_integer() else half_life
    return f"{col}_{h}d"


def _block(half_life: float) -> Column:
    """The block of time that a row falls into."""
    return F.floor(F.col("_t") / F.lit(_BLOCK_HALF_LIVES * half_life))


def _power(block: Column, time: Column, half_life: float, sign: int = 1) -> Column:
    """Two to the number of half-lives (or its negative) from the start of a block to a time."""
    return F.pow(F.lit(2.0), F.lit(float(sign)) * (time - block * F.lit(_BLOCK_HALF_LIVES * half_life)) / F.lit(half_life))


def _ewm_term(value: Column, previous: Column, previous_time: Column, block: Column, half_life: float) -> Column:
    """What a change from the previous value takes from the decayed mean, as of the start of its block."""
    return F.when(value.isNotNull() & previous.isNotNull(), (value - previous) * _power(block, previous_time, half_life))


def _combine_months(days: DataFrame, run: Sequence[str], columns: Sequence[str], decay: Mapping[str, float]) -> DataFrame:
    """Day totals combined to one row per run of days in a month (and block of each half-life in ``decay``).

    Besides totals, a row holds each column's first and last value, the time of the last one
    and the sum of the terms of the decayed mean between them.
    """
    days = days.withColumns({f"_K{tag}": _block(h) for tag, h in decay.items()})
    run = [*run, *[f"_K{tag}" for tag in decay]]
    x = {c: F.col(f"_mn_{c}").cast("double") for c in columns}
    time = {c: F.when(x[c].isNotNull(), F.col("_t")) for c in columns}
    aggs = [F.min("_t").alias("_t"), F.sum("_rows").alias("_rows")]
    for c in columns:
        aggs += [F.sum(f"_{total}_{c}").alias(f"_{total}_{c}") for total in ("s", "n")]
        aggs += [F.min(f"_mn_{c}").alias(f"_mn_{c}"), F.max(f"_mx_{c}").alias(f"_mx_{c}")]
        aggs += [F.min_by(f"_mx_{c}", "_t").alias(f"_first_{c}"), F.max_by(f"_mx_{c}", "_t").alias(f"_last_{c}")]
        aggs += [F.min_by(x[c], time[c]).alias(f"_x0_{c}"), F.max_by(x[c], time[c]).alias(f"_x1_{c}"), F.max(time[c]).alias(f"_t1_{c}")]
    if decay:
        before = Window.partitionBy(*run).orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
        prev = {f"_px_{c}": F.last(x[c], ignorenulls=True).over(before) for c in columns}
        days = days.withColumns(prev | {f"_pt_{c}": F.last(time[c], ignorenulls=True).over(before) for c in columns})
    for tag, h in decay.items():
        aggs += [F.sum(_ewm_term(x[c], F.col(f"_px_{c}"), F.col(f"_pt_{c}"), F.col(f"_K{tag}"), h)).alias(f"_u_{c}_{tag}") for c in columns]
    return days.groupBy(*run).agg(*aggs).drop(*[f"_K{tag}" for tag in decay])


def running_point_in_time(
    main: DataFrame,
    aux: DataFrame,
    key: str,
    main_date: str,
    aux_date: str,
    columns: Sequence[str],
    operations: Sequence[str] = ("sum", "mean", "ewm"),
    half_lives: Sequence[float] = (3.0,),
    ewm_suffixes: Sequence[str] | None = None,
    aux_key: str | None = None,
    aux_parts: Sequence[str] = (),
    tasks: int | None = None,
    monthly: bool = False,
) -> DataFrame:
    """Main rows plus features ``{col}_{op}`` computed over strictly earlier aux rows.

    ``operations`` come from :data:`RUNNING_OPERATIONS` (``sum`` is 0 when the
    history holds only nulls, ``sum_values`` is null then); ``first`` and ``last``
    are the largest value on the history's first and last date, null if there is
    none on that date; ``ewm`` produces one
    column per half-life (``{col}_{h}d`` or ``{col}_{suffix}``), half-lives in
    days for DATE columns and seconds for TIMESTAMP columns.  Features are
    ordered by operation, then column (and half-life for ``ewm``).

    ``aux_parts`` names aux columns that are the same in all rows of a key and date.
    Where the aux rows are already partitioned by them, day totals need no shuffle.
    ``tasks`` is the number of tasks that carry the totals forward, Spark's choice by default.
    With ``monthly``, for main rows that all fall on the first of a month, days are
    combined by month before they are shuffled.  Within a month, the days that share
    their ``aux_parts`` must then follow one another.
    """
    unknown = [op for op in operations if op not in RUNNING_OPERATIONS]
    if unknown:
        raise ValueError(f"operations {unknown} need join_point_in_time")
    aux_key = aux_key or key
    kind = _kind(main, main_date)
    main_cols = main.columns

    day_aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        day_aggs += [
            F.sum(c).alias(f"_s_{c}"),
            F.count(c).alias(f"_n_{c}"),
            F.min(c).alias(f"_mn_{c}"),
            F.max(c).alias(f"_mx_{c}"),
        ]
    need_ewm = "ewm" in operations
    tags = [_ewm_name("", float(h), s)[1:] for h, s in zip(half_lives, ewm_suffixes or [None] * len(half_lives))] if need_ewm else []
    decay = {tag: float(h) for tag, h in zip(tags, half_lives)}
    parts = [f"_part_{c}" for c in aux_parts]
    days = (
        aux.where(F.col(aux_key).isNotNull() & F.col(aux_date).isNotNull())
        .groupBy(F.col(aux_key).alias(key), F.col(aux_date).alias("_date"), *[F.col(c).alias(p) for c, p in zip(aux_parts, parts)])
        .agg(*day_aggs)
        .withColumn("_t", time_number(F.col("_date"), kind))
    )
    if monthly:
        days = _combine_months(days.withColumn("_month", F.trunc("_date", "month")), [*parts, key, "_month"], columns, decay)
    days = days.withColumn("_kind", F.lit(1)).drop("_date", "_month", *parts)
    points = main.withColumn("_t", time_number(F.col(main_date), kind)).withColumn("_kind", F.lit(0))
    u = points.unionByName(days, allowMissingColumns=True)
    if tasks:
        u = u.repartition(tasks, key)

    order = [F.col("_t").asc_nulls_first(), F.col("_kind")]
    for tag, h in decay.items():
        u = u.withColumn(f"_K{tag}", _block(h))
    # Blocks follow time, so ordering by block first changes nothing, but lets all windows share one sort.
    by_block = [F.col(f"_K{tag}").asc_nulls_first() for tag in tags]
    first = Window.partitionBy(key).orderBy(*by_block[:1], *order)
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(key).orderBy(*by_block[-1:], *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # This plain window comes first, so the columns that the others need are not shuffled.
    u = u.withColumn("_hist", F.sum("_rows").over(first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hist = F.col("_hist")
    has_hist = hist > 0

    feats: dict[str, Column] = {}
    for op in operations:
        if op == "ewm":
            continue
        for c in columns:
            s = F.sum(f"_s_{c}").over(upto)
            n = F.sum(f"_n_{c}").over(upto)
            if op == "sum":
                e = F.when(has_hist, F.coalesce(s, F.lit(0)))
            elif op == "sum_values":
                e = F.when(n > 0, s)
            elif op == "mean":
                e = F.when(n > 0, s / n)
            elif op == "count":
                e = F.when(has_hist, F.coalesce(n, F.lit(0)))
            elif op == "len":
                e = hist
            elif op == "null_count":
                e = F.when(has_hist, hist - F.coalesce(n, F.lit(0)))
            elif op == "min":
                e = F.min(f"_mn_{c}").over(upto)
            elif op in ("first", "last"):
                # A struct is not null even if its value is, so a day without values counts too.
                shown = F.col(f"_{op}_{c}" if monthly else f"_mx_{c}")
                day = F.when(F.col("_kind") == 1, F.struct(shown.alias("value")))
                e = (F.first if op == "first" else F.last)(day, ignorenulls=True).over(upto)["value"]
            else:
                e = F.max(f"_mx_{c}").over(upto)
            feats[f"{c}_{op}"] = e

    if need_ewm:
        # What a row holds of a column: its first value, its last value and the time of that.
        if monthly:
            held = {c: (F.col(f"_x0_{c}"), F.col(f"_x1_{c}"), F.col(f"_t1_{c}")) for c in columns}
        else:
            x = {c: F.col(f"_mn_{c}").cast("double") for c in columns}
            held = {c: (x[c], x[c], F.when(x[c].isNotNull(), F.col("_t"))) for c in columns}
        prev = {}
        for c, (_, value, time) in held.items():
            prev[f"_px_{c}"] = F.last(value, ignorenulls=True).over(before)
            prev[f"_pt_{c}"] = F.last(time, ignorenulls=True).over(before)
        u = u.withColumns(prev)
        for tag, h in decay.items():
            k = F.col(f"_K{tag}")
            terms = {}
            for c, (value, _, _) in held.items():
                term = _ewm_term(value, F.col(f"_px_{c}"), F.col(f"_pt_{c}"), k, h)
                if monthly:
                    term = F.coalesce(term, F.lit(0.0)) + F.coalesce(F.col(f"_u_{c}_{tag}"), F.lit(0.0))
                terms[f"_u_{c}_{tag}"] = term
            u = u.withColumns(terms)
            in_block = Window.partitionBy(key, f"_K{tag}").orderBy(*order).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            prev_block = Window.partitionBy(key).orderBy(k).rangeBetween(-1, -1)
            ys = {}
            for c, (_, value, time) in held.items():
                r = F.coalesce(F.sum(f"_u_{c}_{tag}").over(in_block), F.lit(0.0))
                tp = F.coalesce(F.sum(f"_u_{c}_{tag}").over(prev_block), F.lit(0.0))
                y = value - _power(k, time, h, -1) * r - _power(k - 1, time, h, -1) * tp
                ys[f"_y_{c}_{tag}"] = F.when(value.isNotNull(), y)
            u = u.withColumns(ys)
        for tag in tags:
            for c in columns:
                feats[f"{c}_{tag}"] = F.last(f"_y_{c}_{tag}", ignorenulls=True).over(upto)

    out = u.withColumns(feats).where(F.col("_kind") == 0)
    names = list(feats)
    # Order: by operation, then column (and half-life for ewm).
    ordered = []
    for op in operations:
        for c in columns:
            if op == "ewm":
                for h, suffix in zip(half_lives, ewm_suffixes or [None] * len(half_lives)):
                    ordered.append(_ewm_name(c, float(h), suffix))
            else:
                ordered.append(f"{c}_{op}")
    assert set(ordered) == set(names)
    return out.select(*main_cols, *ordered)


# Named aggregates for the join strategy: name -> function of the column name.
NAMED_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "median": lambda c: F.median(c),
    "product": lambda c: F.product(c),
    "std": lambda c: F.stddev_samp(c),
    "var": lambda c: F.var_samp(c),
    "skew": lambda c: F.skewness(c),
    "kurtosis": lambda c: F.kurtosis(c),
    "count": lambda c: F.count(c),
    "len": lambda c: F.count(F.lit(1)),
    "null_count": lambda c: F.count_if(F.col(c).isNull()),
    "n_unique": lambda c: F.count_distinct(c) + F.max(F.col(c).isNull().cast("int")),
    "any": lambda c: F.bool_or(c),
    "all": lambda c: F.bool_and(c),
    # These return lists.
    "sort": lambda c: F.sort_array(F.collect_list(c)),
    "unique": lambda c: F.sort_array(F.collect_set(c)),
}


def join_point_in_time(
    main: DataFrame,
    aux: DataFrame,
    key: str,
    main_date: str,
    aux_date: str,
    aggregates: Mapping[str, Column],
    aux_key: str | None = None,
) -> DataFrame:
    """Main rows plus arbitrary aggregates of strictly earlier aux rows.

    ``aggregates`` maps output names to aggregate expressions over the aux
    columns.  Main rows without history get nulls in every aggregate.
    """
    aux_key = aux_key or key
    points = main.select(F.col(key).alias("_pk"), F.col(main_date).alias("_pd")).where(
        F.col("_pk").isNotNull() & F.col("_pd").isNotNull()
    ).distinct()
    a = aux.where(F.col(aux_key).isNotNull() & F.col(aux_date).isNotNull())
    joined = points.join(a, (F.col("_pk") == F.col(aux_key)) & (F.col(aux_date) < F.col("_pd")))
    agg = joined.groupBy("_pk", "_pd").agg(*[e.alias(n) for n, e in aggregates.items()])
    out = main.join(
        agg,
        (F.col(key).eqNullSafe(F.col("_pk"))) & (F.col(main_date).eqNullSafe(F.col("_pd"))),
        "left",
    )
    return out.select(*main.columns, *aggregates.keys())


def named_aggregates(columns: Sequence[str], operations: Sequence[str]) -> dict[str, Column]:
    """``{col}_{op}`` aggregate expressions from :data:`NAMED_AGGREGATES`."""
    out = {}
    for op in operations:
        if op not in NAMED_AGGREGATES:
            raise ValueError(f"unknown operation {op!r}; known: {sorted(NAMED_AGGREGATES)}")
        for c in columns:
            out[f"{c}_{op}"] = NAMED_AGGREGATES[op](c)
    return out


def point_in_time(
    main: DataFrame,
    aux: DataFrame,
    key: str,
    main_date: str,
    aux_date: str,
    columns: Sequence[str],
    operations: Sequence[str | tuple[str, Callable[[str], Column]]],
    half_lives: Sequence[float] = (3.0,),
    ewm_suffixes: Sequence[str] | None = None,
    aux_key: str | None = None,
) -> DataFrame:
    """Main rows plus ``{col}_{op}`` of strictly earlier aux rows, for any mix of operations.

    An operation is a name from :data:`RUNNING_OPERATIONS` or :data:`NAMED_AGGREGATES`,
    or a pair of a new name and a function from a column name to an aggregate.  Those
    that can be carried forward share one window; only the others, such as a median,
    join observations with their history.  Features are ordered by operation, then column.
    """
    running = [op for op in operations if op in RUNNING_OPERATIONS]
    others = [op for op in operations if op not in RUNNING_OPERATIONS]
    names, out = {}, main
    if running:
        out = running_point_in_time(main, aux, key, main_date, aux_date, columns, running, half_lives, ewm_suffixes, aux_key)
        rest = iter(out.columns[len(main.columns) :])
        for op in running:
            width = len(half_lives) if op == "ewm" else 1
            names[op] = [next(rest) for _ in range(len(columns) * width)]
    if others:
        aggregates = {}
        for op in others:
            own = {f"{c}_{op[0]}": op[1](c) for c in columns} if isinstance(op, tuple) else named_aggregates(columns, [op])
            names[op] = list(own)
            aggregates |= own
        needed = [aux_key or key, aux_date, *columns]
        out = join_point_in_time(out, aux.select(*dict.fromkeys(needed)), key, main_date, aux_date, aggregates, aux_key)
    return out.select(*main.columns, *[name for op in operations for name in names[op]])


def explode_lists(table: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the list columns, which are found by their type and exploded in step.

    Shorter lists are filled up with nulls; a row whose lists are all null or empty stays,
    with nulls.  Columns named in ``keep`` are left as they are.
    """
    lists = [f.name for f in table.schema.fields if f.dataType.typeName() == "array" and f.name not in keep]
    if not lists:
        return table
    together = F.arrays_zip(*[F.coalesce(F.col(c), F.array().cast(table.schema[c].dataType)).alias(c) for c in lists])
    rows = table.withColumn("_element", F.explode_outer(together))
    return rows.select(*[F.col(f"_element.{c}").alias(c) if c in lists else F.col(c) for c in table.columns])
