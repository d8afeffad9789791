"""Attribute usage logs to subscription sessions.

Each log row gets the user's session with the latest start on or before the
log day; a log on a start day belongs to that session, and session ends are
never consulted, so listening after a lapse stays with the lapsed session.
Logs before a user's first session keep null session columns; logs of users
without any session are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.dates import parse_yyyymmdd

# The logs of one user are dealt by day over so many tasks; those of an account known to be large by week over more.
_SHARES = 16
_LARGE_SHARES = 64

# Log rows that one task should hold at most, and from which on an account counts as large.
LOGS_PER_TASK = 500_000

# Names the share of a user's logs that a row was dealt to; no two users have one in common.
SHARE = "log_share"


class ParsedLogs(NamedTuple):
    valid: DataFrame
    quarantined: DataFrame


class Spread(NamedTuple):
    """Over how many tasks to spread logs (None: Spark's choice), and the accounts too large for one task."""

    tasks: int | None
    large: list[str]


def measure_spread(logs: DataFrame, user: str = "msno", most: int = LOGS_PER_TASK) -> Spread:
    """The spread that leaves about ``most`` rows to a task, from one pass over the users of the logs.

    Large accounts come from a sketch of bounded size.  It only decides where rows are
    processed, so an account that it misjudges changes no result.
    """
    top = F.expr(f"approx_top_k(`{user}`, 1000, 10000)")
    seen = logs.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).first()
    large = sorted(t["item"] for t in seen["top"] or [] if t["item"] is not None and t["count"] > most)
    needed = -(-seen["rows"] // most)
    usual = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Spread(max(needed, usual) if needed > 8 else None, large)


def parse_logs(logs: DataFrame, date_column: str = "date") -> ParsedLogs:
    """Split raw logs into rows with a real day (date as DATE) and the rest."""
    parsed = logs.withColumn("_d", parse_yyyymmdd(date_column))
    valid = parsed.where(F.col("_d").isNotNull()).select(
        *[F.col("_d").alias(c) if c == date_column else F.col(c) for c in logs.columns]
    )
    quarantined = parsed.where(F.col("_d").isNull()).select(
        *logs.columns, F.lit("invalid_date").alias("quarantine_reason")
    )
    return ParsedLogs(valid, quarantined)


def attribute_logs(
    logs: DataFrame,
    sessions: DataFrame,
    user: str = "msno",
    date_column: str = "date",
    extra_columns: tuple[str, ...] = (),
    spread: Spread | None = None,
) -> DataFrame:
    """Parsed logs plus ``session_id`` and ``session_start_date``.

    ``logs`` has ``date_column`` as DATE.  One output row per log row of a
    user with at least one session, copies included.  ``extra_columns`` of
    the matched session (e.g. ``session_end_date``) are carried along.

    Sessions of a user start more than a month apart, so each user's fit into
    one short array.  The logs are shuffled once, to meet it.  An account may hold
    a large part of all logs, so logs are dealt by user and day, and each share of
    a user gets a copy of that array.  With a ``spread``, only its large accounts are
    dealt, by week, and the column ``log_share`` says to which share a row belongs: rows of
    the same share are in one task.

    User names are most of a log row, so the logs travel without them: a share is known
    by a digest of 16 bytes, and the name comes back from the sessions.
    """
    session = F.struct("session_start_date", "session_id", *extra_columns)
    known = sessions.where(F.col("session_start_date").isNotNull()).groupBy(F.col(user).alias("_user"))
    known = known.agg(F.collect_list(session).alias("_sessions"))
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    if spread is None:
        share, shares = F.dayofmonth(date_column) % _SHARES, every(_SHARES)
    else:
        week = F.floor(F.datediff(date_column, F.lit("1970-01-01")) / 7).cast("int")
        share = F.when(F.col(user).isin(spread.large), F.pmod(week, F.lit(_LARGE_SHARES)))
        shares = F.when(F.col("_user").isin(spread.large), every(_LARGE_SHARES)).otherwise(every(1))
    digest = lambda number, name: F.unhex(F.md5(F.concat(number.cast("string"), F.lit("/"), F.col(name))))
    known = known.withColumn("_known_share", F.explode(shares)).withColumn("_known_share", digest(F.col("_known_share"), "_user"))
    dealt = logs.withColumn(SHARE, digest(F.coalesce(share, F.lit(0)), user)).drop(user)
    if spread is not None and spread.tasks:
        dealt = dealt.repartition(spread.tasks, SHARE)
    started = F.filter("_sessions", lambda s: s["session_start_date"] <= F.col(date_column))
    found = dealt.join(known, F.col(SHARE) == F.col("_known_share")).withColumn("_match", F.array_max(started))
    return found.select(
        *[F.col("_user").alias(c) if c == user else F.col(c) for c in logs.columns],
        F.col("_match.session_id").alias("session_id"),
        F.col("_match.session_start_date").alias("session_start_date"),
        *[F.col(f"_match.{c}").alias(c) for c in extra_columns],
        *([SHARE] if spread is not None else []),
    )


def pack_days(rows: DataFrame, user: str, date_column: str) -> DataFrame:
    """Rows as compressed blocks, each of one user and day; neighbouring rows of a partition share a block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, days = batch.column(user).to_pylist(), batch.column(date_column).to_pylist()
            starts = [i for i in range(len(days)) if not i or (users[i], days[i]) != (users[i - 1], days[i - 1])]
            blocks = []
            for start, end in zip(starts, [*starts[1:], len(days)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as block:
                    block.write_batch(batch.slice(start, end - start))
                blocks.append(sink.getvalue().to_pybytes())
            keys = [batch.column(c).take(pa.array(starts, pa.int64())) for c in (user, date_column)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(blocks, pa.binary())], [user, date_column, "rows"])

    return rows.mapInArrow(pack, f"`{user}` string, `{date_column}` date, rows binary")


def unpack_days(blocks: DataFrame, schema) -> DataFrame:
    """The rows of :func:`pack_days`, in the order of their blocks."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("rows"):
                yield from pa.ipc.open_stream(block.as_buffer())

    return blocks.mapInArrow(unpack, schema)


def write_user_files(
    df: DataFrame, path: str, user: str = "msno", date_column: str = "date", files: int | None = None, spread: Spread | None = None
) -> None:
    """Write a Parquet dataset in which every user's rows sit in one file, by date.

    Rows are hash-partitioned on the user, so one write task owns each user;
    within a file rows are sorted by user and date.  The dataset is replaced.

    The large accounts of a ``spread`` get files of their own.  Their rows are sorted
    where they are and packed by day, so the task that writes the file
    only has to order compressed blocks.
    """
    large = spread.large if spread else []
    n = files or (spread and spread.tasks) or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usual = df.where(F.col(user).isNull() | ~F.col(user).isin(large)) if large else df
    usual.repartition(n, user).sortWithinPartitions(user, date_column).write.mode("overwrite").parquet(path)
    if large:
        blocks = pack_days(df.where(F.col(user).isin(large)).sortWithinPartitions(user, date_column), user, date_column)
        blocks = blocks.repartition(len(large), user).sortWithinPartitions(user, date_column)
        unpack_days(blocks, df.schema).write.mode("append").parquet(path)
