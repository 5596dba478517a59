"""Behaviour-sequence operators: ordinals, previous-row values and hourly context counts.

Per-user sequences are computed without sending a whole user to one task.
Rows are first grouped by (entity, time bucket): ordinals and previous-row
values are taken inside the bucket, and a small per-bucket table (one row per
entity and bucket) carries the counts of earlier buckets and the last row of
the previous bucket.  A user holding a third of all rows is thereby spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import epoch_day, epoch_hour

BUCKET_SECONDS = 3600


def sequence_positions(df: DataFrame, partition: list[str], ts: str, tiebreak: str,
                       carry: list[str] = (), prefix: str = "", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``<prefix>ord`` (1-based position by ``ts`` then ``tiebreak``), ``<prefix>count``
    (rows of the partition) and ``<prefix>prev_<c>`` (value of ``c`` on the previous row,
    NULL on the first row) for each ``c`` in ``carry``."""
    carry = list(carry)
    b = f"_{prefix}b"
    rows = df.withColumn(b, F.floor(F.col(ts) / bucket_seconds))
    w_local = Window.partitionBy(*partition, b).orderBy(ts, tiebreak)
    rows = rows.withColumn(f"_{prefix}local", F.row_number().over(w_local))
    for c in carry:
        rows = rows.withColumn(f"_{prefix}lag_{c}", F.lag(c).over(w_local))
    aggs = [F.count(F.lit(1)).alias(f"_{prefix}n")]
    if carry:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(ts, tiebreak)).alias(f"_{prefix}last"))
    buckets = rows.groupBy(*partition, b).agg(*aggs)
    wb = Window.partitionBy(*partition).orderBy(b)
    buckets = (buckets
               .withColumn(f"_{prefix}before", F.coalesce(
                   F.sum(f"_{prefix}n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn(f"{prefix}count", F.sum(f"_{prefix}n").over(Window.partitionBy(*partition))))
    if carry:
        buckets = buckets.withColumn(f"_{prefix}prev_last", F.lag(f"_{prefix}last").over(wb))
    keep = [*partition, b, f"_{prefix}before", f"{prefix}count"] + ([f"_{prefix}prev_last"] if carry else [])
    out = rows.join(buckets.select(*keep), [*partition, b])
    first = F.col(f"_{prefix}local") == 1
    out = out.withColumn(f"{prefix}ord", (F.col(f"_{prefix}local") + F.col(f"_{prefix}before")).cast("bigint"))
    for c in carry:
        out = out.withColumn(f"{prefix}prev_{c}", F.when(first, F.col(f"_{prefix}prev_last")[c])
                             .otherwise(F.col(f"_{prefix}lag_{c}")))
    drop = [b, f"_{prefix}local", f"_{prefix}before"] + [f"_{prefix}lag_{c}" for c in carry]
    if carry:
        drop.append(f"_{prefix}prev_last")
    return out.drop(*drop).withColumn(f"{prefix}count", F.col(f"{prefix}count").cast("bigint"))


def event_gaps(df: DataFrame, user: str, ts: str, page: str, tiebreak: str, timeout: int = 1800) -> DataFrame:
    """Seconds since the user's previous event (0 if first or above ``timeout``), page advance
    (0 if first or negative) and ``duration = (gap + 1) / (advance + 1)``."""
    seq = sequence_positions(df, [user], ts, tiebreak, carry=[ts, page])
    gap = F.col(ts) - F.col(f"prev_{ts}")
    adv = F.col(page) - F.col(f"prev_{page}")
    return (seq.withColumn("gap", F.when(F.col(f"prev_{ts}").isNull() | (gap > timeout), F.lit(0)).otherwise(gap)
                           .cast("bigint"))
            .withColumn("advance", F.when(F.col(f"prev_{page}").isNull() | (adv < 0), F.lit(0)).otherwise(adv)
                        .cast("int"))
            .withColumn("duration", (F.col("gap") + 1) / (F.col("advance") + 1))
            .drop(f"prev_{ts}", f"prev_{page}", "ord", "count"))


def with_session_start(df: DataFrame, user: str, ts: str, out: str = "session_start", timeout: int = 1800,
                       bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds the time of the first event of each event's session.

    An event more than ``timeout`` seconds after its user's previous one opens a session.  Starts are found on the
    distinct seconds of a user, inside time buckets; a bucket without a start continues the last one of earlier buckets.
    """
    seconds = df.select(F.col(user).alias("_user"), F.col(ts).alias("_ts")).distinct()
    seconds = sequence_positions(seconds, ["_user"], "_ts", "_ts", carry=["_ts"], bucket_seconds=bucket_seconds)
    opens = F.col("prev__ts").isNull() | (F.col("_ts") - F.col("prev__ts") > timeout)
    seconds = seconds.select("_user", "_ts", F.when(opens, F.col("_ts")).alias("_start"), F.floor(F.col("_ts") / bucket_seconds).alias("_bucket"))
    buckets = seconds.groupBy("_user", "_bucket").agg(F.max("_start").alias("_last"))
    earlier = Window.partitionBy("_user").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_user", "_bucket", F.max("_last").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_user", "_bucket").orderBy("_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = seconds.withColumn("_start", F.max("_start").over(inside)).join(buckets, ["_user", "_bucket"]).select(
        F.col("_user").alias(user), F.col("_ts").alias(ts), F.coalesce("_start", "_carried").alias(out))
    return df.join(starts, [user, ts])


def hour_context_counts(df: DataFrame, entities: dict[str, str], ts: str, row_cols: list[str]) -> DataFrame:
    """Per row and entity: rows of the same entity on the same UTC day in the previous clock
    hour (``prev_hour``) and in all earlier hours (``earlier``); NULL when zero.

    Counts are aggregated per (entity, id, day, hour) first, so the window runs
    over at most 24 rows per entity and day.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("entity"), F.col(col).alias("entity_id"))
                        for name, col in entities.items()])
    long = df.select(*row_cols, epoch_day(ts).alias("_day"), epoch_hour(ts).alias("_hour"), F.inline(entries))
    hourly = long.groupBy("entity", "entity_id", "_day", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("entity", "entity_id", "_day").orderBy("_hour")
    hourly = (hourly
              .withColumn("prev_hour", F.sum("_n").over(w.rangeBetween(-1, -1)))
              .withColumn("earlier", F.sum("_n").over(w.rangeBetween(Window.unboundedPreceding, -1))))
    out = long.join(hourly, ["entity", "entity_id", "_day", "_hour"], "left")
    nz = lambda c: F.when(F.col(c) > 0, F.col(c)).cast("bigint")
    return out.select(*row_cols, "entity", nz("prev_hour").alias("prev_hour"), nz("earlier").alias("earlier"))
