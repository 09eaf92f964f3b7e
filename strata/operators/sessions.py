"""Sessions: runs of a user's events without a long pause."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, user: str, time: str, pause: _dt.timedelta, counts: Mapping[str, Column]) -> DataFrame:
    """One row per session: ``user``, ``session_start``, ``session_end`` and, per name in ``counts``, the events that meet its condition.

    An event belongs to the session before it if it comes at most ``pause`` later.  Events without a user or time
    are ignored.  Each day of a user is summed up by itself, so a user with very many events is spread over
    tasks; only sessions that come within a pause of midnight are then compared with those of the next day.
    """
    microseconds = pause // _dt.timedelta(microseconds=1)
    gap = F.expr(f"make_dt_interval(0, 0, 0, {microseconds / 1e6:.6f}BD)")
    # Session windows that touch are merged, so an event exactly one pause later still belongs to the session.
    window = F.session_window(time, f"{microseconds} microseconds")
    day = F.to_date(time)
    found = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).groupBy(user, day.alias("_day"), window.alias("_window")).agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), *[F.count_if(c).alias(name) for name, c in counts.items()]
    )
    found = found.drop("_window")
    midnight = F.col("_day").cast("timestamp_ntz")
    near_midnight = (F.col("session_start") <= midnight + gap) | (F.col("session_end") + gap >= F.date_add("_day", 1).cast("timestamp_ntz"))
    edges, whole = found.where(near_midnight), found.where(~near_midnight)
    in_order = Window.partitionBy(user).orderBy("session_start")
    starts = F.coalesce(F.col("session_start") > F.lag("session_end").over(in_order) + gap, F.lit(True))
    joined = edges.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(in_order)).groupBy(user, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *[F.sum(name).alias(name) for name in counts]
    )
    columns = [user, "session_start", "session_end", *counts]
    return whole.select(columns).unionByName(joined.select(columns))
