"""Work along ordered sequences that are too long for one task.

One drone can send a third of all reports, and one topic partition can hold
them all. Such a sequence is cut into parts by time or position, each part is
worked on by itself, and only its edges or sums are carried on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbours(rows: DataFrame, key: list[str], part: Column, columns: list[str]) -> DataFrame:
    """The key, and as ``before`` and ``after`` (structs of ``columns``) every
    row with the one before it; a sequence's first row has a null ``before``.

    Rows are ordered by ``columns``; ``part`` must never fall in that order.
    """
    rows = rows.select(*key, part.alias("part"), F.struct(*columns).alias("after"))
    inside = rows.withColumn("before", F.lag("after").over(Window.partitionBy(*key, "part").orderBy("after")))
    edges = rows.groupBy(*key, "part").agg(F.min("after").alias("after"), F.max("after").alias("last"))
    across = edges.withColumn("before", F.lag("last").over(Window.partitionBy(*key).orderBy("part")))
    return inside.where("before is not null").select(*key, "before", "after").union(across.select(*key, "before", "after"))


def _pauses(start: str, end: str, longer_than: int, along: Window) -> Column:
    """How many pauses of over ``longer_than`` seconds lie before a row."""
    pause = F.unix_seconds(start) - F.lag(F.unix_seconds(end)).over(along)
    return F.when(pause > longer_than, 1)


def with_piece(rows: DataFrame, key: list[str], pause: int, order: list[str]) -> DataFrame:
    """Number the stretches of ``event_time`` without a pause of over ``pause``
    seconds within each hour: columns ``hour`` and ``piece``. ``order`` starts
    with event_time."""
    along = Window.partitionBy(*key, "hour").orderBy(*order)
    rows = rows.withColumn("hour", F.date_trunc("hour", "event_time"))
    rows = rows.withColumn("_pause", _pauses("event_time", "event_time", pause, along))
    return rows.withColumn("piece", F.count("_pause").over(along)).drop("_pause")


def with_session(pieces: DataFrame, key: list[str], pause: int) -> DataFrame:
    """Number the sessions (column ``session``) that pieces from ``started``
    to ``ended`` make up across hours."""
    along = Window.partitionBy(*key).orderBy("started")
    pieces = pieces.withColumn("_pause", _pauses("started", "ended", pause, along))
    return pieces.withColumn("session", F.count("_pause").over(along)).drop("_pause")
