"""Spells of activity: events of a key that follow each other without a long pause.

Events in one slot of time as wide as the longest allowed pause always belong
together.  So events are first reduced to one row per key and slot, and only
those rows are compared in order: a key with a third of all events has no more
of them than any other key has in the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot_of(ts: str, pause_seconds: int) -> Column:
    """Number of the slot, ``pause_seconds`` wide, that a time lies in."""
    return F.floor(F.unix_micros(ts) / (pause_seconds * 1_000_000))


def longer_than(start: str, end: str, pause_seconds: int) -> Column:
    """Whether more than the pause lies between two times."""
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start)) > pause_seconds * 1_000_000


def label_spells(slots: DataFrame, key: str, pause_seconds: int) -> DataFrame:
    """Add ``spell_start`` to rows (key, slot, first_at, last_at) of which every slot has one."""
    in_order = Window.partitionBy(key).orderBy("slot")
    before = slots.withColumn("_before", F.lag("last_at").over(in_order))
    begins = F.col("_before").isNull() | longer_than("_before", "first_at", pause_seconds)
    marked = before.withColumn("_begin", F.when(begins, F.col("first_at")))
    return marked.withColumn("spell_start", F.last("_begin", ignorenulls=True).over(in_order)).drop("_before", "_begin")


def silent_spells(events: DataFrame, key: str, ts: str, pause_seconds: int, until: Column) -> DataFrame:
    """Pauses of more than ``pause_seconds`` between events of a key: key, last_before, first_after.

    The time from the last event to ``until`` counts as well, with a null ``first_after``.
    """
    slots = events.groupBy(key, slot_of(ts, pause_seconds).alias("slot")).agg(
        F.min(ts).alias("first_at"), F.max(ts).alias("last_before")
    )
    following = F.lead("first_at").over(Window.partitionBy(key).orderBy("slot"))
    pauses = slots.withColumn("first_after", following).withColumn("_end", F.coalesce("first_after", until))
    return pauses.where(longer_than("last_before", "_end", pause_seconds)).select(key, "last_before", "first_after")
