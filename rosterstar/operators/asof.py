"""As-of join: each event beside the version that held at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterstar.operators.keys import split_by_flags


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, then: str) -> DataFrame:
    """Add ``held`` to every event: the last version of its key that began at or before the event, as a struct, or null.

    ``then`` orders versions that began at the same time. Events and versions are sorted together by time, and the last
    version is carried forward over the events behind it. So each row is moved at most once and no pairs are formed, however many
    versions a key has. Versions of keys that have no event stay where they are, but for a few. Events without a key or time
    have no version; versions without them never hold.
    """
    versions, _ = split_by_flags(versions, events.select(key), key)
    both = versions.where(F.col(since).isNotNull()).select(F.col(key).alias("key"), F.col(since).alias("time"), F.col(then).alias("place"), F.struct(*versions.columns).alias("version")).unionByName(
        events.select(F.col(key).alias("key"), F.col(at).alias("time"), F.struct(*events.columns).alias("event")), allowMissingColumns=True)
    order = Window.partitionBy("key").orderBy("time", F.col("event").isNotNull(), "place").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("held", F.last("version", ignorenulls=True).over(order)).where("event is not null")
    return carried.select("event.*", F.when(F.col("key").isNotNull(), F.col("held")).alias("held"))
