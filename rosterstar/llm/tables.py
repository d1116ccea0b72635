"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterstar.session import scratch_dir

SMALL_ROWS = 1_000_000


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the run's folder in shared storage and read them back: later steps neither recompute nor lose them."""
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def sent_if_small(ids: DataFrame, most_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a saved table of a few numbers a row for broadcast, so that texts need no shuffle; larger ones join by shuffle."""
    return F.broadcast(ids) if ids.count() <= most_rows else ids
