"""Telling rows that can have one of many keys from those that can't, without moving them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of 64 flags each.
FLAG_ROWS = 1 << 20


def split_by_flags(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows: those that may have one of the keys, and those that surely have none.

    Each key sets one bit in a table of fixed size, which is sent to the rows. So rows without a key need not be moved.
    """
    at, bit = F.pmod(F.xxhash64(key), F.lit(FLAG_ROWS)).alias("flag_row"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}), 58) as int))")
    # Equal keys of different types have different hashes; a key beyond the rows' type matches none of them.
    keys = keys.select(F.col(key).try_cast(rows.schema[key].dataType).alias(key))
    flags = keys.select(at, bit.alias("bit")).groupBy("flag_row").agg(F.bit_or("bit").alias("flags"))
    flagged = rows.withColumn("flag_row", at).join(F.broadcast(flags), "flag_row", "left").withColumn("flagged", F.coalesce(F.col("flags").bitwiseAND(bit) != 0, F.lit(False)))
    return flagged.where("flagged").select(*rows.columns), flagged.where("not flagged").select(*rows.columns)
