"""Star joins: replace a fact table's integer codes with lookup labels.

Lookups are small and bounded, so each is broadcast once its size has been
measured; the fact side is never shuffled. A lookup over the limit is joined
without a hint and Spark picks a shuffle join (adaptive execution may still
switch it to a broadcast at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterstar.specs import Dimension

# Lookups above either bound are not broadcast.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _wider_integral(a: T.DataType, b: T.DataType) -> T.DataType:
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    rank = {t: i for i, t in enumerate(order)}
    ta, tb = type(a), type(b)
    if ta in rank and tb in rank:
        return a if rank[ta] >= rank[tb] else b
    return b


def join_using(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on a shared column; one copy of the key, placed first.

    Integer keys of different widths compare as integers and the kept key takes
    the wider type. A null or unmatched key drops the row; a repeated lookup key
    repeats it.
    """
    wide = _wider_integral(fact.schema[key].dataType, dim.schema[key].dataType)
    joined = fact.join(dim, key, "inner")
    return joined.withColumn(key, F.col(key).cast(wide))


def join_on_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Inner equi-join on ``fact[fact_key] == dim[dim_key]``, keeping both key columns."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")


def drop_keys(df: DataFrame, keys) -> DataFrame:
    """Drop key columns by name; both copies left by an expression join go."""
    return df.drop(*keys)


def measure_lookups(dims: list[tuple[Dimension, DataFrame]]) -> dict[str, tuple[int, int]]:
    """Rows and approximate bytes of each lookup, measured in one small job."""
    parts = [
        d.select(
            F.lit(dim.table).alias("lookup"),
            (F.coalesce(F.length(F.col(dim.label).cast("string")), F.lit(0)) + F.lit(16)).alias("bytes"),
        )
        for dim, d in dims
    ]
    measured = reduce(DataFrame.unionByName, parts).groupBy("lookup").agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
    found = {r["lookup"]: (int(r["rows"]), int(r["bytes"])) for r in measured.collect()}
    return {dim.table: found.get(dim.table, (0, 0)) for dim, _ in dims}


def sized_broadcast(df: DataFrame, rows: int, nbytes: int) -> DataFrame:
    if rows <= BROADCAST_MAX_ROWS and nbytes <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def denormalize_star(fact: DataFrame, dims: list[tuple[Dimension, DataFrame]], sizes: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Replace every code with its label, joining lookups in order, then drop the codes.

    Output columns: the fact's non-code columns in order, then the labels in
    join order. Extra fact columns (such as the file a record came from) are
    carried in place. ``sizes`` are those of :func:`measure_lookups`, if the
    caller has them already.
    """
    sizes = sizes or measure_lookups(dims)
    codes = [dim.key for dim, _ in dims]
    out = fact
    for dim, d in dims:
        rows, nbytes = sizes[dim.table]
        side = sized_broadcast(d.select(F.col(dim.key).alias(f"__{dim.key}"), F.col(dim.label)), rows, nbytes)
        out = join_on_keys(out, side, dim.key, f"__{dim.key}")
    out = drop_keys(out, [f"__{c}" for c in codes] + codes)
    attrs = [c for c in fact.columns if c not in codes]
    return out.select(*attrs, *[dim.label for dim, _ in dims])


def label_records(records: DataFrame, dims: list[tuple[Dimension, DataFrame]]) -> DataFrame:
    """Replace every code with its label but keep all rows: an unknown code gives a null label.

    Output columns: those of the star join, then ``all_known``, whether every code has a lookup row.
    """
    sizes = measure_lookups(dims)
    out = records.withColumn("all_known", F.lit(True))
    for dim, d in dims:
        side = sized_broadcast(d.select(F.col(dim.key).alias("__key"), F.col(dim.label)), *sizes[dim.table])
        out = out.join(side, out[dim.key] == side["__key"], "left").withColumn("all_known", F.col("all_known") & F.col("__key").isNotNull()).drop("__key", dim.key)
    codes = [dim.key for dim, _ in dims]
    return out.select(*[c for c in records.columns if c not in codes], *[dim.label for dim, _ in dims], "all_known")
