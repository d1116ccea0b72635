"""Which columns of a table determine others."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.session import scratch_dir
from rosterstar.sinks.datasets import publish_parquet, read_parquet

MOST_CONFLICTS = 0.01
MOST_SENT = 2_000_000  # repeated values, about 110 bytes each in memory, that are sent to every worker
SETS_AT_ONCE = 8
TRIAL_SLICES = 32
DEPENDENCIES = "determinant array<string>, dependent string, repeated_values long, conflicting_values long"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ColumnSet = tuple[str, ...]


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let every query remove its shuffle files when it ends, so that those of a long series don't pile up."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP) if previous is None else spark.conf.set(_SHUFFLE_CLEANUP, previous)


def _values(sets: dict[ColumnSet, int]) -> Column:
    """A row (place, value) for each set: its number and the hash of its columns."""
    return F.inline(F.array(*[F.struct(F.lit(place).alias("place"), F.xxhash64(*s).alias("value")) for s, place in sets.items()]))


def _repeated_values(hashed: DataFrame, places: dict[ColumnSet, int]) -> DataFrame:
    """(place, value) of the values that occur in several rows, found in narrow rows."""
    spark, folder = hashed.sparkSession, scratch_dir(hashed.sparkSession, "repeated_values")
    counts = hashed.select(_values(places)).groupBy("place", "value").agg(F.count("*").alias("rows"))
    publish_parquet(counts.where("rows > 1").drop("rows"), folder)
    return read_parquet(spark, folder)


def _conflicts(hashed: DataFrame, repeated: DataFrame, counts: dict[int, int], places: dict[ColumnSet, int], dependents: list[str], slices: int, chosen: int) -> dict[int, list[int]]:
    """By a set's number, for how many of its values in one slice of all values each dependent varies."""
    inside = F.pmod("value", F.lit(slices)) == chosen
    # Values that occur once can't conflict. Where few repeat, only these take the other columns along.
    sent, rare = 0, {}
    for s, place in sorted(places.items(), key=lambda item: counts.get(item[1], 0)):
        sent += counts.get(place, 0) // slices
        if sent <= MOST_SENT:
            rare[s] = place
    common = {s: place for s, place in places.items() if s not in rare}
    rows = [hashed.select(_values(common), *dependents).where(inside)] if common else []
    if rare:
        wanted = repeated.where(inside & F.col("place").isin(*rare.values()))
        rows.append(hashed.select(_values(rare), *dependents).where(inside).join(F.broadcast(wanted), ["place", "value"], "left_semi"))
    ends = [end(c).alias(f"{end.__name__}_{i}") for i, c in enumerate(dependents) for end in (F.min, F.max)]
    groups = reduce(DataFrame.unionByName, rows).groupBy("place", "value").agg(*ends)
    varies = [F.count_if(F.col(f"min_{i}") != F.col(f"max_{i}")) for i in range(len(dependents))]
    return {row["place"]: row["varies"] for row in groups.groupBy("place").agg(F.array(*varies).alias("varies")).collect()}


def _holding(hashed: DataFrame, wanted: dict[ColumnSet, list[str]], most_conflicts: float) -> dict[tuple[ColumnSet, str], tuple[int, int]]:
    """Of the wanted dependencies those that hold, with the number of repeated and of conflicting values.

    All repeated values are counted first, so it is known how many conflicts rule a dependency out. Most have more than that
    in a small slice of the values already. Only for the others are the conflicts among all values counted.
    """
    numbers = {s: place for place, s in enumerate(wanted)}
    repeated = _repeated_values(hashed, numbers)
    counts = {row["place"]: row["count"] for row in repeated.groupBy("place").count().collect()}
    waiting = {(s, c): 0 for s, columns in wanted.items() for c in columns}

    def add_conflicts(slices: int, chosen: int, so_far: dict[tuple[ColumnSet, str], int]) -> dict[tuple[ColumnSet, str], int]:
        if not so_far:
            return so_far
        places, dependents = {s: numbers[s] for s, _ in so_far}, sorted({c for _, c in so_far})
        found = _conflicts(hashed, repeated, counts, places, dependents, slices, chosen)
        total = {(s, c): n + (found[numbers[s]][dependents.index(c)] if numbers[s] in found else 0) for (s, c), n in so_far.items()}
        return {(s, c): n for (s, c), n in total.items() if n <= most_conflicts * counts.get(numbers[s], 0)}

    waiting = dict.fromkeys(add_conflicts(TRIAL_SLICES, 0, waiting), 0)
    slices = 1 + sum(counts.get(numbers[s], 0) for s in {s for s, _ in waiting}) // MOST_SENT
    slices = min(slices, TRIAL_SLICES)
    for chosen in range(slices):
        waiting = add_conflicts(slices, chosen, waiting)
    return {(s, c): (counts.get(numbers[s], 0), n) for (s, c), n in waiting.items()}


def find_dependencies(df: DataFrame, most_columns: int = 2, most_conflicts: float = MOST_CONFLICTS) -> DataFrame:
    """(determinant, dependent, repeated_values, conflicting_values) for columns that follow from up to most_columns others.

    A column follows from others if it varies for at most the share most_conflicts of their values that occur in several
    rows: a few wrong entries don't hide a rule, and values that occur once prove none. Columns without repeated values
    are a key, which determines everything. Null counts as a value. Sets of columns are tried from small to large, and
    larger ones only for what none of their parts determines. Values are compared by 64-bit hashes, and only counts per pair
    of columns reach the driver. A search over pairs shuffles about ten bytes a row for each pair with many values, a few
    pairs at a time; most_columns=1 is far cheaper. An empty table has no dependencies.
    """
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], DEPENDENCIES)
    columns = df.columns
    hashed = df.select(*[F.xxhash64(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
    names = dict(zip(hashed.columns, columns))
    found: dict[tuple[ColumnSet, str], tuple[int, int]] = {}
    for size in range(1, most_columns + 1):
        open_for = lambda s: [c for c in names if c not in s and not any((part, c) in found for n in range(1, size) for part in combinations(s, n))]
        # A column that follows from another one of the set adds nothing to it.
        minimal = lambda s: not any((part, c) in found for c in s for n in range(1, size) for part in combinations([o for o in s if o != c], n))
        wanted = {s: columns_left for s in combinations(names, size) if minimal(s) and (columns_left := open_for(s))}
        sets = list(wanted)
        with _shuffles_removed(df.sparkSession):
            for i in range(0, len(sets), SETS_AT_ONCE):
                found |= _holding(hashed, {s: wanted[s] for s in sets[i:i + SETS_AT_ONCE]}, most_conflicts)
    rows = [([names[c] for c in s], names[d], *counts) for (s, d), counts in found.items()]
    return df.sparkSession.createDataFrame(rows, DEPENDENCIES)
