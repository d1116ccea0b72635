"""A published table that is refreshed year by year instead of being replaced whole.

Each version of the table is a small dataset that lists, for every year, the folder with that year's rows. A refresh writes
new folders for the years whose rows change, and then publishes a version that names them together with the untouched
folders of earlier runs. Readers take the newest version, so they see all changes of a refresh or none, and a refresh that
stops halfway leaves the table as it was. Earlier versions stay readable. Nothing is removed.

Inside a year, rows are sorted by the cluster columns, as in :mod:`rosterstar.sinks.warehouse`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.operators.keys import split_by_flags
from rosterstar.operators.star import BROADCAST_MAX_ROWS
from rosterstar.session import new_run_id, scratch_dir
from rosterstar.sinks.datasets import current_snapshot, publish_parquet, read_parquet, snapshot_path
from rosterstar.sinks.warehouse import layout_for_table, sort_for_table, stored_schema
from rosterstar.specs import TableSpec


def _versions(spec: TableSpec) -> str:
    return f"{spec.location.rstrip('/')}/versions"


def current_version(spark: SparkSession, spec: TableSpec) -> str:
    """The newest version, to be named when the table is read as it is now."""
    return snapshot_path(spark, _versions(spec))


def table_years(spark: SparkSession, spec: TableSpec, version: str | None = None) -> dict[int, str]:
    """The folder of each year in a version, by default the newest; a table without rows has no years."""
    return {r["year"]: r["folder"] for r in spark.read.parquet(version or current_version(spark, spec)).collect()}


def read_year_table(spark: SparkSession, spec: TableSpec, version: str | None = None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The rows of a version, or those dated from start to end, for which only the folders of these years are read."""
    first, last = start.year if start else dt.MINYEAR, end.year if end else dt.MAXYEAR
    folders = {year: folder for year, folder in table_years(spark, spec, version).items() if first <= year <= last}
    rows = _read_folders(spark, spec, folders)
    rows = rows.where(F.col(spec.date_column) >= F.lit(start)) if start else rows
    return rows.where(F.col(spec.date_column) <= F.lit(end)) if end else rows


def _read_folders(spark: SparkSession, spec: TableSpec, folders: dict[int, str]) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(*sorted(folders.values())) if folders else spark.createDataFrame([], spec.schema)


def _write_years(rows: DataFrame, spec: TableSpec, in_place: DataFrame | None = None) -> dict[int, str]:
    """Write rows to new folders, one per year.

    Rows given as ``in_place`` come from files of the table. They lie together by year already, so they are sorted where
    they are read instead of being moved, and make no more files than they were read from.
    """
    spark, path = rows.sparkSession, f"{spec.location.rstrip('/')}/years/{new_run_id()}"
    layout_for_table(rows, spec).write.partitionBy(spec.partition_column).parquet(path)
    if in_place is not None:
        sort_for_table(in_place, spec).write.mode("append").partitionBy(spec.partition_column).parquet(path)
    years = spark.read.schema(stored_schema(spec)).parquet(path).select(spec.partition_column).distinct().collect()
    return {r[0]: f"{path}/{spec.partition_column}={r[0]}" for r in years}


def _publish_version(spark: SparkSession, spec: TableSpec, years: dict[int, str]) -> None:
    publish_parquet(spark.createDataFrame(sorted(years.items()), "year int, folder string").coalesce(1), _versions(spec))


def replace_year_table(rows: DataFrame, spec: TableSpec) -> None:
    """Publish a version that holds exactly these rows. Their dates must not be null."""
    _publish_version(rows.sparkSession, spec, _write_years(rows, spec))


def has_versions(spark: SparkSession, spec: TableSpec) -> bool:
    return current_snapshot(spark, _versions(spec)) is not None


def _same_values(columns: list[str], a: str, b: str) -> Column:
    return F.struct(*[F.col(f"{a}.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"{b}.{c}") for c in columns]))


def replace_rows_by_key(rows: DataFrame, spec: TableSpec, key: str = "id") -> list[int]:
    """Put each row in place of all the table's rows with its key, in whatever year they lie; returns the years rewritten.

    Keys in ``rows`` must be unique. A key whose only row is equal already changes nothing; if that holds for all, no new
    version is published.
    """
    spark, columns = rows.sparkSession, [f.name for f in spec.schema.fields]
    folder = scratch_dir(spark, "refresh")
    publish_parquet(rows.select(*columns), f"{folder}/rows")
    new = read_parquet(spark, f"{folder}/rows")
    small = new.count() <= BROADCAST_MAX_ROWS

    years = table_years(spark, spec)
    old = _read_folders(spark, spec, years)
    candidates = old if small else split_by_flags(old, new, key)[0]
    met = candidates.alias("old").join((F.broadcast(new) if small else new).alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"))
    found = met.groupBy(F.col(f"old.{key}").alias(key)).agg(
        F.count("*").alias("rows"), F.bool_and(_same_values(columns, "old", "new")).alias("same"), F.collect_set(F.year(F.col(f"old.{spec.date_column}"))).alias("years"))
    changed = new.join(found, key, "left").where("rows is null or rows > 1 or not same")
    publish_parquet(changed.select(*columns, F.array_union(F.coalesce("years", F.array().cast("array<int>")), F.array(F.year(spec.date_column))).alias("years")), f"{folder}/changed")
    changed = read_parquet(spark, f"{folder}/changed")

    touched = sorted(r["year"] for r in changed.select(F.explode("years").alias("year")).distinct().collect())
    if touched:
        old, keys = _read_folders(spark, spec, {y: years[y] for y in touched if y in years}), changed.select(key)
        if small:
            moved, kept = changed.select(*columns), old.join(F.broadcast(keys), key, "left_anti").select(*columns)
        else:
            candidates, kept = split_by_flags(old, keys, key)
            moved = changed.select(*columns).unionByName(candidates.join(keys, key, "left_anti").select(*columns))
        written = _write_years(moved, spec, in_place=kept)
        _publish_version(spark, spec, {y: f for y, f in years.items() if y not in touched} | written)
    return touched
