"""Keeping the published officers table up to date with landed extracts, and finding what a refresh changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.functions.text import strings_empty_as_null
from rosterstar.operators.star import BROADCAST_MAX_ROWS, label_records
from rosterstar.plans.landing import TRANSFORM_LANDING_FILES_SQL, file_admission, landing_lines
from rosterstar.plans.published import PUBLISHED_ROWS_SQL, published_rows
from rosterstar.session import scratch_dir
from rosterstar.sinks.datasets import publish_parquet, read_parquet
from rosterstar.sinks.year_table import current_version, has_versions, read_year_table, replace_rows_by_key, replace_year_table, table_years
from rosterstar.sources.landing import valid_records
from rosterstar.sources.tables import FileTableSource, load_star_files
from rosterstar.specs import LABEL_COLUMNS, REQUIRED_COLUMNS, WIDE_COLUMNS, TableSpec, officers_table_spec


def refresh_from_extracts(lines: DataFrame, manifest: DataFrame, dims, spec: TableSpec, quarantine: str) -> list[int]:
    """Bring a year table up to date with the landed files that arrived whole; returns the years rewritten.

    The latest record of each officer that the table can hold replaces the officer's rows. Records with an unknown code or
    an empty REQUIRED column go to the quarantine dataset with their file and line number, and change nothing.
    """
    spark = lines.sparkSession
    complete = file_admission(lines, manifest).where("status = 'complete'").select("file")
    records = strings_empty_as_null(label_records(valid_records(lines.join(complete, "file", "left_semi")), dims))
    fits = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS], F.col("all_known"))
    folder = scratch_dir(spark, "refresh_records")
    publish_parquet(records.withColumn("fits", fits), folder)
    records = read_parquet(spark, folder)
    publish_parquet(records.where("not fits").drop("fits", "all_known"), quarantine)
    rest = [c for c in WIDE_COLUMNS if c != "id"]
    latest = records.where("fits").groupBy("id").agg(F.max(F.struct("landed_at", "file", "line_no", *rest)).alias("last"))
    return replace_rows_by_key(latest.select("id", *[F.col(f"last.{c}").alias(c) for c in rest]), spec)


def refresh_table(spark: SparkSession, root: str, spec: TableSpec, quarantine: str) -> list[int]:
    """Refresh the table from the landed files under ``root``; a table without a version is first filled from the snapshot."""
    if not has_versions(spark, spec):
        replace_year_table(published_rows(spark, root), spec)
    return refresh_from_extracts(landing_lines(spark, root), FileTableSource(root).table(spark, "landing_manifest"), load_star_files(spark, root).dims, spec, quarantine)


def refresh_published_table(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Publish the officers snapshot, refresh it with the landed extracts, and read the table back."""
    zone = zone or scratch_dir(spark, "refreshed")
    spec = officers_table_spec(f"{zone}/officers")
    refresh_table(spark, root, spec, f"{zone}/quarantine")
    return read_year_table(spark, spec)


_WIDE = ", ".join(WIDE_COLUMNS)
_FILLED = ", ".join(f"NULLIF(t.{c}, '') AS {c}" if c in {"name", "gender", "job_status", *LABEL_COLUMNS} else f"t.{c}" for c in WIDE_COLUMNS)
REFRESH_PUBLISHED_TABLE_SQL = f"""
WITH complete AS (
  SELECT file FROM (SELECT file, COUNT(*) AS n, SUM(crc32(line)) AS crc FROM landing_lines GROUP BY file) l
  JOIN landing_manifest m USING (file) WHERE n = line_count AND crc = crc_total
), landed AS (
  SELECT {_FILLED}, t.file, t.line_no, a.landed_at FROM ({TRANSFORM_LANDING_FILES_SQL}) t
  JOIN complete USING (file) JOIN (SELECT file, line_no, landed_at FROM landing_lines) a ON a.file = t.file AND a.line_no = t.line_no
), latest AS (
  SELECT * FROM landed WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file DESC, line_no DESC) = 1
)
SELECT {_WIDE} FROM latest UNION ALL SELECT {_WIDE} FROM ({PUBLISHED_ROWS_SQL}) p WHERE id NOT IN (SELECT id FROM latest)
"""


def row_hashes(columns: list[str]) -> list[Column]:
    """Two independent hashes of a row. Hashing passes over nulls, so where they stand is hashed too."""
    return [F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]) for seed in (1, 2)]


def compare_years(first: DataFrame, second: DataFrame, date_column: str) -> DataFrame:
    """(year, first_rows, second_rows, agree) for two copies of a table, by a sum of row hashes that no order changes."""
    both = first.withColumn("side", F.lit(1)).unionByName(second.withColumn("side", F.lit(2)))
    hashes, total = row_hashes(first.columns), {}
    for side in (1, 2):
        mine = F.col("side") == side
        # Two independent hashes of the row and a count: copies that differ practically never agree in all three.
        total[side] = [F.count(F.when(mine, 1)), *[F.coalesce(F.sum(F.when(mine, h.cast("decimal(38,0)"))), F.lit(0)) for h in hashes]]
    agree = reduce(lambda a, b: a & b, [a == b for a, b in zip(total[1], total[2])])
    return both.groupBy(F.year(date_column).alias("year")).agg(total[1][0].alias("first_rows"), total[2][0].alias("second_rows"), agree.alias("agree"))


def differing_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Each distinct row that two copies don't hold equally often, with first_count and second_count.

    Rows are compared by two hashes first, so that only those that differ are moved whole.
    """
    both = first.withColumn("side", F.lit(1)).unionByName(second.select(*first.columns).withColumn("side", F.lit(2)))
    hashes = [h.alias(f"hash_{i}") for i, h in enumerate(row_hashes(first.columns))]
    surplus = F.sum(F.when(F.col("side") == 1, 1).otherwise(-1))
    folder = scratch_dir(first.sparkSession, "differing_hashes")
    publish_parquet(both.select("side", *hashes).groupBy("hash_0", "hash_1").agg(surplus.alias("surplus")).where("surplus != 0").drop("surplus"), folder)
    differ = read_parquet(first.sparkSession, folder)
    differ = F.broadcast(differ) if differ.count() <= BROADCAST_MAX_ROWS else differ
    both = both.select("*", *hashes).join(differ, ["hash_0", "hash_1"], "left_semi")
    counts = [F.count(F.when(F.col("side") == side, 1)).alias(name) for side, name in ((1, "first_count"), (2, "second_count"))]
    return both.groupBy(*first.columns).agg(*counts).where("first_count != second_count")


def locate_table_differences(spark: SparkSession, first: tuple[TableSpec, str], second: tuple[TableSpec, str], report: str) -> DataFrame:
    """Rows in which two versions of year tables differ.

    Years that both take from one folder are equal and stay unread. The others are compared by checksum, and only those that
    disagree row by row. Each year's verdict goes to the ``report`` dataset.
    """
    years = [table_years(spark, *side) for side in (first, second)]
    shared = {y for y in years[0] if years[0][y] == years[1].get(y)}
    open_years = [{y: f for y, f in side.items() if y not in shared} for side in years]

    def rows(side: int, only: set[int]) -> DataFrame:
        folders = [f for y, f in open_years[side].items() if y in only]
        schema = (first, second)[side][0].schema
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    everything = set(open_years[0]) | set(open_years[1])
    compared = compare_years(rows(0, everything), rows(1, everything), first[0].date_column)
    same = spark.createDataFrame([(y,) for y in sorted(shared)], "year int").select("year", F.lit(None).cast("long").alias("first_rows"), F.lit(None).cast("long").alias("second_rows"), F.lit(True).alias("agree"))
    publish_parquet(compared.unionByName(same), report)
    differ = {r["year"] for r in read_parquet(spark, report).where("not agree").collect()}
    return differing_rows(rows(0, differ), rows(1, differ))


def locate_differences(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """What a refresh by the landed extracts changes in the published officers table, row by row."""
    zone = zone or scratch_dir(spark, "differences")
    spec = officers_table_spec(f"{zone}/officers")
    replace_year_table(published_rows(spark, root), spec)
    before = current_version(spark, spec)
    refresh_table(spark, root, spec, f"{zone}/quarantine")
    return locate_table_differences(spark, (spec, before), (spec, current_version(spark, spec)), f"{zone}/years_compared")


LOCATE_DIFFERENCES_SQL = f"""
SELECT {_WIDE}, SUM(first) AS first_count, SUM(second) AS second_count FROM (
  SELECT *, 1 AS first, 0 AS second FROM ({PUBLISHED_ROWS_SQL}) a UNION ALL SELECT *, 0, 1 FROM ({REFRESH_PUBLISHED_TABLE_SQL}) b
) t GROUP BY {_WIDE} HAVING SUM(first) <> SUM(second)
"""
