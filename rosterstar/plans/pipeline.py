"""The batch pipeline: snapshot sources into CSV zones, denormalise, promote, publish.

Zones live under one root: ``input/<table>``, ``processed/officers`` and
``warehouse/officers``, each a snapshot dataset (see
:mod:`rosterstar.sinks.datasets`). Every stage raises on failure, so a later
stage never publishes stale files, and a rerun after a stop republishes the
same zones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterstar.functions.text import strings_empty_as_null
from rosterstar.operators.schema import rename_positional, strict_cast
from rosterstar.operators.star import denormalize_star
from rosterstar.plans.published import PUBLISHED_ROWS_SQL, WIDE_ROWS_SQL, required_filled, to_published, wide_rows
from rosterstar.session import new_run_id, scratch_dir
from rosterstar.sources.csv import scan_csv_typed
from rosterstar.sinks.csv import csv_location, export_dataset, promote_dataset, read_csv_dataset, read_with_empty_texts, write_csv
from rosterstar.sinks.datasets import publish_parquet, read_parquet
from rosterstar.sinks.layout import write_in_cells
from rosterstar.sinks.warehouse import (
    create_table,
    read_date_range,
    read_table,
    replace_table,
    truncate_load,
    write_table_snapshot,
)
from rosterstar.sources.tables import FileTableSource, spread_if_few_partitions
from rosterstar.specs import (
    REQUIRED_COLUMNS,
    SOURCE_TABLES,
    STAR_DIMENSIONS,
    WIDE_COLUMNS,
    WIDE_SCHEMA,
    TableSpec,
    officers_table_spec,
)

SNAPSHOT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)


def resolve_tables(spark: SparkSession, source, tables) -> dict[str, DataFrame]:
    """Open every listed table first, so a missing one raises before anything is written."""
    return {t: source.table(spark, t) for t in tables}


def snapshot_tables(spark: SparkSession, source, tables, root: str) -> DataFrame:
    """Copy each table, unfiltered, to a header CSV dataset at ``root/<table>``; report path and schema."""
    frames = resolve_tables(spark, source, tables)
    report = []
    for name, df in frames.items():
        path = write_csv(df, f"{root.rstrip('/')}/{name}")
        written = scan_csv_typed(spark, path, df.schema, check=False)
        report.append((name, path, list(df.columns), written.count()))
    return spark.createDataFrame(report, SNAPSHOT_REPORT_SCHEMA)


def wide_schema_for(star_schemas: dict[str, T.StructType], dims=STAR_DIMENSIONS, fact: str = "officers") -> T.StructType:
    codes = {d.key for d in dims}
    attrs = [f for f in star_schemas[fact].fields if f.name not in codes]
    labels = [star_schemas[d.table][d.label] for d in dims]
    return T.StructType([T.StructField(f.name, f.dataType) for f in attrs + labels])


def etl_staged(spark: SparkSession, source, root: str, dims=STAR_DIMENSIONS, fact: str = "officers") -> DataFrame:
    """Source tables -> input-zone CSVs -> processed zone (star join) -> warehouse zone.

    The input zone is read back with the schemas the sources had (no
    re-inference), and the warehouse rows are returned read with the wide
    schema: values unchanged except that empty strings become null.
    """
    root = root.rstrip("/")
    tables = [fact] + [d.table for d in dims]
    frames = resolve_tables(spark, source, tables)
    schemas = {t: df.schema for t, df in frames.items()}
    for t, df in frames.items():
        write_csv(spread_if_few_partitions(df) if t == fact else df, f"{root}/input/{t}")
    staged = {t: read_csv_dataset(spark, f"{root}/input/{t}", schemas[t]) for t in tables}
    joined = denormalize_star(staged[fact], [(d, staged[d.table]) for d in dims])
    write_csv(joined, f"{root}/processed/{fact}")
    wide_schema = wide_schema_for(schemas, dims, fact)
    promote_dataset(spark, f"{root}/processed/{fact}", f"{root}/warehouse/{fact}", wide_schema)
    return read_csv_dataset(spark, f"{root}/warehouse/{fact}", wide_schema)


def etl_direct(spark: SparkSession, source, path: str, dims=STAR_DIMENSIONS, fact: str = "officers") -> DataFrame:
    """Source tables -> star join -> one CSV dataset, in one job with no landing files.

    Empty strings are written as quoted fields, so the rows returned are those of the dataset and keep them.
    """
    frames = resolve_tables(spark, source, [fact] + [d.table for d in dims])
    joined = denormalize_star(spread_if_few_partitions(frames[fact]), [(d, frames[d.table]) for d in dims])
    written = write_csv(joined, path, keep_empty=True)
    return read_with_empty_texts(spark, written, joined.schema)


# -- CSV zone jobs over the tables under a root --------------------------------------------------


def write_csv_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the wide rows as a CSV dataset and return what reads back with the wide schema."""
    out = out or scratch_dir(spark, "wide_csv")
    write_csv(wide_rows(spark, root), out)
    return read_csv_dataset(spark, out, WIDE_SCHEMA)


def promote_dataset_job(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Processed-zone CSV of the wide rows rewritten into the warehouse zone, read back typed."""
    zone = zone or scratch_dir(spark, "zones")
    write_csv(wide_rows(spark, root), f"{zone}/processed/officers")
    promote_dataset(spark, f"{zone}/processed/officers", f"{zone}/warehouse/officers", WIDE_SCHEMA)
    return read_csv_dataset(spark, f"{zone}/warehouse/officers", WIDE_SCHEMA)


def export_dataset_job(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Warehouse-zone CSV of the wide rows exported under base/prefix/name, read back as text."""
    zone = zone or scratch_dir(spark, "zones")
    write_csv(wide_rows(spark, root), f"{zone}/warehouse/officers")
    target = export_dataset(spark, f"{zone}/warehouse/officers", f"{zone}/export", "officers", "officers.csv")
    text = T.StructType([T.StructField(c, T.StringType()) for c in WIDE_COLUMNS])
    return read_csv_dataset(spark, target, text)


def csv_round_trip(spark: SparkSession, root: str, zone: str | None = None, tables=SOURCE_TABLES) -> DataFrame:
    """For each table: write CSV, read back with its schema, count rows without an equal partner.

    Rows compare as multisets after mapping empty strings to null on both
    sides: one aggregation per table over the rows of both sides, each tagged
    +1 or -1, so no join of the two sides is needed.
    """
    zone = zone or scratch_dir(spark, "round_trip")
    src = FileTableSource(root)
    results = []
    for t in tables:
        original = src.table(spark, t)
        path = f"{zone}/{t}"
        write_csv(original, path)
        df = strings_empty_as_null(original)
        back = strings_empty_as_null(read_csv_dataset(spark, path, original.schema))
        both = df.withColumn("__side", F.lit(1)).unionByName(back.withColumn("__side", F.lit(-1)))
        per_row = both.groupBy(*df.columns).agg(
            F.sum(F.when(F.col("__side") == 1, 1).otherwise(0)).alias("__in"),
            F.sum(F.when(F.col("__side") == -1, 1).otherwise(0)).alias("__out"),
        )
        results.append(
            per_row.agg(
                F.lit(t).alias("table_name"),
                F.sum("__in").cast("bigint").alias("rows_in"),
                F.sum("__out").cast("bigint").alias("rows_out"),
                F.sum(F.abs(F.col("__in") - F.col("__out"))).cast("bigint").alias("rows_differing"),
            )
        )
    return reduce(DataFrame.unionByName, results)


# -- lookups from input-zone files --------------------------------------------------------------------


class LookupKeyError(ValueError):
    """A lookup file has a null, repeated or non-integer key."""


def stage_lookup_files(spark: SparkSession, input_root: str, out_root: str, dims=STAR_DIMENSIONS) -> DataFrame:
    """Load lookup CSVs (columns named by position) into typed lookup tables, checking keys first.

    Every file is checked (null, non-integer and repeated keys) in one
    aggregation before any table is written; then one Parquet dataset per
    lookup is published under ``out_root``. Returns (lookup, key_value, label).
    """
    text = T.StructType([T.StructField("__key", T.StringType()), T.StructField("__label", T.StringType())])
    raw = {}
    for d in dims:
        df = read_csv_dataset(spark, f"{input_root.rstrip('/')}/{d.table}", text)
        raw[d] = rename_positional(df, [d.key, d.label])
    checks = [
        raw[d].agg(
            F.lit(d.table).alias("lookup"),
            F.sum(F.col(d.key).isNull().cast("bigint")).alias("null_keys"),
            F.sum((F.col(d.key).isNotNull() & F.col(d.key).try_cast("bigint").isNull()).cast("bigint")).alias("bad_keys"),
            (F.count(d.key) - F.countDistinct(F.col(d.key).try_cast("bigint"))).alias("repeated_keys"),
        )
        for d in dims
    ]
    problems = [r for r in reduce(DataFrame.unionByName, checks).collect() if r["null_keys"] or r["bad_keys"] or r["repeated_keys"]]
    if problems:
        raise LookupKeyError("; ".join(f"{r['lookup']}: {r['null_keys']} null, {r['bad_keys']} non-integer, {r['repeated_keys']} repeated keys" for r in problems))
    staged = []
    for d in dims:
        typed = raw[d].select(strict_cast(F.col(d.key), T.LongType(), d.key).alias(d.key), F.col(d.label))
        publish_parquet(typed, f"{out_root.rstrip('/')}/{d.table}")
        back = read_parquet(spark, f"{out_root.rstrip('/')}/{d.table}")
        staged.append(back.select(F.lit(d.table).alias("lookup"), F.col(d.key).alias("key_value"), F.col(d.label).alias("label")))
    return reduce(DataFrame.unionByName, staged)


# -- the published table ---------------------------------------------------------------------------


def _run_table_spec(spark: SparkSession, purpose: str) -> TableSpec:
    return officers_table_spec(scratch_dir(spark, purpose), database="rosterstar_" + new_run_id().replace("-", "_").lower())


def partition_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the wide rows partitioned by appointment year; count the rows stored per partition."""
    spec = _run_table_spec(spark, "partitioned")
    path = write_table_snapshot(wide_rows(spark, root), spec)
    stored = spark.read.parquet(path)
    return stored.groupBy(spec.partition_column).agg(F.count(F.lit(1)).alias("row_count"))


def cluster_by_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the wide rows by year, sorted by pay level then cadre in each file; read them back."""
    spec = _run_table_spec(spark, "clustered")
    path = write_table_snapshot(wide_rows(spark, root), spec)
    return spark.read.parquet(path).select(*WIDE_COLUMNS, spec.partition_column)


def read_appointment_range_job(spark: SparkSession, root: str, start: str = "2015-04-01", end: str = "2019-03-31") -> DataFrame:
    """Publish the clean rows, then read those appointed in [start, end] from the year partitions."""
    spec = _run_table_spec(spark, "published")
    replace_table(spark, spec, published_rows_from(spark, root))
    return read_date_range(spark, spec, start, end)


def published_rows_from(spark: SparkSession, root: str) -> DataFrame:
    return to_published(wide_rows(spark, root))


def publish_table(spark: SparkSession, src: str, base_uri: str, spec: TableSpec) -> DataFrame:
    """Export the warehouse-zone dataset, create the table if missing and truncate-load it.

    All or nothing: a null REQUIRED value, an unparsable value or a wrong field
    count raises before any write, and the table keeps its earlier rows.
    """
    exported = export_dataset(spark, src, base_uri, spec.database, spec.name)
    create_table(spark, spec)
    return truncate_load(spark, [csv_location(spark, exported)], spec)


QUARANTINE_SCHEMA_EXTRA = "null_required"


def split_required(rows: DataFrame, required=REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(rows with every REQUIRED column filled, the others with the names of their null REQUIRED columns)."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    good = required_filled(rows, required)
    bad = rows.withColumn(QUARANTINE_SCHEMA_EXTRA, missing).where(F.size(QUARANTINE_SCHEMA_EXTRA) > 0)
    return good, bad


def publish_with_quarantine(spark: SparkSession, src: str, spec: TableSpec, quarantine: str) -> DataFrame:
    """Load rows that meet the REQUIRED columns into the table; set the others aside.

    ``src`` is a CSV dataset of wide rows. Rejected rows, with the names of
    their null REQUIRED columns, are published to the ``quarantine`` dataset
    first; then the table is replaced with the accepted rows. Both are
    snapshot publishes, so a rerun after a stop ends as one run would.
    """
    rows = strings_empty_as_null(read_csv_dataset(spark, src, spec.schema))
    good, bad = split_required(rows, list(spec.required))
    publish_parquet(bad, quarantine)
    replace_table(spark, spec, good)
    return read_table(spark, spec)


def etl_and_publish(spark: SparkSession, source, root: str, spec: TableSpec | None = None) -> DataFrame:
    """Whole run: staged zones, export, validation with quarantine, then the table load."""
    root = root.rstrip("/")
    spec = spec or officers_table_spec(f"{root}/tables/officers", database="rosterstar_" + new_run_id().replace("-", "_").lower())
    etl_staged(spark, source, root)
    exported = export_dataset(spark, f"{root}/warehouse/officers", f"{root}/export", spec.database, spec.name)
    create_table(spark, spec)
    return publish_with_quarantine(spark, exported, spec, f"{root}/quarantine/officers")


def etl_staged_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged pipeline over the source tables under ``root``; zones in a fresh run folder."""
    return etl_staged(spark, FileTableSource(root), scratch_dir(spark, "etl_staged"))


def etl_direct_job(spark: SparkSession, root: str) -> DataFrame:
    return etl_direct(spark, FileTableSource(root), scratch_dir(spark, "etl_direct") + "/officers")


def etl_and_publish_job(spark: SparkSession, root: str) -> DataFrame:
    return etl_and_publish(spark, FileTableSource(root), scratch_dir(spark, "etl_and_publish"))


def publish_with_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows through a CSV hop, then published with rejected rows quarantined."""
    zone = scratch_dir(spark, "publish_quarantine")
    write_csv(wide_rows(spark, root), f"{zone}/warehouse/officers")
    spec = officers_table_spec(f"{zone}/tables/officers", database="rosterstar_" + new_run_id().replace("-", "_").lower())
    return publish_with_quarantine(spark, f"{zone}/warehouse/officers", spec, f"{zone}/quarantine/officers")


def multi_column_layout_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the published rows so that reads by pay level, cadre or location alone skip most files; read them with their file."""
    path = path or scratch_dir(spark, "cells_table") + "/officers"
    write_in_cells(published_rows_from(spark, root), ["pay_level", "cadre", "location"], path)
    return spark.read.schema(WIDE_SCHEMA).parquet(path).select(*WIDE_COLUMNS, F.regexp_extract(F.col("_metadata.file_path"), "[^/]+/[^/]+$", 0).alias("stored_file"))


def snapshot_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_tables(spark, FileTableSource(root), SOURCE_TABLES, scratch_dir(spark, "snapshot") + "/input")


# -- checking SQL (DuckDB) --------------------------------------------------------------------------

_TEXT_COLUMNS = ["name", "gender", "job_status", "qual_type", "source", "post_type", "dept_type", "domicile", "cadre", "location", "pay_level"]
# The wide rows as any CSV hop returns them: empty strings read as null.
WIDE_ROWS_AFTER_CSV_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _TEXT_COLUMNS else c for c in WIDE_COLUMNS
) + f" FROM ({WIDE_ROWS_SQL}) w"

WRITE_CSV_SQL = WIDE_ROWS_AFTER_CSV_SQL
PROMOTE_DATASET_SQL = WIDE_ROWS_AFTER_CSV_SQL
ETL_STAGED_SQL = WIDE_ROWS_AFTER_CSV_SQL
ETL_DIRECT_SQL = WIDE_ROWS_SQL
EXPORT_DATASET_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _TEXT_COLUMNS else f"CAST({c} AS VARCHAR) AS {c}" for c in WIDE_COLUMNS
) + f" FROM ({WIDE_ROWS_SQL}) w"
CSV_ROUND_TRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out, 0 AS rows_differing FROM {t}" for t in SOURCE_TABLES
)
PARTITION_BY_YEAR_SQL = f"""
SELECT CAST(year(date_of_appointment) AS INTEGER) AS appointment_year, COUNT(*) AS row_count FROM ({WIDE_ROWS_SQL}) w GROUP BY 1
"""
CLUSTER_BY_COLUMNS_SQL = f"""
SELECT *, CAST(year(date_of_appointment) AS INTEGER) AS appointment_year FROM ({WIDE_ROWS_SQL}) w
"""
READ_APPOINTMENT_RANGE_SQL = f"""
SELECT * FROM ({PUBLISHED_ROWS_SQL}) p WHERE date_of_appointment BETWEEN DATE '2015-04-01' AND DATE '2019-03-31'
"""
PUBLISH_WITH_QUARANTINE_SQL = PUBLISHED_ROWS_SQL
ETL_AND_PUBLISH_SQL = PUBLISHED_ROWS_SQL
