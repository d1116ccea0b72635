"""Where source tables come from: a folder of files, or a database over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rosterstar.specs import STAR_DIMENSIONS, Dimension


class MissingTableError(RuntimeError):
    """A listed source table does not exist."""


@dataclass(frozen=True)
class FileTableSource:
    """Tables stored one dataset per name under ``root`` (``root/<name>.<format>``)."""

    root: str
    format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.format}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        try:
            return spark.read.format(self.format).load(self.path(name))
        except Exception as exc:  # the analysis error names the missing path
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingTableError(f"source table {name!r} not found at {self.path(name)}") from exc
            raise


@dataclass(frozen=True)
class JdbcConnection:
    """How to reach a source database; ``schema`` qualifies table names."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    schema: str | None = None
    options: dict = field(default_factory=dict)

    def properties(self) -> dict:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props

    def qualify(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table


@dataclass(frozen=True)
class JdbcTableSource:
    """Tables read whole from a database, one JDBC relation per table.

    ``splits`` names, for each large table, an integer column and into how many
    ranges of it to read the table in parallel; the database gives the bounds.
    Ranges are equally wide, or hold equally many rows for the tables in ``uneven``.
    """

    conn: JdbcConnection
    splits: dict[str, tuple[str, int]] = field(default_factory=dict)
    uneven: frozenset[str] = frozenset()

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        from rosterstar.sources.jdbc import scan_jdbc_evenly, scan_jdbc_table, split_between_bounds

        try:
            if name in self.uneven:
                return scan_jdbc_evenly(spark, self.conn, name, *self.splits[name])
            split = split_between_bounds(spark, self.conn, name, *self.splits[name]) if name in self.splits else None
            return scan_jdbc_table(spark, self.conn, name, split)
        except Exception as exc:
            raise MissingTableError(f"source table {name!r} could not be read: {exc}") from exc


def spread_if_few_partitions(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when the scan would leave half of them idle.

    A large table stored as one file with one row group scans as a single
    task; everything downstream of the scan (joins against broadcast lookups,
    map-side aggregation) would then run in that one task. With many input
    files, the normal case at scale, this is a no-op: moving every row costs
    more than a few idle cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism)
    return df


@dataclass
class Star:
    """A fact table and its lookups, in join order."""

    fact: DataFrame
    dims: list[tuple[Dimension, DataFrame]]


def load_star(spark: SparkSession, source, dims=STAR_DIMENSIONS, fact: str = "officers") -> Star:
    return Star(spread_if_few_partitions(source.table(spark, fact)), [(d, source.table(spark, d.table)) for d in dims])


def load_star_files(spark: SparkSession, root: str) -> Star:
    return load_star(spark, FileTableSource(root))
