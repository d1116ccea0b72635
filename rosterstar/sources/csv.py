"""CSV readers: header-named with inferred types, or bound to a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterstar.specs import CSV_OPTIONS


#: A file of this name in a folder of CSV files says that some value holds a line break. Readers of files pass over it.
LINE_BREAKS = "_line_breaks"


def _line_options(spark: SparkSession, paths: list[str], multiline: bool | None) -> dict[str, str]:
    """Files with line breaks inside values are read whole; others are split between tasks. None asks the folders."""

    def noted(path: str) -> bool:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{LINE_BREAKS}")
        return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    if multiline or multiline is None and any(map(noted, paths)):
        return {"multiLine": "true", "lineSep": "\n"}
    return {}


def scan_csv_inferred(spark: SparkSession, path, multiline: bool | None = None, **options) -> DataFrame:
    """Column names from the header, types inferred from the values (one extra pass)."""
    opts = {**CSV_OPTIONS, "inferSchema": "true", **_line_options(spark, [path] if isinstance(path, str) else list(path), multiline), **options}
    return spark.read.options(**opts).csv(path)


def scan_csv_typed(spark: SparkSession, uris, schema: T.StructType, multiline: bool | None = None, check: bool = True, **options) -> DataFrame:
    """Read CSV files against ``schema``: skip each file's first line, bind fields by position.

    Header names are ignored (``enforceSchema``). A row with the wrong field count
    or an unparsable value fails the read. Spark parses only the columns that are
    used, so ``check`` first parses them all in one aggregation; leave it out for
    files that the same job has written.
    """
    paths = [uris] if isinstance(uris, str) else list(uris)
    opts = {
        **CSV_OPTIONS,
        "enforceSchema": "true",
        "mode": "FAILFAST",
        **_line_options(spark, paths, multiline),
        **options,
    }
    rows = spark.read.schema(schema).options(**opts).csv(paths)
    if check:
        rows.agg(*[F.count(F.col(f"`{c}`")) for c in rows.columns]).collect()
    return rows
