"""CSV zone datasets: write, promote from zone to zone, and export.

Every write goes through :mod:`rosterstar.sinks.datasets`, so a second write
to the same root replaces the first for every reader without deleting it. The
files lie in a folder named after the dataset, inside the write's snapshot.
Files are written by the executors in parallel; nothing passes through the
driver. They are compressed with gzip, which CSV readers take as it is: a run
keeps a copy of its rows in each zone. One task reads a file, so a dataset
is read in as many tasks as it was written in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterstar.session import observed
from rosterstar.sinks.datasets import create_file, publish, snapshot_path
from rosterstar.sources.csv import LINE_BREAKS, scan_csv_inferred, scan_csv_typed

_COMPRESSED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_ROW_IN_TASK = (1 << 33) - 1  # the low bits of monotonically_increasing_id


def _csv_field(text: Column, empty: str) -> Column:
    """A text as a CSV field: quoted if it holds a comma, quote or line break, or starts or ends with a space."""
    special = text.contains(",") | text.contains('"') | text.contains("\n") | text.contains("\r") | (text < "!") | text.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text == "", empty).when(special, quoted).otherwise(text)


def _csv_line(df: DataFrame, empty: str) -> Column:
    """A row as a CSV line. Few rows hold texts that may need quotes; only there is every field looked at by itself."""
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)] or [F.lit("none")]
    values = [F.col(f"`{c}`").cast("string") for c in df.columns]
    joined = F.concat_ws("|", *texts, F.lit("end"))
    careful = reduce(Column.__or__, [joined.contains(x) for x in (",", '"', "\n", "\r", " |")], F.array_min(F.array(*texts)) < "!")
    fields = F.transform(F.array(*values), lambda text: _csv_field(text, empty))
    return F.when(careful, F.concat_ws(",", fields)).otherwise(F.concat_ws(",", *[F.coalesce(v, F.lit("")) for v in values]))


def write_csv(df: DataFrame, root: str, num_files: int | None = None, keep_empty: bool = False) -> str:
    """Write ``df`` as a header CSV dataset that round-trips its values; returns the folder of the files.

    Integers are written without a fraction, dates as YYYY-MM-DD, nulls as
    empty fields; quotes are doubled, spaces and line breaks kept. An empty text
    is written like a null, or with ``keep_empty`` as ``""``. ``num_files``
    repartitions (round-robin) first when a given number of files is wanted.
    """
    spark = df.sparkSession
    out = df.repartition(num_files) if num_files else df
    line = _csv_line(df, '""' if keep_empty else "")
    if len(df.columns) == 1:
        line = F.when(line == "", '""').otherwise(line)  # readers pass over blank lines
    header = ",".join('"' + c.replace('"', '""') + '"' if any(x in c for x in ',"\r\n') or c != c.strip() else c for c in df.columns)
    written = Observation()
    lines = out.select(line.alias("line")).observe(written, F.count(F.lit(1)).alias("rows"), F.max(F.col("line").contains("\n") | F.col("line").contains("\r")).alias("breaks"))
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_TASK)) == 0
    name = root.rstrip("/").rsplit("/", 1)[-1]

    def write(path: str) -> None:
        folder = f"{path}/{name}"
        lines.select(F.when(first, F.concat(F.lit(header + "\n"), "line")).otherwise(F.col("line")).alias("value")).write.options(maxRecordsPerFile=0, **_COMPRESSED).text(folder)
        found = observed(written)
        if not found.get("rows"):
            spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").options(**_COMPRESSED).text(folder)
        if found.get("breaks"):
            create_file(spark, f"{folder}/{LINE_BREAKS}")

    return f"{publish(spark, root, write)}/{name}"


def csv_location(spark: SparkSession, root: str) -> str:
    """Folder of the dataset's current CSV files."""
    return f"{snapshot_path(spark, root)}/{root.rstrip('/').rsplit('/', 1)[-1]}"


def read_csv_dataset(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current snapshot of a CSV dataset, typed by ``schema`` or by inference."""
    path = csv_location(spark, root)
    if schema is None:
        return scan_csv_inferred(spark, path)
    return scan_csv_typed(spark, [path], schema, check=False)


def read_with_empty_texts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written with ``keep_empty``: empty texts stay apart from nulls."""
    # A text equal to nullValue reads as null, so it is one that no table holds.
    return scan_csv_typed(spark, path, schema, check=False, nullValue="\u0001null\u0001", emptyValue="")


def promote_dataset(spark: SparkSession, src: str, dst: str, schema: T.StructType | None = None) -> str:
    """Read the dataset at ``src`` (parsing values again) and rewrite it at ``dst``."""
    return write_csv(read_csv_dataset(spark, src, schema), dst)


def export_dataset(spark: SparkSession, src: str, base_uri: str, prefix: str, name: str) -> str:
    """Publish the dataset at ``src`` under ``base/prefix/name`` with every field's text unchanged.

    Columns are read as text, so nothing is re-typed ('007' stays '007').
    Returns the export's root.
    """
    path = csv_location(spark, src)
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in scan_csv_inferred(spark, path, inferSchema="false").columns])
    text = scan_csv_typed(spark, [path], as_text, check=False)
    target = "/".join(p.strip("/") for p in [base_uri.rstrip("/"), prefix, name] if p)
    if base_uri.startswith("/"):
        target = "/" + target
    write_csv(text, target)
    return target
