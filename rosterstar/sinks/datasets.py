"""Datasets that are replaced by publishing a new snapshot, never by deleting.

A dataset root holds immutable snapshot folders and a ``_commits`` folder. A
write fills a fresh snapshot folder and only then drops an empty marker named
after it into ``_commits``; readers take the newest marker. So a reader sees the
old snapshot or the new one, never a half-written one, and a run stopped at any
point leaves the last committed snapshot in place. Running the same write twice
publishes the same content twice. Nothing under the root is ever removed.

A dataset that grows by numbered batches has a folder and a marker for each
batch instead, and readers take all of them. :func:`merge_batches` copies the
rows of small batches into larger files, and publishes a list of the folders
that the copies stand for; readers then take the copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterstar.session import new_run_id

COMMITS = "_commits"
SNAPSHOT_PREFIX = "snapshot-"
BATCH_PREFIX = "batch-"
MERGES = "_merges"
TARGET_BYTES = 128 * 1024 * 1024


class NoSnapshotError(FileNotFoundError):
    """The dataset has no committed snapshot."""


def _hadoop_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def create_file(spark: SparkSession, uri: str) -> None:
    """Create an empty file that must not exist yet."""
    fs, path = _hadoop_path(spark, uri)
    fs.create(path, False).close()


def _commit(spark: SparkSession, root: str, snapshot: str) -> None:
    create_file(spark, f"{root.rstrip('/')}/{COMMITS}/{snapshot}")


def _committed(spark: SparkSession, root: str, prefix: str) -> list[str]:
    fs, commits = _hadoop_path(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    return [n for n in names if n.startswith(prefix)]


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot under ``root``, or None."""
    names = _committed(spark, root, SNAPSHOT_PREFIX)
    return f"{root.rstrip('/')}/{max(names)}" if names else None


def snapshot_path(spark: SparkSession, root: str) -> str:
    path = current_snapshot(spark, root)
    if path is None:
        raise NoSnapshotError(f"no committed snapshot under {root}")
    return path


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a fresh snapshot folder, then commit it; returns the path."""
    name = SNAPSHOT_PREFIX + new_run_id()
    path = f"{root.rstrip('/')}/{name}"
    write(path)
    _commit(spark, root, name)
    return path


def publish_parquet(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    def write(path: str) -> None:
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return publish(df.sparkSession, root, write)


def read_parquet(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(snapshot_path(spark, root))


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Add batch ``batch_id`` to the dataset under ``root``, unless it is there: a replayed batch adds nothing."""
    spark, batch = df.sparkSession, f"{BATCH_PREFIX}{batch_id:012d}-"
    if not _committed(spark, root, batch):
        name = batch + new_run_id()
        df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}")
        _commit(spark, root, name)


def _merges(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Folders of merged rows, each with the batches that it stands for."""
    merges = current_snapshot(spark, f"{root.rstrip('/')}/{MERGES}")
    return {r["folder"]: r["batches"] for r in spark.read.parquet(merges).collect()} if merges else {}


def batch_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders that hold the rows of all committed batches, each once."""
    merges = _merges(spark, root)
    merged = {batch for batches in merges.values() for batch in batches}
    return sorted({*merges, *_committed(spark, root, BATCH_PREFIX)} - merged)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All committed batches under ``root``."""
    names = batch_folders(spark, root)
    if not names:
        raise NoSnapshotError(f"no committed batch under {root}")
    return spark.read.parquet(*[f"{root.rstrip('/')}/{n}" for n in names])


def read_batch_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The last committed batch with a smaller number, or None."""
    names = [n for n in _committed(spark, root, BATCH_PREFIX) if int(n.split("-")[1]) < batch_id]
    return spark.read.parquet(f"{root.rstrip('/')}/{max(names)}") if names else None


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    (name,) = _committed(spark, root, f"{BATCH_PREFIX}{batch_id:012d}-")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def _file_sizes(spark: SparkSession, folder: str) -> list[int]:
    fs, path = _hadoop_path(spark, folder)
    return [s.getLen() for s in fs.listStatus(path) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def merge_batches(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the folders with files under half the target size; returns how many there were.

    Rows stay the same, and so does what a running stream may append. A run that stops before its list is published changes
    nothing. With at most one small file there is nothing to merge. Only one merge may run at a time.
    """
    root = root.rstrip("/")
    sizes = {name: _file_sizes(spark, f"{root}/{name}") for name in batch_folders(spark, root)}
    small = [name for name, files in sizes.items() if min(files, default=0) < target_bytes / 2]
    if sum(size < target_bytes / 2 for name in small for size in sizes[name]) <= 1:
        return 0
    # Larger files compress better, so these aim at one to two times the target.
    files = max(1, sum(sum(sizes[name]) for name in small) // target_bytes)
    merged = "merged-" + new_run_id()
    spark.read.parquet(*[f"{root}/{name}" for name in small]).repartition(files).write.mode("errorifexists").parquet(f"{root}/{merged}")
    merges = _merges(spark, root)
    stands_for = sorted(batch for name in small for batch in merges.get(name, [name]))
    rows = [(folder, batches) for folder, batches in merges.items() if folder not in small] + [(merged, stands_for)]
    publish_parquet(spark.createDataFrame(rows, "folder string, batches array<string>").coalesce(1), f"{root}/{MERGES}")
    return len(small)


def ensure_folder(spark: SparkSession, uri: str) -> None:
    fs, path = _hadoop_path(spark, uri)
    fs.mkdirs(path)
