import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from rosterstar.sinks.datasets import append_batch, batch_folders, merge_batches, read_batches

# Made-up extract lines. First lines are skipped even where they look like records.
RECORD = "{},Doe,M,1980-01-02,{}-06-07,Active,,21,1,1,1,1,5,5001,1"
FILES = {
    "a b+c.csv": [RECORD.format(i, 2000 + i % 3) if i % 50 else "bad" for i in range(1, 1501)],
    "day=1/d.csv": [RECORD.format(i, 2001) + "\r" for i in range(400)],
    "one.csv": [RECORD.format(7, 1999)],
}


@pytest.fixture()
def landing(spark, tmp_path):
    """A folder of landed files, the largest of which takes many splits."""
    for name, lines in FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode() + b"\n" * (name != "day=1/d.csv"))
    sizes = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield f"file://{tmp_path}/landing"
    for k, v in before.items():
        spark.conf.set(k, v)


def finish(queries):
    for q in queries:
        q.awaitTermination()
    return [sum(p.numInputRows for p in q.recentProgress) for q in queries]


def test_a_replayed_batch_is_added_once(spark, tmp_uri):
    for batch_id in (0, 1, 1):
        append_batch(spark.range(3), f"{tmp_uri}/grown", batch_id)
    assert read_batches(spark, f"{tmp_uri}/grown").count() == 6


def test_small_batches_are_merged_without_changing_the_rows(spark, tmp_uri, monkeypatch):
    root = f"{tmp_uri}/merged"
    ids = lambda: sorted(r.id for r in read_batches(spark, root).collect())
    for batch_id in range(6):
        append_batch(spark.range(batch_id * 100, batch_id * 100 + 100), root, batch_id)

    with monkeypatch.context() as stopped:
        stopped.setattr("rosterstar.sinks.datasets.publish_parquet", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_batches(spark, root)
    assert ids() == list(range(600)) and len(batch_folders(spark, root)) == 6

    assert merge_batches(spark, root) == 6 and ids() == list(range(600))
    folders = batch_folders(spark, root)
    assert len(folders) == 1 and merge_batches(spark, root) == 0 and batch_folders(spark, root) == folders
    for batch_id in (5, 6):  # one that is there already, and a new one
        append_batch(spark.range(600, 700), root, batch_id)
    assert ids() == list(range(700)) and merge_batches(spark, root) == 2 and ids() == list(range(700))
    assert len(read_batches(spark, root).inputFiles()) == 1


def test_merged_files_are_near_the_target_size(spark, tmp_uri):
    root, target = f"{tmp_uri}/sized", 40_000
    for batch_id in range(30):
        append_batch(spark.range(2000).select(F.rand(batch_id).alias("x")).coalesce(1), root, batch_id)
    merge_batches(spark, root, target)
    sizes = [os.path.getsize(f.removeprefix("file://")) for f in read_batches(spark, root).inputFiles()]
    assert sum(s < target / 2 for s in sizes) <= 1 and max(sizes) <= 2 * target
