import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterstar.sinks.csv import csv_location, read_csv_dataset, read_with_empty_texts, write_csv
from rosterstar.sinks.datasets import current_snapshot, publish
from rosterstar.sources.csv import scan_csv_inferred, scan_csv_typed
from rosterstar.sources.tables import spread_if_few_partitions

AWKWARD = ["NULL", "N.A.", "a,b", 'say "hi"', " lead", "trail ", "two  spaces", "Ünïcode देवनागरी", "007",
           "two\nlines", "a\r\nb", "\rc", "\n", "\x01", "\x00 first", "\t", '"', 'a"\n"b', "\\", "#"]


def test_awkward_values_round_trip_and_empty_reads_null(spark, tmp_uri):
    rows = [(i, v) for i, v in enumerate(AWKWARD)] + [(100, ""), (101, None)]
    df = spark.createDataFrame(rows, "k bigint, s string")
    root = f"{tmp_uri}/ds"
    write_csv(df, root)
    back = {r.k: r.s for r in read_csv_dataset(spark, root, df.schema).collect()}
    assert [back[i] for i in range(len(AWKWARD))] == AWKWARD
    assert back[100] is None and back[101] is None


def test_empty_texts_can_be_kept_apart_from_nulls(spark, tmp_uri):
    rows = [(v, v, i) for i, v in enumerate(["", None, *AWKWARD])]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    path = write_csv(df, f"{tmp_uri}/kept", keep_empty=True)
    back = read_with_empty_texts(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == rows


def test_files_lie_in_a_folder_of_the_datasets_name_and_read_plainly(spark, tmp_uri):
    for name, rows in {"places": [("a\nb",), (None,), ("c",)], "nothing": []}.items():
        path = write_csv(spark.createDataFrame(rows, "place string"), f"{tmp_uri}/{name}")
        assert path.endswith(f"/{name}") and path == csv_location(spark, f"{tmp_uri}/{name}")
        plain = spark.read.csv(path, header=True, multiLine=True)
        assert plain.columns == ["place"] and sorted(map(str, (r.place for r in plain.collect()))) == sorted(str(r[0]) for r in rows)


def test_rows_that_spark_knows_to_be_empty_give_a_header(spark, tmp_uri):
    path = write_csv(spark.range(3).limit(0), f"{tmp_uri}/known_empty")
    assert [r.value for r in spark.read.text(path).collect()] == ["id"]


def test_integers_with_nulls_have_no_fraction(spark, tmp_uri):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "n int, s string")
    root = f"{tmp_uri}/ints"
    write_csv(df, root, num_files=1)
    text = spark.read.text(csv_location(spark, root)).collect()
    assert sorted(r.value for r in text) == [",b", "1,a", "n,s"]


def test_inferred_and_typed_reads(spark, tmp_uri):
    df = spark.createDataFrame([("007", dt.date(2020, 1, 2))], "code string, d date")
    root = f"{tmp_uri}/codes"
    write_csv(df, root)
    inferred = scan_csv_inferred(spark, csv_location(spark, root)).collect()[0]
    assert inferred.code == 7
    typed = scan_csv_typed(spark, [csv_location(spark, root)], df.schema.__class__.fromJson(df.schema.jsonValue()))
    assert typed.collect()[0].code == "007"


def test_typed_read_binds_by_position_and_fails_on_bad_rows(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("x,y\n1,2020-01-01\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DateType())])
    assert scan_csv_typed(spark, [str(good)], schema).collect()[0].n == 1
    for body in ["1,31/02/1988\n", "1\n", "1,2020-01-01,extra\n", "abc,2020-01-01\n"]:
        bad = tmp_path / f"bad{abs(hash(body))}.csv"
        bad.write_text("x,y\n" + body)
        with pytest.raises(Exception):
            scan_csv_typed(spark, [str(bad)], schema).agg({"n": "count", "d": "count"}).collect()


def test_second_write_replaces_first_and_uncommitted_snapshot_is_invisible(spark, tmp_uri):
    root = f"{tmp_uri}/replace"
    write_csv(spark.createDataFrame([(1,), (2,)], "n int"), root)
    write_csv(spark.createDataFrame([(3,)], "n int"), root)
    assert [r.n for r in read_csv_dataset(spark, root, spark.createDataFrame([], "n int").schema).collect()] == [3]
    before = current_snapshot(spark, root)

    def crash(path):
        spark.createDataFrame([(9,)], "n int").write.csv(path)
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        publish(spark, root, crash)
    assert current_snapshot(spark, root) == before


def test_written_fields_quote_outer_spaces_and_the_returned_path_reads_plainly(spark, tmp_uri):
    df = spark.createDataFrame([(1, " a"), (2, "b "), (3, 'c"d'), (4, "e,f"), (5, None), (6, "g h")], "n int, s string")
    path = write_csv(df, f"{tmp_uri}/quoted", num_files=1)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ['1," a"', '2,"b "', '3,"c""d"', '4,"e,f"', "5,", "6,g h", "n,s"]
    assert spark.read.csv(path, header=True).count() == 6


def test_typed_read_fails_on_a_bad_value_in_an_unused_column(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("a,b\n1,2020-01-01\n2,never\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed|FAILED_READ|parse"):
        scan_csv_typed(spark, str(tmp_path), spark.createDataFrame([], "a int, b date").schema).select("a")


def test_zones_take_less_room_than_their_text(spark, tmp_uri):
    rows = spark.range(20_000).select("id", F.lit("Department of Public Works").alias("dept"))
    folder = write_csv(rows, f"{tmp_uri}/zone").removeprefix("file://")
    assert sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder)) < 20_000 * 32 / 3
    assert read_csv_dataset(spark, f"{tmp_uri}/zone", rows.schema).exceptAll(rows).isEmpty()


def test_rows_stay_where_they_are_if_most_cores_have_some(spark):
    cores = spark.sparkContext.defaultParallelism
    for parts, spread in ((cores - 1, cores - 1), (1, cores)) if cores > 2 else ():
        assert spread_if_few_partitions(spark.range(0, 1000, 1, parts)).rdd.getNumPartitions() == spread
