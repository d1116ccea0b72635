"""Refreshing the published table year by year, on small made-up rows."""

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from rosterstar.operators import keys
from rosterstar.plans import refresh
from rosterstar.sinks import year_table
from rosterstar.specs import WIDE_SCHEMA, officers_table_spec
from tests.rows import lookups

D = dt.date


def wide(id, year, level="Band 1", cadre="AB", name="Test Person"):
    return (id, name, "F", D(1980, 1, 1), D(year, 6, 1), "Active", None, "Graduate", "Direct", None, "Finance", None, cadre, None, level)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def table(spark, tmp_uri):
    spec = officers_table_spec(f"{tmp_uri}/officers")
    rows = [wide(1, 2001), wide(1, 2001), wide(2, 2001, "Band 2"), wide(3, 2002), wide(4, 2003), wide(4, 2004)]
    year_table.replace_year_table(spark.createDataFrame(rows, WIDE_SCHEMA), spec)
    return spec


def test_only_years_whose_rows_change_are_rewritten(spark, table):
    before = year_table.table_years(spark, table)
    new = spark.createDataFrame([wide(3, 2002), wide(4, 2005), wide(9, 2003)], WIDE_SCHEMA)
    assert year_table.replace_rows_by_key(new, table) == [2003, 2004, 2005]
    after = year_table.table_years(spark, table)
    assert {y for y in before if before[y] == after.get(y)} == {2001, 2002} and 2004 not in after
    expected = [wide(1, 2001), wide(1, 2001), wide(2, 2001, "Band 2"), wide(3, 2002), wide(4, 2005), wide(9, 2003)]
    assert rows_of(year_table.read_year_table(spark, table)) == sorted(expected, key=str)
    version = year_table.current_version(spark, table)
    assert year_table.replace_rows_by_key(new, table) == [] and year_table.current_version(spark, table) == version


def test_repeated_rows_of_a_refreshed_key_become_one(spark, table):
    assert year_table.replace_rows_by_key(spark.createDataFrame([wide(1, 2001)], WIDE_SCHEMA), table) == [2001]
    assert rows_of(year_table.read_year_table(spark, table).where("id = 1")) == [wide(1, 2001)]


def test_many_new_rows_replace_the_same_rows_as_few(spark, table, monkeypatch):
    monkeypatch.setattr(year_table, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(keys, "FLAG_ROWS", 1)
    year_table.replace_year_table(spark.createDataFrame([wide(i, 2001 + i % 3) for i in range(200)], WIDE_SCHEMA), table)
    assert year_table.replace_rows_by_key(spark.createDataFrame([wide(i, 2001 + i % 2) for i in range(0, 60, 3)], WIDE_SCHEMA), table) == [2001, 2002]
    expected = [wide(i, 2001 + i % 2 if i < 60 and i % 3 == 0 else 2001 + i % 3) for i in range(200)]
    assert rows_of(year_table.read_year_table(spark, table)) == sorted(expected, key=str)


def test_rows_that_stay_are_not_moved(spark, table, monkeypatch):
    laid_out = []
    layout = year_table.layout_for_table
    monkeypatch.setattr(year_table, "layout_for_table", lambda rows, spec: laid_out.append(rows.count()) or layout(rows, spec))
    year_table.replace_year_table(spark.createDataFrame([wide(i, 2001) for i in range(90)], WIDE_SCHEMA), table)
    for most in (10, 0):
        monkeypatch.setattr(year_table, "BROADCAST_MAX_ROWS", most)
        year_table.replace_rows_by_key(spark.createDataFrame([wide(5, 2001, f"Band {most}")], WIDE_SCHEMA), table)
    assert laid_out[0] == 90 and max(laid_out[1:]) < 10


def test_a_stopped_refresh_leaves_the_table_readable(spark, table, monkeypatch):
    before = rows_of(year_table.read_year_table(spark, table))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(year_table, "_publish_version", stop)
        with pytest.raises(RuntimeError):
            year_table.replace_rows_by_key(spark.createDataFrame([wide(2, 2010)], WIDE_SCHEMA), table)
    assert rows_of(year_table.read_year_table(spark, table)) == before
    assert year_table.replace_rows_by_key(spark.createDataFrame([wide(2, 2010)], WIDE_SCHEMA), table) == [2001, 2010]


def test_date_ranges_read_their_years_only_and_files_are_sorted(spark, table):
    found = year_table.read_year_table(spark, table, start=D(2002, 1, 1), end=D(2003, 12, 31))
    assert {r.id for r in found.collect()} == {3, 4} and len(found.inputFiles()) == 2
    rows = [wide(i, 2001, f"Band {i % 3}", "BA"[i % 2]) for i in range(50)]
    year_table.replace_year_table(spark.createDataFrame(rows, WIDE_SCHEMA), table)
    stored = year_table.read_year_table(spark, table).withColumn("file", F.input_file_name()).collect()
    for file in {r.file for r in stored}:
        order = [(r.pay_level, r.cadre) for r in stored if r.file == file]
        assert order == sorted(order)


def test_a_table_without_rows(spark, tmp_uri):
    spec = officers_table_spec(f"{tmp_uri}/none")
    year_table.replace_year_table(spark.createDataFrame([], WIDE_SCHEMA), spec)
    assert year_table.read_year_table(spark, spec).count() == 0
    assert year_table.replace_rows_by_key(spark.createDataFrame([wide(1, 2001)], WIDE_SCHEMA), spec) == [2001]
    assert year_table.read_year_table(spark, spec).count() == 1


HEADER = "id,name,gender,date_of_birth,date_of_appointment,job_status,wef_date,qual_id,dom_id,source_id,cadre_id,post_id,dept_id,loc_id,level_id"
FILES = {
    "input/officers/extract_date=2026-01-05/a.csv": [HEADER, "3,Moved Year,F,1980-01-01,2009-06-01,Active,,21,1,1,1,1,1,5001,1", "8,Unknown Code,F,1980-01-01,2009-06-01,Active,,99,1,1,1,1,1,5001,1"],
    "input/officers/extract_date=2026-01-12/b.csv": [HEADER, "3,Newer Name,F,1980-01-01,2009-06-01,Active,,21,1,1,1,1,1,5001,1", "7,,F,1980-01-01,2009-06-01,Active,,21,1,1,1,1,1,5001,1"],
    "input/officers/extract_date=2026-01-19/cut.csv": [HEADER, "2,Truncated File,F,1980-01-01,2009-06-01,Active,,21,1,1,1,1,1,5001,1"],
}


def landed(spark, names):
    lines = [(f, i + 1, line, dt.datetime(2026, 2, 1 + k)) for k, f in enumerate(FILES) if f in names for i, line in enumerate(FILES[f])]
    manifest = [(f, len(v) + f.endswith("cut.csv"), sum(zlib.crc32(x.encode()) for x in v)) for f, v in FILES.items()]
    return spark.createDataFrame(lines, "file string, line_no long, line string, landed_at timestamp"), spark.createDataFrame(manifest, "file string, line_count long, crc_total long")


def test_refreshing_file_by_file_ends_in_the_same_table(spark, table, tmp_uri):
    dims = lookups(spark)
    for name in FILES:
        refresh.refresh_from_extracts(*landed(spark, [name]), dims, table, f"{tmp_uri}/quarantine")
    one_by_one = rows_of(year_table.read_year_table(spark, table))
    assert refresh.refresh_from_extracts(*landed(spark, FILES), dims, table, f"{tmp_uri}/quarantine") == []
    assert rows_of(year_table.read_year_table(spark, table)) == one_by_one
    assert {r[0]: r[1] for r in one_by_one} == {1: "Test Person", 2: "Test Person", 3: "Newer Name", 4: "Test Person"}
    held = refresh.read_parquet(spark, f"{tmp_uri}/quarantine").collect()
    assert sorted((r.file[-5:], r.line_no, r.id) for r in held) == [("a.csv", 3, 8), ("b.csv", 3, 7)]


def test_differences_between_versions(spark, table, tmp_uri):
    before = year_table.current_version(spark, table)
    year_table.replace_rows_by_key(spark.createDataFrame([wide(1, 2001), wide(3, 2002, cadre="BC")], WIDE_SCHEMA), table)
    after = year_table.current_version(spark, table)
    found = refresh.locate_table_differences(spark, (table, before), (table, after), f"{tmp_uri}/report")
    assert rows_of(found) == sorted([(*wide(1, 2001), 2, 1), (*wide(3, 2002), 1, 0), (*wide(3, 2002, cadre="BC"), 0, 1)], key=str)
    assert {r.year: r.agree for r in refresh.read_parquet(spark, f"{tmp_uri}/report").collect()} == {2001: False, 2002: False, 2003: True, 2004: True}
    assert refresh.locate_table_differences(spark, (table, after), (table, after), f"{tmp_uri}/report").count() == 0


def test_only_differing_rows_are_compared_whole(spark):
    # Equal values in other columns: nulls must count for the hash.
    first = spark.createDataFrame([("a", None, 1), ("b", "b", 2), ("b", "b", 2), ("c", None, None)], "x string, y string, z int")
    second = spark.createDataFrame([(None, "a", 1), ("b", "b", 2), ("c", None, None)], "x string, y string, z int")
    found = refresh.differing_rows(first, second)
    assert rows_of(found) == sorted([("a", None, 1, 1, 0), (None, "a", 1, 0, 1), ("b", "b", 2, 2, 1)], key=str)
    assert "hash_0" in found._jdf.queryExecution().executedPlan().toString()
