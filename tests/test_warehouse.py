import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from rosterstar.plans.pipeline import etl_direct, publish_table
from rosterstar.sinks.csv import write_csv
from rosterstar.specs import WIDE_SCHEMA, officers_table_spec
from tests.rows import lookups, officer, officers_df

D = dt.date


def wide_row(id, doa, pay="Band 1", cadre="AB", name="Test Person"):
    # Made-up published row.
    return (id, name, "F", D(1980, 1, 1), doa, "Active", None, "Graduate", "Direct", "Secretary", "Finance", "NULL", cadre, "Town", pay)


def spec_for(tmp_uri, name):
    return officers_table_spec(f"{tmp_uri}/{name}", database=f"t_{name}")


def test_publishing_loads_all_rows_and_replaces_the_earlier_ones(spark, tmp_uri):
    spec = officers_table_spec(f"{tmp_uri}/table", database="published_" + uuid.uuid4().hex[:8])
    for rows in ([wide_row(1, D(2001, 1, 1), name="two\nlines"), wide_row(2, D(2002, 1, 1))], [wide_row(3, D(2010, 1, 1), name='say "hi", ')]):
        write_csv(spark.createDataFrame(rows, WIDE_SCHEMA), f"{tmp_uri}/warehouse/officers")
        published = publish_table(spark, f"{tmp_uri}/warehouse/officers", f"{tmp_uri}/export", spec)
        assert sorted((r.id, r.name) for r in published.collect()) == sorted((r[0], r[1]) for r in rows)


def test_line_breaks_and_empty_texts_survive_the_direct_job(spark, tmp_uri):
    names = ["two\nlines", "", " outer ", None]
    tables = {"officers": officers_df(spark, [officer(i, name=n) for i, n in enumerate(names)])} | {d.table: df for d, df in lookups(spark)}

    class Source:
        def table(self, spark, name):
            return tables[name]

    assert {r.id: r.name for r in etl_direct(spark, Source(), f"{tmp_uri}/direct").collect()} == dict(enumerate(names))
