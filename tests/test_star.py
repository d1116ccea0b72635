from pyspark.sql import functions as F

from rosterstar.operators.star import denormalize_star, drop_keys, join_on_keys, join_using
from rosterstar.specs import WIDE_COLUMNS
from tests.rows import lookups, officer, officers_df


def test_null_or_unmatched_code_drops_row(spark):
    fact = officers_df(spark, [officer(1), officer(2, dept=None), officer(3, loc=9999)])
    out = denormalize_star(fact, lookups(spark))
    assert [r.id for r in out.collect()] == [1]
    assert out.columns == WIDE_COLUMNS


def test_duplicate_lookup_key_multiplies_rows(spark):
    dims = lookups(spark, {"cadre_info": [(1, "AB"), (1, "ab")]})
    out = denormalize_star(officers_df(spark, [officer(1)]), dims)
    assert sorted(r.cadre for r in out.collect()) == ["AB", "ab"]


def test_labels_kept_exactly_and_repeats_kept(spark):
    out = denormalize_star(officers_df(spark, [officer(7), officer(7)]), lookups(spark)).collect()
    assert len(out) == 2
    assert out[0].location == ' Capital, "Old" Town ' and out[0].domicile == "NULL"


def test_empty_lookup_gives_no_rows_full_schema(spark):
    dims = lookups(spark, {"post_info": []})
    out = denormalize_star(officers_df(spark, [officer(1)]), dims)
    assert out.count() == 0 and out.columns == WIDE_COLUMNS


def test_join_using_int_fact_key_matches_bigint_lookup_key(spark):
    fact = officers_df(spark, [officer(1, dept=3), officer(2, dept=None)])
    dim = spark.createDataFrame([(3, "Finance")], "dept_id bigint, dept_type string")
    out = join_using(fact, dim, "dept_id")
    assert out.columns[0] == "dept_id" and out.schema["dept_id"].dataType.simpleString() == "bigint"
    assert [r.id for r in out.collect()] == [1]


def test_join_on_keys_keeps_both_and_drop_keys_removes_both(spark):
    fact = officers_df(spark, [officer(1, loc=5001)])
    dim = spark.createDataFrame([(5001, "X")], "loc_id bigint, location string")
    joined = join_on_keys(fact, dim, "loc_id", "loc_id")
    assert joined.columns.count("loc_id") == 2
    assert "loc_id" not in drop_keys(joined, ["loc_id"]).columns


def test_star_join_plan_broadcasts_lookups_without_shuffling_the_fact(spark):
    out = denormalize_star(officers_df(spark, [officer(1)]), lookups(spark))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 8
    assert "SortMergeJoin" not in plan
