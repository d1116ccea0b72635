"""As-of joins that leave most versions where they are."""

from rosterstar.operators.asof import as_of_join
from rosterstar.operators.keys import split_by_flags


def test_each_event_meets_the_version_of_its_time(spark):
    versions = spark.createDataFrame([(k, since, n) for k in (*range(300), None) for n, since in enumerate((10, 20, 20))], "id long, since int, version int")
    events = spark.createDataFrame([(5, 9), (5, 10), (6, 25), (900, 30), (None, 30), (7, None)], "id int, at int")
    found = {(r.id, r.at): r.held and (r.held.id, r.held.version) for r in as_of_join(events, versions, "id", "at", "since", "version").collect()}
    assert found == {(5, 9): None, (5, 10): (5, 0), (6, 25): (6, 2), (900, 30): None, (None, 30): None, (7, None): None}


def test_rows_without_a_key_are_told_apart(spark):
    rows, keys = spark.range(5000), spark.createDataFrame([(3,), (4000,), (None,)], "id int")
    may, rest = (side.collect() for side in split_by_flags(rows, keys, "id"))
    assert len(may) + len(rest) == 5000 and {3, 4000} <= {r.id for r in may} and len(may) < 20
