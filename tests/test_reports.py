"""How reports over distinct rows use memory."""

import pytest

from rosterstar.plans import reports


@pytest.mark.parametrize("report", [reports.age_at_appointment_by_source, reports.approx_age_quantiles_by_pay_level])
def test_equal_rows_meet_before_they_are_held_in_memory(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Plans read from the result down to the tables: no aggregation lies below the shuffle by id.
    above, shuffle, below = plan.partition("Exchange hashpartitioning(id")
    assert shuffle and "Aggregate" in above and "Aggregate" not in below


def test_more_officers_are_compared_in_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(reports, "COMPARED_ROWS", 100, raising=False)
    officers = spark.read.parquet(f"{sf001}/officers.parquet").count()
    assert reports._distinct_rows_with_age(spark, sf001).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism + officers // 100
