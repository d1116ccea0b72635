"""Each library job against its checking SQL (DuckDB over the same Parquet tables) at sf0.01."""

import pytest
from pyspark.sql import functions as F

from rosterstar.plans import careers, checks, evidence, history, landing, pipeline, published, refresh, reports
from tests.compare import assert_same

CASES = {
    "denormalize_star": (published.denormalize_star_job, published.DENORMALIZE_STAR_SQL),
    "date_anomalies": (checks.date_anomalies, checks.DATE_ANOMALIES_SQL),
    "column_profile": (checks.column_profile, checks.COLUMN_PROFILE_SQL),
    "officer_duplicate_rows": (checks.officer_duplicate_rows, checks.OFFICER_DUPLICATE_ROWS_SQL),
    "officer_conflicting_versions": (checks.officer_conflicting_versions, checks.OFFICER_CONFLICTING_VERSIONS_SQL),
    "dropped_fact_rows": (checks.dropped_fact_rows, checks.DROPPED_FACT_ROWS_SQL),
    "dimension_key_coverage": (checks.dimension_key_coverage, checks.DIMENSION_KEY_COVERAGE_SQL),
    "dimension_duplicate_keys": (checks.dimension_duplicate_keys, checks.DIMENSION_DUPLICATE_KEYS_SQL),
    "label_variants": (checks.label_variants, checks.LABEL_VARIANTS_SQL),
    "unused_lookup_codes": (checks.unused_lookup_codes, checks.UNUSED_LOOKUP_CODES_SQL),
    "deduplicate_officers": (checks.deduplicate_officers, checks.DEDUPLICATE_OFFICERS_SQL),
    "join_using": (checks.join_using_dept, checks.JOIN_USING_SQL),
    "join_on_keys": (checks.join_on_keys_pay_level, checks.JOIN_ON_KEYS_SQL),
    "drop_keys": (checks.drop_keys_location, checks.DROP_KEYS_SQL),
    "rename_positional": (checks.rename_location_columns, checks.RENAME_POSITIONAL_SQL),
    "enforce_required": (checks.required_null_counts, checks.ENFORCE_REQUIRED_SQL),
    "headcount_by_pay_level_cadre": (reports.headcount_by_pay_level_cadre, reports.HEADCOUNT_BY_PAY_LEVEL_CADRE_SQL),
    "appointments_by_year_source": (reports.appointments_by_year_source, reports.APPOINTMENTS_BY_YEAR_SOURCE_SQL),
    "headcount_by_department_post": (reports.headcount_by_department_post, reports.HEADCOUNT_BY_DEPARTMENT_POST_SQL),
    "top_locations_by_headcount": (reports.top_locations_by_headcount, reports.TOP_LOCATIONS_BY_HEADCOUNT_SQL),
    "gender_mix_by_cadre": (reports.gender_mix_by_cadre, reports.GENDER_MIX_BY_CADRE_SQL),
    "domicile_cadre_matrix": (reports.domicile_cadre_matrix, reports.DOMICILE_CADRE_MATRIX_SQL),
    "qualification_mix_by_pay_level": (reports.qualification_mix_by_pay_level, reports.QUALIFICATION_MIX_BY_PAY_LEVEL_SQL),
    "job_status_by_year": (reports.job_status_by_year, reports.JOB_STATUS_BY_YEAR_SQL),
    "headcount_rollup_department_post": (reports.headcount_rollup_department_post, reports.HEADCOUNT_ROLLUP_DEPARTMENT_POST_SQL),
    "cumulative_appointments_by_cadre": (reports.cumulative_appointments_by_cadre, reports.CUMULATIVE_APPOINTMENTS_BY_CADRE_SQL),
    "appointments_year_over_year": (reports.appointments_year_over_year, reports.APPOINTMENTS_YEAR_OVER_YEAR_SQL),
    "age_at_appointment_by_source": (reports.age_at_appointment_by_source, reports.AGE_AT_APPOINTMENT_BY_SOURCE_SQL),
    "officers_reaching_age": (reports.officers_reaching_age, reports.OFFICERS_REACHING_AGE_SQL),
    "posting_tenure_by_post": (reports.posting_tenure_by_post, reports.POSTING_TENURE_BY_POST_SQL),
    "seniority_list_by_cadre": (reports.seniority_list_by_cadre, reports.SENIORITY_LIST_BY_CADRE_SQL),
    "validate_landing_lines": (landing.validate_landing_lines, landing.VALIDATE_LANDING_LINES_SQL),
    "parse_landing_lines": (landing.parse_landing_lines, landing.PARSE_LANDING_LINES_SQL),
    "quarantine_summary_by_file": (landing.quarantine_summary_by_file, landing.QUARANTINE_SUMMARY_BY_FILE_SQL),
    "late_files_report": (landing.late_files_report, landing.LATE_FILES_REPORT_SQL),
    "transform_landing_files": (landing.transform_landing_files, landing.TRANSFORM_LANDING_FILES_SQL),
    "posting_history_from_extracts": (landing.posting_history_from_extracts, landing.POSTING_HISTORY_FROM_EXTRACTS_SQL),
    "reconcile_extract_with_source": (landing.reconcile_extract_with_source, landing.RECONCILE_EXTRACT_WITH_SOURCE_SQL),
    "upsert_latest_extract": (landing.upsert_latest_extract, landing.UPSERT_LATEST_EXTRACT_SQL),
    "officer_history_scd2": (history.officer_history_scd2, history.OFFICER_HISTORY_SQL),
    "transfer_flows_between_locations": (history.transfer_flows_between_locations, history.TRANSFER_FLOWS_SQL),
    "headcount_by_location_over_time": (history.headcount_by_location_over_time, history.HEADCOUNT_BY_LOCATION_OVER_TIME_SQL),
    "refresh_published_table": (refresh.refresh_published_table, refresh.REFRESH_PUBLISHED_TABLE_SQL),
    "time_in_pay_level": (careers.time_in_pay_level, careers.TIME_IN_PAY_LEVEL_SQL),
    "records_against_history": (history.records_against_history, history.RECORDS_AGAINST_HISTORY_SQL),
    "type_evidence": (evidence.type_evidence, evidence.TYPE_EVIDENCE_SQL),
    "locate_differences": (refresh.locate_differences, refresh.LOCATE_DIFFERENCES_SQL),
    "write_csv": (pipeline.write_csv_job, pipeline.WRITE_CSV_SQL),
    "promote_dataset": (pipeline.promote_dataset_job, pipeline.PROMOTE_DATASET_SQL),
    "export_dataset": (pipeline.export_dataset_job, pipeline.EXPORT_DATASET_SQL),
    "etl_staged": (pipeline.etl_staged_job, pipeline.ETL_STAGED_SQL),
    "etl_direct": (pipeline.etl_direct_job, pipeline.ETL_DIRECT_SQL),
    "csv_round_trip": (pipeline.csv_round_trip, pipeline.CSV_ROUND_TRIP_SQL),
    "partition_by_year": (pipeline.partition_by_year_job, pipeline.PARTITION_BY_YEAR_SQL),
    "cluster_by_columns": (pipeline.cluster_by_columns_job, pipeline.CLUSTER_BY_COLUMNS_SQL),
    "read_appointment_range": (pipeline.read_appointment_range_job, pipeline.READ_APPOINTMENT_RANGE_SQL),
    "publish_with_quarantine": (pipeline.publish_with_quarantine_job, pipeline.PUBLISH_WITH_QUARANTINE_SQL),
    "etl_and_publish": (pipeline.etl_and_publish_job, pipeline.ETL_AND_PUBLISH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_checking_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), sql, sf01)


def test_approximate_reports_within_bounds(spark, sf01):
    from tests.compare import duck_rows

    approx = {r.location: r.approx_officers for r in reports.approx_distinct_officers_by_location(spark, sf01).collect()}
    _, exact = duck_rows(f"WITH published AS ({published.PUBLISHED_ROWS_SQL}) SELECT location, COUNT(DISTINCT id) FROM published GROUP BY 1", sf01)
    assert set(approx) == {r[0] for r in exact}
    assert all(abs(approx[loc] - n) <= 0.05 * n for loc, n in exact)
    quart = reports.approx_age_quantiles_by_pay_level(spark, sf01).collect()
    assert quart and all(r.p25 <= r.p50 <= r.p75 for r in quart)


def test_sample_is_subset_with_expected_size(spark, sf01):
    rows = published.published_rows(spark, sf01)
    sample = reports.sample_officers_by_cadre(spark, sf01)
    assert sample.exceptAll(rows).count() == 0
    n = rows.count()
    assert abs(sample.count() - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, reports.sample_officers_by_cadre(spark, sf01).collect()))


def test_drift_matches_sql_to_the_ninth_decimal(spark, sf01):
    found = evidence.extract_drift(spark, sf01)
    assert_same(found.withColumn("drift", F.round("drift", 9)), evidence.EXTRACT_DRIFT_SQL, sf01)


def test_each_value_of_the_laid_out_columns_lies_in_few_files(spark, sf01):
    stored = pipeline.multi_column_layout_job(spark, sf01)
    rows = published.published_rows(spark, sf01)
    assert stored.drop("stored_file").exceptAll(rows).count() == 0 and stored.count() == rows.count()
    held = stored.select("stored_file", "pay_level", "cadre", "location").toPandas()
    assert held.stored_file.nunique() >= 64
    for column in ("pay_level", "cadre", "location"):
        ranges = held.dropna(subset=[column]).groupby("stored_file")[column].agg(["min", "max"])
        for value, share in (held[column].value_counts() / len(held)).items():
            assert ((ranges["min"] <= value) & (ranges["max"] >= value)).sum() / held.stored_file.nunique() <= share + 0.5, (column, value)
