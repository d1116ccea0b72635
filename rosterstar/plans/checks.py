"""Data-quality jobs over the source tables under a root folder.

Each job is a function of (spark, root) returning a DataFrame; the checking
SQL beside it states the same result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.operators import quality as Q
from rosterstar.operators.dependencies import find_dependencies
from rosterstar.operators.linkage import link_person_records as link_records
from rosterstar.operators.schema import RequiredColumnsError, enforce_required, rename_positional
from rosterstar.operators.similar_names import similar_records
from rosterstar.operators.star import denormalize_star, drop_keys, join_on_keys, join_using
from rosterstar.plans.published import WIDE_ROWS_SQL
from rosterstar.session import scratch_dir
from rosterstar.sinks.datasets import publish_parquet, read_parquet
from rosterstar.sources.tables import FileTableSource, load_star_files, spread_if_few_partitions
from rosterstar.specs import OFFICER_COLUMNS, REQUIRED_COLUMNS, STAR_DIMENSIONS


def _officers(spark: SparkSession, root: str) -> DataFrame:
    return spread_if_few_partitions(FileTableSource(root).table(spark, "officers"))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which one or two columns of the officer snapshot determine others, so that entries breaking a rule can be found."""
    return find_dependencies(_officers(spark, root))


def date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Officer ids with placeholder or impossible dates, one row per (id, kind)."""
    return Q.date_anomalies(_officers(spark, root))


DATE_ANOMALIES_SQL = """
SELECT DISTINCT id, kind FROM (
  SELECT id, 'sentinel_birth' AS kind FROM officers WHERE date_of_birth = DATE '1900-01-01'
  UNION ALL SELECT id, 'sentinel_wef' FROM officers WHERE wef_date = DATE '9999-12-31'
  UNION ALL SELECT id, 'born_after_appointment' FROM officers WHERE date_of_birth > date_of_appointment
  UNION ALL SELECT id, 'wef_before_appointment' FROM officers WHERE wef_date < date_of_appointment
) k
"""


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count, distinct values, min and max (as text) of every officers column."""
    return Q.column_profile(_officers(spark, root))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values, "
    f"CAST(MIN({c}) AS VARCHAR) AS min_value, CAST(MAX({c}) AS VARCHAR) AS max_value FROM officers"
    for c in OFFICER_COLUMNS
)


def officer_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Officer rows repeated exactly, with how often each occurs."""
    return Q.duplicate_rows(_officers(spark, root))


_ALL_OFFICER_COLUMNS = ", ".join(OFFICER_COLUMNS)
OFFICER_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL_OFFICER_COLUMNS}, COUNT(*) AS occurrences FROM officers GROUP BY ALL HAVING COUNT(*) >= 2
"""


def officer_conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Ids with two or more different rows and the columns in which the rows differ."""
    return Q.conflicting_versions(_officers(spark, root), "id")


_DIFF_TESTS = ",\n      ".join(
    f"CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in OFFICER_COLUMNS[1:]
)
OFFICER_CONFLICTING_VERSIONS_SQL = f"""
SELECT id, COUNT(*) AS versions,
  list_filter([
      {_DIFF_TESTS}
  ], lambda x: x IS NOT NULL) AS differing_columns
FROM (SELECT DISTINCT * FROM officers) d
GROUP BY id HAVING COUNT(*) >= 2
"""


def dropped_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Officer rows the star join drops, with the first failing code in join order."""
    star = load_star_files(spark, root)
    return Q.dropped_fact_rows(star.fact, star.dims)


_FIRST_FAILURE = "\n".join(
    f"    WHEN o.{d.key} IS NULL THEN '{d.key}|null' WHEN o.{d.key} NOT IN (SELECT {d.key} FROM {d.table}) THEN '{d.key}|unmatched'"
    for d in STAR_DIMENSIONS
)
DROPPED_FACT_ROWS_SQL = f"""
SELECT id, split_part(f, '|', 1) AS failed_code, split_part(f, '|', 2) AS problem FROM (
  SELECT o.id, CASE
{_FIRST_FAILURE}
  END AS f FROM officers o
) t WHERE f IS NOT NULL
"""


def dimension_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per code column: null, unmatched and matched officer rows and distinct unmatched values."""
    star = load_star_files(spark, root)
    return Q.dimension_key_coverage(star.fact, star.dims)


DIMENSION_KEY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.key}' AS code_column,
  SUM(CASE WHEN o.{d.key} IS NULL THEN 1 ELSE 0 END) AS null_rows,
  SUM(CASE WHEN o.{d.key} IS NOT NULL AND k.{d.key} IS NULL THEN 1 ELSE 0 END) AS unmatched_rows,
  SUM(CASE WHEN k.{d.key} IS NOT NULL THEN 1 ELSE 0 END) AS matched_rows,
  COUNT(DISTINCT CASE WHEN o.{d.key} IS NOT NULL AND k.{d.key} IS NULL THEN o.{d.key} END) AS unmatched_values
FROM officers o LEFT JOIN (SELECT DISTINCT {d.key} FROM {d.table}) k ON o.{d.key} = k.{d.key}"""
    for d in STAR_DIMENSIONS
)


def dimension_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys that occur in more than one row of their lookup."""
    return Q.dimension_duplicate_keys(load_star_files(spark, root).dims)


DIMENSION_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.table}' AS lookup, CAST({d.key} AS BIGINT) AS key_value, COUNT(*) AS occurrences "
    f"FROM {d.table} WHERE {d.key} IS NOT NULL GROUP BY {d.key} HAVING COUNT(*) >= 2"
    for d in STAR_DIMENSIONS
)


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lookup labels that differ from another key's label only in case or white space."""
    return Q.label_variants(load_star_files(spark, root).dims)


def unused_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    """Lookup rows whose key no officer row uses."""
    star = load_star_files(spark, root)
    return Q.unused_lookup_codes(star.fact, star.dims)


UNUSED_LOOKUP_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.table}' AS lookup, CAST({d.key} AS BIGINT) AS key_value, {d.label} AS label FROM {d.table} "
    f"WHERE {d.key} NOT IN (SELECT {d.key} FROM officers WHERE {d.key} IS NOT NULL)"
    for d in STAR_DIMENSIONS
)


def deduplicate_officers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the officer snapshot without exact repeats and return the written table.

    Differing versions of an id are all kept. ``out`` is the dataset root
    (default: a fresh folder under the checkpoint directory).
    """
    out = out or scratch_dir(spark, "deduplicated_officers")
    publish_parquet(Q.deduplicate(_officers(spark, root)), out)
    return read_parquet(spark, out)


DEDUPLICATE_OFFICERS_SQL = "SELECT DISTINCT * FROM officers"


# -- star-join building blocks ---------------------------------------------------------------


def join_using_dept(spark: SparkSession, root: str) -> DataFrame:
    """Officers joined to departments on the shared ``dept_id`` column (key kept once, first)."""
    src = FileTableSource(root)
    return join_using(src.table(spark, "officers"), src.table(spark, "dept_info"), "dept_id")


JOIN_USING_SQL = """
SELECT CAST(o.dept_id AS BIGINT) AS dept_id, o.id, o.name, o.gender, o.date_of_birth, o.date_of_appointment, o.job_status,
       o.wef_date, o.qual_id, o.dom_id, o.source_id, o.cadre_id, o.post_id, o.loc_id, o.level_id, d.dept_type
FROM officers o JOIN dept_info d ON o.dept_id = d.dept_id
"""


def join_on_keys_pay_level(spark: SparkSession, root: str) -> DataFrame:
    """Officers joined to pay levels on ``level_id`` equality, both keys kept."""
    src = FileTableSource(root)
    officers = src.table(spark, "officers")
    levels = src.table(spark, "pay_level_info").withColumnRenamed("level_id", "dim_level_id")
    return join_on_keys(officers, levels, "level_id", "dim_level_id")


JOIN_ON_KEYS_SQL = """
SELECT o.*, p.level_id AS dim_level_id, p.pay_level FROM officers o JOIN pay_level_info p ON o.level_id = p.level_id
"""


def drop_keys_location(spark: SparkSession, root: str) -> DataFrame:
    """Officers joined to locations by an expression join, then both ``loc_id`` copies dropped."""
    src = FileTableSource(root)
    officers, locations = src.table(spark, "officers"), src.table(spark, "location_info")
    return drop_keys(join_on_keys(officers, locations, "loc_id", "loc_id"), ["loc_id"])


DROP_KEYS_SQL = """
SELECT o.id, o.name, o.gender, o.date_of_birth, o.date_of_appointment, o.job_status, o.wef_date, o.qual_id, o.dom_id,
       o.source_id, o.cadre_id, o.post_id, o.dept_id, o.level_id, l.location
FROM officers o JOIN location_info l ON o.loc_id = l.loc_id
"""


def rename_location_columns(spark: SparkSession, root: str) -> DataFrame:
    """The location lookup with its columns renamed by position to ``code`` and ``label``."""
    return rename_positional(FileTableSource(root).table(spark, "location_info"), ["code", "label"])


RENAME_POSITIONAL_SQL = "SELECT loc_id AS code, location AS label FROM location_info"


def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null count of each REQUIRED column as the check of the wide rows reports it (empty strings are not null)."""
    star = load_star_files(spark, root)
    counts = dict.fromkeys(REQUIRED_COLUMNS, 0)
    try:
        enforce_required(denormalize_star(star.fact, star.dims), REQUIRED_COLUMNS)
    except RequiredColumnsError as error:
        counts = error.null_counts
    return spark.createDataFrame(list(counts.items()), "column_name string, nulls bigint")


ENFORCE_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS nulls FROM ({WIDE_ROWS_SQL}) w" for c in REQUIRED_COLUMNS
)


LABEL_VARIANTS_SQL = "WITH lk AS (" + "\nUNION ALL\n".join(
    f"SELECT '{d.table}' AS lookup, CAST({d.key} AS BIGINT) AS key_value, {d.label} AS label, "
    f"lower(trim(regexp_replace({d.label}, '\\s+', ' ', 'g'))) AS normal_form FROM {d.table}"
    for d in STAR_DIMENSIONS
) + """)
SELECT lookup, key_value, label, normal_form FROM lk
WHERE (lookup, normal_form) IN (SELECT lookup, normal_form FROM lk GROUP BY 1, 2 HAVING COUNT(DISTINCT key_value) > 1)
"""


def link_person_records(spark: SparkSession, root: str) -> DataFrame:
    """Officer ids grouped into persons by shared normal name and birth or appointment date."""
    return link_records(_officers(spark, root))


def similar_officer_names(officers: DataFrame) -> DataFrame:
    """Officers who may be registered twice under a misspelt name: same birth date, names one or two letters apart."""
    born = F.col("date_of_birth")
    return similar_records(officers, F.when(born != F.lit(Q.SENTINEL_BIRTH).cast("date"), born))
