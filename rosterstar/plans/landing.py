"""Jobs over landed officer extract lines: validation, quarantine, typing and history.

Line parsing is a narrow projection (see :mod:`rosterstar.sources.landing`).
Per-officer work (latest record, posting periods) groups by officer id; an
officer appears at most once or twice per extract file, so those groups grow
with the number of extracts, not with the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.operators.star import denormalize_star
from rosterstar.session import scratch_dir
from rosterstar.sinks.csv import read_with_empty_texts, write_csv
from rosterstar.sinks.datasets import publish_parquet, read_parquet
from rosterstar.sources.landing import classify_lines, extract_date, invalid_lines, spread_lines, valid_records
from rosterstar.sources.tables import FileTableSource, load_star_files
from rosterstar.specs import LABEL_COLUMNS, OFFICER_ATTRIBUTES, OFFICER_COLUMNS


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread_lines(FileTableSource(root).table(spark, "landing_lines"))


# Checking SQL: every landed line classified and typed (DuckDB dialect).
CLASSIFIED_LINES_SQL = r"""
WITH l AS (
  SELECT file, line_no, landed_at, line, regexp_replace(line, '\r$', '') AS t FROM landing_lines
), s AS (
  SELECT *, list_transform(
      regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END
    ) AS raw
  FROM l
), f AS (
  SELECT file, line_no, landed_at, line, t, len(raw) AS n,
    NULLIF(raw[1], '') AS f_id, NULLIF(raw[2], '') AS f_name, NULLIF(raw[3], '') AS f_gender,
    NULLIF(raw[4], '') AS f_dob, NULLIF(raw[5], '') AS f_doa, NULLIF(raw[6], '') AS f_status, NULLIF(raw[7], '') AS f_wef,
    NULLIF(raw[8], '') AS f_qual, NULLIF(raw[9], '') AS f_dom, NULLIF(raw[10], '') AS f_source, NULLIF(raw[11], '') AS f_cadre,
    NULLIF(raw[12], '') AS f_post, NULLIF(raw[13], '') AS f_dept, NULLIF(raw[14], '') AS f_loc, NULLIF(raw[15], '') AS f_level
  FROM s
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(f_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_id, '\.0$', '') AS BIGINT) END AS id,
    f_name AS name, f_gender AS gender,
    CASE WHEN regexp_full_match(f_dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_dob AS DATE) END AS date_of_birth,
    CASE WHEN regexp_full_match(f_doa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_doa AS DATE) END AS date_of_appointment,
    f_status AS job_status,
    CASE WHEN regexp_full_match(f_wef, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_wef AS DATE) END AS wef_date,
    CASE WHEN regexp_full_match(f_qual, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_qual, '\.0$', '') AS INTEGER) END AS qual_id,
    CASE WHEN regexp_full_match(f_dom, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_dom, '\.0$', '') AS INTEGER) END AS dom_id,
    CASE WHEN regexp_full_match(f_source, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_source, '\.0$', '') AS INTEGER) END AS source_id,
    CASE WHEN regexp_full_match(f_cadre, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_cadre, '\.0$', '') AS INTEGER) END AS cadre_id,
    CASE WHEN regexp_full_match(f_post, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_post, '\.0$', '') AS INTEGER) END AS post_id,
    CASE WHEN regexp_full_match(f_dept, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_dept, '\.0$', '') AS INTEGER) END AS dept_id,
    CASE WHEN regexp_full_match(f_loc, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_loc, '\.0$', '') AS INTEGER) END AS loc_id,
    CASE WHEN regexp_full_match(f_level, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_level, '\.0$', '') AS INTEGER) END AS level_id
  FROM f
), k AS (
  SELECT *,
    CASE WHEN line_no = 1 OR t = '' THEN NULL
         WHEN n <> 15 THEN 'field_count'
         WHEN (f_id IS NOT NULL AND id IS NULL) OR (f_qual IS NOT NULL AND qual_id IS NULL)
           OR (f_dom IS NOT NULL AND dom_id IS NULL) OR (f_source IS NOT NULL AND source_id IS NULL)
           OR (f_cadre IS NOT NULL AND cadre_id IS NULL) OR (f_post IS NOT NULL AND post_id IS NULL)
           OR (f_dept IS NOT NULL AND dept_id IS NULL) OR (f_loc IS NOT NULL AND loc_id IS NULL)
           OR (f_level IS NOT NULL AND level_id IS NULL) THEN 'bad_integer'
         WHEN (f_dob IS NOT NULL AND date_of_birth IS NULL) OR (f_doa IS NOT NULL AND date_of_appointment IS NULL)
           OR (f_wef IS NOT NULL AND wef_date IS NULL) THEN 'bad_date'
    END AS reason
  FROM c
)
SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN t = '' THEN 'blank' WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS kind
FROM k
"""

_OFFICER_LIST = ", ".join(OFFICER_COLUMNS)
VALID_RECORDS_SQL = f"SELECT {_OFFICER_LIST}, file, line_no, landed_at FROM ({CLASSIFIED_LINES_SQL}) x WHERE kind = 'valid'"


def validate_landing_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Lines that cannot be loaded, with the reason; they are written to a quarantine dataset.

    Returns (file, line_no, reason) read back from the quarantine.
    """
    quarantine = quarantine or scratch_dir(spark, "landing_quarantine")
    publish_parquet(invalid_lines(landing_lines(spark, root)), quarantine)
    return read_parquet(spark, quarantine).select("file", "line_no", "reason")


VALIDATE_LANDING_LINES_SQL = f"SELECT file, line_no, reason FROM ({CLASSIFIED_LINES_SQL}) x WHERE kind = 'invalid'"


def parse_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed records typed as officers, with the file, line and landing time they came from."""
    return valid_records(landing_lines(spark, root))


PARSE_LANDING_LINES_SQL = VALID_RECORDS_SQL


def quarantine_summary_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: all lines, valid records, lines to quarantine, and whether the header is exact."""
    c = classify_lines(landing_lines(spark, root))
    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("kind") == "valid").cast("bigint")).alias("valid_records"),
        F.sum((F.col("kind") == "invalid").cast("bigint")).alias("invalid_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("header_ok"))), F.lit(False)).alias("header_ok"),
    )


QUARANTINE_SUMMARY_BY_FILE_SQL = f"""
SELECT file, COUNT(*) AS lines, SUM(CASE WHEN kind = 'valid' THEN 1 ELSE 0 END) AS valid_records,
       SUM(CASE WHEN kind = 'invalid' THEN 1 ELSE 0 END) AS invalid_lines,
       COALESCE(BOOL_OR(line_no = 1 AND t = '{",".join(OFFICER_COLUMNS)}'), false) AS header_ok
FROM ({CLASSIFIED_LINES_SQL}) x GROUP BY file
"""


def late_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract files that landed on a later UTC day than their extract date, and by how many days."""
    files = landing_lines(spark, root).groupBy("file").agg(F.min("landed_at").alias("landed_at"))
    ed = extract_date(F.col("file"))
    # Calendar day in UTC, whatever the session time zone: whole days since the epoch.
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int"))
    out = files.select("file", ed.alias("extract_date"), "landed_at", F.datediff(landed_day, ed).cast("int").alias("days_late"))
    return out.where(F.col("days_late") >= 1)


LATE_FILES_REPORT_SQL = r"""
SELECT file, extract_date, landed_at, CAST(CAST(timezone('UTC', landed_at) AS DATE) - extract_date AS INTEGER) AS days_late
FROM (SELECT file, MIN(landed_at) AS landed_at,
             CAST(regexp_extract(file, 'extract_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS extract_date
      FROM landing_lines GROUP BY file) f
WHERE CAST(timezone('UTC', landed_at) AS DATE) - extract_date >= 1
"""


def file_admission(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each landed file with what its sender declared: file, landed_lines, declared_lines, status.

    The declared checksum is the sum of the CRC-32 of each line's bytes, so lines may be counted in any order and a large
    file by many tasks. Of several declarations of one file the greatest counts.
    """
    checksum = F.sum(F.crc32(F.coalesce("line", F.lit("")).cast("binary")))
    landed = lines.where("file is not null").groupBy("file").agg(F.count("*").alias("landed_lines"), checksum.alias("landed_crc"))
    declared = manifest.where("file is not null").groupBy("file").agg(F.max(F.struct("line_count", "crc_total")).alias("declared"))
    status = (
        F.when(F.col("declared").isNull(), "undeclared")
        .when(F.col("landed_lines").isNull(), "missing")
        .when(F.col("landed_lines") < F.col("declared.line_count"), "truncated")
        .when((F.col("landed_lines") == F.col("declared.line_count")) & (F.col("landed_crc") == F.col("declared.crc_total")), "complete")
        .otherwise("altered")
    )
    return landed.join(declared, "file", "full_outer").select(
        "file", F.coalesce("landed_lines", F.lit(0)).cast("bigint").alias("landed_lines"), F.col("declared.line_count").cast("bigint").alias("declared_lines"), status.alias("status"))


def admit_landed_files(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Load only files that arrived whole.

    Valid records of complete files go to `<zone>/officers`, all lines of other landed files to `<zone>/quarantine`.
    Returns each file's status, read back from `<zone>/files`.
    """
    zone = zone or scratch_dir(spark, "admitted")
    lines = landing_lines(spark, root)
    publish_parquet(file_admission(lines, FileTableSource(root).table(spark, "landing_manifest")), f"{zone}/files")
    files = read_parquet(spark, f"{zone}/files")
    complete = files.where("status = 'complete'").select("file")
    publish_parquet(valid_records(lines.join(complete, "file", "left_semi")), f"{zone}/officers")
    publish_parquet(lines.join(complete, "file", "left_anti"), f"{zone}/quarantine")
    return files


def transform_landing_records(lines: DataFrame, dims) -> DataFrame:
    """Valid records joined to the lookups: wide columns plus the record's file and line."""
    records = valid_records(lines).drop("landed_at")
    wide = denormalize_star(records, dims)
    return wide.select(*OFFICER_ATTRIBUTES, *LABEL_COLUMNS, "file", "line_no")


def transform_landing_files(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """The transform stage over landed extract files.

    Invalid lines go to ``<zone>/quarantine`` with file and line number; the
    joined rows go to the processed zone as CSV, from which they are returned.
    """
    zone = zone or scratch_dir(spark, "transform_landing")
    lines = landing_lines(spark, root)
    star = load_star_files(spark, root)
    publish_parquet(invalid_lines(lines), f"{zone}/quarantine")
    joined = transform_landing_records(lines, star.dims)
    written = write_csv(joined, f"{zone}/processed/officers", keep_empty=True)
    return read_with_empty_texts(spark, written, joined.schema)


TRANSFORM_LANDING_FILES_SQL = f"""
SELECT v.id, v.name, v.gender, v.date_of_birth, v.date_of_appointment, v.job_status, v.wef_date,
       q.qual_type, s.source, p.post_type, d.dept_type, dm.domicile, c.cadre, l.location, pl.pay_level, v.file, v.line_no
FROM ({VALID_RECORDS_SQL}) v
JOIN qual_info q ON v.qual_id = q.qual_id JOIN source_info s ON v.source_id = s.source_id
JOIN post_info p ON v.post_id = p.post_id JOIN dept_info d ON v.dept_id = d.dept_id
JOIN domicile_info dm ON v.dom_id = dm.dom_id JOIN cadre_info c ON v.cadre_id = c.cadre_id
JOIN location_info l ON v.loc_id = l.loc_id JOIN pay_level_info pl ON v.level_id = pl.level_id
"""

POSTING_COLUMNS = ["post_id", "dept_id", "loc_id", "level_id", "job_status"]


def posting_history(records: DataFrame) -> DataFrame:
    """Merge each officer's consecutive records with the same posting into periods.

    Records are ordered per id by extract date, landing time, file and line;
    a period runs from the extract date of its first record to that of the
    next period's first record (null for the last).
    """
    recs = records.where(F.col("id").isNotNull()).withColumn("__ed", extract_date(F.col("file")))
    order = Window.partitionBy("id").orderBy("__ed", "landed_at", "file", "line_no")
    same = None
    for c in POSTING_COLUMNS:
        eq = F.col(c).eqNullSafe(F.lag(c).over(order))
        same = eq if same is None else same & eq
    starts = F.when(F.lag("line_no").over(order).isNull() | ~same, 1).otherwise(0)
    marked = recs.withColumn("__start", starts).withColumn(
        "__period", F.sum("__start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    periods = marked.groupBy("id", "__period").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in POSTING_COLUMNS], F.min("__ed").alias("valid_from")
    )
    nxt = Window.partitionBy("id").orderBy("__period")
    return periods.select("id", *POSTING_COLUMNS, "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"))


def posting_history_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Each officer's posting history from the weekly extracts, one row per unchanged period."""
    return posting_history(valid_records(landing_lines(spark, root)))


POSTING_HISTORY_FROM_EXTRACTS_SQL = f"""
WITH e AS (
  SELECT *, CAST(regexp_extract(file, 'extract_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS ed
  FROM ({VALID_RECORDS_SQL}) v WHERE id IS NOT NULL
), o AS (
  SELECT *, CASE WHEN row_number() OVER w > 1
      AND post_id IS NOT DISTINCT FROM lag(post_id) OVER w AND dept_id IS NOT DISTINCT FROM lag(dept_id) OVER w
      AND loc_id IS NOT DISTINCT FROM lag(loc_id) OVER w AND level_id IS NOT DISTINCT FROM lag(level_id) OVER w
      AND job_status IS NOT DISTINCT FROM lag(job_status) OVER w THEN 0 ELSE 1 END AS chg
  FROM e WINDOW w AS (PARTITION BY id ORDER BY ed, landed_at, file, line_no)
), p AS (
  SELECT *, SUM(chg) OVER (PARTITION BY id ORDER BY ed, landed_at, file, line_no ROWS UNBOUNDED PRECEDING) AS pid FROM o
), g AS (
  SELECT id, pid, post_id, dept_id, loc_id, level_id, job_status, MIN(ed) AS valid_from
  FROM p GROUP BY id, pid, post_id, dept_id, loc_id, level_id, job_status
)
SELECT id, post_id, dept_id, loc_id, level_id, job_status, valid_from,
       LEAD(valid_from) OVER (PARTITION BY id ORDER BY pid) AS valid_to
FROM g
"""


# -- snapshot against extracts ------------------------------------------------------------------


def latest_records(records: DataFrame) -> DataFrame:
    """Per id, the valid record with the greatest (landed_at, file, line_no); null ids ignored.

    The max over a struct has a map-side partial step, so even an id with very
    many records is reduced in parallel.
    """
    rest = [c for c in OFFICER_COLUMNS if c != "id"]
    best = F.max(F.struct("landed_at", "file", "line_no", *rest)).alias("__best")
    return records.where(F.col("id").isNotNull()).groupBy("id").agg(best).select("id", *[F.col(f"__best.{c}").alias(c) for c in rest])


def reconcile_extract_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Classify every officer id: only in the snapshot, only in the extracts, same, or different.

    Equal rows of both sides meet in one grouping by all columns; a second one by id sees whether any row has both.
    """
    officers = FileTableSource(root).table(spark, "officers").select(*OFFICER_COLUMNS, F.lit(True).alias("stored"), F.lit(False).alias("landed"))
    latest = latest_records(valid_records(landing_lines(spark, root))).select(*OFFICER_COLUMNS, F.lit(False).alias("stored"), F.lit(True).alias("landed"))
    rows = officers.unionByName(latest).groupBy(*OFFICER_COLUMNS).agg(F.max("stored").alias("stored"), F.max("landed").alias("landed"))
    status = (
        F.when(F.max(F.col("stored") & F.col("landed")), "same")
        .when(~F.max("landed"), "only_snapshot")
        .when(~F.max("stored"), "only_extract")
        .otherwise("different")
    )
    return rows.groupBy("id").agg(status.alias("status"))


def _latest_sql() -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file DESC, line_no DESC) AS rn
  FROM ({VALID_RECORDS_SQL}) v WHERE id IS NOT NULL) r WHERE rn = 1
"""


_NULL_SAFE_EQ = " AND ".join(f"l.{c} IS NOT DISTINCT FROM o.{c}" for c in OFFICER_COLUMNS)
RECONCILE_EXTRACT_WITH_SOURCE_SQL = f"""
WITH latest AS ({_latest_sql()}),
ids AS (SELECT id FROM officers UNION SELECT id FROM latest)
SELECT ids.id,
  CASE WHEN ids.id NOT IN (SELECT id FROM latest) THEN 'only_snapshot'
       WHEN ids.id NOT IN (SELECT id FROM officers) THEN 'only_extract'
       WHEN EXISTS (SELECT 1 FROM latest l JOIN officers o ON {_NULL_SAFE_EQ} WHERE l.id = ids.id) THEN 'same'
       ELSE 'different' END AS status
FROM ids
"""


def upsert_latest(officers: DataFrame, records: DataFrame) -> DataFrame:
    """One current row per id: its latest valid record if any, else its snapshot row.

    Among an id's distinct snapshot rows the one with the latest ``wef_date``,
    then greatest ``post_id``, then greatest ``job_status`` (nulls lowest) wins;
    the remaining columns break any further tie deterministically.
    """
    latest = latest_records(records)
    order = ["wef_date", "post_id", "job_status"] + [c for c in OFFICER_COLUMNS if c not in ("id", "wef_date", "post_id", "job_status")]
    best = officers.groupBy("id").agg(F.max(F.struct(*order)).alias("__b")).select(
        "id", *[F.col(f"__b.{c}").alias(c) for c in order]
    )
    kept = best.join(latest.select("id"), "id", "left_anti")
    return latest.select(*OFFICER_COLUMNS).unionByName(kept.select(*OFFICER_COLUMNS))


def upsert_latest_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed extract records into the officer snapshot by id and write the merged table."""
    out = out or scratch_dir(spark, "merged_officers")
    officers = FileTableSource(root).table(spark, "officers")
    merged = upsert_latest(officers, valid_records(landing_lines(spark, root)))
    publish_parquet(merged, out)
    return read_parquet(spark, out)


UPSERT_LATEST_EXTRACT_SQL = f"""
WITH latest AS ({_latest_sql()}),
snap AS (
  SELECT {_OFFICER_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY wef_date DESC NULLS LAST, post_id DESC NULLS LAST,
                                 job_status DESC NULLS LAST, name DESC NULLS LAST, gender DESC NULLS LAST,
                                 date_of_birth DESC NULLS LAST, date_of_appointment DESC NULLS LAST,
                                 qual_id DESC NULLS LAST, dom_id DESC NULLS LAST, source_id DESC NULLS LAST,
                                 cadre_id DESC NULLS LAST, dept_id DESC NULLS LAST, loc_id DESC NULLS LAST,
                                 level_id DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM officers) d) r WHERE rn = 1 AND id NOT IN (SELECT id FROM latest)
)
SELECT {_OFFICER_LIST} FROM latest UNION ALL SELECT * FROM snap
"""
