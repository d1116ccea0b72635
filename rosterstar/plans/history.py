"""Jobs that follow officers over time: type-2 history, transfers and month-end headcounts.

Work per officer uses windows over the officer's own rows, which grow with the number of extracts and not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.functions.text import strings_empty_as_null
from rosterstar.operators.asof import as_of_join
from rosterstar.operators.quality import SENTINEL_WEF
from rosterstar.operators.star import denormalize_star, label_records
from rosterstar.plans.landing import TRANSFORM_LANDING_FILES_SQL, VALID_RECORDS_SQL, landing_lines
from rosterstar.plans.published import PUBLISHED_ROWS_SQL, to_published
from rosterstar.session import scratch_dir
from rosterstar.sinks.datasets import publish_parquet, read_parquet
from rosterstar.sources.landing import extract_date, valid_records
from rosterstar.sources.tables import FileTableSource, load_star_files
from rosterstar.specs import LABEL_COLUMNS, OFFICER_ATTRIBUTES, REQUIRED_COLUMNS

WIDE_COLUMNS = [*OFFICER_ATTRIBUTES, *LABEL_COLUMNS]
_ARRIVAL = ["landed_at", "file", "line_no"]


def officer_versions(snapshot: DataFrame, landed: DataFrame) -> DataFrame:
    """Type-2 history of published rows; landed ones also carry landed_at, file and line_no.

    A version holds from its effective date (`wef_date`, or the appointment where that is unknown) until the next one's.
    On the same date, snapshot rows come before landed ones. Repeats of the version before start no new one.
    """
    rows = snapshot.select(*WIDE_COLUMNS, F.lit(False).alias("landed")).unionByName(
        landed.select(*WIDE_COLUMNS, *_ARRIVAL, F.lit(True).alias("landed")), allowMissingColumns=True)
    known = F.when(F.col("wef_date") != F.lit(SENTINEL_WEF).cast("date"), F.col("wef_date"))
    rows = rows.withColumn("valid_from", F.coalesce(known, "date_of_appointment"))
    order = Window.partitionBy("id").orderBy("valid_from", "landed", *_ARRIVAL, *[c for c in WIDE_COLUMNS if c != "id"])
    same = F.struct(*WIDE_COLUMNS)
    changed = rows.withColumn("repeated", same.eqNullSafe(F.lag(same).over(order))).where("not repeated")
    return changed.select("id", F.row_number().over(order).alias("version"), *[c for c in WIDE_COLUMNS if c != "id"],
                          "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def officer_history_scd2(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of each officer's published row, from snapshot and landed extracts, and read it back."""
    out = out or scratch_dir(spark, "officer_history")
    star = load_star_files(spark, root)
    landed = denormalize_star(valid_records(landing_lines(spark, root)), star.dims).select(*WIDE_COLUMNS, *_ARRIVAL)
    publish_parquet(officer_versions(to_published(denormalize_star(star.fact, star.dims)), to_published(landed)), out)
    return read_parquet(spark, out)


_TEXTS = {"name", "gender", "job_status", *LABEL_COLUMNS}
_FILLED = ", ".join(f"NULLIF(t.{c}, '') AS {c}" if c in _TEXTS else f"t.{c}" for c in WIDE_COLUMNS)
_WIDE = ", ".join(WIDE_COLUMNS)
_NULLS_FIRST = ", ".join(f"{c} NULLS FIRST" for c in WIDE_COLUMNS)
OFFICER_HISTORY_SQL = f"""
WITH landed AS (
  SELECT {_FILLED}, t.file, t.line_no, a.landed_at FROM ({TRANSFORM_LANDING_FILES_SQL}) t
  JOIN (SELECT file, line_no, landed_at FROM landing_lines) a ON a.file = t.file AND a.line_no = t.line_no
), versions AS (
  SELECT {_WIDE}, 0 AS landed, NULL AS landed_at, NULL AS file, NULL AS line_no FROM ({PUBLISHED_ROWS_SQL}) p
  UNION ALL
  SELECT {_WIDE}, 1, landed_at, file, line_no FROM landed WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)}
), dated AS (
  SELECT *, CASE WHEN wef_date IS NULL OR wef_date = DATE '9999-12-31' THEN date_of_appointment ELSE wef_date END AS valid_from
  FROM versions
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY valid_from, landed, landed_at, file, line_no, {_NULLS_FIRST}) AS place FROM dated
), kept AS (
  SELECT n.* FROM numbered n LEFT JOIN numbered b ON b.id = n.id AND b.place = n.place - 1
  WHERE b.id IS NULL OR NOT ({" AND ".join(f"n.{c} IS NOT DISTINCT FROM b.{c}" for c in WIDE_COLUMNS)})
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(c for c in WIDE_COLUMNS if c != "id")},
       valid_from, lead(valid_from) OVER w AS valid_to
FROM kept WINDOW w AS (PARTITION BY id ORDER BY place)
"""


def compare_with_history(records: DataFrame, history: DataFrame) -> DataFrame:
    """Each labelled record beside the version of its officer that held on its extract date.

    ``changed`` names the columns in which they differ, in the history's order; it is null where no version held yet.
    """
    matched = as_of_join(records, history, "id", "extract_date", "valid_from", "version")
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in WIDE_COLUMNS]))
    return matched.select("file", "line_no", "id", "extract_date", "held.version", "held.valid_from", F.when(F.col("held").isNotNull(), differs).alias("changed"))


def records_against_history(spark: SparkSession, root: str) -> DataFrame:
    """Set every landed record beside the history, to find records that are backdated or were overtaken."""
    history = officer_history_scd2(spark, root)
    records = valid_records(landing_lines(spark, root)).where("id is not null").withColumn("extract_date", extract_date(F.col("file")))
    return compare_with_history(strings_empty_as_null(label_records(records, load_star_files(spark, root).dims)), history)


_CHANGED = ", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM h.{c} THEN '{c}' END" for c in WIDE_COLUMNS)
RECORDS_AGAINST_HISTORY_SQL = f"""
WITH history AS ({OFFICER_HISTORY_SQL}), records AS (
  SELECT v.file, v.line_no, {", ".join(f"v.{c}" for c in OFFICER_ATTRIBUTES)}, {", ".join(f"NULLIF({c}, '') AS {c}" for c in LABEL_COLUMNS)},
    CAST(regexp_extract(v.file, 'extract_date=([0-9-]+)', 1) AS DATE) AS extract_date
  FROM ({VALID_RECORDS_SQL}) v LEFT JOIN qual_info USING (qual_id) LEFT JOIN source_info USING (source_id) LEFT JOIN post_info USING (post_id)
  LEFT JOIN dept_info USING (dept_id) LEFT JOIN domicile_info USING (dom_id) LEFT JOIN cadre_info USING (cadre_id)
  LEFT JOIN location_info USING (loc_id) LEFT JOIN pay_level_info USING (level_id) WHERE v.id IS NOT NULL
)
SELECT r.file, r.line_no, r.id, r.extract_date, h.version, h.valid_from,
  CASE WHEN h.id IS NOT NULL THEN list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed
FROM records r LEFT JOIN history h ON h.id = r.id AND h.valid_from <= r.extract_date AND (h.valid_to IS NULL OR h.valid_to > r.extract_date)
"""


def transfer_flows(history: DataFrame) -> DataFrame:
    """Moves per year between locations, from versions that held for at least a day."""
    held = history.where("valid_to is null or valid_to != valid_from")
    order = Window.partitionBy("id").orderBy("version")
    moves = held.select("valid_from", F.col("location").alias("to_location"), F.lag("location").over(order).alias("from_location"), F.lag("version").over(order).alias("before"))
    moves = moves.where("before is not null and not (from_location <=> to_location)")
    return moves.groupBy(F.year("valid_from").alias("transfer_year"), "from_location", "to_location").agg(F.count("*").alias("transfers"))


def transfer_flows_between_locations(spark: SparkSession, root: str) -> DataFrame:
    """How many officers moved from each location to each other one, per year."""
    return transfer_flows(officer_history_scd2(spark, root))


TRANSFER_FLOWS_SQL = f"""
WITH held AS (SELECT * FROM ({OFFICER_HISTORY_SQL}) h WHERE valid_to IS NULL OR valid_to <> valid_from),
placed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version) AS place FROM held)
SELECT CAST(year(b.valid_from) AS INTEGER) AS transfer_year, a.location AS from_location, b.location AS to_location, COUNT(*) AS transfers
FROM placed a JOIN placed b ON a.id = b.id AND b.place = a.place + 1
WHERE a.location IS DISTINCT FROM b.location GROUP BY ALL
"""


def headcount_by_location_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Officers posted at each location at every month-end that the extracts span.

    An officer's posting is that of the last landed record so far, or else of the latest snapshot row. Each posting adds
    one at its first month-end and takes one away at the next posting's, so months are only spelled out for locations.
    """
    tables = FileTableSource(root)
    records = valid_records(landing_lines(spark, root)).where("id is not null").withColumn("extracted", extract_date(F.col("file"))).where("extracted is not null")
    last = F.max(F.struct("extracted", *_ARRIVAL, "loc_id", "date_of_appointment")).alias("last")
    monthly = records.groupBy("id", F.last_day("extracted").alias("month")).agg(last).select("id", "month", "last.loc_id", "last.date_of_appointment")
    saved = scratch_dir(spark, "monthly_postings")
    publish_parquet(monthly, saved)
    monthly = read_parquet(spark, saved)
    first, final = (F.lit(day).cast("date") for day in monthly.agg(F.min("month"), F.max("month")).first())

    latest = F.max(F.struct("wef_date", "loc_id", "date_of_appointment")).alias("last")
    before = tables.table(spark, "officers").where("id is not null").groupBy("id").agg(latest).select("id", first.alias("month"), "last.loc_id", "last.date_of_appointment")
    postings = before.withColumn("landed", F.lit(False)).unionByName(monthly.withColumn("landed", F.lit(True)))
    until = F.lead("month").over(Window.partitionBy("id").orderBy("month", "landed"))
    # An officer counts from the first month-end on or after the appointment.
    since = F.greatest("month", F.last_day("date_of_appointment"))
    periods = postings.select("loc_id", since.alias("since"), until.alias("until")).where((F.col("since") <= final) & (F.col("until").isNull() | (F.col("since") < F.col("until"))))
    changes = periods.select("loc_id", F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.where("c.month is not null").groupBy("loc_id", "c.month").agg(F.sum("c.change").alias("change"))

    order = Window.partitionBy("loc_id").orderBy("month")
    counts = changes.select("loc_id", "month", F.sum("change").over(order).alias("officers"), F.lead("month").over(order).alias("next")).where("officers > 0")
    months = F.sequence(F.trunc("month", "month"), F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.trunc(final, "month")), F.expr("interval 1 month"))
    labels = tables.table(spark, "location_info").groupBy(F.col("loc_id").cast("bigint").alias("loc_id")).agg(F.min("location").alias("location"))
    spelled = counts.select(F.explode(months).alias("month"), F.col("loc_id").cast("bigint").alias("loc_id"), "officers")
    return spelled.join(labels, "loc_id").select(F.last_day("month").alias("month_end"), "loc_id", "location", "officers")


HEADCOUNT_BY_LOCATION_OVER_TIME_SQL = f"""
WITH records AS (
  SELECT *, CAST(regexp_extract(file, 'extract_date=([0-9-]+)', 1) AS DATE) AS extracted FROM ({VALID_RECORDS_SQL}) v WHERE id IS NOT NULL
), months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', MIN(extracted)), date_trunc('month', MAX(extracted)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM records
), landed AS (
  SELECT month_end, id, loc_id, date_of_appointment FROM months JOIN records ON extracted <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, id ORDER BY extracted DESC, landed_at DESC, file DESC, line_no DESC) = 1
), snapshot AS (
  SELECT id, loc_id, date_of_appointment FROM officers WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY wef_date DESC NULLS LAST, loc_id DESC NULLS LAST, date_of_appointment DESC NULLS LAST) = 1
), postings AS (
  SELECT * FROM landed UNION ALL
  SELECT month_end, s.* FROM months CROSS JOIN snapshot s WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.id = s.id AND l.month_end = months.month_end)
)
SELECT month_end, CAST(p.loc_id AS BIGINT) AS loc_id, location, COUNT(DISTINCT id) AS officers
FROM postings p JOIN location_info i ON p.loc_id = i.loc_id
WHERE date_of_appointment IS NULL OR date_of_appointment <= month_end GROUP BY ALL
"""
