"""What landed extracts look like: the types that their columns fit, and how their values shift from week to week."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.plans.landing import CLASSIFIED_LINES_SQL, VALID_RECORDS_SQL, landing_lines
from rosterstar.session import scratch_dir
from rosterstar.sinks.datasets import publish_parquet, read_parquet
from rosterstar.sources.landing import DATE_PATTERN, extract_date, split_fields, strip_one_cr, valid_records
from rosterstar.specs import OFFICER_COLUMNS

DATE_COLUMNS = ["date_of_birth", "date_of_appointment", "wef_date"]
VALUE_COLUMNS = [c for c in OFFICER_COLUMNS if c not in ("id", "name", *DATE_COLUMNS)]


def fitting_types(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, exactly as it stands."""
    return {
        "integer": value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "decimal": value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
        "date": value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull(),
    }


def count_type_evidence(lines: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, type, fitting, failing, misfit, misfit_file, misfit_line_no) for the fields of CSV lines.

    Counts and first misfits of parts of the data merge into those of the whole, so one pass is enough and no values are
    shuffled. All columns are counted side by side: grouping the values by column would sort them, since texts are kept for
    the first misfits. Headers, blank lines and lines with another number of fields are left out; empty fields are no values.
    """
    text = strip_one_cr(F.col("line"))
    fields = lines.where("line_no != 1").select("file", "line_no", text.alias("text")).where("text != ''").select("file", "line_no", F.explode(F.array(split_fields(F.col("text")))).alias("fields"))
    # Per column and type: null for no value, else whether it fits.
    types = list(fitting_types(F.lit("")))
    fits = F.transform("fields", lambda value: F.when(value.isNotNull(), F.struct(*[fit.alias(name) for name, fit in fitting_types(value).items()])))
    tested = fields.where(F.size("fields") == len(names)).select("file", "line_no", "fields", F.explode(F.array(fits)).alias("fits"))
    found = []
    for place, column in enumerate(names):
        for name in types:
            fit = F.col("fits")[place][name]
            first = F.min(F.when(~fit, F.struct("file", "line_no", F.col("fields")[place].alias("value"))))
            found.append(F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("type"), F.count_if(fit).alias("fitting"), F.count_if(~fit).alias("failing"), first.alias("first")))
    full = tested.agg(F.array(*found).alias("found")).select(F.inline("found"))
    return full.select("column_name", "type", "fitting", "failing", F.col("first.value").alias("misfit"), F.col("first.file").alias("misfit_file"), F.col("first.line_no").alias("misfit_line_no"))


def type_evidence(spark: SparkSession, root: str) -> DataFrame:
    """How many values of each column of the landed extracts fit each type, and where the first misfit stands."""
    return count_type_evidence(landing_lines(spark, root), OFFICER_COLUMNS)


_FIELDS = dict(zip(["f_id", "f_name", "f_gender", "f_dob", "f_doa", "f_status", "f_wef", "f_qual", "f_dom", "f_source", "f_cadre", "f_post", "f_dept", "f_loc", "f_level"], OFFICER_COLUMNS))
TYPE_EVIDENCE_SQL = f"""
WITH fields AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {f} AS v, file, line_no FROM ({CLASSIFIED_LINES_SQL}) x WHERE line_no <> 1 AND t <> '' AND n = 15" for f, c in _FIELDS.items())}),
tests AS (
  SELECT *, 'integer' AS type, regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL AS fits FROM fields WHERE v IS NOT NULL
  UNION ALL SELECT *, 'decimal', regexp_full_match(v, '-?[0-9]+([.][0-9]+)?') FROM fields WHERE v IS NOT NULL
  UNION ALL SELECT *, 'date', regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL FROM fields WHERE v IS NOT NULL
), firsts AS (
  SELECT column_name, type, v, file, line_no FROM tests WHERE NOT fits QUALIFY row_number() OVER (PARTITION BY column_name, type ORDER BY file, line_no) = 1
)
SELECT t.column_name, t.type, COUNT(*) FILTER (fits) AS fitting, COUNT(*) FILTER (NOT fits) AS failing,
  any_value(f.v) AS misfit, any_value(f.file) AS misfit_file, any_value(f.line_no) AS misfit_line_no
FROM tests t LEFT JOIN firsts f ON f.column_name = t.column_name AND f.type = t.type GROUP BY ALL
"""


def _value_counts(records: DataFrame, columns: list[str]) -> DataFrame:
    """(extract_date, column_name, value, n) of several columns in one pass; only counts are shuffled."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    return records.select("extract_date", values.alias("v")).groupBy("extract_date", "v.column_name", "v.value").agg(F.count("*").alias("n"))


def drift_between_extracts(records: DataFrame, value_columns: list[str], date_columns: list[str]) -> DataFrame:
    """(extract_date, column_name, records, earlier_records, drift) of each extract against all earlier ones together.

    For values without an order, drift is the share of records that would have to change for both sides to have the same
    distribution; for dates, the greatest difference between the shares up to a day. Counts per value, or per day, merge, so
    each extract is counted once, and the earlier ones are running sums of counts.
    """
    spark, folder = records.sparkSession, scratch_dir(records.sparkSession, "value_counts")
    publish_parquet(_value_counts(records.where("extract_date is not null"), [*value_columns, *date_columns]), folder)
    counts = read_parquet(spark, folder)
    before = lambda *keys: Window.partitionBy(*keys).orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("column_name", "extract_date").agg(F.sum("n").alias("records"))
    totals = totals.withColumn("earlier_records", F.sum("records").over(before("column_name"))).where("earlier_records is not null")

    # Both sides' shares add up to one, so what values gain in one extract equals what others lose.
    seen = counts.where(F.col("column_name").isin(value_columns)).withColumn("earlier", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0)))
    gained = F.greatest(F.col("n") / F.col("records") - F.col("earlier") / F.col("earlier_records"), F.lit(0.0))
    by_value = seen.join(F.broadcast(totals), ["column_name", "extract_date"]).groupBy("column_name", "extract_date").agg(F.sum(gained).alias("drift"))

    # A row for every day and extract: their number depends on the calendar, not on the records.
    days = counts.where(F.col("column_name").isin(date_columns))
    grid = days.select("column_name", "value").distinct().join(F.broadcast(totals), "column_name")
    sums = days.select("column_name", "value", "extract_date", "n").unionByName(grid.select("column_name", "value", "extract_date", F.lit(0).cast("long").alias("n")))
    sums = sums.groupBy("column_name", "value", "extract_date").agg(F.sum("n").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0)))
    up_to = Window.partitionBy("column_name", "extract_date").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)
    shares = sums.join(F.broadcast(totals), ["column_name", "extract_date"]).select("column_name", "extract_date", F.abs(F.sum("n").over(up_to) / F.col("records") - F.sum("earlier").over(up_to) / F.col("earlier_records")).alias("apart"))
    by_day = shares.groupBy("column_name", "extract_date").agg(F.max("apart").alias("drift"))
    return totals.join(by_value.unionByName(by_day), ["column_name", "extract_date"]).select("extract_date", "column_name", "records", "earlier_records", "drift")


def extract_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each extract's columns depart from those of all earlier extracts."""
    records = valid_records(landing_lines(spark, root)).withColumn("extract_date", extract_date(F.col("file")))
    return drift_between_extracts(records, VALUE_COLUMNS, DATE_COLUMNS)


_RECORDS = f"SELECT *, CAST(regexp_extract(file, 'extract_date=([0-9-]+)', 1) AS DATE) AS d FROM ({VALID_RECORDS_SQL}) v"
EXTRACT_DRIFT_SQL = f"""
WITH cells AS ({" UNION ALL ".join(f"SELECT d, '{c}' AS c, CAST({c} AS VARCHAR) AS v FROM ({_RECORDS}) r" for c in [*VALUE_COLUMNS, *DATE_COLUMNS])}),
dates AS (SELECT DISTINCT d FROM cells),
sides AS (
  SELECT x.d, c, v, COUNT(*) FILTER (cells.d = x.d) AS n, COUNT(*) FILTER (cells.d < x.d) AS e FROM dates x JOIN cells ON cells.d <= x.d GROUP BY ALL
), shares AS (
  SELECT *, SUM(n) OVER w AS records, SUM(e) OVER w AS earlier FROM sides WINDOW w AS (PARTITION BY d, c)
), running AS (
  SELECT *, SUM(n) OVER w AS up_n, SUM(e) OVER w AS up_e FROM shares WHERE earlier > 0 WINDOW w AS (PARTITION BY d, c ORDER BY v NULLS FIRST)
)
SELECT d AS extract_date, c AS column_name, any_value(records) AS records, any_value(earlier) AS earlier_records,
  round(CASE WHEN c IN ({", ".join(f"'{c}'" for c in DATE_COLUMNS)}) THEN MAX(abs(up_n / records - up_e / earlier)) ELSE SUM(abs(n / records - e / earlier)) / 2 END, 9) AS drift
FROM running GROUP BY d, c
"""
