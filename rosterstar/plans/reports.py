"""Headcount reports over the published officer rows.

Headcount means distinct officer ids. Labels group by their exact text and a
null label is a group of its own. Every report is a few aggregations: Spark
aggregates map-side first and shuffles on (group, id), so a group holding a
large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.functions.dates import age_in_years, birthday_in_year, calendar_year
from rosterstar.operators.ranking import row_number_within
from rosterstar.operators.star import denormalize_star
from rosterstar.plans.published import PUBLISHED_ROWS_SQL, published_rows, to_published
from rosterstar.sources.tables import FileTableSource
from rosterstar.specs import STAR_DIMENSIONS

#: About how many rows a task compares to find equal ones.
COMPARED_ROWS = 250_000
_WITH = f"WITH published AS ({PUBLISHED_ROWS_SQL})\n"


def headcount(df: DataFrame, keys: list, name: str = "officers") -> DataFrame:
    return df.groupBy(*keys).agg(F.countDistinct("id").alias(name))


def headcount_with_share(df: DataFrame, whole: str, part: str) -> DataFrame:
    """Headcount per (whole, part) and its share of the whole's headcount, in one pass."""
    rolled = (
        df.rollup(whole, part)
        .agg(F.countDistinct("id").alias("officers"), F.grouping_id().alias("__level"))
        .where(F.col("__level") < 3)
    )
    # The totals are rows of the same roll-up, so a window over the few rolled-up rows finds them.
    total = F.max(F.when(F.col("__level") == 1, F.col("officers"))).over(Window.partitionBy(whole))
    cells = rolled.withColumn("__total", total).where(F.col("__level") == 0)
    return cells.select(whole, part, "officers", (F.col("officers") / F.col("__total")).cast("double").alias("share"))


def with_appointment_year(df: DataFrame) -> DataFrame:
    return df.withColumn("appointment_year", calendar_year(F.col("date_of_appointment")))


# -- headcounts -------------------------------------------------------------------


def headcount_by_pay_level_cadre(spark: SparkSession, root: str) -> DataFrame:
    """Officers per pay level and cadre, the published table's clustering columns."""
    return headcount(published_rows(spark, root), ["pay_level", "cadre"])


HEADCOUNT_BY_PAY_LEVEL_CADRE_SQL = _WITH + """
SELECT pay_level, cadre, COUNT(DISTINCT id) AS officers FROM published GROUP BY pay_level, cadre
"""


def appointments_by_year_source(spark: SparkSession, root: str) -> DataFrame:
    """Officers appointed per calendar year and recruitment source."""
    return headcount(with_appointment_year(published_rows(spark, root)), ["appointment_year", "source"], "appointed")


APPOINTMENTS_BY_YEAR_SOURCE_SQL = _WITH + """
SELECT CAST(year(date_of_appointment) AS INTEGER) AS appointment_year, source, COUNT(DISTINCT id) AS appointed
FROM published GROUP BY 1, 2
"""


def headcount_by_department_post(spark: SparkSession, root: str) -> DataFrame:
    """Officers per department and post type; an id in two groups counts in both."""
    return headcount(published_rows(spark, root), ["dept_type", "post_type"])


HEADCOUNT_BY_DEPARTMENT_POST_SQL = _WITH + """
SELECT dept_type, post_type, COUNT(DISTINCT id) AS officers FROM published GROUP BY dept_type, post_type
"""


def top_locations_by_headcount(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` locations by headcount; ties by location text, a null location last."""
    counts = headcount(published_rows(spark, root), ["location"])
    order = [F.col("officers").desc(), F.col("location").asc_nulls_last()]
    # The limit is the report itself; the window runs over those few rows only.
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "location", "officers"
    )


TOP_LOCATIONS_BY_HEADCOUNT_SQL = _WITH + """
SELECT CAST(rank AS INTEGER) AS rank, location, officers FROM (
  SELECT location, officers, row_number() OVER (ORDER BY officers DESC, location ASC NULLS LAST) AS rank
  FROM (SELECT location, COUNT(DISTINCT id) AS officers FROM published GROUP BY location) c
) r WHERE rank <= 10
"""


def gender_mix_by_cadre(spark: SparkSession, root: str) -> DataFrame:
    """Each cadre's headcount by recorded gender value and that value's share of the cadre."""
    return headcount_with_share(published_rows(spark, root), "cadre", "gender")


def _share_sql(whole: str, part: str) -> str:
    return _WITH + f"""
SELECT c.{whole}, c.{part}, c.officers, CAST(c.officers AS DOUBLE) / t.total AS share
FROM (SELECT {whole}, {part}, COUNT(DISTINCT id) AS officers FROM published GROUP BY {whole}, {part}) c
JOIN (SELECT {whole}, COUNT(DISTINCT id) AS total FROM published GROUP BY {whole}) t
  ON c.{whole} IS NOT DISTINCT FROM t.{whole}
"""


GENDER_MIX_BY_CADRE_SQL = _share_sql("cadre", "gender")


def domicile_cadre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Headcount by home domicile and serving cadre, with each cell's share of the domicile."""
    return headcount_with_share(published_rows(spark, root), "domicile", "cadre")


DOMICILE_CADRE_MATRIX_SQL = _share_sql("domicile", "cadre")


def qualification_mix_by_pay_level(spark: SparkSession, root: str) -> DataFrame:
    """Qualification mix of each pay level as headcounts and shares of the pay level."""
    return headcount_with_share(published_rows(spark, root), "pay_level", "qual_type")


QUALIFICATION_MIX_BY_PAY_LEVEL_SQL = _share_sql("pay_level", "qual_type")


def job_status_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Headcount by appointment year and job status exactly as recorded."""
    return headcount(with_appointment_year(published_rows(spark, root)), ["appointment_year", "job_status"])


JOB_STATUS_BY_YEAR_SQL = _WITH + """
SELECT CAST(year(date_of_appointment) AS INTEGER) AS appointment_year, job_status, COUNT(DISTINCT id) AS officers
FROM published GROUP BY 1, 2
"""


def headcount_rollup_department_post(spark: SparkSession, root: str) -> DataFrame:
    """Headcount per (department, post), per department and overall, each a true distinct count."""
    rolled = published_rows(spark, root).rollup("dept_type", "post_type").agg(
        F.countDistinct("id").alias("officers"), F.grouping_id().alias("__level")
    )
    level = F.when(F.col("__level") == 0, "dept_post").when(F.col("__level") == 1, "dept").otherwise("all")
    return rolled.select(level.alias("grouping_level"), "dept_type", "post_type", "officers")


HEADCOUNT_ROLLUP_DEPARTMENT_POST_SQL = _WITH + """
SELECT 'dept_post' AS grouping_level, dept_type, post_type, COUNT(DISTINCT id) AS officers FROM published GROUP BY dept_type, post_type
UNION ALL
SELECT 'dept', dept_type, CAST(NULL AS VARCHAR), COUNT(DISTINCT id) FROM published GROUP BY dept_type
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), COUNT(DISTINCT id) FROM published
"""


# -- appointments over time ----------------------------------------------------------


def _cadre_year_appointments(spark: SparkSession, root: str) -> DataFrame:
    return headcount(with_appointment_year(published_rows(spark, root)), ["cadre", "appointment_year"], "appointed")


def cumulative_appointments_by_cadre(spark: SparkSession, root: str) -> DataFrame:
    """Each cadre's appointments per year and the running total over its years.

    The window runs over the aggregated (cadre, year) rows: at most one row per
    calendar year in each cadre.
    """
    per_year = _cadre_year_appointments(spark, root)
    running = Window.partitionBy("cadre").orderBy("appointment_year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.select("cadre", "appointment_year", "appointed", F.sum("appointed").over(running).alias("cumulative"))


CUMULATIVE_APPOINTMENTS_BY_CADRE_SQL = _WITH + """
SELECT cadre, appointment_year, appointed,
       CAST(SUM(appointed) OVER (PARTITION BY cadre ORDER BY appointment_year) AS BIGINT) AS cumulative
FROM (SELECT cadre, CAST(year(date_of_appointment) AS INTEGER) AS appointment_year, COUNT(DISTINCT id) AS appointed
      FROM published GROUP BY 1, 2) t
"""


def appointments_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Appointments per cadre and year against the previous calendar year (0 when none)."""
    per_year = _cadre_year_appointments(spark, root)
    year_before = Window.partitionBy("cadre").orderBy("appointment_year").rangeBetween(-1, -1)
    previous = F.coalesce(F.sum("appointed").over(year_before), F.lit(0))
    return per_year.select("cadre", "appointment_year", "appointed", previous.alias("previous"), (F.col("appointed") - previous).alias("change"))


APPOINTMENTS_YEAR_OVER_YEAR_SQL = _WITH + """
, cy AS (SELECT cadre, CAST(year(date_of_appointment) AS INTEGER) AS appointment_year, COUNT(DISTINCT id) AS appointed
         FROM published GROUP BY 1, 2)
SELECT a.cadre, a.appointment_year, a.appointed, COALESCE(b.appointed, 0) AS previous,
       a.appointed - COALESCE(b.appointed, 0) AS change
FROM cy a LEFT JOIN cy b ON a.cadre IS NOT DISTINCT FROM b.cadre AND b.appointment_year = a.appointment_year - 1
"""


# -- ages and tenure ----------------------------------------------------------------------


def _distinct_rows_with_age(spark: SparkSession, root: str) -> DataFrame:
    # Equal rows meet before they are compared. Otherwise each task would first hold nearly all rows of its input in memory.
    # A task holds its distinct rows, so the number of tasks follows the number of officers.
    tasks = spark.sparkContext.defaultParallelism + FileTableSource(root).table(spark, "officers").count() // COMPARED_ROWS
    rows = published_rows(spark, root).repartition(tasks, "id").dropDuplicates()
    dob, doa = F.col("date_of_birth"), F.col("date_of_appointment")
    return rows.where(dob <= doa).withColumn("age", age_in_years(dob, doa))


def age_at_appointment_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Age at appointment per recruitment source over distinct published rows."""
    return _distinct_rows_with_age(spark, root).groupBy("source").agg(
        F.count("*").alias("row_count"),
        F.min("age").alias("min_age"),
        F.avg("age").cast("double").alias("avg_age"),
        F.max("age").alias("max_age"),
    )


def _age_sql() -> str:
    return """
  CAST(year(date_of_appointment) - year(date_of_birth)
       - CASE WHEN date_of_appointment >= least(
              make_date(year(date_of_appointment), month(date_of_birth), 1) + CAST(day(date_of_birth) - 1 AS INTEGER),
              last_day(make_date(year(date_of_appointment), month(date_of_birth), 1)))
         THEN 0 ELSE 1 END AS INTEGER)"""


AGE_AT_APPOINTMENT_BY_SOURCE_SQL = _WITH + f"""
SELECT source, COUNT(*) AS row_count, MIN(age) AS min_age, AVG(age) AS avg_age, MAX(age) AS max_age
FROM (SELECT *, {_age_sql()} AS age FROM (SELECT DISTINCT * FROM published) d
      WHERE date_of_birth <= date_of_appointment) a
GROUP BY source
"""


def officers_reaching_age(spark: SparkSession, root: str, age: int = 60, year: int = 2027) -> DataFrame:
    """Published officers whose birthday completing ``age`` falls in ``year``."""
    rows = published_rows(spark, root)
    dob = F.col("date_of_birth")
    hits = rows.where(dob.between(F.lit(date(year - age, 1, 1)), F.lit(date(year - age, 12, 31)))).select("id", "cadre", "date_of_birth").dropDuplicates()
    return hits.withColumn("reaches_on", birthday_in_year(dob, F.lit(year)))


OFFICERS_REACHING_AGE_SQL = _WITH + """
SELECT DISTINCT id, cadre, date_of_birth,
       least(make_date(2027, month(date_of_birth), 1) + CAST(day(date_of_birth) - 1 AS INTEGER),
             last_day(make_date(2027, month(date_of_birth), 1))) AS reaches_on
FROM published WHERE year(date_of_birth) = 2027 - 60
"""


def posting_tenure_by_post(spark: SparkSession, root: str, as_of: str = "2026-12-31") -> DataFrame:
    """Days officers have held their current posting, by post type, as of a date."""
    wef = F.col("wef_date")
    cutoff = F.lit(as_of).cast("date")
    rows = published_rows(spark, root).dropDuplicates().where(wef.isNotNull() & (wef <= cutoff))
    days = F.datediff(cutoff, wef)
    return rows.groupBy("post_type").agg(
        F.count("*").alias("row_count"), F.avg(days).cast("double").alias("avg_days"), F.max(days).cast("int").alias("max_days")
    )


POSTING_TENURE_BY_POST_SQL = _WITH + """
SELECT post_type, COUNT(*) AS row_count, AVG(DATE '2026-12-31' - wef_date) AS avg_days,
       CAST(MAX(DATE '2026-12-31' - wef_date) AS INTEGER) AS max_days
FROM (SELECT DISTINCT * FROM published) d
WHERE wef_date IS NOT NULL AND wef_date <= DATE '2026-12-31'
GROUP BY post_type
"""


def seniority_list_by_cadre(spark: SparkSession, root: str) -> DataFrame:
    """Each cadre's seniority list: appointment date, then age (older first), then id.

    Numbering uses a range-partitioned sort rather than one window per cadre, so
    a cadre holding most officers is still ranked by many tasks.
    """
    per_officer = published_rows(spark, root).groupBy("cadre", "id").agg(
        F.min("date_of_appointment").alias("date_of_appointment"), F.min("date_of_birth").alias("date_of_birth")
    )
    ranked = row_number_within(per_officer, ["cadre"], ["date_of_appointment", "date_of_birth", "id"], "seniority")
    return ranked.select("cadre", "seniority", "id", "date_of_appointment")


SENIORITY_LIST_BY_CADRE_SQL = _WITH + """
SELECT cadre, CAST(row_number() OVER (PARTITION BY cadre ORDER BY doa, dob, id) AS INTEGER) AS seniority,
       id, doa AS date_of_appointment
FROM (SELECT cadre, id, MIN(date_of_appointment) AS doa, MIN(date_of_birth) AS dob FROM published GROUP BY cadre, id) t
"""


# -- estimates and samples ---------------------------------------------------------------------


def approx_distinct_officers_by_location(spark: SparkSession, root: str, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct officers per location from one sketch each, within a few percent of the exact count."""
    sketch = F.hll_sketch_agg("id", sketch_bits)
    return published_rows(spark, root).groupBy("location").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_officers"))


def approx_age_quantiles_by_pay_level(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of age at appointment per pay level, rank error about 1/accuracy."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    agg = _distinct_rows_with_age(spark, root).groupBy("pay_level").agg(F.count("*").alias("row_count"), q.alias("__q"))
    return agg.select(
        "pay_level", "row_count", *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75"])]
    )


def sample_officers_by_cadre(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240) -> DataFrame:
    """Bernoulli sample of published rows, the same fraction in every cadre.

    Each officer row is drawn by a hash of the seed and its place in the source files, before any join or shuffle. So a
    seed gives the same sample on any cluster, and every cadre is sampled at the same rate.
    """
    source = FileTableSource(root)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    drawn = source.table(spark, "officers").where(F.pmod(place, F.lit(1_000_000_007)) < int(fraction * 1_000_000_007))
    return to_published(denormalize_star(drawn, [(d, source.table(spark, d.table)) for d in STAR_DIMENSIONS]))
