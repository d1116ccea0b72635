"""The wide and published officer rows that every report starts from.

Wide rows: each officer row whose eight codes all find a lookup row, with the
codes replaced by labels. Published rows: the wide rows after a CSV hop (empty
strings read as null), keeping only rows with every REQUIRED column filled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.functions.text import strings_empty_as_null
from rosterstar.operators.star import denormalize_star
from rosterstar.sources.tables import load_star_files
from rosterstar.specs import REQUIRED_COLUMNS

# Checking SQL of the wide rows over the nine source tables.
WIDE_ROWS_SQL = """
SELECT o.id, o.name, o.gender, o.date_of_birth, o.date_of_appointment, o.job_status, o.wef_date,
       q.qual_type, s.source, p.post_type, d.dept_type, dm.domicile, c.cadre, l.location, pl.pay_level
FROM officers o
JOIN qual_info q ON o.qual_id = q.qual_id
JOIN source_info s ON o.source_id = s.source_id
JOIN post_info p ON o.post_id = p.post_id
JOIN dept_info d ON o.dept_id = d.dept_id
JOIN domicile_info dm ON o.dom_id = dm.dom_id
JOIN cadre_info c ON o.cadre_id = c.cadre_id
JOIN location_info l ON o.loc_id = l.loc_id
JOIN pay_level_info pl ON o.level_id = pl.level_id
"""

# Checking SQL of the published rows (wide rows, empty text as null, REQUIRED filled).
PUBLISHED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT id, NULLIF(name, '') AS name, NULLIF(gender, '') AS gender, date_of_birth, date_of_appointment,
         NULLIF(job_status, '') AS job_status, wef_date, NULLIF(qual_type, '') AS qual_type,
         NULLIF(source, '') AS source, NULLIF(post_type, '') AS post_type, NULLIF(dept_type, '') AS dept_type,
         NULLIF(domicile, '') AS domicile, NULLIF(cadre, '') AS cadre, NULLIF(location, '') AS location,
         NULLIF(pay_level, '') AS pay_level
  FROM ({WIDE_ROWS_SQL}) w
) t
WHERE id IS NOT NULL AND name IS NOT NULL AND gender IS NOT NULL AND date_of_birth IS NOT NULL
  AND date_of_appointment IS NOT NULL AND job_status IS NOT NULL AND source IS NOT NULL AND pay_level IS NOT NULL
"""


def required_filled(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]))


def to_published(wide: DataFrame) -> DataFrame:
    """Wide rows as the published table holds them."""
    return required_filled(strings_empty_as_null(wide))


def wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every officer row with all eight codes replaced by labels (the star join)."""
    star = load_star_files(spark, root)
    return denormalize_star(star.fact, star.dims)


def published_rows(spark: SparkSession, root: str) -> DataFrame:
    return to_published(wide_rows(spark, root))


def denormalize_star_job(spark: SparkSession, root: str) -> DataFrame:
    """The star join over the source tables under ``root``."""
    return wide_rows(spark, root)


DENORMALIZE_STAR_SQL = WIDE_ROWS_SQL
