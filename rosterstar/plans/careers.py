"""How officers move through the pay levels, from the register of pay level orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.sources.tables import FileTableSource, spread_if_few_partitions

REGISTER_END = "2026-12-31"
_QUARTERS = {"p25_days": 0.75, "median_days": 0.5, "p75_days": 0.25}
_ROUNDING = 1e-9


def level_stays(orders: DataFrame, levels: DataFrame, until: str = REGISTER_END) -> DataFrame:
    """(level_id, days, moved_up): each officer's stays on a level, by the register as it was on the day ``until``.

    ``levels`` has level_id and height. A stay lasts until the officer's next order to another level or out of service, or
    until the end of the register; moved_up says whether that order was to a higher level. Of several orders for one day
    the one entered last counts. Orders without an officer or date, to unknown levels, or for later days are passed over.
    """
    end = F.lit(until).cast("date")
    left = F.col("order_type").eqNullSafe("Separation")
    known = orders.where(F.col("officer_id").isNotNull() & (F.col("effective_date") <= end)).join(F.broadcast(levels.select(F.col("level_id").alias("known"), "height")), F.col("level_id") == F.col("known"), "left")
    usable = known.where(left | F.col("height").isNotNull())
    placed = F.when(~left, F.struct(F.col("level_id").cast("long").alias("level_id"), "height"))
    daily = usable.groupBy("officer_id", "effective_date").agg(F.max_by(F.struct(placed.alias("on")), "order_id").alias("last")).select("officer_id", "effective_date", "last.on")
    order = Window.partitionBy("officer_id").orderBy("effective_date")
    changes = daily.withColumn("before", F.lag("on.level_id").over(order)).where("not (on.level_id <=> before)")
    following = changes.select("on", "effective_date", F.lead("effective_date").over(order).alias("next_date"), F.lead("on.height").over(order).alias("next_height"))
    return following.where("on is not null").select("on.level_id", F.datediff(F.coalesce("next_date", end), "effective_date").alias("days"), F.coalesce(F.col("next_height") > F.col("on.height"), F.lit(False)).alias("moved_up"))


def survival_quartiles(stays: DataFrame) -> DataFrame:
    """Per level: stays, moved_up, and the days after which a quarter, half and three quarters have moved up.

    Stays that ended otherwise, or haven't ended, count as unfinished: they tell only that the officer had not moved up so
    far (the Kaplan-Meier estimate). A quartile that is never reached is null. Only counts per level and day are ranked.
    """
    days = stays.groupBy("level_id", "days").agg(F.count("*").alias("ended"), F.count(F.when(F.col("moved_up"), 1)).alias("up"))
    later = Window.partitionBy("level_id").orderBy(F.desc("days"))
    so_far = Window.partitionBy("level_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    staying = days.withColumn("still_there", F.sum("ended").over(later)).withColumn("share", F.product(1 - F.col("up") / F.col("still_there")).over(so_far))
    quartiles = [F.min(F.when(F.col("share") <= share + _ROUNDING, F.col("days"))).cast("int").alias(name) for name, share in _QUARTERS.items()]
    return staying.groupBy("level_id").agg(F.sum("ended").alias("stays"), F.sum("up").alias("moved_up"), *quartiles)


def time_in_pay_level(spark: SparkSession, root: str) -> DataFrame:
    """How long officers stay on each pay level before they move up; the first number in a level's label is its height."""
    tables = FileTableSource(root)
    levels = tables.table(spark, "pay_level_info").select("level_id", "pay_level", F.regexp_extract("pay_level", "[0-9]+", 0).try_cast("decimal(38,0)").alias("height")).where("height is not null")
    found = survival_quartiles(level_stays(spread_if_few_partitions(tables.table(spark, "level_orders")), levels))
    return found.join(F.broadcast(levels), "level_id").select(F.col("level_id").cast("long").alias("level_id"), "pay_level", "stays", "moved_up", *_QUARTERS)


TIME_IN_PAY_LEVEL_SQL = """
WITH levels AS (
  SELECT level_id, pay_level, CAST(regexp_extract(pay_level, '[0-9]+') AS BIGINT) AS height FROM pay_level_info WHERE regexp_matches(pay_level, '[0-9]')
), usable AS (
  SELECT officer_id, effective_date, order_id, CASE WHEN order_type IS DISTINCT FROM 'Separation' THEN o.level_id END AS level_id,
    CASE WHEN order_type IS DISTINCT FROM 'Separation' THEN height END AS height
  FROM level_orders o LEFT JOIN levels l ON o.level_id = l.level_id
  WHERE officer_id IS NOT NULL AND effective_date <= DATE '2026-12-31' AND (order_type IS NOT DISTINCT FROM 'Separation' OR height IS NOT NULL)
), daily AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY officer_id, effective_date ORDER BY order_id DESC) = 1
), changes AS (
  SELECT * FROM daily QUALIFY level_id IS DISTINCT FROM lag(level_id) OVER (PARTITION BY officer_id ORDER BY effective_date)
), followed AS (
  SELECT level_id, height, effective_date, lead(effective_date) OVER w AS next_date, lead(height) OVER w AS next_height
  FROM changes WINDOW w AS (PARTITION BY officer_id ORDER BY effective_date)
), stays AS (
  SELECT level_id, coalesce(next_date, DATE '2026-12-31') - effective_date AS days, coalesce(next_height > height, false) AS up FROM followed WHERE level_id IS NOT NULL
), steps AS (
  SELECT level_id, days, COUNT(*) AS ended, COUNT(*) FILTER (up) AS ups FROM stays GROUP BY ALL
), risk AS (
  SELECT *, SUM(ended) OVER (PARTITION BY level_id ORDER BY days DESC) AS there FROM steps
), curve AS (
  SELECT *, product(1 - ups / there) OVER (PARTITION BY level_id ORDER BY days) AS share FROM risk
)
SELECT CAST(level_id AS BIGINT) AS level_id, any_value(pay_level) AS pay_level, SUM(ended) AS stays, SUM(ups) AS moved_up,
  MIN(days) FILTER (share <= 0.75 + 1e-9) AS p25_days, MIN(days) FILTER (share <= 0.5 + 1e-9) AS median_days, MIN(days) FILTER (share <= 0.25 + 1e-9) AS p75_days
FROM curve JOIN levels USING (level_id) GROUP BY level_id
"""
