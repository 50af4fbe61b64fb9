"""Events still to come: how complete recent months are, judged by how late events of earlier months were entered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.functions.dates import month_start
from labcube.sources.tables import Tables, load_tables

# First day of the month from which entries are not known yet.
AS_OF = date(2024, 7, 1)
# Most months between a specimen and its entry; events that are later still are left out, as are mistyped years.
MOST_MONTHS = 18


def months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def growth(known: DataFrame, most: int = MOST_MONTHS) -> DataFrame:
    """``d, factor``: how much the entries of a month grow from ``d - 1`` to ``d`` months after it.

    ``known`` has ``age`` and ``delay`` of each known event in months.  Only months old enough to show the step count.
    """
    cells = known.groupBy("age", "delay").agg(F.count(F.lit(1)).alias("n")).filter(F.col("age") >= 2)
    steps = cells.withColumn("d", F.explode(F.sequence(F.lit(1), F.lit(most)))).filter((F.col("d") < F.col("age")) & (F.col("delay") <= F.col("d")))
    earlier = F.sum(F.when(F.col("delay") < F.col("d"), F.col("n")))
    return steps.groupBy("d").agg(F.coalesce(F.sum("n") / earlier, F.lit(1.0)).alias("factor"))


def late_entries(tables: Tables, as_of: date = AS_OF, most: int = MOST_MONTHS) -> DataFrame:
    """Per site and month: events entered before ``as_of``, how many to expect in the end, and how many did come later."""
    start, cutoff = month_start("executiondate"), F.lit(as_of)
    events = tables.programstageinstance.select(
        F.col("organisationunitid").alias("sourceid"), start.alias("startdate"), (months(cutoff) - months(start)).alias("age"),
        (months(F.col("created").cast("date")) - months(start)).alias("delay"), (F.col("created").cast("date") < cutoff).alias("known"),
    ).filter(F.col("delay").between(0, most))
    # One row per month of delay: the growth still ahead of a month is the product of all later steps.
    factors = growth(events.filter("known"), most).withColumn("age", F.explode(F.sequence(F.lit(1), "d")))
    ahead = factors.groupBy("age").agg(F.product("factor").alias("ahead"))
    found = events.filter(F.col("age").between(1, most)).groupBy("sourceid", "startdate", "age").agg(
        F.count_if("known").alias("entered"), F.count_if(~F.col("known")).alias("entered_later"))
    return found.join(F.broadcast(ahead), "age", "left").select(
        "sourceid", "startdate", "entered", (F.col("entered") * F.coalesce("ahead", F.lit(1.0))).alias("expected"), "entered_later")


def expected_late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events recent months will have in the end, so that incomplete months aren't mistaken for a fall."""
    return late_entries(load_tables(spark, data_dir))
