"""Quarterly and yearly totals of the monthly reports, beside those of the year before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators.cube import month_counts
from labcube.plans.reports import RESULT_WARD, SAMPLE_WARD
from labcube.sources.tables import Tables, load_tables

# Period type by the unit that starts it and its length in months.
SPANS = {"Quarterly": ("quarter", 3), "Yearly": ("year", 12)}


def span(period_type: str) -> Column:
    unit, months = SPANS[period_type]
    start = F.trunc("startdate", unit)
    return F.struct(F.lit(period_type).alias("periodtype"), start.alias("startdate"),
                    F.last_day(F.add_months(start, months - 1)).alias("enddate"))


def rolled_up(monthly: DataFrame) -> DataFrame:
    """Sums monthly counts (one row per target, site, cell and month) to calendar quarters and years.

    Rows without a month are left out.  ``previous_value`` is 0 where the year before has no count.
    """
    key = ["deid", "sourceid", "categoryoptioncomboid"]
    totals = (
        monthly.filter(F.col("startdate").isNotNull())
        .select(*key, "value", F.explode(F.array(*map(span, SPANS))).alias("span"))
        .groupBy("span.periodtype", *key, "span.startdate", "span.enddate")
        .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("months"))
    )
    # Rows of one window are the same quarter of all years, or all years.
    year_before = Window.partitionBy("periodtype", *key, F.month("startdate")).orderBy(F.year("startdate")).rangeBetween(-1, -1)
    return totals.select(
        "periodtype", *key, "startdate", "enddate", "value", "months",
        F.coalesce(F.sum("value").over(year_before), F.lit(0)).alias("previous_value"))


def calendar_totals(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Totals of the sample x ward and the result x ward counts, whose targets never meet."""
    return rolled_up(month_counts(tables, cfg, SAMPLE_WARD).unionByName(month_counts(tables, cfg, RESULT_WARD)))


def quarterly_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both monthly reports summed to quarters and years, each total beside that of the year before."""
    return calendar_totals(load_tables(spark, data_dir))
