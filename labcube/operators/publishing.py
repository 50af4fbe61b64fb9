"""Publishing counts into the aggregate table: staging, periods, keyed merge.

The aggregate table ``datavalue`` is keyed by (dataelementid, periodid,
sourceid, categoryoptioncomboid, attributeoptioncomboid).  Publishing a
report stages its rows with audit columns, adds a ``Monthly`` period for every
month that lacks one, resolves each staged row to its Monthly period and
merges by key: a staged key that exists gets the new value, run time and
publishing tag and keeps its other columns; a new key is inserted; every other
row is kept unchanged, even when its events have vanished.

All of it is set-based.  The only single-partition step is numbering the new
periods, which sees one row per missing month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labcube.config import Config
from labcube.operators.sizing import bounded_broadcast
from labcube.sources.schemas import DATAVALUE_COLUMNS, DATAVALUE_KEY, PERIOD_COLUMNS

AUDIT = ["value", "storedby", "created", "lastupdated", "comment", "followup", "deleted"]


class RepeatedStagedKey(ValueError):
    """A staged key occurs more than once, so the merge would be ambiguous."""


def with_publishing_tag(cfg: Config, datavalue: DataFrame) -> Config:
    """The configuration with its storedby tag filled in from the aggregate table where it has none."""
    if cfg.stored_by:
        return cfg
    found = (datavalue.filter(F.col("storedby").isNotNull()).groupBy("storedby").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "storedby").limit(1).collect())
    if not found:
        raise ValueError("no storedby tag is configured and the aggregate table has none to take over")
    return cfg.with_(stored_by=found[0]["storedby"])


def staged_audit(cfg: Config, run_ts: datetime) -> dict[str, Column]:
    """The audit columns besides the value, which all rows staged by a run share."""
    ts = F.lit(run_ts).cast("timestamp")
    return {"storedby": F.lit(cfg.stored_by), "created": ts, "lastupdated": ts, "comment": F.lit(None).cast("string"),
            "followup": F.lit(False), "deleted": F.lit(False)}


def stage_data_values(counts: DataFrame, cfg: Config, run_ts: datetime) -> DataFrame:
    """Report rows shaped for the aggregate table, with their month bounds kept."""
    return counts.select(
        F.col("deid").alias("dataelementid"),
        "periodid",
        "sourceid",
        "categoryoptioncomboid",
        F.lit(cfg.attribute_option_combo_id).cast("bigint").alias("attributeoptioncomboid"),
        F.col("value").cast("string").alias("value"),
        *[column.alias(name) for name, column in staged_audit(cfg, run_ts).items()],
        "startdate",
        "enddate",
    )


def missing_periods(staged: DataFrame) -> DataFrame:
    """Distinct months of staged rows that have no period (rows without a month excluded)."""
    return (
        staged.filter(F.col("periodid").isNull() & F.col("startdate").isNotNull())
        .select("startdate", "enddate")
        .distinct()
    )


def monthly_type_id(periodtype: DataFrame, cfg: Config) -> Column:
    """Scalar subquery: the id of the publishing period type."""
    return periodtype.filter(F.col("name") == F.lit(cfg.period_type)).select(F.max("periodtypeid")).scalar()


def extend_periods(period: DataFrame, periodtype: DataFrame, missing: DataFrame, cfg: Config) -> DataFrame:
    """The period table plus one publishing-type row per missing month.

    New ids continue from the largest existing id, in ascending start date.
    """
    top = period.select(F.coalesce(F.max("periodid"), F.lit(0)).alias("m")).scalar()
    # One row per missing month: a single ordered partition is small by construction.
    numbered = missing.withColumn("n", F.row_number().over(Window.orderBy("startdate", "enddate")))
    added = numbered.select(
        (top + F.col("n")).cast("bigint").alias("periodid"),
        monthly_type_id(periodtype, cfg).cast("bigint").alias("periodtypeid"),
        "startdate",
        "enddate",
    )
    return period.select(*PERIOD_COLUMNS).unionByName(added)


def monthly_periods(period: DataFrame, periodtype: DataFrame, cfg: Config) -> DataFrame:
    types = periodtype.filter(F.col("name") == F.lit(cfg.period_type)).select("periodtypeid")
    return period.join(bounded_broadcast(types, cfg.max_broadcast_rows), "periodtypeid", "left_semi").select("startdate", "enddate", "periodid")


def staged_months(staged: DataFrame) -> DataFrame:
    """The months of staged rows with their period and number of rows: what a publish run asks of all rows, found at once."""
    return staged.groupBy("startdate", "enddate", "periodid").agg(F.count(F.lit(1)).alias("rows"))


def resolve_staged(staged: DataFrame, period: DataFrame, periodtype: DataFrame, cfg: Config) -> DataFrame:
    """Staged rows with a month, each given the Monthly period with its bounds; ``startdate`` is kept.

    The periods are sent to the rows, which stay where they are.
    """
    periods = bounded_broadcast(monthly_periods(period, periodtype, cfg), cfg.max_broadcast_rows)
    dated = staged.filter(F.col("startdate").isNotNull()).drop("periodid")
    return dated.join(periods, ["startdate", "enddate"]).select(*DATAVALUE_COLUMNS, "startdate")


def staged_periods(months: DataFrame, period: DataFrame, periodtype: DataFrame, cfg: Config) -> DataFrame:
    """Ids of the Monthly periods that rows are staged for."""
    return monthly_periods(period, periodtype, cfg).join(months.drop("periodid"), ["startdate", "enddate"]).select("periodid").distinct()


def one_period_a_month(period: DataFrame, periodtype: DataFrame, cfg: Config) -> bool:
    """Whether each Monthly period has a start date of its own, so that either tells the other."""
    found = monthly_periods(period, periodtype, cfg).agg(
        F.count(F.lit(1)), F.count_distinct("periodid"), F.count_distinct("startdate")).first()
    return len(set(found)) == 1


def repeated_keys(staged: DataFrame, by_month: bool = False) -> DataFrame:
    """Keys of several staged rows.

    ``by_month`` is for periods that ``one_period_a_month`` holds true of: the month is then part of the key,
    which changes no result, and rows that were counted by month are compared where they are.
    """
    key = [*DATAVALUE_KEY, "startdate"] if by_month else DATAVALUE_KEY
    return staged.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def assert_unique_keys(staged: DataFrame, by_month: bool = False) -> None:
    """Fail when a staged key repeats (checked before anything is written)."""
    # One aggregate, since a limit would go through the tasks a few at a time.
    found = repeated_keys(staged, by_month).agg(F.min(F.struct(*DATAVALUE_KEY)).alias("key")).first()["key"]
    if found:
        raise RepeatedStagedKey(f"staged key repeats: {found.asDict()}")


def merge_frame(existing: DataFrame, staged: DataFrame, cfg: Config, run_ts: datetime) -> DataFrame:
    """Full outer join of the table and the staged rows on the key, with actions.

    Columns: the key, the merged audit columns, ``old_value``, ``action``
    ('insert', 'update', 'keep'), ``value_changed`` and ``row_changed``
    (some column differs from the stored row, NULLs equal).  Matches are
    detected with marker columns, so a stored NULL survives.
    """
    old = existing.select(*DATAVALUE_KEY, *[F.col(c).alias(f"old_{c}") for c in AUDIT],
                          F.lit(True).alias("_stored"))
    # Only the value is moved: the other columns are the same in all staged rows.
    new = staged.select(*DATAVALUE_KEY, F.col("value").alias("new_value"), F.lit(True).alias("_staged"))
    same = staged_audit(cfg, run_ts)
    j = old.join(new, DATAVALUE_KEY, "full")
    stored, staged_ = F.col("_stored").isNotNull(), F.col("_staged").isNotNull()

    def pick(c: str) -> Column:
        inserted = F.col("new_value") if c == "value" else same[c]
        updated = inserted if c in ("value", "lastupdated", "storedby") else F.col(f"old_{c}")
        return F.when(stored & staged_, updated).when(staged_, inserted).otherwise(F.col(f"old_{c}"))

    merged = j.select(
        *DATAVALUE_KEY,
        *[pick(c).alias(c) for c in AUDIT],
        F.col("old_value"),
        *[F.col(f"old_{c}") for c in AUDIT if c != "value"],
        F.when(stored & staged_, "update").when(staged_, "insert").otherwise("keep").alias("action"),
    )
    differs = [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in AUDIT]
    row_changed = F.lit(False)
    for d in differs:
        row_changed = row_changed | d
    return merged.select(
        *DATAVALUE_KEY, *AUDIT, "old_value", "action",
        (~F.col("value").eqNullSafe(F.col("old_value"))).alias("value_changed"),
        F.when(F.col("action") == "insert", True).otherwise(row_changed).alias("row_changed"),
    )


def upsert_data_values(existing: DataFrame, staged: DataFrame, cfg: Config, run_ts: datetime) -> DataFrame:
    """The merged aggregate table (staged rows must already carry their Monthly period)."""
    return merge_frame(existing, staged, cfg, run_ts).select(*DATAVALUE_COLUMNS)


def kept_rows(existing: DataFrame) -> DataFrame:
    """Stored rows that no staged row touches, in the columns of ``merge_frame``."""
    return existing.select(
        *DATAVALUE_KEY, *AUDIT, F.col("value").alias("old_value"), F.lit("keep").alias("action"),
        F.lit(False).alias("value_changed"), F.lit(False).alias("row_changed"))


MERGE_ACTIONS = ["insert", "update", "update_changed", "keep"]


def merge_summary(merged: DataFrame) -> DataFrame:
    """Number of keys per merge action; 'update_changed' counts updates whose value text changed."""
    return merged.agg(
        *[F.sum(F.when(F.col("action") == a, 1).otherwise(0)).alias(a) for a in ("insert", "update", "keep")],
        F.sum(F.when((F.col("action") == "update") & F.col("value_changed"), 1).otherwise(0)).alias("update_changed"),
    ).select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("action"), F.coalesce(F.col(a), F.lit(0)).cast("bigint")
                                     .alias("rows")) for a in MERGE_ACTIONS])).alias("s")
    ).select("s.action", "s.rows")
