"""Withdrawing published counts that no event supports any more.

The merge keeps a published count even when its events were corrected or got another date, and these then count
twice: in the old row and in the new one.  This job marks such rows as deleted, and takes the mark off again where
events support a count once more.

Only rows that the publishing jobs own are judged: those with their tag, in a Monthly period, for a tagged element
with a code and one of its own cells.  The result is a new snapshot of the table; see ``plans.publish`` for run
folders and restarts.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators import publishing as pub
from labcube.operators.cube import month_counts
from labcube.operators.sizing import bounded_broadcast_all
from labcube.plans.publish import RunFolder, run_folder
from labcube.plans.reports import RESULT_WARD, SAMPLE_WARD
from labcube.session import run_timestamp
from labcube.sources.schemas import DATAVALUE_COLUMNS
from labcube.sources.tables import Tables, load_tables

log = logging.getLogger(__name__)

CELL = ["dataelementid", "categoryoptioncomboid"]


def own_cells(tables: Tables) -> DataFrame:
    """Cells of each tagged element with a code."""
    targets = tables.dataelement.filter(F.col("code").isNotNull() & (F.size("attributevalueids") > 0)).select("dataelementid", "categorycomboid")
    cells = tables.categorycombo.select("categorycomboid", F.explode("categoryoptioncomboids").alias("categoryoptioncomboid"))
    return targets.join(cells, "categorycomboid").select(*CELL).distinct()


def judged(tables: Tables, cfg: Config = DEFAULT_CONFIG, run_ts: datetime | None = None) -> DataFrame:
    """The whole aggregate table with ``deleted`` set anew, and ``change``: 'withdrawn', 'restored' or NULL.

    ``lastupdated`` becomes the run time where ``deleted`` changes.
    """
    cfg = pub.with_publishing_tag(cfg, tables.datavalue)
    cells, periods = bounded_broadcast_all(
        [own_cells(tables).withColumn("owned", F.lit(True)), pub.monthly_periods(tables.period, tables.periodtype, cfg)], cfg.max_broadcast_rows)
    counts = month_counts(tables, cfg, SAMPLE_WARD).unionByName(month_counts(tables, cfg, RESULT_WARD))
    # The reports' targets never meet, so a target, site, month and cell occurs once.
    supported = counts.filter(F.col("startdate").isNotNull()).select(
        F.col("deid").alias("dataelementid"), "sourceid", "categoryoptioncomboid", "startdate", "enddate", F.lit(True).alias("supported"))
    ours = (F.col("storedby") == F.lit(cfg.stored_by)) & (F.col("attributeoptioncomboid") == cfg.attribute_option_combo_id)
    rows = (
        tables.datavalue.select(*DATAVALUE_COLUMNS).join(cells, CELL, "left").join(periods, "periodid", "left")
        .join(supported, [*CELL, "sourceid", "startdate", "enddate"], "left")
    )
    deleted = F.when(ours & F.col("owned") & F.col("startdate").isNotNull(), F.col("supported").isNull()).otherwise(F.col("deleted"))
    changed = ~deleted.eqNullSafe(F.col("deleted"))
    new = {"deleted": deleted, "lastupdated": F.when(changed, F.lit(run_timestamp(tables.spark, run_ts)).cast("timestamp")).otherwise(F.col("lastupdated"))}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in DATAVALUE_COLUMNS],
                       F.when(changed, F.when(deleted, "withdrawn").otherwise("restored")).alias("change"))


def withdraw(tables: Tables, run_dir: str, cfg: Config = DEFAULT_CONFIG, run_ts: datetime | None = None) -> DataFrame:
    """Write the judged table as one snapshot, report what changed, and return the snapshot with its ``change`` column."""
    folder = RunFolder(tables.spark, run_dir)
    done = folder.committed()
    if not done:
        done = folder.new_attempt()
        judged(tables, cfg, run_ts).write.parquet(os.path.join(done, "datavalue"))
        folder.commit(done)
    written = tables.spark.read.parquet(os.path.join(done, "datavalue"))
    found = {r["change"]: r["rows"] for r in changes(written).collect()}
    log.info("%d published counts withdrawn, %d restored", found["withdrawn"], found["restored"])
    return written


def changes(written: DataFrame) -> DataFrame:
    """``change, rows``: how many rows were withdrawn and how many restored."""
    totals = written.agg(*(F.count_if(F.col("change") == c).alias(c) for c in ("withdrawn", "restored")))
    return totals.unpivot([], ["withdrawn", "restored"], "change", "rows")


def withdraw_stale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aggregate table with published counts withdrawn that no event supports any more."""
    return withdraw(load_tables(spark, data_dir), run_folder(spark, "withdraw_stale_counts", data_dir)).select(*DATAVALUE_COLUMNS)
