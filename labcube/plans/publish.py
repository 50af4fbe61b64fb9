"""Publishing jobs: run a report and merge it into the aggregate table.

A publish run writes a new snapshot instead of changing tables in place, and of
the aggregate table only the periods for which it has rows; the others are
taken from the table it started from.  Each run has a run folder, keyed by
job, input files and run time.  Every attempt writes into its own
``attempt-<id>`` folder, and a marker that names it is written last.  A run that
stops before or while it writes its marker leaves an attempt nobody reads;
rerunning with the same run time writes a fresh attempt, and once one is
committed a rerun returns it unchanged.  Nothing is deleted.

Rows without a month are counted, logged and recorded with the marker, but
not published.  A repeated staged key fails the run before anything of it is
written.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.functions.codes import is_suffixed_target
from labcube.operators import publishing as pub
from labcube.operators.sizing import bounded_broadcast
from labcube.plans.reports import report
from labcube.session import input_fingerprint, location_key, run_timestamp, work_dir
from labcube.sources.schemas import DATAVALUE_COLUMNS, PERIOD_COLUMNS, SCHEMAS
from labcube.sources.tables import Tables, load_tables

log = logging.getLogger(__name__)

# Staged rows per stored row from which a merge looks stored rows up, instead of sorting both: a task then holds few of them.
FEW_STORED = 4


class RunFolder:
    """Attempts and commit markers of one run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def marker(self) -> dict | None:
        """What the committed attempt recorded, with its folder as ``attempt``; None before a commit.

        Each attempt has a marker folder of its own, so one that was left unfinished is
        empty and in nobody's way.
        """
        try:
            rows = self.spark.read.json(
                os.path.join(self.path, "_committed-*"), schema="attempt STRING, skipped BIGINT").orderBy("attempt").limit(1).collect()
        except AnalysisException:
            return None
        return {**rows[0].asDict(), "attempt": os.path.join(self.path, rows[0]["attempt"])} if rows else None

    def committed(self) -> str | None:
        found = self.marker()
        return found["attempt"] if found else None

    def new_attempt(self) -> str:
        return os.path.join(self.path, f"attempt-{uuid.uuid4().hex}")

    def commit(self, attempt: str, skipped: int = 0) -> None:
        name = os.path.basename(attempt)
        self.spark.createDataFrame([(name, skipped)], "attempt STRING, skipped BIGINT").coalesce(1).write.json(
            os.path.join(self.path, f"_committed-{name}"))


@dataclass
class Published:
    """The tables after a committed publish run."""

    path: str
    period: DataFrame
    datavalue: DataFrame
    merge: DataFrame
    skipped: int

    @property
    def summary(self) -> DataFrame:
        """Keys per merge action, and the report rows skipped for having no month."""
        skipped = self.merge.sparkSession.createDataFrame([("skipped_without_month", self.skipped)], "metric STRING, rows BIGINT")
        return pub.merge_summary(self.merge).select(F.col("action").alias("metric"), "rows").unionByName(skipped)


def _read(tables: Tables, attempts: list[str], added_periods: bool, skipped: int, cfg: Config) -> Published:
    """The tables that result from merges written for some periods, beside the rows of all others."""
    spark = tables.spark
    written = spark.read.parquet(*[os.path.join(a, "merge") for a in attempts])
    touched = bounded_broadcast(written.select("periodid").distinct(), cfg.max_broadcast_rows)
    merge = written.unionByName(pub.kept_rows(tables.datavalue.join(touched, "periodid", "left_anti")))
    period = spark.read.schema(SCHEMAS["period"]).parquet(*[os.path.join(a, "period") for a in attempts])
    if added_periods:
        period = tables.period.select(*PERIOD_COLUMNS).unionByName(period.select(*PERIOD_COLUMNS))
    return Published(attempts[-1], period, merge.select(*DATAVALUE_COLUMNS), merge, skipped)


def committed_attempts(spark: SparkSession, folders: str) -> list[str]:
    """The committed attempts of all run folders that a path pattern matches, in order of folder."""
    try:
        markers = spark.read.json(os.path.join(folders, "_committed-*"), schema="attempt STRING, skipped BIGINT").select(
            F.input_file_name().alias("file"), "attempt").collect()
    except AnalysisException:
        return []
    found: dict[str, str] = {}
    for m in sorted(markers, key=lambda m: m["attempt"]):
        folder = unquote(m["file"].split("/_committed-")[0])
        folder = "/" + folder.removeprefix("file:").lstrip("/") if folder.startswith("file:") else folder
        found.setdefault(folder, os.path.join(folder, m["attempt"]))
    return [found[f] for f in sorted(found)]


def merged_tables(tables: Tables, attempts: list[str], cfg: Config) -> Published:
    """The tables after several merges into periods of their own, each with the periods it added."""
    return _read(tables, attempts, True, 0, cfg)


def publish_counts(
    tables: Tables, counts: DataFrame, run_dir: str, cfg: Config = DEFAULT_CONFIG, run_ts: datetime | None = None,
) -> Published:
    """Merge report rows (with Monthly-only period ids) into the aggregate table as a new snapshot."""
    spark = tables.spark
    run_ts = run_timestamp(spark, run_ts)
    folder = RunFolder(spark, run_dir)
    done = folder.marker()
    if done:
        return _read(tables, [done["attempt"]], False, done["skipped"], cfg)

    cfg = pub.with_publishing_tag(cfg, tables.datavalue)
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    staged = pub.stage_data_values(counts, cfg, run_ts)
    # One row per month.
    months = pub.staged_months(staged).persist(StorageLevel.MEMORY_AND_DISK)
    period = pub.extend_periods(tables.period, tables.periodtype, pub.missing_periods(months), cfg)
    skipped = months.filter(F.col("startdate").isNull()).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if skipped:
        log.warning("%d report rows have no month and are not published", skipped)
    by_month = pub.one_period_a_month(period, tables.periodtype, cfg)
    pub.assert_unique_keys(pub.resolve_staged(staged, period, tables.periodtype, cfg), by_month)

    attempt = folder.new_attempt()
    period.write.parquet(os.path.join(attempt, "period"))
    period = spark.read.schema(SCHEMAS["period"]).parquet(os.path.join(attempt, "period"))
    touched = bounded_broadcast(pub.staged_periods(months, period, tables.periodtype, cfg), cfg.max_broadcast_rows)
    stored = tables.datavalue.join(touched, "periodid", "left_semi")
    rows = months.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if stored.count() * FEW_STORED <= rows:
        stored = stored.hint("shuffle_hash")
    resolved = pub.resolve_staged(staged, period, tables.periodtype, cfg)
    pub.merge_frame(stored, resolved, cfg, run_ts).write.parquet(os.path.join(attempt, "merge"))
    months.unpersist()
    counts.unpersist()
    folder.commit(attempt, skipped)
    return _read(tables, [attempt], False, skipped, cfg)


def publish_report(
    tables: Tables, name: str, run_dir: str, cfg: Config = DEFAULT_CONFIG, run_ts: datetime | None = None
) -> Published:
    """Run a count report with the Monthly-only period lookup and publish it."""
    return publish_counts(tables, report(tables, name, cfg, monthly_periods_only=True), run_dir, cfg, run_ts)


# The tables that the count reports and the merge read.
INPUTS = [
    "programstageinstance", "trackedentitydatavalue", "dataelement", "dataelementgroup", "attribute", "attributevalue",
    "dataelementcategoryoption", "categoryoptioncombo", "categorycombo", "period", "periodtype", "datavalue",
]


def run_folder(spark: SparkSession, job: str, data_dir: str, run_ts: datetime | None = None) -> str:
    """Run folder under the shared checkpoint folder: job / input location and files / run time."""
    ts = run_timestamp(spark, run_ts)
    source = f"source={location_key(data_dir)}-{input_fingerprint(spark, data_dir, INPUTS)}"
    return work_dir(spark, "publish", job, source, f"run={ts.strftime('%Y%m%dT%H%M%S%fZ')}")


def publish_all(tables: Tables, run_dir: str, cfg: Config = DEFAULT_CONFIG, run_ts: datetime | None = None) -> Published:
    """The ward report, then the antibiotic-result report on its output, with one run time."""
    first = publish_report(tables, "organism_sample_ward_counts", os.path.join(run_dir, "1-sample-ward"), cfg, run_ts)
    after = tables.replace(period=first.period, datavalue=first.datavalue)
    return publish_report(after, "organism_sample_result_ward_counts", os.path.join(run_dir, "2-result-ward"), cfg,
                          run_ts)


def _publish_job(spark: SparkSession, data_dir: str, name: str, job: str) -> Published:
    tables = load_tables(spark, data_dir)
    return publish_report(tables, name, run_folder(spark, job, data_dir))


def flagship_published(spark: SparkSession, data_dir: str) -> Published:
    return _publish_job(spark, data_dir, "organism_sample_result_ward_counts", "publish_result_ward_counts")


# ---- jobs over a folder of tables


def publish_result_ward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flagship cube; returns the merged aggregate table."""
    return flagship_published(spark, data_dir).datavalue


def publish_sample_ward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the organism x sample x ward cube; returns the merged aggregate table."""
    return _publish_job(spark, data_dir, "organism_sample_ward_counts", "publish_sample_ward_counts").datavalue


def publish_result_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the code-convention sample x result cube; returns the merged aggregate table."""
    return _publish_job(
        spark, data_dir, "organism_sample_result_counts_by_code", "publish_result_counts_by_code"
    ).datavalue


def publish_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sample-type cube; returns the merged aggregate table."""
    return _publish_job(spark, data_dir, "organism_sample_counts", "publish_sample_counts").datavalue


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ward report and then the flagship report in one run."""
    tables = load_tables(spark, data_dir)
    return publish_all(tables, run_folder(spark, "publish_all_reports", data_dir)).datavalue


def upsert_data_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged flagship counts into the aggregate table (new snapshot)."""
    return flagship_published(spark, data_dir).datavalue


def changed_data_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows the flagship publish run inserted or updated, for loading into the source system."""
    published = flagship_published(spark, data_dir)
    changed = published.merge.filter(F.col("action").isin("insert", "update")).select(*DATAVALUE_COLUMNS, "action")
    folder = RunFolder(spark, os.path.join(published.path, "changed"))
    done = folder.committed()
    if not done:
        done = folder.new_attempt()
        changed.write.parquet(done)
        folder.commit(done)
    return spark.read.schema(changed.schema).parquet(done)


def datavalue_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated (and of those, with a changed value) and kept by the flagship publish."""
    return pub.merge_summary(flagship_published(spark, data_dir).merge)


def datavalue_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose row differs before and after the flagship publish."""
    merge = flagship_published(spark, data_dir).merge
    return merge.filter("row_changed").select(
        "dataelementid", "periodid", "sourceid", "categoryoptioncomboid", "attributeoptioncomboid",
        "action", "old_value", F.col("value").alias("new_value"),
    )


# ---- publish steps on their own


def staged_flagship(tables: Tables, cfg: Config = DEFAULT_CONFIG, run_ts: datetime | None = None) -> DataFrame:
    counts = report(tables, "organism_sample_result_ward_counts", cfg)
    return pub.stage_data_values(counts, pub.with_publishing_tag(cfg, tables.datavalue), run_timestamp(tables.spark, run_ts))


def stage_data_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows shaped for the aggregate table, before periods are resolved."""
    return staged_flagship(load_tables(spark, data_dir))


def flagship_missing_periods(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    counts = report(tables, "organism_sample_result_ward_counts", cfg, monthly_periods_only=True)
    return pub.missing_periods(counts)


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of the flagship report that have no Monthly period yet."""
    return flagship_missing_periods(load_tables(spark, data_dir))


def extend_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period table with a Monthly row added for every month the flagship report lacks."""
    return flagship_published(spark, data_dir).period


def stale_values(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the publishing tag for '_AW' elements whose key the flagship no longer stages."""
    counts = report(tables, "organism_sample_result_ward_counts", cfg, monthly_periods_only=True)
    staged_keys = counts.filter(F.col("periodid").isNotNull()).select(
        F.col("deid").alias("dataelementid"), "periodid", "sourceid", "categoryoptioncomboid",
        F.lit(cfg.attribute_option_combo_id).cast("bigint").alias("attributeoptioncomboid"),
    )
    aw = tables.dataelement.filter(is_suffixed_target(F.col("code"), cfg.target_suffix)).select("dataelementid")
    tag = pub.with_publishing_tag(cfg, tables.datavalue).stored_by
    dv = tables.datavalue.filter(F.col("storedby") == F.lit(tag)).join(
        bounded_broadcast(aw, cfg.max_broadcast_rows), "dataelementid", "left_semi"
    )
    return dv.join(staged_keys, pub.DATAVALUE_KEY, "left_anti").select(*DATAVALUE_COLUMNS)


def stale_data_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published counts a fresh recount no longer produces (the merge keeps them)."""
    return stale_values(load_tables(spark, data_dir))


def reconcile(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Fresh flagship counts against the stored counts, key by key."""
    counts = report(tables, "organism_sample_result_ward_counts", cfg, monthly_periods_only=True)
    fresh = counts.filter(F.col("periodid").isNotNull()).select(
        F.col("deid").alias("dataelementid"), "periodid", "sourceid", "categoryoptioncomboid",
        F.lit(cfg.attribute_option_combo_id).cast("bigint").alias("attributeoptioncomboid"),
        F.col("value").alias("report_value"), F.lit(True).alias("_fresh"),
    )
    aw = tables.dataelement.filter(is_suffixed_target(F.col("code"), cfg.target_suffix)).select("dataelementid")
    stored = tables.datavalue.join(bounded_broadcast(aw, cfg.max_broadcast_rows), "dataelementid", "left_semi").select(
        *pub.DATAVALUE_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("_stored")
    )
    j = fresh.join(stored, pub.DATAVALUE_KEY, "full")
    status = (
        F.when(F.col("_stored").isNull(), "missing_in_table")
        .when(F.col("_fresh").isNull(), "missing_in_report")
        .when(F.col("stored_value").eqNullSafe(F.col("report_value").cast("string")), "match")
        .otherwise("differs")
    )
    return j.select(*pub.DATAVALUE_KEY, "report_value", "stored_value", status.alias("status"))


def reconcile_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh flagship counts compared with the aggregate table."""
    return reconcile(load_tables(spark, data_dir))
