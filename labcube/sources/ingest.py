"""Loading raw laboratory files into clean tables and quarantine.

Raw files are read with the declared schemas, so a file whose column types
differ fails the load.  Events without a specimen date, or dated after their
entry, and value rows that point at no event or no field, or carry a NULL
value, are written to a quarantine folder with their issue; the rest become
the clean tables.  Exact repeated value rows are loaded once.  Each load
writes a fresh attempt and commits it last, so a rerun after a stop rewrites
the same output and a rerun after a commit returns it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators.sizing import bounded_broadcast
from labcube.plans.publish import RunFolder
from labcube.session import input_fingerprint, location_key, work_dir
from labcube.sources.schemas import SCHEMAS
from labcube.sources.tables import read_table


def _with_issue(name: str) -> T.StructType:
    return T.StructType(list(SCHEMAS[name].fields) + [T.StructField("issue", T.StringType(), True)])


EVENT_ISSUE_SCHEMA = _with_issue("programstageinstance")
VALUE_ISSUE_SCHEMA = _with_issue("trackedentitydatavalue")


def event_issues(events: DataFrame) -> DataFrame:
    """Every event row with its issue: 'missing_date', 'date_after_entry' or NULL."""
    issue = (
        F.when(F.col("executiondate").isNull(), "missing_date")
        .when(F.col("executiondate") > F.col("created"), "date_after_entry")
    )
    return events.withColumn("issue", issue)


def value_issues(values: DataFrame, events: DataFrame, elements: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct value rows with their issue: 'orphan_event', 'unknown_element', 'null_value' or NULL."""
    distinct = values.distinct()
    known_events = events.select("programstageinstanceid").distinct().withColumn("_event", F.lit(True))
    known_fields = bounded_broadcast(
        elements.select("dataelementid").distinct().withColumn("_field", F.lit(True)), cfg.max_broadcast_rows
    )
    j = distinct.join(known_events, "programstageinstanceid", "left").join(known_fields, "dataelementid", "left")
    issue = (
        F.when(F.col("_event").isNull(), "orphan_event")
        .when(F.col("_field").isNull(), "unknown_element")
        .when(F.col("value").isNull(), "null_value")
    )
    return j.select(*[f.name for f in SCHEMAS["trackedentitydatavalue"].fields], issue.alias("issue"))


def write_split(flagged: DataFrame, run_dir: str, table: str, schema) -> DataFrame:
    """Write clean and quarantined rows in one pass, to a folder each; return both with their issue."""
    spark = flagged.sparkSession
    folder = RunFolder(spark, run_dir)
    done = folder.committed()
    if not done:
        done = folder.new_attempt()
        kind = F.when(F.col("issue").isNull(), "clean").otherwise("quarantine")
        flagged.withColumn("rows", kind).write.partitionBy("rows").parquet(os.path.join(done, table))
        folder.commit(done)
    return spark.read.schema(schema).parquet(os.path.join(done, table)).select(*[f.name for f in schema.fields])


def _run_dir(spark: SparkSession, job: str, raw_dir: str, tables: list[str]) -> str:
    return work_dir(spark, "ingest", job, f"source={location_key(raw_dir)}-{input_fingerprint(spark, raw_dir, tables)}")


def load_events(spark: SparkSession, raw_dir: str, run_dir: str) -> DataFrame:
    events = read_table(spark, raw_dir, "programstageinstance")
    return write_split(event_issues(events), run_dir, "programstageinstance", EVENT_ISSUE_SCHEMA)


def load_values(spark: SparkSession, raw_dir: str, run_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    values = read_table(spark, raw_dir, "trackedentitydatavalue")
    events = read_table(spark, raw_dir, "programstageinstance")
    elements = read_table(spark, raw_dir, "dataelement")
    flagged = value_issues(values, events, elements, cfg)
    return write_split(flagged, run_dir, "trackedentitydatavalue", VALUE_ISSUE_SCHEMA)


# ---- jobs over a folder of raw files


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw event files, flag missing or after-entry specimen dates, write clean and quarantine."""
    return load_events(spark, data_dir, _run_dir(spark, "events", data_dir, ["programstageinstance"]))


def ingest_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw value files, drop exact copies, quarantine orphan, unknown-field and NULL rows."""
    return load_values(spark, data_dir, _run_dir(
        spark, "values", data_dir, ["programstageinstance", "trackedentitydatavalue", "dataelement"]))
