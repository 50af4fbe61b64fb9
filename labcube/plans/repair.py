"""Repair of coded values that differ from a known code only in case, outer spaces or character width.

The reports match exact texts, so ' ECO ' or full-width 'ＥＣＯ' counts nowhere.  Repairing writes a
value table in which such values carry the known text; the reports read it in place of the stored one.
Normal forms are computed for distinct values only, so Python sees few rows whatever the table's size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcube.config import DEFAULT_CONFIG, Config
from labcube.functions.codes import non_blank
from labcube.functions.forms import normal_form
from labcube.operators import crosswalks as xw
from labcube.operators.eav import config_fields
from labcube.operators.sizing import bounded_broadcast, released_lookups
from labcube.plans.publish import RunFolder
from labcube.session import input_fingerprint, location_key, work_dir
from labcube.sources.schemas import SCHEMAS
from labcube.sources.tables import Tables, load_tables, read_table

FIELD_VALUE = ["dataelementid", "value"]


def accepted_values(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """``dataelementid, value``: the texts that the reports map, per field."""
    fields = config_fields(tables, cfg)
    options = xw.options_by_code(tables).select(F.col("code").alias("value"))
    texts = {"organism": xw.element_tags(tables).select(F.col("tag_text").alias("value")), "sample": options, "ward": options}
    found = xw.result_option_crosswalk(tables, cfg).select("dataelementid", F.col("result_value").alias("value"))
    for role, known in texts.items():
        of_role = fields[role].withColumn("role", F.lit(role)).join(known.withColumn("role", F.lit(role)), "role")
        found = found.unionByName(of_role.select(*FIELD_VALUE))
    return found.filter(non_blank(F.col("value"))).distinct()


def repairs(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """``dataelementid, value, repaired``: each value that is no accepted text but has the form of exactly one."""
    accepted = bounded_broadcast(accepted_values(tables, cfg), cfg.max_broadcast_rows)
    only = (
        accepted.withColumn("form", normal_form("value")).groupBy("dataelementid", "form")
        .agg(F.min("value").alias("repaired"), F.count(F.lit(1)).alias("n")).filter("n = 1").drop("n")
    )
    fields = bounded_broadcast(accepted.select("dataelementid").distinct(), cfg.max_broadcast_rows)
    stored = tables.trackedentitydatavalue.select(*FIELD_VALUE).filter(non_blank(F.col("value")))
    unknown = stored.join(fields, "dataelementid", "left_semi").distinct().join(accepted, FIELD_VALUE, "left_anti")
    return unknown.withColumn("form", normal_form("value")).join(only, ["dataelementid", "form"]).select(*FIELD_VALUE, "repaired")


def repaired_values(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every row of the value table, repaired where it can be; ``original_value`` is the stored text."""
    known = bounded_broadcast(repairs(tables, cfg), cfg.max_broadcast_rows)
    return tables.trackedentitydatavalue.join(known, FIELD_VALUE, "left").select(
        "programstageinstanceid", "dataelementid", F.coalesce("repaired", "value").alias("value"), "created", "storedby",
        F.col("value").alias("original_value"))


def write_repaired(tables: Tables, run_dir: str, cfg: Config = DEFAULT_CONFIG) -> str:
    """Writes the repaired value table once and returns the folder that holds it under the table's own name."""
    run = RunFolder(tables.spark, run_dir)
    done = run.committed()
    if not done:
        done = run.new_attempt()
        with released_lookups():
            repaired_values(tables, cfg).write.parquet(os.path.join(done, "trackedentitydatavalue.parquet"))
        run.commit(done)
    return done


def with_repaired(tables: Tables, folder: str) -> Tables:
    """The tables with the repaired values in place of the stored ones, for any report."""
    return tables.replace(trackedentitydatavalue=read_table(tables.spark, folder, "trackedentitydatavalue"))


# The tables that the repair reads.
INPUTS = ["trackedentitydatavalue", "dataelement", "dataelementgroup", "attribute", "attributevalue", "dataelementcategoryoption"]


def repair_coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value table with misspelt codes repaired, so that the reports count their events."""
    run = work_dir(spark, "repaired", f"source={location_key(data_dir)}-{input_fingerprint(spark, data_dir, INPUTS)}")
    folder = write_repaired(load_tables(spark, data_dir), run)
    schema = T.StructType([*SCHEMAS["trackedentitydatavalue"].fields, T.StructField("original_value", T.StringType())])
    return spark.read.schema(schema).parquet(os.path.join(folder, "trackedentitydatavalue.parquet"))
