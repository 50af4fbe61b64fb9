"""Data-quality checks on the laboratory and metadata tables.

The reports drop blank, unmapped and orphan values silently; these jobs make
what they drop visible, so that a data manager can fix codes, metadata or
feeds before counts are published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from labcube.config import DEFAULT_CONFIG, Config
from labcube.functions.codes import non_blank
from labcube.functions.dates import month_start
from labcube.operators import crosswalks as xw
from labcube.operators import eav
from labcube.operators.cube import (
    ANY_FIELD,
    RESULT,
    SAMPLE,
    TARGET,
    WARD,
    branch_lookups,
    build_cube_lookups,
    cube_cells,
    mapped_values,
)
from labcube.operators.sizing import bounded_broadcast_all, counted_broadcast, dealt
from labcube.plans.reports import RESULT_WARD
from labcube.sources.schemas import DATAVALUE_KEY
from labcube.sources.tables import Tables, load_tables

# Salt buckets of the two-level top-k: a field with many distinct values is
# ranked in this many parts before the per-field ranking.
TOP_K_SALT = 64


def duplicate_codes(tables: Tables) -> DataFrame:
    """Codes held by two or more elements or options (exact comparison)."""

    def dupes(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return (
            df.filter(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.sort_array(F.collect_list(id_col)).alias("ids"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2)
            .select(F.lit(table).alias("table_name"), "code", "ids", "n")
        )

    return dupes(tables.dataelement, "dataelement", "dataelementid").unionByName(
        dupes(tables.dataelementcategoryoption, "dataelementcategoryoption", "categoryoptionid")
    )


def dangling_references(tables: Tables) -> DataFrame:
    """Metadata references whose target row does not exist, one row per distinct reference."""

    def check(df: DataFrame, table: str, row_col: str, ref_col: str, is_array: bool,
              target: DataFrame, target_col: str) -> DataFrame:
        ref = F.explode(ref_col) if is_array else F.col(ref_col)
        refs = df.select(F.col(row_col).alias("row_id"), ref.alias("missing_id")).filter(
            F.col("missing_id").isNotNull()
        )
        missing = refs.join(target.select(F.col(target_col).alias("missing_id")), "missing_id", "left_anti")
        return missing.select(
            F.lit(table).alias("table_name"), "row_id", F.lit(ref_col).alias("column_name"), "missing_id"
        )

    t = tables
    checks = [
        check(t.categorycombo, "categorycombo", "categorycomboid", "categoryoptioncomboids", True,
              t.categoryoptioncombo, "categoryoptioncomboid"),
        check(t.categoryoptioncombo, "categoryoptioncombo", "categoryoptioncomboid", "categoryoptionids", True,
              t.dataelementcategoryoption, "categoryoptionid"),
        check(t.dataelement, "dataelement", "dataelementid", "categorycomboid", False,
              t.categorycombo, "categorycomboid"),
        check(t.dataelement, "dataelement", "dataelementid", "attributevalueids", True,
              t.attributevalue, "attributevalueid"),
        check(t.dataelementcategoryoption, "dataelementcategoryoption", "categoryoptionid", "attributevalueids",
              True, t.attributevalue, "attributevalueid"),
        check(t.attributevalue, "attributevalue", "attributevalueid", "attributeid", False,
              t.attribute, "attributeid"),
        check(t.dataelementgroup, "dataelementgroup", "dataelementgroupid", "dataelementids", True,
              t.dataelement, "dataelementid"),
    ]
    return reduce(DataFrame.unionByName, checks).distinct()


def value_conflicts(tables: Tables) -> DataFrame:
    """(event, field) pairs holding two or more distinct non-NULL values."""
    tedv = tables.trackedentitydatavalue.select(*eav.VALUE_KEY).filter(F.col("value").isNotNull())
    distinct = eav.of_events(tables, tedv, tables.programstageinstance).distinct()
    return (
        distinct.groupBy("programstageinstanceid", "dataelementid")
        .agg(F.sort_array(F.collect_list("value")).alias("values"), F.count(F.lit(1)).alias("n_values"))
        .filter(F.col("n_values") >= 2)
    )


def orphan_values(tables: Tables) -> DataFrame:
    """Value rows pointing at missing events, per field: rows and distinct missing events."""
    tedv = tables.trackedentitydatavalue.select("programstageinstanceid", "dataelementid")
    events = tables.programstageinstance.select("programstageinstanceid")
    orphans = dealt(tables, tedv).join(dealt(tables, events), "programstageinstanceid", "left_anti")
    per_event = orphans.groupBy("dataelementid", "programstageinstanceid").agg(F.count(F.lit(1)).alias("n"))
    return per_event.groupBy("dataelementid").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("events")
    )


def unmapped_values(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Raw organism, sample, ward and result values that no metadata maps.

    Organism values count as mapped when any element (whatever its code)
    carries a tag with that text; results when an option serves the field
    through antibiotic and result tags.
    """
    fields, value_map = branch_lookups(tables, cfg, [(TARGET, "tag_suffixed"), (SAMPLE, None), (WARD, None), (RESULT, "tags")])
    tags = xw.element_tags(tables).select(
        F.lit(TARGET).alias("role"), F.lit(ANY_FIELD).cast("bigint").alias("map_field"), F.col("tag_text").alias("key")
    )
    known = value_map.select("role", "map_field", "key").unionByName(tags).distinct()
    fields, known = bounded_broadcast_all([fields, known], cfg.max_broadcast_rows)
    # Other fields and mapped values go within the scan; only what is left is shuffled to the events.
    values = tables.trackedentitydatavalue.select(*eav.VALUE_KEY).filter(non_blank(F.col("value"))).join(fields, "dataelementid")
    keyed = values.withColumn("key", F.col("value")).withColumn(
        "map_field", F.when(F.col("field_specific"), F.col("dataelementid")).otherwise(F.lit(ANY_FIELD))
    )
    events = tables.programstageinstance.select("programstageinstanceid")
    unmapped = keyed.join(known, ["role", "map_field", "key"], "left_anti").join(events, "programstageinstanceid", "left_semi")
    names = F.create_map(*[x for r, n in [(TARGET, "organism"), (SAMPLE, "sample"), (WARD, "ward"),
                                           (RESULT, "result")] for x in (F.lit(r), F.lit(n))])
    per_event = unmapped.groupBy("role", "dataelementid", "value", "programstageinstanceid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_event.groupBy("role", "dataelementid", "value").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("events")
    ).select(names[F.col("role")].alias("dimension"), "dataelementid", "value", "rows", "events")


MISSING_REASONS = ["no_target", "no_sample", "no_result", "no_ward", "no_cell"]


def missing_dimensions(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Events that produce no flagship count, by the first branch they lack."""
    spec = RESULT_WARD
    lookups = build_cube_lookups(tables, cfg, spec)
    mapped = mapped_values(tables, lookups.values)
    branches = mapped.groupBy("programstageinstanceid").agg(
        *[F.max((F.col("role") == F.lit(r)).cast("int")).alias(f"has_{r}") for r in (TARGET, SAMPLE, RESULT, WARD)]
    )
    with_cells = cube_cells(tables, cfg, spec, lookups, event_cols=("programstageinstanceid",)).select(
        "programstageinstanceid"
    ).distinct().withColumn("has_cell", F.lit(1))
    events = tables.programstageinstance.select("programstageinstanceid")
    flags = events.join(branches, "programstageinstanceid", "left").join(
        with_cells, "programstageinstanceid", "left"
    )
    reason = (
        F.when(F.col(f"has_{TARGET}").isNull() | (F.col(f"has_{TARGET}") == 0), "no_target")
        .when(F.coalesce(F.col(f"has_{SAMPLE}"), F.lit(0)) == 0, "no_sample")
        .when(F.coalesce(F.col(f"has_{RESULT}"), F.lit(0)) == 0, "no_result")
        .when(F.coalesce(F.col(f"has_{WARD}"), F.lit(0)) == 0, "no_ward")
        .otherwise("no_cell")
    )
    counted = flags.filter(F.col("has_cell").isNull()).groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("events")
    )
    reasons = tables.spark.createDataFrame([(r,) for r in MISSING_REASONS], "reason STRING")
    return reasons.join(counted, "reason", "left").select(
        "reason", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def null_dates(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per site: events without a specimen date and their value rows."""
    undated = tables.programstageinstance.filter(F.col("executiondate").isNull()).select(
        "programstageinstanceid", F.col("organisationunitid").alias("sourceid")
    )
    values = tables.trackedentitydatavalue.select("programstageinstanceid").join(
        counted_broadcast(undated, cfg.max_broadcast_rows), "programstageinstanceid"
    )
    counted = undated.select("sourceid", F.lit(1).alias("event"), F.lit(0).alias("row")).unionByName(
        values.select("sourceid", F.lit(0).alias("event"), F.lit(1).alias("row"))
    )
    return counted.groupBy("sourceid").agg(F.sum("event").alias("events"), F.sum("row").alias("value_rows"))


def key_check(datavalue: DataFrame) -> DataFrame:
    """Five-column keys held by two or more aggregate rows."""
    return datavalue.groupBy(*DATAVALUE_KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)


def top_values(tables: Tables, k: int = 10) -> DataFrame:
    """The k most frequent raw values of every field, ties by value.

    Exact two-level top-k: values are ranked within (field, hash bucket)
    first, and only each bucket's top k meet in the per-field ranking, so a
    field with millions of distinct values is never ranked in one task.
    """
    counts = (
        tables.trackedentitydatavalue.filter(F.col("value").isNotNull())
        .groupBy("dataelementid", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(TOP_K_SALT))
    local = Window.partitionBy("dataelementid", "bucket").orderBy(*order)
    candidates = (
        counts.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(local))
        .filter(F.col("r") <= k)
        .drop("r", "bucket")
    )
    final = Window.partitionBy("dataelementid").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final).cast("int"))
        .filter(F.col("rank") <= k)
        .select("dataelementid", "rank", "value", "rows")
    )


def site_month_events(tables: Tables) -> DataFrame:
    """Events and soft-deleted events per site and month."""
    psi = tables.programstageinstance
    return psi.groupBy(
        F.col("organisationunitid").alias("sourceid"), month_start("executiondate").alias("startdate")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("deleted"), 1).otherwise(0)).cast("bigint").alias("deleted_events"),
    )


# ---- jobs over a folder of tables


def metadata_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes shared by several elements or options."""
    return duplicate_codes(load_tables(spark, data_dir))


def dangling_metadata_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata ids that point at no row."""
    return dangling_references(load_tables(spark, data_dir))


def event_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events holding several different values for one field."""
    return value_conflicts(load_tables(spark, data_dir))


def orphan_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value rows of events that do not exist, per field."""
    return orphan_values(load_tables(spark, data_dir))


def unmapped_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values the flagship report drops because no metadata maps them."""
    return unmapped_values(load_tables(spark, data_dir))


def events_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without a flagship count, by first missing branch."""
    return missing_dimensions(load_tables(spark, data_dir))


def null_date_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without a specimen date per site, with their value rows."""
    return null_dates(load_tables(spark, data_dir))


def datavalue_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated five-column keys in the aggregate table."""
    return key_check(load_tables(spark, data_dir).datavalue)


def top_raw_values_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent raw values of every field."""
    return top_values(load_tables(spark, data_dir))


def site_month_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per site and month, the denominator of surveillance rates."""
    return site_month_events(load_tables(spark, data_dir))
