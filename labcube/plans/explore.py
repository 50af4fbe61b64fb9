"""Exploration queries used to check counts and metadata by hand.

* ``organism_sample_pair_counts`` counts events per raw 'organism:sample'
  label, month and site with no metadata mapping, an independent cross-check
  of the reports' totals.
* ``events_with_known_organism`` / ``events_with_known_sample`` list events
  whose value equals some data element's code.
* ``combo_cell_listing``, ``option_cell_listing`` and
  ``category_combo_by_uid`` show the category metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.functions.codes import non_blank
from labcube.functions.dates import month_label
from labcube.operators import eav
from labcube.operators.sizing import bounded_broadcast
from labcube.sources.tables import Tables, load_tables


def pair_counts(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Events per raw ``organism:sample`` label, ``yyyyMM`` month and site.

    Organism rows count whatever their value (a NULL adds nothing to the
    label); sample rows only when non-blank.  Each side of the label is the
    event's distinct values concatenated in code-point order.
    """
    fields = eav.config_fields(tables, cfg)
    roles = fields["organism"].select("dataelementid", F.lit("o").alias("side")).unionByName(
        fields["sample"].select("dataelementid", F.lit("s").alias("side"))
    )
    rows = (
        tables.trackedentitydatavalue.select("programstageinstanceid", "dataelementid", "value")
        .join(bounded_broadcast(roles, cfg.max_broadcast_rows), "dataelementid")
        .filter((F.col("side") == "o") | non_blank(F.col("value")))
        .select("programstageinstanceid", "side", "value")
        .distinct()
    )
    per_event = rows.groupBy("programstageinstanceid").agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("side") == "o", F.col("value")))), "").alias("o"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("side") == "s", F.col("value")))), "").alias("s"),
    )
    events = tables.programstageinstance.select(
        "programstageinstanceid", F.col("organisationunitid").alias("sourceid"),
        month_label("executiondate").alias("period"),
    )
    labelled = per_event.join(events, "programstageinstanceid").select(
        F.concat("o", F.lit(":"), "s").alias("so"), "period", "sourceid"
    )
    return labelled.groupBy("so", "period", "sourceid").agg(F.count(F.lit(1)).alias("count")).select(
        "so", "count", "period", "sourceid"
    )


def events_with_known_code(tables: Tables, fields: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Events whose value of the given fields equals some element's code; one row per (event, value)."""
    codes = bounded_broadcast(
        tables.dataelement.filter(F.col("code").isNotNull()).select(F.col("code").alias("value")).distinct(),
        cfg.max_broadcast_rows,
    )
    known = eav.existing_event_values(tables, fields).join(codes, "value", "left_semi")
    pairs = known.select("programstageinstanceid", "value").distinct()
    events = tables.programstageinstance.select(
        "programstageinstanceid",
        month_label("executiondate").alias("period"),
        F.col("organisationunitid").alias("sourceid"),
    )
    return pairs.join(events, "programstageinstanceid").select("programstageinstanceid", "period", "sourceid")


def combo_cells_with_options(tables: Tables, combo_id: int) -> DataFrame:
    """Every (cell entry, option entry) of one combo, list repeats kept."""
    combo = tables.categorycombo.filter(F.col("categorycomboid") == F.lit(combo_id)).select(
        F.col("name").alias("combo_name"), F.explode("categoryoptioncomboids").alias("categoryoptioncomboid")
    )
    cells = tables.categoryoptioncombo.select(
        "categoryoptioncomboid", F.col("name").alias("cell_name"), F.col("uid").alias("cell_uid"), "categoryoptionids"
    )
    options = tables.dataelementcategoryoption.select(
        "categoryoptionid", F.col("name").alias("option_name"), F.col("uid").alias("option_uid")
    )
    listed = combo.join(cells, "categoryoptioncomboid").select(
        "categoryoptioncomboid", "cell_name", "cell_uid", "combo_name",
        F.explode("categoryoptionids").alias("categoryoptionid"),
    )
    return listed.join(options, "categoryoptionid")


def combo_cell_listing_of(tables: Tables, combo_id: int) -> DataFrame:
    return combo_cells_with_options(tables, combo_id).select("cell_name", "cell_uid", "combo_name", "option_name")


def option_cell_listing_of(tables: Tables, option_id: int, combo_id: int) -> DataFrame:
    """Distinct cells listed in the combo whose option list holds the option."""
    combo = tables.categorycombo.filter(F.col("categorycomboid") == F.lit(combo_id)).select(
        F.col("name").alias("combo_name"), F.explode("categoryoptioncomboids").alias("categoryoptioncomboid")
    ).distinct()
    cells = tables.categoryoptioncombo.filter(F.array_contains("categoryoptionids", F.lit(option_id))).select(
        "categoryoptioncomboid", F.col("name").alias("cell_name"), F.col("uid").alias("cell_uid"),
        F.lit(option_id).cast("bigint").alias("categoryoptionid"),
    )
    option = tables.dataelementcategoryoption.filter(F.col("categoryoptionid") == F.lit(option_id)).select(
        "categoryoptionid", F.col("uid").alias("option_uid"), F.col("name").alias("option_name")
    )
    found = combo.join(cells, "categoryoptioncomboid")
    return found.join(option, "categoryoptionid").select(
        "cell_name", "cell_uid", "option_uid", "option_name", "combo_name"
    )


def metadata_lookup(tables: Tables, table: str, uid: str | None = None) -> DataFrame:
    """A whole metadata table, or its rows with the given uid (exact match)."""
    df = tables[table]
    return df if uid is None else df.filter(F.col("uid") == F.lit(uid))


def category_combo_by_uid_of(tables: Tables, uid: str) -> DataFrame:
    return metadata_lookup(tables, "categorycombo", uid)


# ---- jobs over a folder of tables


def organism_sample_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per raw organism:sample label, month and site."""
    return pair_counts(load_tables(spark, data_dir))


def events_with_known_organism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose organism value equals some element code."""
    tables = load_tables(spark, data_dir)
    return events_with_known_code(tables, eav.fields_by_code(tables, DEFAULT_CONFIG.organism_code))


def events_with_known_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose sample value equals some element code (element codes, not option codes)."""
    tables = load_tables(spark, data_dir)
    return events_with_known_code(tables, eav.fields_by_uid(tables, DEFAULT_CONFIG.sample_uid))


def combo_cell_listing(spark: SparkSession, data_dir: str, combo_id: int | None = None) -> DataFrame:
    """Every cell of a combo with each option it contains."""
    return combo_cell_listing_of(load_tables(spark, data_dir), combo_id or DEFAULT_CONFIG.inspect_combo_id)


def option_cell_listing(
    spark: SparkSession, data_dir: str, option_id: int | None = None, combo_id: int | None = None
) -> DataFrame:
    """Cells of a combo that contain a given option."""
    return option_cell_listing_of(
        load_tables(spark, data_dir),
        option_id or DEFAULT_CONFIG.inspect_option_id,
        combo_id or DEFAULT_CONFIG.inspect_combo_id,
    )


def category_combo_by_uid(spark: SparkSession, data_dir: str, uid: str | None = None) -> DataFrame:
    """The categorycombo row(s) with a given uid."""
    return category_combo_by_uid_of(load_tables(spark, data_dir), uid or DEFAULT_CONFIG.inspect_combo_uid)
