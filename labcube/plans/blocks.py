"""The count reports' building blocks, each runnable on its own.

These expose the intermediate results of the cube so that someone checking a
count can follow it: which values were selected, what each one mapped to, the
per-event combinations and the cells they land in, and the metadata
crosswalks behind the mappings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators import crosswalks as xw
from labcube.operators import eav
from labcube.operators.cube import (
    RESULT,
    SAMPLE,
    TARGET,
    WARD,
    build_branch_lookups,
    event_combination_cells,
    event_combinations,
    mapped_values,
)
from labcube.plans.reports import RESULT_WARD
from labcube.sources.tables import Tables, load_tables

KEY = ["programstageinstanceid", "dataelementid", "value"]


def branch_rows(tables: Tables, cfg: Config, role: int, mode: str | None) -> DataFrame:
    """Distinct (event, field, value, mapped id[, combo]) of one mapping, for existing events."""
    lookups = build_branch_lookups(tables, cfg, [(role, mode)])
    mapped = mapped_values(tables, lookups)
    events = tables.programstageinstance.select("programstageinstanceid")
    return mapped.join(events, "programstageinstanceid", "left_semi")


def targets(tables: Tables, cfg: Config, mode: str, with_combo: bool = True) -> DataFrame:
    rows = branch_rows(tables, cfg, TARGET, mode)
    cols = [*KEY, F.col("mapped_id").alias("deid")]
    if with_combo:
        cols.append(F.col("combo").alias("categorycomboid"))
    return rows.select(*cols)


def options(tables: Tables, cfg: Config, role: int, mode: str | None = None) -> DataFrame:
    return branch_rows(tables, cfg, role, mode).select(*KEY, F.col("mapped_id").alias("categoryoptionid"))


# ---- jobs over a folder of tables


def organism_targets_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism values mapped to elements whose code equals the value."""
    return targets(load_tables(spark, data_dir), DEFAULT_CONFIG, "code", with_combo=False)


def organism_targets_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism values mapped by three-letter code prefix among codes LIKE '%_AW'."""
    return targets(load_tables(spark, data_dir), DEFAULT_CONFIG, "prefix_like")


def organism_targets_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism values mapped through organism tags to '_AW' targets."""
    return targets(load_tables(spark, data_dir), DEFAULT_CONFIG, "tag_suffixed")


def organism_targets_by_tag_unsuffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism values mapped through organism tags to targets without '_AW'."""
    return targets(load_tables(spark, data_dir), DEFAULT_CONFIG, "tag_unsuffixed")


def sample_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-type values mapped to options by code."""
    return options(load_tables(spark, data_dir), DEFAULT_CONFIG, SAMPLE)


def ward_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward values mapped to options by code."""
    return options(load_tables(spark, data_dir), DEFAULT_CONFIG, WARD)


def antibiotic_results_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antibiotic results mapped to options coded <field code>_<first letter>."""
    return options(load_tables(spark, data_dir), DEFAULT_CONFIG, RESULT, "initial")


def antibiotic_results_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antibiotic results mapped to options through antibiotic and result tags."""
    return options(load_tables(spark, data_dir), DEFAULT_CONFIG, RESULT, "tags")


def event_values_by_code(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Non-blank values of the field with this code (default: the ward field)."""
    return eav.event_values_by_code(load_tables(spark, data_dir), code or DEFAULT_CONFIG.ward_code)


def event_values_by_uid(spark: SparkSession, data_dir: str, uid: str | None = None) -> DataFrame:
    """Non-blank values of the field with this uid (default: the sample field)."""
    return eav.event_values_by_uid(load_tables(spark, data_dir), uid or DEFAULT_CONFIG.sample_uid)


def event_values_by_group(spark: SparkSession, data_dir: str, group_uid: str | None = None) -> DataFrame:
    """Non-blank values of every field in the group (default: the antibiotic group)."""
    return eav.event_values_by_group(load_tables(spark, data_dir), group_uid or DEFAULT_CONFIG.antibiotic_group_uid)


def event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's reporting month bounds and yyyyMM label."""
    return eav.event_months(load_tables(spark, data_dir))


def event_dimensions_of(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return event_combinations(tables, cfg, RESULT_WARD)


def event_cells_of(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return event_combination_cells(tables, cfg, RESULT_WARD)


def event_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event product of the flagship mappings: target, sample, result, ward."""
    return event_dimensions_of(load_tables(spark, data_dir)).select(
        "programstageinstanceid", "deid", "categorycomboid", "sample_optionid",
        "antibiotic_dataelementid", "result_optionid", "ward_optionid",
    )


def event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship event-level combinations, once per cell they count in."""
    return event_cells_of(load_tables(spark, data_dir)).select(
        "programstageinstanceid", "deid", "sample_optionid", "antibiotic_dataelementid",
        "result_optionid", "ward_optionid", "categoryoptioncomboid",
    )


def target_tag_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism tag texts and the elements carrying them, with combo and suffix class."""
    return xw.target_tag_crosswalk(load_tables(spark, data_dir), DEFAULT_CONFIG)


def result_option_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """(antibiotic field, result text) -> result option through option tags."""
    return xw.result_option_crosswalk(load_tables(spark, data_dir), DEFAULT_CONFIG)


def cell_option_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option set of every cell in every combo."""
    return xw.cell_option_sets(load_tables(spark, data_dir))
