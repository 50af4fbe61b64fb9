"""Metadata crosswalks: what a raw value maps to.

All of these read only the metadata tables, whose size does not grow with the
event data.  The tag lists (``attributevalueids``), cell lists and option
lists are arrays on the metadata rows; they are exploded into bridge rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcube.config import Config
from labcube.functions.codes import ends_with_literal
from labcube.operators.eav import fields_by_group
from labcube.sources.tables import Tables


def element_tags(tables: Tables) -> DataFrame:
    """(dataelementid, code, categorycomboid, tag_text, attributeid) per existing tag."""
    de = tables.dataelement.select(
        "dataelementid", "code", "categorycomboid", F.explode("attributevalueids").alias("attributevalueid")
    )
    av = tables.attributevalue.select("attributevalueid", F.col("value").alias("tag_text"), "attributeid")
    return de.join(av, "attributevalueid").drop("attributevalueid")


def target_tag_crosswalk(tables: Tables, cfg: Config) -> DataFrame:
    """Organism tag text -> tagged element, with its combo and suffix class.

    ``aw`` is true when the code ends with the literal target suffix, false when
    it does not, NULL when the code is NULL.  An element tagged twice with one
    text gives one row.
    """
    tags = element_tags(tables)
    return tags.select(
        F.col("tag_text").alias("organism_value"),
        F.col("dataelementid").alias("deid"),
        "code",
        "categorycomboid",
        ends_with_literal(F.col("code"), cfg.target_suffix).alias("aw"),
    ).distinct()


def option_tags(tables: Tables) -> DataFrame:
    """(categoryoptionid, tag_text, attributeid, attribute_exists) per existing option tag."""
    co = tables.dataelementcategoryoption.select(
        "categoryoptionid", F.explode("attributevalueids").alias("attributevalueid")
    )
    av = tables.attributevalue.select("attributevalueid", F.col("value").alias("tag_text"), "attributeid")
    attr = tables.attribute.select("attributeid", F.lit(True).alias("attribute_exists"))
    return (
        co.join(av, "attributevalueid")
        .join(attr, "attributeid", "left")
        .select(
            "categoryoptionid",
            "tag_text",
            "attributeid",
            F.coalesce("attribute_exists", F.lit(False)).alias("attribute_exists"),
        )
    )


def antibiotic_fields(tables: Tables, cfg: Config) -> DataFrame:
    """(dataelementid, code) of the distinct existing antibiotic-group members."""
    members = fields_by_group(tables, cfg.antibiotic_group_uid)
    return members.join(tables.dataelement.select("dataelementid", "code"), "dataelementid")


def result_option_crosswalk(tables: Tables, cfg: Config) -> DataFrame:
    """(antibiotic field, result text) -> result option, through option tags.

    Option ``o`` serves field ``f`` with result text ``t`` when ``o`` carries a
    tag whose text is ``f``'s code and whose attribute exists, and a tag (any
    attribute, possibly the same one) whose text is ``t``.
    """
    fields = antibiotic_fields(tables, cfg).filter(F.col("code").isNotNull())
    tags = option_tags(tables)
    antibiotic_tag = tags.filter("attribute_exists").select(
        "categoryoptionid", F.col("tag_text").alias("code")
    )
    result_tag = tags.select("categoryoptionid", F.col("tag_text").alias("result_value"))
    return (
        fields.join(antibiotic_tag, "code")
        .join(result_tag, "categoryoptionid")
        .select("dataelementid", "result_value", "categoryoptionid")
        .distinct()
    )


def result_option_by_initial(tables: Tables, cfg: Config) -> DataFrame:
    """(antibiotic field, result initial) -> option coded ``<field code>_<initial>``.

    Options are split into the code part before the last ``_`` and the single
    character after it, so the naming convention becomes an equi-join on the
    field's code (NULL code read as '').
    """
    fields = antibiotic_fields(tables, cfg).select(
        "dataelementid", F.coalesce("code", F.lit("")).alias("prefix")
    )
    co = tables.dataelementcategoryoption.filter(F.col("code").isNotNull())
    n = F.char_length("code")
    split = co.filter((n >= 2) & (F.substring("code", -2, 1) == F.lit("_"))).select(
        "categoryoptionid",
        F.expr("substring(code, 1, char_length(code) - 2)").alias("prefix"),
        F.substring("code", -1, 1).alias("initial"),
    )
    return fields.join(split, "prefix").select("dataelementid", "initial", "categoryoptionid").distinct()


def options_by_code(tables: Tables) -> DataFrame:
    """(code, categoryoptionid) of options with a code; a shared code gives several rows."""
    co = tables.dataelementcategoryoption
    return co.filter(co.code.isNotNull()).select("code", "categoryoptionid").distinct()


def combo_cells(tables: Tables) -> DataFrame:
    """Distinct (combo, cell) where the combo lists the cell and both rows exist.

    A cell listed twice in one combo gives one row.
    """
    listed = tables.categorycombo.select(
        "categorycomboid",
        F.col("name").alias("combo_name"),
        F.explode("categoryoptioncomboids").alias("categoryoptioncomboid"),
    ).distinct()
    cells = tables.categoryoptioncombo.select("categoryoptioncomboid", "categoryoptionids")
    return listed.join(cells, "categoryoptioncomboid")


def cell_option_sets(tables: Tables) -> DataFrame:
    """Option set of every (combo, cell): distinct option ids, ascending."""
    return combo_cells(tables).select(
        "categorycomboid",
        "categoryoptioncomboid",
        F.array_sort(F.array_distinct("categoryoptionids")).alias("categoryoptionids"),
        "combo_name",
    )


def cell_bridge(tables: Tables, exclude_combo: int | None = None, only_combo: int | None = None) -> DataFrame:
    """(categorycomboid, categoryoptionid, categoryoptioncomboid, categoryoptionids).

    One row per distinct option of each (combo, cell).  Joining on
    ``(combo, option)`` finds the cells that hold an option; the carried option
    list lets the caller test the remaining options by containment.
    """
    cells = combo_cells(tables)
    if exclude_combo is not None:
        cells = cells.filter(F.col("categorycomboid") != F.lit(exclude_combo))
    if only_combo is not None:
        cells = cells.filter(F.col("categorycomboid") == F.lit(only_combo))
    return cells.select(
        "categorycomboid",
        "categoryoptioncomboid",
        "categoryoptionids",
        F.explode(F.array_distinct("categoryoptionids")).alias("categoryoptionid"),
    )
