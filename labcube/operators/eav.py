"""Selecting attribute-value rows and placing events in reporting months.

Every value a report reads passes the same gate: the event it belongs to
exists, and the value is neither NULL nor the empty string.  Matching is
exact text; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.functions.codes import non_blank
from labcube.functions.dates import month_end, month_label, month_start
from labcube.operators.sizing import bounded_broadcast, dealt
from labcube.sources.tables import Tables

VALUE_KEY = ["programstageinstanceid", "dataelementid", "value"]


def fields_by_code(tables: Tables, code: str) -> DataFrame:
    """Ids of the elements with this code (exact)."""
    de = tables.dataelement
    return de.filter(de.code == F.lit(code)).select("dataelementid").distinct()


def fields_by_uid(tables: Tables, uid: str) -> DataFrame:
    de = tables.dataelement
    return de.filter(de.uid == F.lit(uid)).select("dataelementid").distinct()


def fields_by_group(tables: Tables, group_uid: str) -> DataFrame:
    """Distinct existing elements listed in the group with this uid."""
    members = (
        tables.dataelementgroup.filter(F.col("uid") == F.lit(group_uid))
        .select(F.explode("dataelementids").alias("dataelementid"))
        .distinct()
    )
    return members.join(tables.dataelement.select("dataelementid"), "dataelementid", "left_semi")


def of_events(tables: Tables, rows: DataFrame, events: DataFrame) -> DataFrame:
    """The rows whose event is in ``events``, dealt by event.

    Spark does a semi join before it deals the rows, which would move them twice, so this is an inner join to distinct events.
    """
    ids = dealt(tables, events.select("programstageinstanceid")).distinct()
    return dealt(tables, rows).join(ids, "programstageinstanceid").select(*rows.columns)


def existing_event_values(
    tables: Tables, fields: DataFrame | None = None, max_broadcast_rows: int = DEFAULT_CONFIG.max_broadcast_rows
) -> DataFrame:
    """Non-blank value rows of existing events, optionally of the given fields only.

    Rows are not deduplicated here, but dealt by event.  ``fields`` is a small DataFrame of
    ``dataelementid``, broadcast after a size check.
    """
    tedv = tables.trackedentitydatavalue.select(*VALUE_KEY).filter(non_blank(F.col("value")))
    if fields is not None:
        tedv = tedv.join(bounded_broadcast(fields.select("dataelementid"), max_broadcast_rows), "dataelementid", "left_semi")
    return of_events(tables, tedv, tables.programstageinstance)


def select_event_values(tables: Tables, fields: DataFrame) -> DataFrame:
    """One row per distinct (event, field, value) over the given fields."""
    return existing_event_values(tables, fields).select(*VALUE_KEY).distinct()


def event_values_by_code(tables: Tables, code: str) -> DataFrame:
    return select_event_values(tables, fields_by_code(tables, code))


def event_values_by_uid(tables: Tables, uid: str) -> DataFrame:
    return select_event_values(tables, fields_by_uid(tables, uid))


def event_values_by_group(tables: Tables, group_uid: str) -> DataFrame:
    return select_event_values(tables, fields_by_group(tables, group_uid))


def event_months(tables: Tables) -> DataFrame:
    """Every event with its site and reporting month (bounds and ``yyyyMM`` label)."""
    psi = tables.programstageinstance
    return psi.select(
        "programstageinstanceid",
        F.col("organisationunitid").alias("sourceid"),
        month_start("executiondate").alias("startdate"),
        month_end("executiondate").alias("enddate"),
        month_label("executiondate").alias("period"),
    )


def config_fields(tables: Tables, cfg: Config) -> dict[str, DataFrame]:
    """The organism, sample, ward and antibiotic fields named by the configuration."""
    return {
        "organism": fields_by_code(tables, cfg.organism_code),
        "sample": fields_by_uid(tables, cfg.sample_uid),
        "ward": fields_by_code(tables, cfg.ward_code),
        "antibiotic": fields_by_group(tables, cfg.antibiotic_group_uid),
    }
