"""Specimens that were probably entered twice, as two events.

Two events of a site and date are a probable double entry if they share an organism and a sample value, contradict
each other in no field that both fill in, and don't belong to two different known patients.

Events of two known patients never need comparing.  So events meet either by their common patient, or because at
least one has no known patient; the many events of a busy site whose patients are known are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators import eav
from labcube.operators.sizing import bounded_broadcast
from labcube.sources.tables import Tables, load_tables

PLACE = ["sourceid", "day", "organism", "sample"]


def event_answers(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row per dated event that has an organism and a sample value.

    ``organisms`` and ``samples`` are its sorted distinct values, and ``answers`` maps each field that it fills in to
    its distinct values.
    """
    special = eav.fields_by_code(tables, cfg.organism_code).withColumn("role", F.lit("organism")).unionByName(
        eav.fields_by_uid(tables, cfg.sample_uid).withColumn("role", F.lit("sample")))
    roles = special.groupBy("dataelementid").agg(F.collect_set("role").alias("roles"))
    fields = eav.existing_event_values(tables).groupBy("programstageinstanceid", "dataelementid").agg(F.sort_array(F.collect_set("value")).alias("found"))
    with_role = lambda role: F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.array_contains("roles", role), F.col("found"))))))
    events = tables.programstageinstance.filter(F.col("executiondate").isNotNull()).select(
        "programstageinstanceid", F.col("organisationunitid").alias("sourceid"), F.col("executiondate").cast("date").alias("day"))
    answers = fields.join(bounded_broadcast(roles, cfg.max_broadcast_rows), "dataelementid", "left").groupBy("programstageinstanceid").agg(
        with_role("organism").alias("organisms"), with_role("sample").alias("samples"),
        F.map_from_entries(F.collect_list(F.struct("dataelementid", "found"))).alias("answers"))
    return (
        answers.filter((F.size("organisms") > 0) & (F.size("samples") > 0)).join(events, "programstageinstanceid")
        .join(tables.eventpatient.select("programstageinstanceid", "patientid"), "programstageinstanceid", "left")
    )


def double_entries(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each pair of events that are probably one specimen, with the number of fields in which they share a value."""
    events = event_answers(tables, cfg).withColumn("organism", F.explode("organisms")).withColumn("sample", F.explode("samples")).checkpoint()
    known, unknown = F.col("patientid").isNotNull(), F.col("patientid").isNull()
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    in_order = a("programstageinstanceid") < b("programstageinstanceid")

    def agreeing(left: DataFrame, right: DataFrame, keys: list[str], once: Column) -> DataFrame:
        """Pairs that contradict each other nowhere.  A pair with several common values is taken at the first."""
        first = lambda many, one: F.array_intersect(a(many), b(many))[0] == F.col(one)
        both = F.array_intersect(F.map_keys(a("answers")), F.map_keys(b("answers")))
        agree = F.forall(both, lambda f: F.arrays_overlap(F.element_at(a("answers"), f), F.element_at(b("answers"), f)))
        ids = [a("programstageinstanceid"), b("programstageinstanceid")]
        return left.alias("a").join(right.alias("b"), keys).filter(once & first("organisms", "organism") & first("samples", "sample") & agree).select(
            F.least(*ids).alias("programstageinstanceid"), F.greatest(*ids).alias("duplicateid"), F.size(both).cast("bigint").alias("shared_fields"))

    same_patient = agreeing(events.filter(known), events.filter(known), [*PLACE, "patientid"], in_order)
    any_patient = agreeing(events.filter(unknown), events, PLACE, b("patientid").isNotNull() | in_order)
    return same_patient.unionByName(any_patient)


def double_entered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of events that are probably one specimen entered twice, for a data manager to merge."""
    return double_entries(load_tables(spark, data_dir))
