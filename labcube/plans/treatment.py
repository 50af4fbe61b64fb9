"""How many infections an antibiotic, or a pair of them, would have covered before results arrive.

A pair covers an isolate if one of its antibiotics does.  Isolates with the same results are counted before pairs are
formed, so the pairs grow with the kinds of result seen per specimen type and ward, not with the isolates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators import eav
from labcube.operators.sizing import bounded_broadcast, dealt
from labcube.plans.isolates import RESULTS, antibiotic_results, first_isolates
from labcube.sources.tables import Tables, load_tables


def known_values(tables: Tables, fields: DataFrame, name: str, cfg: Config) -> DataFrame:
    """Distinct values of the fields, per event, that equal some option's code."""
    codes = tables.dataelementcategoryoption.filter(F.col("code").isNotNull()).select(F.col("code").alias("value")).distinct()
    values = eav.existing_event_values(tables, fields, cfg.max_broadcast_rows)
    known = values.join(bounded_broadcast(codes, cfg.max_broadcast_rows), "value", "left_semi")
    return known.select("programstageinstanceid", F.col("value").alias(name)).distinct()


def regimens(panel: Column) -> Column:
    """Each antibiotic of a sorted panel alone and with each later one: ``antibiotic, second_antibiotic, covers``."""
    regimen = lambda first, second, covers: F.struct(first.alias("antibiotic"), second.alias("second_antibiotic"), covers.alias("covers"))
    alone = F.transform(panel, lambda a: regimen(a["antibiotic"], F.lit(None).cast("string"), a["susceptible"]))
    pairs = F.transform(panel, lambda a, i: F.transform(
        F.slice(panel, i + 2, F.size(panel)), lambda b: regimen(a["antibiotic"], b["antibiotic"], a["susceptible"] | b["susceptible"])))
    return F.concat(alone, F.flatten(pairs))


def coverage(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """First isolates tested for and covered by each regimen, per specimen type and ward.

    An isolate counts under every pair of its known sample and ward values, and nowhere if it lacks either.
    """
    result = F.struct("antibiotic", (F.col("level") == RESULTS.index("Susceptible") + 1).alias("susceptible"))
    panels = antibiotic_results(tables, cfg).groupBy("programstageinstanceid").agg(F.sort_array(F.collect_list(result)).alias("panel"))
    isolates = dealt(tables, first_isolates(tables, cfg)).groupBy("programstageinstanceid").agg(F.count(F.lit(1)).alias("isolates"))
    alike = (
        isolates.join(panels, "programstageinstanceid")
        .join(known_values(tables, eav.fields_by_uid(tables, cfg.sample_uid), "sample", cfg), "programstageinstanceid")
        .join(known_values(tables, eav.fields_by_code(tables, cfg.ward_code), "ward", cfg), "programstageinstanceid")
        .groupBy("sample", "ward", "panel").agg(F.sum("isolates").alias("isolates"))
    )
    return (
        alike.select("sample", "ward", "isolates", F.inline(regimens(F.col("panel"))))
        .groupBy("sample", "ward", "antibiotic", "second_antibiotic")
        .agg(F.sum("isolates").alias("tested"), F.sum(F.when(F.col("covers"), F.col("isolates")).otherwise(0)).alias("covered"))
        .withColumn("coverage", F.col("covered") / F.col("tested"))
    )


def treatment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of infections that each antibiotic or pair would have covered, to guide treatment before results arrive."""
    return coverage(load_tables(spark, data_dir))
