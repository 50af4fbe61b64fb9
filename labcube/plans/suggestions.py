"""Suggested organism codes for values that no metadata maps, such as misspelt codes and typed names.

Texts one edit apart share a *variant*: the text itself or the text without one of its characters.  Values and
codes meet by their variants, so no value is compared with all codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.functions.forms import normal_form
from labcube.operators import crosswalks as xw
from labcube.operators.sizing import bounded_broadcast
from labcube.plans.quality import unmapped_values
from labcube.sources.tables import Tables, load_tables


def short_form(form: Column) -> Column:
    """First letter of the first word and first two of the second, as in 'eco' for 'e. coli'; null for a single word."""
    words = F.regexp_extract_all(form, F.lit(r"\p{L}+"), F.lit(0))
    return F.when(F.size(words) >= 2, F.concat(F.substring(words[0], 1, 1), F.substring(words[1], 1, 2)))


def variants(form: Column) -> Column:
    """The text and all texts that lack one of its characters."""
    n = F.char_length(form)
    without = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, n)))
    return F.array_distinct(F.concat(F.array(form), without))


def suggestions(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Codes at most one edit away from an unmapped organism value or its short form."""
    tags = xw.element_tags(tables).filter(F.col("tag_text").isNotNull()).select(F.col("tag_text").alias("code")).distinct()
    codes = bounded_broadcast(tags.withColumn("code_form", normal_form("code")).withColumn("variant", F.explode(variants(F.col("code_form")))), cfg.max_broadcast_rows)
    longest = tags.select(F.max(F.char_length(normal_form("code")))).scalar()
    values = unmapped_values(tables, cfg).filter(F.col("dimension") == "organism").select("dataelementid", "value", "events")
    values = values.withColumn("whole", normal_form("value")).withColumn("longest", longest)
    forms = F.filter(F.array("whole", short_form(F.col("whole"))), lambda f: f.isNotNull() & (F.char_length(f) <= F.col("longest") + 1))
    keyed = values.withColumn("form", F.explode(forms)).withColumn("variant", F.explode(variants(F.col("form"))))
    near = keyed.join(codes, "variant").withColumn("distance", F.levenshtein("form", "code_form")).filter(F.col("distance") <= 1)
    return near.groupBy("dataelementid", "value", "code").agg(F.min("distance").alias("distance"), F.first("events").alias("events"))


def suggested_organism_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which organism codes the unknown organism values may stand for, for a data manager to correct."""
    return suggestions(load_tables(spark, data_dir))
