"""The five monthly count reports.

Each is one configuration of the cell-count cube (``labcube.operators.cube``):

* ``organism_sample_result_ward_counts`` - the flagship cube: '_AW' targets
  found through organism tags, sample type and ward by option code, antibiotic
  results through option tags; cells of the target's combo, never the
  sample-type combo.
* ``organism_sample_ward_counts`` - non-'_AW' tagged targets, sample x ward,
  every combo.
* ``organism_sample_result_counts`` - as the flagship without ward; an event
  counts in every cell holding its sample and result (once per ward when the
  combo also has wards).
* ``organism_sample_result_counts_by_code`` - targets by code prefix and the
  '%_AW' pattern, results by the option-code convention.
* ``organism_sample_counts`` - targets by equal code, sample-type cells of the
  fixed sample combo.

All share the output ``deid, sourceid, startdate, enddate, periodid,
categoryoptioncomboid, value``; ``periodid`` lists every period (of any type)
with the month's bounds and is NULL when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labcube.config import DEFAULT_CONFIG, Config
from labcube.operators.cube import CubeSpec, cell_counts
from labcube.sources.tables import Tables, load_tables

RESULT_WARD = CubeSpec(target="tag_suffixed", result="tags", ward=True)
SAMPLE_WARD = CubeSpec(target="tag_unsuffixed", ward=True, exclude_sample_combo=False)
SAMPLE_RESULT = CubeSpec(target="tag_suffixed", result="tags")
SAMPLE_RESULT_BY_CODE = CubeSpec(target="prefix_like", result="initial")
SAMPLE_ONLY = CubeSpec(target="code", combo="sample_combo")

REPORT_SPECS = {
    "organism_sample_result_ward_counts": RESULT_WARD,
    "organism_sample_ward_counts": SAMPLE_WARD,
    "organism_sample_result_counts": SAMPLE_RESULT,
    "organism_sample_result_counts_by_code": SAMPLE_RESULT_BY_CODE,
    "organism_sample_counts": SAMPLE_ONLY,
}


def report(tables: Tables, name: str, cfg: Config = DEFAULT_CONFIG, monthly_periods_only: bool = False) -> DataFrame:
    return cell_counts(tables, cfg, REPORT_SPECS[name], monthly_periods_only)


def result_ward_counts(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return cell_counts(tables, cfg, RESULT_WARD)


def sample_ward_counts(tables: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return cell_counts(tables, cfg, SAMPLE_WARD)


# ---- jobs over a folder of tables


def organism_sample_result_ward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship cube: organism x sample x antibiotic result x ward, per site and month."""
    return cell_counts(load_tables(spark, data_dir), DEFAULT_CONFIG, RESULT_WARD)


def organism_sample_ward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism x sample x ward counts per site and month."""
    return cell_counts(load_tables(spark, data_dir), DEFAULT_CONFIG, SAMPLE_WARD)


def organism_sample_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism x sample x antibiotic result counts, results mapped through tags."""
    return cell_counts(load_tables(spark, data_dir), DEFAULT_CONFIG, SAMPLE_RESULT)


def organism_sample_result_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism x sample x result counts with targets and results found by code conventions."""
    return cell_counts(load_tables(spark, data_dir), DEFAULT_CONFIG, SAMPLE_RESULT_BY_CODE)


def organism_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism x sample-type counts in the cells of the sample-type combo."""
    return cell_counts(load_tables(spark, data_dir), DEFAULT_CONFIG, SAMPLE_ONLY)
