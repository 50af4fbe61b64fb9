"""Counts do not depend on row order, partitioning or repeated rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import multiset
from labcube.config import DEFAULT_CONFIG
from labcube.plans import publish
from labcube.plans.reports import report
from labcube.sources.schemas import DATAVALUE_KEY
from labcube.sources.tables import load_tables

FLAGSHIP = "organism_sample_result_ward_counts"


def test_repeated_value_rows_do_not_change_counts(spark, sf001):
    tables = load_tables(spark, sf001)
    tedv = tables.trackedentitydatavalue
    doubled = tables.replace(trackedentitydatavalue=tedv.unionByName(tedv).unionByName(tedv))
    assert multiset(report(doubled, FLAGSHIP).collect()) == multiset(report(tables, FLAGSHIP).collect())


def test_row_order_and_partitioning_do_not_change_counts(spark, sf001):
    tables = load_tables(spark, sf001)
    shuffled = tables.replace(
        trackedentitydatavalue=tables.trackedentitydatavalue.repartition(7, F.rand(3)),
        programstageinstance=tables.programstageinstance.repartition(3, F.rand(5)),
    )
    for name in (FLAGSHIP, "organism_sample_ward_counts"):
        assert multiset(report(shuffled, name).collect()) == multiset(report(tables, name).collect())


def test_ward_and_flagship_targets_are_disjoint(spark, sf001):
    tables = load_tables(spark, sf001)
    ward = {r.deid for r in report(tables, "organism_sample_ward_counts").select("deid").distinct().collect()}
    flag = {r.deid for r in report(tables, FLAGSHIP).select("deid").distinct().collect()}
    assert ward and flag and not (ward & flag)


def test_merged_keys_are_unique(spark, sf001):
    tables = load_tables(spark, sf001)
    run_dir = os.path.join(tempfile.mkdtemp(prefix="labcube-prop-"), "run")
    out = publish.publish_all(tables, run_dir, DEFAULT_CONFIG)
    assert out.datavalue.groupBy(*DATAVALUE_KEY).count().filter("count > 1").count() == 0
    before = tables.datavalue.count()
    assert out.datavalue.count() >= before
