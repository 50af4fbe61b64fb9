"""Hand-computed results of the loading, publishing and checking jobs over a folder of tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

import golden
from labcube.config import DEFAULT_CONFIG
from labcube.operators import publishing as pub
from labcube.plans import publish
from labcube.sources import ingest
from labcube.sources.schemas import COUNTS_SCHEMA, SCHEMAS

# The flagship report of the seven events: 621 twice and 623 once in January, 624 once in February.
STORED = [
    (11, 900, 70, 621, 20, "2", "reports", golden.T0, golden.T0, None, False, False),
    (11, 900, 70, 622, 20, "4", "reports", golden.T0, golden.T0, None, False, False),
    (11, 900, 70, 623, 20, "5", "manual", golden.T0, golden.T0, None, False, False),
    (10, 900, 70, 611, 20, "9", "reports", golden.T0, golden.T0, None, False, False),
]
JAN = (date(2020, 1, 1), date(2020, 1, 31))
FEB = (date(2020, 2, 1), date(2020, 2, 29))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = golden.tables(spark, datavalue=STORED)
    for name in SCHEMAS:
        getattr(tables, name).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_staged_rows_and_their_periods(spark, folder):
    staged = publish.stage_data_values(spark, folder).where("periodid = 900")
    columns = ["dataelementid", "sourceid", "categoryoptioncomboid", "attributeoptioncomboid", "value", "storedby"]
    assert found(staged, *columns) == [(11, 70, 621, 20, "2", "reports"), (11, 70, 623, 20, "1", "reports")]
    assert found(publish.stage_data_values(spark, folder).where("periodid is null"), "categoryoptioncomboid", "startdate", "enddate") == [(624, *FEB)]
    assert found(publish.missing_periods(spark, folder), "startdate", "enddate") == [FEB]
    periods = publish.extend_periods(spark, folder)
    assert found(periods, "periodid", "periodtypeid", "startdate", "enddate") == [(900, 3, *JAN), (901, 3, *FEB)]


def test_what_the_merge_changes(spark, folder):
    assert dict(found(publish.datavalue_merge_summary(spark, folder), "action", "rows")) == {
        "insert": 1, "update": 2, "update_changed": 1, "keep": 2}
    changed = publish.changed_data_values(spark, folder)
    assert found(changed, "periodid", "categoryoptioncomboid", "value", "action") == [
        (900, 621, "2", "update"), (900, 623, "1", "update"), (901, 624, "1", "insert")]
    # An update with the same value still gets the run's time.
    diff = found(publish.datavalue_snapshot_diff(spark, folder).fillna("none"), "categoryoptioncomboid", "action", "old_value", "new_value")
    assert diff == [(621, "update", "2", "2"), (623, "update", "5", "1"), (624, "insert", "none", "1")]


def counted(spark, *months):
    """One count for each given month, at one site and in one cell."""
    rows = [(11, 70, *month, None, 621, 2) for month in months]
    return pub.stage_data_values(spark.createDataFrame(rows, COUNTS_SCHEMA), DEFAULT_CONFIG.with_(stored_by="reports"), golden.RUN_TS)


def test_staged_rows_are_compared_where_they_were_counted(spark, capsys):
    t = golden.tables(spark)
    staged = counted(spark, JAN).repartition(3, "sourceid", "startdate", "dataelementid")
    resolved = pub.resolve_staged(staged, t.period, t.periodtype, DEFAULT_CONFIG)
    pub.repeated_keys(resolved, by_month=True).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_repeated_keys_are_found_by_month_and_by_period(spark):
    t = golden.tables(spark)
    for by_month in (False, True):
        pub.assert_unique_keys(pub.resolve_staged(counted(spark, JAN), t.period, t.periodtype, DEFAULT_CONFIG), by_month)
        with pytest.raises(pub.RepeatedStagedKey):
            pub.assert_unique_keys(pub.resolve_staged(counted(spark, JAN, JAN), t.period, t.periodtype, DEFAULT_CONFIG), by_month)


def test_stored_counts_against_a_recount(spark, folder):
    assert found(publish.stale_data_values(spark, folder), "dataelementid", "categoryoptioncomboid", "value") == [(11, 622, "4")]
    assert found(publish.reconcile_published_counts(spark, folder), "categoryoptioncomboid", "status") == [
        (621, "match"), (622, "missing_in_report"), (623, "differs")]


def test_value_rows_are_flagged_once(spark, tmp_path):
    entered = datetime(2020, 3, 1)
    # Invented faults: a repeated row, a missing event, an unknown field and a missing value.
    rows = [(1, 1, "ECO", entered, "lab")] * 2 + [(99, 1, "ECO", entered, "lab"), (1, 77, "x", entered, "lab"), (2, 1, None, entered, "lab")]
    tables = golden.tables(spark).replace(trackedentitydatavalue=spark.createDataFrame(rows, SCHEMAS["trackedentitydatavalue"]))
    for name in ("programstageinstance", "trackedentitydatavalue", "dataelement"):
        getattr(tables, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    loaded = ingest.ingest_event_values(spark, str(tmp_path)).fillna("none", ["issue"])
    assert found(loaded, "programstageinstanceid", "dataelementid", "issue") == [
        (1, 1, "none"), (1, 77, "unknown_element"), (2, 1, "null_value"), (99, 1, "orphan_event")]
