"""Maintained cubes equal the batch reports whatever the arrival order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import golden
from conftest import multiset
from labcube.config import DEFAULT_CONFIG
from labcube.plans.publish import publish_report
from labcube.plans.reports import RESULT_WARD, SAMPLE_WARD, report
from labcube.sources.ingest import value_issues
from labcube.sources.tables import load_tables
from labcube.streaming.cube import CubeState, maintain_cube
from labcube.streaming.quarantine import validate_stream, validated_rows
from labcube.streaming.sources import table_stream


def _split(df, folder, parts):
    df.repartition(parts).write.mode("errorifexists").parquet(folder)


def test_values_before_events_and_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="labcube-stream-")
    tables = load_tables(spark, sf001)
    src = os.path.join(root, "src")
    # Value rows arrive first, in three files; their events only later.
    _split(tables.trackedentitydatavalue, os.path.join(src, "trackedentitydatavalue.parquet"), 3)
    os.makedirs(os.path.join(src, "programstageinstance.parquet"))
    state_dir = os.path.join(root, "state")

    def run():
        events = table_stream(spark, src, "programstageinstance", 1)
        values = table_stream(spark, src, "trackedentitydatavalue", 1)
        maintain_cube(spark, events, values, tables, state_dir, RESULT_WARD).awaitTermination()

    run()
    cube = CubeState(spark, os.path.join(state_dir, "state")).latest_cube()
    assert cube.count() == 0
    # The events arrive in two files; the query restarts from its checkpoint.
    tables.programstageinstance.repartition(2).write.mode("append").parquet(
        os.path.join(src, "programstageinstance.parquet")
    )
    run()
    cube = CubeState(spark, os.path.join(state_dir, "state")).latest_cube()
    want = report(tables, "organism_sample_result_ward_counts")
    assert multiset(cube.collect()) == multiset(want.collect())
    # A rerun with nothing new changes nothing.
    run()
    again = CubeState(spark, os.path.join(state_dir, "state")).latest_cube()
    assert multiset(again.collect()) == multiset(want.collect())


def test_a_batch_writes_only_the_months_it_touches(spark, tmp_path):
    t = golden.tables(spark)
    events, values = str(tmp_path / "programstageinstance.parquet"), str(tmp_path / "trackedentitydatavalue.parquet")
    state = CubeState(spark, str(tmp_path / "state" / "state"))
    cfg = DEFAULT_CONFIG.with_(stored_by="reports")

    def arrive(psi, tedv):
        psi.coalesce(1).write.mode("append").parquet(events)
        tedv.coalesce(1).write.mode("append").parquet(values)
        streams = [table_stream(spark, str(tmp_path), n) for n in ("programstageinstance", "trackedentitydatavalue")]
        maintain_cube(spark, *streams, t, str(tmp_path / "state"), RESULT_WARD, cfg).awaitTermination()
        last = state.committed()[-1]
        return {of for (_, of), f in state.manifest(last).items() if f.startswith(last)}, state.read([last], "waiting", t.trackedentitydatavalue.schema).count()

    february = F.col("programstageinstanceid") == 3
    of_february = t.trackedentitydatavalue.filter(february).count()
    assert arrive(t.programstageinstance.filter(~february), t.trackedentitydatavalue) == ({"202001"}, of_february)
    assert arrive(t.programstageinstance.filter(february), t.trackedentitydatavalue.limit(0)) == ({"202002"}, 0)
    assert multiset(state.latest_cube().collect()) == multiset(report(t, "organism_sample_result_ward_counts").collect())
    once = publish_report(t, "organism_sample_result_ward_counts", str(tmp_path / "once"), cfg)
    assert multiset(state.latest_datavalue(t).collect()) == multiset(once.datavalue.collect())


def test_a_value_row_is_moved_once_and_only_with_what_is_counted(spark, tmp_path, monkeypatch):
    t = golden.tables(spark)
    for name in ("programstageinstance", "trackedentitydatavalue"):
        t[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    written, write = [], CubeState.write
    monkeypatch.setattr(CubeState, "write", lambda self, rows, attempt, part, *more: written.append((part, rows.columns)) or write(self, rows, attempt, part, *more))
    streams = [table_stream(spark, str(tmp_path), n) for n in ("programstageinstance", "trackedentitydatavalue")]
    maintain_cube(spark, *streams, t, str(tmp_path / "state"), RESULT_WARD, DEFAULT_CONFIG.with_(stored_by="reports")).awaitTermination()
    assert [columns for part, columns in written if part == "values"] == [["programstageinstanceid", "dataelementid", "value", "of"]]


def test_copies_spread_over_batches_count_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="labcube-stream-")
    tables = load_tables(spark, sf001)
    src = os.path.join(root, "src")
    _split(tables.programstageinstance, os.path.join(src, "programstageinstance.parquet"), 2)
    values = os.path.join(src, "trackedentitydatavalue.parquet")
    _split(tables.trackedentitydatavalue, values, 2)
    # The same rows arrive a second time, later.
    tables.trackedentitydatavalue.repartition(2).write.mode("append").parquet(values)
    state_dir = os.path.join(root, "state")
    ev = table_stream(spark, src, "programstageinstance", 1)
    va = table_stream(spark, src, "trackedentitydatavalue", 1)
    maintain_cube(spark, ev, va, tables, state_dir, SAMPLE_WARD).awaitTermination()
    cube = CubeState(spark, os.path.join(state_dir, "state")).latest_cube()
    want = report(tables, "organism_sample_ward_counts")
    assert multiset(cube.collect()) == multiset(want.collect())


def test_quarantine_stream_equals_batch_load(spark, sf001):
    root = tempfile.mkdtemp(prefix="labcube-stream-")
    tables = load_tables(spark, sf001)
    src = os.path.join(root, "src")
    values = os.path.join(src, "trackedentitydatavalue.parquet")
    _split(tables.trackedentitydatavalue, values, 3)
    state_dir = os.path.join(root, "state")

    def run():
        stream = table_stream(spark, src, "trackedentitydatavalue", 1)
        validate_stream(spark, stream, tables, state_dir).awaitTermination()

    run()
    # The same rows arrive again after a restart; they are copies and are dropped.
    tables.trackedentitydatavalue.repartition(2).write.mode("append").parquet(values)
    run()
    got = validated_rows(spark, state_dir)
    want = value_issues(tables.trackedentitydatavalue, tables.programstageinstance, tables.dataelement)
    assert multiset(got.collect()) == multiset(want.collect())


def test_quarantine_keeps_no_state_of_single_rows_and_no_copy_with_nulls(spark, tmp_path):
    t = golden.tables(spark)
    values = str(tmp_path / "trackedentitydatavalue.parquet")
    # Made up for the test: a row without a value or an author, and one that was entered later.
    row = "programstageinstanceid, dataelementid, CAST(NULL AS STRING) value, created + INTERVAL {} DAY created, CAST(NULL AS STRING) storedby"
    odd = t.trackedentitydatavalue.limit(1).cache()
    first, later = (odd.selectExpr(*row.format(days).split(", ")) for days in (0, 9))
    for arriving in (t.trackedentitydatavalue.unionByName(first), first.unionByName(later), later.unionByName(odd)):
        arriving.coalesce(1).write.mode("append").parquet(values)
        validate_stream(spark, table_stream(spark, str(tmp_path), "trackedentitydatavalue"), t, str(tmp_path / "state")).awaitTermination()
    want = value_issues(t.trackedentitydatavalue.unionByName(first).unionByName(later), t.programstageinstance, t.dataelement)
    assert multiset(validated_rows(spark, str(tmp_path / "state")).collect()) == multiset(want.collect())
    assert not (tmp_path / "state" / "checkpoint" / "state").exists()
