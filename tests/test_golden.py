"""Hand-computed results on the seven-event dataset, and publishing rules."""

from __future__ import annotations

import os
import tempfile
import threading
from datetime import date, datetime

import pytest

import golden
from labcube.config import DEFAULT_CONFIG
from labcube.operators.publishing import RepeatedStagedKey
from labcube.plans import explore, publish, reports
from labcube.sources import ingest

CONFIG = DEFAULT_CONFIG.with_(stored_by="reports")

JAN = (date(2020, 1, 1), date(2020, 1, 31), 900)
FEB = (date(2020, 2, 1), date(2020, 2, 29), None)


def cells(df):
    return sorted((r.deid, r.startdate, r.enddate, r.periodid, r.categoryoptioncomboid, r.value) for r in df.collect())


def expect(deid, jan: dict, feb: dict):
    out = [(deid, *JAN[:2], JAN[2], c, v) for c, v in jan.items()]
    out += [(deid, *FEB[:2], FEB[2], c, v) for c, v in feb.items()]
    return sorted(out)


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def test_sample_counts(t):
    got = cells(reports.report(t, "organism_sample_counts"))
    assert got == expect(10, {601: 3, 602: 1}, {602: 1})


def test_result_counts_by_code_fans_out_over_wards(t):
    got = cells(reports.report(t, "organism_sample_result_counts_by_code"))
    assert got == expect(11, {621: 3, 622: 3, 623: 1}, {624: 1})


def test_result_counts_by_tags(t):
    got = cells(reports.report(t, "organism_sample_result_counts"))
    assert got == expect(11, {621: 3, 622: 3, 623: 1}, {624: 1})


def test_sample_ward_counts_ignore_duplicate_tag_and_null_code(t):
    got = cells(reports.report(t, "organism_sample_ward_counts"))
    assert got == expect(10, {611: 2}, {613: 1})


def test_flagship_counts_each_antibiotic(t):
    got = cells(reports.report(t, "organism_sample_result_ward_counts"))
    assert got == expect(11, {621: 2, 623: 1}, {624: 1})


def test_pair_counts(t):
    got = sorted((r.so, r.period, r["count"]) for r in explore.pair_counts(t).collect())
    assert got == sorted([
        ("ECO:BLOOD", "202001", 3), ("ECO:URINE", "202001", 1), (":BLOOD", "202001", 1),
        ("ZZZ:", "202001", 1), ("ECO:URINE", "202002", 1),
    ])


def test_lowercase_sample_is_not_mapped(spark):
    events = dict(golden.EVENTS)
    d, o, _s, w, a, c = events[1]
    events[1] = (d, o, "blood", w, a, c)
    got = cells(reports.report(golden.tables(spark, events=events), "organism_sample_ward_counts"))
    assert got == expect(10, {611: 1}, {613: 1})


def test_untagged_pattern_target_only_in_code_report(spark):
    elements = golden.DATAELEMENT + [(13, "u13", "ECOXAW", "Legacy", 300, [])]
    t = golden.tables(spark, elements=elements)
    by_code = cells(reports.report(t, "organism_sample_result_counts_by_code"))
    assert by_code == sorted(expect(11, {621: 3, 622: 3, 623: 1}, {624: 1}) + expect(13, {621: 3, 622: 3, 623: 1},
                                                                                        {624: 1}))
    assert cells(reports.report(t, "organism_sample_result_counts")) == expect(11, {621: 3, 622: 3, 623: 1},
                                                                               {624: 1})


def test_no_events_gives_empty_reports_with_schema(spark):
    t = golden.tables(spark, events={})
    df = reports.report(t, "organism_sample_result_ward_counts")
    assert df.count() == 0
    assert df.columns == ["deid", "sourceid", "startdate", "enddate", "periodid", "categoryoptioncomboid", "value"]


def _run_dir():
    return os.path.join(tempfile.mkdtemp(prefix="labcube-golden-"), "run")


def rows_by_key(df):
    return {(r.dataelementid, r.periodid, r.sourceid, r.categoryoptioncomboid, r.attributeoptioncomboid):
            (r.value, r.storedby, r.created, r.lastupdated, r.comment, r.followup, r.deleted) for r in df.collect()}


def naive(ts):
    return ts.replace(tzinfo=None)


def test_publish_merges_and_creates_period(spark, t):
    out = publish.publish_report(t, "organism_sample_ward_counts", _run_dir(), CONFIG, golden.RUN_TS)
    periods = sorted((r.periodid, r.periodtypeid, r.startdate, r.enddate) for r in out.period.collect())
    assert periods == [(900, 3, date(2020, 1, 1), date(2020, 1, 31)), (901, 3, date(2020, 2, 1), date(2020, 2, 29))]
    got = rows_by_key(out.datavalue)
    t0, run = naive(golden.T0), naive(golden.RUN_TS)
    assert got == {
        (10, 900, 70, 611, 20): ("2", "reports", t0, run, "checked", True, True),
        (10, 900, 70, 612, 20): ("5", "manual", t0, t0, None, False, False),
        (10, 901, 70, 613, 20): ("1", "reports", run, run, None, False, False),
    }


def test_publish_rerun_returns_committed_snapshot(spark, t):
    run_dir = _run_dir()
    first = publish.publish_report(t, "organism_sample_ward_counts", run_dir, CONFIG, golden.RUN_TS)
    again = publish.publish_report(t, "organism_sample_ward_counts", run_dir, CONFIG, golden.RUN_TS)
    assert first.path == again.path
    assert rows_by_key(first.datavalue) == rows_by_key(again.datavalue)


def test_publish_twice_is_stable(spark, t):
    first = publish.publish_report(t, "organism_sample_ward_counts", _run_dir(), CONFIG, golden.RUN_TS)
    after = t.replace(period=first.period, datavalue=first.datavalue)
    second = publish.publish_report(after, "organism_sample_ward_counts", _run_dir(), CONFIG, golden.RUN_TS)
    assert rows_by_key(first.datavalue) == rows_by_key(second.datavalue)
    assert second.period.count() == first.period.count()


def test_publish_skips_rows_without_month(spark):
    events = dict(golden.EVENTS)
    _d, *rest = events[1]
    events[1] = (None, *rest)
    t = golden.tables(spark, events=events)
    monthless = [r for r in reports.report(t, "organism_sample_ward_counts").collect() if r.startdate is None]
    assert [(r.categoryoptioncomboid, r.value) for r in monthless] == [(611, 1)]
    out = publish.publish_report(t, "organism_sample_ward_counts", _run_dir(), CONFIG, golden.RUN_TS)
    assert rows_by_key(out.datavalue)[(10, 900, 70, 611, 20)][0] == "1"
    summary = {r.metric: r.rows for r in out.summary.collect()}
    assert summary["skipped_without_month"] == 1


def test_publish_fails_on_repeated_key_without_writing(spark):
    periods = golden.PERIODS + [(905, 3, date(2020, 1, 1), date(2020, 1, 31))]
    t = golden.tables(spark, periods=periods)
    run_dir = _run_dir()
    with pytest.raises(RepeatedStagedKey):
        publish.publish_report(t, "organism_sample_ward_counts", run_dir, CONFIG, golden.RUN_TS)
    assert not os.path.exists(run_dir)


def test_non_monthly_period_with_month_bounds_repeats_report_rows(spark):
    periods = golden.PERIODS + [(899, 4, date(2020, 1, 1), date(2020, 1, 31))]
    t = golden.tables(spark, periods=periods)
    jan = [r for r in reports.report(t, "organism_sample_ward_counts").collect() if r.startdate == date(2020, 1, 1)]
    assert sorted(r.periodid for r in jan) == [899, 900]
    out = publish.publish_report(t, "organism_sample_ward_counts", _run_dir(), CONFIG, golden.RUN_TS)
    assert rows_by_key(out.datavalue)[(10, 900, 70, 611, 20)][0] == "2"


def test_publish_all_keeps_targets_apart(spark, t):
    out = publish.publish_all(t, _run_dir(), CONFIG, golden.RUN_TS)
    got = rows_by_key(out.datavalue)
    assert {k[0] for k in got} == {10, 11}
    assert got[(11, 901, 70, 624, 20)][0] == "1"
    assert got[(11, 900, 70, 621, 20)][0] == "2"
    assert datetime(2024, 1, 1) == got[(11, 900, 70, 621, 20)][2]


def test_unfinished_marker_is_replaced(spark, t):
    run_dir = _run_dir()
    os.makedirs(os.path.join(run_dir, "_committed-attempt-0", "_temporary"))
    first = publish.publish_report(t, "organism_sample_ward_counts", run_dir, CONFIG, golden.RUN_TS)
    assert publish.RunFolder(spark, run_dir).committed() == first.path


def test_only_staged_periods_are_written(spark):
    stored = golden.DATAVALUE + [(10, 899, 70, 611, 20, "3", "manual", golden.T0, golden.T0, None, False, False)]
    t = golden.tables(spark, datavalue=stored, periods=golden.PERIODS + [(899, 3, date(2019, 12, 1), date(2019, 12, 31))])
    out = publish.publish_report(t, "organism_sample_ward_counts", _run_dir(), CONFIG, golden.RUN_TS)
    written = spark.read.parquet(os.path.join(out.path, "merge"))
    assert 899 not in {r.periodid for r in written.select("periodid").collect()}
    assert (10, 899, 70, 611, 20) in rows_by_key(out.datavalue)


def test_new_files_are_loaded(spark, tmp_path):
    source = str(tmp_path / "programstageinstance.parquet")
    events = golden.tables(spark).programstageinstance
    events.write.parquet(source)
    assert ingest.ingest_events(spark, str(tmp_path)).count() == events.count()
    events.write.mode("append").parquet(source)
    assert ingest.ingest_events(spark, str(tmp_path)).count() == 2 * events.count()
