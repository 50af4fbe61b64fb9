"""The memory of a task doesn't grow with the tables: rows are dealt over more tasks instead."""

from __future__ import annotations

import math

import pytest

import golden
from labcube.operators import eav, sizing


def test_selected_rows_are_moved_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "MOST_PER_TASK", 2)
    # As with tables that are too large to be sent to every task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "1000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        t = golden.tables(spark)
        eav.of_events(t, t.trackedentitydatavalue.select(*eav.VALUE_KEY), t.programstageinstance).distinct().explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Once for the value rows and once for the events.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_repeated_events_repeat_no_value(spark):
    t = golden.tables(spark)
    once = eav.existing_event_values(t).count()
    twice = t.replace(programstageinstance=t.programstageinstance.unionAll(t.programstageinstance))
    assert once and eav.existing_event_values(twice).count() == once
