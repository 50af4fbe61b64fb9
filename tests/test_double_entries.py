"""Probable double entries against a comparison of all pairs, on made-up events."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

from labcube.config import DEFAULT_CONFIG as CFG
from labcube.plans.double_entries import double_entries
from labcube.sources.schemas import SCHEMAS
from labcube.sources.tables import Tables


def tables(spark, events, values, patients) -> Tables:
    """Field 1 holds organisms and field 2 samples; any others are plain fields."""
    rows = {
        "programstageinstance": [{"programstageinstanceid": i, "organisationunitid": s, "executiondate": d} for i, s, d in events],
        "trackedentitydatavalue": [{"programstageinstanceid": i, "dataelementid": f, "value": v} for i, f, v in values],
        "eventpatient": [{"programstageinstanceid": i, "patientid": p} for i, p in patients],
        "dataelement": [{"dataelementid": 1, "code": CFG.organism_code}, {"dataelementid": 2, "uid": CFG.sample_uid}, {"dataelementid": 3}],
    }
    return Tables.from_frames(spark, {
        name: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in found], SCHEMAS[name])
        for name, found in rows.items()})


def all_pairs(events, values, patients):
    answers, patient = defaultdict(lambda: defaultdict(set)), dict(patients)
    for event, field, value in values:
        if value:
            answers[event][field].add(value)
    for (a, site, time), (b, other, later) in combinations(sorted(events, key=lambda e: e[0]), 2):
        if site != other or not time or not later or time.date() != later.date():
            continue
        common = answers[a].keys() & answers[b].keys()
        known = {patient.get(a), patient.get(b)} - {None}
        if {1, 2} <= common and len(known) < 2 and all(answers[a][f] & answers[b][f] for f in common):
            yield a, b, len(common)


def test_pairs_equal_a_comparison_of_all(spark):
    draw = random.Random(4)
    events = [(i, draw.randint(1, 2), draw.choice([None, *(datetime(2020, 1, d, draw.randint(0, 23)) for d in (1, 2))])) for i in range(150)]
    # Repeated rows, blank and missing values, and several values of one field.
    values = [(i, f, draw.choice(["a", "b", "c", "", None])) for i in range(155) for f in (1, 1, 2, 2, 3, 4, 4) if draw.random() < 0.8]
    patients = [(i, draw.choice([None, 1, 2, 3])) for i in range(150) if draw.random() < 0.8]
    want = sorted(all_pairs(events, values, patients))
    assert sorted(tuple(r) for r in double_entries(tables(spark, events, values, patients)).collect()) == want and len(want) > 20


def test_no_events_give_no_pairs(spark):
    assert double_entries(tables(spark, [], [], [])).isEmpty()
