"""Episodes, slow outbreaks, late entries and suggested codes against plain loops."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from labcube.functions.forms import form
from labcube.plans import delays, suggestions
from labcube.plans.quality import unmapped_dimension_values
from labcube.sources.tables import load_tables


def plain_alerts(found, events):
    index = lambda d: d.year * 12 + d.month - 1
    day = lambda m: date(m // 12, m % 12 + 1, 1)
    people, reported = defaultdict(set), defaultdict(set)
    for _, site, time, *_ in events:
        if time is not None:
            reported[site].add(index(time))
    for organism, event, site, time, patient in found:
        people[site, organism, index(time)].add((patient,) if patient is not None else event)
    rows = []
    for site, organism in {k[:2] for k in people}:
        months = [k[2] for k in people if k[:2] == (site, organism)]
        n = lambda m: len(people.get((site, organism, m), ()))
        score, run = 0.0, []
        for m in range(min(months), max(months) + 1):
            expected = (sum(map(n, range(m - 24, m - 12))) + 1) / 12
            score += n(m) * math.log(2) - expected
            if not any(x in reported[site] for x in range(m - 36, m - 24)) or score <= 0:
                score, run = 0.0, []
                continue
            run.append((m, n(m), expected))
            if score > 5:
                rows.append((site, organism, day(m), day(run[0][0]), sum(r[1] for r in run), round(sum(r[2] for r in run), 6), round(score, 6)))
                score, run = 0.0, []
    return sorted(rows)


def test_late_entries_equal_a_plain_triangle(spark, sf001):
    index = lambda d: d.year * 12 + d.month
    events = [(r[1], r[2], r[3]) for r in load_tables(spark, sf001).programstageinstance.collect() if r[2] is not None]
    events = [(s, t, c, index(c) - index(t)) for s, t, c in events if 0 <= index(c) - index(t) <= 18]
    as_of = index(date(2024, 7, 1))
    known = Counter((as_of - index(t), d) for _, t, c, d in events if c < datetime(2024, 7, 1))
    total = lambda d, upto: sum(n for (age, delay), n in known.items() if age >= d + 1 and delay <= upto)
    factor = {d: total(d, d) / total(d, d - 1) if total(d, d - 1) else 1.0 for d in range(1, 19)}
    want = {}
    for s, t, c, _ in events:
        if 1 <= as_of - index(t) <= 18:
            counts = want.setdefault((s, date(t.year, t.month, 1)), [0, 0])
            counts[c >= datetime(2024, 7, 1)] += 1
    found = {(r[0], r[1]): r[2:] for r in delays.expected_late_entries(spark, sf001).collect()}
    assert {k: [v[0], v[2]] for k, v in found.items()} == want and any(v[1] for v in want.values())
    for (_, start), (entered, expected, _) in found.items():
        assert math.isclose(expected, entered * math.prod(factor[d] for d in range(as_of - index(start), 19)), rel_tol=1e-9)


def edits(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_all_comparisons(spark, odd):
    t = load_tables(spark, odd)
    tags = {i for r in t.dataelement.collect() for i in r["attributevalueids"] or []}
    codes = {r["value"] for r in t.attributevalue.collect() if r[0] in tags and r["value"] is not None}
    want = set()
    for dimension, field, value, _, events in unmapped_dimension_values(spark, odd).collect():
        words = re.findall(r"[^\W\d_]+", form(value))
        forms = [form(value)] + ([words[0][:1] + words[1][:2]] if len(words) > 1 else [])
        if dimension == "organism":
            near = {c: min(edits(f, form(c)) for f in forms) for c in codes}
            want |= {(field, value, c, d, events) for c, d in near.items() if d <= 1}
    got = [tuple(r) for r in suggestions.suggested_organism_codes(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[3] == 1 for r in want)
