"""Repair of coded values on a few hand-made rows and on stored ones."""

from __future__ import annotations

from datetime import datetime

import golden
from labcube.functions.forms import form
from labcube.plans import repair
from labcube.plans.reports import report
from labcube.sources.tables import load_tables


def test_repaired_values_count_in_the_reports(spark, tmp_path):
    date = datetime(2020, 1, 5)
    # Misspelt on purpose: case, outer spaces, a no-break space and full-width letters.
    t = golden.tables(spark, {
        1: (date, " ECO ", "blood", "ICU ", "RESISTANT", None), 2: (date, "ＥＣＯ", "BLOOD", "ICU", "Resistant", None),
        3: (date, "E. coli", "Blood ", None, "R", " susceptible"), 4: (date, "  ", "", "icu", None, None)})
    folder = repair.write_repaired(t, str(tmp_path))
    after = repair.with_repaired(t, folder)
    values = {(r[0], r[1]): r[2] for r in after.trackedentitydatavalue.collect()}
    assert values == {
        (1, 1): "ECO", (1, 2): "BLOOD", (1, 3): "ICU", (1, 4): "Resistant", (2, 1): "ECO", (2, 2): "BLOOD", (2, 3): "ICU",
        (2, 4): "Resistant", (3, 1): "E. coli", (3, 2): "BLOOD", (3, 4): "R", (3, 5): " susceptible", (4, 1): "  ", (4, 2): "", (4, 3): "ICU"}
    name = "organism_sample_result_ward_counts"
    assert report(t, name).isEmpty()
    assert [r["value"] for r in report(after, name).collect()] == [2]
    assert repair.repairs(after).isEmpty()
    assert repair.write_repaired(t, str(tmp_path)) == folder


def test_texts_of_equal_form_leave_a_value_as_it_is(spark):
    options = [(21, "o21", "Swab", "", []), (22, "o22", "SWAB", "", []), (23, "o23", "URINE", "", []), (24, "o24", None, "", [])]
    t = golden.tables(spark, {1: (datetime(2020, 1, 5), None, "swab", "urine", None, None)})
    t = t.replace(dataelementcategoryoption=spark.createDataFrame(options, t.dataelementcategoryoption.schema))
    assert [tuple(r) for r in repair.repairs(t).collect()] == [(3, "urine", "URINE")]


def test_stored_values_match_a_plain_version(spark, odd):
    t = load_tables(spark, odd)
    accepted = {}
    for field, text in repair.accepted_values(t).collect():
        accepted.setdefault(field, set()).add(text)

    def plain(field, value):
        known = accepted.get(field, set())
        if not value or value in known:
            return value
        fits = [k for k in known if form(k) == form(value)]
        return fits[0] if len(fits) == 1 else value

    want = sorted((r[0], r[1], str(plain(r[1], r[2])), str(r[3]), str(r[4]), str(r[2])) for r in t.trackedentitydatavalue.collect())
    found = repair.repair_coded_values(spark, odd).collect()
    assert sorted((r[0], r[1], *map(str, r[2:])) for r in found) == want
    assert 0 < sum(r["value"] != r["original_value"] for r in found) < len(found) / 2
    # A second call reads the table written by the first, and the stored table keeps its own columns.
    assert repair.repair_coded_values(spark, odd).count() == len(found)
    assert "original_value" not in load_tables(spark, odd).trackedentitydatavalue.columns
