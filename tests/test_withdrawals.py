"""Withdrawing and restoring published counts on the hand-made tables."""

from __future__ import annotations

from datetime import date

import golden
from labcube.plans import withdrawals

OLD, NOW = golden.T0.replace(tzinfo=None), golden.RUN_TS.replace(tzinfo=None)
PERIODS = [*golden.PERIODS, (901, 1, date(2020, 1, 1), date(2020, 1, 31)), (902, 3, date(2020, 2, 1), date(2020, 2, 29))]
# (element, period, cell, attribute option combo, tag, deleted before) and deleted after.
ROWS = {
    (10, 900, 611, 20, "lab", True): False,     # events support it again
    (10, 900, 612, 20, "lab", False): True,     # none does
    (10, 902, 611, 20, "lab", False): True,     # supported in January only
    (11, 900, 621, 20, "lab", False): False,    # a count of the result report
    (10, 900, 613, 20, "lab", True): True,      # withdrawn before
    (10, 901, 611, 20, "lab", True): True,      # not a monthly period
    (10, 900, 621, 20, "lab", False): False,    # not a cell of this element
    (12, 900, 612, 20, "lab", False): False,    # an element without a code
    (5, 900, 612, 20, "lab", False): False,     # an element without tags
    (10, 900, 612, 21, "lab", False): False,
    (10, 900, 613, 20, "manual", False): False,
    (10, 999, 612, 20, "lab", False): False,    # no such period
}


def test_only_own_rows_are_judged_and_a_second_run_changes_nothing(spark, tmp_path):
    stored = [(e, p, 70, c, a, "5", tag, golden.T0, golden.T0, None, None, d) for e, p, c, a, tag, d in ROWS]
    stored[10] = (*stored[10][:2], 71, *stored[10][3:])
    tables = golden.tables(spark, periods=PERIODS, datavalue=stored)
    first = withdrawals.withdraw(tables, str(tmp_path / "first"), run_ts=golden.RUN_TS)
    found = {(r["dataelementid"], r["periodid"], r["categoryoptioncomboid"], r["attributeoptioncomboid"], r["storedby"]): r for r in first.collect()}
    assert len(found) == len(ROWS) and first.count() == len(ROWS)
    for key, deleted in ROWS.items():
        row = found[key[:5]]
        assert (row["deleted"], row["lastupdated"].replace(tzinfo=None)) == (deleted, NOW if deleted != key[5] else OLD), key
        assert row["created"].replace(tzinfo=None) == OLD and row["value"] == "5"
    assert {tuple(r) for r in withdrawals.changes(first).collect()} == {("withdrawn", 2), ("restored", 1)}

    again = withdrawals.withdraw(tables.replace(datavalue=first.drop("change")), str(tmp_path / "second"))
    assert {tuple(r) for r in withdrawals.changes(again).collect()} == {("withdrawn", 0), ("restored", 0)}
    assert again.drop("change").exceptAll(first.drop("change")).isEmpty()


def test_a_finished_run_is_returned_and_an_unfinished_one_is_not(spark, tmp_path):
    tables = golden.tables(spark, periods=PERIODS)
    run = str(tmp_path / "run")
    withdrawals.judged(tables, run_ts=golden.RUN_TS).limit(0).write.parquet(f"{run}/attempt-stopped/datavalue")
    first = sorted(withdrawals.withdraw(tables, run, run_ts=golden.RUN_TS).collect())
    assert len(first) == len(golden.DATAVALUE)
    assert sorted(withdrawals.withdraw(tables.replace(datavalue=tables.datavalue.limit(0)), run, run_ts=golden.RUN_TS).collect()) == first
