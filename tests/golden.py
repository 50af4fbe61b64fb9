"""A hand-made seven-event laboratory dataset with known counts.

All rows are invented for the tests.  Site 70; targets ECO (element 10, combo
200 = sample x ward), ECO_AW (element 11, combo 300 = sample x result x ward)
and a target with a NULL code (element 12).  Element 10 carries the ECO tag
twice.  Period 900 is January 2020; February has no period.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from labcube.sources.schemas import SCHEMAS
from labcube.sources.tables import Tables

SAMPLE_UID = "Kq7SmpT2xLa"
GROUP_UID = "Wb3AbxG9rTe"
T0 = datetime(2021, 6, 1, 8, 0, 0, tzinfo=timezone.utc)
RUN_TS = datetime(2024, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

DATAELEMENT = [
    (1, "u1", "organism", "Organism", 1, []),
    (2, SAMPLE_UID, "SAMPLE", "Sample", 1, []),
    (3, "u3", "WARD_TYPE", "Ward", 1, []),
    (4, "u4", "AMP", "AMP result", 1, []),
    (5, "u5", "CIP", "CIP result", 1, []),
    (10, "u10", "ECO", "ECO by sample and ward", 200, [501, 504]),
    (11, "u11", "ECO_AW", "ECO by result", 300, [502]),
    (12, "u12", None, "Unnamed target", 200, [503]),
]
GROUPS = [(7, GROUP_UID, "Antibiotics", [4, 5])]
ATTRIBUTES = [(1, "ORG", "Organism tag"), (2, "ABX", "Antibiotic tag"), (3, "RES", "Result tag")]
ATTRIBUTE_VALUES = [
    (501, 1, "ECO"), (502, 1, "ECO"), (503, 1, "ECO"), (504, 1, "ECO"),
    (511, 2, "AMP"), (512, 3, "Resistant"), (513, 2, "AMP"), (514, 3, "Susceptible"),
    (515, 2, "CIP"), (516, 3, "Resistant"),
]
OPTIONS = [
    (21, "o21", "BLOOD", "Blood", []), (22, "o22", "URINE", "Urine", []),
    (31, "o31", "ICU", "ICU", []), (32, "o32", "OPD", "OPD", []),
    (41, "o41", "AMP_R", "AMP R", [511, 512]), (42, "o42", "AMP_S", "AMP S", [513, 514]),
    (43, "o43", "CIP_R", "CIP R", [515, 516]),
]
CELLS = [
    (601, "c601", "Blood", [21]), (602, "c602", "Urine", [22]),
    (611, "c611", "Blood ICU", [21, 31]), (612, "c612", "Blood OPD", [21, 32]), (613, "c613", "Urine ICU", [22, 31]),
    (621, "c621", "Blood AMP_R ICU", [21, 41, 31]), (622, "c622", "Blood AMP_R OPD", [21, 41, 32]),
    (623, "c623", "Blood CIP_R ICU", [21, 43, 31]), (624, "c624", "Urine AMP_S ICU", [22, 42, 31]),
]
COMBOS = [
    (1, "k1", "default", []),
    (102161, "k102161", "Sample type", [601, 602]),
    (200, "k200", "Sample and ward", [611, 612, 613]),
    (300, "k300", "Sample, result and ward", [621, 622, 623, 624]),
]
PERIODTYPES = [(1, "Daily"), (3, "Monthly"), (4, "Quarterly")]
PERIODS = [(900, 3, date(2020, 1, 1), date(2020, 1, 31))]

# event: (date, organism, sample, ward, AMP, CIP); None means no value row.
EVENTS = {
    1: (datetime(2020, 1, 5), "ECO", "BLOOD", "ICU", "Resistant", "Resistant"),
    2: (datetime(2020, 1, 31, 23, 59, 59), "ECO", "BLOOD", "ICU", "Resistant", ""),
    3: (datetime(2020, 2, 29), "ECO", "URINE", "ICU", "Susceptible", None),
    4: (datetime(2020, 1, 10), "ECO", "BLOOD", None, "Resistant", None),
    5: (datetime(2020, 1, 11), "", "BLOOD", "OPD", None, None),
    6: (datetime(2020, 1, 12), "ECO", "URINE", "OPD", None, None),
    7: (datetime(2020, 1, 13), "ZZZ", None, None, None, None),
}

DATAVALUE = [
    (10, 900, 70, 611, 20, "9", "manual", T0, T0, "checked", True, True),
    (10, 900, 70, 612, 20, "5", "manual", T0, T0, None, False, False),
]


def tables(spark, events=None, periods=None, datavalue=None, elements=None) -> Tables:
    events = EVENTS if events is None else events
    created = datetime(2020, 3, 1)
    psi = [(e, 70, d, created, created, "COMPLETED", False) for e, (d, *_rest) in events.items()]
    tedv = []
    for e, (_d, *values) in events.items():
        for field, v in zip((1, 2, 3, 4, 5), values):
            if v is not None:
                tedv.append((e, field, v, created, "lab"))
    frames = {
        "programstageinstance": psi,
        "trackedentitydatavalue": tedv,
        "eventpatient": [],
        "dataelement": DATAELEMENT if elements is None else elements,
        "dataelementgroup": GROUPS,
        "attribute": ATTRIBUTES,
        "attributevalue": ATTRIBUTE_VALUES,
        "dataelementcategoryoption": OPTIONS,
        "categoryoptioncombo": CELLS,
        "categorycombo": COMBOS,
        "periodtype": PERIODTYPES,
        "period": PERIODS if periods is None else periods,
        "datavalue": DATAVALUE if datavalue is None else datavalue,
    }
    return Tables.from_frames(
        spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()}
    )
