"""Declared schemas of every table the jobs read or write.

Reads always use these schemas, so a file whose column types differ fails at
read time instead of silently changing results.  Event times are
``TIMESTAMP_NTZ`` (wall-clock times with no zone); the aggregate table's audit
times are zoned ``TIMESTAMP`` values.
"""

from __future__ import annotations

from pyspark.sql import types as T

_schemas_ddl = {
    "programstageinstance": (
        "programstageinstanceid BIGINT, organisationunitid BIGINT, executiondate TIMESTAMP_NTZ, "
        "created TIMESTAMP_NTZ, lastupdated TIMESTAMP_NTZ, status STRING, deleted BOOLEAN"
    ),
    "trackedentitydatavalue": (
        "programstageinstanceid BIGINT, dataelementid BIGINT, value STRING, "
        "created TIMESTAMP_NTZ, storedby STRING"
    ),
    "eventpatient": "programstageinstanceid BIGINT, patientid BIGINT",
    "dataelement": (
        "dataelementid BIGINT, uid STRING, code STRING, name STRING, categorycomboid BIGINT, "
        "attributevalueids ARRAY<BIGINT>"
    ),
    "dataelementgroup": "dataelementgroupid BIGINT, uid STRING, name STRING, dataelementids ARRAY<BIGINT>",
    "attribute": "attributeid BIGINT, code STRING, name STRING",
    "attributevalue": "attributevalueid BIGINT, attributeid BIGINT, value STRING",
    "dataelementcategoryoption": (
        "categoryoptionid BIGINT, uid STRING, code STRING, name STRING, attributevalueids ARRAY<BIGINT>"
    ),
    "categoryoptioncombo": "categoryoptioncomboid BIGINT, uid STRING, name STRING, categoryoptionids ARRAY<BIGINT>",
    "categorycombo": "categorycomboid BIGINT, uid STRING, name STRING, categoryoptioncomboids ARRAY<BIGINT>",
    "periodtype": "periodtypeid BIGINT, name STRING",
    "period": "periodid BIGINT, periodtypeid BIGINT, startdate DATE, enddate DATE",
    "datavalue": (
        "dataelementid BIGINT, periodid BIGINT, sourceid BIGINT, categoryoptioncomboid BIGINT, "
        "attributeoptioncomboid BIGINT, value STRING, storedby STRING, created TIMESTAMP, "
        "lastupdated TIMESTAMP, comment STRING, followup BOOLEAN, deleted BOOLEAN"
    ),
}

TABLE_NAMES = tuple(_schemas_ddl)

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "ARRAY<BIGINT>": T.ArrayType(T.LongType()),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def struct(ddl: str) -> T.StructType:
    """StructType of a flat ``name TYPE, ...`` column list (all nullable)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {name: struct(ddl) for name, ddl in _schemas_ddl.items()}

# Output of the count reports.
COUNTS_SCHEMA = struct(
    "deid BIGINT, sourceid BIGINT, startdate DATE, enddate DATE, periodid BIGINT, "
    "categoryoptioncomboid BIGINT, value BIGINT"
)

DATAVALUE_KEY = [
    "dataelementid",
    "periodid",
    "sourceid",
    "categoryoptioncomboid",
    "attributeoptioncomboid",
]

DATAVALUE_COLUMNS = [f.name for f in SCHEMAS["datavalue"].fields]
PERIOD_COLUMNS = [f.name for f in SCHEMAS["period"].fields]


def schema_of(name: str) -> T.StructType:
    return SCHEMAS[name]
