-- Distinct raw value rows with their issue: orphan event, unknown element, NULL value, or none.
SELECT d.*, CASE WHEN d.programstageinstanceid NOT IN (SELECT programstageinstanceid FROM programstageinstance) THEN 'orphan_event'
                 WHEN d.dataelementid NOT IN (SELECT dataelementid FROM dataelement) THEN 'unknown_element'
                 WHEN d.value IS NULL THEN 'null_value' END AS issue
FROM (SELECT DISTINCT programstageinstanceid, dataelementid, value, created, storedby FROM trackedentitydatavalue) d
