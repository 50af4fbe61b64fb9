-- Non-blank values of the field coded WARD_TYPE, for existing events.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance))
SELECT v.* FROM v WHERE v.dataelementid IN (SELECT dataelementid FROM dataelement WHERE code = 'WARD_TYPE')
