-- Organism values mapped to elements whose code equals the value.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance))
SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, t.dataelementid AS deid
FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.code = 'organism'
JOIN dataelement t ON t.code = v.value
