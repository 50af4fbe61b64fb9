-- Values of the field (f.uid = 'Kq7SmpT2xLa') mapped to options by code.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance))
SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, o.categoryoptionid
FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.uid = 'Kq7SmpT2xLa'
JOIN dataelementcategoryoption o ON o.code = v.value
