-- Non-blank values of every antibiotic-group field, for existing events.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)),
abx AS (
  SELECT DISTINCT g.dataelementid
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid)
SELECT v.* FROM v WHERE v.dataelementid IN (SELECT dataelementid FROM abx)
