-- Antibiotic results mapped to options coded <field code>_<first letter of the result>.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)),
abx AS (
  SELECT DISTINCT g.dataelementid
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid)
SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, o.categoryoptionid
FROM v JOIN abx ON abx.dataelementid = v.dataelementid
JOIN dataelement f ON f.dataelementid = v.dataelementid
JOIN dataelementcategoryoption o ON o.code = coalesce(f.code, '') || '_' || left(v.value, 1)
