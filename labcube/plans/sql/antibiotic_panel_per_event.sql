-- Each event's distinct (antibiotic code, raw result) pairs.
WITH abx AS (
  SELECT DISTINCT g.dataelementid, d.code
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid),
r AS (
  SELECT DISTINCT t.programstageinstanceid, abx.code AS antibiotic, t.value AS result
  FROM trackedentitydatavalue t JOIN abx ON abx.dataelementid = t.dataelementid
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance))
SELECT programstageinstanceid,
       list({'antibiotic': antibiotic, 'result': result} ORDER BY antibiotic ASC NULLS FIRST, result ASC) AS results
FROM r GROUP BY 1
