-- Raw values the flagship report drops because no metadata maps them.
WITH v AS (
  SELECT t.programstageinstanceid, t.dataelementid, t.value FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)),
abx AS (
  SELECT DISTINCT g.dataelementid
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid),
tags AS (
  SELECT DISTINCT av.value FROM (SELECT unnest(attributevalueids) AS avid FROM dataelement) e
  JOIN attributevalue av ON av.attributevalueid = e.avid),
otag AS (
  SELECT o.categoryoptionid, av.value AS tag, a.attributeid IS NOT NULL AS attr_ok
  FROM (SELECT categoryoptionid, unnest(attributevalueids) AS avid FROM dataelementcategoryoption) o
  JOIN attributevalue av ON av.attributevalueid = o.avid
  LEFT JOIN attribute a ON a.attributeid = av.attributeid),
resmap AS (
  SELECT DISTINCT f.dataelementid, t2.tag AS value
  FROM abx JOIN dataelement f ON f.dataelementid = abx.dataelementid
  JOIN otag t1 ON t1.tag = f.code AND t1.attr_ok
  JOIN otag t2 ON t2.categoryoptionid = t1.categoryoptionid),
u AS (
  SELECT 'organism' AS dimension, v.* FROM v
  WHERE v.dataelementid IN (SELECT dataelementid FROM dataelement WHERE code = 'organism')
    AND v.value NOT IN (SELECT value FROM tags)
  UNION ALL
  SELECT 'sample', v.* FROM v
  WHERE v.dataelementid IN (SELECT dataelementid FROM dataelement WHERE uid = 'Kq7SmpT2xLa')
    AND v.value NOT IN (SELECT code FROM dataelementcategoryoption WHERE code IS NOT NULL)
  UNION ALL
  SELECT 'ward', v.* FROM v
  WHERE v.dataelementid IN (SELECT dataelementid FROM dataelement WHERE code = 'WARD_TYPE')
    AND v.value NOT IN (SELECT code FROM dataelementcategoryoption WHERE code IS NOT NULL)
  UNION ALL
  SELECT 'result', v.* FROM v
  WHERE v.dataelementid IN (SELECT dataelementid FROM abx)
    AND NOT EXISTS (SELECT 1 FROM resmap r WHERE r.dataelementid = v.dataelementid AND r.value = v.value))
SELECT dimension, dataelementid, value, count(*) AS rows, count(DISTINCT programstageinstanceid) AS events
FROM u GROUP BY 1, 2, 3
