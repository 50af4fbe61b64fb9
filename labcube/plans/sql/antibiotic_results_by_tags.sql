-- Antibiotic results mapped to options through antibiotic and result tags.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)),
abx AS (
  SELECT DISTINCT g.dataelementid
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid),
otag AS (
  SELECT o.categoryoptionid, av.value AS tag, a.attributeid IS NOT NULL AS attr_ok
  FROM (SELECT categoryoptionid, unnest(attributevalueids) AS avid FROM dataelementcategoryoption) o
  JOIN attributevalue av ON av.attributevalueid = o.avid
  LEFT JOIN attribute a ON a.attributeid = av.attributeid)
SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, t1.categoryoptionid
FROM v JOIN abx ON abx.dataelementid = v.dataelementid
JOIN dataelement f ON f.dataelementid = v.dataelementid
JOIN otag t1 ON t1.tag = f.code AND t1.attr_ok
JOIN otag t2 ON t2.categoryoptionid = t1.categoryoptionid AND t2.tag = v.value
