-- Organism values mapped through organism tags to targets (right(tag.code, 3) = '_AW').
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)),
tag AS (
  SELECT DISTINCT e.dataelementid, e.code, e.categorycomboid, av.value AS tag
  FROM (SELECT dataelementid, code, categorycomboid, unnest(attributevalueids) AS avid FROM dataelement) e
  JOIN attributevalue av ON av.attributevalueid = e.avid)
SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, tag.dataelementid AS deid, tag.categorycomboid
FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.code = 'organism'
JOIN tag ON tag.tag = v.value AND right(tag.code, 3) = '_AW'
