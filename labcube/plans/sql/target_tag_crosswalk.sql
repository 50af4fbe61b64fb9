-- Organism tag texts and the elements carrying them.
WITH tag AS (
  SELECT DISTINCT e.dataelementid, e.code, e.categorycomboid, av.value AS tag
  FROM (SELECT dataelementid, code, categorycomboid, unnest(attributevalueids) AS avid FROM dataelement) e
  JOIN attributevalue av ON av.attributevalueid = e.avid)
SELECT DISTINCT tag AS organism_value, dataelementid AS deid, code, categorycomboid,
       CASE WHEN code IS NULL THEN NULL ELSE right(code, 3) = '_AW' END AS aw
FROM tag
