-- (antibiotic field, result text) -> result option through option tags.
WITH abx AS (
  SELECT DISTINCT g.dataelementid
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid),
otag AS (
  SELECT o.categoryoptionid, av.value AS tag, a.attributeid IS NOT NULL AS attr_ok
  FROM (SELECT categoryoptionid, unnest(attributevalueids) AS avid FROM dataelementcategoryoption) o
  JOIN attributevalue av ON av.attributevalueid = o.avid
  LEFT JOIN attribute a ON a.attributeid = av.attributeid)
SELECT DISTINCT f.dataelementid, t2.tag AS result_value, t1.categoryoptionid
FROM abx JOIN dataelement f ON f.dataelementid = abx.dataelementid AND f.code IS NOT NULL
JOIN otag t1 ON t1.tag = f.code AND t1.attr_ok
JOIN otag t2 ON t2.categoryoptionid = t1.categoryoptionid
