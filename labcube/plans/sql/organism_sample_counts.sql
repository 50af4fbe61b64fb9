-- Organism x sample-type cell of combo 102161 per site and month, targets by equal code.
WITH
ev AS (
  SELECT programstageinstanceid, organisationunitid AS sourceid,
         CAST(date_trunc('month', CAST(executiondate AS DATE)) AS DATE) AS startdate,
         CAST(last_day(CAST(executiondate AS DATE)) AS DATE) AS enddate
  FROM programstageinstance),
v AS (
  SELECT DISTINCT t.programstageinstanceid, t.dataelementid, t.value
  FROM trackedentitydatavalue t
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance)),
tag AS (
  SELECT e.dataelementid, e.code, e.categorycomboid, av.value AS tag
  FROM (SELECT dataelementid, code, categorycomboid, unnest(attributevalueids) AS avid FROM dataelement) e
  JOIN attributevalue av ON av.attributevalueid = e.avid),
org AS (
  SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, tag.dataelementid AS deid,
         tag.categorycomboid AS combo
  FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.code = 'organism'
  JOIN dataelement tag ON tag.code = v.value),
smp AS (
  SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, o.categoryoptionid AS opt
  FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.uid = 'Kq7SmpT2xLa'
  JOIN dataelementcategoryoption o ON o.code = v.value),
wrd AS (
  SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, o.categoryoptionid AS opt
  FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.code = 'WARD_TYPE'
  JOIN dataelementcategoryoption o ON o.code = v.value),
abx AS (
  SELECT DISTINCT g.dataelementid
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid),
otag AS (
  SELECT o.categoryoptionid, av.value AS tag, a.attributeid IS NOT NULL AS attr_ok
  FROM (SELECT categoryoptionid, unnest(attributevalueids) AS avid FROM dataelementcategoryoption) o
  JOIN attributevalue av ON av.attributevalueid = o.avid
  LEFT JOIN attribute a ON a.attributeid = av.attributeid),
res AS (
  SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, t1.categoryoptionid AS opt
  FROM v JOIN abx ON abx.dataelementid = v.dataelementid
  JOIN dataelement f ON f.dataelementid = v.dataelementid
  JOIN otag t1 ON t1.tag = f.code AND t1.attr_ok
  JOIN otag t2 ON t2.categoryoptionid = t1.categoryoptionid AND t2.tag = v.value),
scells AS (
  SELECT DISTINCT v.programstageinstanceid, v.dataelementid, v.value, o.categoryoptionid, coc.categoryoptioncomboid
  FROM v JOIN dataelement f ON f.dataelementid = v.dataelementid AND f.uid = 'Kq7SmpT2xLa'
  JOIN dataelementcategoryoption o ON o.code = v.value
  JOIN (SELECT categorycomboid, unnest(categoryoptioncomboids) AS cocid FROM categorycombo) cc
    ON cc.categorycomboid = 102161
  JOIN categoryoptioncombo coc ON coc.categoryoptioncomboid = cc.cocid
   AND list_contains(coc.categoryoptionids, o.categoryoptionid)),
counted AS (
  SELECT org.deid, ev.sourceid, ev.startdate, ev.enddate, s.categoryoptioncomboid, count(*) AS value
  FROM org
  JOIN ev ON ev.programstageinstanceid = org.programstageinstanceid
  JOIN scells s ON s.programstageinstanceid = org.programstageinstanceid
  GROUP BY org.deid, ev.sourceid, ev.startdate, ev.enddate, s.categoryoptioncomboid)
SELECT c.deid, c.sourceid, c.startdate, c.enddate, p.periodid, c.categoryoptioncomboid,
       CAST(c.value AS BIGINT) AS value
FROM counted c
LEFT JOIN period p ON p.startdate = c.startdate AND p.enddate = c.enddate
