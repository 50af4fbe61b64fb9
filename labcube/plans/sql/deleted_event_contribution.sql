-- Flagship cube rows per target, site and month, and those of soft-deleted events.
WITH ec AS (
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
    JOIN tag ON tag.tag = v.value AND right(tag.code, 3) = '_AW'),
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
  cells AS (
    SELECT DISTINCT cc.categorycomboid, coc.categoryoptioncomboid, coc.categoryoptionids
    FROM (SELECT categorycomboid, unnest(categoryoptioncomboids) AS cocid FROM categorycombo) cc
    JOIN categoryoptioncombo coc ON coc.categoryoptioncomboid = cc.cocid
    WHERE cc.categorycomboid <> 102161)
  SELECT org.programstageinstanceid, org.deid, ev.sourceid, ev.startdate, smp.opt AS sample_optionid,
         res.dataelementid AS antibiotic_dataelementid, res.opt AS result_optionid, wrd.opt AS ward_optionid,
         c.categoryoptioncomboid
  FROM org
  JOIN ev ON ev.programstageinstanceid = org.programstageinstanceid
  JOIN smp ON smp.programstageinstanceid = org.programstageinstanceid
  JOIN res ON res.programstageinstanceid = org.programstageinstanceid
  JOIN wrd ON wrd.programstageinstanceid = org.programstageinstanceid
  JOIN cells c ON c.categorycomboid = org.combo
   AND list_contains(c.categoryoptionids, smp.opt)
   AND list_contains(c.categoryoptionids, res.opt)
   AND list_contains(c.categoryoptionids, wrd.opt)
  
)
SELECT ec.deid, ec.sourceid, ec.startdate, count(*) AS all_rows,
       CAST(sum(CASE WHEN p.deleted THEN 1 ELSE 0 END) AS BIGINT) AS deleted_rows
FROM ec JOIN programstageinstance p ON p.programstageinstanceid = ec.programstageinstanceid
GROUP BY 1, 2, 3
