-- Aggregate rows the flagship publish inserted or updated.
WITH
report AS (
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
    WHERE cc.categorycomboid <> 102161),
  combos AS (
    SELECT org.deid, org.combo, ev.sourceid, ev.startdate, ev.enddate,
           smp.opt AS s, res.opt AS r, wrd.opt AS w
    FROM org
    JOIN ev ON ev.programstageinstanceid = org.programstageinstanceid
    JOIN smp ON smp.programstageinstanceid = org.programstageinstanceid
    JOIN res ON res.programstageinstanceid = org.programstageinstanceid
    JOIN wrd ON wrd.programstageinstanceid = org.programstageinstanceid),
  counted AS (
    SELECT x.deid, x.sourceid, x.startdate, x.enddate, c.categoryoptioncomboid, count(*) AS value
    FROM combos x
    JOIN cells c ON c.categorycomboid = x.combo
     AND list_contains(c.categoryoptionids, x.s)
     AND list_contains(c.categoryoptionids, x.r)
     AND list_contains(c.categoryoptionids, x.w)
    GROUP BY x.deid, x.sourceid, x.startdate, x.enddate, c.categoryoptioncomboid)
  SELECT c.deid, c.sourceid, c.startdate, c.enddate, p.periodid, c.categoryoptioncomboid,
         CAST(c.value AS BIGINT) AS value
  FROM counted c
  LEFT JOIN (SELECT * FROM period WHERE periodtypeid IN (SELECT periodtypeid FROM periodtype WHERE name = 'Monthly')) p ON p.startdate = c.startdate AND p.enddate = c.enddate
),
staged AS (
  SELECT deid AS dataelementid, sourceid, categoryoptioncomboid, CAST(20 AS BIGINT) AS attributeoptioncomboid,
         CAST(value AS VARCHAR) AS value, startdate, enddate, periodid
  FROM report WHERE startdate IS NOT NULL),
newp AS (
  SELECT CAST((SELECT coalesce(max(periodid), 0) FROM period) + row_number() OVER (ORDER BY startdate, enddate) AS BIGINT) AS periodid,
         (SELECT max(periodtypeid) FROM periodtype WHERE name = 'Monthly') AS periodtypeid, startdate, enddate
  FROM (SELECT DISTINCT startdate, enddate FROM staged WHERE periodid IS NULL)),
allp AS (
  SELECT periodid, periodtypeid, startdate, enddate FROM period
  UNION ALL SELECT periodid, periodtypeid, startdate, enddate FROM newp),
s AS (
  SELECT st.dataelementid, mp.periodid, st.sourceid, st.categoryoptioncomboid, st.attributeoptioncomboid, st.value,
         st.dataelementid AS s_id
  FROM staged st
  JOIN (SELECT * FROM allp WHERE periodtypeid IN (SELECT periodtypeid FROM periodtype WHERE name = 'Monthly')) mp
    ON mp.startdate = st.startdate AND mp.enddate = st.enddate),
merged AS (
  SELECT dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid,
         CASE WHEN s.s_id IS NOT NULL THEN s.value ELSE d.value END AS value,
         CASE WHEN s.s_id IS NOT NULL THEN (SELECT storedby FROM datavalue WHERE storedby IS NOT NULL GROUP BY storedby ORDER BY count(*) DESC, storedby LIMIT 1) ELSE d.storedby END AS storedby,
         CASE WHEN d.d_id IS NOT NULL THEN d.created ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS created,
         CASE WHEN s.s_id IS NOT NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE d.lastupdated END AS lastupdated,
         CASE WHEN d.d_id IS NOT NULL THEN d.comment ELSE NULL END AS comment,
         CASE WHEN d.d_id IS NOT NULL THEN d.followup ELSE false END AS followup,
         CASE WHEN d.d_id IS NOT NULL THEN d.deleted ELSE false END AS deleted,
         CASE WHEN d.d_id IS NULL THEN 'insert' WHEN s.s_id IS NULL THEN 'keep' ELSE 'update' END AS action,
         d.value AS old_value,
         d.storedby AS old_storedby, d.created AS old_created, d.lastupdated AS old_lastupdated,
         d.comment AS old_comment, d.followup AS old_followup, d.deleted AS old_deleted
  FROM (SELECT *, dataelementid AS d_id FROM datavalue) d
  FULL JOIN s s USING (dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid))
SELECT dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid, value, storedby, created, lastupdated, comment, followup, deleted, action FROM merged WHERE action IN ('insert', 'update')
