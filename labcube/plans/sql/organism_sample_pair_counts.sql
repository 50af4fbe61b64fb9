-- Events per raw 'organism:sample' label, yyyyMM month and site, with no metadata mapping.
WITH r AS (
  SELECT DISTINCT t.programstageinstanceid,
         CASE WHEN f.code = 'organism' THEN 'o' ELSE 's' END AS side, t.value
  FROM trackedentitydatavalue t
  JOIN dataelement f ON f.dataelementid = t.dataelementid
  WHERE f.code = 'organism' OR (f.uid = 'Kq7SmpT2xLa' AND t.value IS NOT NULL AND t.value <> '')),
e AS (
  SELECT r.programstageinstanceid,
         coalesce(string_agg(r.value, '' ORDER BY r.value) FILTER (WHERE side = 'o' AND r.value IS NOT NULL), '') AS o,
         coalesce(string_agg(r.value, '' ORDER BY r.value) FILTER (WHERE side = 's'), '') AS s
  FROM r GROUP BY r.programstageinstanceid)
SELECT e.o || ':' || e.s AS so, count(*) AS count,
       strftime(CAST(p.executiondate AS DATE), '%Y%m') AS period, p.organisationunitid AS sourceid
FROM e JOIN programstageinstance p ON p.programstageinstanceid = e.programstageinstanceid
GROUP BY 1, 3, 4
