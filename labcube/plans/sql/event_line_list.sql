-- One row per event with its distinct organism, sample and ward values.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid,
         CASE WHEN f.code = 'organism' THEN 'o' WHEN f.uid = 'Kq7SmpT2xLa' THEN 's' ELSE 'w' END AS side, t.value
  FROM trackedentitydatavalue t JOIN dataelement f ON f.dataelementid = t.dataelementid
  WHERE (f.code = 'organism' OR f.uid = 'Kq7SmpT2xLa' OR f.code = 'WARD_TYPE')
    AND t.value IS NOT NULL AND t.value <> '')
SELECT p.programstageinstanceid, p.organisationunitid AS sourceid, p.executiondate,
  coalesce((SELECT list_sort(list(value)) FROM v WHERE v.programstageinstanceid = p.programstageinstanceid AND side = 'o'), []::VARCHAR[]) AS organisms,
  coalesce((SELECT list_sort(list(value)) FROM v WHERE v.programstageinstanceid = p.programstageinstanceid AND side = 's'), []::VARCHAR[]) AS samples,
  coalesce((SELECT list_sort(list(value)) FROM v WHERE v.programstageinstanceid = p.programstageinstanceid AND side = 'w'), []::VARCHAR[]) AS wards
FROM programstageinstance p
