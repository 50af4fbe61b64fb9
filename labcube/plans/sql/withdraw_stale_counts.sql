-- The aggregate table, in which the publishing jobs' rows are deleted exactly if neither ward report produces them.
WITH report AS (
  SELECT deid, sourceid, categoryoptioncomboid, startdate, enddate FROM (
{organism_sample_ward_counts}
  ) UNION SELECT deid, sourceid, categoryoptioncomboid, startdate, enddate FROM (
{organism_sample_result_ward_counts}
  )),
tag AS (SELECT storedby FROM datavalue WHERE storedby IS NOT NULL GROUP BY storedby ORDER BY count(*) DESC, storedby LIMIT 1),
verdict AS (
  SELECT d.*, CASE
    WHEN d.storedby = (SELECT storedby FROM tag) AND d.attributeoptioncomboid = 20 AND t.name = 'Monthly'
     AND e.code IS NOT NULL AND len(e.attributevalueids) > 0 AND list_contains(c.categoryoptioncomboids, d.categoryoptioncomboid)
    THEN NOT EXISTS (
      SELECT 1 FROM report r WHERE r.deid = d.dataelementid AND r.sourceid = d.sourceid
        AND r.categoryoptioncomboid = d.categoryoptioncomboid AND r.startdate = p.startdate AND r.enddate = p.enddate)
    ELSE d.deleted END AS now_deleted
  FROM datavalue d LEFT JOIN period p ON p.periodid = d.periodid LEFT JOIN periodtype t ON t.periodtypeid = p.periodtypeid
  LEFT JOIN dataelement e ON e.dataelementid = d.dataelementid LEFT JOIN categorycombo c ON c.categorycomboid = e.categorycomboid)
SELECT dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid, value, storedby, created,
       CASE WHEN now_deleted IS DISTINCT FROM deleted THEN TIMESTAMP '2025-01-01 00:00:00' ELSE lastupdated END AS lastupdated,
       comment, followup, now_deleted AS deleted
FROM verdict
