-- Quarterly and yearly sums of both monthly reports, each beside that of the year before.
WITH monthly AS (
  SELECT DISTINCT deid, sourceid, categoryoptioncomboid, startdate, value FROM (
    (
{organism_sample_ward_counts}
    ) UNION ALL (
{organism_sample_result_ward_counts}
    ))
  WHERE startdate IS NOT NULL),
totals AS (
  SELECT 'Quarterly' AS periodtype, deid, sourceid, categoryoptioncomboid, CAST(date_trunc('quarter', startdate) AS DATE) AS startdate,
         CAST(sum(value) AS BIGINT) AS value, count(*) AS months
  FROM monthly GROUP BY ALL
  UNION ALL
  SELECT 'Yearly', deid, sourceid, categoryoptioncomboid, CAST(date_trunc('year', startdate) AS DATE), CAST(sum(value) AS BIGINT), count(*)
  FROM monthly GROUP BY ALL)
SELECT t.periodtype, t.deid, t.sourceid, t.categoryoptioncomboid, t.startdate,
       CAST(t.startdate + CASE t.periodtype WHEN 'Yearly' THEN INTERVAL 1 YEAR ELSE INTERVAL 3 MONTH END - INTERVAL 1 DAY AS DATE) AS enddate,
       t.value, t.months, coalesce(p.value, 0) AS previous_value
FROM totals t LEFT JOIN totals p
  ON p.periodtype = t.periodtype AND p.deid = t.deid AND p.sourceid = t.sourceid
 AND p.categoryoptioncomboid = t.categoryoptioncomboid AND p.startdate = t.startdate - INTERVAL 1 YEAR
