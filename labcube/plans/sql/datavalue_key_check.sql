-- Five-column keys held by two or more aggregate rows.
SELECT dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid, count(*) AS n
FROM datavalue GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
