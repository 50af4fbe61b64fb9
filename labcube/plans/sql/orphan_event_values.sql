-- Value rows whose event does not exist, per field.
SELECT dataelementid, count(*) AS rows, count(DISTINCT programstageinstanceid) AS events
FROM trackedentitydatavalue
WHERE programstageinstanceid NOT IN (SELECT programstageinstanceid FROM programstageinstance)
GROUP BY dataelementid
