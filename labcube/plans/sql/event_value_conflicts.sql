-- (event, field) pairs with two or more distinct non-NULL values.
WITH d AS (
  SELECT DISTINCT programstageinstanceid, dataelementid, value FROM trackedentitydatavalue
  WHERE value IS NOT NULL AND programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance))
SELECT programstageinstanceid, dataelementid, list_sort(list(value)) AS values, count(*) AS n_values
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
