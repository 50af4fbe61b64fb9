-- Value rows per specimen month and entry-delay bucket.
WITH j AS (
  SELECT CAST(date_trunc('month', CAST(p.executiondate AS DATE)) AS DATE) AS startdate,
         datediff('day', CAST(p.executiondate AS DATE), CAST(t.created AS DATE)) AS d
  FROM trackedentitydatavalue t JOIN programstageinstance p ON p.programstageinstanceid = t.programstageinstanceid
  WHERE p.executiondate IS NOT NULL)
SELECT startdate,
       CASE WHEN d < 0 THEN 'negative' WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 30 THEN '8-30'
            WHEN d <= 90 THEN '31-90' WHEN d <= 365 THEN '91-365' ELSE '>365' END AS bucket,
       count(*) AS rows
FROM j GROUP BY 1, 2
