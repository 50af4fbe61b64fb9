-- Site-months touched since 2024-07-01 00:00:00.
WITH touched AS (
  SELECT DISTINCT organisationunitid AS sourceid,
         CAST(date_trunc('month', CAST(executiondate AS DATE)) AS DATE) AS startdate,
         CAST(last_day(CAST(executiondate AS DATE)) AS DATE) AS enddate
  FROM programstageinstance
  WHERE created > TIMESTAMP '2024-07-01 00:00:00' OR lastupdated > TIMESTAMP '2024-07-01 00:00:00'
     OR programstageinstanceid IN (
        SELECT programstageinstanceid FROM trackedentitydatavalue WHERE created > TIMESTAMP '2024-07-01 00:00:00'))
SELECT * FROM touched
