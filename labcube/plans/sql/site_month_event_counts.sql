-- Events and soft-deleted events per site and month.
SELECT organisationunitid AS sourceid, CAST(date_trunc('month', CAST(executiondate AS DATE)) AS DATE) AS startdate,
       count(*) AS events, CAST(sum(CASE WHEN deleted THEN 1 ELSE 0 END) AS BIGINT) AS deleted_events
FROM programstageinstance GROUP BY 1, 2
